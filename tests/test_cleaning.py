"""Cleaning rules, audits and the quarantine table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import cleaning
from barlake.sources import tables
from conftest import assert_frames_match, duck_for


def raw_frame(spark, rows, source="raw/test_raw.csv"):
    """Raw lines as text; ``rows`` are (date, open, high, low, close, adj_close, volume, ticker)."""
    data = [
        (source, i, *[None if v is None else str(v) for v in r], dt.datetime(2020, 1, 1) + dt.timedelta(seconds=i))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.RAW_BARS)


META_SCHEMA = "ticker string, company_name string, sector string, label string"

# Lines that break one rule each, in between good ones; the prices are made up for the test.
MIXED_LINES = [
    ("2021-03-01", 40, 42, 39, 41, 41, 5000, "WREN"),
    ("2021-03-02", 41, 43, 40, 42, 42, 0, "WREN"),
    ("2021-03-02", 41, 43, 40, 42.5, 42, 7000, "WREN"),  # a correction of the line before
    ("2021-03-03", 42, 44, 41, 43, 43, None, "WREN"),
    ("2021-03-04", None, 44, 41, 43, 43, 6100, "WREN"),
    ("2021-03-05", 0, 3, 0, 2, 2, 100, "WREN"),
    ("2021-03-08", 45, 44, 46, 45, 45, 100, "WREN"),  # low above high
    ("2021-03-09", 70, 72, 69, 71, 71, 9000, "WREN"),  # up 69 % after a week's gap
    ("2021-03-02", 41, 43, 40, 42, 42, 0, "WREN"),
    ("2021-03-10", 70, 72, 69, 70, 70, 8200, "WREN"),
]


def test_counts_per_rule(spark):
    tagged = cleaning.tag_lines(raw_frame(spark, MIXED_LINES))
    bars = cleaning.clean_bars(tagged, spark.createDataFrame([], META_SCHEMA))
    assert sorted(r["date"].day for r in bars.collect()) == [1, 2, 9, 10]
    assert {r["company_name"] for r in bars.collect()} == {"Unknown Company"}
    report = {r["check_name"]: (r["rows_evaluated"], r["rows_failed"]) for r in cleaning.validation_report(tagged, bars).collect()}
    assert report == {
        "schema_required_columns_present": (8, 0),  # counts columns, not lines
        "duplicate_ticker_date": (10, 2),
        "null_required_values": (8, 2),
        "negative_or_zero_prices": (6, 1),
        "price_relationship_invariants": (5, 1),
        "zero_volume_days": (4, 1),
        "extreme_daily_returns_gt_50pct": (3, 1),
        "date_gap_above_5_calendar_days": (3, 1),
    }


def test_bad_first_line_hides_good_copy(spark):
    rows = [("2020-01-02", 1, 2, 1, None, 1, 10, "A"), ("2020-01-02", 1, 2, 1, 2, 1, 10, "A")]
    tagged = cleaning.tag_lines(raw_frame(spark, rows))
    rules = sorted(r["rule"] for r in tagged.collect())
    assert rules == ["duplicate_ticker_date", "null_required_values"]


def test_missing_dates_count_as_one_key(spark):
    rows = [("garbage", 1, 2, 1, 2, 1, 10, "A"), ("01/02/2020", 1, 2, 1, 2, 1, 10, "A"), (None, 1, 2, 1, 2, 1, 10, "A")]
    rules = [r["rule"] for r in cleaning.tag_lines(raw_frame(spark, rows)).orderBy("seq").collect()]
    assert rules == ["null_required_values", "duplicate_ticker_date", "duplicate_ticker_date"]


def test_lenient_coercion(spark):
    rows = [
        ("2020-01-02 00:00:00", 1, 2, 1, "NaN", 1, 10, "A"),
        ("2020-01-03", 1, 2, 1, "abc", 1, 10, "A"),
        ("2020-01-06", 1, 2, 1, 2, 1, "100.0", "A"),
        ("2020-01-07", 1, 2, 1, 2, 1, "2.7", "A"),
        ("2020-01-08", 1, 2, 1, 2, 1, "-5", "A"),
        (" 2020-01-09 ", "1.5e0", "+2", ".5", "1.", 1, "1e3", "A"),
    ]
    tagged = cleaning.tag_lines(raw_frame(spark, rows))
    bars = cleaning.clean_bars(tagged, spark.createDataFrame([], META_SCHEMA)).orderBy("date").collect()
    assert [r["volume"] for r in bars] == [100, 2, -5, 1000]
    assert [r["rule"] for r in tagged.orderBy("seq").collect()][:2] == ["null_required_values"] * 2
    assert bars[-1]["date"] == dt.date(2020, 1, 9)
    assert (bars[-1]["open"], bars[-1]["high"], bars[-1]["low"], bars[-1]["close"]) == (1.5, 2.0, 0.5, 1.0)


def test_ticker_padding_and_case(spark):
    rows = [("2020-01-02", 1, 2, 1, 2, 1, 10, "\taapl "), ("2020-01-03", 1, 2, 1, 2, 1, 10, " aapl\t")]
    meta = spark.createDataFrame([("AAPL", "Apple, Inc.", "Tech", "Apple")], META_SCHEMA)
    bars = cleaning.clean_bars(cleaning.tag_lines(raw_frame(spark, rows)), meta).collect()
    assert {(r["ticker"], r["company_name"]) for r in bars} == {("AAPL", "Apple, Inc.")}


def test_extreme_move_and_gap_are_strict(spark):
    rows = [
        ("2020-01-01", 100, 100, 100, 100, 100, 1, "A"),
        ("2020-01-06", 150, 150, 150, 150, 150, 1, "A"),
        ("2020-01-12", 226.5, 226.5, 226.5, 226.5, 226.5, 1, "A"),
    ]
    tagged = cleaning.tag_lines(raw_frame(spark, rows))
    bars = cleaning.clean_bars(tagged, spark.createDataFrame([], META_SCHEMA))
    soft = {r["check_name"]: r["rows_failed"] for r in cleaning.soft_checks(bars).collect()}
    assert soft["extreme_daily_returns_gt_50pct"] == 1
    assert soft["date_gap_above_5_calendar_days"] == 1


def test_missing_column_raises_naming_source(spark):
    df = raw_frame(spark, MIXED_LINES).drop("volume")
    with pytest.raises(ValueError, match="raw_bars.*volume"):
        cleaning.tag_lines(df)


def test_kept_plus_rejected_equals_raw(spark, sf01):
    raw = tables.raw_bars(spark, sf01)
    tagged = cleaning.tag_lines(raw)
    kept = cleaning.kept_lines(tagged).count()
    rejected = cleaning.rejected_lines(tagged)
    assert kept + rejected.count() == raw.count()
    by_rule = {r["rule"]: r["count"] for r in rejected.groupBy("rule").count().collect()}
    audit = {r["check_name"]: r["rows_failed"] for r in cleaning.hard_check_totals(tagged).collect()}
    for rule, n in by_rule.items():
        assert audit[rule] == n


def test_result_does_not_depend_on_partitioning(spark, sf001):
    raw = tables.raw_bars(spark, sf001)
    meta = tables.ticker_meta(spark, sf001)
    a = cleaning.clean_bars(cleaning.tag_lines(raw), meta).toPandas()
    b = cleaning.clean_bars(cleaning.tag_lines(raw.repartition(7, F.rand(3))), meta).toPandas()
    assert_frames_match(a, b, ["ticker", "date"], rtol=0, atol=0)


@pytest.mark.parametrize(
    "name,key",
    [
        ("CLEAN_BARS_SQL", ["ticker", "date"]),
        ("REJECTED_LINES_SQL", ["source_file", "seq"]),
        ("AUDIT_BY_FILE_SQL", ["source_file", "check_name"]),
        ("QUALITY_REPORT_SQL", ["ticker"]),
    ],
)
def test_matches_result_sql(spark, sf01, name, key):
    raw = tables.raw_bars(spark, sf01)
    meta = tables.ticker_meta(spark, sf01)
    tagged = cleaning.tag_lines(raw)
    bars = cleaning.clean_bars(tagged, meta)
    job = {
        "CLEAN_BARS_SQL": bars,
        "REJECTED_LINES_SQL": cleaning.rejected_lines(tagged),
        "AUDIT_BY_FILE_SQL": cleaning.audit_by_file(tagged),
        "QUALITY_REPORT_SQL": cleaning.quality_report(bars),
    }[name]
    expected = duck_for(sf01).execute(getattr(cleaning, name)).df()
    assert_frames_match(job.toPandas(), expected, key)


def test_validation_report_matches_result_sql(spark, sf01):
    raw = tables.raw_bars(spark, sf01)
    tagged = cleaning.tag_lines(raw)
    bars = cleaning.clean_bars(tagged, tables.ticker_meta(spark, sf01))
    got = cleaning.validation_report(tagged, bars).drop("description").toPandas()
    expected = duck_for(sf01).execute(cleaning.VALIDATION_REPORT_SQL).df().drop(columns=["description"])
    assert_frames_match(got, expected, ["check_name"])


def test_hot_key_with_many_copies(spark):
    # Made-up landing lines: one (ticker, date) re-sent thousands of times, some corrected.
    import pandas as pd

    rows = []
    for i in range(3000):
        rows.append(("2021-03-01", 10 + (i % 7 == 3), 11, 9, 10, 10, 100, "HOT"))
    for d in range(1, 28):
        rows.append((f"2021-02-{d:02d}", 10, 11, 9, 10.5, 10, 100 + d, " hot\t"))
    rows.append(("2021-03-01", 10, 11, 9, 10, 10, 999, "HOT"))
    tagged = cleaning.tag_lines(raw_frame(spark, rows))
    got = {r["rule"]: r["count"] for r in tagged.groupBy("rule").count().collect()}
    assert got == {None: 28, "duplicate_ticker_date": 3000}
    kept = cleaning.kept_lines(tagged).where("date = '2021-03-01'").collect()
    assert len(kept) == 1 and kept[0]["seq"] == 0 and kept[0]["volume"] == 100
    frame = pd.DataFrame(rows, columns=schemas.RAW_COLUMNS)
    frame["key"] = frame["ticker"].str.strip().str.upper() + frame["date"]
    assert cleaning.kept_lines(tagged).count() == frame["key"].nunique()


def test_decimal_parsing_accepts_exactly_decimal_text(spark):
    import re

    from barlake.functions.parsing import DECIMAL_TEXT, parse_decimal

    texts = ["1", "+1", "-1.5", ".5", "5.", "1e5", "1E-5", "1.e5", ".5e1", "00.5", "1e", "e5", "+-1", "1-", "1.2.3",
             "--5", "1e5.5", ".", "-", "", "NaN", "Infinity", "-inf", "1.5d", "0x10", "1_0", "1,5", " 7 ", "\t8\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_decimal(F.col("t")).alias("v")).collect()}
    for t in texts:
        s = t.strip()
        expected = float(s) if re.match(DECIMAL_TEXT, s) else None
        assert got[t] == expected, t
