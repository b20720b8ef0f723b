"""Landed CSV files, vendor pulls, request selection and the streaming cleaner."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import selection


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def vendor_frames(spark):
    # Made-up requests and vendor rows for the test.
    req = spark.createDataFrame(
        [(1, "AAA", None, None, dt.datetime(2024, 1, 1)), (2, "BBB", dt.date(2020, 1, 3), dt.date(2020, 1, 5), dt.datetime(2024, 1, 1)),
         (3, "NOPE", None, None, dt.datetime(2024, 1, 1))],
        schemas.BAR_REQUESTS,
    )
    nan = float("nan")
    bars = spark.createDataFrame(
        [(1, dt.datetime(2017, 12, 29, 5), 1.0, 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0),
         (1, dt.datetime(2018, 1, 2, 5), 1.0, 2.0, 1.0, 2.0, 2.0, 5, 0.0, 0.0),
         (2, dt.datetime(2020, 1, 3, 5), nan, nan, nan, nan, nan, None, 0.0, 0.0),
         (2, dt.datetime(2020, 1, 5, 5), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0),
         (9, dt.datetime(2020, 1, 3, 5), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0)],
        schemas.VENDOR_BARS,
    )
    return bars, req


def test_bar_range_select(spark):
    d = dt.date(2020, 1, 1)
    clean = spark.createDataFrame(
        [(d + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "AAA", "A") for i in range(10)], schemas.CLEAN_BARS
    )
    req = spark.createDataFrame(
        [(1, "AAA", dt.date(2020, 1, 3), dt.date(2020, 1, 6), dt.datetime(2024, 1, 1)), (2, "ZZZ", None, None, dt.datetime(2024, 1, 1)),
         (3, "AAA", dt.date(2020, 1, 9), None, dt.datetime(2024, 1, 1))],
        schemas.BAR_REQUESTS,
    )
    got = [(r["request_id"], r["date"].day) for r in selection.bar_range_select(clean, req).orderBy("request_id", "date").collect()]
    assert got == [(1, 3), (1, 4), (1, 5), (3, 9), (3, 10)]


def test_stage_tables_reload_typed(spark, tmp_path):
    from barlake.sources import sinks, tables

    bars = spark.createDataFrame(
        [(dt.date(2020, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 10, "AAA", "A, Inc.")], schemas.CLEAN_BARS
    )
    sinks.write_csv(bars, str(tmp_path / "clean_csv"), single_file=True)
    back = tables.read_clean_bars(spark, str(tmp_path / "clean_csv"), fmt="csv").first()
    assert back["date"] == dt.date(2020, 1, 2) and back["company_name"] == "A, Inc." and back["volume"] == 10
    with pytest.raises(tables.MissingStageTable):
        tables.read_featured_bars(spark, str(tmp_path / "nothing_here"))


def test_vendor_landed_reconcile(spark):
    from barlake.operators import reconcile

    d = dt.date(2020, 1, 1)
    clean = spark.createDataFrame(
        [(d + dt.timedelta(days=i), 1.0, 2.0, 1.0, 1.5 + i, 1.5, 10, "AAA", "A") for i in range(4)], schemas.CLEAN_BARS
    )
    req = spark.createDataFrame(
        [(1, "AAA", None, None, dt.datetime(2024, 1, 1)), (2, "AAA", None, None, dt.datetime(2024, 2, 1))], schemas.BAR_REQUESTS
    )
    nan = float("nan")
    # Made-up vendor pull rows for the test.
    rows = [
        (1, d, 1.0, 2.0, 1.0, 9.9, 1.5, 10),                      # older pull, overridden
        (2, d, 1.0, 2.0, 1.0, 1.5, 1.5, 10),                      # agrees
        (2, d + dt.timedelta(days=1), 1.0, 2.0, 1.0, 2.6, 1.5, 11),  # close and volume differ
        (2, d + dt.timedelta(days=2), nan, nan, nan, nan, nan, None),  # closed day
        (2, d + dt.timedelta(days=9), 1.0, 2.0, 1.0, 1.0, 1.0, 1),   # vendor only
    ]
    pulls = spark.createDataFrame(rows, "request_id long, date date, open double, high double, low double, close double, adj_close double, volume long").withColumn("ticker", F.lit("AAA"))
    out = reconcile.vendor_landed_reconcile(clean, reconcile.latest_vendor_bars(pulls, req)).first()
    assert (out["landed_dates"], out["vendor_dates"], out["common_dates"]) == (4, 3, 2)
    assert (out["landed_only"], out["vendor_only"]) == (2, 1)
    assert (out["close_mismatches"], out["adj_close_mismatches"], out["volume_mismatches"]) == (1, 0, 1)
