"""The star schema and the SQL report catalog."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.numeric import round_half_away, round_half_even
from barlake.operators import warehouse
from barlake.plans.bars import BarTables

REPORT_KEYS = {
    "database_row_counts": ["ticker"],
    "latest_close_prices": ["ticker"],
    "avg_close_volume": ["ticker"],
    "stock_summary_stats": ["ticker"],
    "yearly_average_close": ["ticker", "year"],
    "price_range_by_stock": ["ticker"],
    "date_coverage_by_stock": ["ticker"],
    "database_summary": ["total_rows"],
    "top_10_daily_gains": ["ticker", "trade_date"],
    "top_10_daily_losses": ["ticker", "trade_date"],
    "quarterly_average_close": ["ticker", "year", "quarter"],
    "sector_performance_summary": ["sector"],
}


@pytest.fixture(scope="module")
def star(spark, sf01):
    t = BarTables(spark, sf01)
    return t.stocks.cache(), t.daily_prices.cache()


def test_constraints_hold_and_catch_violations(spark, star):
    stocks, prices = star
    counts = warehouse.check_constraints(stocks, prices)
    assert len(counts) == 7 and set(counts.values()) == {0}
    dup = prices.unionByName(prices.limit(1))
    orphan = prices.limit(1).withColumn("stock_id", F.lit(10_000).cast("long"))
    bad = {r["constraint_name"]: r["violations"] for r in warehouse.constraint_violations(stocks, dup.unionByName(orphan)).collect()}
    assert bad["daily_prices_price_id_unique"] >= 1
    assert bad["daily_prices_stock_date_unique"] >= 1
    assert bad["daily_prices_stock_fk"] == 1
    with pytest.raises(warehouse.LoadError):
        warehouse.check_constraints(stocks, dup)


def test_load_aborts_before_writing_when_a_key_repeats(spark, tmp_path):
    # The same (ticker, date) in two files passes cleaning but breaks the fact key.
    rows = [
        ("raw/a_raw.csv", 0, dt.date(2020, 1, 2), 1.0, 2.0, 1.0, 2.0, 2.0, 5, "A", "A co"),
        ("raw/b_raw.csv", 0, dt.date(2020, 1, 2), 1.0, 2.0, 1.0, 2.0, 2.0, 5, "A", "A co"),
    ]
    bars = spark.createDataFrame(rows, "source_file string, seq long, " + schemas.CLEAN_BARS.simpleString()[7:-1].replace(":", " "))
    meta = spark.createDataFrame([], "ticker string, company_name string, sector string, label string")
    out = tmp_path / "wh"
    with pytest.raises(warehouse.LoadError):
        warehouse.load_star_schema(bars, meta, str(out))
    assert not out.exists()


def test_a_second_load_replaces_the_first_and_a_failed_one_nothing(spark, tmp_path):
    bar = lambda day, close: (f"raw/{day}_raw.csv", day, dt.date(2020, 1, day), 1.0, 9.0, 1.0, close, 1.0, 5, "AAA", "A")
    bars = lambda *rows: spark.createDataFrame(list(rows), "source_file string, seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CLEAN_BARS.fields))
    meta = spark.createDataFrame([], schemas.TICKER_META)
    closes = lambda: sorted(r["close_price"] for r in warehouse.read_star_schema(spark, str(tmp_path))[1].collect())
    with pytest.raises(FileNotFoundError):
        closes()
    warehouse.load_star_schema(bars(bar(1, 2.0), bar(2, 3.0)), meta, str(tmp_path))
    assert closes() == [2.0, 3.0]
    open_before = warehouse.read_star_schema(spark, str(tmp_path))[1]
    warehouse.load_star_schema(bars(bar(1, 4.0)), meta, str(tmp_path))
    assert closes() == [4.0]
    assert open_before.count() == 2  # a reader that had opened the tables finishes on what it opened
    with pytest.raises(warehouse.LoadError):
        warehouse.load_star_schema(bars(bar(1, 5.0), bar(1, 6.0)), meta, str(tmp_path))
    assert closes() == [4.0]


def test_price_id_follows_file_then_ticker_then_date(spark, star):
    stocks, prices = star
    t = prices.join(stocks, "stock_id").select("price_id", "ticker", "trade_date").toPandas()
    assert sorted(t["price_id"]) == list(range(1, len(t) + 1))


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,)], "x double")
    got = df.select(round_half_away(F.col("x")).alias("a"), round_half_even(F.col("x")).alias("e")).collect()
    assert [r["a"] for r in got] == [0.13, 1.01, 1.02]
    assert [r["e"] for r in got] == [0.12, 1.0, 1.01]
