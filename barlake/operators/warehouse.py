"""Star schema: a ``stocks`` dimension and a ``daily_prices`` fact table.

``stock_id`` numbers tickers 1..N in ascending code-point order; ``price_id`` numbers bars
1..N in load order (source file name, then ticker, then date).  Both are built without a
single-partition window over the bars: the per-group row counts are a table with one row per
(file, ticker), whose running sum, taken range by range, gives each group's offset, and the bars
are numbered within their group.  Before anything is written the constraints of the schema are counted; any
violation aborts the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.parsing import normalize_ticker
from barlake.operators.numbering import number_tickers, ranged_offsets
from barlake.sources import published

UNKNOWN_SECTOR = "Unknown"


class LoadError(RuntimeError):
    """The star-schema load was refused: a constraint or the row count reconciliation failed."""


def stocks_dimension(bars: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per clean ticker: ``stock_id`` (rank by ticker), company name and sector.

    Companies are looked up per ticker, so each ticker has one row.
    """
    sectors = meta.select(
        normalize_ticker(F.col("ticker")).alias("ticker"), F.col("sector").alias("_sector")
    ).dropDuplicates(["ticker"])
    tickers = bars.select("ticker", "company_name").distinct()
    ranked = number_tickers(tickers).withColumn("stock_id", F.col("offset") + 1)
    return (
        ranked.join(sectors, "ticker", "left")
        .select(
            "stock_id",
            "ticker",
            "company_name",
            F.coalesce(F.col("_sector"), F.lit(UNKNOWN_SECTOR)).alias("sector"),
        )
    )


def daily_prices_fact(bars_with_source: DataFrame, stocks: DataFrame, with_price_id: bool = True) -> DataFrame:
    """One row per clean bar, keyed by ``stock_id`` and numbered in load order.

    ``with_price_id=False`` leaves out the load-order number (a join and a window that
    Catalyst cannot prune on its own), for readers such as the reports that never use it.
    """
    ids = stocks.select("ticker", "stock_id")
    if not with_price_id:
        return bars_with_source.join(ids, "ticker", "left").select(
            F.lit(None).cast("long").alias("price_id"),
            "stock_id",
            F.col("date").alias("trade_date"),
            F.col("open").alias("open_price"),
            F.col("high").alias("high_price"),
            F.col("low").alias("low_price"),
            F.col("close").alias("close_price"),
            F.col("adj_close").alias("adjusted_close"),
            "volume",
        )
    group = ["source_file", "ticker"]
    sizes = bars_with_source.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = ranged_offsets(sizes, group, F.col("_n")).select(
        *group, F.col("offset").alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy(*group).orderBy("date"))
    return (
        bars_with_source.join(offsets, group, "inner")
        .join(ids, "ticker", "left")
        .select(
            (F.col("_offset") + within).cast("long").alias("price_id"),
            "stock_id",
            F.col("date").alias("trade_date"),
            F.col("open").alias("open_price"),
            F.col("high").alias("high_price"),
            F.col("low").alias("low_price"),
            F.col("close").alias("close_price"),
            F.col("adj_close").alias("adjusted_close"),
            "volume",
        )
    )


def _repeats(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows beyond the first per repeated key, as a one-row count."""
    return df.groupBy(*key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))


def _any_null(df: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return df.agg(F.count_if(cond).alias("v"))


def constraint_violations(stocks: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Seven rows ``(constraint_name, violations)``; the load is refused when any is above 0."""
    checks = [
        ("stocks_stock_id_unique", _repeats(stocks, ["stock_id"])),
        ("stocks_ticker_unique", _repeats(stocks, ["ticker"])),
        ("stocks_not_null", _any_null(stocks)),
        ("daily_prices_price_id_unique", _repeats(daily_prices, ["price_id"])),
        ("daily_prices_stock_date_unique", _repeats(daily_prices, ["stock_id", "trade_date"])),
        ("daily_prices_not_null", _any_null(daily_prices)),
        (
            "daily_prices_stock_fk",
            daily_prices.join(stocks.select("stock_id"), "stock_id", "left_anti").agg(
                F.count(F.lit(1)).alias("v")
            ),
        ),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("constraint_name"), F.col("v").cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def check_constraints(stocks: DataFrame, daily_prices: DataFrame) -> dict[str, int]:
    """Counts of every constraint; raises :class:`LoadError` naming the broken ones."""
    counts = {r["constraint_name"]: int(r["violations"]) for r in constraint_violations(stocks, daily_prices).collect()}
    broken = {k: v for k, v in counts.items() if v > 0}
    if broken:
        raise LoadError(f"constraint violations, nothing written: {broken}")
    return counts


def row_count_reconcile(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row: clean source rows, loaded fact rows, and whether they match."""
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    t = loaded.agg(F.count(F.lit(1)).alias("loaded_rows"))
    return s.crossJoin(t).select(
        "source_rows", "loaded_rows", (F.col("source_rows") == F.col("loaded_rows")).alias("matched")
    )


def load_star_schema(
    bars_with_source: DataFrame, meta: DataFrame, warehouse_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build, check, write and reconcile both tables, then publish them together in ``warehouse_dir``.

    The tables are written beside those of earlier loads and replace them in one commit, once every constraint
    holds and the row counts agree.  A load that fails changes nothing for readers (:func:`read_star_schema`).
    """
    spark = bars_with_source.sparkSession
    stocks = stocks_dimension(bars_with_source, meta).persist()
    prices = daily_prices_fact(bars_with_source, stocks).persist()
    try:
        check_constraints(stocks, prices)
        new = published.new_folder(warehouse_dir)
        parts = {"stocks": f"{new}/stocks", "daily_prices": f"{new}/daily_prices"}
        stocks.write.parquet(parts["stocks"])
        prices.write.parquet(parts["daily_prices"])
    finally:
        prices.unpersist()
        stocks.unpersist()
    loaded = published.read_parts(spark, [parts["daily_prices"]], schemas.DAILY_PRICES)
    rec = row_count_reconcile(bars_with_source, loaded).first()
    if not rec["matched"]:
        raise LoadError(
            f"loaded {rec['loaded_rows']} daily_prices rows for {rec['source_rows']} clean bars"
        )
    published.commit(spark, warehouse_dir, parts)
    return read_star_schema(spark, warehouse_dir)


def read_star_schema(spark: SparkSession, warehouse_dir: str) -> tuple[DataFrame, DataFrame]:
    """``stocks`` and ``daily_prices`` of the last load that succeeded."""
    return (
        published.read_table(spark, warehouse_dir, "stocks", schemas.STOCKS),
        published.read_table(spark, warehouse_dir, "daily_prices", schemas.DAILY_PRICES),
    )
