"""Numbering rows in a global order without sorting them all in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import fresh_work_dir

# Tickers are numbered per group of equal first characters; only the groups' totals, one row
# each, meet in one task.
TICKER_PREFIX = 3


def ticker_prefix() -> Column:
    """Groups tickers so that the groups' order agrees with the tickers' order."""
    return F.substring("ticker", 1, TICKER_PREFIX)


def running_offsets(rows: DataFrame, group: Column, order: list[str], size: Column) -> DataFrame:
    """Adds ``offset``: the sum of ``size`` over all rows before this one in ``order``.

    ``group`` is never NULL and never falls as ``order`` rises.  Rows are summed within their
    group, and the totals of the groups before it are added, so the result depends neither on
    the number of partitions nor on a sample of the rows.
    """
    grouped = rows.withColumn("_group", group).withColumn("_size", size)
    groups_before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    rows_before = Window.partitionBy("_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = grouped.groupBy("_group").agg(F.sum("_size").alias("_total"))
    before = totals.select("_group", F.coalesce(F.sum("_total").over(groups_before), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum("_size").over(rows_before), F.lit(0))
    return (
        grouped.join(before, "_group")
        .withColumn("offset", (F.col("_before") + within).cast("long"))
        .drop("_group", "_size", "_before")
    )


def number_tickers(tickers: DataFrame) -> DataFrame:
    """Adds ``offset``: 0 for the first ticker in code-point order, then 1, and so on."""
    return running_offsets(tickers, ticker_prefix(), ["ticker"], F.lit(1))


def ranged_offsets(rows: DataFrame, order: list[str], size: Column, ranges: int | None = None) -> DataFrame:
    """Adds ``offset`` as :func:`running_offsets` does, for rows that fall into no groups of their own.

    The rows are dealt out by ranges of ``order`` and written, so that every later pass sees the same ranges.
    Sizes are summed within each range, and only one total per range meets in one task.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = fresh_work_dir(spark, "ranges")
    rows.withColumn("_size", size).repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).write.parquet(work)
    ranged = spark.read.parquet(work)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range").agg(F.sum("_size").alias("_total")).select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    return (
        ranged.join(before, "_range")
        .withColumn("offset", (F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0))).cast("long"))
        .drop("_size", "_range", "_before")
    )
