"""Reconciling vendor pulls with the landed clean bars.

The vendor's prices are its own and need not equal what landed, so this job measures how
far they agree.  Per ticker and date, the vendor bar of the most recent request stands for
the vendor (closed-day rows, NaN prices, count as missing); it meets the clean bar of the
same ticker and date in one full outer equi-join.  Per ticker: dates on either side, common
dates, dates on one side only, and common dates whose close, adjusted close or volume
differ beyond a relative tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-6


def latest_vendor_bars(normalized: DataFrame, requests: DataFrame) -> DataFrame:
    """One vendor bar per (ticker, date): the one from the latest request; NaN closes dropped."""
    req = requests.select("request_id", "requested_at")
    return (
        normalized.where(~F.isnan("close"))
        .join(req, "request_id", "inner")
        .groupBy("ticker", "date")
        .agg(
            F.max_by(F.struct("close", "adj_close", "volume"), F.struct("requested_at", "request_id")).alias("v")
        )
        .select("ticker", "date", F.col("v.close").alias("v_close"), F.col("v.adj_close").alias("v_adj"), F.col("v.volume").alias("v_volume"))
    )


def _differs(a, b, tol: float):
    return F.abs(a - b) > F.lit(tol) * F.greatest(F.lit(1.0), F.abs(a))


def vendor_landed_reconcile(
    clean: DataFrame, vendor_latest: DataFrame, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Per ticker: landed, vendor and common dates, one-sided dates and value disagreements."""
    landed = clean.select("ticker", "date", "close", "adj_close", "volume", F.lit(True).alias("_l"))
    vendor = vendor_latest.withColumn("_v", F.lit(True))
    both = landed.join(vendor, ["ticker", "date"], "full_outer")
    common = F.col("_l").isNotNull() & F.col("_v").isNotNull()
    return (
        both.groupBy("ticker")
        .agg(
            F.count_if(F.col("_l").isNotNull()).alias("landed_dates"),
            F.count_if(F.col("_v").isNotNull()).alias("vendor_dates"),
            F.count_if(common).alias("common_dates"),
            F.count_if(F.col("_v").isNull()).alias("landed_only"),
            F.count_if(F.col("_l").isNull()).alias("vendor_only"),
            F.count_if(common & _differs(F.col("close"), F.col("v_close"), tolerance)).alias("close_mismatches"),
            F.count_if(common & _differs(F.col("adj_close"), F.col("v_adj"), tolerance)).alias("adj_close_mismatches"),
            F.count_if(common & (F.col("volume") != F.col("v_volume"))).alias("volume_mismatches"),
        )
        .orderBy("ticker")
    )
