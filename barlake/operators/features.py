"""Per-ticker features for next-day direction models.

For each ticker, rows in date order ("back" counts rows, not days):

* ``daily_return`` = close / previous close - 1 (a fraction);
* ``volume_change`` = volume / previous volume - 1, with x/0 = +/-infinity and 0/0 missing;
* ``lag_1`` .. ``lag_5`` = close 1..5 rows back;
* ``ma_5``, ``ma_10``, ``ma_20`` = mean close of the current and n-1 previous rows, only
  once n rows exist;
* ``volatility_10`` = sample std of the current and 9 previous daily returns, once 10 exist;
* ``target_next_day_up`` = 1 when the next close is strictly higher, else 0 (so each
  ticker's last row is 0).

All features share one window (one exchange, one sort); rows with a missing feature (the
warm-up rows and 0/0 volume changes) are dropped afterwards.  Infinities are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.numeric import pct_change, round_half_even, signed_ratio_change
from barlake.operators.cleaning import with_clean_bars

LAGS = (1, 2, 3, 4, 5)
MOVING_AVERAGES = (5, 10, 20)
VOLATILITY_ROWS = 10


def _full_frame(c, n: int, agg):
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - n, Window.currentRow)
    return F.when(F.count(c).over(w) == n, agg(c).over(w))


def engineer_features(bars: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """Clean bars plus the eleven features and the label; incomplete rows dropped.

    ``drop_unlabelled=True`` also drops each ticker's last row, whose label has no next day.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    close, volume = F.col("close"), F.col("volume")
    step1 = bars.select(
        *bars.columns,
        pct_change(close, F.lag(close).over(w)).alias("daily_return"),
        signed_ratio_change(volume, F.lag(volume).over(w)).alias("volume_change"),
        *[F.lag(close, k).over(w).alias(f"lag_{k}") for k in LAGS],
        *[_full_frame(close, n, F.avg).alias(f"ma_{n}") for n in MOVING_AVERAGES],
        F.lead(close).over(w).alias("_next"),
    )
    step2 = step1.withColumn(
        "volatility_10", _full_frame(F.col("daily_return"), VOLATILITY_ROWS, F.stddev_samp)
    ).withColumn(
        schemas.LABEL_COLUMN,
        F.when(F.col("_next") > close, F.lit(1)).otherwise(F.lit(0)).cast("int"),
    )
    out = step2.dropna(subset=schemas.FEATURE_COLUMNS)
    if drop_unlabelled:
        out = out.where(F.col("_next").isNotNull())
    return out.select(*schemas.CLEAN_COLUMNS, *schemas.FEATURE_COLUMNS, schemas.LABEL_COLUMN)


def featured_summary(featured: DataFrame) -> DataFrame:
    """Per ticker: rows, date range, up days and the share of up days (3 dp, half even)."""
    return (
        featured.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(F.col(schemas.LABEL_COLUMN) == 1).alias("up_days"),
        )
        .withColumn("up_day_rate", round_half_even(F.col("up_days") / F.col("row_count"), 3))
        .orderBy("ticker")
    )


# Result SQL (DuckDB dialect) over the landing tables registered as views.
_W = "OVER (PARTITION BY ticker ORDER BY date"


def _ma(n: int) -> str:
    frame = f"{_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) {frame} = {n} THEN avg(close) {frame} END AS ma_{n}"


FEATURED_BARS_SQL = with_clean_bars(
    f""", step1 AS (
  SELECT *, close / lag(close) {_W}) - 1 AS daily_return,
         CASE WHEN lag(volume) {_W}) = 0 THEN
              CASE WHEN volume > 0 THEN 'Infinity'::DOUBLE WHEN volume < 0 THEN '-Infinity'::DOUBLE END
              ELSE volume / lag(volume) {_W}) - 1 END AS volume_change,
         {", ".join(f"lag(close, {k}) {_W}) AS lag_{k}" for k in (1, 2, 3, 4, 5))},
         {", ".join(_ma(n) for n in (5, 10, 20))},
         CASE WHEN lead(close) {_W}) > close THEN 1 ELSE 0 END::INTEGER AS target_next_day_up
  FROM clean_bars
), step2 AS (
  SELECT *, CASE WHEN count(daily_return) {_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
              THEN stddev_samp(daily_return) {_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS volatility_10
  FROM step1
)
SELECT date, open, high, low, close, adj_close, volume, ticker, company_name, daily_return, volume_change,
       lag_1, lag_2, lag_3, lag_4, lag_5, ma_5, ma_10, ma_20, volatility_10, target_next_day_up
FROM step2
WHERE daily_return IS NOT NULL AND volume_change IS NOT NULL AND lag_5 IS NOT NULL AND ma_20 IS NOT NULL
  AND volatility_10 IS NOT NULL"""
)

FEATURED_SUMMARY_SQL = (
    "WITH featured AS ("
    + FEATURED_BARS_SQL
    + """) SELECT ticker, count(*)::BIGINT AS row_count, min(date) AS first_date, max(date) AS last_date,
  count_if(target_next_day_up = 1)::BIGINT AS up_days,
  round_even(count_if(target_next_day_up = 1) / count(*) * 1000, 0) / 1000 AS up_day_rate
FROM featured GROUP BY ticker"""
)
