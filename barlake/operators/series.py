"""Per-ticker time series over clean bars: returns, indexed growth, rolling volume.

Time is counted in rows (trading days), not in calendar days.  Every window partitions by
ticker and orders by date; clean bars are unique per ``(ticker, date)`` and dates span at
most a few decades, so one window partition holds at most ~10,000 rows whatever the size of
the universe.  Windows sharing this partitioning and order reuse one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parsing import normalize_ticker
from barlake.operators.cleaning import with_clean_bars


def ticker_window():
    return Window.partitionBy("ticker").orderBy("date")


def daily_returns_pct(bars: DataFrame) -> DataFrame:
    """``(adj_close / previous adj_close - 1) * 100`` for every bar with a previous bar."""
    prev = F.lag("adj_close").over(ticker_window())
    return (
        bars.select("ticker", "date", "adj_close", prev.alias("_prev"))
        .where(F.col("_prev").isNotNull())
        .select("ticker", "date", ((F.col("adj_close") / F.col("_prev") - 1) * 100).alias("daily_return"))
    )


def indexed_growth(bars: DataFrame) -> DataFrame:
    """Adjusted close indexed to 100 at each ticker's first bar."""
    first = F.first("adj_close").over(
        ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bars.select("ticker", "date", (F.col("adj_close") / first * 100).alias("indexed_growth"))


def rolling_mean_volume(bars: DataFrame, rows: int = 30) -> DataFrame:
    """Mean volume of the current and up to ``rows - 1`` previous bars; partial windows count."""
    frame = ticker_window().rowsBetween(1 - rows, Window.currentRow)
    return bars.select(
        "ticker", "date", F.avg("volume").over(frame).alias(f"rolling_{rows}d_volume")
    )


def price_volume_series(bars: DataFrame, meta: DataFrame) -> DataFrame:
    """Close, adjusted close and volume by date with the ticker's chart label (no default)."""
    labels = meta.select(
        normalize_ticker(F.col("ticker")).alias("ticker"), "label"
    ).dropDuplicates(["ticker"])
    return bars.join(labels, "ticker", "left").select(
        "ticker", "label", "date", "close", "adj_close", "volume"
    )


# Result SQL (DuckDB dialect) over the landing tables registered as views.


_RETURNS_CTE = """, returns AS (
  SELECT ticker, date,
         (adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1) * 100 AS daily_return
  FROM clean_bars
)
"""

DAILY_RETURNS_SQL = with_clean_bars(_RETURNS_CTE + "SELECT * FROM returns WHERE daily_return IS NOT NULL")

INDEXED_GROWTH_SQL = with_clean_bars(
    "SELECT ticker, date, adj_close / first(adj_close) OVER (PARTITION BY ticker ORDER BY date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS indexed_growth FROM clean_bars"
)

ROLLING_30D_VOLUME_SQL = with_clean_bars(
    "SELECT ticker, date, avg(volume) OVER (PARTITION BY ticker ORDER BY date "
    "ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_volume FROM clean_bars"
)

PRICE_VOLUME_SERIES_SQL = with_clean_bars(
    "SELECT b.ticker, m.label, b.date, b.close, b.adj_close, b.volume "
    "FROM clean_bars b LEFT JOIN ticker_meta m ON m.ticker = b.ticker"
)
