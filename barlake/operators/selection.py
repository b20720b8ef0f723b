"""Download requests and clean bars: the bars that a request covers, and requests for the bars still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.parsing import normalize_ticker
from barlake.operators.cleaning import with_clean_bars
from barlake.sources.vendor import DEFAULT_START, in_range


def bar_range_select(bars: DataFrame, requests: DataFrame, default_start=DEFAULT_START) -> DataFrame:
    """One row per (request, clean bar of its ticker with ``start <= date < end``).

    The join is on the ticker with the range as a residual condition; a ticker's clean bars
    are bounded by the calendar, and a ticker requested very often is a skewed key that
    adaptive execution splits on the request side.
    """
    req = requests.select(
        "request_id", normalize_ticker(F.col("ticker")).alias("ticker"), "start_date", "end_date"
    )
    joined = bars.join(req, "ticker", "inner").where(
        in_range(F.col("date"), F.col("start_date"), F.col("end_date"), default_start)
    )
    return joined.select("request_id", *schemas.CLEAN_COLUMNS)


def missing_bar_requests(bars: DataFrame) -> DataFrame:
    """Requests ``ticker, start_date, end_date, missing_days`` for the trading days that tickers lack.

    A trading day is one on which any ticker has a bar.  Each unbroken run of trading days between two bars of
    a ticker is one request, from its first day to the ticker's next bar, exclusive.  One more, open ended,
    starts the day after the ticker's last bar.  Days before its first bar are not asked for.

    The calendar has one row per trading day, so it is numbered in one task; a ticker's window is bounded by it.
    """
    calendar = Window.orderBy("date")
    days = bars.select("date").distinct().select("date", F.row_number().over(calendar).alias("day"), F.lead("date").over(calendar).alias("next_day"))
    total = days.agg(F.count(F.lit(1)).alias("days"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    held = bars.select("ticker", "date").join(days, "date").select(
        "ticker", "date", "day", "next_day", F.lead("date").over(by_date).alias("next_bar"), F.lead("day").over(by_date).alias("next_held"))
    open_end = F.col("next_bar").isNull()
    missing = F.when(open_end, F.col("days") - F.col("day")).otherwise(F.col("next_held") - F.col("day") - 1)
    return (
        held.crossJoin(F.broadcast(total))
        .select("ticker", F.when(open_end, F.date_add("date", 1)).otherwise(F.col("next_day")).alias("start_date"), F.col("next_bar").alias("end_date"), missing.cast("long").alias("missing_days"))
        .where(F.col("end_date").isNull() | (F.col("missing_days") > 0))
    )


# Result SQL (DuckDB dialect) over the landing tables registered as views.
BAR_RANGE_SELECT_SQL = with_clean_bars(
    """SELECT r.request_id, b.* FROM clean_bars b JOIN bar_requests r ON r.ticker = b.ticker
WHERE b.date >= coalesce(r.start_date, DATE '2018-01-01') AND (r.end_date IS NULL OR b.date < r.end_date)"""
)

MISSING_BAR_REQUESTS_SQL = with_clean_bars(
    """, days AS (SELECT DISTINCT date FROM clean_bars), spans AS (
  SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_bar FROM clean_bars
)
SELECT ticker, CASE WHEN next_bar IS NULL THEN date + 1 ELSE min(day) END AS start_date, next_bar AS end_date, count(day)::BIGINT AS missing_days
FROM (SELECT s.*, d.date AS day FROM spans s LEFT JOIN days d ON d.date > s.date AND (s.next_bar IS NULL OR d.date < s.next_bar))
GROUP BY ticker, date, next_bar HAVING next_bar IS NULL OR count(day) > 0"""
)
