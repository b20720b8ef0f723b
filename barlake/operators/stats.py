"""Exploratory statistics over clean bars and their daily % returns.

These are the tables behind the exploratory figures and summaries: per-ticker summaries,
distribution statistics, histograms, kernel densities, correlations and monthly box plots.
All are exact (no approximate quantiles); exact medians and quartiles hold one ticker's
values, which the calendar bounds to ~10,000 per ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import (
    round_half_even,
    safe_corr,
    sample_excess_kurtosis,
    sample_skewness,
)
from barlake.operators.cleaning import with_clean_bars

HISTOGRAM_BINS = 80
KDE_POINTS = 1000
COMPLETE_YEAR_ROWS = 200
WHISKER_IQR = 1.5


def eda_summary_by_stock(bars: DataFrame, digits: int = 2) -> DataFrame:
    """Per (ticker, company): rows, date range and close/volume summaries, half-even rounded."""

    def r(c):
        return round_half_even(c, digits)

    return (
        bars.groupBy("ticker", "company_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            r(F.avg("close")).alias("avg_close"),
            r(F.min("close")).alias("min_close"),
            r(F.max("close")).alias("max_close"),
            r(F.avg("volume")).alias("avg_volume"),
        )
        .orderBy("ticker")
    )


def descriptive_statistics(bars: DataFrame, returns: DataFrame) -> DataFrame:
    """Close and volume statistics over all bars, moment statistics over daily returns."""
    price = bars.groupBy("ticker").agg(
        round_half_even(F.avg("close"), 2).alias("mean_close"),
        round_half_even(F.median("close"), 2).alias("median_close"),
        round_half_even(F.stddev_samp("close"), 2).alias("std_close"),
        round_half_even(F.min("close"), 2).alias("min_close"),
        round_half_even(F.max("close"), 2).alias("max_close"),
        round_half_even(F.avg("volume"), 0).alias("mean_volume"),
        round_half_even(F.median("volume"), 0).alias("median_volume"),
    )
    ret = F.col("daily_return")
    moments = returns.groupBy("ticker").agg(
        round_half_even(F.avg(ret), 4).alias("mean_daily_return_pct"),
        round_half_even(F.stddev_samp(ret), 4).alias("std_daily_return_pct"),
        round_half_even(sample_skewness(ret), 4).alias("skewness_daily_return"),
        round_half_even(sample_excess_kurtosis(ret), 4).alias("kurtosis_daily_return"),
    )
    return price.join(moments, "ticker", "left").orderBy("ticker")


def dataset_highlights(bars: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: size, date range, ticker list, and the tickers with the top rounded averages.

    Ties on the rounded value go to the ascending-first ticker.  Raises on empty input.
    """
    if bars.limit(1).count() == 0:
        raise ValueError("dataset_highlights: no clean bars")
    totals = bars.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    tops = summary.agg(
        F.count_distinct("ticker").alias("stock_count"),
        F.array_join(F.array_sort(F.collect_set("ticker")), ", ").alias("tickers"),
        F.min_by("ticker", F.struct(-F.col("avg_close"), F.col("ticker"))).alias("top_close_ticker"),
        F.max("avg_close").alias("top_close"),
        F.min_by("ticker", F.struct(-F.col("avg_volume"), F.col("ticker"))).alias("top_volume_ticker"),
        F.max("avg_volume").alias("top_volume"),
    )
    return totals.crossJoin(tops).select(
        "total_rows",
        "first_date",
        "last_date",
        "stock_count",
        "tickers",
        "top_close_ticker",
        "top_close",
        "top_volume_ticker",
        "top_volume",
    )


def row_count_per_stock(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("row_count")).orderBy("ticker")


def average_close_by_stock(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker").agg(F.avg("close").alias("avg_close")).orderBy("ticker")


def yearly_close_complete_years(bars: DataFrame, min_rows: int = COMPLETE_YEAR_ROWS) -> DataFrame:
    """Mean close per (ticker, year) for years in which any ticker has ``min_rows`` bars."""
    yearly = bars.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("close").alias("avg_close")
    )
    years = yearly.groupBy("year").agg(F.max("_n").alias("_most")).where(F.col("_most") >= min_rows)
    return (
        yearly.join(years.select("year"), "year", "left_semi")
        .select("ticker", F.col("year").cast("int").alias("year"), "avg_close")
        .orderBy("ticker", "year")
    )


def _return_ranges(returns: DataFrame) -> DataFrame:
    return returns.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("daily_return").alias("lo"),
        F.max("daily_return").alias("hi"),
        F.stddev_samp("daily_return").alias("s"),
    )


def returns_histogram(returns: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per ticker, ``bins`` equal-width bins over its own return range; empty bins included.

    A zero range is widened by 0.5 on both sides; the top bin also holds the maximum.
    Densities are ``count / (n * width)``, so they integrate to 1.
    """
    rng = _return_ranges(returns).select(
        "ticker",
        "n",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = (
        returns.join(rng, "ticker", "inner")
        .select(
            "ticker",
            F.least(
                F.floor((F.col("daily_return") - F.col("lo")) / F.col("w")).cast("int") + 1,
                F.lit(bins),
            ).alias("bin"),
        )
        .groupBy("ticker", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = rng.select("ticker", "n", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(binned, ["ticker", "bin"], "left")
        .select(
            "ticker",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
        )
        .orderBy("ticker", "bin")
    )


def _kde_grid(points: int):
    def per_ticker(pdf):
        import numpy as np
        import pandas as pd

        v = pdf["daily_return"].to_numpy(dtype="float64")
        n = len(v)
        h = v.std(ddof=1) * n ** (-0.2)
        lo, hi = v.min(), v.max()
        x = lo - (hi - lo) / 2 + np.arange(points) * (2 * (hi - lo) / (points - 1))
        dens = np.zeros(points)
        for start in range(0, n, 2048):
            z = (x[:, None] - v[None, start:start + 2048]) / h
            dens += np.exp(-0.5 * z * z).sum(axis=1)
        dens /= n * h * np.sqrt(2 * np.pi)
        return pd.DataFrame(
            {"ticker": pdf["ticker"].iloc[0], "point": np.arange(points, dtype="int32"), "x": x, "density": dens}
        )

    return per_ticker


def returns_kde(returns: DataFrame, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density per ticker on ``points`` grid points (Scott's bandwidth).

    ``h = s * n^(-1/5)``; the grid spans ``[lo - r/2, hi + r/2]``; tickers with fewer than
    two returns or a constant series give no rows.  Every return meets every grid point, so
    the work is ``n * points`` per ticker; it runs as one Arrow batch per ticker with NumPy,
    in chunks.  A ticker's returns are bounded by its trading days (one per date), so a
    group never exceeds ~10,000 values however large the universe grows.
    """
    spread = _return_ranges(returns).where("n >= 2 AND lo < hi").select("ticker")
    return (
        returns.select("ticker", "daily_return")
        .join(spread, "ticker", "left_semi")
        .groupBy("ticker")
        .applyInPandas(_kde_grid(points), "ticker string, point int, x double, density double")
    )


def returns_mean_std(returns: DataFrame) -> DataFrame:
    return (
        returns.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n_returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("std_return"),
        )
        .orderBy("ticker")
    )


def returns_pivot(returns: DataFrame) -> DataFrame:
    """Date by ticker table of daily returns (wide form; one column per ticker).

    The ticker names become the table's columns, so they are listed first; naming them also
    lifts Spark's limit on the number of pivoted values.
    """
    tickers = [r["ticker"] for r in returns.select("ticker").distinct().orderBy("ticker").collect()]
    return returns.groupBy("date").pivot("ticker", tickers).agg(F.avg("daily_return"))


# Tickers are correlated block by block: at least and at most this many in a block, and this many blocks in between.
SMALLEST_BLOCK, CORRELATION_BLOCK, CORRELATION_BLOCKS = 64, 2048, 16
# Tickers of one block whose products with the other block are held at a time.
PRODUCT_ROWS = 256
# Where centring cancels all but this share of a sum of squares, the pair is computed again.
CANCELLED_SHARE = 1e-4


def _pair_correlation(x, y) -> float:
    """Pearson correlation of two series centred on their own means; NaN when one is constant."""
    import numpy as np

    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    dx, dy = x / np.abs(x).max(), y / np.abs(y).max()
    dx, dy = dx - dx.mean(), dy - dy.mean()
    return float(dx @ dy / np.sqrt((dx @ dx) * (dy @ dy)))


def _block_pair_correlations(key, rows):
    """Correlations between the tickers of two blocks, or within one, from one row per ticker with its series."""
    import numpy as np
    import pyarrow as pa

    first, second = (k.as_py() for k in key)
    rows = rows.sort_by("ticker").combine_chunks()
    lengths = np.diff(rows["days"].chunk(0).offsets.to_numpy())
    days, at = np.unique(rows["days"].chunk(0).flatten().to_numpy(), return_inverse=True)
    values = np.full((len(days), len(lengths)), np.nan)
    values[at, np.repeat(np.arange(len(lengths)), lengths)] = rows["returns"].chunk(0).flatten().to_numpy()
    block = rows["block"].to_numpy()
    names = rows["ticker"].chunk(0)
    at_b = np.flatnonzero(block == second)
    b = values[:, at_b]
    mb = ~np.isnan(b)
    b0, fb = np.where(mb, b, 0.0), mb.astype("float64")
    bb = b0 * b0
    found = []
    side_a = np.flatnonzero(block == first)
    for start in range(0, max(len(side_a), 1), PRODUCT_ROWS):
        at_a = side_a[start : start + PRODUCT_ROWS]
        a = values[:, at_a]
        ma = ~np.isnan(a)
        a0, fa = np.where(ma, a, 0.0), ma.astype("float64")
        n = fa.T @ fb
        sx, sy = a0.T @ fb, fa.T @ b0
        sxx, syy, sxy = (a0 * a0).T @ fb, fa.T @ bb, a0.T @ b0
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sy / n
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            precise = (vx > CANCELLED_SHARE * sxx) & (vy > CANCELLED_SHARE * syy)
            corr = np.where((n >= 2) & precise, cov / np.sqrt(vx * vy), np.nan)
        keep = n > 0
        if first == second:
            keep &= at_a[:, None] < at_b[None, :]
        for i, j in np.argwhere(keep & (n >= 2) & ~precise):
            both = ma[:, i] & mb[:, j]
            corr[i, j] = _pair_correlation(a[both, i], b[both, j])
        i, j = np.nonzero(keep)
        low, high = np.minimum(at_a[i], at_b[j]), np.maximum(at_a[i], at_b[j])  # rows lie in the order of their tickers
        found.append(pa.table({
            "ticker_a": names.take(pa.array(low)), "ticker_b": names.take(pa.array(high)),
            "common_dates": n[keep].astype("int64"), "correlation": pa.array(np.clip(corr[keep], -1.0, 1.0), from_pandas=True),
        }))
    return pa.concat_tables(found)


def correlation_blocks(tickers: Column, block: int = CORRELATION_BLOCK) -> Column:
    """Into how many blocks ``tickers`` tickers are cut; every ticker's series is sent to as many tasks."""
    size = F.least(F.lit(block), F.greatest(F.lit(SMALLEST_BLOCK), F.ceil(tickers / CORRELATION_BLOCKS)))
    return F.greatest(F.lit(1), F.ceil(tickers / size)).cast("int")


def returns_correlation(returns: DataFrame, block: int = CORRELATION_BLOCK) -> DataFrame:
    """Pearson correlation of every ticker pair over the dates both have a return.

    Tickers are dealt into blocks of about ``block`` tickers at most.  Each ticker's series is one row, which goes to
    every pair of blocks that its own is part of; a pair of blocks is reduced with six Gram products in
    NumPy (pair counts, sums, sums of squares and cross products).  Blocks grow with the universe, so that a series is
    sent a few dozen times at most for tens of thousands of tickers.  Constant series and pairs with
    fewer than two common dates give NULL.
    """
    known = returns.where(F.col("daily_return").isNotNull() & F.col("date").isNotNull())
    series = known.groupBy("ticker").agg(
        F.collect_list(F.unix_date("date")).alias("days"), F.collect_list("daily_return").alias("returns")
    )
    blocks = returns.select("ticker").distinct().agg(correlation_blocks(F.count("ticker"), block).alias("blocks"))
    own, other = F.pmod(F.xxhash64("ticker"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = series.crossJoin(F.broadcast(blocks)).select("ticker", "days", "returns", own.alias("block"), other.alias("other"))
    return (
        placed.groupBy(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        .applyInArrow(_block_pair_correlations, "ticker_a string, ticker_b string, common_dates long, correlation double")
    )


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Sum (not compounding) of daily % returns per ticker and calendar month."""
    return (
        returns.groupBy("ticker", F.date_format("date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("daily_return").alias("monthly_return"))
        .orderBy("ticker", "year_month")
    )


def monthly_returns_box(monthly: DataFrame, whisker: float = WHISKER_IQR) -> DataFrame:
    """Box-plot statistics per ticker: interpolated quartiles, whiskers and outliers."""
    v = F.col("monthly_return")
    quart = monthly.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        "ticker",
        "n_months",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    fence = quart.select(
        "ticker",
        (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    whiskers = (
        monthly.join(fence, "ticker", "inner")
        .groupBy("ticker")
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
            F.collect_list(F.when((v < F.col("_lo")) | (v > F.col("_hi")), v)).alias("_out"),
        )
    )
    return (
        quart.join(whiskers, "ticker", "inner")
        .select(
            "ticker",
            "n_months",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            F.array_sort(
                F.filter(
                    "_out",
                    lambda x: (x < F.col("whisker_low")) | (x > F.col("whisker_high")),
                )
            ).alias("outliers"),
        )
        .orderBy("ticker")
    )


# Result SQL (DuckDB dialect) over the landing tables registered as views.
_RETURNS = """, returns AS (
  SELECT * FROM (
    SELECT ticker, date,
           (adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1) * 100 AS daily_return
    FROM clean_bars) WHERE daily_return IS NOT NULL
)
"""

EDA_SUMMARY_BY_STOCK_SQL = with_clean_bars(
    """SELECT ticker, company_name, count(*)::BIGINT AS row_count, min(date) AS first_date, max(date) AS last_date,
  round_even(avg(close) * 100, 0) / 100 AS avg_close, round_even(min(close) * 100, 0) / 100 AS min_close,
  round_even(max(close) * 100, 0) / 100 AS max_close, round_even(avg(volume) * 100, 0) / 100 AS avg_volume
FROM clean_bars GROUP BY ticker, company_name"""
)

ROW_COUNT_PER_STOCK_SQL = with_clean_bars(
    "SELECT ticker, count(*)::BIGINT AS row_count FROM clean_bars GROUP BY ticker"
)

AVERAGE_CLOSE_BY_STOCK_SQL = with_clean_bars(
    "SELECT ticker, avg(close) AS avg_close FROM clean_bars GROUP BY ticker"
)

YEARLY_CLOSE_COMPLETE_YEARS_SQL = with_clean_bars(
    """, yearly AS (SELECT ticker, year(date)::INTEGER AS year, count(*) AS n, avg(close) AS avg_close
  FROM clean_bars GROUP BY 1, 2)
SELECT ticker, year, avg_close FROM yearly
WHERE year IN (SELECT year FROM yearly GROUP BY year HAVING max(n) >= 200)"""
)

RETURNS_MEAN_STD_SQL = with_clean_bars(
    _RETURNS
    + """SELECT ticker, count(*)::BIGINT AS n_returns, avg(daily_return) AS mean_return,
  stddev_samp(daily_return) AS std_return FROM returns GROUP BY ticker"""
)

MONTHLY_RETURNS_SQL = with_clean_bars(
    _RETURNS
    + """SELECT ticker, strftime(date, '%Y-%m') AS year_month, sum(daily_return) AS monthly_return
FROM returns GROUP BY 1, 2"""
)

RETURNS_HISTOGRAM_SQL = with_clean_bars(
    _RETURNS
    + """, rng AS (
  SELECT ticker, count(*) AS n,
         CASE WHEN min(daily_return) = max(daily_return) THEN min(daily_return) - 0.5 ELSE min(daily_return) END AS lo,
         CASE WHEN min(daily_return) = max(daily_return) THEN max(daily_return) + 0.5 ELSE max(daily_return) END AS hi
  FROM returns GROUP BY ticker
), binned AS (
  SELECT r.ticker, least(floor((r.daily_return - g.lo) / ((g.hi - g.lo) / 80))::INTEGER + 1, 80) AS bin, count(*) AS c
  FROM returns r JOIN rng g USING (ticker) GROUP BY 1, 2
)
SELECT g.ticker, b.bin::INTEGER AS bin, g.lo + (b.bin - 1) * ((g.hi - g.lo) / 80) AS bin_start,
       g.lo + b.bin * ((g.hi - g.lo) / 80) AS bin_end, coalesce(x.c, 0)::BIGINT AS count,
       coalesce(x.c, 0) / (g.n * ((g.hi - g.lo) / 80)) AS density
FROM rng g CROSS JOIN range(1, 81) b(bin) LEFT JOIN binned x ON x.ticker = g.ticker AND x.bin = b.bin"""
)
