"""Rounding rules and statistics that stay defined on edge cases.

Two rounding rules are published side by side: the SQL reports round halves away from zero,
every other table rounds halves to even on ``x * 10^k``.  The statistics helpers return NULL
instead of raising on a zero divisor, so they work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 2) -> Column:
    """``rint(x * 10^k) / 10^k``: halves go to the even neighbour."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column, digits: int = 2) -> Column:
    """SQL ``ROUND``: halves go away from zero, on the shortest decimal text of the double."""
    return F.round(c, digits)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_change(cur: Column, prev: Column) -> Column:
    """Fractional change ``cur / prev - 1``; NULL when there is no previous value."""
    return safe_divide(cur, prev) - F.lit(1.0)


def signed_ratio_change(cur: Column, prev: Column) -> Column:
    """``cur / prev - 1`` with IEEE results for a zero divisor.

    ``x / 0`` is +infinity for ``x > 0`` and -infinity for ``x < 0``; ``0 / 0`` is NULL.
    """
    zero_div = (
        F.when(cur > 0, F.lit(float("inf")))
        .when(cur < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
    return F.when(prev == 0, zero_div).otherwise(pct_change(cur, prev))


def finite(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def is_finite(c: Column) -> Column:
    """True for a present, non-NaN, non-infinite value."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for a constant column.

    ``F.corr`` raises on a zero variance under ANSI mode; this divides with ``try_divide``.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(F.count(xs) >= 2, F.try_divide(F.covar_samp(xs, ys), F.when(den > 0, den)))


def sample_skewness(c: Column) -> Column:
    """Adjusted Fisher-Pearson skewness ``g1 * sqrt(n(n-1)) / (n-2)``; needs 3 values.

    A constant series gives 0.
    """
    n = F.count(c).cast("double")
    adj = F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n >= 3, F.when(F.var_pop(c) > 0, adj).otherwise(F.lit(0.0)))


def sample_excess_kurtosis(c: Column) -> Column:
    """Bias-corrected excess kurtosis ``((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``; needs 4 values.

    A constant series gives 0.
    """
    n = F.count(c).cast("double")
    adj = ((n + 1) * F.kurtosis(c) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n >= 4, F.when(F.var_pop(c) > 0, adj).otherwise(F.lit(0.0)))
