"""Rounding and finiteness helpers with exact, engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero to `places` decimals.

    Scales, rounds to an integer and scales back, so the result is the same as a
    decimal round of the scaled product in any engine.
    """
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def ratio_round_half_up(num: Column, den: Column, places: int) -> Column:
    """Exact round-half-up of the non-negative rational num/den to `places` decimals.

    Uses integer arithmetic only: floor((2 * num * 10^p + den) / (2 * den)) / 10^p.
    NULL when den is NULL or zero.
    """
    scale = 10**places
    n = num.cast("long")
    d = den.cast("long")
    q = F.call_function("div", F.lit(2 * scale) * n + d, F.lit(2) * d)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        q.cast("double") / F.lit(float(scale))
    )


def is_finite(x: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def _paired(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both sides are present (an aggregate).

    NULL when either side has zero variance or no pair exists; never raises, also
    under ANSI arithmetic.
    """
    px, py = _paired(x, y)
    return F.try_divide(F.covar_pop(px, py), F.stddev_pop(px) * F.stddev_pop(py))


def ols_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x over rows where both are present (an aggregate)."""
    px, py = _paired(x, y)
    return F.try_divide(F.covar_pop(px, py), F.var_pop(px))


def ols_intercept(y: Column, x: Column) -> Column:
    """Least-squares intercept of y on x over rows where both are present (an aggregate)."""
    px, py = _paired(x, y)
    return F.avg(py) - ols_slope(y, x) * F.avg(px)
