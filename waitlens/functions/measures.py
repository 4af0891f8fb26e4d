"""Derived measures of the views.

Percentile means travel as integer tenths of a day (``*_t`` columns) until
they are shown; every rounding below is half away from zero on the exact
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rounding import as_dec, half_away_div, ratio_rounded


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def tenths(p: Column | str) -> Column:
    """A one-decimal percentile as integer tenths (exact for rint-ed values)."""
    return F.rint(_c(p) * 10.0).cast("long")


def from_tenths(t: Column | str) -> Column:
    return _c(t).cast("double") / 10.0


def completion_rate(waiting: Column | str, completed: Column | str) -> Column:
    """Completed as a percentage of waiting + completed, 1 decimal."""
    w, c = _c(waiting), _c(completed)
    return ratio_rounded(as_dec(c) * 100, as_dec(w) + as_dec(c), 1)


def pct_vs_mean(x: Column | str, total: Column | str, n: Column | str, decimals: int = 1) -> Column:
    """Percentage of x above the exact mean total/n: 100·(n·x − total)/total."""
    xv, tv, nv = as_dec(x), as_dec(total), as_dec(n)
    return ratio_rounded((nv * xv - tv) * 100, tv, decimals)


def days_to_weeks(days_t: Column | str) -> Column:
    """The rounded days (tenths) divided by 7, rounded again to 1 decimal."""
    return half_away_div(days_t, 7).cast("double") / 10.0


def gap_vs_parent(x_t: Column | str, parent_t: Column | str) -> Column:
    """Difference of two rounded means in days; exact, since both are tenths."""
    return (_c(x_t) - _c(parent_t)).cast("double") / 10.0


def change_abs(x: Column | str, prior: Column | str) -> Column:
    return _c(x) - _c(prior)


def change_pct(x: Column | str, prior: Column | str) -> Column:
    """Percentage change, only when the prior value is above 0."""
    xv, pv = _c(x), _c(prior)
    return F.when(pv > 0, ratio_rounded((as_dec(xv) - as_dec(pv)) * 100, pv, 1))


def within_target(mean_t: Column | str, limit_days: int) -> Column:
    """Inclusive target test on the rounded mean; NULL stays NULL."""
    return _c(mean_t) <= F.lit(int(limit_days) * 10)


def within_all_targets(p50_t: Column | str, p90_t: Column | str, p50_days: int, p90_days: int) -> Column:
    """NULL if either mean is NULL, else both targets met."""
    a, b = _c(p50_t), _c(p90_t)
    return F.when(a.isNotNull() & b.isNotNull(), within_target(a, p50_days) & within_target(b, p90_days))


def outlier_flag(z: Column | str, k: float) -> Column:
    """Strict test on the rounded z; NULL stays NULL."""
    return F.abs(_c(z)) > F.lit(float(k))


def outlier_direction(z: Column | str, k: float) -> Column:
    zc = _c(z)
    return (
        F.when(zc.isNull(), F.lit(None).cast("string"))
        .when(zc > F.lit(float(k)), F.lit("high"))
        .when(zc < F.lit(-float(k)), F.lit("low"))
        .otherwise(F.lit("within_range"))
    )
