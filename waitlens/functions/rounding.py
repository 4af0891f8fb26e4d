"""Rounding that is half away from zero on the exact value.

Percentiles are published with one decimal, so every mean in the views is a
ratio of integers once the percentiles are read as integer tenths.  The
functions here round such ratios exactly with decimal arithmetic, which
makes the result independent of summation order and partitioning.  Only
square roots (standard deviations and z-scores) are not rational; for those
the double estimate is corrected with an exact integer comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,0)"


def _c(x: Column | str | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def as_dec(x: Column | str | int) -> Column:
    return _c(x).cast(DEC)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for decimals with a >= 0 and b > 0."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def half_away_div(num: Column | str | int, den: Column | str | int) -> Column:
    """round(num / den) to an integer, half away from zero, as bigint.

    Exact for integral inputs.  NULL when either side is NULL or den is 0.
    """
    n = as_dec(num)
    d = as_dec(den)
    an = F.abs(n)
    ad = F.abs(d)
    q = _floor_div(an * 2 + ad, ad * 2)
    neg = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(neg, -q).otherwise(q))


def half_away_div_long(num: Column | str | int, den: Column | str | int) -> Column:
    """:func:`half_away_div` for bigints, without decimals.

    Meant for rows at the grain of facilities, where decimals cost more than
    all else.  Fails when twice the numerator is beyond a bigint.
    """
    n, d = _c(num), _c(den)
    half = F.when((n < 0) == (d < 0), d).otherwise(-d)
    return F.when(d != 0, F.call_function("div", n * 2 + half, d * 2))


def ratio_rounded(num: Column | str | int, den: Column | str | int, decimals: int) -> Column:
    """round(num / den, decimals) half away from zero, exact, as double."""
    scale = 10**decimals
    return half_away_div(as_dec(num) * scale, den).cast("double") / float(scale)


def round_half_away(x: Column | str, decimals: int) -> Column:
    """round(x, decimals) half away from zero for a double.

    The scaled double is rounded, so a value such as 1.005 (stored as
    1.00499999…) rounds down, as its exact value does.
    """
    scale = float(10**decimals)
    return F.round(_c(x) * scale, 0) / scale


def sqrt_estimate(num: Column | str, den: Column | str) -> Column:
    """round(sqrt(num / den)) from doubles; off by at most one from the exact value."""
    return F.round(F.sqrt(as_dec(num).cast("double") / as_dec(den).cast("double")), 0).cast("long")


def sqrt_correct(num: Column | str, den: Column | str, k0: Column | str) -> Column:
    """Exact round(sqrt(num / den)) half away from zero, from an estimate ``k0``.

    ``num`` >= 0 and ``den`` > 0 are integral.  The estimate is moved by one
    where the exact test ``(2k-1)^2·den <= 4·num < (2k+1)^2·den`` disagrees
    with it; products beyond 38 digits fail the job.  Give ``k0`` as a column
    computed beforehand so the expression stays small.
    """
    n = as_dec(num)
    d = as_dec(den)
    k = _c(k0)
    up = as_dec((k * 2 + 1) * (k * 2 + 1)) * d
    down = as_dec((k * 2 - 1) * (k * 2 - 1)) * d
    return F.when(up <= n * 4, k + 1).when((k > 0) & (down > n * 4), k - 1).otherwise(k)
