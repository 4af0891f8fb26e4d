"""Exact rounding helpers against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
import math
import random

from pyspark.sql import functions as F

from waitlens.functions.rounding import half_away_div, ratio_rounded, sqrt_correct, sqrt_estimate


def _half_away(fr: Fraction) -> int:
    sign = -1 if fr < 0 else 1
    return sign * int((abs(fr) + Fraction(1, 2)) // 1)


def test_half_away_div_matches_fractions(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(-10**6, 10**6), rnd.choice([1, 2, 3, 4, 7, 10, 40, 99])) for _ in range(500)]
    pairs += [(5, 10), (-5, 10), (15, 10), (25, 10), (1, 2), (-1, 2), (7, -2), (0, 5), (3, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_away_div("n", "d").alias("r")).collect()
    for r in got:
        if r["d"] == 0:
            assert r["r"] is None
        else:
            assert r["r"] == _half_away(Fraction(r["n"], r["d"])), r


def test_ratio_rounded_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(10, 160), (-10, 160), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(ratio_rounded(F.col("n") * 100, "d", 1)).collect()]
    assert got == [6.3, -6.3, 12.5]


def test_exact_square_root_rounding(spark):
    rnd = random.Random(11)
    cases = [(rnd.randint(0, 10**12), rnd.randint(1, 10**4)) for _ in range(300)]
    cases += [(k * k + k, 1) for k in range(1, 50)]  # just below a tie
    cases += [((2 * k + 1) ** 2, 4) for k in range(1, 50)]  # exact ties at k + 0.5
    df = spark.createDataFrame(cases, "n long, d long").withColumn("k0", sqrt_estimate("n", "d"))
    got = df.select("n", "d", sqrt_correct("n", "d", "k0").alias("k")).collect()
    for r in got:
        exact = Decimal(r["n"]) / Decimal(r["d"])
        want = int(exact.sqrt(context=None).quantize(Decimal(1), rounding=ROUND_HALF_UP)) if r["n"] else 0
        # decimal's sqrt is correctly rounded to 28 digits; confirm ties with integers
        k = r["k"]
        assert (2 * k - 1) ** 2 * r["d"] <= 4 * r["n"] < (2 * k + 1) ** 2 * r["d"], (r, want)
        assert math.isfinite(k)
