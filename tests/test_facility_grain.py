"""Steps that handle every row or facility: exact scores, and plans that the JVM can compile."""

from __future__ import annotations

import contextlib
import io
import random
import re
from fractions import Fraction

from waitlens.functions.rounding import half_away_div, half_away_div_long
from waitlens.operators.cleaning import clean_fact
from waitlens.plans import reports as R
from waitlens.plans import views as V

from .builders import fact_rows, raw_rows

#: Bytes of the longest method that the JVM compiles; longer ones are interpreted, several times slower.
COMPILED = 8000


def _longest_method(spark, df) -> int:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue()))


def test_generated_methods_are_compiled(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the whole plan is generated before it runs
    try:
        fact = clean_fact(raw_rows(spark, [{}, {"HOSPITAL_NAME": "Lakeside Hospital"}]))
        assert _longest_method(spark, V.hospital_summary(fact)) < COMPILED
        assert _longest_method(spark, V.hospital_outliers(fact)) < COMPILED
        assert _longest_method(spark, R.late_reported_rows(fact, fact)) < COMPILED
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_bigint_division_rounds_like_decimals(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(-60, 60), rnd.randint(-8, 8)) for _ in range(400)] + [(None, 3), (3, None), (4 * 10**18, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for r in df.select("*", half_away_div("n", "d").alias("a"), half_away_div_long("n", "d").alias("b")).collect():
        assert r["a"] == r["b"], r


def test_scores_are_rounded_on_exact_values(spark):
    rnd = random.Random(11)
    groups = {f"P{k}": [rnd.randint(1, 12) for _ in range(rnd.randint(1, 9))] for k in range(60)}
    # The first hospital of each has a z-score halfway between two hundredths, such as 0.625.
    groups |= {"tie": [47, 60, 30, 22, 26], "turned tie": [53, 40, 70, 78, 74], "other tie": [24, 4, 17, 48, 25, 41, 30, 51]}
    rows = [{"procedure_group": p, "hospital_name": f"H{k}", "percentile_comp_50th": h / 10} for p, hs in groups.items() for k, h in enumerate(hs)]
    for r in V.hospital_outliers(fact_rows(spark, rows)).collect():
        hs = groups[r["procedure_group"]]
        n, mean = len(hs), Fraction(sum(hs), len(hs))
        squares = sum((h - mean) ** 2 for h in hs)
        if n < 2 or not squares:
            assert r["z_score_p50"] is None
            continue
        dev = hs[int(r["hospital_name"][1:])] - mean
        square, k = dev**2 * (n - 1) / squares * 10000, 0
        while Fraction(2 * k + 1, 2) ** 2 <= square:
            k += 1
        assert r["z_score_p50"] == (-k if dev < 0 else k) / 100, r
