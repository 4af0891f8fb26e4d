"""Exported operators agree with the forms the views use internally."""

from __future__ import annotations

from pyspark.sql import functions as F

from waitlens.functions.rounding import half_away_div, round_half_away
from waitlens.operators import aggregates as A
from waitlens.plans import views as V
from waitlens.sources.releases import ReleaseFolder


def test_baseline_average_equals_recovery_baseline(spark, sf0001):
    fact = ReleaseFolder(spark, sf0001).fact()
    b = A.baseline_average(A.period_totals(fact), 2018).select(half_away_div("_base_w_sum", "_base_w_n").alias("b")).first()["b"]
    shown = {r["baseline_avg_waiting_2018_19"] for r in V.covid_recovery(fact).collect()}
    assert shown == {None if b is None else float(b)}


def test_high_volume_groups_are_the_top_bucket(spark, sf0001):
    fact = ReleaseFolder(spark, sf0001).fact()
    top = {r[0] for r in V.volume_buckets(fact).filter(F.col("volume_bucket") == 4).select("procedure_group").collect()}
    assert {r[0] for r in V.high_volume_groups(fact).collect()} == top
    assert {r["procedure_group"] for r in V.benchmark_compliance(fact).collect()} <= top


def test_with_position_numbers_rows_in_order(spark, sf0001):
    v = V.covid_recovery(ReleaseFolder(spark, sf0001).fact())
    rows = V.with_position("covid_recovery", v).collect()
    assert [r["position"] for r in sorted(rows, key=lambda r: r["period_sort_key"])] == list(range(1, len(rows) + 1))


def test_round_half_away_on_doubles(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 0.13, -0.13, 2.5, None]
