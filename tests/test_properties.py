"""Invariants of the views on the shipped tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from waitlens.operators.cleaning import clean_fact
from waitlens.plans import views as V
from waitlens.sources.releases import ReleaseFolder


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    fact = ReleaseFolder(spark, sf001).fact()
    for view in (V.regional_wait_times, V.hospital_outliers, V.covid_recovery):
        a = _bag(view(fact.repartition(3)))
        b = _bag(view(fact.repartition(13, "hospital_name")))
        assert a == b, view.__name__


def test_anomalous_rows_are_suppressed(spark, sf001):
    fact = ReleaseFolder(spark, sf001).fact()
    assert fact.filter(F.col("anomalous_percentile") & ~F.col("percentile_suppressed")).count() == 0


def test_recovery_totals_equal_fact_totals(spark, sf001):
    fact = ReleaseFolder(spark, sf001).fact()
    v = V.covid_recovery(fact).agg(F.sum("total_waiting"), F.sum("total_completed")).first()
    f = fact.agg(F.sum("waiting"), F.sum("completed")).first()
    assert tuple(v) == tuple(f)


def test_ranks_are_one_to_n_within_each_year(spark, sf001):
    t = V.procedure_volume_trends(ReleaseFolder(spark, sf001).fact())
    per_year = t.groupBy("fiscal_year_start").agg(F.count("*").alias("n"), F.collect_set("rank_by_waiting").alias("r"))
    for row in per_year.collect():
        assert sorted(row["r"]) == list(range(1, row["n"] + 1))


def test_clean_rows_equal_raw_minus_rollups(spark, sf001):
    rf = ReleaseFolder(spark, sf001)
    from waitlens.plans.profiling import sentinel_counts

    raw = rf.rows()
    any_rollup = {r["column_name"]: r["row_count"] for r in sentinel_counts(raw).collect()}["ANY"]
    assert clean_fact(raw).count() == raw.count() - any_rollup


def test_presented_positions_follow_the_order(spark, sf0001):
    v = V.hospital_outliers(ReleaseFolder(spark, sf0001).fact())
    rows = V.presented_positions("hospital_outliers", v).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r["position"])
    keys = [(r["period_sort_key"], r["procedure_group"], -abs(r["z_score_p50"] or 0.0)) for r in ordered]
    assert keys == sorted(keys)
