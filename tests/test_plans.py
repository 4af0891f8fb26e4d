"""Physical plans: what is pushed down, broadcast, shuffled and kept JVM-side."""

from __future__ import annotations

from waitlens.operators.cleaning import clean_fact
from waitlens.plans import views as V
from waitlens.sources.releases import ReleaseFolder, rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage_with_pushed_file_filter(spark, sf001):
    rf = ReleaseFolder(spark, sf001)
    plan = _plan(clean_fact(rows_of(rf.raw, rf.current)))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file," in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cleaning_prunes_columns_for_a_narrow_query(spark, sf001):
    rf = ReleaseFolder(spark, sf001)
    plan = _plan(clean_fact(rows_of(rf.raw, rf.current)).select("waiting"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PERCENTILE_COMP_90TH" not in scan and "COMPLETED" not in scan


def test_outlier_statistics_are_broadcast(spark, sf001):
    fact = ReleaseFolder(spark, sf001).fact()
    plan = _plan(V.hospital_outliers(fact))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_regional_view_reads_the_fact_rows_once(spark, sf001):
    fact = ReleaseFolder(spark, sf001).fact()
    plan = _plan(V.regional_wait_times(fact))
    assert plan.count("FileScan parquet") == 1


def test_trends_view_reads_the_fact_rows_once(spark, sf001):
    fact = ReleaseFolder(spark, sf001).fact()
    plan = _plan(V.procedure_volume_trends(fact))
    assert plan.count("FileScan parquet") == 1


def test_high_volume_list_is_broadcast(spark, sf001):
    fact = ReleaseFolder(spark, sf001).fact()
    plan = _plan(V.benchmark_compliance(fact))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
