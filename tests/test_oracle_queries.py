"""Each query against its DuckDB reference SQL on the shipped tables."""

from __future__ import annotations

import pytest

from waitlens import tasks
from waitlens.operators import cleaning
from waitlens.plans import profiling, quality, reports, views

from .conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = {
    "clean_fact": (tasks.clean_fact, cleaning.CLEAN_FACT_SQL),
    "covid_recovery": (tasks.covid_recovery, views.COVID_RECOVERY_SQL),
    "regional_wait_times": (tasks.regional_wait_times, views.REGIONAL_WAIT_TIMES_SQL),
    "procedure_volume_trends": (tasks.procedure_volume_trends, views.PROCEDURE_VOLUME_TRENDS_SQL),
    "volume_buckets": (tasks.volume_buckets, views.VOLUME_BUCKETS_SQL),
    "benchmark_compliance": (tasks.benchmark_compliance, views.BENCHMARK_COMPLIANCE_SQL),
    "procedure_authority_wait_times": (tasks.procedure_authority_wait_times, views.PROCEDURE_AUTHORITY_WAIT_TIMES_SQL),
    "hospital_outliers": (tasks.hospital_outliers, views.HOSPITAL_OUTLIERS_SQL),
    "peer_stats": (tasks.peer_stats, views.PEER_STATS_SQL),
    "profile_shape": (tasks.profile_shape, profiling.PROFILE_SHAPE_SQL),
    "profile_nulls": (tasks.profile_nulls, profiling.PROFILE_NULLS_SQL),
    "profile_numeric": (tasks.profile_numeric, profiling.PROFILE_NUMERIC_SQL),
    "null_alignment": (tasks.null_alignment, profiling.NULL_ALIGNMENT_SQL),
    "anomaly_count": (tasks.anomaly_count, profiling.ANOMALY_COUNT_SQL),
    "sentinel_counts": (tasks.sentinel_counts, profiling.SENTINEL_COUNTS_SQL),
    "zero_activity_count": (tasks.zero_activity_count, profiling.ZERO_ACTIVITY_COUNT_SQL),
    "year_coverage": (tasks.year_coverage, profiling.YEAR_COVERAGE_SQL),
    "category_coverage": (tasks.category_coverage, profiling.CATEGORY_COVERAGE_SQL),
    "suppression_by_year": (tasks.suppression_by_year, profiling.SUPPRESSION_BY_YEAR_SQL),
    "suppression_by_authority": (tasks.suppression_by_authority, profiling.SUPPRESSION_BY_AUTHORITY_SQL),
    "release_profile_report": (tasks.release_profile_report, profiling.RELEASE_PROFILE_REPORT_SQL),
    "headline_kpis": (tasks.headline_kpis, reports.HEADLINE_KPIS_SQL),
    "authority_load": (tasks.authority_load, reports.AUTHORITY_LOAD_SQL),
    "backlog_trend": (tasks.backlog_trend, reports.BACKLOG_TREND_SQL),
    "recovery_series": (tasks.recovery_series, reports.RECOVERY_SERIES_SQL),
    "recovery_vintages": (tasks.recovery_vintages, reports.RECOVERY_VINTAGES_SQL),
    "revision_impact_by_period": (tasks.revision_impact_by_period, reports.REVISION_IMPACT_BY_PERIOD_SQL),
    "release_row_changes": (tasks.release_row_changes, reports.RELEASE_ROW_CHANGES_SQL),
    "reclassified_procedure_candidates": (tasks.reclassified_procedure_candidates, reports.RECLASSIFIED_PROCEDURE_CANDIDATES_SQL),
    "duplicate_keys": (tasks.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "anomalous_rows": (tasks.anomalous_rows, quality.ANOMALOUS_ROWS_SQL),
    "anomaly_diff": (tasks.anomaly_diff, quality.ANOMALY_DIFF_SQL),
    "compare_releases": (tasks.compare_releases, quality.COMPARE_RELEASES_SQL),
    "compare_with_loaded_table": (tasks.compare_with_loaded_table, quality.COMPARE_WITH_LOADED_TABLE_SQL),
    "dimension_drift": (tasks.dimension_drift, quality.DIMENSION_DRIFT_SQL),
    "release_label_check": (tasks.release_label_check, quality.RELEASE_LABEL_CHECK_SQL),
    "authority_recovery": (tasks.authority_recovery, reports.AUTHORITY_RECOVERY_SQL),
    "procedure_wait_trends": (tasks.procedure_wait_trends, reports.PROCEDURE_WAIT_TRENDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, scale, sf001, odd_dir):
    folder = sf001 if scale == "sf0.01" else odd_dir
    fn, sql = CASES[name]
    df = fn(spark, folder)
    expected = rows_of_duck(duck_for(folder), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)
