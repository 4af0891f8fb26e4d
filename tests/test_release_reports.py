"""Reports on releases against values worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations
from waitlens.plans import quality as Q
from waitlens.plans import reports as R
from waitlens.sources.releases import ReleaseFolder

from .builders import fact_rows


def _hospitals(spark, medians):
    return fact_rows(spark, [{"hospital_name": f"H{i}", "percentile_comp_50th": m} for i, m in enumerate(medians)])


def test_outlier_changes_score_each_release_among_its_own_peers(spark):
    prior = _hospitals(spark, [10, 12, 10, 12, 10, 12])  # H5: (12 - 11) / 1.095
    new = _hospitals(spark, [10, 10, 10, 10, 10, 20])  # H5: (20 - 11.67) / 4.08
    rows = [tuple(r) for r in R.outlier_changes(prior, new).collect()]
    assert rows == [("H5", "North Health Authority", "Knee Arthroplasty", 20231, "within_range", "high", 0.91, 2.04)]


def test_gap_ranking_puts_the_longest_wait_first_and_unknown_gaps_last(spark):
    rows = [("A", "2023/24", "Q1", 10.0, 3.0), ("B", "2023/24", "Q1", 9.0, 3.0), ("A", "2023/24", "Q2", 9.0, 7.0), ("C", "2023/24", "Q1", None, None), ("C", "2022/23", "Q1", 50.0, 99.0)]
    regional = spark.createDataFrame(rows, "health_authority string, fiscal_year string, quarter string, weighted_avg_p50 double, gap_vs_provincial_p50_days double")
    got = {r["position"]: (r["health_authority"], r["quarter"]) for r in R.regional_gap_ranking(regional).collect()}
    assert got == {1: ("A", "Q2"), 2: ("A", "Q1"), 3: ("B", "Q1"), 4: ("C", "Q1")}


def test_screen_keeps_rows_above_the_floor_only(spark):
    rows = spark.createDataFrame([(49,), (50,), (51,), (None,)], "total_waiting long")
    assert [r[0] for r in R.screened_outliers(rows, 50).collect()] == [51]


def test_anomaly_changes_keep_repeated_rows(spark):
    odd = {"percentile_comp_50th": None, "completed": 3}
    old = fact_rows(spark, [odd, {**odd, "hospital_name": "Gone"}])
    new = fact_rows(spark, [odd, odd, odd, {"hospital_name": "Fine"}])
    got = sorted((r["hospital_name"], r["change"]) for r in Q.anomaly_diff(old, new).collect())
    assert got == [("General Hospital", "added"), ("General Hospital", "added"), ("Gone", "resolved")]


def test_reporting_gaps_cross_the_year_end(spark):
    quarters = [("A", 2023, 3), ("A", 2023, 3), ("A", 2024, 2), ("B", 2023, 4), ("B", 2024, 1)]
    fact = fact_rows(spark, [{"hospital_name": h, "fiscal_year_start": y, "quarter_number": q, "waiting": None} for h, y, q in quarters])
    got = {r["hospital_name"]: tuple(r)[3:] for r in R.facility_reporting_gaps(fact).collect()}
    assert got == {"A": (20233, 20242, 2, 2, [20234, 20241], False), "B": (20234, 20241, 2, 0, [], True)}


def test_late_rows_are_told_from_revisions_and_new_labels(spark):
    prior = fact_rows(spark, [{"hospital_name": "A"}, {"hospital_name": "B"}, {"hospital_name": "C", "quarter_number": 2}])
    new = fact_rows(
        spark,
        [
            {"hospital_name": "A"},  # unchanged, twice
            {"hospital_name": "A"},
            {"hospital_name": "B", "waiting": None},  # revised
            {"hospital_name": "C", "waiting": 7},  # late: C is known from another quarter
            {"hospital_name": "D"},  # a new hospital
            {"hospital_name": "A", "procedure_group": "New Group"},
            {"hospital_name": "A", "quarter_number": 3},  # not covered before
        ],
    )
    assert [tuple(r) for r in R.late_reported_rows(prior, new).collect()] == [(20231, 6, 1, 2, 1, 2, 7)]


def test_the_current_release_is_cleaned_without_a_shuffle(spark, sf0001):
    plan = ReleaseFolder(spark, sf0001).fact()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
