"""The five views on small hand-computed inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from waitlens.plans import views as V

from .builders import fact_rows


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_recovery_against_baseline(spark):
    fact = fact_rows(
        spark,
        [
            {"fiscal_year_start": 2018, "quarter_number": 1, "waiting": 100, "completed": 50},
            {"fiscal_year_start": 2018, "quarter_number": 2, "waiting": 101, "completed": 50},
            {"fiscal_year_start": 2020, "quarter_number": 1, "waiting": 150, "completed": 10},
            {"fiscal_year_start": 2023, "quarter_number": 1, "waiting": None, "completed": 20},
            {"fiscal_year_start": 2024, "quarter_number": 1, "waiting": 0, "completed": 0},
        ],
    )
    out = _by(V.covid_recovery(fact), "period_sort_key")
    assert {k: (v["completion_rate_pct"], v["waiting_vs_baseline_pct"]) for k, v in out.items()} == {
        20181: (33.3, -0.5),
        20182: (33.1, 0.5),
        20201: (6.3, 49.3),
        20231: (None, None),
        20241: (None, -100.0),
    }
    assert {v["baseline_avg_waiting_2018_19"] for v in out.values()} == {101.0}
    assert {v["baseline_avg_completed_2018_19"] for v in out.values()} == {50.0}
    without = V.covid_recovery(fact.filter(F.col("fiscal_year_start") != 2018)).collect()
    assert len(without) == 3 and all(r["baseline_avg_waiting_2018_19"] is None for r in without)


def test_regional_weighted_means_against_province(spark):
    rows = [
        ("A", 10.0, 20.0, 10),
        ("A", 20.0, 40.0, 30),
        ("B", 40.0, 70.0, 10),
        ("C", 15.0, 30.0, 0),
    ]
    base = [
        {"health_authority": a, "hospital_name": f"H{i}", "percentile_comp_50th": p50, "percentile_comp_90th": p90, "completed": c}
        for i, (a, p50, p90, c) in enumerate(rows)
    ]
    noise = [
        {"health_authority": "A", "percentile_comp_50th": None, "completed": 99},
        {"health_authority": "B", "procedure_group": "All Other Procedures", "percentile_comp_50th": 500.0, "completed": 99},
    ]
    for extra in ([], noise):
        out = _by(V.regional_wait_times(fact_rows(spark, base + extra)), "health_authority")
        a, b, c = out["A"], out["B"], out["C"]
        assert (a["weighted_avg_p50"], a["weighted_avg_p90"]) == (17.5, 35.0)
        assert (a["weighted_avg_p50_weeks"], a["weighted_avg_p90_weeks"]) == (2.5, 5.0)
        assert (a["gap_vs_provincial_p50_days"], a["gap_vs_provincial_p90_days"]) == (-4.5, -7.0)
        assert (b["weighted_avg_p50_weeks"], b["gap_vs_provincial_p50_days"], b["gap_vs_provincial_p90_days"]) == (5.7, 18.0, 28.0)
        assert c["weighted_avg_p50"] is None and c["gap_vs_provincial_p50_days"] is None
        assert (a["provincial_p50"], a["provincial_p90"], a["provincial_p50_weeks"], a["provincial_p90_weeks"]) == (22.0, 42.0, 3.1, 6.0)


def test_trends_match_by_year_and_rank_with_tie_break(spark):
    rows = [
        ("Knee", 2017, 100),
        ("Knee", 2018, 0),
        ("Hip", 2022, 150),
        ("Knee", 2022, 150),
        ("Knee", 2023, 30),
        ("Hip", 2023, None),
    ]
    fact = fact_rows(spark, [{"procedure_group": p, "fiscal_year_start": y, "waiting": w} for p, y, w in rows])
    out = {(r["procedure_group"], r["fiscal_year_start"]): r for r in V.procedure_volume_trends(fact).collect()}
    got = {k: (r["waiting_5yr_ago"], r["waiting_5yr_change_abs"], r["waiting_5yr_change_pct"], r["rank_by_waiting"]) for k, r in out.items()}
    assert got == {
        ("Knee", 2017): (None, None, None, 1),
        ("Knee", 2018): (None, None, None, 1),
        ("Hip", 2022): (None, None, None, 1),
        ("Knee", 2022): (100, 50, 50.0, 2),
        ("Knee", 2023): (0, 30, None, 1),
        ("Hip", 2023): (None, None, None, 2),
    }


def _buckets(spark, totals):
    fact = fact_rows(
        spark, [{"procedure_group": f"P{i}", "waiting": w, "fiscal_year_start": 2023} for i, w in enumerate(totals)]
    )
    return {r["total_waiting"]: r["volume_bucket"] for r in V.volume_buckets(fact).collect()}


def test_volume_buckets(spark):
    assert _buckets(spark, [10, 20, 30, 40, 50]) == {10: 1, 20: 1, 30: 2, 40: 3, 50: 4}
    assert _buckets(spark, [10, 20, 30]) == {10: 1, 20: 2, 30: 3}
    assert _buckets(spark, [10, 20, 30, None]) == {10: 1, 20: 2, 30: 3, None: 4}


def test_compliance_flags(spark):
    cases = [(182.0, 364.0), (182.1, 364.0), (100.0, 364.1), (200.0, None), (None, None)]
    rows = [
        {"procedure_group": "Big", "health_authority": f"A{i}", "percentile_comp_50th": p50, "percentile_comp_90th": p90,
         "completed": 1, "waiting": 1000, "fiscal_year_start": 2023}
        for i, (p50, p90) in enumerate(cases)
    ]
    # P50 NULL rows are suppressed; keep them reportable by carrying the NULL in P90 only.
    rows[-1]["percentile_comp_50th"] = 1.0
    small = [{"procedure_group": f"S{i}", "waiting": i, "fiscal_year_start": 2023} for i in range(3)]
    fact = fact_rows(spark, rows + small).withColumn(
        "percentile_comp_50th",
        F.when(F.col("health_authority") == "A4", F.lit(None).cast("double")).otherwise(F.col("percentile_comp_50th")),
    ).withColumn("percentile_suppressed", F.lit(False))
    out = _by(V.benchmark_compliance(fact), "health_authority")
    got = {k: (v["p50_compliant"], v["p90_compliant"], v["fully_compliant"]) for k, v in out.items()}
    assert got == {
        "A0": (True, True, True),
        "A1": (False, True, False),
        "A2": (True, False, False),
        "A3": (False, None, None),
        "A4": (None, None, None),
    }
    assert {r["p50_threshold_days"] for r in out.values()} == {182}


def _outlier_group(spark, p50s, completed=None):
    completed = completed or [1] * len(p50s)
    rows = [
        {"hospital_name": f"H{i}", "percentile_comp_50th": p, "percentile_comp_90th": p * 2, "completed": c}
        for i, (p, c) in enumerate(zip(p50s, completed))
    ]
    out = V.hospital_outliers(fact_rows(spark, rows)).collect()
    return {r["hospital_name"]: r for r in out}[f"H{len(p50s) - 1}"]


def test_outliers(spark):
    r = _outlier_group(spark, [10, 10, 10, 10, 10, 40])
    assert (r["provincial_avg_p50"], r["provincial_std_p50"], r["z_score_p50"], r["outlier_flag"], r["outlier_direction"]) == (
        15.0, 12.2, 2.04, True, "high")
    r = _outlier_group(spark, [40, 40, 40, 40, 40, 10])
    assert (r["provincial_avg_p50"], r["z_score_p50"], r["outlier_direction"]) == (35.0, -2.04, "low")
    r = _outlier_group(spark, [10, 10, 10, 10, 1000])
    assert (r["provincial_avg_p50"], r["provincial_std_p50"], r["z_score_p50"], r["outlier_flag"]) == (208.0, 442.7, 1.79, False)
    r = _outlier_group(spark, [8.7, 8.7, 8.7])
    assert (r["provincial_avg_p50"], r["provincial_std_p50"], r["z_score_p50"], r["outlier_flag"]) == (8.7, 0.0, None, None)
    r = _outlier_group(spark, [12.0])
    assert (r["provincial_avg_p50"], r["provincial_std_p50"], r["z_score_p50"], r["reporting_hospital_count"]) == (12.0, None, None, 1)
    r = _outlier_group(spark, [10.0, 20.0, 30.0], completed=[1, 1, 0])
    assert r["hospital_p50"] is None and r["z_score_p50"] is None
    assert (r["provincial_avg_p50"], r["provincial_std_p50"], r["reporting_hospital_count"]) == (15.0, 7.1, 2)
