"""Explanations of regional waits and histories across releases, worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from waitlens.plans import continuity as C
from waitlens.plans import regional as R

from .builders import fact_rows


def test_coverage_counts_what_has_weight_in_the_average(spark):
    rows = [{"completed": 6}, {"percentile_comp_50th": None, "completed": 2, "waiting": 30}, {"completed": None}, {"procedure_group": "All Other Procedures"}]
    assert [tuple(r)[1:] for r in R.regional_average_coverage(fact_rows(spark, rows)).collect()] == [(20231, 3, 1, pytest.approx(1 / 3), 8, 6, 0.75, 50, 10, 0.2, 1)]


def test_mix_adjustment_explains_waits_by_procedures(spark):
    rows = [
        {"health_authority": a, "procedure_group": p, "completed": n, "percentile_comp_50th": d}
        for a, p, n, d in [("A", "Slow", 9, 100), ("A", "Fast", 1, 10), ("B", "Slow", 1, 100), ("B", "Fast", 9, 10)]
    ]
    got = {r["health_authority"]: tuple(r)[2:] for r in R.mix_adjusted_regional_waits(fact_rows(spark, rows)).collect()}
    assert got == {"A": pytest.approx((10, 91, 91, 1, 55, 55)), "B": pytest.approx((10, 19, 19, 1, 55, 55))}


def test_effects_add_up_to_the_change_across_the_year_end(spark):
    rows = [
        {"hospital_name": h, "fiscal_year_start": y, "quarter_number": q, "completed": n, "percentile_comp_50th": d}
        for h, y, q, n, d in [("A", 2023, 4, 5, 10), ("B", 2023, 4, 5, 30), ("A", 2024, 1, 6, 20), ("C", 2024, 1, 2, 60), ("A", 2024, 3, 1, 1)]
    ]
    got = {r["hospital_name"]: r for r in R.wait_change_drivers(fact_rows(spark, rows)).collect()}
    assert set(got) == {"A", "B", "C"} and {r["period_sort_key"] for r in got.values()} == {20241}
    assert sum(r["wait_effect"] + r["mix_effect"] for r in got.values()) == pytest.approx(30 - 20)
    assert (got["A"]["wait_effect"], got["A"]["mix_effect"]) == pytest.approx((7.5, -2.5))
    assert (got["C"]["old_wait"], got["C"]["old_share"], got["C"]["wait_effect"]) == (None, 0, 0)


def test_flow_leaves_out_new_facilities_and_contested_cells(spark):
    first = [{"hospital_name": h, "waiting": 10} for h in "AAB"]
    later = [{"hospital_name": "A", "waiting": 14, "completed": 5}, {"hospital_name": "B", "waiting": 1}, {"hospital_name": "B", "waiting": 2}, {"hospital_name": "New", "waiting": 99}]
    fact = fact_rows(spark, first + [{**r, "quarter_number": 2} for r in later])
    assert [tuple(r)[1:] for r in R.waiting_list_flow(fact).collect()] == [(20232, 3, 1, 10, 5, 14, 9, 2.8)]


def test_a_renamed_hospital_is_found_by_its_history(spark):
    history = [{"quarter_number": q, "waiting": w} for q, w in ((1, 3), (2, None), (3, 8))]
    prior = fact_rows(spark, [{**r, "hospital_name": "Old"} for r in history] + [{"hospital_name": "Closed", "waiting": 77}, {"hospital_name": "Kept"}])
    new = fact_rows(spark, [{**r, "hospital_name": "Renamed"} for r in history[:2]] + [{"hospital_name": "Kept"}])
    got = {r["old_hospital"]: tuple(r)[3:] for r in C.renamed_hospitals(prior, new).collect()}
    assert got == {"Old": ("Renamed", 3, 2, 2, pytest.approx(2 / 3)), "Closed": (None, 1, None, 0, 0.0)}


def test_a_fact_that_returns_has_two_versions(spark):
    days = [datetime(2024, 1, d) for d in (1, 2, 3)]
    held = [({"waiting": None}, 0), ({"waiting": None}, 0), ({"waiting": None}, 2), ({"waiting": 5}, 0), ({"waiting": 5}, 1)]
    versions = None
    for row, release in held:
        part = fact_rows(spark, [row]).withColumn("release", F.lit(release))
        versions = part if versions is None else versions.union(part)
    got = {(r["waiting"], r["valid_from"], r["valid_to"]) for r in C.fact_version_history(versions, days).collect()}
    assert got == {(None, days[0], days[1]), (None, days[2], None), (5, days[0], days[2])}


def test_history_of_very_many_releases_is_kept_as_bits(spark):
    held, days = [0, 1, 62, 63, 64, 129], [datetime(2000 + k // 12, k % 12 + 1, 1) for k in range(130)]
    rows = fact_rows(spark, [{"waiting": 7}]).select(*C.NATURAL_KEY, *C.MEASURES)
    versions = rows.crossJoin(spark.createDataFrame([(k,) for k in held * 2], "release int"))
    found = C.fact_version_history(versions, days)
    assert "collect_set" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r)[-2:] for r in found.collect()} == {(days[0], days[2]), (days[62], days[65]), (days[129], None)}
