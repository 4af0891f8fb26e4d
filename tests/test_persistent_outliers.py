"""Outlier persistence against a brute-force count of runs."""

from __future__ import annotations

import random

from waitlens.plans.reports import persistent_outliers


def _brute(rows):
    out = {}
    by_key = {}
    for h, a, p, k, z, d in rows:
        if z is None:
            continue
        by_key.setdefault((h, a, p), []).append((k, d))
    for key, items in by_key.items():
        items.sort()
        best = run = 0
        prev = None
        for _, d in items:
            run = run + 1 if d == prev and d != "within_range" else (1 if d != "within_range" else 0)
            prev = d
            best = max(best, run)
        out[key] = (len(items), sum(d == "high" for _, d in items), sum(d == "low" for _, d in items), best)
    return out


def test_runs_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for h in range(6):
        for k in range(20):
            key = 20100 + (k // 4) * 10 + k % 4 + 1
            z = None if rnd.random() < 0.15 else rnd.choice([2.5, -2.5, 0.3])
            d = None if z is None else ("high" if z > 2 else "low" if z < -2 else "within_range")
            rows.append((f"H{h}", "North", "Knee" if h % 2 else "Hip", key, z, d))
    schema = "hospital_name string, health_authority string, procedure_group string, period_sort_key int, z_score_p50 double, outlier_direction string"
    got = {
        (r["hospital_name"], r["health_authority"], r["procedure_group"]): (
            r["scored_quarters"], r["high_quarters"], r["low_quarters"], r["longest_flagged_run"])
        for r in persistent_outliers(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == _brute(rows)
