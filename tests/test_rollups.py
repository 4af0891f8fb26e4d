"""Rollup totals against plain versions (all rows are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from waitlens.plans import rollups as RL

from .builders import raw_rows
from .conftest import assert_same_rows, rows_of_spark

ALL = {"HEALTH_AUTHORITY": "All Health Authorities", "HOSPITAL_NAME": "All Facilities", "PROCEDURE_GROUP": "All Procedures"}
DIMENSIONS = list(ALL)


def made_up_release(seed: int) -> tuple[list[dict], dict[tuple, int]]:
    """Rows of a release with rollups, and the true count behind each detail cell."""
    draw, rows, truth = random.Random(seed), [], {}
    cells = [(q, a, f"{a}{h}", p) for q in ("Q1", "Q2", "Q3") for a in "AB" for h in range(2) for p in ("Hip", "Knee", "Eye") if draw.random() < 0.9]
    text = lambda n: "<5" if 0 < n < 5 else draw.choice([str(n), f"{n}.0"])
    for cell in cells:
        truth[cell] = draw.choice([0, 1, 2, 3, 4, 7, 20])
        shown = "n/a" if draw.random() < 0.08 else text(truth[cell])
        rows += [{**dict(zip(["QUARTER", *DIMENSIONS], cell)), "WAITING": shown}] * draw.choice([1, 1, 2])
    kinds = [(True, True, False), (True, False, True), (False, False, False)]  # which dimensions a rollup names
    for quarter in ("Q1", "Q2", "Q3"):
        for kind in kinds:
            for key in sorted({tuple(c[k + 1] for k in range(3) if kind[k]) for c in cells if c[0] == quarter}):
                total = sum(n for c, n in truth.items() if c[0] == quarter and key == tuple(c[k + 1] for k in range(3) if kind[k]))
                total += draw.choice([0] * 12 + [1, 30]) if quarter == "Q3" else 0
                named = iter(key)
                labels = {d: next(named) if kind[k] else ALL[d] for k, d in enumerate(DIMENSIONS)}
                rows.append({"QUARTER": quarter, **labels, "WAITING": text(total)})
    return rows, truth


def covers(rollup: dict, row: dict) -> bool:
    return rollup["QUARTER"] == row["QUARTER"] and all(rollup[d] in (ALL[d], row[d]) for d in DIMENSIONS)


def is_rollup(row: dict) -> bool:
    return any(row[d] == ALL[d] for d in DIMENSIONS)


def span(text: str) -> tuple[float, float]:
    return (1, 4) if text == "<5" else (0, float("inf")) if text == "n/a" else (int(float(text)),) * 2


def plain_bounds(rows: list[dict]) -> dict[tuple, tuple[float, float]]:
    cells = {tuple(r[d] for d in ["QUARTER", *DIMENSIONS]): span(r["WAITING"]) for r in rows if not is_rollup(r)}
    as_row = lambda c: dict(zip(["QUARTER", *DIMENSIONS], c))
    totals = []
    for r in rows:
        if is_rollup(r):
            own = [c for c in cells if covers(r, as_row(c))]
            low, high = span(r["WAITING"])
            if high < float("inf") and sum(cells[c][0] for c in own) <= high and sum(cells[c][1] for c in own) >= low:
                totals.append((low, high, own))
    now, failed, before = dict(cells), set(), None
    while before != now:
        before = dict(now)
        for low, high, own in totals:
            for c in own:
                if c[0] not in failed:
                    others = [now[o] for o in own if o != c]
                    now[c] = max(now[c][0], low - sum(o[1] for o in others)), min(now[c][1], high - sum(o[0] for o in others))
                    if now[c][0] > now[c][1]:
                        failed.add(c[0])
    return {c: cells[c] if c[0] in failed else now[c] for c in cells}


@pytest.mark.parametrize("seed", [1, 2])
def test_bounds_equal_plain_ones_and_hold_the_truth(spark, seed):
    rows, truth = made_up_release(seed)
    bounds, want = plain_bounds(rows), {}
    first = {tuple(r[d] for d in ["QUARTER", *DIMENSIONS]): span(r["WAITING"]) for r in rows if not is_rollup(r)}
    for cell, (low, high) in bounds.items():
        assert cell[0] == "Q3" or low <= truth[cell] <= high
        hidden = first[cell][0] != first[cell][1]
        held = want.setdefault(cell[:2], [0, 0, 0, 0])
        for k, x in enumerate((hidden, hidden and low == high, low, high)):
            held[k] += x
    got = RL.masked_count_bounds(raw_rows(spark, rows)).filter("measure = 'waiting'").collect()
    assert {(r["quarter"], r["health_authority"]): list(r)[4:] for r in got} == {k: [*v[:3], None if v[3] == float("inf") else v[3]] for k, v in want.items()}
    assert sum(v[1] for v in want.values()) > 0


def test_reconciliation(spark):
    rows, _ = made_up_release(3)
    rows += [{"QUARTER": "Q1", **ALL, "HEALTH_AUTHORITY": "Closed", "WAITING": "3"}, {"QUARTER": "Q1", **ALL, "WAITING": "<5"}]
    detail = {tuple(r.items()) for r in rows if not is_rollup(r)}
    detail = {(*(r[d] for d in ["QUARTER", *DIMENSIONS]), span(r["WAITING"])) for r in map(dict, detail)}
    want = set()
    for r in filter(is_rollup, rows):
        own = [c[4] for c in detail if covers(r, dict(zip(["QUARTER", *DIMENSIONS], c)))]
        unknown = sum(high == float("inf") for _, high in own)
        low, high = sum(x for x, _ in own), sum(x for _, x in own if x < float("inf"))
        count = None if r["WAITING"] == "<5" else int(float(r["WAITING"]))
        verdict = "unknown" if count is None or unknown else "below" if count < low else "above" if count > high else "agrees"
        want.add(("2023/24", r["QUARTER"], *(r[d] for d in DIMENSIONS), "waiting", count, low, high, unknown, verdict))
    got = RL.reconcile_rollups(raw_rows(spark, rows)).filter("measure = 'waiting'")
    assert_same_rows(rows_of_spark(got), sorted(want, key=str))
    assert {w[-1] for w in want} >= {"agrees", "unknown", "above"}


def test_a_release_without_rollups_has_nothing_to_reconcile(spark):
    raw = raw_rows(spark, [{"WAITING": "<5", "COMPLETED": "7"}])
    assert RL.reconcile_rollups(raw).count() == 0
    assert {tuple(r)[3:] for r in RL.masked_count_bounds(raw).collect()} == {("waiting", 1, 0, 1, 4), ("completed", 0, 0, 7, 7)}
