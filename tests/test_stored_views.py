"""Views that follow the fact table from changed quarters alone (all rows are made up for the tests)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from waitlens import tasks
from waitlens.plans import stored_views
from waitlens.plans import views as V
from waitlens.session import workspace
from waitlens.sources.store import SnapshotTable, new_id

from .builders import fact_rows


def bag(df, leave_out=()):
    return Counter(map(tuple, df.select(sorted(c for c in df.columns if c not in leave_out)).collect()))


def made_up_facts() -> list[dict]:
    draw = random.Random(3)
    return [
        {
            "hospital_name": h, "health_authority": a, "procedure_group": p, "fiscal_year_start": y, "quarter_number": q,
            "waiting": draw.choice([None, 5, 20, 70]), "completed": draw.choice([None, 0, 10, 40]),
            "percentile_comp_50th": draw.choice([None, 20.5, 90, 400]), "percentile_comp_90th": draw.choice([None, 100, 500.5]),
        }
        for y in (2018, 2023) for q in (1, 2) for a, h in (("A", "H1"), ("A", "H2"), ("B", "H3"), ("B", "H4"))
        for p in ("Hip", "Eye", "Ear", "Toe", "All Other Procedures")
    ]


@pytest.fixture
def places(spark):
    root = f"{workspace(spark)}/stored-views-{new_id()}"
    return SnapshotTable(spark, f"{root}/facts"), stored_views.StoredViews(spark, f"{root}/views")


def assert_as_if_built_anew(stored, fact):
    for name in V.VIEW_NAMES:
        assert bag(stored.read(name)) == bag(getattr(V, name)(fact)), name


def test_a_stopped_update_leaves_the_old_views(spark, places, monkeypatch):
    facts, stored = places
    facts.replace(fact_rows(spark, [{}]))
    before = stored.update(facts)
    facts.replace(fact_rows(spark, [{}, {"quarter_number": 3}]))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(V, "views_of_sums", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            stored.update(facts)
    assert stored.stand() == before and stored.read("covid_recovery").count() == 1
    stored.update(facts)
    assert stored.read("covid_recovery").count() == 2 and stored.read("hospital_outliers").count() == 2


def test_views_follow_the_current_release(spark, sf0001):
    moved = tasks.incremental_views(spark, sf0001).collect()
    expected = {f"view_{name}": getattr(tasks, name)(spark, sf0001).count() for name in V.VIEW_NAMES}
    assert {r["view_name"]: r["added"] + r["changed"] + r["unchanged"] for r in moved} == expected
