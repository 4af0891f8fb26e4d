"""The wait forecast and the database of published tables (all rows are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from waitlens.plans import forecasts

from .builders import fact_rows


def noisy_waits() -> list[dict]:
    draw, rows = random.Random(1), []
    for a in "ABCD":
        for p, usual in (("Hip", 200), ("Eye", 40)):
            for k in range(24):
                rows.append({"health_authority": a, "procedure_group": p, "fiscal_year_start": 2018 + k // 4, "quarter_number": k % 4 + 1, "percentile_comp_50th": usual + draw.randint(-30, 30)})
    return rows


def test_forecasts_beat_the_last_value_and_see_no_later_rows(spark):
    rows = noisy_waits()
    key = ["procedure_group", "health_authority", "period_sort_key"]
    got = forecasts.wait_breach_forecast(fact_rows(spark, rows)).toPandas().set_index(key)
    assert sorted(got.index.unique("period_sort_key")) == [20231, 20232, 20233, 20234, 20241] and len(got) == 40
    known = got.dropna(subset="actual_p50")
    assert len(known) == 32
    assert (known.forecast_p50 - known.actual_p50).abs().sum() <= 0.95 * (known.previous_p50 - known.actual_p50).abs().sum()
    later = [{**r, "percentile_comp_50th": 999} if (r["fiscal_year_start"], r["quarter_number"]) >= (2023, 3) else r for r in rows]
    changed = forecasts.wait_breach_forecast(fact_rows(spark, later)).toPandas().set_index(key)
    for period in (20231, 20232, 20233):
        both = [x.xs(period, level="period_sort_key").forecast_p50.sort_index() for x in (got, changed)]
        assert both[0].tolist() == pytest.approx(both[1].tolist())


def test_a_series_with_a_single_value_keeps_it(spark):
    got = forecasts.wait_breach_forecast(fact_rows(spark, [{"percentile_comp_50th": 190}])).collect()
    assert [tuple(r)[2:] for r in got] == [(20232, 190.0, None, 190.0, True)]
