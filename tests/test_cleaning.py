"""Cleaning rules on hand-made raw rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from waitlens.operators.cleaning import clean_fact

from .builders import raw_rows


def _one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def test_trimmed_labels_float_noise_and_half_even(spark):
    r = _one(
        clean_fact(
            raw_rows(
                spark,
                [{"FISCAL_YEAR": " 2023/24", "QUARTER": "Q3 ", "WAITING": "120", "COMPLETED": "40",
                  "PERCENTILE_COMP_50TH": "17.899999999999999", "PERCENTILE_COMP_90TH": "60.25"}],
            )
        )
    )
    assert r["period_sort_key"] == 20233
    assert (r["percentile_comp_50th"], r["percentile_comp_90th"]) == (17.9, 60.2)
    assert not (r["percentile_suppressed"] or r["anomalous_percentile"] or r["covid_flag"] or r["provisional_flag"])


@pytest.mark.parametrize(
    "override",
    [
        {"HOSPITAL_NAME": "All Facilities "},
        {"PROCEDURE_GROUP": "All Procedures"},
        {"HEALTH_AUTHORITY": " All Health Authorities"},
    ],
)
def test_rollup_rows_are_dropped(spark, override):
    assert clean_fact(raw_rows(spark, [override])).count() == 0


def test_masked_counts_are_null_and_not_anomalous(spark):
    r = _one(clean_fact(raw_rows(spark, [{"FISCAL_YEAR": "2020/21", "WAITING": "<5", "COMPLETED": "<5",
                                            "PERCENTILE_COMP_50TH": None, "PERCENTILE_COMP_90TH": None}])))
    assert r["waiting"] is None and r["completed"] is None
    assert r["percentile_suppressed"] and not r["anomalous_percentile"] and r["covid_flag"]


def test_completed_without_median_is_anomalous(spark):
    r = _one(clean_fact(raw_rows(spark, [{"FISCAL_YEAR": "2019/20", "QUARTER": "Q4", "WAITING": "9", "COMPLETED": "7",
                                            "PERCENTILE_COMP_50TH": None, "PERCENTILE_COMP_90TH": None}])))
    assert r["percentile_suppressed"] and r["anomalous_percentile"] and not r["covid_flag"]


def test_unicode_padding_nan_and_zero_activity(spark):
    r = _one(clean_fact(raw_rows(spark, [{"FISCAL_YEAR": "2021/22", "QUARTER": "Q2", "HOSPITAL_NAME": "\tGeneral Hospital ",
                                            "WAITING": "0", "COMPLETED": "0", "PERCENTILE_COMP_50TH": "NaN",
                                            "PERCENTILE_COMP_90TH": None}])))
    assert r["hospital_name"] == "General Hospital"
    assert r["percentile_comp_50th"] is None and r["percentile_suppressed"] and not r["anomalous_percentile"]
    assert r["covid_flag"] and r["waiting"] == 0


def test_residual_kept_odd_counts_and_provisional(spark):
    r = _one(clean_fact(raw_rows(spark, [{"FISCAL_YEAR": "2024/25", "PROCEDURE_GROUP": "All Other Procedures",
                                            "HOSPITAL_NAME": "Hôpital d'Été", "WAITING": "5d", "COMPLETED": "12.0",
                                            "PERCENTILE_COMP_50TH": "0.25", "PERCENTILE_COMP_90TH": "8.25"}])))
    assert (r["waiting"], r["completed"]) == (None, 12)
    assert (r["percentile_comp_50th"], r["percentile_comp_90th"]) == (0.2, 8.2)
    assert r["provisional_flag"] and r["hospital_name"] == "Hôpital d'Été"


def test_null_label_becomes_nan_text(spark):
    r = _one(clean_fact(raw_rows(spark, [{"HOSPITAL_NAME": None}])))
    assert r["hospital_name"] == "nan"


@pytest.mark.parametrize(
    "override",
    [{"QUARTER": "Q5"}, {"FISCAL_YEAR": "FY23/24"}, {"WAITING": "12.5", "COMPLETED": "1"}],
)
def test_malformed_rows_fail_the_job(spark, override):
    with pytest.raises(PySparkException):
        clean_fact(raw_rows(spark, [override])).collect()


def test_malformed_rollup_rows_do_not_fail(spark):
    df = raw_rows(spark, [{"QUARTER": "Q5", "HOSPITAL_NAME": "All Facilities"}, {}])
    assert clean_fact(df).count() == 1


def test_adding_rollup_rows_changes_nothing(spark):
    base = raw_rows(spark, [{"WAITING": str(i)} for i in range(5)])
    rollups = raw_rows(spark, [{"HOSPITAL_NAME": "All Facilities", "WAITING": "999"}, {"PROCEDURE_GROUP": " All Procedures"}])
    a = sorted(clean_fact(base).collect())
    b = sorted(clean_fact(base.unionByName(rollups)).collect())
    assert a == b


def test_repeated_rows_stay_repeated(spark):
    df = raw_rows(spark, [{}, {}, {"WAITING": "3"}])
    assert clean_fact(df).count() == 3
    assert clean_fact(df).filter(F.col("waiting") == 10).count() == 2
