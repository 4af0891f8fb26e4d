"""Release checks on hand-made rows, and the accuracy of the approximate profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from waitlens.operators.cleaning import clean_fact
from waitlens.plans import profiling as P
from waitlens.plans import quality as Q
from waitlens.sources.releases import ReleaseFolder

from .builders import fact_rows, raw_rows


def test_check_schema_reports_moved_added_and_missing(spark):
    raw = raw_rows(spark, [{}])
    cols = [c for c in raw.columns if c != "source_file"]
    cols[5], cols[6] = cols[6], cols[5]
    odd = raw.select("source_file", *cols).withColumnRenamed("PERCENTILE_COMP_90TH", "P90").withColumn("NOTE", F.lit("x"))
    got = {r["column_name"]: (r["expected_position"], r["actual_position"], r["status"]) for r in Q.check_schema(odd).collect()}
    assert got["WAITING"] == (6, 7, "moved") and got["COMPLETED"] == (7, 6, "moved")
    assert got["PERCENTILE_COMP_90TH"] == (9, None, "missing")
    assert got["P90"] == (None, 9, "added") and got["NOTE"] == (None, 10, "added")
    assert got["FISCAL_YEAR"] == (1, 1, "ok")


def test_release_precheck_gates(spark):
    old = raw_rows(spark, [{"HOSPITAL_NAME": "Old Hospital"}, {"HOSPITAL_NAME": "Kept Hospital"}])
    new = raw_rows(
        spark,
        [
            {"HOSPITAL_NAME": "Kept Hospital "},
            {"HOSPITAL_NAME": "New Hospital", "PROCEDURE_GROUP": "All Other Surgery"},
            {"QUARTER": "Q5", "HOSPITAL_NAME": "Kept Hospital"},
        ],
    )
    got = {r["check_name"]: (r["observed"], r["status"]) for r in Q.release_precheck(old, new).collect()}
    assert got["schema"] == (0, "PASS")
    assert got["bad_label_rows"] == (1, "FAIL")
    assert got["new_all_labels"] == (1, "FAIL")
    assert got["new_hospitals"] == (1, "WARN") and got["removed_hospitals"] == (1, "WARN")
    assert got["new_procedures"] == (1, "WARN") and got["new_authorities"] == (0, "PASS")


def test_validate_load_flags_sentinels_and_duplicates(spark):
    fact = fact_rows(spark, [{"fiscal_year_start": 2010 + i % 16, "hospital_name": f"H{i}"} for i in range(32)])
    got = {r["check_name"]: r["status"] for r in Q.validate_load(fact, fact).collect()}
    assert got["row_count"] == "PASS" and got["fiscal_year_count"] == "PASS"
    assert got["no_sentinels"] == "PASS" and got["duplicate_keys"] == "PASS"
    bad = fact.unionByName(fact.limit(1)).unionByName(fact.limit(1).withColumn("hospital_name", F.lit("All Facilities")))
    got = {r["check_name"]: r["status"] for r in Q.validate_load(fact, bad).collect()}
    assert got["row_count"] == "FAIL" and got["no_sentinels"] == "FAIL" and got["duplicate_keys"] == "WARN"


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    rf = ReleaseFolder(spark, sf001)
    approx = {(r["source_file"], r["column_name"]): r["approx_distinct"] for r in P.category_coverage_approx(rf.raw).collect()}
    for (f, c), a in approx.items():
        exact = rf.raw.filter(F.col("source_file") == f).select(F.count_distinct(P.strip_unicode(c))).first()[0]
        assert abs(a - exact) <= 0.05 * exact, (f, c, a, exact)


def test_approximate_median_rank_within_one_percent(spark, sf001):
    raw = ReleaseFolder(spark, sf001).rows()
    approx = {r["column_name"]: r for r in P.profile_numeric_approx(raw).collect()}
    exact = {r["column_name"]: r for r in P.profile_numeric(raw).collect()}
    for c, r in approx.items():
        v = P.plain_number_value(c)
        n = r["non_null"]
        below, upto = raw.select(F.count_if(v < r["median_value"]), F.count_if(v <= r["median_value"])).first()
        middle = (n + 1) / 2
        assert below + 1 - 0.01 * n <= middle <= upto + 0.01 * n, (c, below, upto, n)
        assert abs(r["mean_value"] - exact[c]["mean_value"]) <= 1e-9 * abs(exact[c]["mean_value"])
        assert (r["min_value"], r["max_value"], r["negatives"]) == (exact[c]["min_value"], exact[c]["max_value"], exact[c]["negatives"])


def test_clean_counts_match_raw_minus_sentinels_on_odd_rows(spark, odd_dir):
    rf = ReleaseFolder(spark, odd_dir)
    raw = rf.rows()
    rollups = raw.filter(P.is_rollup()).count()
    assert clean_fact(raw).count() == raw.count() - rollups


def test_renamed_column_of_a_table_folder_is_reported_and_stops_the_refresh(spark, sf0001, tmp_path):
    import pytest

    from waitlens import tasks

    folder = str(tmp_path / "tables")
    for name in ("release_rows", "release_files", "loaded_facts"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.withColumnRenamed("WAITING", "ON_LIST").write.parquet(f"{folder}/{name}.parquet")
    status = {r["column_name"]: r["status"] for r in tasks.check_schema(spark, folder).collect()}
    assert status["WAITING"] == "missing" and status["ON_LIST"] == "added"
    with pytest.raises(Exception):
        tasks.refresh_fact_table(spark, folder)
    assert not tasks.fact_store(spark, folder).exists()
