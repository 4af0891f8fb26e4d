"""Validation of releases and loads, and comparison of releases.

Comparisons between two fact tables aggregate each side first and join the
aggregates; joins on the natural key reuse the hash partitioning of those
aggregates, so each side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import sqlref as SQ
from ..config import DEFAULT, Params
from ..functions.calendar import is_valid_quarter_label, is_valid_year_label
from ..functions.text import begins_with_all, has_fraction, strip_unicode
from ..operators.cleaning import is_rollup
from ..schema import FACT_COLUMNS, NATURAL_KEY, RAW_COLUMNS, RAW_SCHEMA, SOURCE_FILE

SCHEMA_CHECK_TYPE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_position", T.IntegerType()),
        T.StructField("actual_position", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)


def single_row(df: DataFrame) -> dict:
    """The one row of a global aggregate, as a dict (a handful of numbers)."""
    row = df.first()
    return row.asDict() if row is not None else {}


def schema_differences(columns: list[str], expected: tuple[str, ...] = RAW_COLUMNS) -> list[tuple]:
    """(name, expected_position, actual_position, status) for every name in either list."""
    actual = [c for c in columns if c != SOURCE_FILE]
    out = []
    for name in list(expected) + [c for c in actual if c not in expected]:
        e = expected.index(name) + 1 if name in expected else None
        a = actual.index(name) + 1 if name in actual else None
        status = "missing" if a is None else "added" if e is None else "moved" if a != e else "ok"
        out.append((name, e, a, status))
    return out


def check_schema(raw: DataFrame) -> DataFrame:
    """Added, missing or moved raw columns against the nine-column release layout.

    Works on the schema alone; no rows are read.
    """
    return raw.sparkSession.createDataFrame(schema_differences(raw.columns), SCHEMA_CHECK_TYPE)


def duplicate_keys(fact: DataFrame) -> DataFrame:
    """Natural keys held by more than one row, with how many distinct rows.

    Two partial aggregates: full rows first (exact repeats collapse inside
    each task), then keys.
    """
    per_row = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(*NATURAL_KEY).agg(
        F.sum("_c").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("row_count") > 1)


def anomalous_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with completed cases but a suppressed median."""
    return fact.filter(F.col("anomalous_percentile")).select(
        *NATURAL_KEY, "period_sort_key", "completed", "percentile_comp_50th"
    )


ANOMALY_KEY = (*NATURAL_KEY, "completed")


def anomaly_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Anomalous rows added or resolved, as multiset differences.

    One signed count per distinct row gives both directions from one pass
    over each side.
    """

    def signed(fact: DataFrame, sign: int) -> DataFrame:
        return fact.filter("anomalous_percentile").select(*ANOMALY_KEY, F.lit(sign).cast("long").alias("_n"))

    more = signed(new, 1).unionByName(signed(old, -1)).groupBy(*ANOMALY_KEY).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    change = F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("resolved"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n")))
    return more.select(*ANOMALY_KEY, change.alias("change"), copies.alias("_copy")).drop("_copy")


def release_metrics(fact: DataFrame) -> DataFrame:
    """One row of release metrics: rows, P50 NULL rate, anomalies and the
    waiting total of the latest quarter, from one per-period aggregate."""
    per_period = fact.groupBy("period_sort_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("percentile_suppressed")).alias("_supp"),
        F.count_if(F.col("anomalous_percentile")).alias("_anom"),
        F.sum("waiting").alias("_wait"),
    )
    return per_period.agg(
        F.sum("_rows").cast("double").alias("rows"),
        (F.sum("_supp") * 100.0 / F.sum("_rows")).alias("p50_null_rate_pct"),
        F.sum("_anom").cast("double").alias("anomalous_rows"),
        F.max_by("_wait", "period_sort_key").cast("double").alias("latest_quarter_waiting"),
    )


METRICS = ("rows", "p50_null_rate_pct", "anomalous_rows", "latest_quarter_waiting")


def compare_releases(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Prior and new value and their difference for each release metric."""

    def long_form(df: DataFrame, name: str) -> DataFrame:
        m = release_metrics(df)
        structs = [F.struct(F.lit(k).alias("metric"), F.col(k).alias(name)) for k in METRICS]
        return m.select(F.explode(F.array(*structs)).alias("_m")).select("_m.*")

    p = long_form(prior, "prior_value")
    n = long_form(new, "new_value")
    return p.join(n, "metric", "full_outer").select(
        "metric", "prior_value", "new_value", (F.col("new_value") - F.col("prior_value")).alias("delta")
    )


def _dimension_values(raw: DataFrame) -> DataFrame:
    cols = ("HEALTH_AUTHORITY", "HOSPITAL_NAME", "PROCEDURE_GROUP")
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), strip_unicode(c).alias("value")) for c in cols])).alias("_l")
    ).select("_l.*")
    return stacked.filter(F.col("value").isNotNull()).distinct()


def dimension_drift(old_rows: DataFrame, new_rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Authorities, hospitals and procedures present in one release only."""
    o = _dimension_values(old_rows)
    n = _dimension_values(new_rows)
    added = n.join(o, ["column_name", "value"], "left_anti").withColumn("change", F.lit("added"))
    removed = o.join(n, ["column_name", "value"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).withColumn("all_label", begins_with_all("value", params.all_prefix))


def bad_row_reasons(params: Params = DEFAULT) -> Column:
    """Array of the reasons a raw row would make cleaning fail (may be empty)."""
    year = strip_unicode("FISCAL_YEAR")
    quarter = strip_unicode("QUARTER")
    return F.filter(
        F.array(
            F.when(~is_valid_year_label(year), F.lit("fiscal_year")),
            F.when(~is_valid_quarter_label(quarter), F.lit("quarter")),
            F.when(has_fraction("WAITING"), F.lit("waiting")),
            F.when(has_fraction("COMPLETED"), F.lit("completed")),
        ),
        lambda r: r.isNotNull(),
    )


def bad_rows(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per checked raw row and failed check; rollup rows are not checked."""
    cols = [f.name for f in RAW_SCHEMA.fields]
    checked = raw.filter(~is_rollup(params=params))
    return checked.select(*cols, F.explode(bad_row_reasons(params)).alias("reason"))


def release_precheck(old_rows: DataFrame, new_rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """PASS/WARN/FAIL gate of a new release before it is loaded."""
    schema_bad = sum(1 for *_, st in schema_differences(new_rows.columns) if st != "ok")
    drift = dimension_drift(old_rows, new_rows, params)

    def drift_count(col: str, change: str) -> Column:
        return F.count_if((F.col("column_name") == col) & (F.col("change") == change))

    d = drift.agg(
        F.count_distinct(F.when((F.col("change") == "added") & F.col("all_label"), F.col("value"))).alias("new_all_labels"),
        drift_count("HEALTH_AUTHORITY", "added").alias("new_authorities"),
        drift_count("HOSPITAL_NAME", "added").alias("new_hospitals"),
        drift_count("HOSPITAL_NAME", "removed").alias("removed_hospitals"),
        drift_count("PROCEDURE_GROUP", "added").alias("new_procedures"),
        drift_count("PROCEDURE_GROUP", "removed").alias("removed_procedures"),
    )
    malformed = ~is_rollup(params=params) & (F.size(bad_row_reasons(params)) > 0)
    bad = new_rows.agg(F.count_if(malformed).alias("bad_label_rows"))
    observed = {**single_row(d), **single_row(bad), "schema": schema_bad}
    fail = ("schema", "bad_label_rows", "new_all_labels")
    warn = ("new_authorities", "new_hospitals", "removed_hospitals", "new_procedures", "removed_procedures")
    rows = [
        (k, int(observed[k] or 0), ("FAIL" if k in fail else "WARN") if (observed[k] or 0) > 0 else "PASS")
        for k in fail + warn
    ]
    return new_rows.sparkSession.createDataFrame(rows, "check_name string, observed bigint, status string")


def validate_load(fact: DataFrame, stored: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """PASS/WARN/FAIL checks of the stored table against the cleaned rows."""
    sentinel = (
        (F.col("hospital_name") == params.hospital_sentinel)
        | (F.col("procedure_group") == params.procedure_sentinel)
        | (F.col("health_authority") == params.authority_sentinel)
    )
    s = stored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("fiscal_year").alias("fiscal_year_count"),
        F.count_if(sentinel).alias("no_sentinels"),
        F.count_if(F.col("anomalous_percentile")).alias("anomalous_count"),
    )
    dups = duplicate_keys(stored).agg(F.count(F.lit(1)).alias("duplicate_keys"))
    f = fact.agg(F.count(F.lit(1)).alias("_fact_rows"))
    observed = {**single_row(s), **single_row(dups), **single_row(f)}
    checks = [
        ("row_count", observed["_fact_rows"], "FAIL"),
        ("fiscal_year_count", params.expected_fiscal_years, "FAIL"),
        ("no_sentinels", 0, "FAIL"),
        ("duplicate_keys", 0, "WARN"),
        ("anomalous_count", params.expected_anomalies, "WARN"),
    ]
    rows = [(k, int(observed[k]), int(e), st if int(observed[k]) != int(e) else "PASS") for k, e, st in checks]
    return stored.sparkSession.createDataFrame(rows, "check_name string, observed bigint, expected bigint, status string")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables (for tests).
_KEY = ", ".join(NATURAL_KEY)
_ALL = ", ".join(FACT_COLUMNS)

DUPLICATE_KEYS_SQL = f"""
WITH fact AS ({SQ.FACT}),
r AS (SELECT {_ALL}, COUNT(*) AS c FROM fact GROUP BY ALL)
SELECT {_KEY}, CAST(SUM(c) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM r GROUP BY ALL HAVING SUM(c) > 1
"""

ANOMALOUS_ROWS_SQL = f"""
SELECT {_KEY}, period_sort_key, completed, percentile_comp_50th FROM ({SQ.FACT}) WHERE anomalous_percentile
"""

ANOMALY_DIFF_SQL = f"""
WITH n AS (SELECT {_KEY}, completed FROM ({SQ.FACT}) WHERE anomalous_percentile),
o AS (SELECT {_KEY}, completed FROM loaded_facts WHERE anomalous_percentile)
SELECT *, 'added' AS change FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)
UNION ALL
SELECT *, 'resolved' AS change FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)
"""


def _metrics_sql(src: str, name: str) -> str:
    return f"""
SELECT '{name}' AS side, CAST(COUNT(*) AS DOUBLE) AS rows_,
       count_if(percentile_suppressed) * 100.0 / COUNT(*) AS p50_null_rate_pct,
       CAST(count_if(anomalous_percentile) AS DOUBLE) AS anomalous_rows,
       CAST((SELECT SUM(waiting) FROM ({src}) x WHERE x.period_sort_key = (SELECT MAX(period_sort_key) FROM ({src}) y))
            AS DOUBLE) AS latest_quarter_waiting
FROM ({src}) s"""


def _compare_sql(prior_src: str) -> str:
    return f"""
WITH p AS ({_metrics_sql(prior_src, 'prior')}), n AS ({_metrics_sql(SQ.FACT, 'new')})
SELECT 'rows' AS metric, p.rows_ AS prior_value, n.rows_ AS new_value, n.rows_ - p.rows_ AS delta FROM p, n
UNION ALL SELECT 'p50_null_rate_pct', p.p50_null_rate_pct, n.p50_null_rate_pct, n.p50_null_rate_pct - p.p50_null_rate_pct FROM p, n
UNION ALL SELECT 'anomalous_rows', p.anomalous_rows, n.anomalous_rows, n.anomalous_rows - p.anomalous_rows FROM p, n
UNION ALL SELECT 'latest_quarter_waiting', p.latest_quarter_waiting, n.latest_quarter_waiting,
                 n.latest_quarter_waiting - p.latest_quarter_waiting FROM p, n
"""


COMPARE_RELEASES_SQL = _compare_sql(SQ.PRIOR_FACT)
COMPARE_WITH_LOADED_TABLE_SQL = _compare_sql("SELECT * FROM loaded_facts")


def _labels_sql(file_expr: str) -> str:
    return " UNION ".join(
        f"SELECT '{c}' AS column_name, {SQ.trim(c)} AS value FROM release_rows WHERE source_file = {file_expr} AND {c} IS NOT NULL"
        for c in ("HEALTH_AUTHORITY", "HOSPITAL_NAME", "PROCEDURE_GROUP")
    )


DIMENSION_DRIFT_SQL = f"""
WITH o AS ({_labels_sql(SQ.PRIOR_FILE)}), n AS ({_labels_sql(SQ.CURRENT_FILE)})
SELECT column_name, value, 'added' AS change, starts_with(value, 'All ') AS all_label
FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT column_name, value, 'removed' AS change, starts_with(value, 'All ') AS all_label
FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
"""


def release_label_check(raw: DataFrame, release_files: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per release file: does its latest quarter match the register's label,
    and is the restated history complete?

    Only detail rows with well-formed year and quarter labels are counted.
    A release restates the whole series, so the expected history runs
    quarter by quarter from the first quarter seen in any file to the
    file's latest.  Periods are counted per file with one aggregate (one
    pass over all files); the series start is a window over that
    aggregate, one row per file.
    """
    year = strip_unicode("FISCAL_YEAR")
    quarter = strip_unicode("QUARTER")
    ok = is_valid_year_label(year) & is_valid_quarter_label(quarter) & ~is_rollup(params=params)
    periods = (
        raw.filter(ok)
        .select(
            SOURCE_FILE,
            (F.substring(year, 1, 4).cast("int") * 4 + F.substring(quarter, 2, 1).cast("int") - 1).alias("_q"),
        )
        .groupBy(SOURCE_FILE)
        .agg(F.min("_q").alias("_first"), F.max("_q").alias("_last"), F.count_distinct("_q").alias("periods_present"))
    )
    label = F.col("release_label")
    label_q = F.substring(label, 1, 4).cast("int") * 4 + F.regexp_extract(label, r"Q([1-4])\s*$", 1).cast("int") - 1
    files = release_files.select(F.col("file_name").alias(SOURCE_FILE), "release_label", label_q.alias("_label_q"))
    periods = periods.withColumn("_first", F.min("_first").over(Window.partitionBy()))
    j = periods.join(F.broadcast(files), SOURCE_FILE, "left")

    def key(q):
        return ((q - F.pmod(q, 4)) / 4 * 10 + F.pmod(q, 4) + 1).cast("int")

    expected = (F.col("_last") - F.col("_first") + 1).cast("long")
    return j.select(
        SOURCE_FILE,
        "release_label",
        key(F.col("_last")).alias("latest_period_key"),
        key(F.col("_label_q")).alias("label_period_key"),
        (F.col("_last") == F.col("_label_q")).alias("label_matches"),
        F.col("periods_present").cast("long").alias("periods_present"),
        expected.alias("periods_expected"),
        (expected - F.col("periods_present")).alias("missing_periods"),
    )


RELEASE_LABEL_CHECK_SQL = f"""
WITH r AS (
  SELECT source_file, {SQ.trim('FISCAL_YEAR')} AS y, {SQ.trim('QUARTER')} AS q FROM release_rows
  WHERE NOT {SQ.is_rollup_sql()}
),
p AS (
  SELECT source_file, CAST(substr(y, 1, 4) AS INTEGER) * 4 + CAST(substr(q, 2, 1) AS INTEGER) - 1 AS k FROM r
  WHERE regexp_matches(y, '^[0-9]{{4}}') AND q IN ('Q1', 'Q2', 'Q3', 'Q4')
),
a AS (SELECT source_file, (SELECT MIN(k) FROM p) AS f, MAX(k) AS l, COUNT(DISTINCT k) AS n FROM p GROUP BY 1),
b AS (SELECT a.*, f2.release_label,
             CAST(substr(f2.release_label, 1, 4) AS INTEGER) * 4
               + CAST(regexp_extract(f2.release_label, 'Q([1-4])\\s*$', 1) AS INTEGER) - 1 AS lk
      FROM a LEFT JOIN release_files f2 ON f2.file_name = a.source_file)
SELECT source_file, release_label,
       CAST((l // 4) * 10 + l % 4 + 1 AS INTEGER) AS latest_period_key,
       CAST((lk // 4) * 10 + lk % 4 + 1 AS INTEGER) AS label_period_key,
       l = lk AS label_matches,
       CAST(n AS BIGINT) AS periods_present,
       CAST(l - f + 1 AS BIGINT) AS periods_expected,
       CAST(l - f + 1 - n AS BIGINT) AS missing_periods
FROM b
"""
