"""Profiles of a raw release: the inspection figures, computed on Spark.

Most profiles are a single global aggregate (one pass, partial aggregation
in every task) whose one result row is then turned into metric rows with
``explode`` of an array of structs, so the raw rows are never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.rounding import ratio_rounded
from ..functions.text import is_plain_number, plain_number_value, strip_unicode
from ..operators.cleaning import is_rollup
from .. import sqlref as SQ
from ..schema import RAW_COLUMNS, RAW_LABELS, RAW_MEASURES, SOURCE_FILE


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _rows_of_structs(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("_m")).select("_m.*")


def raw_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c != SOURCE_FILE]


def profile_shape(raw: DataFrame) -> DataFrame:
    """Row count, column count and column names of a raw release."""
    cols = raw_columns(raw)
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.lit(", ".join(cols)).alias("column_names"),
    )


def profile_nulls(raw: DataFrame) -> DataFrame:
    """NULL count and rate per raw column, before any coercion."""
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    one = raw.agg(F.count(F.lit(1)).alias("_rows"), *[_count_if(F.col(c).isNull()).alias(c) for c in cols])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("null_count"),
            ratio_rounded(F.col(c) * 100, "_rows", 2).alias("null_rate_pct"),
        )
        for c in cols
    ]
    return _rows_of_structs(one, structs)


def _numeric_profile(raw: DataFrame, median) -> DataFrame:
    aggs = []
    for c in RAW_MEASURES:
        v = plain_number_value(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            median(v).alias(f"{c}__median"),
            _count_if(v < 0).alias(f"{c}__neg"),
        ]
    one = raw.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("non_null"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").alias("mean_value"),
            F.col(f"{c}__median").cast("double").alias("median_value"),
            F.col(f"{c}__neg").alias("negatives"),
        )
        for c in RAW_MEASURES
    ]
    return _rows_of_structs(one, structs)


def profile_numeric(raw: DataFrame) -> DataFrame:
    """Count, range, mean, exact median and negatives of the four measures.

    The exact median keeps a count per distinct value, so its memory is
    bounded by the value domain (counts and one-decimal waits), not by rows.
    """
    return _numeric_profile(raw, F.median)


def profile_numeric_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`profile_numeric` with a sketch-based median whose rank error
    is at most ``1/accuracy`` of the count."""
    return _numeric_profile(raw, lambda v: F.percentile_approx(v, 0.5, accuracy))


def _missing(c: str) -> Column:
    return ~is_plain_number(c)


def null_alignment(raw: DataFrame) -> DataFrame:
    """Whether the two percentiles go missing together."""
    p50, p90 = _missing("PERCENTILE_COMP_50TH"), _missing("PERCENTILE_COMP_90TH")
    return raw.agg(
        _count_if(p50 & p90).alias("both_missing"),
        _count_if(p50 & ~p90).alias("only_p50_missing"),
        _count_if(~p50 & p90).alias("only_p90_missing"),
        _count_if(~p50 & ~p90).alias("neither_missing"),
    )


def _anomalous_raw() -> Column:
    return (F.coalesce(plain_number_value("COMPLETED"), F.lit(0.0)) > 0) & _missing("PERCENTILE_COMP_50TH")


def anomaly_count(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows with completed cases but no median, all rows and detail rows."""
    anomalous = _anomalous_raw()
    return raw.agg(
        _count_if(anomalous).alias("anomalous_rows"),
        _count_if(anomalous & ~is_rollup(params=params)).alias("anomalous_detail_rows"),
    )


def sentinel_counts(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows per rollup sentinel (they can overlap) and rows with any sentinel."""
    pairs = [
        ("HOSPITAL_NAME", params.hospital_sentinel),
        ("PROCEDURE_GROUP", params.procedure_sentinel),
        ("HEALTH_AUTHORITY", params.authority_sentinel),
    ]
    one = raw.agg(
        *[_count_if(strip_unicode(c) == F.lit(s)).alias(c) for c, s in pairs],
        _count_if(is_rollup(params=params)).alias("ANY"),
    )
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("sentinel"), F.col(c).alias("row_count")) for c, s in pairs
    ]
    structs.append(
        F.struct(F.lit("ANY").alias("column_name"), F.lit(None).cast("string").alias("sentinel"), F.col("ANY").alias("row_count"))
    )
    return _rows_of_structs(one, structs)


def zero_activity_count(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows with both counts equal to 0; cleaning keeps them."""
    zero = (plain_number_value("WAITING") == 0) & (plain_number_value("COMPLETED") == 0)
    return raw.agg(
        _count_if(zero).alias("zero_activity_rows"),
        _count_if(zero & ~is_rollup(params=params)).alias("zero_activity_detail_rows"),
    )


def _label_values(raw: DataFrame, cols=RAW_LABELS, keep=()) -> DataFrame:
    """(column_name, value) of every trimmed non-NULL label, one row per cell."""
    stacked = raw.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), strip_unicode(c).alias("value")) for c in cols])).alias("_l"),
    ).select(*keep, "_l.column_name", "_l.value")
    return stacked.filter(F.col("value").isNotNull())


def category_coverage(raw: DataFrame, n: int = 10, buckets: int = 64) -> DataFrame:
    """Distinct count and the ``n`` smallest distinct values per label column.

    The smallest values are found in two steps, so no task sorts all the
    distinct values of a column: first the ``n`` smallest of each hash
    bucket, then the ``n`` smallest of those candidates.
    """
    distinct = _label_values(raw).distinct()
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    bucketed = distinct.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    w1 = Window.partitionBy("column_name", "_b").orderBy("value")
    cand = bucketed.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n)
    w2 = Window.partitionBy("column_name").orderBy("value")
    top = cand.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= n)
    firsts = top.groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("first_values"))
    return counts.join(firsts, "column_name").select("column_name", "distinct_count", "first_values")


def category_coverage_approx(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts per file and label column in one pass.

    A relative standard deviation of 0.02 keeps 95% of the estimates within
    about 4% of the exact count (small counts are exact: the sketch counts
    linearly below its threshold), at half the cost of 0.01.
    """
    one = raw.groupBy(SOURCE_FILE).agg(*[F.approx_count_distinct(strip_unicode(c), rsd).alias(c) for c in RAW_LABELS])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("approx_distinct")) for c in RAW_LABELS]
    return one.select(SOURCE_FILE, F.explode(F.array(*structs)).alias("_m")).select(SOURCE_FILE, "_m.*")


def year_coverage(raw: DataFrame) -> DataFrame:
    """Number and range of the trimmed fiscal-year labels."""
    y = strip_unicode("FISCAL_YEAR")
    return raw.agg(
        F.count_distinct(y).alias("year_count"),
        F.min(y).alias("first_year"),
        F.max(y).alias("last_year"),
    )


def suppression_profile(fact: DataFrame, by: str) -> DataFrame:
    """Suppression rate per ``by`` value, with the completed counts behind it."""
    supp = F.col("percentile_suppressed")
    return fact.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(supp).alias("suppressed_rows"),
        (_count_if(supp) / F.count(F.lit(1))).alias("suppression_rate"),
        F.median(F.when(supp, F.col("completed"))).cast("double").alias("median_completed_suppressed"),
        F.min(F.when(~supp, F.col("completed"))).alias("min_completed_reported"),
    )


def release_profile_report(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The inspection counts of every release file as (file, metric, value) rows."""
    rollup = is_rollup(params=params)
    p50_missing = _missing("PERCENTILE_COMP_50TH")
    metrics = {
        "rows": F.count(F.lit(1)),
        "rollup_rows": _count_if(rollup),
        "null_p50": _count_if(F.col("PERCENTILE_COMP_50TH").isNull()),
        "missing_p50": _count_if(p50_missing),
        "masked_waiting": _count_if(F.col("WAITING").isNotNull() & _missing("WAITING")),
        "masked_completed": _count_if(F.col("COMPLETED").isNotNull() & _missing("COMPLETED")),
        "anomalous_rows": _count_if(_anomalous_raw()),
        "zero_activity_rows": _count_if((plain_number_value("WAITING") == 0) & (plain_number_value("COMPLETED") == 0)),
        "fiscal_years": F.count_distinct(strip_unicode("FISCAL_YEAR")),
        "authorities": F.count_distinct(strip_unicode("HEALTH_AUTHORITY")),
        "hospitals": F.count_distinct(strip_unicode("HOSPITAL_NAME")),
        "procedures": F.count_distinct(strip_unicode("PROCEDURE_GROUP")),
    }
    one = raw.groupBy(SOURCE_FILE).agg(*[v.alias(k) for k, v in metrics.items()])
    structs = [F.struct(F.lit(k).alias("metric"), F.col(k).cast("long").alias("value")) for k in metrics]
    return one.select(SOURCE_FILE, F.explode(F.array(*structs)).alias("_m")).select(SOURCE_FILE, "_m.*")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables (for tests).
_ROWS = f"SELECT * FROM release_rows WHERE source_file = {SQ.CURRENT_FILE}"
_SHAPE_NAMES = ", ".join(RAW_COLUMNS)

PROFILE_SHAPE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count, '{_SHAPE_NAMES}' AS column_names
FROM ({_ROWS}) r
"""

PROFILE_NULLS_SQL = "WITH r AS (" + _ROWS + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    f"{SQ.rnd(f'count_if({c} IS NULL) * 100', 'COUNT(*)', 2)} AS null_rate_pct FROM r"
    for c in RAW_COLUMNS
)

PROFILE_NUMERIC_SQL = "WITH r AS (" + _ROWS + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(v) AS BIGINT) AS non_null, MIN(v) AS min_value, MAX(v) AS max_value, "
    f"AVG(v) AS mean_value, quantile_cont(v, 0.5) AS median_value, CAST(count_if(v < 0) AS BIGINT) AS negatives "
    f"FROM (SELECT {SQ.num(c)} AS v FROM r)"
    for c in RAW_MEASURES
)

_P50_MISSING = f"NOT {SQ.is_num('PERCENTILE_COMP_50TH')}"
_P90_MISSING = f"NOT {SQ.is_num('PERCENTILE_COMP_90TH')}"

NULL_ALIGNMENT_SQL = f"""
SELECT CAST(count_if({_P50_MISSING} AND {_P90_MISSING}) AS BIGINT) AS both_missing,
       CAST(count_if({_P50_MISSING} AND NOT {_P90_MISSING}) AS BIGINT) AS only_p50_missing,
       CAST(count_if(NOT {_P50_MISSING} AND {_P90_MISSING}) AS BIGINT) AS only_p90_missing,
       CAST(count_if(NOT {_P50_MISSING} AND NOT {_P90_MISSING}) AS BIGINT) AS neither_missing
FROM ({_ROWS}) r
"""

_ANOM = f"(coalesce({SQ.num('COMPLETED')}, 0) > 0 AND {_P50_MISSING})"

ANOMALY_COUNT_SQL = f"""
SELECT CAST(count_if({_ANOM}) AS BIGINT) AS anomalous_rows,
       CAST(count_if({_ANOM} AND NOT {SQ.is_rollup_sql()}) AS BIGINT) AS anomalous_detail_rows
FROM ({_ROWS}) r
"""

SENTINEL_COUNTS_SQL = f"""
WITH r AS ({_ROWS})
SELECT 'HOSPITAL_NAME' AS column_name, 'All Facilities' AS sentinel,
       CAST(count_if({SQ.trim('HOSPITAL_NAME')} = 'All Facilities') AS BIGINT) AS row_count FROM r
UNION ALL SELECT 'PROCEDURE_GROUP', 'All Procedures', CAST(count_if({SQ.trim('PROCEDURE_GROUP')} = 'All Procedures') AS BIGINT) FROM r
UNION ALL SELECT 'HEALTH_AUTHORITY', 'All Health Authorities',
       CAST(count_if({SQ.trim('HEALTH_AUTHORITY')} = 'All Health Authorities') AS BIGINT) FROM r
UNION ALL SELECT 'ANY', NULL, CAST(count_if({SQ.is_rollup_sql()}) AS BIGINT) FROM r
"""

_ZERO = f"({SQ.num('WAITING')} = 0 AND {SQ.num('COMPLETED')} = 0)"

ZERO_ACTIVITY_COUNT_SQL = f"""
SELECT CAST(count_if(coalesce({_ZERO}, false)) AS BIGINT) AS zero_activity_rows,
       CAST(count_if(coalesce({_ZERO}, false) AND NOT {SQ.is_rollup_sql()}) AS BIGINT) AS zero_activity_detail_rows
FROM ({_ROWS}) r
"""

YEAR_COVERAGE_SQL = f"""
SELECT CAST(COUNT(DISTINCT y) AS BIGINT) AS year_count, MIN(y) AS first_year, MAX(y) AS last_year
FROM (SELECT {SQ.trim('FISCAL_YEAR')} AS y FROM ({_ROWS}) r)
"""

CATEGORY_COVERAGE_SQL = "WITH r AS (" + _ROWS + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS distinct_count, list(v ORDER BY v)[1:10] AS first_values "
    f"FROM (SELECT DISTINCT {SQ.trim(c)} AS v FROM r WHERE {c} IS NOT NULL)"
    for c in RAW_LABELS
)

_SUPP = """
SELECT {key}, CAST(COUNT(*) AS BIGINT) AS rows, CAST(count_if(percentile_suppressed) AS BIGINT) AS suppressed_rows,
       count_if(percentile_suppressed) / COUNT(*) AS suppression_rate,
       CAST(quantile_cont(CASE WHEN percentile_suppressed THEN completed END, 0.5) AS DOUBLE) AS median_completed_suppressed,
       CAST(MIN(CASE WHEN NOT percentile_suppressed THEN completed END) AS BIGINT) AS min_completed_reported
FROM fact GROUP BY {key}
"""
SUPPRESSION_BY_YEAR_SQL = f"WITH fact AS ({SQ.FACT}) " + _SUPP.format(key="fiscal_year_start")
SUPPRESSION_BY_AUTHORITY_SQL = f"WITH fact AS ({SQ.FACT}) " + _SUPP.format(key="health_authority")

_PROFILE_METRICS = {
    "rows": "COUNT(*)",
    "rollup_rows": f"count_if({SQ.is_rollup_sql()})",
    "null_p50": "count_if(PERCENTILE_COMP_50TH IS NULL)",
    "missing_p50": f"count_if({_P50_MISSING})",
    "masked_waiting": f"count_if(WAITING IS NOT NULL AND NOT {SQ.is_num('WAITING')})",
    "masked_completed": f"count_if(COMPLETED IS NOT NULL AND NOT {SQ.is_num('COMPLETED')})",
    "anomalous_rows": f"count_if({_ANOM})",
    "zero_activity_rows": f"count_if(coalesce({_ZERO}, false))",
    "fiscal_years": f"COUNT(DISTINCT {SQ.trim('FISCAL_YEAR')})",
    "authorities": f"COUNT(DISTINCT {SQ.trim('HEALTH_AUTHORITY')})",
    "hospitals": f"COUNT(DISTINCT {SQ.trim('HOSPITAL_NAME')})",
    "procedures": f"COUNT(DISTINCT {SQ.trim('PROCEDURE_GROUP')})",
}
RELEASE_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{m}' AS metric, CAST({e} AS BIGINT) AS value FROM release_rows GROUP BY source_file"
    for m, e in _PROFILE_METRICS.items()
)
