"""Cleaning of raw release rows into the typed fact table.

Every step is a narrow projection or filter, so :func:`clean_fact` runs in
the same stage as the scan: no shuffle, one pass, whole-stage codegen.
The order matters: labels are trimmed before rollups are dropped, and
rollups are dropped before the casts that can fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.calendar import fiscal_year_start, period_sort_key, quarter_number
from ..functions.text import PLAIN_NUMBER, WHITESPACE_CLASS, strip_unicode
from ..schema import FACT_COLUMNS, RAW_COLUMNS, RAW_COUNTS, RAW_LABELS, RAW_PERCENTILES
from ..sqlref import FACT as FACT_SQL


def trimmed_label(col: Column | str) -> Column:
    """A label as cleaning sees it: text, stripped, NULL read as 'nan'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip_unicode(c.cast("string")), F.lit("nan"))


def is_label(column: str, label: str) -> Column:
    """Whether a label, white space around it aside, is ``label``."""
    found = F.col(column).cast("string").rlike(rf"^{WHITESPACE_CLASS}*\Q{label}\E{WHITESPACE_CLASS}*$")
    return F.coalesce(found, F.lit(label == "nan"))


def is_rollup(
    authority: Column | str = "HEALTH_AUTHORITY",
    hospital: Column | str = "HOSPITAL_NAME",
    procedure: Column | str = "PROCEDURE_GROUP",
    params: Params = DEFAULT,
) -> Column:
    """True when any of the three trimmed dimensions equals its sentinel."""
    return (
        (trimmed_label(hospital) == params.hospital_sentinel)
        | (trimmed_label(procedure) == params.procedure_sentinel)
        | (trimmed_label(authority) == params.authority_sentinel)
    )


def count_value(col: Column | str, name: str = "count") -> Column:
    """Count text to bigint: '37.0' is 37; '<5', 'n/a' and NULL are NULL.

    A number with a non-zero fraction fails the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return count_from_stripped(strip_unicode(c.cast("string")), name)


def percentile_value(col: Column | str) -> Column:
    """Percentile text to double, rounded half to even at 1 decimal.

    'NaN', other text and NULL are NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return percentile_from_stripped(strip_unicode(c.cast("string")))


def check_raw_columns(df: DataFrame) -> None:
    """Fail before cleaning when a raw column is missing or renamed."""
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"raw release lacks columns {missing}; found {df.columns}")


def count_from_stripped(s: Column, name: str) -> Column:
    """Count from trimmed text: the part after the point must be all zeros."""
    return (
        F.when(s.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.substring_index(s, ".", 1).cast("long"))
        .when(s.rlike(r"^[+-]?\.0+$"), F.lit(0).cast("long"))
        .when(s.rlike(PLAIN_NUMBER), F.raise_error(F.concat(F.lit(f"fractional {name}: "), s)).cast("long"))
    )


def percentile_from_stripped(s: Column) -> Column:
    plain = F.coalesce(s.rlike(PLAIN_NUMBER), F.lit(False))
    return F.when(plain, F.rint(s.cast("double") * 10.0) / 10.0)


def clean_fact(raw: DataFrame, params: Params = DEFAULT, keep_source: bool = False) -> DataFrame:
    """Raw sheet rows -> the sixteen-column fact table, one row per detail row.

    Repeated rows stay repeated; the natural key is not enforced.  With
    ``keep_source`` the ``source_file`` tag is kept as a first column, so
    several releases can be cleaned in one pass and compared by file.

    Each raw cell is stripped exactly once (a projection of its own, which
    the optimizer keeps because the stripped value is used several times);
    rollups are dropped before any cast that can fail.  The expressions are
    kept short: the JVM only compiles methods of up to 8,000 bytes, and Spark
    makes one method of the cleaning and the step that follows it.
    """
    check_raw_columns(raw)
    tag = ["source_file"] if keep_source else []
    sentinels = zip(("HOSPITAL_NAME", "PROCEDURE_GROUP", "HEALTH_AUTHORITY"), (params.hospital_sentinel, params.procedure_sentinel, params.authority_sentinel))
    detail = reduce(DataFrame.filter, [~is_label(c, sentinel) for c, sentinel in sentinels], raw)
    stripped = detail.select(
        *tag,
        *[trimmed_label(c).alias(c.lower()) for c in RAW_LABELS],
        *[strip_unicode(F.col(c).cast("string")).alias(f"_{c.lower()}") for c in RAW_COUNTS + RAW_PERCENTILES],
    )
    typed = stripped.select(
        *tag,
        *[c.lower() for c in RAW_LABELS],
        count_from_stripped(F.col("_waiting"), "waiting").alias("waiting"),
        count_from_stripped(F.col("_completed"), "completed").alias("completed"),
        percentile_from_stripped(F.col("_percentile_comp_50th")).alias("percentile_comp_50th"),
        percentile_from_stripped(F.col("_percentile_comp_90th")).alias("percentile_comp_90th"),
        fiscal_year_start("fiscal_year").alias("fiscal_year_start"),
        quarter_number("quarter").alias("quarter_number"),
    )
    suppressed = F.col("percentile_comp_50th").isNull()
    derived = {
        "percentile_suppressed": suppressed,
        "anomalous_percentile": suppressed & (F.coalesce(F.col("completed"), F.lit(0)) > 0),
        "period_sort_key": period_sort_key("fiscal_year_start", "quarter_number"),
        "covid_flag": F.col("fiscal_year_start").isin(list(params.disruption_years)),
        "provisional_flag": F.col("fiscal_year") == F.lit(params.provisional_year),
    }
    return typed.select(*tag, *[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS])


# DuckDB statement of the fact rows of the current release (for tests).
CLEAN_FACT_SQL = FACT_SQL
