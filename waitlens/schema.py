"""Declared schemas of the raw release, the fact table and the period key."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a release sheet, in the order the publisher uses.
RAW_COLUMNS: tuple[str, ...] = (
    "FISCAL_YEAR",
    "QUARTER",
    "HEALTH_AUTHORITY",
    "HOSPITAL_NAME",
    "PROCEDURE_GROUP",
    "WAITING",
    "COMPLETED",
    "PERCENTILE_COMP_50TH",
    "PERCENTILE_COMP_90TH",
)

RAW_LABELS: tuple[str, ...] = RAW_COLUMNS[:5]
RAW_COUNTS: tuple[str, ...] = ("WAITING", "COMPLETED")
RAW_PERCENTILES: tuple[str, ...] = ("PERCENTILE_COMP_50TH", "PERCENTILE_COMP_90TH")
RAW_MEASURES: tuple[str, ...] = RAW_COUNTS + RAW_PERCENTILES

SOURCE_FILE = "source_file"

# Raw rows of one or many release files: every cell is text.
RAW_SCHEMA = T.StructType(
    [T.StructField(SOURCE_FILE, T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)

# The sheet alone, without the file tag.
SHEET_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fiscal_year", T.StringType(), True),
        T.StructField("quarter", T.StringType(), True),
        T.StructField("health_authority", T.StringType(), True),
        T.StructField("hospital_name", T.StringType(), True),
        T.StructField("procedure_group", T.StringType(), True),
        T.StructField("waiting", T.LongType(), True),
        T.StructField("completed", T.LongType(), True),
        T.StructField("percentile_comp_50th", T.DoubleType(), True),
        T.StructField("percentile_comp_90th", T.DoubleType(), True),
        T.StructField("percentile_suppressed", T.BooleanType(), True),
        T.StructField("anomalous_percentile", T.BooleanType(), True),
        T.StructField("fiscal_year_start", T.IntegerType(), True),
        T.StructField("quarter_number", T.IntegerType(), True),
        T.StructField("period_sort_key", T.IntegerType(), True),
        T.StructField("covid_flag", T.BooleanType(), True),
        T.StructField("provisional_flag", T.BooleanType(), True),
    ]
)

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)

# Natural key of a fact row.
NATURAL_KEY: tuple[str, ...] = (
    "fiscal_year",
    "quarter",
    "health_authority",
    "hospital_name",
    "procedure_group",
)

# The seven columns that describe one quarter, in presentation order.
PERIOD: tuple[str, ...] = (
    "fiscal_year",
    "fiscal_year_start",
    "quarter",
    "quarter_number",
    "period_sort_key",
    "covid_flag",
    "provisional_flag",
)

RELEASE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("release_label", T.StringType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("superseded_by", T.StringType(), True),
    ]
)
