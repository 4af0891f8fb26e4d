"""Row filters shared by the views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params


def exclude_residual(df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Drop the residual 'All Other Procedures' category."""
    return df.filter(F.col("procedure_group") != F.lit(params.residual_procedure))


def reportable_rows(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows with a published median, residual category excluded."""
    return exclude_residual(fact.filter(~F.col("percentile_suppressed")), params)


def year_slice(df: DataFrame, year: int) -> DataFrame:
    """One fiscal year; prunes partitions of a table stored by year."""
    return df.filter(F.col("fiscal_year_start") == F.lit(int(year)))


def scorable_rows(df: DataFrame, metric: str) -> DataFrame:
    return df.filter(F.col(metric).isNotNull())
