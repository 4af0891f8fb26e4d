"""Fiscal calendar: April–March years labelled '2023/24', quarters 'Q1'–'Q4'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year_start(label: Column | str) -> Column:
    """2023 for '2023/24'.  A label not starting with four digits fails the job."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c.rlike("^[0-9]{4}"), F.substring(c, 1, 4).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("fiscal year label does not start with a year: "), F.coalesce(c, F.lit("NULL"))))
    ).cast("int")


def quarter_number(label: Column | str) -> Column:
    """1–4 for 'Q1'–'Q4'.  Any other label fails the job."""
    c = F.col(label) if isinstance(label, str) else label
    return (
        F.when(c == "Q1", 1)
        .when(c == "Q2", 2)
        .when(c == "Q3", 3)
        .when(c == "Q4", 4)
        .otherwise(F.raise_error(F.concat(F.lit("unknown quarter label: "), F.coalesce(c, F.lit("NULL")))))
        .cast("int")
    )


def period_sort_key(year_start: Column | str, quarter: Column | str) -> Column:
    """year * 10 + quarter: orders periods, but 20234 is followed by 20241."""
    y = F.col(year_start) if isinstance(year_start, str) else year_start
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return (y * 10 + q).cast("int")


def quarters_since_zero(period: Column | str) -> Column:
    """Quarters since year 0 of a period sort key, so that neighbours differ by one."""
    p = F.col(period) if isinstance(period, str) else period
    return (F.floor(p / 10) * 4 + p % 10 - 1).cast("int")


def is_valid_year_label(label: Column | str) -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c.rlike("^[0-9]{4}"), F.lit(False))


def is_valid_quarter_label(label: Column | str) -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c.isin("Q1", "Q2", "Q3", "Q4"), F.lit(False))
