"""Aggregations of the fact table.

All of them are hash aggregates with a map-side partial step, so a hot key
(one procedure can hold a tenth of the rows) is combined inside each task
before the shuffle.  Percentile means are carried as exact sums of integer
tenths, which makes them independent of partitioning and order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import tenths
from ..functions.rounding import DEC, half_away_div, half_away_div_long
from ..schema import PERIOD
from .filters import scorable_rows


def totals(prefix: str = "total_") -> list[Column]:
    """Sums of waiting and completed; NULL when every value is NULL."""
    return [
        F.sum("waiting").alias(f"{prefix}waiting"),
        F.sum("completed").alias(f"{prefix}completed"),
    ]


def period_totals(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Waiting and completed sums by the seven period columns and ``keys``."""
    return df.groupBy(*keys, *PERIOD).agg(*totals())


def weighted_sums() -> list[Column]:
    """Σ(t·completed) for P50 and P90 in tenths, and the weight Σcompleted.

    A row with a NULL percentile adds weight only; the numerator is NULL
    when no row has both values.
    """
    return [
        F.sum((tenths("percentile_comp_50th") * F.col("completed")).cast(DEC)).alias("_num50"),
        F.sum((tenths("percentile_comp_90th") * F.col("completed")).cast(DEC)).alias("_num90"),
        F.sum(F.col("completed").cast(DEC)).alias("_weight"),
    ]


def summed_weights() -> list[Column]:
    """The sums of :func:`weighted_sums` over groups of such sums."""
    return [F.sum(c).cast(DEC).alias(c) for c in ("_num50", "_num90", "_weight")]


def with_weighted_means(df: DataFrame, p50: str = "_p50_t", p90: str = "_p90_t") -> DataFrame:
    """Rounded completed-weighted means, in tenths, from :func:`weighted_sums`."""
    return df.withColumn(p50, half_away_div("_num50", "_weight")).withColumn(p90, half_away_div("_num90", "_weight"))


def weighted_percentiles(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals and weighted P50/P90 (tenths) per group of ``keys``.

    There may be nearly as many groups as rows, so the sums are bigints.
    """
    num = {c: F.sum(tenths(f"percentile_comp_{c}th") * F.col("completed")).alias(f"_num{c}") for c in ("50", "90")}
    agg = rows.groupBy(*keys).agg(*totals(), *num.values())
    means = {f"_p{c}_t": half_away_div_long(f"_num{c}", "total_completed") for c in num}
    return agg.withColumns(means).drop("_num50", "_num90")


def annual_totals(df: DataFrame) -> DataFrame:
    """Waiting and completed per procedure and fiscal year, with the flags
    rolled up to integer 0/1."""
    return df.groupBy("procedure_group", "fiscal_year", "fiscal_year_start").agg(
        *any_flag(("covid_flag", "provisional_flag")),
        F.sum("waiting").alias("annual_waiting"),
        F.sum("completed").alias("annual_completed"),
    )


def any_flag(flags: Sequence[str]) -> list[Column]:
    return [F.max(F.col(f).cast("int")).alias(f) for f in flags]


def baseline_average(period_totals_df: DataFrame, year: int) -> DataFrame:
    """Exact sum and count of the baseline year's quarter totals (one row).

    The recovery view computes the same figures with a window over the
    quarter totals, which keeps them on every row without a join.
    """
    base = period_totals_df.filter(F.col("fiscal_year_start") == F.lit(int(year)))
    return base.agg(
        F.sum("total_waiting").alias("_base_w_sum"),
        F.count("total_waiting").alias("_base_w_n"),
        F.sum("total_completed").alias("_base_c_sum"),
        F.count("total_completed").alias("_base_c_n"),
    )


def peer_moments(hospital_rows: DataFrame, keys: Sequence[str] = ("procedure_group", "period_sort_key")) -> DataFrame:
    """Exact moments of hospital means (tenths) among scorable hospitals.

    n, Σt, Σt² for P50 and P90 per group; rows without a P50 are not peers.
    """
    t50 = F.col("_p50_t")
    t90 = F.col("_p90_t")
    return (
        scorable_rows(hospital_rows, "_p50_t")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(t50.cast(DEC)).alias("_s50"),
            F.sum((t50 * t50).cast(DEC)).alias("_q50"),
            F.count(t90).alias("_n90"),
            F.sum(t90.cast(DEC)).alias("_s90"),
            F.sum((t90 * t90).cast(DEC)).alias("_q90"),
        )
    )


def group_volume(fact: DataFrame, year: int, residual: str) -> DataFrame:
    """Total waiting per named procedure in one year, suppressed rows included."""
    return (
        fact.filter((F.col("fiscal_year_start") == F.lit(int(year))) & (F.col("procedure_group") != F.lit(residual)))
        .groupBy("procedure_group")
        .agg(F.sum("waiting").alias("total_waiting"))
    )
