"""Why the health authorities' waits differ and change, and what their averages rest on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.measures import tenths
from ..functions.rounding import DEC
from ..operators.filters import exclude_residual

AUTHORITY_QUARTER = ["health_authority", "period_sort_key"]
CELL = ["health_authority", "hospital_name", "procedure_group"]


def _ratio(part: str | Column, whole: str) -> Column:
    """Part of a whole, NULL where the whole is 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.when(F.col(whole) != 0, part.cast("double") / F.col(whole).cast("double"))


def _next_period(key: str = "period_sort_key") -> Column:
    """20241 after 20234."""
    return (F.col(key) + F.when(F.col(key) % 10 == 4, 7).otherwise(1)).cast("int")


def _has_weight() -> Column:
    return F.col("percentile_comp_50th").isNotNull() & (F.coalesce("completed", F.lit(0)) > 0)


def _wait_sums(fact: DataFrame, keys: list[str], params: Params) -> DataFrame:
    """``_days`` (in tenths, times cases) and ``completed`` of the rows behind a weighted median."""
    used = exclude_residual(fact, params).filter(_has_weight())
    return used.groupBy(*keys).agg(F.sum((tenths("percentile_comp_50th") * F.col("completed")).cast(DEC)).alias("_days"), F.sum("completed").alias("completed"))


def _mean(days: str = "_days", completed: str = "completed") -> Column:
    return _ratio(days, completed) / 10.0


def regional_average_coverage(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The share of an authority's rows, cases and waiting list that its average wait is based on."""
    held = exclude_residual(fact, params).withColumn("_in", _has_weight())
    total = lambda c, name, only=F.lit(True): F.coalesce(F.sum(F.when(only, F.col(c))), F.lit(0)).alias(name)
    sums = held.groupBy(*AUTHORITY_QUARTER).agg(
        F.count("*").alias("named_rows"),
        F.count_if("_in").alias("averaged_rows"),
        *[total(c, f"named_{c}") for c in ("completed", "waiting")],
        *[total(c, f"averaged_{c}", F.col("_in")) for c in ("completed", "waiting")],
        F.count_if(F.col("completed").isNull()).alias("unknown_completed_rows"),
    )
    shares = [[f"named_{c}", f"averaged_{c}", _ratio(f"averaged_{c}", f"named_{c}").alias(f"{name}_share")] for c, name in (("rows", "row"), ("completed", "completed"), ("waiting", "waiting"))]
    return sums.select(*AUTHORITY_QUARTER, *sum(shares, []), "unknown_completed_rows")


def mix_adjusted_regional_waits(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Authorities' median waits as if all did the province's mix of procedures.

    The expected wait gives each procedure its provincial mean of the quarter.
    """
    each = _wait_sums(fact, [*AUTHORITY_QUARTER, "procedure_group"], params)
    province = Window.partitionBy("period_sort_key", "procedure_group")
    each = each.withColumns({"_all_days": F.sum("_days").over(province), "_all": F.sum("completed").over(province)})
    sums = each.groupBy(*AUTHORITY_QUARTER).agg(
        F.sum("_days").alias("_days"), F.sum(F.col("completed") * _mean("_all_days", "_all")).alias("_expected"), F.sum("completed").alias("completed")
    )
    quarter = Window.partitionBy("period_sort_key")
    sums = sums.withColumns({"_all_days": F.sum("_days").over(quarter), "_all": F.sum("completed").over(quarter)})
    found = sums.select(*AUTHORITY_QUARTER, "completed", _mean().alias("observed_p50"), _ratio("_expected", "completed").alias("expected_p50"), _mean("_all_days", "_all").alias("provincial_p50"))
    ratio = _ratio("observed_p50", "expected_p50")
    return found.select(*AUTHORITY_QUARTER, "completed", "observed_p50", "expected_p50", ratio.alias("observed_to_expected"), "provincial_p50", (F.col("provincial_p50") * ratio).alias("mix_adjusted_p50"))


def wait_change_drivers(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """What each facility and procedure adds to the change of an authority's wait since the quarter before.

    The wait effect is its own change; the mix effect comes from its larger or
    smaller share of the completed cases.  Together they add up to the change.
    """

    def with_earlier(sums: DataFrame, keys: list[str]) -> DataFrame:
        later = sums.withColumn("period_sort_key", _next_period())
        side = lambda df, new: df.select("period_sort_key", *keys, *[F.when(F.lit(new == n), F.col(c)).alias(f"{p}{c}") for n, p in ((True, "new_"), (False, "old_")) for c in ("_days", "completed")])
        both = side(sums, True).union(side(later, False))
        return both.groupBy("period_sort_key", *keys).agg(*[F.max(c).alias(c) for c in ("new__days", "new_completed", "old__days", "old_completed")])

    each = _wait_sums(fact, ["period_sort_key", *CELL], params)
    whole = each.groupBy(*AUTHORITY_QUARTER).agg(F.sum("_days").alias("_days"), F.sum("completed").alias("completed"))
    whole = with_earlier(whole, ["health_authority"]).filter("new_completed is not null and old_completed is not null")
    whole = whole.select(*AUTHORITY_QUARTER, F.col("new_completed").alias("_new"), F.col("old_completed").alias("_old"), _mean("old__days", "old_completed").alias("_before"))
    waits = with_earlier(each, CELL).join(whole, AUTHORITY_QUARTER).select(
        *AUTHORITY_QUARTER, "hospital_name", "procedure_group", "_before",
        _mean("old__days", "old_completed").alias("old_wait"), _mean("new__days", "new_completed").alias("new_wait"),
        F.coalesce(_ratio("old_completed", "_old"), F.lit(0.0)).alias("old_share"), F.coalesce(_ratio("new_completed", "_new"), F.lit(0.0)).alias("new_share"),
    )
    return waits.select(
        *AUTHORITY_QUARTER, "hospital_name", "procedure_group", "old_wait", "new_wait", "old_share", "new_share",
        F.coalesce(F.col("new_share") * (F.col("new_wait") - F.col("old_wait")), F.lit(0.0)).alias("wait_effect"),
        ((F.col("new_share") - F.col("old_share")) * (F.coalesce("old_wait", "new_wait") - F.col("_before"))).alias("mix_effect"),
    )


def waiting_list_flow(fact: DataFrame) -> DataFrame:
    """Patients added to each authority's list against those who had surgery.

    Only facilities and procedures with figures for the quarter and the one
    before count, so one that opens or closes adds nobody.  Repeated rows count
    once; where different rows claim the same cell, none of them is used.
    """
    row = F.struct("fiscal_year", "quarter", "waiting", "completed", "percentile_comp_50th", "percentile_comp_90th")
    cells = fact.groupBy(*CELL, "period_sort_key").agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
    single = F.col("_row") == F.col("_other")
    cells = cells.select(*CELL, "period_sort_key", *[F.when(single, F.col(f"_row.{c}")).alias(c) for c in ("waiting", "completed")])
    before = Window.partitionBy(*CELL).orderBy("period_sort_key")
    cells = cells.withColumns({"_next": F.lag(_next_period()).over(before), "_opening": F.lag("waiting").over(before)})
    matched = (F.col("_next") == F.col("period_sort_key")) & F.col("_opening").isNotNull() & F.col("waiting").isNotNull() & F.col("completed").isNotNull()
    sums = cells.groupBy(*AUTHORITY_QUARTER).agg(
        F.count("*").alias("cells"), F.count_if(matched).alias("matched_cells"),
        *[F.sum(F.when(matched, F.col(c))).alias(name) for c, name in (("_opening", "opening_waiting"), ("completed", "completed"), ("waiting", "closing_waiting"))],
    )
    return sums.filter("matched_cells > 0").select(
        "*", (F.col("closing_waiting") - F.col("opening_waiting") + F.col("completed")).alias("net_additions"), _ratio("closing_waiting", "completed").alias("quarters_to_clear")
    )
