"""Facts and facilities followed from release to release."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import NATURAL_KEY

MEASURES = ["waiting", "completed", "percentile_comp_50th", "percentile_comp_90th"]
HOSPITAL = ["health_authority", "hospital_name"]


def fact_version_history(versions: DataFrame, published: Sequence[datetime]) -> DataFrame:
    """From when to when the releases held each fact.

    ``versions`` has the facts of all releases, with the release's place in
    ``published`` (oldest first) as ``release``.  A fact that vanishes and
    returns has a row for each time.
    """
    # The releases that hold a fact are bits, which take less memory and fewer spills than a set of them.
    words = range(-(-len(published) // 64))
    bit = "shiftleft(1L, cast(release % 64 as int))"
    held = versions.groupBy(*NATURAL_KEY, *MEASURES).agg(*[F.expr(f"bit_or(if(release div 64 = {k}, {bit}, 0L))").alias(f"_word{k}") for k in words])
    holds = lambda r: F.getbit(F.get(F.array(*[f"_word{k}" for k in words]), F.floor(r / 64).cast("int")), r % 64) == 1
    facts = held.withColumn("_in", F.filter(F.array(*map(F.lit, range(len(published)))), holds))
    runs = facts.withColumns(
        {
            "_first": F.array_sort(F.filter("_in", lambda r: ~F.array_contains("_in", r - 1))),
            "_last": F.array_sort(F.filter("_in", lambda r: ~F.array_contains("_in", r + 1))),
        }
    ).select(*NATURAL_KEY, *MEASURES, F.explode(F.arrays_zip("_first", "_last")).alias("_run"))
    times = F.array(*map(F.lit, published))
    return runs.select(*NATURAL_KEY, *MEASURES, F.get(times, F.col("_run._first")).alias("valid_from"), F.get(times, F.col("_run._last") + 1).alias("valid_to"))


def renamed_hospitals(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Hospitals that vanished, each with those new ones that report some of its history.

    A history is the set of a hospital's rows with a median wait.  A vanished
    hospital whose history nobody shares has one row without a new name.
    """
    old_names, new_names = (df.select(*HOSPITAL).distinct() for df in (prior, new))
    vanished, appeared = old_names.join(new_names, HOSPITAL, "left_anti"), new_names.join(old_names, HOSPITAL, "left_anti")

    def history(df: DataFrame, only: DataFrame, side: str) -> DataFrame:
        names = [F.col("health_authority").alias(f"{side}_authority"), F.col("hospital_name").alias(f"{side}_hospital")]
        rows = df.filter(F.col("percentile_comp_50th").isNotNull()).join(only, HOSPITAL)
        return rows.select(*names, F.struct("fiscal_year", "quarter", "procedure_group", *MEASURES).alias("_row")).distinct()

    old, fresh = history(prior, vanished, "old"), history(new, appeared, "new")
    olds, news = ["old_authority", "old_hospital"], ["new_authority", "new_hospital"]
    shared = old.join(fresh, "_row").groupBy(*olds, *news).agg(F.count("*").alias("shared"))
    shared = shared.join(fresh.groupBy(*news).agg(F.count("*").alias("new_history")), news)
    found = vanished.toDF(*olds).join(old.groupBy(*olds).agg(F.count("*").alias("old_history")), olds, "left").join(shared, olds, "left")
    count = F.coalesce("shared", F.lit(0))
    return found.select(
        *olds, *news, F.coalesce("old_history", F.lit(0)).alias("old_history"), "new_history", count.alias("shared"),
        F.when(count > 0, count / F.col("old_history")).otherwise(0.0).alias("shared_share"),
    )
