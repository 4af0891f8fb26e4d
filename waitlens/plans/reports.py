"""Dashboard figures and release-history reports.

Reports that compare releases clean several files in one pass
(``clean_fact(..., keep_source=True)``) and aggregate by file, instead of
scanning the raw rows once per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import sqlref as SQ
from ..config import DEFAULT, Params
from ..functions.measures import tenths
from ..functions.rounding import DEC, half_away_div
from ..operators.cleaning import clean_fact
from ..schema import NATURAL_KEY, SOURCE_FILE
from . import views as V


def headline_kpis(fact: DataFrame) -> DataFrame:
    """Total waiting and completed, plain-mean P50 and P90 and their ratio.

    Means are exact sums of integer tenths over counts, rounded half away
    from zero at 2 decimals.
    """
    one = fact.agg(
        F.sum("waiting").alias("total_waiting"),
        F.sum("completed").alias("total_completed"),
        F.sum(tenths("percentile_comp_50th").cast(DEC)).alias("_s50"),
        F.count("percentile_comp_50th").alias("_n50"),
        F.sum(tenths("percentile_comp_90th").cast(DEC)).alias("_s90"),
        F.count("percentile_comp_90th").alias("_n90"),
    )
    return one.select(
        "total_waiting",
        "total_completed",
        (half_away_div(F.col("_s50") * 10, "_n50").cast("double") / 100.0).alias("overall_p50"),
        (half_away_div(F.col("_s90") * 10, "_n90").cast("double") / 100.0).alias("overall_p90"),
        F.when(
            (F.col("_n50") > 0) & (F.col("_n90") > 0),
            half_away_div(F.col("_s90") * F.col("_n50").cast(DEC) * 100, F.col("_s50") * F.col("_n90").cast(DEC)).cast("double")
            / 100.0,
        ).alias("p90_to_p50_ratio"),
    )


def authority_load(fact: DataFrame) -> DataFrame:
    """Mean waiting against mean completed per authority (not rounded)."""
    return fact.groupBy("health_authority").agg(
        F.avg("waiting").alias("avg_waiting"), F.avg("completed").alias("avg_completed")
    )


def backlog_trend(fact: DataFrame) -> DataFrame:
    """Yearly province totals, their gap and the year's flags.

    A year under several labels has one row, with the first of them.
    """
    y = fact.groupBy("fiscal_year_start").agg(
        F.min("fiscal_year").alias("fiscal_year"),
        F.sum("waiting").alias("total_waiting"),
        F.sum("completed").alias("total_completed"),
        F.max(F.col("covid_flag")).alias("covid_flag"),
        F.max(F.col("provisional_flag")).alias("provisional_flag"),
    )
    return y.select(
        "fiscal_year",
        "fiscal_year_start",
        "total_waiting",
        "total_completed",
        (F.col("total_waiting") - F.col("total_completed")).alias("gap"),
        "covid_flag",
        "provisional_flag",
    )


def recovery_series(recovery: DataFrame) -> DataFrame:
    """Quarterly totals of the recovery view numbered in time order.

    The recovery view has one row per quarter, so the global numbering
    window works on a few dozen rows.
    """
    w = Window.orderBy("period_sort_key")
    return recovery.select(
        "period_sort_key",
        "fiscal_year",
        "quarter",
        "total_waiting",
        "total_completed",
        F.row_number().over(w).cast("long").alias("position"),
    )


def regional_gap_ranking(regional: DataFrame, fiscal_year: str = "2023/24") -> DataFrame:
    """One year's authority-quarters ranked by the P50 gap to the province.

    The ranked rows are one per authority and quarter of one year.
    """
    w = Window.orderBy(F.col("gap_vs_provincial_p50_days").desc_nulls_last(), "health_authority", "quarter")
    return regional.filter(F.col("fiscal_year") == F.lit(fiscal_year)).select(
        "health_authority",
        "fiscal_year",
        "quarter",
        "weighted_avg_p50",
        "gap_vs_provincial_p50_days",
        F.row_number().over(w).cast("long").alias("position"),
    )


def screened_outliers(outliers: DataFrame, min_waiting: int) -> DataFrame:
    """Outlier rows above a waiting floor, filtered after scoring."""
    return outliers.filter(F.col("total_waiting") > F.lit(int(min_waiting)))


def tagged_facts(raw: DataFrame, files: Sequence[str], params: Params = DEFAULT) -> DataFrame:
    """clean_fact of several files in one pass, tagged with source_file."""
    rows = raw.filter(F.col(SOURCE_FILE).isin(list(files)))
    return clean_fact(rows, params, keep_source=True)


def recovery_vintages(raw: DataFrame, release_files: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quarterly province totals as each final release reported them."""
    finals = release_files.filter(F.col("status") == "final").select(
        F.col("file_name").alias(SOURCE_FILE), "published_at"
    )
    rows = raw.join(F.broadcast(finals.select(SOURCE_FILE)), SOURCE_FILE, "left_semi")
    facts = clean_fact(rows, params, keep_source=True)
    totals = facts.groupBy(SOURCE_FILE, "period_sort_key").agg(
        F.sum("waiting").alias("total_waiting"), F.sum("completed").alias("total_completed")
    )
    return totals.join(F.broadcast(finals), SOURCE_FILE).select(
        SOURCE_FILE, "published_at", "period_sort_key", "total_waiting", "total_completed"
    )


def revision_impact_by_period(raw: DataFrame, prior_file: str, current_file: str, params: Params = DEFAULT) -> DataFrame:
    """Province totals per quarter in the prior and the current release."""
    facts = tagged_facts(raw, [prior_file, current_file], params)
    per = facts.groupBy(SOURCE_FILE, "period_sort_key").agg(
        F.sum("waiting").alias("_w"), F.sum("completed").alias("_c")
    )
    is_prior = F.col(SOURCE_FILE) == F.lit(prior_file)
    is_new = F.col(SOURCE_FILE) == F.lit(current_file)
    both = per.groupBy("period_sort_key").agg(
        F.max(F.when(is_prior, F.col("_w"))).alias("prior_total_waiting"),
        F.max(F.when(is_new, F.col("_w"))).alias("new_total_waiting"),
        F.max(F.when(is_prior, F.col("_c"))).alias("prior_total_completed"),
        F.max(F.when(is_new, F.col("_c"))).alias("new_total_completed"),
    )
    return both.select(
        "period_sort_key",
        "prior_total_waiting",
        "new_total_waiting",
        (F.col("new_total_waiting") - F.col("prior_total_waiting")).alias("waiting_change"),
        "prior_total_completed",
        "new_total_completed",
        (F.col("new_total_completed") - F.col("prior_total_completed")).alias("completed_change"),
    )


_VALUES = (
    ("waiting", "waiting"),
    ("completed", "completed"),
    ("percentile_comp_50th", "p50"),
    ("percentile_comp_90th", "p90"),
)


def release_row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fact rows added, removed or revised between two releases, by natural key.

    Keys held by more than one row on either side are left out.  Each side
    is aggregated per key (partial aggregation collapses repeats), and the
    full outer join on the key reuses that hash partitioning.
    """

    def per_key(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*NATURAL_KEY).agg(
            F.count(F.lit(1)).alias(f"_{side}_n"),
            *[F.max(c).alias(f"{side}_{short}") for c, short in _VALUES],
        )

    o = per_key(old, "old")
    n = per_key(new, "new")
    j = o.join(n, list(NATURAL_KEY), "full_outer")
    j = j.filter((F.coalesce(F.col("_old_n"), F.lit(0)) <= 1) & (F.coalesce(F.col("_new_n"), F.lit(0)) <= 1))
    differs = None
    for _, short in _VALUES:
        d = ~F.col(f"old_{short}").eqNullSafe(F.col(f"new_{short}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("_old_n").isNull(), F.lit("added"))
        .when(F.col("_new_n").isNull(), F.lit("removed"))
        .when(differs, F.lit("revised"))
    )
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        *NATURAL_KEY,
        "change",
        "old_waiting",
        "new_waiting",
        "old_completed",
        "new_completed",
        "old_p50",
        "new_p50",
        "old_p90",
        "new_p90",
    )


OUTLIER_KEY = ("hospital_name", "health_authority", "procedure_group", "period_sort_key")


def outlier_changes(prior_fact: DataFrame, new_fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Hospital-procedure-quarters whose outlier verdict changed between releases.

    Both releases go through one aggregate, stored once, and are scored
    among their own peers.
    """
    both = prior_fact.withColumn("release", F.lit("prior")).unionByName(new_fact.withColumn("release", F.lit("new")))
    scored = V.hospital_outliers(both, params, by=("release",))
    p = scored.filter("release = 'prior'").select(
        *OUTLIER_KEY, F.col("outlier_direction").alias("prior_direction"), F.col("z_score_p50").alias("prior_z")
    )
    n = scored.filter("release = 'new'").select(
        *OUTLIER_KEY, F.col("outlier_direction").alias("new_direction"), F.col("z_score_p50").alias("new_z")
    )
    j = p.join(n, list(OUTLIER_KEY), "inner").filter(~F.col("prior_direction").eqNullSafe(F.col("new_direction")))
    return j.select(*OUTLIER_KEY, "prior_direction", "new_direction", "prior_z", "new_z")


def reclassified_procedure_candidates(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Procedure groups that start after the series begins, with the residual
    category's waiting in the year before and the year they start.

    Works on the procedure × year aggregate, which is dimension-sized.
    """
    annual = fact.groupBy("procedure_group", "fiscal_year_start").agg(F.sum("waiting").alias("_w"))
    annual = annual.withColumn("_y0", F.min("fiscal_year_start").over(Window.partitionBy()))
    residual = F.col("procedure_group") == F.lit(params.residual_procedure)
    named = annual.filter(~residual)
    first = named.groupBy("procedure_group").agg(
        F.min("fiscal_year_start").alias("first_year_start"),
        F.min_by("_w", "fiscal_year_start").alias("first_year_waiting"),
        F.first("_y0").alias("_y0"),
    )
    first = first.filter(F.col("first_year_start") > F.col("_y0")).drop("_y0")
    res = annual.filter(residual).select(F.col("fiscal_year_start").alias("_ry"), F.col("_w").alias("_rw"))
    before = res.select((F.col("_ry") + 1).alias("first_year_start"), F.col("_rw").alias("residual_waiting_before"))
    same = res.select(F.col("_ry").alias("first_year_start"), F.col("_rw").alias("residual_waiting_first"))
    return (
        first.join(before, "first_year_start", "left")
        .join(same, "first_year_start", "left")
        .select("procedure_group", "first_year_start", "first_year_waiting", "residual_waiting_before", "residual_waiting_first")
    )


FACILITY_PROCEDURE = ("health_authority", "hospital_name", "procedure_group")


def facility_reporting_gaps(fact: DataFrame) -> DataFrame:
    """Per facility and procedure: when reporting began and ended, the quarters
    missing in between, and whether it stopped before the latest quarter.

    Any fact row reports its quarter, whatever its measures.  A group collects
    its distinct quarters only, four a year at most.
    """
    held = fact.groupBy(*FACILITY_PROCEDURE).agg(
        F.min("period_sort_key").alias("first_period"),
        F.max("period_sort_key").alias("last_period"),
        F.collect_set("period_sort_key").alias("_held"),
    )

    def running(period: str) -> Column:  # quarters since year 0
        return F.floor(F.col(period) / 10) * 4 + F.col(period) % 10 - 1

    every = F.transform(
        F.sequence(running("first_period"), running("last_period")), lambda i: (F.floor(i / 4) * 10 + i % 4 + 1).cast("int")
    )
    latest = fact.agg(F.max("period_sort_key")).scalar()
    return held.withColumn("missing_periods", F.array_except(every, "_held")).select(
        *FACILITY_PROCEDURE,
        "first_period",
        "last_period",
        F.size("_held").cast("long").alias("reported_quarters"),
        F.size("missing_periods").cast("long").alias("missing_quarters"),
        "missing_periods",
        (F.col("last_period") < latest).alias("stopped"),
    )


def late_reported_rows(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Per quarter that the prior release covered: how many of the new rows are
    unchanged, revised, reported late, or under a label the prior release lacks.

    Both releases are counted together per distinct row, then per natural key.
    """
    measures = [c for c, _ in _VALUES]

    def side(df: DataFrame, is_new: int) -> DataFrame:
        return df.select(*NATURAL_KEY, "period_sort_key", *measures, F.lit(is_new).cast("long").alias("_new"))

    per_row = side(new, 1).unionByName(side(prior, 0)).groupBy(*NATURAL_KEY, "period_sort_key", *measures).agg(
        F.sum("_new").alias("_n"), (F.min("_new") == 0).alias("_known")
    )
    per_key = per_row.groupBy(*NATURAL_KEY, "period_sort_key").agg(
        F.sum("_n").alias("_n"),
        F.sum(F.when(F.col("_known"), F.col("_n")).otherwise(0)).alias("_same"),
        F.max("_known").alias("_known"),
        F.sum(F.when(F.col("_n") > 0, F.col("waiting") * F.col("_n"))).alias("_waiting"),
    )
    hospitals = prior.select("health_authority", "hospital_name").distinct().withColumn("_hospital", F.lit(True))
    procedures = prior.select("procedure_group").distinct().withColumn("_procedure", F.lit(True))
    rows = per_key.join(hospitals, ["health_authority", "hospital_name"], "left").join(procedures, "procedure_group", "left")
    labels_known = F.col("_hospital").isNotNull() & F.col("_procedure").isNotNull()
    late = ~F.col("_known") & labels_known

    def total(condition: Column, value: str | Column = "_n") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0))

    quarters = rows.groupBy("period_sort_key").agg(
        F.max("_known").alias("_covered"),
        F.sum("_n").alias("new_rows"),
        total(late).alias("late_rows"),
        total(~F.col("_known") & ~labels_known).alias("new_label_rows"),
        total(F.col("_known"), F.col("_n") - F.col("_same")).alias("revised_rows"),
        F.sum("_same").alias("unchanged_rows"),
        F.sum(F.when(late, F.col("_waiting"))).alias("late_waiting"),
    )
    # One row a quarter is left, which is where the prior release's last quarter is cheap to find.
    last = F.max(F.when(F.col("_covered"), F.col("period_sort_key"))).over(Window.partitionBy())
    return quarters.withColumn("_last", last).filter("new_rows > 0 and period_sort_key <= _last").drop("_covered", "_last")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables (for tests).
_T50 = SQ.tenths("percentile_comp_50th")
_T90 = SQ.tenths("percentile_comp_90th")

HEADLINE_KPIS_SQL = f"""
WITH fact AS ({SQ.FACT}),
s AS (SELECT SUM(waiting) AS w, SUM(completed) AS c, SUM({_T50}) AS s50, COUNT(percentile_comp_50th) AS n50,
             SUM({_T90}) AS s90, COUNT(percentile_comp_90th) AS n90 FROM fact)
SELECT CAST(w AS BIGINT) AS total_waiting, CAST(c AS BIGINT) AS total_completed,
       CAST({SQ.half('s50 * 10', 'n50')} AS DOUBLE) / 100 AS overall_p50,
       CAST({SQ.half('s90 * 10', 'n90')} AS DOUBLE) / 100 AS overall_p90,
       CASE WHEN n50 > 0 AND n90 > 0 THEN CAST({SQ.half('s90 * n50 * 100', 's50 * n90')} AS DOUBLE) / 100 END AS p90_to_p50_ratio
FROM s
"""

AUTHORITY_LOAD_SQL = f"""
WITH fact AS ({SQ.FACT})
SELECT health_authority, AVG(waiting) AS avg_waiting, AVG(completed) AS avg_completed FROM fact GROUP BY 1
"""

BACKLOG_TREND_SQL = f"""
WITH fact AS ({SQ.FACT}),
y AS (SELECT min(fiscal_year) AS fiscal_year, fiscal_year_start, CAST(SUM(waiting) AS BIGINT) AS total_waiting,
             CAST(SUM(completed) AS BIGINT) AS total_completed, bool_or(covid_flag) AS covid_flag,
             bool_or(provisional_flag) AS provisional_flag FROM fact GROUP BY 2)
SELECT fiscal_year, fiscal_year_start, total_waiting, total_completed, total_waiting - total_completed AS gap,
       covid_flag, provisional_flag FROM y
"""

RECOVERY_SERIES_SQL = f"""
WITH fact AS ({SQ.FACT}),
q AS (SELECT period_sort_key, fiscal_year, quarter, CAST(SUM(waiting) AS BIGINT) AS total_waiting,
             CAST(SUM(completed) AS BIGINT) AS total_completed FROM fact GROUP BY 1, 2, 3)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY period_sort_key) AS BIGINT) AS position FROM q
"""

_FINALS = "IN (SELECT file_name FROM release_files WHERE status = 'final')"

RECOVERY_VINTAGES_SQL = f"""
WITH fact AS ({SQ.fact_sql(_FINALS, keep_source=True)})
SELECT f.source_file, r.published_at, f.period_sort_key, CAST(SUM(waiting) AS BIGINT) AS total_waiting,
       CAST(SUM(completed) AS BIGINT) AS total_completed
FROM fact f JOIN release_files r ON r.file_name = f.source_file
GROUP BY 1, 2, 3
"""

REVISION_IMPACT_BY_PERIOD_SQL = f"""
WITH p AS (SELECT period_sort_key, CAST(SUM(waiting) AS BIGINT) AS w, CAST(SUM(completed) AS BIGINT) AS c
           FROM ({SQ.PRIOR_FACT}) GROUP BY 1),
n AS (SELECT period_sort_key, CAST(SUM(waiting) AS BIGINT) AS w, CAST(SUM(completed) AS BIGINT) AS c
      FROM ({SQ.FACT}) GROUP BY 1)
SELECT coalesce(n.period_sort_key, p.period_sort_key) AS period_sort_key,
       p.w AS prior_total_waiting, n.w AS new_total_waiting, n.w - p.w AS waiting_change,
       p.c AS prior_total_completed, n.c AS new_total_completed, n.c - p.c AS completed_change
FROM p FULL OUTER JOIN n ON p.period_sort_key = n.period_sort_key
"""

_KEY = "fiscal_year, quarter, health_authority, hospital_name, procedure_group"

RELEASE_ROW_CHANGES_SQL = f"""
WITH o AS (SELECT {_KEY}, COUNT(*) AS n, MAX(waiting) AS w, MAX(completed) AS c, MAX(percentile_comp_50th) AS p50,
                  MAX(percentile_comp_90th) AS p90 FROM ({SQ.PRIOR_FACT}) GROUP BY ALL),
n AS (SELECT {_KEY}, COUNT(*) AS n, MAX(waiting) AS w, MAX(completed) AS c, MAX(percentile_comp_50th) AS p50,
             MAX(percentile_comp_90th) AS p90 FROM ({SQ.FACT}) GROUP BY ALL),
j AS (SELECT coalesce(n.fiscal_year, o.fiscal_year) AS fiscal_year, coalesce(n.quarter, o.quarter) AS quarter,
             coalesce(n.health_authority, o.health_authority) AS health_authority,
             coalesce(n.hospital_name, o.hospital_name) AS hospital_name,
             coalesce(n.procedure_group, o.procedure_group) AS procedure_group,
             o.n AS on_, n.n AS nn, o.w AS old_waiting, n.w AS new_waiting, o.c AS old_completed, n.c AS new_completed,
             o.p50 AS old_p50, n.p50 AS new_p50, o.p90 AS old_p90, n.p90 AS new_p90
      FROM o FULL OUTER JOIN n USING ({_KEY}))
SELECT {_KEY},
       CASE WHEN on_ IS NULL THEN 'added' WHEN nn IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old_waiting, new_waiting, old_completed, new_completed, old_p50, new_p50, old_p90, new_p90
FROM j
WHERE coalesce(on_, 0) <= 1 AND coalesce(nn, 0) <= 1
  AND (on_ IS NULL OR nn IS NULL OR old_waiting IS DISTINCT FROM new_waiting OR old_completed IS DISTINCT FROM new_completed
       OR old_p50 IS DISTINCT FROM new_p50 OR old_p90 IS DISTINCT FROM new_p90)
"""

RECLASSIFIED_PROCEDURE_CANDIDATES_SQL = f"""
WITH fact AS ({SQ.FACT}),
a AS (SELECT procedure_group, fiscal_year_start, SUM(waiting) AS w FROM fact GROUP BY 1, 2),
f AS (SELECT procedure_group, MIN(fiscal_year_start) AS first_year_start FROM a
      WHERE procedure_group <> 'All Other Procedures' GROUP BY 1),
r AS (SELECT fiscal_year_start, w FROM a WHERE procedure_group = 'All Other Procedures')
SELECT f.procedure_group, f.first_year_start, CAST(a.w AS BIGINT) AS first_year_waiting,
       CAST(rb.w AS BIGINT) AS residual_waiting_before, CAST(rf.w AS BIGINT) AS residual_waiting_first
FROM f JOIN a ON a.procedure_group = f.procedure_group AND a.fiscal_year_start = f.first_year_start
LEFT JOIN r rb ON rb.fiscal_year_start = f.first_year_start - 1
LEFT JOIN r rf ON rf.fiscal_year_start = f.first_year_start
WHERE f.first_year_start > (SELECT MIN(fiscal_year_start) FROM fact)
"""


# ---------------------------------------------------------------------------
# Further analyses of the same fact table.
def authority_recovery(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The recovery view per health authority: quarterly totals, completion
    rate and waiting against the authority's own baseline-year mean.

    The baseline is a window over the authority × quarter aggregate,
    partitioned by authority (at most one row per quarter in a partition).
    """
    from ..functions import measures as M
    from ..schema import PERIOD

    q = fact.groupBy("health_authority", *PERIOD).agg(
        F.sum("waiting").alias("total_waiting"), F.sum("completed").alias("total_completed")
    )
    per_authority = Window.partitionBy("health_authority")
    in_base = F.col("fiscal_year_start") == F.lit(int(params.baseline_year))
    q = q.withColumns(
        {
            "_bw_s": F.sum(F.when(in_base, F.col("total_waiting"))).over(per_authority),
            "_bw_n": F.count(F.when(in_base, F.col("total_waiting"))).over(per_authority),
        }
    )
    return q.select(
        "health_authority",
        *PERIOD,
        "total_waiting",
        "total_completed",
        M.completion_rate("total_waiting", "total_completed").alias("completion_rate_pct"),
        half_away_div("_bw_s", "_bw_n").cast("double").alias("baseline_avg_waiting"),
        F.when(F.col("_bw_n") > 0, M.pct_vs_mean("total_waiting", "_bw_s", "_bw_n")).alias("waiting_vs_baseline_pct"),
    )


def procedure_wait_trends(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Yearly completed-weighted P50/P90 per named procedure, with the P50 of
    the same procedure ``comparison_offset`` years earlier and the change in
    days (both rounded means, so the change is exact)."""
    from ..functions import measures as M
    from ..operators import aggregates as A
    from ..operators import filters as FL

    rows = FL.reportable_rows(fact, params)
    y = A.with_weighted_means(
        rows.groupBy("procedure_group", "fiscal_year", "fiscal_year_start").agg(*A.totals(), *A.weighted_sums())
    )
    off = params.comparison_offset
    earlier = Window.partitionBy("procedure_group").orderBy("fiscal_year_start").rangeBetween(-off, -off)
    y = y.withColumn("_prior_t", F.max("_p50_t").over(earlier))
    return y.select(
        "procedure_group",
        "fiscal_year",
        "fiscal_year_start",
        "total_completed",
        M.from_tenths("_p50_t").alias("weighted_avg_p50"),
        M.from_tenths("_p90_t").alias("weighted_avg_p90"),
        M.from_tenths("_prior_t").alias(f"weighted_avg_p50_{off}yr_ago"),
        M.gap_vs_parent("_p50_t", "_prior_t").alias(f"p50_{off}yr_change_days"),
    )


def persistent_outliers(outliers: DataFrame) -> DataFrame:
    """Per hospital, authority and procedure: quarters scored, quarters
    flagged high and low, and the longest run of consecutive scored quarters
    flagged in the same direction.

    Runs are found with a window per hospital-procedure (one row per quarter)
    using the gaps-and-islands difference of two row numbers.  All figures come
    from these runs, so the outliers are computed and shuffled once.
    """
    keys = ["hospital_name", "health_authority", "procedure_group"]
    scored = outliers.filter(F.col("z_score_p50").isNotNull()).select(*keys, "period_sort_key", "outlier_direction")
    by_time = Window.partitionBy(*keys).orderBy("period_sort_key")
    by_dir = Window.partitionBy(*keys, "outlier_direction").orderBy("period_sort_key")
    runs = scored.withColumn("_island", F.row_number().over(by_time) - F.row_number().over(by_dir))
    lengths = runs.groupBy(*keys, "outlier_direction", "_island").agg(F.count(F.lit(1)).alias("_len"))

    def flagged(direction: Column) -> Column:
        return F.when(direction, F.col("_len")).otherwise(0)

    return lengths.groupBy(*keys).agg(
        F.sum("_len").alias("scored_quarters"),
        F.sum(flagged(F.col("outlier_direction") == "high")).alias("high_quarters"),
        F.sum(flagged(F.col("outlier_direction") == "low")).alias("low_quarters"),
        F.max(flagged(F.col("outlier_direction") != "within_range")).alias("longest_flagged_run"),
    )


AUTHORITY_RECOVERY_SQL = f"""
WITH fact AS ({SQ.FACT}),
q AS (SELECT health_authority, {SQ.PERIOD}, CAST(SUM(waiting) AS BIGINT) AS total_waiting,
             CAST(SUM(completed) AS BIGINT) AS total_completed FROM fact GROUP BY ALL),
b AS (SELECT health_authority, SUM(total_waiting) AS s, COUNT(total_waiting) AS n FROM q
      WHERE fiscal_year_start = 2018 GROUP BY 1)
SELECT q.health_authority, {", ".join("q." + c for c in SQ.PERIOD.split(", "))}, total_waiting, total_completed,
       {SQ.rnd('total_completed * 100', 'total_waiting + total_completed', 1)} AS completion_rate_pct,
       CAST({SQ.half('b.s', 'b.n')} AS DOUBLE) AS baseline_avg_waiting,
       CASE WHEN b.n > 0 THEN {SQ.rnd('(b.n * total_waiting - b.s) * 100', 'b.s', 1)} END AS waiting_vs_baseline_pct
FROM q LEFT JOIN b ON q.health_authority = b.health_authority
"""

PROCEDURE_WAIT_TRENDS_SQL = f"""
WITH fact AS ({SQ.FACT}),
y AS (SELECT procedure_group, fiscal_year, fiscal_year_start, CAST(SUM(completed) AS BIGINT) AS total_completed,
             SUM(CAST({_T50} AS HUGEINT) * completed) AS n50, SUM(CAST({_T90} AS HUGEINT) * completed) AS n90,
             SUM(completed) AS w
      FROM fact WHERE NOT percentile_suppressed AND procedure_group <> 'All Other Procedures' GROUP BY 1, 2, 3),
m AS (SELECT *, {SQ.half('n50', 'w')} AS a50, {SQ.half('n90', 'w')} AS a90 FROM y)
SELECT m.procedure_group, m.fiscal_year, m.fiscal_year_start, m.total_completed,
       m.a50 / 10.0 AS weighted_avg_p50, m.a90 / 10.0 AS weighted_avg_p90,
       p.a50 / 10.0 AS weighted_avg_p50_5yr_ago, (m.a50 - p.a50) / 10.0 AS p50_5yr_change_days
FROM m LEFT JOIN m p ON p.procedure_group = m.procedure_group AND p.fiscal_year_start = m.fiscal_year_start - 5
"""
