"""The five analytical views and the queries derived from their parts.

Each view is a function of the fact table returning a DataFrame; none of
them sorts (see :func:`presented`), so a downstream consumer does not pay
for an order it does not need.

Plan shape at scale: every view starts with a partial + final hash
aggregate, after which its data is dimension-sized (periods, authorities,
procedures).  Only the outlier view stays at facility grain; its peer
statistics are broadcast (one row per procedure and quarter) so the facility
rows are shuffled once, for their own aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions import measures as M
from ..functions.rounding import as_dec, half_away_div, half_away_div_long, sqrt_correct, sqrt_estimate
from ..operators import aggregates as A
from ..operators import filters as FL
from ..operators import joins as J
from ..operators import windows as W
from ..schema import PERIOD
from ..session import materialize
from ..sqlref import FACT as _FACT
from ..sqlref import PERIOD as _P
from ..sqlref import half as _half
from ..sqlref import rnd as _rnd
from ..sqlref import tenths as _t

VIEW_NAMES = (
    "covid_recovery",
    "regional_wait_times",
    "procedure_volume_trends",
    "benchmark_compliance",
    "hospital_outliers",
)


def covid_recovery(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quarterly province totals against the mean quarter of the baseline year.

    All fact rows count, suppressed and residual included.  The baseline is
    a window over the period totals (one row per quarter), so the fact
    table is scanned once.
    """
    q = A.period_totals(fact)
    everything = Window.partitionBy()
    in_base = F.col("fiscal_year_start") == F.lit(int(params.baseline_year))
    q = q.withColumns(
        {
            "_bw_s": F.sum(F.when(in_base, F.col("total_waiting"))).over(everything),
            "_bw_n": F.count(F.when(in_base, F.col("total_waiting"))).over(everything),
            "_bc_s": F.sum(F.when(in_base, F.col("total_completed"))).over(everything),
            "_bc_n": F.count(F.when(in_base, F.col("total_completed"))).over(everything),
        }
    )
    suffix = f"{params.baseline_year}_{(params.baseline_year + 1) % 100:02d}"
    return q.select(
        *PERIOD,
        "total_waiting",
        "total_completed",
        M.completion_rate("total_waiting", "total_completed").alias("completion_rate_pct"),
        half_away_div("_bw_s", "_bw_n").cast("double").alias(f"baseline_avg_waiting_{suffix}"),
        half_away_div("_bc_s", "_bc_n").cast("double").alias(f"baseline_avg_completed_{suffix}"),
        F.when(F.col("_bw_n") > 0, M.pct_vs_mean("total_waiting", "_bw_s", "_bw_n")).alias("waiting_vs_baseline_pct"),
    )


def _regional_sums(fact: DataFrame, params: Params) -> DataFrame:
    rows = FL.reportable_rows(fact, params)
    return rows.groupBy("health_authority", *PERIOD).agg(*A.totals(), *A.weighted_sums())


def regional_wait_times(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Completed-weighted P50/P90 per authority and quarter against the province.

    The provincial means come from the same exact integer sums, added up
    over the authorities of the quarter with a window, so the detail rows
    are read and shuffled once.
    """
    return _regional_waits(_regional_sums(fact, params))


def _regional_waits(r: DataFrame) -> DataFrame:
    per_period = Window.partitionBy("period_sort_key")
    r = r.withColumns(
        {
            "_pn50": F.sum("_num50").over(per_period),
            "_pn90": F.sum("_num90").over(per_period),
            "_pw": F.sum("_weight").over(per_period),
        }
    )
    r = r.withColumns(
        {
            "_a50": half_away_div("_num50", "_weight"),
            "_a90": half_away_div("_num90", "_weight"),
            "_v50": half_away_div("_pn50", "_pw"),
            "_v90": half_away_div("_pn90", "_pw"),
        }
    )
    return r.select(
        "health_authority",
        *PERIOD,
        "total_completed",
        "total_waiting",
        M.from_tenths("_a50").alias("weighted_avg_p50"),
        M.from_tenths("_a90").alias("weighted_avg_p90"),
        M.days_to_weeks("_a50").alias("weighted_avg_p50_weeks"),
        M.days_to_weeks("_a90").alias("weighted_avg_p90_weeks"),
        M.from_tenths("_v50").alias("provincial_p50"),
        M.from_tenths("_v90").alias("provincial_p90"),
        M.days_to_weeks("_v50").alias("provincial_p50_weeks"),
        M.days_to_weeks("_v90").alias("provincial_p90_weeks"),
        M.gap_vs_parent("_a50", "_v50").alias("gap_vs_provincial_p50_days"),
        M.gap_vs_parent("_a90", "_v90").alias("gap_vs_provincial_p90_days"),
    )


def procedure_volume_trends(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Yearly totals per procedure against five years earlier, ranked per year.

    The earlier year is found with a range frame over the procedure × year
    aggregate (``fiscal_year_start - offset`` exactly), so a missing year
    gives NULL rather than the row before it, and the fact rows are read
    once.  The window is partitioned by procedure over at most one row per
    fiscal year.
    """
    annual = A.annual_totals(FL.exclude_residual(fact, params))
    off = params.comparison_offset
    earlier = Window.partitionBy("procedure_group").orderBy("fiscal_year_start").rangeBetween(-off, -off)
    cmp_ = annual.withColumns(
        {
            "annual_waiting_prior": F.sum("annual_waiting").over(earlier),
            "annual_completed_prior": F.sum("annual_completed").over(earlier),
        }
    )
    cmp_ = cmp_.select(
        "procedure_group",
        "fiscal_year",
        "fiscal_year_start",
        "covid_flag",
        "provisional_flag",
        "annual_waiting",
        "annual_completed",
        F.col("annual_waiting_prior").alias(f"waiting_{off}yr_ago"),
        F.col("annual_completed_prior").alias(f"completed_{off}yr_ago"),
        M.change_abs("annual_waiting", "annual_waiting_prior").alias(f"waiting_{off}yr_change_abs"),
        M.change_pct("annual_waiting", "annual_waiting_prior").alias(f"waiting_{off}yr_change_pct"),
    )
    return W.rank_within(cmp_, "fiscal_year_start", "annual_waiting", "procedure_group", "rank_by_waiting")


def volume_buckets(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Named procedures cut into count-based buckets by waiting in the ranking year."""
    vol = A.group_volume(fact, params.ranking_year, params.residual_procedure)
    return W.volume_buckets(vol, "total_waiting", params.volume_buckets, "procedure_group").select(
        "procedure_group", "total_waiting", "volume_bucket"
    )


def high_volume_groups(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return volume_buckets(fact, params).filter(F.col("volume_bucket") == F.lit(params.kept_bucket)).select("procedure_group")


def _procedure_authority(rows: DataFrame) -> DataFrame:
    return A.weighted_percentiles(rows, ["procedure_group", "health_authority", *PERIOD])


def with_targets(df: DataFrame, p50_days: int, p90_days: int, p50: str = "_p50_t", p90: str = "_p90_t") -> DataFrame:
    """Append the two target literals and the three compliance flags."""
    return df.withColumns(
        {
            "p50_threshold_days": F.lit(int(p50_days)).cast("int"),
            "p90_threshold_days": F.lit(int(p90_days)).cast("int"),
            "p50_compliant": M.within_target(p50, p50_days),
            "p90_compliant": M.within_target(p90, p90_days),
            "fully_compliant": M.within_all_targets(p50, p90, p50_days, p90_days),
        }
    )


def benchmark_compliance(fact: DataFrame, params: Params = DEFAULT, shared: bool = True) -> DataFrame:
    """Weighted waits of the high-volume procedures against the two targets.

    One aggregate at procedure × authority × quarter × suppressed grain
    serves both the volume ranking (all rows of the ranking year) and the
    output (reportable rows); it is materialized once and read twice.
    """
    named = FL.exclude_residual(fact, params)
    g = named.groupBy("procedure_group", "health_authority", *PERIOD, "percentile_suppressed").agg(
        *A.totals(), *A.weighted_sums()
    )
    return _compliance(materialize(g) if shared else g, params)


def _compliance(g: DataFrame, params: Params) -> DataFrame:
    vol = FL.year_slice(g, params.ranking_year).groupBy("procedure_group").agg(F.sum("total_waiting").alias("total_waiting"))
    high = W.volume_buckets(vol, "total_waiting", params.volume_buckets, "procedure_group").filter(
        F.col("volume_bucket") == F.lit(params.kept_bucket)
    )
    rows = J.restrict_to_groups(g.filter(~F.col("percentile_suppressed")), high, "procedure_group")
    g = with_targets(A.with_weighted_means(rows), params.p50_target_days, params.p90_target_days)
    return g.select(
        "procedure_group",
        "health_authority",
        *PERIOD,
        "total_waiting",
        "total_completed",
        M.from_tenths("_p50_t").alias("weighted_avg_p50"),
        M.from_tenths("_p90_t").alias("weighted_avg_p90"),
        "p50_threshold_days",
        "p90_threshold_days",
        "p50_compliant",
        "p90_compliant",
        "fully_compliant",
    )


def procedure_authority_wait_times(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Weighted P50/P90 per procedure, authority and quarter for every named
    procedure (the compliance view without the high-volume selection)."""
    g = _procedure_authority(FL.reportable_rows(fact, params))
    return g.select(
        "procedure_group",
        "health_authority",
        "period_sort_key",
        "total_waiting",
        "total_completed",
        M.from_tenths("_p50_t").alias("weighted_avg_p50"),
        M.from_tenths("_p90_t").alias("weighted_avg_p90"),
    )


HOSPITAL_KEYS = ("hospital_name", "health_authority", "procedure_group")


def hospital_summary(fact: DataFrame, params: Params = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Per hospital, authority, procedure and quarter (and ``by``): totals and
    weighted means in tenths (``_p50_t``, ``_p90_t``)."""
    return A.weighted_percentiles(FL.reportable_rows(fact, params), [*by, *HOSPITAL_KEYS, *PERIOD])


def _peer_scale(moments: DataFrame, peers: Sequence[str]) -> DataFrame:
    """What a hospital's score needs of its peers: their rounded statistics and
    ``_per_dev``, a hundredth of a z-score for each unit of n·h − Σt.

    The square of a hundred times the z-score, times four, is (n·h − Σt)² · ``_zn`` / ``_zd``.
    """
    n = as_dec("_n")
    m = moments.withColumns({"_vn": n * F.col("_q50") - F.col("_s50") * F.col("_s50"), "_vd": n * (n - 1)})
    m = m.withColumns({"_sk": F.when(F.col("_n") > 1, sqrt_estimate("_vn", "_vd")), "_zn": (n - 1) * 40000, "_zd": n * F.col("_vn")})
    return m.select(
        *peers,
        "_n",
        F.col("_s50").cast("long").alias("_s50"),
        as_dec("_zn").alias("_zn"),
        as_dec("_zd").alias("_zd"),
        F.when(F.col("_zd") > 0, F.sqrt(F.col("_zn").cast("double") / F.col("_zd").cast("double")) / 2.0).alias("_per_dev"),
        M.from_tenths(half_away_div("_s50", "_n")).alias("provincial_avg_p50"),
        M.from_tenths(sqrt_correct("_vn", "_vd", "_sk")).alias("provincial_std_p50"),
        M.from_tenths(half_away_div("_s90", "_n90")).alias("provincial_avg_p90"),
    )


def hospital_outliers(fact: DataFrame, params: Params = DEFAULT, shared: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Hospitals whose weighted median lies more than k standard deviations
    from the unweighted mean of their peers (same procedure and quarter).

    With ``shared`` the hospital summary, read by both the peer statistics
    and the output, is materialized once (see :func:`waitlens.session.materialize`);
    without it the definition stays lazy, as for a registered SQL view.
    ``by`` names columns that keep several fact tables apart, such as one of
    release names; they come first in the result.

    Peer statistics are exact moments of integer tenths, so the mean, the
    standard deviation and the z-score are rounded on their exact values:
    z² = (n·h − Σt)²·(n−1) / (n·(nΣt² − (Σt)²)) is rational.  All that is the
    same for a procedure and quarter is computed there, once.  A hospital's
    z-score is then one product of doubles, and only if that lies next to a
    rounding boundary, an integer test decides.  The integers fit 38 digits up
    to some hundred million peers; beyond that the job fails.
    """
    hs = hospital_summary(fact, params, by)
    hs = materialize(hs) if shared else hs
    peers = (*by, "procedure_group", "period_sort_key")
    s = J.attach_dimension_stats(hs, _peer_scale(A.peer_moments(hs, peers), peers), peers)
    s = s.withColumn("_dev", F.col("_n") * F.col("_p50_t") - F.col("_s50"))
    s = s.withColumn("_x", F.abs("_dev") * F.col("_per_dev"))  # a hundred times the z-score
    s = s.withColumn("_down", F.floor("_x"))
    odd, dev = F.col("_down") * 2 + 1, as_dec("_dev")
    close = F.abs(F.col("_x") - F.col("_down") - 0.5) < (F.col("_x") + 1) * 1e-9
    up = F.when(close, dev * dev * F.col("_zn") >= as_dec(odd * odd) * F.col("_zd")).otherwise(F.col("_x") - F.col("_down") > 0.5)
    s = s.withColumn("_zm", F.col("_down") + up.cast("long"))
    s = s.withColumn("_z", F.when(F.col("_dev") < 0, -F.col("_zm")).otherwise(F.col("_zm")).cast("double") / 100.0)
    z = F.col("_z")
    k = params.outlier_threshold
    return s.select(
        *by,
        *HOSPITAL_KEYS,
        *PERIOD,
        "total_waiting",
        "total_completed",
        M.from_tenths("_p50_t").alias("hospital_p50"),
        M.from_tenths("_p90_t").alias("hospital_p90"),
        "provincial_avg_p50",
        "provincial_std_p50",
        "provincial_avg_p90",
        F.col("_n").alias("reporting_hospital_count"),
        (half_away_div_long(F.col("_dev") * 1000, "_s50") / 10.0).alias("deviation_from_avg_pct"),
        z.alias("z_score_p50"),
        M.outlier_flag(z, k).alias("outlier_flag"),
        M.outlier_direction(z, k).alias("outlier_direction"),
    )


def peer_stats(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Unweighted mean and sample standard deviation of hospital P50/P90 per
    procedure and quarter among hospitals with a P50; not rounded."""
    m = A.peer_moments(hospital_summary(fact, params))

    def std(nc, sc, qc):
        n = F.col(nc).cast("double")
        var = (as_dec(nc) * F.col(qc) - F.col(sc) * F.col(sc)).cast("double") / (n * (n - 1.0))
        return F.when(F.col(nc) > 1, F.sqrt(F.greatest(var, F.lit(0.0))) / 10.0)

    return m.select(
        "procedure_group",
        "period_sort_key",
        (F.col("_s50").cast("double") / (F.col("_n").cast("double") * 10.0)).alias("avg_p50"),
        std("_n", "_s50", "_q50").alias("std_p50"),
        F.when(F.col("_n90") > 0, F.col("_s90").cast("double") / (F.col("_n90").cast("double") * 10.0)).alias("avg_p90"),
        std("_n90", "_s90", "_q90").alias("std_p90"),
        F.col("_n").cast("long").alias("hospital_count"),
    )


def quarter_sums(fact: DataFrame) -> DataFrame:
    """Sums per procedure, authority, quarter and suppression, from which
    :func:`views_of_sums` makes all views but that of the hospitals."""
    g = fact.groupBy("procedure_group", "health_authority", *PERIOD, "percentile_suppressed")
    return g.agg(*A.totals(""), *A.weighted_sums())


def views_of_sums(sums: DataFrame, params: Params = DEFAULT) -> dict[str, DataFrame]:
    """The views that follow from :func:`quarter_sums`, without reading facts.

    The recovery and trend views add up waiting and completed, so sums serve
    them like facts; the other two also need the weighted waits.
    """
    regional = FL.reportable_rows(sums, params).groupBy("health_authority", *PERIOD).agg(*A.totals(), *A.summed_weights())
    named = FL.exclude_residual(sums, params).withColumnsRenamed({"waiting": "total_waiting", "completed": "total_completed"})
    return {
        "covid_recovery": covid_recovery(sums, params),
        "regional_wait_times": _regional_waits(regional),
        "procedure_volume_trends": procedure_volume_trends(sums, params),
        "benchmark_compliance": _compliance(named, params),
    }


# Presentation order of each view, applied only when a caller asks for it.
PRESENTATION_ORDER = {
    "covid_recovery": lambda: [F.col("period_sort_key")],
    "regional_wait_times": lambda: [F.col("period_sort_key"), F.col("health_authority")],
    "procedure_volume_trends": lambda: [F.col("fiscal_year_start").desc(), F.col("rank_by_waiting")],
    "benchmark_compliance": lambda: [F.col("period_sort_key"), F.col("procedure_group"), F.col("health_authority")],
    "hospital_outliers": lambda: [
        F.col("period_sort_key"),
        F.col("procedure_group"),
        F.abs(F.coalesce(F.col("z_score_p50"), F.lit(0.0))).desc(),
    ],
}


def presented(view_name: str, df: DataFrame) -> DataFrame:
    """The view in its presentation order (a global sort; use last)."""
    return df.orderBy(*PRESENTATION_ORDER[view_name]())


def with_position(view_name: str, df: DataFrame) -> DataFrame:
    """Number rows 1..n in presentation order.

    A global row_number runs in one task, so it is reserved for the
    presentation of results; for the facility-grain outlier view use
    :func:`presented_positions`, which numbers rows with a distributed sort.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*PRESENTATION_ORDER[view_name]())).cast("long"))


def presented_positions(view_name: str, df: DataFrame) -> DataFrame:
    """Positions 1..n in presentation order without a single-task window.

    The rows are sorted with a distributed range sort and stored with their
    partition and offset inside it, which come from
    ``monotonically_increasing_id``; the per-partition row counts (one
    small row per partition) give each partition's starting position.
    """
    keys = PRESENTATION_ORDER[view_name]()
    tagged = materialize(df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables (for tests).

COVID_RECOVERY_SQL = f"""
WITH fact AS ({_FACT}),
q AS (SELECT {_P}, CAST(SUM(waiting) AS BIGINT) AS total_waiting, CAST(SUM(completed) AS BIGINT) AS total_completed
      FROM fact GROUP BY ALL),
b AS (SELECT SUM(total_waiting) AS bws, COUNT(total_waiting) AS bwn, SUM(total_completed) AS bcs, COUNT(total_completed) AS bcn
      FROM q WHERE fiscal_year_start = 2018)
SELECT {_P}, total_waiting, total_completed,
       {_rnd('total_completed * 100', 'total_waiting + total_completed', 1)} AS completion_rate_pct,
       CAST({_half('bws', 'bwn')} AS DOUBLE) AS baseline_avg_waiting_2018_19,
       CAST({_half('bcs', 'bcn')} AS DOUBLE) AS baseline_avg_completed_2018_19,
       CASE WHEN bwn > 0 THEN {_rnd('(bwn * total_waiting - bws) * 100', 'bws', 1)} END AS waiting_vs_baseline_pct
FROM q, b
"""

_REPORTABLE = "NOT percentile_suppressed AND procedure_group <> 'All Other Procedures'"
_SUMS = (
    f"CAST(SUM(waiting) AS BIGINT) AS total_waiting, CAST(SUM(completed) AS BIGINT) AS total_completed, "
    f"SUM(CAST({_t('percentile_comp_50th')} AS HUGEINT) * completed) AS num50, "
    f"SUM(CAST({_t('percentile_comp_90th')} AS HUGEINT) * completed) AS num90, SUM(completed) AS w"
)

REGIONAL_WAIT_TIMES_SQL = f"""
WITH fact AS ({_FACT}),
r AS (SELECT health_authority, {_P}, {_SUMS} FROM fact WHERE {_REPORTABLE} GROUP BY ALL),
p AS (SELECT period_sort_key, SUM(num50) AS pn50, SUM(num90) AS pn90, SUM(w) AS pw FROM r GROUP BY period_sort_key),
x AS (SELECT r.*, {_half('num50', 'w')} AS a50, {_half('num90', 'w')} AS a90, {_half('pn50', 'pw')} AS v50, {_half('pn90', 'pw')} AS v90
      FROM r JOIN p USING (period_sort_key))
SELECT health_authority, {_P}, total_completed, total_waiting,
       a50 / 10.0 AS weighted_avg_p50, a90 / 10.0 AS weighted_avg_p90,
       {_half('a50', '7')} / 10.0 AS weighted_avg_p50_weeks, {_half('a90', '7')} / 10.0 AS weighted_avg_p90_weeks,
       v50 / 10.0 AS provincial_p50, v90 / 10.0 AS provincial_p90,
       {_half('v50', '7')} / 10.0 AS provincial_p50_weeks, {_half('v90', '7')} / 10.0 AS provincial_p90_weeks,
       (a50 - v50) / 10.0 AS gap_vs_provincial_p50_days, (a90 - v90) / 10.0 AS gap_vs_provincial_p90_days
FROM x
"""

PROCEDURE_VOLUME_TRENDS_SQL = f"""
WITH fact AS ({_FACT}),
a AS (SELECT procedure_group, fiscal_year, fiscal_year_start,
             MAX(CAST(covid_flag AS INTEGER)) AS covid_flag, MAX(CAST(provisional_flag AS INTEGER)) AS provisional_flag,
             CAST(SUM(waiting) AS BIGINT) AS annual_waiting, CAST(SUM(completed) AS BIGINT) AS annual_completed
      FROM fact WHERE procedure_group <> 'All Other Procedures' GROUP BY 1, 2, 3),
c AS (SELECT a.*, p.annual_waiting AS waiting_5yr_ago, p.annual_completed AS completed_5yr_ago,
             a.annual_waiting - p.annual_waiting AS waiting_5yr_change_abs,
             CASE WHEN p.annual_waiting > 0 THEN {_rnd('(a.annual_waiting - p.annual_waiting) * 100', 'p.annual_waiting', 1)} END
               AS waiting_5yr_change_pct
      FROM a LEFT JOIN a p ON a.procedure_group = p.procedure_group AND a.fiscal_year_start = p.fiscal_year_start + 5)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY fiscal_year_start ORDER BY annual_waiting DESC NULLS LAST, procedure_group)
               AS BIGINT) AS rank_by_waiting
FROM c
"""

_BUCKETS = f"""
v AS (SELECT procedure_group, CAST(SUM(waiting) AS BIGINT) AS total_waiting FROM fact
      WHERE fiscal_year_start = 2023 AND procedure_group <> 'All Other Procedures' GROUP BY 1),
b AS (SELECT procedure_group, total_waiting,
             CAST(NTILE(4) OVER (ORDER BY total_waiting ASC NULLS LAST, procedure_group) AS INTEGER) AS volume_bucket FROM v)
"""

VOLUME_BUCKETS_SQL = f"WITH fact AS ({_FACT}), {_BUCKETS} SELECT * FROM b"

_PROC_AUTH = f"""
g AS (SELECT procedure_group, health_authority, {_P}, {_SUMS} FROM fact WHERE {_REPORTABLE} GROUP BY ALL),
gm AS (SELECT *, {_half('num50', 'w')} AS a50, {_half('num90', 'w')} AS a90 FROM g)
"""

BENCHMARK_COMPLIANCE_SQL = f"""
WITH fact AS ({_FACT}), {_BUCKETS}, {_PROC_AUTH}
SELECT procedure_group, health_authority, {_P}, total_waiting, total_completed,
       a50 / 10.0 AS weighted_avg_p50, a90 / 10.0 AS weighted_avg_p90,
       182 AS p50_threshold_days, 364 AS p90_threshold_days,
       a50 <= 1820 AS p50_compliant, a90 <= 3640 AS p90_compliant,
       CASE WHEN a50 IS NULL OR a90 IS NULL THEN NULL ELSE a50 <= 1820 AND a90 <= 3640 END AS fully_compliant
FROM gm WHERE procedure_group IN (SELECT procedure_group FROM b WHERE volume_bucket = 4)
"""

PROCEDURE_AUTHORITY_WAIT_TIMES_SQL = f"""
WITH fact AS ({_FACT}), {_PROC_AUTH}
SELECT procedure_group, health_authority, period_sort_key, total_waiting, total_completed,
       a50 / 10.0 AS weighted_avg_p50, a90 / 10.0 AS weighted_avg_p90
FROM gm
"""

_HOSP = f"""
h AS (SELECT hospital_name, health_authority, procedure_group, {_P}, {_SUMS} FROM fact WHERE {_REPORTABLE} GROUP BY ALL),
hm AS (SELECT *, {_half('num50', 'w')} AS h50, {_half('num90', 'w')} AS h90 FROM h),
s AS (SELECT procedure_group, period_sort_key, COUNT(*) AS n, SUM(h50) AS s50, SUM(h50 * h50) AS q50,
             COUNT(h90) AS n90, SUM(h90) AS s90, SUM(h90 * h90) AS q90
      FROM hm WHERE h50 IS NOT NULL GROUP BY 1, 2)
"""

HOSPITAL_OUTLIERS_SQL = f"""
WITH fact AS ({_FACT}), {_HOSP},
j AS (SELECT hm.*, s.n, s.s50, s.q50, s.n90, s.s90,
             CASE WHEN s.n > 1 AND s.n * s.q50 - s.s50 * s.s50 > 0 AND hm.h50 IS NOT NULL THEN
               round(CAST(s.n * hm.h50 - s.s50 AS DOUBLE)
                     / (s.n * sqrt(CAST(s.n * s.q50 - s.s50 * s.s50 AS DOUBLE) / (s.n * (s.n - 1)))) * 100) / 100 END AS z
      FROM hm LEFT JOIN s USING (procedure_group, period_sort_key))
SELECT hospital_name, health_authority, procedure_group, {_P}, total_waiting, total_completed,
       h50 / 10.0 AS hospital_p50, h90 / 10.0 AS hospital_p90,
       {_half('s50', 'n')} / 10.0 AS provincial_avg_p50,
       CASE WHEN n > 1 THEN round(sqrt(CAST(n * q50 - s50 * s50 AS DOUBLE) / (n * (n - 1)))) / 10.0 END AS provincial_std_p50,
       {_half('s90', 'n90')} / 10.0 AS provincial_avg_p90,
       CAST(n AS BIGINT) AS reporting_hospital_count,
       CASE WHEN h50 IS NOT NULL THEN {_rnd('(n * h50 - s50) * 100', 's50', 1)} END AS deviation_from_avg_pct,
       z + 0.0 AS z_score_p50,
       abs(z) > 2.0 AS outlier_flag,
       CASE WHEN z IS NULL THEN NULL WHEN z > 2.0 THEN 'high' WHEN z < -2.0 THEN 'low' ELSE 'within_range' END
         AS outlier_direction
FROM j
"""

PEER_STATS_SQL = f"""
WITH fact AS ({_FACT}), {_HOSP}
SELECT procedure_group, period_sort_key,
       s50 / (10.0 * n) AS avg_p50,
       CASE WHEN n > 1 THEN sqrt(greatest(CAST(n * q50 - s50 * s50 AS DOUBLE), 0) / (n * (n - 1.0))) / 10.0 END AS std_p50,
       CASE WHEN n90 > 0 THEN s90 / (10.0 * n90) END AS avg_p90,
       CASE WHEN n90 > 1 THEN sqrt(greatest(CAST(n90 * q90 - s90 * s90 AS DOUBLE), 0) / (n90 * (n90 - 1.0))) / 10.0 END AS std_p90,
       CAST(n AS BIGINT) AS hospital_count
FROM s
"""
