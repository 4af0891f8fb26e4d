"""Ready-to-run queries over a folder of release tables.

Each function takes a SparkSession and the folder holding
``release_rows.parquet``, ``release_files.parquet`` and
``loaded_facts.parquet``, and returns a DataFrame.  Jobs that store
results write under the session's workspace (see :mod:`waitlens.session`),
in a sub-folder named after the input folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT
from .operators.cleaning import clean_fact as clean
from .plans import continuity as C
from .plans import forecasts as FC
from .plans import jobs as JB
from .plans import profiling as P
from .plans import quality as Q
from .plans import regional as RG
from .plans import reports as R
from .plans import rollups as RL
from .plans import stored_views as SV
from .plans import views as V
from .session import workspace
from .sources.csv_files import CsvExport
from .sources.database import ReportingDatabase
from .sources.releases import ReleaseFolder
from .sources.store import SnapshotTable, VersionedFolder


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Workspace folder for the outputs of jobs run on ``tables_dir``."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    name = tables_dir.rstrip("/").rsplit("/", 1)[-1] or "tables"
    return f"{workspace(spark)}/{name}-{tag}"


def fact_store(spark: SparkSession, tables_dir: str, name: str = "fact_surgical_waits") -> SnapshotTable:
    return SnapshotTable(spark, f"{output_root(spark, tables_dir)}/{name}")


def csv_export(spark: SparkSession, tables_dir: str, name: str = "fact_surgical_waits_csv") -> CsvExport:
    return CsvExport(spark, f"{output_root(spark, tables_dir)}/{name}", table=name)


def _rf(spark: SparkSession, tables_dir: str) -> ReleaseFolder:
    return ReleaseFolder(spark, tables_dir, DEFAULT)


# -- cleaning and the views ------------------------------------------------
def clean_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rf(spark, tables_dir).fact()


def covid_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.covid_recovery(_rf(spark, tables_dir).fact())


def regional_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.regional_wait_times(_rf(spark, tables_dir).fact())


def procedure_volume_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.procedure_volume_trends(_rf(spark, tables_dir).fact())


def benchmark_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.benchmark_compliance(_rf(spark, tables_dir).fact())


def hospital_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.hospital_outliers(_rf(spark, tables_dir).fact())


def presented_hospital_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.presented_positions("hospital_outliers", V.hospital_outliers(_rf(spark, tables_dir).fact()))


def peer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.peer_stats(_rf(spark, tables_dir).fact())


def volume_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.volume_buckets(_rf(spark, tables_dir).fact())


def procedure_authority_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.procedure_authority_wait_times(_rf(spark, tables_dir).fact())


# -- raw-release profiles ---------------------------------------------------
def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_shape(_rf(spark, tables_dir).rows())


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_nulls(_rf(spark, tables_dir).rows())


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_numeric(_rf(spark, tables_dir).rows())


def profile_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_numeric_approx(_rf(spark, tables_dir).rows())


def null_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_alignment(_rf(spark, tables_dir).rows())


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.anomaly_count(_rf(spark, tables_dir).rows())


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sentinel_counts(_rf(spark, tables_dir).rows())


def zero_activity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.zero_activity_count(_rf(spark, tables_dir).rows())


def category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_coverage(_rf(spark, tables_dir).rows())


def category_coverage_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_coverage_approx(_rf(spark, tables_dir).raw)


def year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.year_coverage(_rf(spark, tables_dir).rows())


def suppression_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.suppression_profile(_rf(spark, tables_dir).fact(), "fiscal_year_start")


def suppression_by_authority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.suppression_profile(_rf(spark, tables_dir).fact(), "health_authority")


def release_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.release_profile_report(_rf(spark, tables_dir).raw)


# -- checks and comparisons -------------------------------------------------
def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_schema(_rf(spark, tables_dir).raw)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_keys(_rf(spark, tables_dir).fact())


def anomalous_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.anomalous_rows(_rf(spark, tables_dir).fact())


def anomaly_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return Q.anomaly_diff(rf.loaded_facts(), rf.fact())


def compare_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return Q.compare_releases(rf.prior_fact(), rf.fact())


def compare_with_loaded_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return Q.compare_releases(rf.loaded_facts(), rf.fact())


def dimension_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return Q.dimension_drift(rf.rows(rf.prior), rf.rows())


def release_precheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return Q.release_precheck(rf.rows(rf.prior), rf.rows())


def release_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return Q.release_label_check(rf.raw, rf.files)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    target = VersionedFolder(spark, f"{output_root(spark, tables_dir)}/quarantine")
    return JB.quarantine(spark, rf.raw, target)


# -- reports ----------------------------------------------------------------
def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.headline_kpis(_rf(spark, tables_dir).fact())


def authority_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.authority_load(_rf(spark, tables_dir).fact())


def backlog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.backlog_trend(_rf(spark, tables_dir).fact())


def recovery_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recovery_series(V.covid_recovery(_rf(spark, tables_dir).fact()))


def regional_gap_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.regional_gap_ranking(V.regional_wait_times(_rf(spark, tables_dir).fact()), "2023/24")


# Waiting-volume floor of the screened outlier report.
SCREEN_MIN_WAITING = 50


def screened_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.screened_outliers(V.hospital_outliers(_rf(spark, tables_dir).fact()), SCREEN_MIN_WAITING)


def recovery_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return R.recovery_vintages(rf.raw, rf.files)


def revision_impact_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return R.revision_impact_by_period(rf.raw, rf.prior, rf.current)


def release_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return R.release_row_changes(rf.prior_fact(), rf.fact())


def outlier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return R.outlier_changes(rf.prior_fact(), rf.fact())


def reclassified_procedure_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reclassified_procedure_candidates(_rf(spark, tables_dir).fact())


def authority_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.authority_recovery(_rf(spark, tables_dir).fact())


def procedure_wait_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.procedure_wait_trends(_rf(spark, tables_dir).fact())


def persistent_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.persistent_outliers(V.hospital_outliers(_rf(spark, tables_dir).fact()))


def facility_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.facility_reporting_gaps(_rf(spark, tables_dir).fact())


def late_reported_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return R.late_reported_rows(rf.prior_fact(), rf.fact())


def regional_average_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.regional_average_coverage(_rf(spark, tables_dir).fact())


def mix_adjusted_regional_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.mix_adjusted_regional_waits(_rf(spark, tables_dir).fact())


def wait_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.wait_change_drivers(_rf(spark, tables_dir).fact())


def waiting_list_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.waiting_list_flow(_rf(spark, tables_dir).fact())


def renamed_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rf = _rf(spark, tables_dir)
    return C.renamed_hospitals(rf.prior_fact(), rf.fact())


# Label of the release that the table of the previous load was made from.
LOADED_LABEL = "2024/25 Q2"


def fact_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts of the previous load and of each final release, with the times they were current."""
    rf = _rf(spark, tables_dir)
    loaded = rf.files.filter((F.col("status") == "final") & (F.col("release_label") == LOADED_LABEL)).agg(F.max("published_at")).first()[0]
    held = {r[0] for r in rf.raw.select("source_file").distinct().collect()}  # one row a release
    finals = [(name, at) for name, at in rf.final_files() if name in held]
    place = F.create_map(*[F.lit(v) for k, (name, _) in enumerate(finals) for v in (name, k + 1)])
    columns = [*C.NATURAL_KEY, *C.MEASURES]
    released = clean(rf.raw.filter(F.col("source_file").isin([name for name, _ in finals])), keep_source=True)
    versions = released.select(*columns, place[F.col("source_file")].alias("release")).union(rf.loaded_facts().select(*columns, F.lit(0)))
    return C.fact_version_history(versions, [loaded, *[at for _, at in finals]])


# -- jobs that store --------------------------------------------------------
def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.reconcile_rollups(_rf(spark, tables_dir).rows())


def masked_count_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.masked_count_bounds(_rf(spark, tables_dir).rows())


def wait_breach_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.wait_breach_forecast(_rf(spark, tables_dir).fact())


def _release_meta(rf: ReleaseFolder) -> dict:
    published = dict(rf.final_files())[rf.current]
    return {"source_file": rf.current, "published_at": published, "note": "refresh"}


def run_refresh(spark: SparkSession, tables_dir: str, hook=None) -> JB.RefreshResult:
    rf = _rf(spark, tables_dir)
    kwargs = {"hook": hook} if hook else {}
    return JB.refresh(
        spark, rf.rows(), fact_store(spark, tables_dir), csv_export(spark, tables_dir), DEFAULT, _release_meta(rf), **kwargs
    )


def refresh_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_refresh(spark, tables_dir).stored


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JB.stage_row_counts(spark, run_refresh(spark, tables_dir))


def validate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = run_refresh(spark, tables_dir)
    return Q.validate_load(_rf(spark, tables_dir).fact(), result.stored)


def csv_export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JB.csv_round_trip(spark, _rf(spark, tables_dir).fact(), csv_export(spark, tables_dir, "round_trip_csv"))


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JB.publish_views(spark, _rf(spark, tables_dir).fact(), f"{output_root(spark, tables_dir)}/views")


def reporting_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the prior and then the current release, and count what a new session finds after each."""
    rf = _rf(spark, tables_dir)
    location = f"{output_root(spark, tables_dir)}/reporting_database"
    rows = []
    for release in (rf.prior, rf.current):
        JB.publish_database(ReportingDatabase(spark, location), rf.fact(release), release)
        reader = ReportingDatabase(spark.newSession(), location)
        reader.open()
        rows += [(reader.release(), name, reader.spark.table(name).count()) for name in reader.names()]
    return spark.createDataFrame(rows, "source_file string, object_name string, row_count bigint")


def merge_release_into_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a stored table with the previous load, then merge the current release into it."""
    rf = _rf(spark, tables_dir)
    store = fact_store(spark, tables_dir, "merged_fact_table")
    store.replace(rf.loaded_facts(), {"note": "previous load"})
    return JB.merge_release(spark, store, rf.fact(), _release_meta(rf))


def incremental_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the views of the previous load, merge the current release into
    its facts, let the views follow, and report how far each of them moved."""
    rf = _rf(spark, tables_dir)
    root = f"{output_root(spark, tables_dir)}/incremental"
    facts, stored = SnapshotTable(spark, f"{root}/facts"), SV.StoredViews(spark, f"{root}/views")
    facts.replace(rf.loaded_facts(), {"note": "previous load"})
    before = stored.update(facts)
    JB.merge_release(spark, facts, rf.fact(), _release_meta(rf))
    return stored.changes(before, stored.update(facts))


def stored_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the previous fact table into a new stored table, merge the current
    release into it, and report the table's committed snapshots."""
    from .sources.store import new_id

    rf = _rf(spark, tables_dir)
    store = SnapshotTable(spark, f"{output_root(spark, tables_dir)}/history-{new_id()}")
    store.replace(rf.loaded_facts(), {"note": "previous load"})
    JB.merge_release(spark, store, rf.fact(), {**_release_meta(rf), "note": "merge of the current release"})
    return JB.snapshot_history(spark, store)


# -- workbook and streaming jobs --------------------------------------------
def refresh_from_workbooks(spark: SparkSession, workbook_dir: str, tables_dir: str) -> DataFrame:
    """Refresh the stored table from the workbook(s) in ``workbook_dir``."""
    from .sources.workbook import read_workbooks

    raw = read_workbooks(spark, workbook_dir)
    store = fact_store(spark, tables_dir, "fact_from_workbook")
    export = csv_export(spark, tables_dir, "fact_from_workbook_csv")
    return JB.refresh(spark, raw, store, export, DEFAULT, {"note": "workbook refresh"}).stored


class StopRequested(RuntimeError):
    """Raised by a refresh hook to stop a run part-way."""


def refresh_restart_after_stop(spark: SparkSession, tables_dir: str, stop_at: str = "exported") -> DataFrame:
    """Stop a refresh after one of its stages, then rerun it to completion.

    Returns the stored rows after the rerun; the stopped attempt left no
    committed snapshot, so it contributes nothing.
    """
    rf = _rf(spark, tables_dir)
    store = fact_store(spark, tables_dir, "restartable_fact_table")
    export = csv_export(spark, tables_dir, "restartable_fact_table_csv")

    def stop(stage: str) -> None:
        if stage == stop_at:
            raise StopRequested(stage)

    try:
        JB.refresh(spark, rf.rows(), store, export, DEFAULT, _release_meta(rf), hook=stop)
    except StopRequested:
        pass
    return JB.refresh(spark, rf.rows(), store, export, DEFAULT, _release_meta(rf)).stored


def _stream_root(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    from .session import stream_checkpoint_root
    from .sources.store import new_id

    run = new_id()
    ckpt = f"{stream_checkpoint_root(spark)}/{name}-{run}"
    return f"{output_root(spark, tables_dir)}/{name}-{run}", ckpt


def stream_release_ingest(spark: SparkSession, landing: str, tables_dir: str) -> DataFrame:
    from .streaming import releases as S

    out, ckpt = _stream_root(spark, tables_dir, "stream_ingest")
    store = SnapshotTable(spark, f"{out}/fact")
    S.ingest_releases(spark, S.release_stream(spark, landing), _rf(spark, tables_dir).files, store, ckpt)
    return store.read()


def stream_recovery_view(spark: SparkSession, landing: str, tables_dir: str) -> DataFrame:
    from .streaming import releases as S

    out, ckpt = _stream_root(spark, tables_dir, "stream_recovery")
    store = SnapshotTable(spark, f"{out}/fact")
    results = VersionedFolder(spark, f"{out}/recovery")
    S.recovery_view(spark, S.release_stream(spark, landing), _rf(spark, tables_dir).files, store, results, ckpt)
    return S.latest_recovery(spark, results)


def stream_anomaly_alerts(spark: SparkSession, landing: str, tables_dir: str) -> DataFrame:
    from .streaming import releases as S

    out, ckpt = _stream_root(spark, tables_dir, "stream_alerts")
    state = VersionedFolder(spark, f"{out}/state")
    alerts = VersionedFolder(spark, f"{out}/alerts")
    S.anomaly_alerts(spark, S.release_stream(spark, landing), _rf(spark, tables_dir).files, state, alerts, ckpt)
    return S.read_alerts(spark, alerts)


def stream_quarantine_bad_rows(spark: SparkSession, landing: str, tables_dir: str) -> DataFrame:
    from .streaming import releases as S

    out, ckpt = _stream_root(spark, tables_dir, "stream_quarantine")
    S.quarantine_stream(spark, S.release_stream(spark, landing), f"{out}/quarantine", ckpt)
    return S.read_quarantine(spark, f"{out}/quarantine")


def stream_release_profile(spark: SparkSession, landing: str, tables_dir: str) -> DataFrame:
    from .streaming import releases as S

    out, ckpt = _stream_root(spark, tables_dir, "stream_profile")
    results = VersionedFolder(spark, f"{out}/profile")
    S.release_profile_stream(spark, S.release_stream(spark, landing), results, ckpt)
    return S.latest_profile(spark, results)
