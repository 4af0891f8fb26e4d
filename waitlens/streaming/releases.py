"""Structured Streaming over arriving release files.

Release files land in a folder as Parquet files of raw rows; the stream
reads one file per micro-batch (``maxFilesPerTrigger=1``), so each
release's rows arrive together.  The jobs are:

* :func:`ingest_releases` keeps the stored fact table equal to the newest
  final release seen (drafts and older files never replace it);
* :func:`recovery_view` keeps the quarterly recovery figures of that
  release;
* :func:`anomaly_alerts` raises the anomalous rows each final release adds
  relative to the final release published before it;
* :func:`quarantine_stream` appends malformed raw rows to a quarantine
  table (the file sink is exactly-once through its commit log);
* :func:`release_profile_stream` keeps per-file profile counts with a
  streaming aggregation whose state lives in the checkpoint.

Restarts: the streaming checkpoint replays an unfinished micro-batch, and
every write below is idempotent for a replayed batch (the applied release
and the written outputs are recorded in committed snapshots and checked
first), so no file is applied, alerted or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..operators.cleaning import clean_fact
from ..plans import quality as Q
from ..plans import views as V
from ..plans.profiling import _count_if, _missing
from ..functions.calendar import is_valid_quarter_label, is_valid_year_label
from ..functions.text import strip_unicode
from ..operators.cleaning import is_rollup
from ..schema import RAW_SCHEMA, SOURCE_FILE
from ..sources.store import SnapshotTable, VersionedFolder, committed_versions, new_id

ANOMALY_COLUMNS = (SOURCE_FILE, "fiscal_year", "quarter", "health_authority", "hospital_name", "procedure_group", "completed")
ALERT_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'completed' else 'string'}" for c in ANOMALY_COLUMNS)
FOUND_SCHEMA = f"{ALERT_SCHEMA}, anomalous boolean, batch bigint"


def release_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw rows of the release files arriving in ``landing`` (oldest first)."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("pathGlobFilter", "*.parquet")
        .parquet(landing)
    )


class FileRegister:
    """Status and publication time of each release file (a small register)."""

    def __init__(self, release_files: DataFrame):
        self.rows = {r["file_name"]: (r["status"], r["published_at"]) for r in release_files.collect()}

    def finals_in(self, batch: DataFrame) -> list[tuple[str, object]]:
        names = [r[0] for r in batch.select(SOURCE_FILE).distinct().collect()]
        out = [(n, self.rows[n][1]) for n in names if n in self.rows and self.rows[n][0] == "final"]
        return sorted(out, key=lambda x: (x[1], x[0]))


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _write_once(folder: VersionedFolder, name: str, rows: DataFrame) -> None:
    """Write ``rows`` as a version called ``name`` unless that is committed.

    Each attempt has a folder of its own, so what a stopped one has left
    behind is never read and does not stop the next.
    """
    if not any(v == name or v.startswith(f"{name}-try-") for v in folder.versions()):
        rows.write.parquet(folder.new_path(f"{name}-try-{new_id()}"))


def _newer(store: SnapshotTable, published_at) -> bool:
    meta = store.meta()
    return meta is None or meta.get("published_at") is None or published_at > meta["published_at"]


def ingest_releases(
    spark: SparkSession,
    raw_stream: DataFrame,
    release_files: DataFrame,
    store: SnapshotTable,
    checkpoint: str,
    params: Params = DEFAULT,
    on_apply=None,
    available_now: bool = True,
):
    """Keep the stored table equal to clean_fact of the newest final release.

    Arriving rows are kept under the table's folder.  A release may come in
    several files: the table is replaced again, from all of its rows, as more
    arrive.  The register is read with every batch, and rows whose release it
    does not list yet wait for a later batch.

    ``on_apply(batch_df_of_file, file_name, version, batch_id)`` runs after
    a file is applied.
    """
    landed = VersionedFolder(spark, f"{store.root}/landed")

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_once(landed, f"{batch_id:012d}", batch)
        rows = spark.read.schema(RAW_SCHEMA).parquet(*[landed.new_path(v) for v in landed.versions()])
        finals = FileRegister(release_files).finals_in(rows)
        if not finals:
            return
        name, published = finals[-1]
        meta = store.meta() or {}
        more = meta.get("source_file") == name and meta["batch_id"] != batch_id and not batch.filter(F.col(SOURCE_FILE) == F.lit(name)).isEmpty()
        if more or _newer(store, published):
            fact = clean_fact(rows.filter(F.col(SOURCE_FILE) == F.lit(name)), params)
            store.replace(fact, {"source_file": name, "published_at": published, "batch_id": batch_id})
        if on_apply is not None and store.meta() and store.meta().get("source_file") == name:
            on_apply(name, store.versions()[-1], batch_id)

    return _run(raw_stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def recovery_view(
    spark: SparkSession,
    raw_stream: DataFrame,
    release_files: DataFrame,
    store: SnapshotTable,
    results: VersionedFolder,
    checkpoint: str,
    params: Params = DEFAULT,
    available_now: bool = True,
):
    """Keep the recovery figures of the newest applied final release.

    The figures of a store snapshot are written once, under the snapshot's
    version, so a replayed batch finds them and writes nothing.
    """

    def refresh_figures(name: str, version: str, batch_id: int) -> None:
        _write_once(results, version, V.covid_recovery(store.read(version), params))

    return ingest_releases(spark, raw_stream, release_files, store, checkpoint, params, refresh_figures, available_now)


def latest_recovery(spark: SparkSession, results: VersionedFolder) -> DataFrame:
    path = results.latest_path()
    if path is None:
        raise ValueError("no final release has been applied yet")
    return spark.read.parquet(path)


def anomaly_alerts(
    spark: SparkSession,
    raw_stream: DataFrame,
    release_files: DataFrame,
    state: VersionedFolder,
    alerts: VersionedFolder,
    checkpoint: str,
    params: Params = DEFAULT,
    available_now: bool = True,
):
    """Alert the anomalous rows each final release adds to the final release before it.

    A release may come in several files and in several batches.  So each
    batch keeps the anomalous rows of the final releases in it, which are few,
    and then compares releases by all that has been kept: ``alerts`` gets a
    version for the batch with all alerts so far, and a row that arrives later
    is neither missed nor alerted twice.

    The register is read with every batch.  Rows of releases that it does not
    list yet are carried along until it does; drafts are dropped.  Both are
    kept under ``state``, named after the batch, so a replayed batch finds
    what it has done.
    """
    waiting = VersionedFolder(spark, f"{state.root}/unlisted")
    found = VersionedFolder(spark, f"{state.root}/anomalies")

    def read(folder: VersionedFolder, schema, versions: list[str]) -> DataFrame:
        paths = [folder.new_path(v) for v in versions]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        this = f"{batch_id:012d}"
        rows = batch.unionByName(read(waiting, RAW_SCHEMA, [v for v in waiting.versions() if v < this][-1:]))
        register = FileRegister(release_files)
        _write_once(waiting, this, rows.filter(~F.col(SOURCE_FILE).isin(list(register.rows))))
        # What this batch has left waiting stays there, even if the register lists it by the time of a replay.
        left = {r[0] for r in read(waiting, RAW_SCHEMA, [v for v in waiting.versions() if v >= this][:1]).select(SOURCE_FILE).distinct().collect()}
        names = [name for name, _ in register.finals_in(rows) if name not in left]
        fact = clean_fact(rows.filter(F.col(SOURCE_FILE).isin(names)), params, keep_source=True)
        # A release without anomalous rows still is the one before the next.
        arrived = spark.createDataFrame([(name,) for name in names], f"{SOURCE_FILE} string")
        new = fact.filter("anomalous_percentile").select(*ANOMALY_COLUMNS, F.lit(True).alias("anomalous"))
        new = new.unionByName(arrived.withColumn("anomalous", F.lit(False)), allowMissingColumns=True)
        _write_once(found, this, new.withColumn("batch", F.lit(batch_id).cast("long")))
        _write_once(alerts, this, added_anomalies(read(found, FOUND_SCHEMA, found.versions()), register))

    return _run(raw_stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def added_anomalies(found: DataFrame, register: FileRegister) -> DataFrame:
    """The rows of each release beyond those of the release applied before it, repeats included.

    A release that first arrives after one published later is never applied.
    Each row counts for its own release and against the next one, so that all
    releases are compared in one aggregate.
    """
    first = found.groupBy(SOURCE_FILE).agg(F.min("batch").alias("batch")).collect()  # one row a release
    names = []
    for _, published, name in sorted((r["batch"], register.rows[r[SOURCE_FILE]][1], r[SOURCE_FILE]) for r in first):
        if not names or published > register.rows[names[-1]][1]:
            names.append(name)
    pairs = found.sparkSession.createDataFrame(
        [(name, name, 1) for name in names[1:]] + [(name, after, -1) for name, after in zip(names, names[1:])],
        f"{SOURCE_FILE} string, alerted string, sign int",
    )
    keys = ANOMALY_COLUMNS[1:]
    more = found.filter("anomalous").join(F.broadcast(pairs), SOURCE_FILE).groupBy("alerted", *keys).agg(F.sum("sign").alias("more"))
    repeated = more.filter("more > 0").withColumn("_", F.explode(F.sequence(F.lit(1), F.col("more").cast("int"))))
    return repeated.select(F.col("alerted").alias(SOURCE_FILE), *keys)


def read_alerts(spark: SparkSession, alerts: VersionedFolder) -> DataFrame:
    """All alerts up to the newest complete batch."""
    path = alerts.latest_path()
    if path is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(path)


def quarantine_stream(
    spark: SparkSession, raw_stream: DataFrame, sink: str, checkpoint: str, params: Params = DEFAULT, available_now: bool = True
):
    """Append the raw rows that would make cleaning fail, with the reason."""
    bad = Q.bad_rows(raw_stream, params)
    writer = bad.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the quarantine sink, through its commit log (committed files only)."""
    return spark.read.parquet(sink)


PROFILE_METRICS = ("rows", "rollup_rows", "masked_waiting", "masked_completed", "blank_counts", "null_p50", "bad_label_rows")


def release_profile_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    results: VersionedFolder,
    checkpoint: str,
    params: Params = DEFAULT,
    available_now: bool = True,
):
    """Per-file profile counts, kept by a streaming aggregation.

    The aggregation state is in the checkpoint, so a restart resumes the
    counts; each micro-batch writes the complete result (one row per file)
    as a version named after the batch, once.
    """
    rollup = is_rollup(params=params)
    bad_label = ~rollup & (
        ~is_valid_year_label(strip_unicode("FISCAL_YEAR")) | ~is_valid_quarter_label(strip_unicode("QUARTER"))
    )
    counts = raw_stream.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(rollup).alias("rollup_rows"),
        _count_if(F.col("WAITING").isNotNull() & _missing("WAITING")).alias("masked_waiting"),
        _count_if(F.col("COMPLETED").isNotNull() & _missing("COMPLETED")).alias("masked_completed"),
        _count_if(F.col("WAITING").isNull() | F.col("COMPLETED").isNull()).alias("blank_counts"),
        _count_if(_missing("PERCENTILE_COMP_50TH")).alias("null_p50"),
        _count_if(bad_label).alias("bad_label_rows"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_once(results, f"{batch_id:012d}", batch)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def latest_profile(spark: SparkSession, results: VersionedFolder) -> DataFrame:
    schema = "source_file string, " + ", ".join(f"{m} bigint" for m in PROFILE_METRICS)
    path = results.latest_path()
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


__all__ = [
    "release_stream",
    "ingest_releases",
    "recovery_view",
    "latest_recovery",
    "anomaly_alerts",
    "added_anomalies",
    "read_alerts",
    "quarantine_stream",
    "read_quarantine",
    "release_profile_stream",
    "latest_profile",
    "committed_versions",
]
