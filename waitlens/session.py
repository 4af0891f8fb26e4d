"""Session settings and shared folders.

The library never picks a machine-local folder: checkpoints go to the
folder the cluster names in ``spark.checkpoint.dir``, and stored outputs
go under the session's workspace (``spark.waitlens.workspace``, else a
``waitlens`` folder in ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from measured
# sizes, merges small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WORKSPACE_CONF = "spark.waitlens.workspace"


def builder(app_name: str = "waitlens") -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getCheckpointDir()
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder to go to."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Where streaming queries keep their checkpoints: the shared checkpoint
    folder when the cluster names one, else a folder in the workspace."""
    folder = checkpoint_dir(spark)
    return (folder.rstrip("/") if folder else workspace(spark) + "/_stream_checkpoints") + "/waitlens"


def workspace(spark: SparkSession) -> str:
    """Root folder of the stored tables and exports of this library."""
    value = spark.conf.get(WORKSPACE_CONF, None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/waitlens"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers in one plan.

    The rows are written to the shared checkpoint folder, or else to the
    workspace, and read back.  This also cuts the lineage, so a lost executor
    does not recompute the upstream stages.
    """
    spark = df.sparkSession
    path = f"{(checkpoint_dir(spark) or workspace(spark)).rstrip('/')}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
