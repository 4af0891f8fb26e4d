"""Stored tables with atomic replacement, built from plain Parquet folders.

A stored table is a sequence of immutable snapshots:

``<root>/data/run=<id>/fiscal_year_start=<y>/quarter_number=<q>/part-*.parquet``
    the rows one run wrote, partitioned by fiscal year and quarter;
``<root>/snapshots/v=<id>/part-*.json``
    the snapshot's manifest: which period folders make up the table.

Spark's file commit protocol writes ``_SUCCESS`` only after every task's
output is in place, so a manifest folder with ``_SUCCESS`` is a committed
snapshot, and readers always take the newest committed one.  A run that is
stopped part-way leaves no committed manifest and is never read; the
previous snapshot stays readable throughout.  A merge writes only the
periods that changed and points the new manifest at the old folders for
the rest.  Nothing is ever deleted: old runs are left for the operator's
retention policy.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schema import FACT_SCHEMA

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("fiscal_year_start", T.IntegerType()),
        T.StructField("quarter_number", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


def new_id() -> str:
    """A version id that sorts in time order."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jpath(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _jpath(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[str]:
    """Ids of the committed version folders ``<root>/<prefix><id>``, oldest first."""
    out = []
    for name in list_dirs(spark, root):
        if name.startswith(prefix) and exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(name[len(prefix) :])
    return sorted(out)


class VersionedFolder:
    """An output folder whose every write is a new committed version."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "v="):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def new_path(self, version: str | None = None) -> str:
        return f"{self.root}/{self.prefix}{version or new_id()}"

    def versions(self) -> list[str]:
        return committed_versions(self.spark, self.root, self.prefix)

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/{self.prefix}{v[-1]}" if v else None

    def write_parquet(self, df: DataFrame, version: str | None = None) -> str:
        path = self.new_path(version)
        df.write.parquet(path)
        return path

    def read_parquet(self, schema: T.StructType) -> DataFrame:
        path = self.latest_path()
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType, source: str = "parquet", **options: str) -> None:
    """Make table ``name`` of the current database show the files in ``path``.

    The catalog changes the location in one step, so readers find either all
    of the old rows or all of the new ones.
    """
    table = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source=source, schema=schema, **options)


@dataclass
class StagedRun:
    """Data folders written by one run, not yet part of any snapshot."""

    run_id: str
    leaves: list[tuple[int, int, str]]


class SnapshotTable:
    """A fact-shaped table replaced atomically and merged by period."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = FACT_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]

    @property
    def data_root(self) -> str:
        return f"{self.root}/data"

    @property
    def snapshot_root(self) -> str:
        return f"{self.root}/snapshots"

    # -- writing ---------------------------------------------------------
    def stage(self, df: DataFrame) -> StagedRun:
        """Write the rows as a new run, partitioned by year and quarter."""
        run_id = new_id()
        run_path = f"{self.data_root}/run={run_id}"
        # Rebalance by period: adaptive execution sizes each output file
        # (splitting a period that holds many rows, merging small ones), so a
        # task writes few large files instead of one file per period it saw.
        balanced = df.select(*self.columns).hint("rebalance", "fiscal_year_start", "quarter_number")
        balanced.write.partitionBy("fiscal_year_start", "quarter_number").parquet(run_path)
        leaves = []
        for ydir in list_dirs(self.spark, run_path):
            if not ydir.startswith("fiscal_year_start="):
                continue
            y = int(ydir.split("=", 1)[1])
            for qdir in list_dirs(self.spark, f"{run_path}/{ydir}"):
                if qdir.startswith("quarter_number="):
                    leaves.append((y, int(qdir.split("=", 1)[1]), f"{run_path}/{ydir}/{qdir}"))
        return StagedRun(run_id, leaves)

    def commit(self, leaves: list[tuple[int, int, str]], meta: dict | None = None) -> str:
        """Make ``leaves`` the table: one small manifest write, atomic by _SUCCESS."""
        meta = dict(meta or {})
        rows = [
            ("meta", None, None, None, meta.get("source_file"), meta.get("published_at"), meta.get("batch_id"), meta.get("note"))
        ]
        rows += [("leaf", p, y, q, None, None, None, None) for y, q, p in sorted(leaves)]
        version = new_id()
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
        manifest.write.json(f"{self.snapshot_root}/v={version}")
        return version

    def replace(self, df: DataFrame, meta: dict | None = None) -> str:
        """Replace the whole table with ``df``."""
        staged = self.stage(df)
        return self.commit(staged.leaves, meta)

    # -- reading ---------------------------------------------------------
    def versions(self) -> list[str]:
        return committed_versions(self.spark, self.snapshot_root)

    def manifest(self, version: str | None = None) -> list | None:
        """Manifest rows of a snapshot (the latest by default); one per period."""
        versions = self.versions()
        if not versions:
            return None
        version = version or versions[-1]
        return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.snapshot_root}/v={version}").collect()

    def meta(self) -> dict | None:
        m = self.manifest()
        if m is None:
            return None
        row = next(r for r in m if r["kind"] == "meta")
        return row.asDict()

    def leaves(self, version: str | None = None) -> list[tuple[int, int, str]]:
        m = self.manifest(version) or []
        return [(r["fiscal_year_start"], r["quarter_number"], r["path"]) for r in m if r["kind"] == "leaf"]

    def read_leaves(self, leaves: list[tuple[int, int, str]]) -> DataFrame:
        if not leaves:
            return self.spark.createDataFrame([], self.schema)
        read_schema = T.StructType(self.schema.fields + [T.StructField("run", T.StringType())])
        df = self.spark.read.schema(read_schema).option("basePath", self.data_root).parquet(*[p for _, _, p in leaves])
        return df.select(*self.columns)

    def read(self, version: str | None = None) -> DataFrame:
        """The rows of the newest committed snapshot (empty if none)."""
        return self.read_leaves(self.leaves(version))

    def exists(self) -> bool:
        return bool(self.versions())
