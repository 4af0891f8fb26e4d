"""Reading the published releases: raw sheet rows and the file register.

A folder of tables holds ``release_rows`` (raw sheet rows tagged with their
``source_file``), ``release_files`` (one row per published file) and
``loaded_facts`` (the fact table of the previous load), each as
``<name>.parquet``.

The register of release files has one row per published workbook and does
not grow with the data, so picking the current or prior release is a
metadata lookup: the chosen file name becomes a literal filter that the
Parquet scan pushes down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..operators.cleaning import clean_fact
from ..schema import FACT_SCHEMA, RELEASE_FILES_SCHEMA, SOURCE_FILE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_release_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows, with the columns that the files really have.

    A renamed or missing column thus shows in ``columns``, where the schema
    check looks, and no query reads it as NULL.
    """
    return spark.read.parquet(table_path(folder, "release_rows"))


def read_release_files(spark: SparkSession, folder: str) -> DataFrame:
    """The register of published files, read with its declared schema."""
    return spark.read.schema(RELEASE_FILES_SCHEMA).parquet(table_path(folder, "release_files"))


def read_loaded_facts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(folder, "loaded_facts"))


_REGISTER_CACHE: dict[tuple, list[tuple[str, object]]] = {}


def _file_stamp(spark: SparkSession, path: str) -> tuple | None:
    """(length, modification time) of a file or folder, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    st = fs.getFileStatus(p)
    return (st.getLen(), st.getModificationTime())


def final_files_in_order(files: DataFrame) -> list[tuple[str, object]]:
    """(file_name, published_at) of the final files, oldest first.

    The register holds one row per published file, a handful per year.
    """
    rows = (
        files.filter(F.col("status") == "final")
        .select("file_name", "published_at")
        .orderBy("published_at", "file_name")
        .collect()
    )
    return [(r["file_name"], r["published_at"]) for r in rows]


def rows_of(raw: DataFrame, file_name: str) -> DataFrame:
    """The raw rows of one file (a pushed-down equality filter)."""
    return raw.filter(F.col(SOURCE_FILE) == F.lit(file_name))


#: Setting: number of tasks that clean a release (unset: one per part of the files).
CLEANING_TASKS_CONF = "spark.waitlens.cleaningTasks"


def dealt_out(df: DataFrame) -> DataFrame:
    """The rows dealt to as many tasks as ``spark.waitlens.cleaningTasks`` says.

    A file with a single row group is read by one task.  If releases are
    stored like that, the setting lets all cores clean them, for one more
    shuffle.  Unset, rows are cleaned where they are read.
    """
    tasks = df.sparkSession.conf.get(CLEANING_TASKS_CONF, None)
    return df.repartition(int(tasks), *df.columns) if tasks else df


class ReleaseFolder:
    """The release tables of one folder, with the current and prior releases resolved."""

    def __init__(self, spark: SparkSession, folder: str, params: Params = DEFAULT):
        self.spark = spark
        self.folder = folder
        self.params = params

    @cached_property
    def raw(self) -> DataFrame:
        return read_release_rows(self.spark, self.folder)

    @cached_property
    def files(self) -> DataFrame:
        return read_release_files(self.spark, self.folder)

    def final_files(self) -> list[tuple[str, object]]:
        return self._finals

    @cached_property
    def _finals(self) -> list[tuple[str, object]]:
        """Final files of the register, oldest first.

        The register is a few rows; its parsed content is reused while the
        file's length and modification time stay the same.
        """
        path = table_path(self.folder, "release_files")
        stamp = _file_stamp(self.spark, path)
        key = (path, stamp)
        if stamp is None or key not in _REGISTER_CACHE:
            _REGISTER_CACHE[key] = final_files_in_order(self.files)
        return _REGISTER_CACHE[key]

    @cached_property
    def current(self) -> str:
        if not self._finals:
            raise ValueError("the register lists no final release")
        return self._finals[-1][0]

    @cached_property
    def prior(self) -> str:
        names = [f for f, _ in self._finals]
        if len(names) < 2:
            raise ValueError("the register lists no final release before the current one")
        return names[-2]

    def rows(self, file_name: str | None = None) -> DataFrame:
        """Raw rows of one file, by default the current release."""
        return dealt_out(rows_of(self.raw, file_name or self.current))

    def fact(self, file_name: str | None = None) -> DataFrame:
        """clean_fact of one file, by default the current release."""
        return clean_fact(self.rows(file_name), self.params)

    def prior_fact(self) -> DataFrame:
        return self.fact(self.prior)

    def loaded_facts(self) -> DataFrame:
        return dealt_out(read_loaded_facts(self.spark, self.folder))
