"""Shared folders and row numbers for jobs that read their input more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, workspace


#: The least number of splits that files are read in.
SPLITS = "spark.sql.files.minPartitionNum"


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder that all executors share: in the checkpoint folder the
    cluster names, or else in the session's workspace."""
    root = checkpoint_dir(spark) or workspace(spark)
    return f"{root.rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a shared folder and read it back.

    Several later steps then read the rows without computing them again, and
    a lost executor repeats none of the work before this point.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame, id_column: str, text_column: str, *more: str) -> DataFrame:
    """Columns ``row``, ``doc_id``, ``text`` and ``more``, and no others.

    ``row`` tells rows with the same id apart.  It follows from a row's place
    in the splits of the table's files.  Spark sizes these by the cores it has
    when a job starts; as executors may come and go between the jobs that read
    the table, the session keeps to the number it has now.
    """
    spark = docs.sparkSession
    if spark.conf.get(SPLITS, None) is None:
        spark.conf.set(SPLITS, spark.sparkContext.defaultParallelism)
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
        *more,
    )


def with_listed(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``df`` and a column ``listed``: whether its ``row`` is a ``row`` of ``rows``.

    Row numbers are dense, so the list is kept as one bit for each of 64
    neighbours.  That is small enough to be sent to where the texts are, which
    then need not be shuffled.
    """
    bit = F.expr("shiftleft(1L, cast(row & 63 as int))")
    bits = stored(rows.groupBy(F.shiftright("row", 6).alias("_place")).agg(F.bit_or(bit).alias("_bits")), "listed")
    found = df.join(bits, F.shiftright(df["row"], 6) == bits["_place"], "left")
    return found.select(*df.columns, F.expr("coalesce(getbit(_bits, cast(row & 63 as int)) = 1, false)").alias("listed"))


def fold_of(id_column: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row belongs to, by its id (null: the id is an empty text)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds
