"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it has written.  The first four return
the columns of the documents table; the last says which sequence each document
goes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import credentials, decontaminate, language, near_copies, packing
from waitlens.llm.queries import tokenizer_path
from waitlens.llm.tables import new_folder, with_listed


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the texts that are in no language the corpus has labels for, or hold no letter."""
    return docs.filter(~language.rejected(language.fit(docs))("text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the table."""
    groups = near_copies.group_near_copies(docs)
    copies = groups.filter("row != first_row").select("row")
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    return with_listed(numbered, copies).filter("not listed").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    for index in decontaminate.indexes(docs, benchmark):
        docs = docs.filter(~decontaminate.holds_benchmark(spark, index)("text"))
    return docs


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret in their texts."""
    found = credentials.find_secrets(docs.select("doc_id", "text", F.struct("*").alias("doc")), "doc_id", "text", credentials.SCOPE, "doc")
    text = credentials.redacted(F.col("text"), F.col("spans"))
    doc = F.when(F.size("spans") == 0, F.col("doc")).otherwise(F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast("long")))
    return found.select(doc.alias("doc")).select("doc.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and position of each document's pieces."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
