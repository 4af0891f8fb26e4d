"""Ready-to-run queries over a folder that holds ``documents.parquet``,
``benchmark.parquet`` and ``embeddings.parquet``.

Each function takes a SparkSession and the folder and returns a DataFrame over
the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import credentials, decontaminate, filter_audit, language, licenses, maxent, near_copies, neighbours, packing, periodic, personal_data, repeats, token_files
from .tables import fold_of, new_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each text by a maximum-entropy model; a seventh of the texts is held out of its training."""
    return maxent.score(_table(spark, tables_dir, "documents"), fold_of("doc_id", 7) == 2)


def tokenizer_path() -> str:
    """The tokenizer that token counts and ids refer to unless another is given."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each text."""
    docs = _table(spark, tables_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit(docs))


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token ids in ORC files, and read back where each document lies and its ids' checksum."""
    folder = new_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer_file or tokenizer_path())
    return token_files.checksums(token_files.read_token_files(spark, folder))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and hex secrets in each text, with the weak ones that belong to others nearby."""
    found = credentials.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, credentials.STRONG), F.sha2(credentials.listed(F.col("base")), 256).alias("base_sha256"), credentials.listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The training sequence and position of each document."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file or tokenizer_path())


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.group_near_copies(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere too, and a digest of the others."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each document that lie in passages of benchmark items."""
    return decontaminate.find_benchmark(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of each hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.search(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each text by a model that a quarter of the texts is held out of."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", fold_of("doc_id", 4) == 2)
    model = language.fit(docs.filter(~F.col("held_out")))
    return language.identify(docs, model, "doc_id", "text", "held_out").select("doc_id", "held_out", "lang_pred", "score", "rejected")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices in each document, and where the phrases stand."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents"))
    starts = F.transform("phrases", lambda x: x["start"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named, noted = (F.transform(column, lambda x: x["label"]) for column in ("phrases", "notices"))
    share = F.array_max(F.transform(F.concat("phrases", "notices"), lambda x: x["share"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, noted)).alias("labels"), F.coalesce(share, F.lit(0.0)).alias("score"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order they could run in."""
    return filter_audit.audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), F.col("lang"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The strongest run of repeated words in each document, with digests of all runs and of the text without them."""
    found = periodic.collapse_runs(docs)
    # More periods come first, then the earlier start and the shorter period.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(lines, "").alias("lines"), "kept")
    return rows.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )
