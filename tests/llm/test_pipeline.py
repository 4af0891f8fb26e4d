"""The corpus pipeline on a small table (all texts and credentials are made up for the test)."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from waitlens.llm.tables import new_folder, with_listed

needs_tokenizer = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")), reason="no tokenizer files")


def test_copies_are_left_out_without_a_shuffle_of_the_texts(spark):
    rows = [(k, f"the made up text number {k // 2} of the test", "a1", None, 1) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert left.count() == 20


def test_rows_of_a_list_are_told_from_others(spark):
    wanted = {0, 1, 63, 64, 127, 128, 5000, (7 << 33) + 63, (7 << 33) + 64}
    rows = sorted(wanted | {2, 62, 65, 129, 4999, 7 << 33, (8 << 33) + 63})
    df = spark.createDataFrame([(k, str(k)) for k in rows], "row long, text string")
    repeated = spark.createDataFrame([(k,) for k in wanted] * 2, "row long")
    found = with_listed(df, repeated)
    assert found.columns == ["row", "text", "listed"] and found.count() == len(rows)
    assert {r["row"] for r in found.filter(F.col("listed")).collect()} == wanted


@needs_tokenizer
def test_each_stage_takes_what_it_should_and_no_more(spark):
    draw = random.Random(2)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(300)] for lang, letters in (("a1", "abcdefg"), ("b2", "qrstuvw"))}
    text = lambda lang, n=60: " ".join(draw.choices(words[lang], k=n))
    docs = [(k, text(lang), lang) for k, lang in enumerate(["a1", "b2"] * 40)]
    copied, passage = docs[4][1], text("a1", 12)
    docs += [(100, copied, "a1"), (101, copied + " more", None), (102, text("a1") + " " + passage + " " + text("a1"), None)]
    docs += [(103, text("b2") + " password = hunter2hunter2 " + text("b2"), "b2"), (104, None, None), (105, "12 !", "a1"), (106, "жщ ючы " * 40, None)]
    folder = new_folder(spark, "test-pipeline")
    rows = [(i, t, lang, None, len(t or "")) for i, t, lang in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left, table = [], spark.read.parquet(f"{folder}/documents.parquet")
    columns = table.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, table, folder).write.parquet(f"{folder}/stage{k}")
        table = spark.read.parquet(f"{folder}/stage{k}")
        left.append({r["doc_id"] for r in table.select("doc_id").collect()})
        assert k == 4 or table.columns == columns
    all_ids = {i for i, *_ in docs}
    assert all_ids - left[0] == {104, 105, 106}
    assert len(left[0] - left[1]) == 2 and left[0] - left[1] <= {4, 100, 101}
    assert left[1] - left[2] == {102}
    assert left[2] == left[3] == left[4]
    cleaned = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/stage3").collect()}
    assert "hunter2" not in cleaned[103] and all(cleaned[i] == t for i, t, _ in docs if i in cleaned and i != 103)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == left[4]
