"""License search, filter audit and periodic runs against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.llm import filter_audit, licenses, periodic, queries

from . import plain


def license_texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(8)
    notices, texts = list(licenses.NOTICES), []
    for k in range(120):
        words = draw.choice(notices).split()
        for _ in range(draw.randint(0, 5)):  # some words are missing, changed or moved
            at = draw.randrange(len(words))
            words[at : at + 1] = draw.choice([[], ["other"], [words[at], "and"], [draw.choice(words)]])
        lead = draw.choices(["the", "of", "license", "software", "x"], k=draw.randint(0, 40))
        texts.append((k, draw.choice([" ", ", ", "\n"]).join(lead + words + lead)))
    odd = [None, "", "MIT License", "mit licenses", "the MIT-License; CC/BY cc by cc by", "license mit license mit license", "GNU general public", "by cc", "é mit license", "mit license " * 3000]
    return [*texts, *enumerate(odd, 200), (None, "Apache License"), (200, "Apache License")]


def test_license_templates_are_bounded():
    with pytest.raises(ValueError):
        licenses.templates({"word " * 2000: "long"})


def repeated_texts() -> list[list[int]]:
    draw, texts = random.Random(7), []
    for _ in range(250):
        own = []
        for _ in range(draw.randint(0, 5)):
            own += draw.choices(range(draw.choice([1, 2, 3, 9, 30])), k=draw.randint(0, 20)) * draw.choice([1, 1, 2, 3, 5, 9])
        texts.append(own * draw.choice([1, 1, 1, 3]))
    return texts


def test_runs_of_many_texts_together():
    texts = repeated_texts()
    for k in range(0, len(texts), 5):
        some = texts[k : k + 5]
        bounds = np.cumsum([0, *map(len, some)])
        got = periodic.find_runs(np.array([x for t in some for x in t], np.int64), bounds).tolist()
        assert got == [[start + at, start + length + at, period] for t, at in zip(some, bounds.tolist()) for start, length, period in plain.runs(t)]


def test_runs_of_a_long_text():
    words = np.arange(300_000) % 7001
    words[150_000] = 9000
    got = periodic.find_runs(np.unique(words, return_inverse=True)[1], np.array([0, len(words)])).tolist()
    assert got == [[0, 150_000, 7001], [150_001, 300_000, 7001]]


def test_the_strongest_run_is_reported(spark):
    frame = spark.createDataFrame([(1, "a b " * 12 + "c " + "d " * 24 + "e " + "f " * 24), (2, "a b")], "doc_id long, text string")
    rows = {r["doc_id"]: tuple(r)[1:6] for r in queries.periodic_runs(frame).collect()}
    assert rows == {1: (3, 25, 24, 1, 24000), 2: (0, None, None, None, None)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    assert licenses.find_licenses(none).count() == 0
    assert filter_audit.audit(none, none, F.col("lang")).count() == 0
    assert periodic.collapse_runs(none).count() == 0
