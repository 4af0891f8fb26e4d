"""Stored tables: atomic replacement, stopped runs, merges and exports."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from waitlens.schema import FACT_SCHEMA
from waitlens.sources.store import SnapshotTable

from .builders import fact_rows


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="waitlens-store-")


def test_empty_store_reads_empty(spark, root):
    store = SnapshotTable(spark, f"{root}/t")
    assert store.read().count() == 0 and store.read().schema == FACT_SCHEMA


def test_replace_then_read_back(spark, root):
    store = SnapshotTable(spark, f"{root}/t")
    a = fact_rows(spark, [{"fiscal_year_start": 2019 + i % 3, "quarter_number": 1 + i % 4, "waiting": i} for i in range(20)])
    store.replace(a)
    assert _bag(store.read()) == _bag(a)
    b = a.filter(F.col("waiting") < 5)
    store.replace(b)
    assert _bag(store.read()) == _bag(b)
    assert len(store.versions()) == 2
