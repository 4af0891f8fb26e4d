"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Edges that a task holds to shorten their paths.
HELD = 1 << 20


def to_smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest that these edges connect it with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _shorter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect what those of a task do, each to the smallest node the task knows of."""
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = (np.concatenate([held, batch.column(k).to_numpy()]) for k, held in enumerate((a, b)))
        if len(a) > HELD:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, to_smallest(a, b))), ["a", "b"])
            a = b = np.zeros(0, np.int64)
    yield pa.RecordBatch.from_arrays(list(map(pa.array, to_smallest(a, b))), ["a", "b"])


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low).filter("a != b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes of ``edges`` (``a``, ``b``).

    Nodes point to the smallest node they know of, at first among the edges of
    one task.  Each round, a node's neighbours and the node itself are linked
    to the smallest among them, which shortens all paths at once, until nothing
    changes.  A round shuffles as many rows as there are edges; nothing is
    collected.
    """
    # All edges of a node meet in one task, so that each node leaves it with one.
    edges = edges.select("a", "b").repartition("a").distinct()
    edges = stored(edges.mapInArrow(_shorter, "a long, b long").distinct(), "edges")
    before = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        state = _state(edges)
        if state == before:
            break
        before = state
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
