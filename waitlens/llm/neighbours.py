"""Approximate nearest neighbours by balanced posting lists.

Vectors are grouped around centroids, and each centroid has a list of the
vectors near to it.  A vector that lies between centroids is put on several
lists, so that a search need not visit them all.

A query finds its lists through a graph that links each centroid with those
near to it: it goes from link to link towards itself and then through all
centroids up to some multiple of the nearest one's distance.  So a query
between many centroids reads more lists than one close to a single centroid.
The multiple that is needed depends on the vectors, so it is measured: some
queries are compared with all vectors, and it is set so that the lists read
hold the wanted share of the neighbours found in this way.

Lists that hold more vectors than others, for instance thousands of copies of
one, are divided, and their parts are searched by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Vectors of a list, on average.
LIST_SIZE = 256
#: Vectors from which the centroids are fitted, at most; there are at most an eighth as many centroids.
SAMPLE = 50_000
#: A vector goes on the lists of up to so many centroids, within this ratio of the nearest distance.
COPIES, COPY_RATIO = 3, 1.05
#: Links of a centroid to its nearest, and the least multiple of the nearest distance that a search follows them to.
LINKS, REACH = 16, 1.15
#: Share of the true neighbours that the lists read must hold, measured on so many queries.
RECALL, TRIALS = 0.95, 256
#: Most vectors, and most queries, of one task's part of a list.
PART = 20_000


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)[None], 0)


def _closeness(x: np.ndarray, y: np.ndarray, penalty: np.ndarray | float = 0.0) -> np.ndarray:
    """Squared distances less each ``x``'s own square, which does not change their order."""
    out = x @ (-2 * y.T)
    out += (y * y).sum(1) + penalty
    return out


def close_lists(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroids of each vector, nearest first, and whether it goes on their lists."""
    found = np.argpartition(_closeness(x, centroids), min(COPIES, len(centroids)) - 1, axis=1)[:, :COPIES]
    far = np.sqrt(((centroids[found] - x[:, None]) ** 2).sum(2))
    order = np.lexsort((found, far), axis=1)
    found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
    return found, far <= COPY_RATIO * far[:, :1] + 1e-6


def fit_centroids(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of groups of about equal size: a group that grows too large pays for it in distance."""
    random = np.random.default_rng(3)
    centroids = x[random.permutation(len(x))[:k]].copy()
    penalty = np.zeros(len(centroids), x.dtype)
    for _ in range(rounds):
        nearest = np.concatenate([_closeness(x[i : i + 1024], centroids, penalty).argmin(1) for i in range(0, len(x), 1024)])
        held = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, x)
        centroids = np.where(held[:, None] > 0, total / np.maximum(held, 1)[:, None].astype(x.dtype), x[random.integers(0, len(x), len(centroids))])
        penalty += 0.02 * (held / max(1.0, held.mean()) - 1).clip(-1, 4).astype(x.dtype)
    return centroids.astype(x.dtype)


class CentroidGraph:
    """Centroids linked with those near to them, and the number of vectors on each one's list."""

    def __init__(self, centroids: np.ndarray, held: np.ndarray):
        n = len(centroids)
        self.centroids, self.held = centroids, held
        self.usual = 1e-6  # least distance that multiples are taken of, for queries that equal a centroid
        random = np.random.default_rng(4)
        self.gates = np.sort(random.permutation(n)[: 4 * int(np.ceil(np.sqrt(n)))])
        width = min(LINKS + 1, n)
        near = np.concatenate([np.argpartition(_closeness(centroids[i : i + 1024], centroids), width - 1, axis=1)[:, :width] for i in range(0, n, 1024)])
        ring = random.permutation(n)  # joins parts that are far from each other
        one, other = np.concatenate([np.repeat(np.arange(n), width), ring]), np.concatenate([near.ravel(), np.roll(ring, 1)])
        pairs = np.unique(np.concatenate([one * n + other, other * n + one]))
        self.links, self.starts = pairs % n, np.searchsorted(pairs // n, np.arange(n + 1))

    def limit(self, far: np.ndarray, ratio: float) -> np.ndarray:
        return ratio * np.maximum(far.min(1, keepdims=True), self.usual)

    def search(self, x: np.ndarray, ratio: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Centroids by distance for each vector, and which of them to read.

        Those within ``ratio`` of the nearest are read, and more if their lists
        hold fewer than ``least`` vectors.
        """
        far = np.full((len(x), len(self.centroids)), np.inf, np.float32)
        far[:, self.gates] = np.sqrt(_distances(x, self.centroids[self.gates]))
        followed = np.zeros(far.shape, bool)
        while True:
            few = np.isfinite(far) @ self.held < least
            query, at = np.nonzero(~followed & np.isfinite(far) & (few[:, None] | (far <= self.limit(far, max(ratio, REACH)))))
            if not len(query):
                break
            followed[query, at] = True
            n = self.starts[at + 1] - self.starts[at]
            link = np.arange(n.sum()) + np.repeat(self.starts[at] - np.cumsum(n) + n, n)
            new = np.zeros(far.shape, bool)
            new[np.repeat(query, n), self.links[link]] = True
            query, at = np.nonzero(new & np.isinf(far))
            for i in range(0, len(query), 1 << 16):
                q, c = query[i : i + (1 << 16)], at[i : i + (1 << 16)]
                far[q, c] = np.sqrt(((x[q] - self.centroids[c]) ** 2).sum(1))
        order = np.argsort(far, axis=1, kind="stable")
        near = np.take_along_axis(far, order, 1)
        before = np.cumsum(self.held[order], axis=1) - self.held[order]
        return order, np.isfinite(near) & ((near <= self.limit(far, ratio)) | (before < least))

    def measured_ratio(self, x: np.ndarray, lists: pd.DataFrame, recall: float, least: int) -> float:
        """The ratio at which searches for ``x`` read the share ``recall`` of their neighbours.

        ``lists`` has a row for each list that holds a neighbour: ``query``
        (place in ``x``), ``row`` and ``list``.
        """
        far = np.sqrt(_distances(x, self.centroids))
        self.usual = max(self.usual, float(np.median(far.min(1))))
        lists = lists.assign(ratio=(far / self.limit(far, 1.0))[lists["query"], lists["list"]])
        needed = np.sort(lists.groupby(["query", "row"])["ratio"].min().to_numpy())
        if not len(needed):
            return 1.0
        ratio, every = float(needed[int(np.ceil(recall * len(needed))) - 1]), float(far.max() / self.usual)
        while ratio < every:  # links may miss a few lists, so the search itself is measured
            order, keep = self.search(x, ratio, least)
            read = np.zeros(far.shape, bool)
            np.put_along_axis(read, order, keep, 1)
            if lists.assign(read=read[lists["query"], lists["list"]]).groupby(["query", "row"])["read"].max().mean() >= recall:
                break
            ratio *= 1.02
        return ratio


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is finite, not zero, and as long as most."""
    v = F.col(column)
    rows = rows.filter(v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0))
    size = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size(column) == (size["n"] if size else 0))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """``query`` (place in ``queries``) and ``row`` of the ``k`` nearest of all vectors; each task compares its own."""
    asked, own = _matrix(queries.column("vector"), np.float64), queries.column("row").to_numpy()

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far, rows = np.full((len(own), k), np.inf), np.full((len(own), k), -1)
        for whole in batches:
            for i in range(0, len(whole), 4096):
                batch = whole.slice(i, 4096)
                row = batch.column("row").to_numpy()
                away = _distances(asked, _matrix(batch.column("vector"), np.float64))
                away[own[:, None] == row] = np.inf
                far, rows = np.hstack([far, away]), np.hstack([rows, np.broadcast_to(row, away.shape)])
                best = np.argpartition(far, k - 1, axis=1)[:, :k]
                far, rows = np.take_along_axis(far, best, 1), np.take_along_axis(rows, best, 1)
        query, place = np.nonzero(np.isfinite(far))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(rows[query, place]), pa.array(far[query, place])], ["query", "row", "far"])

    found = vectors.select("row", "vector").mapInArrow(closest, "query long, row long, far double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("far", "row"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "row")


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
    list_size: int = LIST_SIZE, recall: float = RECALL,
) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean).

    ``queries`` are rows of ``vectors`` and do not find themselves.  All rows
    are indexed; null, zero and non-finite vectors take no part.  Equal
    distances go by smaller id.  The lists read hold the share ``recall`` of the
    true neighbours, as measured on a sample of the queries, and at least 4
    ``k`` vectors, so a query has ``k`` results if there are so many vectors.
    """
    spark = vectors.sparkSession
    every = usable(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")), "vector")
    every = stored(every, "vectors")  # so that a row keeps its number
    n = every.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], result)
    share = min(1.0, SAMPLE / n)
    sample = every.filter(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").limit(SAMPLE).toArrow()
    x = _matrix(sample.column(0), np.float32)
    lists = max(1, min(len(x) // 8, -(-n // list_size)))
    centroids = spark.sparkContext.broadcast(fit_centroids(x, lists))

    def on_lists(choose):
        """Repeat each row for the lists that ``choose`` gives for its vector."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for i in range(0, len(whole), 512):
                    batch = whole.slice(i, 512)
                    found, keep = choose(_matrix(batch.column("vector"), np.float32))
                    row, place = np.nonzero(keep)
                    own = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found[row, place]), pa.array(place == 0)], [*own.schema.names, "list", "first"])

        return run

    def close_by(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return close_lists(x, centroids.value)

    kind = every.schema["vector"].dataType.simpleString()
    schema = f"row long, vec_id long, vector {kind}, list long, first boolean"
    posted = every.mapInArrow(on_lists(close_by), schema)
    sizes = {r["list"]: r for r in posted.groupBy("list").agg(F.count("*").alias("n"), F.count_if("first").alias("own")).collect()}
    own = np.array([sizes[c]["own"] if c in sizes else 0 for c in range(lists)], np.int64)
    asked = usable(queries.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")), "vector") if queries is not None else None
    # A query is known by its row, so that it does not find itself but does find its copies.
    asked = every.join(asked.select("vec_id").distinct(), "vec_id", "left_semi").select("row", "vec_id", "vector")

    trials = asked.select("row", "vector").orderBy(F.xxhash64("row")).limit(TRIALS).toArrow()
    graph, ratio, least = CentroidGraph(centroids.value, own), 1.0, 4 * k + 4
    if len(trials):
        true = every.join(F.broadcast(exact_neighbours(every, trials, k)), "row").select("query", "row", "vector")
        lists_of = true.mapInArrow(on_lists(close_by), f"query long, row long, vector {kind}, list long, first boolean").select("query", "row", "list").toPandas()
        ratio = graph.measured_ratio(_matrix(trials.column("vector"), np.float32), lists_of, recall, least)
    graph = spark.sparkContext.broadcast(graph)

    def to_read(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return graph.value.search(x, ratio, least)

    asked = asked.mapInArrow(on_lists(to_read), schema).drop("first")
    visits = {r["list"]: r["n"] for r in asked.groupBy("list").agg(F.count("*").alias("n")).collect()}

    parts = spark.createDataFrame([(c, -(-sizes[c]["n"] // PART), -(-visits.get(c, 1) // PART)) for c in sizes], "list long, parts long, blocks long")
    spread = lambda df, one, all_: (
        df.join(F.broadcast(parts), "list")  # one row a list
        .withColumn(one[0], F.pmod(F.xxhash64("row"), F.col(one[1])))
        .withColumn(all_[0], F.explode(F.sequence(F.lit(0).cast("long"), F.col(all_[1]) - 1))).drop("parts", "blocks")
    )
    posted = spread(posted.drop("first"), ("part", "parts"), ("block", "blocks"))
    asked = spread(asked, ("block", "blocks"), ("part", "parts"))

    def compare(these: pa.Table, those: pa.Table) -> pa.Table:
        out = []
        if len(these) and len(those):
            y, row, ids = _matrix(those.column("vector"), np.float64), those.column("row").to_numpy(), those.column("vec_id").fill_null(-1).to_numpy()
            x, own_row, own_id = _matrix(these.column("vector"), np.float64), these.column("row").to_numpy(), these.column("vec_id").fill_null(-1).to_numpy()
            last, length, block = min(k, len(y) - 1), (y * y).sum(1).max(), max(1, (1 << 18) // len(y))
            for i in range(0, len(x), block):
                # The product is inexact, so what may be among the nearest is measured again.
                away = _distances(x[i : i + block], y)
                slack = 1e-12 * (length + (x[i : i + block] ** 2).sum(1))
                q, c = np.nonzero(away <= (np.partition(away, last, axis=1)[:, last] + slack)[:, None])
                q, c = q[own_row[i + q] != row[c]], c[own_row[i + q] != row[c]]
                score = np.sqrt(((y[c] - x[i + q]) ** 2).sum(1))
                order = np.lexsort((ids[c], score, q))
                q, c, score = q[order], c[order], score[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                q, c = i + q[best], c[best]
                out.append((own_row[q], own_id[q], row[c], ids[c], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.float64()])], names=["query", "query_id", "row", "vec_id", "score"])

    key = ["list", "part", "block"]
    found = asked.groupBy(*key).cogroup(posted.groupBy(*key)).applyInArrow(compare, "query long, query_id long, row long, vec_id long, score double")
    found = found.dropDuplicates(["query", "row"])  # from several lists
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id", "row"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
