"""Benchmark passages in a corpus, found by a prefix-filtered join.

A benchmark item is cut into windows of ten consecutive words.  A text that
holds a window holds each of its words, so it is enough to look for one: the
*prefix token*, the window's word that is rarest in the corpus.  Each place
where that word occurs fixes where the window would begin.  Places where it
would cross the edge of the text are dropped (the positional and length
bounds), and the remaining ones are compared word by word.

The benchmark is small and is sent to all tasks; the corpus is read in place
and never shuffled.  A benchmark of more than ``INDEX_WORDS`` words is handled
in several indexes of at most that size, one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, Words, word_blocks

WINDOW = 10
#: Most words of one index, which every task holds in memory (about 100 bytes a word).
INDEX_WORDS = 1_000_000

RESULT = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


@dataclass
class WindowIndex:
    """Windows of benchmark items, ordered by prefix token."""

    tokens: np.ndarray  # distinct prefix tokens, ascending
    first: np.ndarray  # where each token's windows begin, and the end
    offset: np.ndarray  # place of the prefix token in its window
    size: np.ndarray
    words: np.ndarray  # one row of word hashes a window, padded with 0
    item: np.ndarray  # place in ``items``
    items: list[str]


def _item_words(batch: list) -> list[tuple[str, np.ndarray]]:
    texts = pa.array([r["text"] for r in batch], pa.string())
    out = []
    for w in word_blocks(texts, True, ALPHANUMERIC):
        for k in range(len(w.bounds) - 1):
            if w.bounds[k] < w.bounds[k + 1]:
                out.append((str(batch[w.first + k]["item_id"]), w.hashes[w.bounds[k] : w.bounds[k + 1]]))
    return out


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each hash of ``vocabulary`` (ascending) occurs in the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for w in word_blocks(batch.column(0), True, ALPHANUMERIC):
                at = np.minimum(np.searchsorted(known, w.hashes), len(known) - 1)
                total += np.bincount(at[known[at] == w.hashes], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[r["word"]] = r["n"]
    return out


def build_index(items: list[tuple[str, np.ndarray]], vocabulary: np.ndarray, counts: np.ndarray, window: int) -> WindowIndex:
    token, offset, size, rows, owner = [], [], [], [], []
    names = sorted({name for name, _ in items})
    place = {name: k for k, name in enumerate(names)}
    for name, words in items:
        n = min(window, len(words))
        rarity = counts[np.searchsorted(vocabulary, words)]
        for start in range(len(words) - n + 1):
            at = int(np.argmin(rarity[start : start + n]))
            token.append(words[start + at])
            offset.append(at)
            size.append(n)
            rows.append(np.pad(words[start : start + n], (0, window - n)))
            owner.append(place[name])
    token = np.array(token, np.uint64)
    order = np.argsort(token, kind="stable")
    tokens, first = np.unique(token[order], return_index=True)
    return WindowIndex(tokens, np.append(first, len(order)), np.array(offset)[order], np.array(size)[order], np.array(rows, np.uint64)[order], np.array(owner)[order], names)


def occurrences(index: WindowIndex, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of the index occur among the words: first words, and rows of the index."""
    slot = np.minimum(np.searchsorted(index.tokens, w.hashes), len(index.tokens) - 1)
    places = np.flatnonzero(index.tokens[slot] == w.hashes)
    slot = slot[places]
    many = index.first[slot + 1] - index.first[slot]
    row = np.repeat(index.first[slot] - np.cumsum(many) + many, many) + np.arange(many.sum())
    start = np.repeat(places, many) - index.offset[row]
    text = np.searchsorted(w.bounds, np.repeat(places, many), "right") - 1
    fits = (start >= w.bounds[text]) & (start + index.size[row] <= w.bounds[text + 1])
    start, row = start[fits], row[fits]
    for k in range(index.words.shape[1]):
        same = (k >= index.size[row]) | (w.hashes[np.minimum(start + k, len(w.hashes) - 1)] == index.words[row, k])
        start, row = start[same], row[same]
    return start, row


def indexes(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW, index_words: int = INDEX_WORDS) -> list[WindowIndex]:
    """The benchmark's windows by their rarest words in ``docs``; none if no item has words."""
    docs = docs.select(F.col(text_column).alias("text"))
    groups, held = [[]], 0
    for r in benchmark.select("item_id", "text").toLocalIterator():
        n = len(r["text"] or "") // 2 + 1
        if groups[-1] and held + n > index_words:
            groups.append([])
            held = 0
        groups[-1].append(r)
        held += n
    out = []
    for group in groups:
        items = _item_words(group)
        if items:
            vocabulary = np.unique(np.concatenate([words for _, words in items]))
            out.append(build_index(items, vocabulary, _word_counts(docs, vocabulary), window))
    return out


def holds_benchmark(spark: SparkSession, index: WindowIndex):
    """A function of a text column: whether the text holds a window of the index."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("boolean")
    def test(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        for w in word_blocks(texts, True, ALPHANUMERIC):
            if len(w.hashes):
                found[w.first + np.searchsorted(w.bounds, occurrences(shared.value, w)[0], "right") - 1] = True
        return pa.array(found)

    return test


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    window: int = WINDOW, index_words: int = INDEX_WORDS,
) -> DataFrame:
    """For each document, how many of its words lie in a benchmark window, and whose.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters,
    digits and non-ASCII characters, A-Z read as a-z.  An item of fewer than
    ``window`` words is one window; an item without words has none.  Null and
    empty texts have no words and are never contaminated.  Each input row gives
    one row, repeated rows too.  Items with the same id count once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    built = [spark.sparkContext.broadcast(index) for index in indexes(docs, benchmark, "text", window, index_words)]

    def search(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value if shared else None
            for batch in batches:
                rows = []
                before = batch.column("spans").to_pylist()
                for w in word_blocks(batch.column("text"), True, ALPHANUMERIC):
                    start, row = occurrences(index, w) if index and len(w.hashes) else (np.zeros(0, int), np.zeros(0, int))
                    text = np.searchsorted(w.bounds, start, "right") - 1
                    spans = [before[w.first + k] or [] for k in range(len(w.bounds) - 1)]
                    for t, s, r in zip(text.tolist(), start.tolist(), row.tolist()):
                        s -= int(w.bounds[t])
                        spans[t].append({"first": s, "last": s + int(index.size[r]), "item": index.items[index.item[r]]})
                    rows += zip(np.diff(w.bounds).tolist(), spans)
                if last:
                    yield _summary(batch.column("doc_id"), rows)
                else:
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array([s for _, s in rows], SPANS)], ["doc_id", "text", "spans"])

        return run

    held_type = "array<struct<first: long, last: long, item: string>>"
    rows = docs.withColumn("spans", F.lit(None).cast(held_type))
    for k, shared in enumerate(built or [None]):
        last = k >= len(built) - 1
        rows = rows.mapInArrow(search(shared, last), RESULT if last else f"doc_id long, text string, spans {held_type}")
    return rows


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("item", pa.string())]))


def _summary(ids: pa.Array, rows: list[tuple[int, list[dict]]]) -> pa.RecordBatch:
    out = []
    for n, spans in rows:
        hit, end = 0, 0
        for first, last in sorted((s["first"], s["last"]) for s in spans):
            hit += max(0, last - max(first, end))
            end = max(end, last)
        names = sorted({s["item"] for s in spans})
        out.append((n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0))
    n, hit, items, digest, found = zip(*out) if out else ([], [], [], [], [])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n, pa.int64()), pa.array(hit, pa.int64()), pa.array(items, pa.int64()), pa.array(digest, pa.string()), pa.array(found, pa.bool_())],
        ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    )
