"""Passages that occur more than once in a corpus, and texts without them.

A passage is a window of 35 words.  Few windows repeat, so they are found level
by level.  Each window is represented by one of its runs of nine words, the one
with the smallest hash, which equal windows have in common.  Runs that occur
once are dropped.  The others are extended to twice the length, on the side
where the window has room, and again only those that repeat stay.  Only the
windows around these are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered, stored
from .words import Words, windows, word_blocks

WINDOW = 35
SEED = 9
#: Seeds in a window.
_ROOM = WINDOW - SEED + 1


def _sliding(x: np.ndarray, n: int, best: Callable) -> np.ndarray:
    """The best of each run of ``n`` values."""
    size = 1
    while 2 * size <= n:
        x = best(x[:-size], x[size:])
        size *= 2
    return best(x[: len(x) - (n - size)], x[n - size :]) if n > size else x


def seeds(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the run of nine words at each word, whether it represents a window,
    and for each word the smallest hash in the window that begins there (0: none does)."""
    short = windows(w.hashes, SEED) | np.uint64(1)
    if len(w.hashes) < WINDOW:
        return short, np.zeros(len(short), bool), np.zeros(0, np.uint64)
    smallest = _sliding(short, _ROOM, np.minimum)
    owner = w.owner()
    smallest[owner[: len(smallest)] != owner[WINDOW - 1 :]] = 0
    around = np.concatenate([np.zeros(_ROOM - 1, np.uint64), smallest, np.zeros(_ROOM - 1, np.uint64)])
    return short, _sliding(around, _ROOM, np.maximum) == short, smallest


def _level_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in word_blocks(batch.column("text"), False):
            short, chosen, _ = seeds(w)
            yield pa.RecordBatch.from_arrays([pa.array(short[chosen].view(np.int64))], ["seed"])


def _level_two(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds with the runs of twice their length that end and begin with them (null: the text has none)."""
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for w in word_blocks(batch.column("text"), False):
            short, chosen, _ = seeds(w)
            place = np.flatnonzero(chosen)
            if not len(place):
                continue
            long, owner = windows(w.hashes, 2 * SEED).view(np.int64), w.owner()
            text = owner[place]
            left, right = place - SEED, np.minimum(place, len(long) - 1)
            has_left = (left >= 0) & (owner[left] == text)
            has_right = (place + 2 * SEED <= len(owner)) & (owner[np.minimum(place + 2 * SEED, len(owner)) - 1] == text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(short[place].view(np.int64)), pa.array(rows[w.first + text]), pa.array((place - w.bounds[text]).astype(np.int32)),
                 pa.array(long[left], mask=~has_left), pa.array(long[right], mask=~has_right)],
                ["seed", "row", "place", "left", "right"],
            )


def _whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows that a surviving seed represents."""
    for batch in batches:
        rows, places = batch.column("row").to_numpy(), batch.column("places")
        for w in word_blocks(batch.column("doc").field("text"), False):
            short, _, smallest = seeds(w)
            if not len(smallest):
                continue
            live = np.zeros(len(short), np.uint64)
            for t in range(len(w.bounds) - 1):
                at = w.bounds[t] + np.array(places[w.first + t].as_py(), np.int64)
                live[at] = short[at]
            # The window's smallest hash is that of a surviving seed in it.
            start = np.zeros(len(smallest), bool)
            for k in range(_ROOM):
                start |= (live[k : k + len(smallest)] == smallest) & (smallest > 0)
            start = np.flatnonzero(start)
            text = w.owner()[start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows(w.hashes, WINDOW)[start].view(np.int64)), pa.array(rows[w.first + text]), pa.array((start - w.bounds[text]).astype(np.int32))],
                ["window", "row", "start"],
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of window: those whose window the row before or after has too."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held[0], pa.Table.from_batches([batch])])
        same = table.column("window").to_numpy()
        same = same[1:] == same[:-1]
        twin = np.append(same, False) | np.append(False, same)
        if held is not None:
            twin[0] |= held[1]
        yield from table.slice(0, len(table) - 1).filter(pa.array(twin[:-1])).select(["row", "start"]).to_batches()
        held = (table.slice(len(table) - 1), bool(twin[-1]))
    if held is not None and held[1]:
        yield from held[0].select(["row", "start"]).to_batches()


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, removed, kept = [], [], []
        for text, starts in zip(batch.column("doc").field("text").cast(pa.binary()), batch.column("starts")):
            words = (text.as_py() or b"").split()
            n.append(len(words))
            starts = starts.as_py()
            if starts:
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, starts, 1)
                np.add.at(covered, np.array(starts) + WINDOW, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
            removed.append(n[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc").field("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["row", "doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the words of repeated windows: ``row, doc_id, n_words, n_removed, kept``.

    A window repeats if its words also stand anywhere else, in the same
    document too; all its occurrences go, judged on the texts as they came.
    Words are separated by ASCII white space, and ``kept`` joins them by
    spaces.  Null texts have no words, and texts of fewer than 35 stay whole.
    """
    rows = numbered(docs, id_column, text_column)
    # Both joins take the same columns, so that the texts are shuffled once.
    texts = rows.select("row", F.struct("doc_id", "text").alias("doc"))
    again = lambda df, *key: df.groupBy(*key).count().filter("count > 1").select(*key)
    first = again(rows.mapInArrow(_level_one, "seed long"), "seed")
    second = rows.mapInArrow(_level_two, "seed long, row long, place int, left long, right long")
    second = stored(second.join(first, "seed", "left_semi"), "repeated-seeds")
    sides = second.select("row", "place", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("run")), F.struct(F.lit(1).alias("side"), F.col("right").alias("run")))).alias("s"))
    sides = sides.select("row", "place", "s.*").filter("run is not null")
    live = sides.join(again(sides, "side", "run"), ["side", "run"], "left_semi").groupBy("row").agg(F.collect_set("place").alias("places"))
    third = texts.join(live, "row").select("row", "doc", "places").mapInArrow(_whole_windows, "window long, row long, start int")
    starts = third.repartition("window").sortWithinPartitions("window").mapInArrow(_repeated, "row long, start int")
    starts = starts.groupBy("row").agg(F.collect_list("start").alias("starts"))
    return texts.join(starts, "row", "left").select("row", "doc", "starts").mapInArrow(_without, "row long, doc_id long, n_words long, n_removed long, kept string")
