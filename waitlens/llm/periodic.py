"""Stretches of words that repeat with a fixed period, and texts without the repetition.

A run is a stretch of at least three periods (and 24 words) that cannot be
longer.  Runs are found on compressed texts:

1. Re-Pair replaces the pairs of neighbouring symbols that occur more than once
   by new symbols, the most frequent first, until none is left.  What remains
   of a text is paired up evenly into one symbol.
2. Every run crosses the boundary between the two halves of some symbol.  Each
   symbol is searched for such runs once, wherever and however often it occurs.
3. The runs are carried to all places that the symbol derives, and stretches
   that lie in a longer one with the same period are dropped.

Many texts are compressed together, so copies share their symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, windows, word_blocks

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words that are compared at once; a run repeats at least twice as many.
GRAM = 8
#: Boundaries and periods that are tried together.
PAIRS = 1 << 20
#: Texts are compressed together up to about so many bytes.
BLOCK_BYTES = 1 << 20

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``first[i] ... first[i] + count[i] - 1`` of each ``i``, and the ``i`` of each."""
    of = np.repeat(np.arange(len(count)), count)
    return np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of], of


@dataclass
class Grammar:
    """Symbols from ``terminals`` on stand for two others each.

    ``first`` is one place where the symbol's words lie, ``middle`` the place
    where its second half begins there, and ``end`` the place after them.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    #: One symbol for each text that has words, and where the text begins.
    roots: np.ndarray
    starts: np.ndarray


def _pairs(x: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Places of pairs, those in ``aaa`` that overlap the one before left out."""
    same = joined.copy()
    same[:-1] &= x[1:] == x[:-1]
    at = np.arange(len(x))
    since = np.maximum.accumulate(np.where(np.append(True, ~same[:-1]), at, 0))
    return np.flatnonzero(joined & ~(same & ((at - since) % 2 == 1)))


def repair(words: np.ndarray, bounds: np.ndarray) -> Grammar:
    """A grammar for texts: text ``i`` has ``words[bounds[i]:bounds[i + 1]]``, integers from 0."""
    n, terminals = len(words), int(words.max(initial=-1)) + 1
    rules: list[tuple[np.ndarray, ...]] = []
    made = terminals
    # Symbols with their places; ``joined`` says whether the next one may still be paired with them.
    x, first, end = words.astype(np.int64), np.arange(n), np.arange(1, n + 1)
    joined = np.ones(n, bool)
    joined[bounds[1:][bounds[1:] > 0] - 1] = False
    done: list[tuple[np.ndarray, ...]] = []

    def replace(at: np.ndarray, symbol: np.ndarray, number: int) -> None:
        """Put the new ``symbol`` (from 0) in place of each pair that begins at ``at``."""
        nonlocal x, first, end, joined, made
        some = np.zeros(number, np.int64)
        some[symbol] = at
        rules.append((x[some], x[some + 1], first[some], first[some + 1], end[some + 1]))
        x[at], end[at], joined[at] = made + symbol, end[at + 1], joined[at + 1]
        stay = np.ones(len(x), bool)
        stay[at + 1] = False
        x, first, end, joined = x[stay], first[stay], end[stay], joined[stay]
        made += number

    while joined.any():
        at = _pairs(x, joined)
        _, pair, times = np.unique(x[at] * made + x[at + 1], return_inverse=True, return_counts=True)
        # A pair that occurs once never occurs again, so its symbols stay apart.
        joined[at[times[pair] < 2]] = False
        apart = ~joined & ~np.append(False, joined[:-1])
        rank = np.zeros(len(times), np.int64)
        # Ties are broken at random, so that many of the pairs in a row can be replaced at once.
        rank[np.lexsort((mix(np.arange(1, len(times) + 1, dtype=np.uint64)), times))] = np.arange(1, len(times) + 1)
        weight = np.zeros(len(x) + 1, np.int64)
        weight[at] = np.where(times[pair] > 1, rank[pair], 0)
        best = (weight[at] > 0) & (weight[at] > weight[at - 1]) & (weight[at] > weight[at + 1])
        at, pair = at[best], pair[best]
        again = np.bincount(pair, minlength=len(times)) > 1
        at, pair = at[again[pair]], pair[again[pair]]
        if apart.any():  # finished symbols leave the search
            done.append((x[apart], first[apart], end[apart]))
            at = at - np.cumsum(apart)[at]
            x, first, end, joined = x[~apart], first[~apart], end[~apart], joined[~apart]
        if len(at):
            used, symbol = np.unique(pair, return_inverse=True)
            replace(at, symbol, len(used))
    done.append((x, first, end))
    x, first, end = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(first)
    x, first, end = x[order], first[order], end[order]
    text = np.searchsorted(bounds, first, "right")
    while True:  # pair up what is left of each text
        joined = np.append(text[1:] == text[:-1], False)[: len(x)]
        since = np.searchsorted(text, text)
        at = np.flatnonzero(joined & ((np.arange(len(x)) - since) % 2 == 0))
        if not len(at):
            break
        stay = np.ones(len(x), bool)
        stay[at + 1] = False
        replace(at, np.arange(len(at)), len(at))
        text = text[stay]
    parts = [np.concatenate(part) for part in zip(*rules)] if rules else [np.zeros(0, np.int64)] * 5
    return Grammar(terminals, *parts, x, first)


class Sums:
    """Hashes of any stretch of words from running sums, modulo a prime, in two bases."""

    PRIME = np.int64((1 << 31) - 1)

    def __init__(self, words: np.ndarray):
        value = (mix(words.astype(np.uint64) + np.uint64(1)) % np.uint64(self.PRIME)).astype(np.int64)
        self.each = []
        for base in (1_103_515_245, 69_069_069):
            power = np.ones(1, np.int64)
            while len(power) <= len(words):
                step = power[-1] * base % self.PRIME
                power = np.concatenate([power, power * step % self.PRIME])
            total = np.append(0, np.cumsum(value * power[: len(words)] % self.PRIME)) % self.PRIME
            self.each.append((power, total))

    def same(self, a: np.ndarray, size: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` on equal those ``period`` later."""
        return np.logical_and(*(
            (total[a + size] - total[a]) % self.PRIME * power[period] % self.PRIME == (total[a + period + size] - total[a + period]) % self.PRIME for power, total in self.each
        ))

    def reach(self, a: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``a`` on (or before it) equal those ``period`` later, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            equal = self.same(a - half if back else a, half, period)
            low, high = np.where(equal, half, low), np.where(equal, high, half - 1)
        return low


def crossing_runs(words: np.ndarray, g: Grammar) -> np.ndarray:
    """Runs over the boundary within each symbol: rows of symbol, start, end, period, by symbol."""
    big = np.flatnonzero(g.end - g.first >= LEAST_WORDS)
    grams = np.append(windows(words.astype(np.uint64), GRAM), np.zeros(GRAM, np.uint64))
    sums, found, last = None, [np.zeros((0, 4), np.int64)], len(grams) - 1
    most = (g.end - g.first)[big] // LEAST_PERIODS
    cuts = np.searchsorted(np.cumsum(most), np.arange(PAIRS, most.sum() + PAIRS, PAIRS), "right") if len(big) else []
    for low, high in zip([0, *cuts], [*cuts, len(big)]):
        # A symbol longer than a batch is taken alone, its periods in parts.
        for part in range(0, int(most[low:high].max(initial=0)), PAIRS if high - low == 1 else 1 << 62):
            period, of = spread(np.full(high - low, part + 1), np.minimum(most[low:high] - part, PAIRS if high - low == 1 else 1 << 62))
            s = big[low:high][of]
            lo, b, hi = g.first[s], g.middle[s], g.end[s]
            equal = lambda i, j, inside: inside & (grams[np.clip(i, 0, last)] == grams[np.clip(j, 0, last)])
            after = equal(b, b + period, b + period + GRAM <= hi) | equal(b - GRAM, b - GRAM + period, (b - GRAM >= lo) & (b + period <= hi))
            before = equal(b, b - period, (b - period >= lo) & (b + GRAM <= hi)) | equal(b - GRAM, b - GRAM - period, b - GRAM - period >= lo)
            for hit, back in ((np.flatnonzero(after), 0), (np.flatnonzero(before), 1)):
                if not len(hit):
                    continue
                sums = sums or Sums(words)
                q, a = period[hit], b[hit] - back * period[hit]
                start = a - sums.reach(a, q, a - lo[hit], True)
                end = a + q + sums.reach(a, q, hi[hit] - a - q, False)
                long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
                found.append(np.stack([s[hit], start, end, q], 1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has the multiples of its period.
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(1))[: len(runs)]]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of the texts ``words[bounds[i]:bounds[i + 1]]``: rows of start, end and period, by start and period."""
    g = repair(words, bounds)
    runs = crossing_runs(words, g)
    if not len(runs):
        return runs[:, 1:]
    own = np.bincount(runs[:, 0], minlength=len(g.left))
    at = np.cumsum(own) - own
    carries = np.append(own > 0, False)  # the last one stands for all terminals
    child = lambda side: np.maximum(side - g.terminals, -1)
    left, right = child(g.left), child(g.right)
    while True:
        more = carries[:-1] | carries[left] | carries[right]
        if (more == carries[:-1]).all():
            break
        carries[:-1] = more
    symbol, place, found = child(g.roots), g.starts, []
    while len(symbol):
        live = carries[symbol]
        symbol, place = symbol[live], place[live]
        run, of = spread(at[symbol], own[symbol])
        moved = (place - g.first[symbol])[of]
        found.append(np.stack([runs[run, 1] + moved, runs[run, 2] + moved, runs[run, 3]], 1))
        second = place + (g.middle - g.first)[symbol]
        symbol, place = np.concatenate([left[symbol], right[symbol]]), np.concatenate([place, second])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 1] + runs[:, 2] * (len(words) + 1))
    runs = runs[np.append(True, reach[1:] > reach[:-1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in word_blocks(batch.column("text"), False, limit=BLOCK_BYTES):
            words = np.unique(w.hashes, return_inverse=True)[1]
            runs, texts = find_runs(words, w.bounds), len(w.bounds) - 1
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 1], -1)
            keep = np.cumsum(dropped)[:-1] == 0
            kept = []
            for t in range(texts):
                own = w.data[w.text_starts[t] : w.text_starts[t + 1]].tobytes().split()
                stay = keep[w.bounds[t] : w.bounds[t + 1]]
                kept.append(b" ".join(own if stay.all() else [own[k] for k in np.flatnonzero(stay)]))
            text = np.searchsorted(w.bounds, runs[:, 0], "right") - 1
            each = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - w.bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2])], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)), each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(w.first, texts), pa.array(np.diff(w.bounds).astype(np.int64)), lists, pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "kept"],
            )


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``kept`` of each document.

    ``runs`` are structs of ``start`` (number of the word, from 0), ``length``
    and ``period``, by start and period.  ``kept`` has the words joined by
    spaces, without those that come after the first period of a run.  Words are
    separated by ASCII white space.  Null texts have none.  Each row is judged by
    itself, so repeated rows and ids, and null ids, give a row each.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_collapsed, f"doc_id long, n_words long, runs {RUNS}, kept string")
