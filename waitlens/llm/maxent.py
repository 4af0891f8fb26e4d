"""A hashed maximum-entropy language model.

The probability of a word is that of its class after the words before it,
times that of the word within its class.  Frequent words are classes of their
own; the others share classes by how they begin.  The class follows from a
softmax over weights of hashed features: the word before (a bigram), the words
two and three back (skips) and the classes of the last two together.  Within a
class, a softmax with one weight a word has a closed solution, its count.

Counts and feature weights learn from all training texts.  There are as many
rounds as parts of the texts: in each, tasks improve the current weights on
their own texts of one part, and the changes of a weight are averaged by how
often each task saw its feature.

A count can be needed for any word of the corpus, and there may be too many
for memory.  The most frequent words, which make up most of any text, are sent
to all tasks; the counts of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import numbered, stored
from .words import Words, hash_spans, mix, word_blocks

#: Classes: the end of a text, frequent words, and words that begin alike.
CLASSES, OWN_CLASS = 64, 31
#: Rows of the weight table that each kind of feature is hashed to.
ROWS = 2048
#: Rounds in which the weights are fitted, each on its own part of the texts.
ROUNDS = 4
#: Words that a task learns from in a round, at least, as each sends all weights; and words between two steps.
TASK_WORDS, STEP_WORDS = 1_000_000, 1024
#: Rows of the weight table that are averaged together.
BLOCK = 512
#: Words whose counts every task holds (16 bytes each).
FREQUENT = 1 << 17

END = np.uint64(0x6A09E667F3BCC909)
START = np.uint64(0xBB67AE8584CAA73B)


@dataclass
class Model:
    own: np.ndarray  # hashes of the words with a class of their own, ascending; class 1 + place
    weights: np.ndarray
    frequent: np.ndarray | None = None  # hashes, ascending
    counts: np.ndarray | None = None
    within: np.ndarray | None = None  # log10 of each shared class's total

    def tokens(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token hashes with ends, their classes, their features' rows, and the texts' bounds."""
        ends = w.bounds[1:]
        hashes = np.insert(w.hashes, ends, END)
        shared = np.insert(begins_like(w), ends, 0)
        bounds = w.bounds + np.arange(len(w.bounds))
        place = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        kind = np.where(self.own[place] == hashes, 1 + place, 1 + OWN_CLASS + shared) if len(self.own) else 1 + OWN_CLASS + shared
        kind[bounds[1:] - 1] = 0
        turn = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
        back = lambda x, n, none: np.where(turn >= n, np.concatenate([np.full(min(n, len(x)), none, x.dtype), x[:-n]]), none)
        pair = (back(kind, 1, CLASSES) * (CLASSES + 1) + back(kind, 2, CLASSES)).astype(np.uint64)
        features = [*(back(hashes, n, START) for n in (1, 2, 3)), pair]
        rows = [(mix(f + np.uint64(k)) % np.uint64(ROWS)).astype(np.int64) + k * ROWS for k, f in enumerate(features)]
        return hashes, kind, np.stack(rows, 1), bounds

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = self.weights.take(rows[:, 0], 0)
        more = np.empty_like(out)
        for k in range(1, rows.shape[1]):
            out += self.weights.take(rows[:, k], 0, out=more, mode="clip")
        out -= out.max(1, keepdims=True)
        np.exp(out, out=out)
        out *= (1 / (out @ np.ones(CLASSES, out.dtype)))[:, None]
        return out


def begins_like(w: Words) -> np.ndarray:
    """Shared class of each word, by its first three bytes."""
    if not len(w.hashes):
        return np.zeros(0, np.int64)
    return (hash_spans(w.data, w.starts, np.minimum(w.ends - w.starts, 3)) % np.uint64(CLASSES - OWN_CLASS - 1)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``shared`` (class) and ``n`` over all texts; each text's end is a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, shared = [np.full(len(batch), END)], [np.zeros(len(batch), np.int64)]
            for w in word_blocks(batch.column(0), True):
                hashes.append(w.hashes)
                shared.append(begins_like(w))
            word, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.concatenate(shared)[first].astype(np.int32)), pa.array(n)], ["word", "shared", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, shared int, n long")
    return rows.groupBy("word").agg(F.first("shared").alias("shared"), F.sum("n").alias("n"))


def fit_weights(docs: DataFrame, model: Model, words: int, rate: float = 0.5) -> np.ndarray:
    """Weights after each text of ``docs``, which hold so many ``words``, was learnt from in one of the rounds."""
    spark = docs.sparkSession
    weights = model.weights
    tasks = max(1, -(-words // (ROUNDS * TASK_WORDS)))
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(replace(model, weights=weights))

        def improve(batches: Iterator[pa.RecordBatch], step: float = rate / (1 + turn)) -> Iterator[pa.RecordBatch]:
            own = replace(shared.value, weights=shared.value.weights.copy())
            seen, steps = np.zeros(len(own.weights), np.int64), 0
            for batch in batches:
                for w in word_blocks(batch.column(0), True):
                    _, kind, rows, _ = own.tokens(w)
                    for k in range(0, len(kind), STEP_WORDS):
                        gradient_step(own, rows[k : k + STEP_WORDS], kind[k : k + STEP_WORDS], step, steps % rows.shape[1], seen)
                        steps += 1
            change = (own.weights - shared.value.weights) * seen[:, None]
            blocks = [k for k in range(0, len(seen), BLOCK) if seen[k : k + BLOCK].any()]
            sent = [pa.array([x[k : k + BLOCK].astype(t).tobytes() for k in blocks], pa.binary()) for x, t in ((seen, "<i8"), (change, "<f4"))]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *sent], ["block", "seen", "change"])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                for block, seen, change in zip(*(c.to_pylist() for c in batch.columns)):
                    held = sums.setdefault(block, [np.zeros(BLOCK, np.int64), np.zeros((BLOCK, CLASSES))])
                    held[0] += np.frombuffer(seen, "<i8")
                    held[1] += np.frombuffer(change, "<f4").reshape(BLOCK, CLASSES)
            means = [(change / np.maximum(seen, 1)[:, None]).astype("<f4").tobytes() for seen, change in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(means, pa.binary())], ["block", "change"])

        part = docs.filter(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn).select("text").coalesce(tasks)
        changes = part.mapInArrow(improve, "block long, seen binary, change binary").repartition("block").mapInArrow(add_up, "block long, change binary")
        weights = weights.copy()
        for r in changes.collect():  # the weight table, whose size is fixed
            weights[r["block"] : r["block"] + BLOCK] += np.frombuffer(r["change"], "<f4").reshape(BLOCK, CLASSES)
    return weights


def gradient_step(model: Model, rows: np.ndarray, kind: np.ndarray, step: float, feature: int, seen: np.ndarray) -> None:
    """Move the weights of one kind of feature along the likelihood's gradient, and count in ``seen`` how often each occurs.

    The kinds take turns; moving all of them at once takes three times as long.
    """
    gap = model.probabilities(rows)
    gap[np.arange(len(kind)), kind] -= 1
    order = np.argsort(rows[:, feature], kind="stable")
    at, first, n = np.unique(rows[order, feature], return_index=True, return_counts=True)
    model.weights[at] -= (step / np.sqrt(n))[:, None].astype(np.float32) * np.add.reduceat(gap[order], first, axis=0)
    seen[at] += n


def score(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score``
    (by word counts with add-one smoothing) and ``score`` (the model's), both
    log10 probabilities of the whole text, one row for each row.  Words are
    separated by ASCII white space, A-Z read as a-z; a text's end counts as a
    word, so null and empty texts have one.  Without training rows every word
    is unknown.
    """
    spark = docs.sparkSession
    rows = numbered(docs, id_column, text_column, held_out.alias("held_out"))
    training = rows.filter(~F.col("held_out"))
    counts = stored(word_counts(training), "word-counts")
    is_end = F.col("word") == int(END.view(np.int64))
    sums = counts.groupBy(is_end.alias("end"), F.when(~is_end, F.col("shared")).alias("shared")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    classes = {r["shared"]: r for r in sums if not r["end"]}
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    word, n, shared = (top.column(c).to_numpy() for c in ("word", "n", "shared"))
    word = word.view(np.uint64)
    end = word == END
    ends = sum(r["n"] for r in sums if r["end"])
    total = ends + sum(r["n"] for r in classes.values())
    distinct = int(ends > 0) + sum(r["words"] for r in classes.values())
    own = np.flatnonzero(~end)[:OWN_CLASS]
    within = np.zeros(CLASSES)
    for c in range(CLASSES - 1 - OWN_CLASS):
        mine = own[shared[own] == c]
        held = classes.get(c, {"n": 0, "words": 0})
        within[1 + OWN_CLASS + c] = np.log10(held["n"] - n[mine].sum() + held["words"] - len(mine) + 1)
    least = int(n.min()) if len(n) else 0
    order = np.argsort(word)
    model = Model(np.sort(word[own]), np.zeros((4 * ROWS, CLASSES), np.float32))
    model = replace(model, weights=fit_weights(training, model, total), frequent=word[order], counts=n[order], within=within)
    sent = spark.sparkContext.broadcast(model)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        logs = np.log10(m.counts + 1.0)
        for whole in batches:
            out = [[] for _ in range(5)]
            rare, rare_n = [], [np.zeros(0, np.int64)]
            for w in word_blocks(whole.column("text"), True):
                hashes, kind, features, bounds = m.tokens(w)
                chance = np.concatenate([np.log10(m.probabilities(features[k : k + 2048])[np.arange(len(kind[k : k + 2048])), kind[k : k + 2048]]) for k in range(0, len(kind), 2048)]).astype(np.float64)
                place = np.minimum(np.searchsorted(m.frequent, hashes), len(m.frequent) - 1)
                known = m.frequent[place] == hashes if len(m.frequent) else np.zeros(len(hashes), bool)
                base = np.where(known, logs[place], 0.0) if len(logs) else np.zeros(len(hashes))
                # Words with a class of their own have probability 1 in it.
                chance += np.where(kind > OWN_CLASS, base - m.within[kind], 0.0)
                for values, x in zip(out, (np.ones(len(hashes)), known, base, chance)):
                    values.append(np.add.reduceat(x.astype(np.float64), bounds[:-1]))
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[~known]
                rare.append(hashes[~known].view(np.int64))
                rare_n.append(np.bincount(text, minlength=len(bounds) - 1))
            cat = lambda x: np.concatenate(x) if x else np.zeros(0)
            at = np.cumsum(np.concatenate([[0], *rare_n[1:]])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [whole.column("row"), whole.column("doc_id"), whole.column("held_out"), pa.array(cat(out[0]).astype(np.int64)), pa.array(cat(out[1]).astype(np.int64)),
                 pa.array(cat(out[2])), pa.array(cat(out[3])), pa.ListArray.from_arrays(pa.array(at), pa.array(cat(rare).astype(np.int64)))],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "chance", "rare"],
            )

    scored = stored(rows.mapInArrow(part, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, chance double, rare array<long>"), "language-model-parts")
    rest = scored.select("row", F.explode("rare").alias("word")).join(counts.filter(F.col("n") <= least).select("word", "n"), "word")
    rest = rest.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("chance") + logs).alias("score"),
    )
