"""Language identification by nearest centroid.

A text is the vector of its character trigrams (hashed into ``DIMENSIONS``
places), weighted by TF-IDF and scaled to length one.  A language has several
centroids, found by clustering a sample of its texts, because one average
hides registers that differ.  A text belongs to the language of the centroid
with the highest cosine.  If even that one is far away, the text is rejected:
it is not written in any language that the model knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import blocks, text_buffers

DIMENSIONS = 4096
CENTROIDS = 4
#: Texts of a language from which its centroids are fitted, at most.
SAMPLE = 400
#: A text whose best cosine is below this share of the language's usual one is rejected.
REJECT_BELOW = 0.15
#: A text of fewer trigrams shares fewer with any other, so it is rejected later.
ENOUGH = 100
#: Bytes of a text that are counted at a time.
PIECE = 1 << 20

#: Letters in lower case and non-ASCII bytes stay; all else is a gap between words.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of texts: the first one's place, and a row of trigram counts for each."""
    at, data = text_buffers(texts)
    for i, j in blocks(at):
        counts = np.zeros((j - i, DIMENSIONS), np.float32)
        for low in range(int(at[i]), int(at[j]), PIECE):
            high = min(low + PIECE, int(at[j]))
            raw = _FOLD[data[low : min(high + 2, int(at[j]))]].astype(np.uint32)
            if len(raw) < 3:
                continue
            place = (raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D) >> 20
            gap = (raw[:-2] == 0x20) & (raw[1:-1] == 0x20)
            owner = np.searchsorted(at[i : j + 1], np.arange(low, low + len(place)), "right") - 1 if j - i > 1 else np.zeros(len(place), np.int64)
            keep = ~gap & (np.arange(low, low + len(place)) + 2 < at[i + 1 + owner])
            counts += np.bincount(owner[keep] * DIMENSIONS + place[keep], minlength=counts.size).reshape(counts.shape)
        yield i, counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors by cosine; each starts far from those before it."""
    centroids = _unit(x.mean(0, keepdims=True))
    while len(centroids) < min(k, len(x)):
        centroids = np.vstack([centroids, x[np.argmin((x @ centroids.T).max(1))]])
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(1)
        centroids = _unit(np.stack([x[nearest == c].mean(0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids


@dataclass
class LanguageModel:
    languages: list[str]
    owner: np.ndarray  # language of each centroid
    centroids: np.ndarray
    usual: np.ndarray  # median cosine of the language's own texts
    idf: np.ndarray
    reject_below: float = REJECT_BELOW

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        at, data = text_buffers(texts)
        name, score, rejected = [], [], []
        for i, counts in trigram_counts(texts):
            cosine = vectors(counts, self.idf) @ self.centroids.T if len(self.centroids) else np.zeros((len(counts), 0))
            least = self.reject_below * np.sqrt(np.minimum(1, counts.sum(1) / ENOUGH))
            for k, row in enumerate(cosine):
                raw = data[at[i + k] : at[i + k + 1]]
                if not len(row) or not _has_letter(raw):
                    name.append("und"), score.append(0.0), rejected.append(True)
                    continue
                best = int(row.argmax())
                name.append(self.languages[self.owner[best]])
                score.append(float(min(1.0, max(0.0, row[best]))))
                rejected.append(bool(row[best] < least[k] * self.usual[self.owner[best]]))
        return name, score, rejected


def _has_letter(raw: np.ndarray) -> bool:
    low = raw | 0x20
    if ((low >= 0x61) & (low <= 0x7A)).any():
        return True
    return any(map(str.isalpha, raw.tobytes().decode("utf-8", "replace"))) if (raw >= 0x80).any() else False


def fit(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS, reject_below: float = REJECT_BELOW) -> LanguageModel:
    """Fit a model on labelled texts; rows without a label or text are left out.

    Document frequencies come from all rows.  The centroids of a language come
    from at most ``sample`` of its texts, which one task clusters.
    """
    docs = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).filter("lang is not null and text is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for _, counts in trigram_counts(batch.column(0)):
                total[:-1] += (counts > 0).sum(0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)], ["place", "n"])

    total = np.zeros(DIMENSIONS + 1)
    for r in docs.select("text").mapInArrow(frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[r["place"]] = r["n"]
    idf = (np.log((total[-1] + 1) / (total[:-1] + 1)) + 1).astype(np.float32)

    # A share of each language's rows by hash, twice what is needed, so that the ranking sorts few rows.
    rows = docs.withColumn("order", F.xxhash64("text", F.monotonically_increasing_id()))
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size"))
    rows = rows.join(F.broadcast(sizes), "lang").filter(F.pmod("order", F.lit(1 << 20)) * F.col("size") < F.lit(2.0 * sample * (1 << 20)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    rows = rows.withColumn("rank", rank).filter(F.col("rank") <= sample).select("lang", "text")

    def clusters(group: pd.DataFrame) -> pd.DataFrame:
        x = np.concatenate([vectors(c, idf) for _, c in trigram_counts(pa.array(group["text"], pa.string()))])
        x = x[np.linalg.norm(x, axis=1) > 0.5]
        c = cluster(x, centroids) if len(x) else np.zeros((0, DIMENSIONS), np.float32)
        usual = float(np.median((x @ c.T).max(1))) if len(x) else 0.0
        return pd.DataFrame({"lang": group["lang"].iloc[0], "usual": usual, "centroid": list(c.astype(np.float32))})

    found = rows.groupBy("lang").applyInPandas(clusters, "lang string, usual double, centroid array<float>").collect()
    found.sort(key=lambda r: (r["lang"], r["centroid"]))
    languages = sorted({r["lang"] for r in found})
    usual = {r["lang"]: r["usual"] for r in found}
    return LanguageModel(
        languages, np.array([languages.index(r["lang"]) for r in found], int),
        np.array([r["centroid"] for r in found], np.float32).reshape(-1, DIMENSIONS), np.array([usual[x] for x in languages]), idf, reject_below,
    )


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", *more: str) -> DataFrame:
    """Language, cosine and rejection of each document, one row for each row.

    A null text and a text without any letter are ``und``, with score 0, and
    rejected.  ``more`` names columns to carry along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("_text"), *more)
    kept = [c for c in carried.columns if c != "_text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema if f.name in kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, score, rejected = shared.value.predict(batch.column("_text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(name, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                [*kept, "lang_pred", "score", "rejected"],
            )

    return carried.mapInArrow(predict, f"{schema}, lang_pred string, score double, rejected boolean")


def rejected(model: LanguageModel):
    """A function of a text column: whether the model rejects the text."""

    @F.arrow_udf("boolean")
    def test(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts)[2], pa.bool_())

    return test
