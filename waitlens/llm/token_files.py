"""Token ids of a corpus in ORC files, in order of document id.

ORC suits token ids: integers are run-length encoded, each stripe can be read
by a task of its own, and the statistics and Bloom filters on ``doc_id`` let a
reader skip the stripes and row groups that do not hold a document.

The rows are first dealt out by ranges of ``doc_id``, so that each task writes
one sorted file.  A file stores each document's place in it; places in the
whole corpus follow from the files' totals, one number a file.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import word_blocks

#: The end of a document.
END_ID = 0
#: Words whose ids a Python worker remembers; it looks up all others each time.
REMEMBERED = 1_000_000
#: Words, or texts, that the tokenizer gets at once; it takes some hundred bytes for each token.
TOGETHER = 5_000

FILE_SCHEMA = "part int, offset long, doc_id long, n_tokens int, ids array<int>"
STRIPE_BYTES = 64 << 20
ROW_GROUP = 1000

_BLANK = 0x20
_NOT_BLANK = np.arange(256) != _BLANK


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer always begins a new token at a single space, so the ids of
    a text are those of its words in a row, each with the space before it.
    Texts with double or trailing spaces, with a space amid other white space,
    or with the name of a special token are encoded whole.
    """

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # words are learnt as ordinary text
        self.names = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[k for token, k in vocabulary.items() if token.startswith("\u0120")]] = True  # how byte-level BPE writes a space
        self.remembered = remembered
        # Hashes of the known words, ascending, and where the ids of each lie.
        self.known, self.first, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        few = (texts[k : k + TOGETHER] for k in range(0, len(texts), TOGETHER))
        return [np.array(e.ids, np.int32) for some in few for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, in which names of special tokens stand for these."""
        self.tokenizer.encode_special_tokens = False
        try:
            return self.plain(texts)
        finally:
            self.tokenizer.encode_special_tokens = True

    def named(self, raw: bytes) -> list[int]:
        """Places of names of special tokens."""
        return [m.start() for name in self.names for m in re.finditer(re.escape(name), raw)]

    def learn(self, keys: np.ndarray, words: list[str], spaced: np.ndarray) -> None:
        """Encode new words: those after a space many in one text, which is cut again where tokens begin with one."""
        after, alone = np.flatnonzero(spaced), np.flatnonzero(~spaced)
        size, found = np.zeros(len(words), np.int32), [self.ids]
        for some in (after[k : k + TOGETHER] for k in range(0, len(after), TOGETHER)):
            found += self.plain([" " + " ".join([words[k] for k in some.tolist()])])
            size[some] = np.diff(np.append(np.flatnonzero(self.after_space[found[-1]]), len(found[-1])))
        ids = self.plain([words[k] for k in alone.tolist()])
        size[alone] = list(map(len, ids))
        order = np.concatenate([after, alone])
        first = np.zeros(len(words), np.int64)
        first[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        at = np.searchsorted(self.known, keys)
        self.known, self.first, self.size = np.insert(self.known, at, keys), np.insert(self.first, at, first), np.insert(self.size, at, size)
        self.ids = np.concatenate([*found, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with its end, and how many each has."""
        out, sizes = [], []
        for w in word_blocks(texts, False, _NOT_BLANK, 1 << 21):
            spaced = (w.starts > 0) & (w.data[w.starts - 1] == _BLANK)
            begins = w.text_starts
            spaced &= w.starts > begins[w.owner()]
            keys, first, same = np.unique(w.hashes * np.uint64(2) + spaced, return_index=True, return_inverse=True)
            before = self.known, self.first, self.size, self.ids
            place = np.searchsorted(self.known, keys)
            new = np.searchsorted(self.known, keys, "right") == place
            if new.any():
                where = first[new]
                data = w.data.tobytes()
                self.learn(keys[new], [data[a:b].decode() for a, b in zip(w.starts[where].tolist(), w.ends[where].tolist())], spaced[where])
                place += np.cumsum(new) - new
            place = place[same]
            n = self.size[place]
            total = np.append(0, np.cumsum(n))
            ids = self.ids[np.repeat(self.first[place] - total[:-1], n) + np.arange(total[-1])]
            if len(self.known) > self.remembered:  # the words learnt first include most of the frequent ones
                self.known, self.first, self.size, self.ids = before
            ends = total[w.bounds[1:]]
            raw = w.data[: begins[-1]]
            double = amid_space(raw)
            odd = np.zeros(len(begins) - 1, bool)
            odd[np.searchsorted(begins, double, "right") - 1] = True  # two texts that meet with spaces are encoded whole too
            odd[np.searchsorted(begins, self.named(raw.tobytes()), "right") - 1] = True
            full = np.flatnonzero(np.diff(begins))
            odd[full] |= raw[begins[full + 1] - 1] == _BLANK
            if not odd.any():
                out.append(np.insert(ids, ends, END_ID))
                sizes.append(np.diff(total[w.bounds]) + 1)
                continue
            whole = iter(self.whole([raw[begins[k] : begins[k + 1]].tobytes().decode() for k in np.flatnonzero(odd)]))
            for k in range(len(odd)):
                own = next(whole) if odd[k] else ids[total[w.bounds[k]] : ends[k]]
                out.append(np.append(own, END_ID))
                sizes.append([len(own) + 1])
        return np.concatenate(out or [np.zeros(0, np.int64)]).astype(np.int32), np.concatenate(sizes or [np.zeros(0, np.int64)]).astype(np.int64)


def amid_space(raw: np.ndarray) -> np.ndarray:
    """Places of spaces that stand between white space, or after another space.
    Some punctuation that begins with the same bytes as white space counts too."""
    wide = np.concatenate([np.zeros(3, np.uint8), raw, np.zeros(3, np.uint8)])
    at = np.flatnonzero(raw == _BLANK) + 3
    b = lambda k: wide[at + k]
    ascii_ = lambda x: (x == _BLANK) | (x >= 0x09) & (x <= 0x0D)
    latin = lambda x, y: (x == 0xC2) & ((y == 0x85) | (y == 0xA0))
    other = lambda x, y: (x >= 0xE1) & (x <= 0xE3) & ((y == 0x80) | (y == 0x81) | (y == 0x9A))
    before = ascii_(b(-1)) | latin(b(-2), b(-1)) | other(b(-3), b(-2))
    after = ascii_(b(1)) | latin(b(1), b(2)) | other(b(1), b(2))
    return at[(b(-1) == _BLANK) | before & after] - 3


@lru_cache(1)
def encoder(tokenizer_file: str, remembered: int = REMEMBERED) -> Encoder:
    """One for each Python worker, which keeps what it has learnt from task to task."""
    return Encoder(tokenizer_file, remembered)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", files: int | None = None) -> None:
    """Encode every text and write the ids to ORC files in ``folder``.

    A null text counts as empty; each document ends with ``END_ID``, so an
    empty one has one id.  Rows without an id come first.  Repeated ids keep
    the order of the table; they may share a file or not.  ``files`` defaults
    to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange(files, "doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, part = 0, TaskContext.get().partitionId()
        for whole in batches:
            for k in range(0, len(whole), 4000):
                batch = whole.slice(k, 4000)
                ids, n = encoder(tokenizer_file).encode(batch.column("text"))
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), part, np.int32)), pa.array(offset + ends - n), batch.column("doc_id"), pa.array(n.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))],
                    ["part", "offset", "doc_id", "n_tokens", "ids"],
                )
                offset += int(ends[-1])

    (
        rows.mapInArrow(encode, FILE_SCHEMA).write
        .option("orc.compress", "ZSTD").option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true").option("orc.row.index.stride", ROW_GROUP)
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
        .orc(folder)
    )


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of all documents, or of
    ``doc_ids`` alone, for which whole stripes and row groups are skipped."""
    rows = spark.read.schema(FILE_SCHEMA).orc(folder)
    totals = rows.groupBy("part").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = totals.select("part", before.alias("before"))  # one row a file
    if doc_ids is not None:
        rows = rows.filter(F.col("doc_id").isin(doc_ids))
    return rows.join(F.broadcast(files), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            at = (ids.offsets.to_numpy() * 4).tolist()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens").cast("int64"), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
