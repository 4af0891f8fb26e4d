"""Packing documents into training sequences by conflict-constrained best fit.

Long documents go first.  Each goes to the sequence that it fills best, among
those it is compatible with: a sequence holds at most one text of a duplicate
cluster, and no more texts of a source than the source's share of the corpus
calls for.  A sequence carries both as bitmaps, so one AND decides.  Sequences
are kept by what room they have left; the search starts at the document's own
size and goes on to the next larger room until a compatible sequence is found.

The table is dealt at random into shards of bounded size, packed side by side.
A shard leaves at most a few sequences part-filled, so the loss does not grow
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered
from .token_files import encoder
from .words import word_blocks

#: Token ids in a sequence.
CAPACITY = 4096
#: Documents that one task packs together.
SHARD = 50_000
#: Bits of a sequence's bitmap of sources, and of its bitmap of duplicate clusters.
BITS = 256
#: A source may take this many times its share of a sequence.
SHARE = 2.0

RESULT = "doc_id long, piece int, first_token long, n_tokens long, sequence_id long, position int"


def measured(docs: DataFrame, tokenizer_file: str, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``row``, ``doc_id``, ``source`` and ``cluster`` (numbers) and the size in token ids, with one for the end."""
    rows = numbered(docs, id_column, text_column, F.xxhash64(F.col(source_column).cast("string")).alias("source"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 1000) for whole in batches for k in range(0, len(whole), 1000)):
            size, cluster = encoder(tokenizer_file).encode(batch.column("text"))[1], []
            for w in word_blocks(batch.column("text"), True):
                turn = np.arange(len(w.hashes), dtype=np.uint64) - w.bounds[w.owner()].astype(np.uint64)
                total = np.append(np.uint64(0), np.cumsum(w.hashes * (2 * turn + 1), dtype=np.uint64))
                cluster.append((total[w.bounds[1:]] - total[w.bounds[:-1]]).view(np.int64))
            cat = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("source"), pa.array(cat(cluster)), pa.array(size)], ["row", "doc_id", "source", "cluster", "size"])

    return rows.mapInArrow(measure, "row long, doc_id long, source long, cluster long, size long")


def best_fit(size: np.ndarray, source: np.ndarray, cluster: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and position of each item; no item is larger than ``capacity``."""
    _, source, held = np.unique(source, return_inverse=True, return_counts=True)
    _, cluster, copies = np.unique(cluster, return_inverse=True, return_counts=True)
    in_one = capacity / max(1.0, size.mean()) if len(size) else 1.0
    allowed = np.minimum(BITS, np.maximum(1, np.ceil(SHARE * in_one * held / max(1, len(size))))).astype(int)
    runs = [sum(1 << ((s * 37 + k) % BITS) for k in range(n)) for s, n in enumerate(allowed.tolist())]
    room: dict[int, dict[tuple[int, int], list[int]]] = {}  # room left -> bitmaps -> sequences
    rooms = 0  # bit r: some sequence has room r
    filled: list[int] = []
    where, position = np.zeros(len(size), np.int64), np.zeros(len(size), np.int32)
    for k in np.lexsort((cluster, -size)).tolist():
        need, slots, twin = int(size[k]), runs[source[k]], 1 << int(cluster[k] % BITS) if copies[cluster[k]] > 1 else 0
        left, found = need, None
        while found is None and (above := rooms >> left):
            left += (above & -above).bit_length() - 1
            for bits in room[left]:
                if bits[0] & slots != slots and not bits[1] & twin:
                    found = bits
                    break
            else:
                left += 1
        if found is None:
            left, found, sequence = capacity, (0, 0), len(filled)
            filled.append(0)
        else:
            own = room[left][found]
            sequence = own.pop()
            if not own:
                del room[left][found]
                if not room[left]:
                    del room[left]
                    rooms ^= 1 << left
        free = slots & ~found[0]
        bits = (found[0] | (free & -free), found[1] | twin)
        where[k], position[k] = sequence, filled[sequence]
        filled[sequence] += 1
        if left > need:
            room.setdefault(left - need, {}).setdefault(bits, []).append(sequence)
            rooms |= 1 << (left - need)
    return where, position


def pack(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    capacity: int = CAPACITY, shard: int = SHARD,
) -> DataFrame:
    """Where each document goes: its pieces, and the sequence and position of each.

    Sizes are token ids, as the tokenizer of ``tokenizer_file`` gives them, and
    one for the document's end; a null or empty text has that one alone.  A document of more than ``capacity`` is cut into full
    pieces, which fill a sequence each, and a rest that is packed like others.
    Texts with the same words, A-Z read as a-z, form a duplicate cluster.
    Rows without a source form a source.  Repeated rows are packed each.
    Bits may be shared by several clusters or sources; that only adds conflicts.
    """
    shards = max(1, -(-docs.count() // shard))
    rows = measured(docs, tokenizer_file, id_column, text_column, source_column)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        pieces = -(-group["size"].to_numpy() // capacity)
        of = np.repeat(np.arange(len(group)), pieces)
        piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = piece * capacity
        size = np.minimum(capacity, group["size"].to_numpy()[of] - first)
        sequence, position = best_fit(size, group["source"].to_numpy()[of], group["cluster"].to_numpy()[of], capacity)
        return pd.DataFrame({
            "doc_id": group["doc_id"].astype("Int64").to_numpy()[of], "piece": piece.astype(np.int32), "first_token": first, "n_tokens": size,
            "sequence_id": (int(group["shard"].iloc[0]) << 32) + sequence, "position": position,
        })

    return rows.groupBy("shard").applyInPandas(place, RESULT)
