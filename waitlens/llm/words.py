"""Words and hashes of whole Arrow batches of texts, computed in numpy.

A batch's texts lie in one UTF-8 buffer, so a few array operations cover all
of its words at once, without a Python loop over words.  Hashes are 64 bits
wide, equal on every machine, and depend on the word's bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

#: Which bytes belong to a word: everything but ASCII white space, or only letters, digits and non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a run of texts: text ``first + i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are places in ``data``, the texts' own bytes
    (folded to lower case if that was asked for), where text ``first + i`` has
    ``data[text_starts[i]:text_starts[i + 1]]``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, which of the run's texts holds it."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def blocks(at: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most ``limit`` bytes, or of one text."""
    i, n = 0, len(at) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1))
        yield i, j
        i = j


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, eight bytes at a time.  ``data`` ends with eight spare bytes."""
    eights = np.ndarray((max(0, len(data) - 7),), "<u8", data, 0, (1,))
    out = mix((eights[starts] & _KEEP[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    long, done = np.flatnonzero(sizes > 8), 8
    while len(long):
        out[long] = mix(out[long] * np.uint64(5) + (eights[starts[long] + done] & _KEEP[np.minimum(sizes[long] - done, 8)]))
        done += 8
        long = long[sizes[long] > done]
    return out


def word_blocks(texts: pa.Array, lower: bool, member: np.ndarray = NOT_SPACE, limit: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of each block of texts.  ``lower`` folds A-Z to a-z first."""
    at, data = text_buffers(texts)
    for i, j in blocks(at, limit):
        low, high = int(at[i]), int(at[j])
        raw = np.zeros(high - low + 8, np.uint8)
        raw[: high - low] = LOWER[data[low:high]] if lower else data[low:high]
        inside = member[raw[: high - low + 1]]
        inside[-1] = False
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        cuts = at[i + 1 : j] - low  # a word also ends where its text does
        starts[cuts] |= inside[cuts]
        cuts = cuts[cuts > 0]
        ends[cuts - 1] |= inside[cuts - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        yield Words(i, np.searchsorted(starts, at[i : j + 1] - low), hash_spans(raw, starts, ends - starts), starts, ends, raw, at[i : j + 1] - low)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by the place of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += hashes[k : k + n]
    return mix(out)
