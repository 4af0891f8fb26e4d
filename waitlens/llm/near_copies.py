"""Groups of documents that share most of their word five-grams.

Two documents are linked if the Jaccard similarity of their sets of shingles is
at least 0.8.  Sets that similar differ in at most a quarter as many shingles
as the smaller one has.  So if the shingles are dealt by hash into more parts
than that, some part is the same in both.  Documents with an equal part are
candidates for each other; a common passage alone does not make them so, as
every part also holds shingles from elsewhere.  (Long documents need fewer
parts, since many differences fall into the same one.  The odds that a pair
exactly at the threshold has no equal part are below one in a million.)

Documents with equal sets are linked at once, and only the first of them goes
on.  A part of one common shingle is equal in many unrelated documents, so
documents with an equal part are first compared by small sketches, and only
those whose sets may be similar enough are candidates.

The candidates' connected groups are then searched with signature trees.  A
leaf has a document's bitmap of shingles, a node the combined bitmap and the
range of sizes of what is below it.  Two trees are walked together, and a pair
of nodes is left as soon as no two documents below them can overlap enough, or
all of them are known to be connected already.  A large group is searched in
blocks, which share one document.  As a rule that connects nearly all of it,
and only the documents left over are compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components
from .tables import numbered, stored, with_listed
from .words import Words, mix, windows, word_blocks

SHINGLE = 5
#: Documents of a group of candidates that are compared at once, about.
BLOCK = 5_000
#: Bits of a sketch.
SKETCH = 512
FANOUT = 8
#: Pairs of nodes that are looked at together.
PAIRS = 4096


def similar(common: int, a: int, b: int) -> bool:
    """Whether sets of ``a`` and ``b`` shingles are linked: a Jaccard similarity of 0.8 or more."""
    return 100 * common >= 80 * (a + b - common)


def shingle_sets(w: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and the texts' bounds among them."""
    owner = w.owner()
    n = np.diff(w.bounds)
    grams = windows(w.hashes, size)
    inside = owner[: len(grams)] == owner[size - 1 :] if len(grams) else np.zeros(0, bool)
    sets, texts = [grams[inside]], [owner[: len(grams)][inside]]
    for t in np.flatnonzero((n > 0) & (n < size)):  # a short text is one shingle
        words = w.hashes[w.bounds[t] : w.bounds[t + 1]]
        sets.append(windows(words, len(words)) ^ np.uint64(len(words)))
        texts.append(np.array([t]))
    grams, text = np.concatenate(sets), np.concatenate(texts)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(n) + 1))


@lru_cache(None)
def level(k: int) -> tuple[int, int, int, int]:
    """Sizes from and to, number of parts, and number of ways to deal them out."""
    low = 1
    for _ in range(k):
        low = 4 if low == 1 else -(-low * 8 // 5)
    high = 3 if low == 1 else -(-low * 8 // 5) - 1
    if low == 1:
        return low, high, 1, 1  # so small sets are linked only if they are equal
    parts = 2
    while parts < 1.1 * high / 4 + 2 and parts * np.exp(-high / 4 / parts) < 25:
        parts += 1
    return low, high, parts, 4 if high < 64 else 2 if high < 256 else 1


def level_of(size: int) -> int:
    """The range of sizes that a set belongs to."""
    k = 0
    while level(k)[1] < size:
        k += 1
    return k


def part_keys(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """A hash of the whole set, which is odd, and even ones of its parts, for its
    own range of sizes and then the next smaller one if partners may be there;
    and how many of them come before the latter."""
    k = level_of(len(shingles))
    keys, own_keys = [mix(mix(shingles).sum(keepdims=True)) | np.uint64(1)], 0
    for own in (k, k - 1):
        if own < k:
            own_keys = sum(map(len, keys))
        if own < 0 or own < k and 4 * len(shingles) > 5 * level(own)[1]:
            continue
        _, _, parts, ways = level(own)
        for way in range(ways):
            spread = mix(shingles + np.uint64(way + 1))
            part = (spread % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            held, first = np.unique(part[order], return_index=True)
            total = np.add.reduceat(mix(spread[order]), first)
            keys.append(mix(total ^ mix(held.astype(np.uint64) * np.uint64(64) + np.uint64(own * 4 + way))) & ~np.uint64(1))
    return np.concatenate(keys), own_keys


@lru_cache(None)
def halvings(k: int) -> int:
    """How often the sets of a range of sizes are halved, by hash, before they are sketched."""
    return max(0, int(np.ceil(np.log2(1.25 * max(1, level(k)[1]) / SKETCH))))


def sketch(shingles: np.ndarray, k: int) -> bytes:
    """Whether each bit is hit by an odd number of shingles.

    The sketches of two sets differ in at most as many bits as the sets do in
    shingles.
    """
    spread = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    spread = spread[spread & np.uint64((1 << halvings(k)) - 1) == 0]
    hits = np.bincount((spread >> np.uint64(40)).astype(np.int64) % SKETCH, minlength=SKETCH)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


def most_different(total: np.ndarray, halved: np.ndarray) -> np.ndarray:
    """The most bits in which the sketches of linked sets differ, by the sum of their sizes.

    For halved sets it is seven standard deviations above the mean.
    """
    mean = total / 9 / 2.0**halved
    return np.where(halved > 0, mean + 7 * np.sqrt(mean), mean)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for k in range(0, len(whole), 1000):
            batch, keys, below, sizes = whole.slice(k, 1000), [np.zeros(0, np.uint64)], [np.zeros(0, bool)], []
            for w in word_blocks(batch.column("text"), True):
                shingles, bounds = shingle_sets(w)
                for a, b in zip(bounds, bounds[1:]):
                    sizes.append(0)
                    if a < b:
                        its_keys, own = part_keys(shingles[a:b])
                        keys.append(its_keys)
                        below.append(np.arange(len(its_keys)) >= own)
                        sizes[-1] = len(its_keys)
            rows = np.repeat(batch.column("row").to_numpy(), np.array(sizes, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(below))], ["row", "key", "below"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each document's set, and its sketches for its own range of sizes and the next smaller one."""
    for batch in batches:
        sizes, sketches = [], []
        for w in word_blocks(batch.column("text"), True):
            shingles, bounds = shingle_sets(w)
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                k = level_of(b - a)
                sizes.append(b - a)
                sketches.append(sketch(shingles[a:b], k) + sketch(shingles[a:b], max(0, k - 1)))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], ["row", "doc_id", "n_shingles", "sketches"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of key: those whose key others have too, with the first row of the key."""
    keys, rows, below, first, told = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), None, False
    for batch in batches:
        if not len(batch):
            continue
        # The last row before this batch may turn out to share its key.
        keys, rows, below = (np.concatenate([held[-1:], batch.column(c).to_numpy(zero_copy_only=False)]) for c, held in (("key", keys), ("row", rows), ("below", below)))
        equal = keys[1:] == keys[:-1]
        starts = np.flatnonzero(np.append(True, ~equal))
        lead = np.repeat(rows[starts], np.diff(np.append(starts, len(keys))))
        if first is not None:
            lead[: starts[1] if len(starts) > 1 else len(lead)] = first
        shared = np.append(False, equal) | np.append(equal, False)
        last = bool(shared[-1])
        shared[0] &= not told
        first, told = lead[-1], last
        yield pa.RecordBatch.from_arrays([pa.array(x[shared]) for x in (rows, keys, below, lead)], ["row", "key", "below", "first"])


def spanning(size: np.ndarray, halved: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the same sets as all pairs that their sketches allow to be linked do."""
    pairs, group = [], np.arange(len(size))
    for k in range(len(size) - 1):
        other = k + 1 + np.flatnonzero(group[k + 1 :] != group[k])
        if not len(other):
            if (group == group[k]).all():
                break
            continue
        apart = np.bitwise_count(sketches[other] ^ sketches[k]).sum(1)
        near = other[apart <= most_different(size[other] + size[k], halved[other])]
        if len(near):
            groups, at = np.unique(group[near], return_index=True)
            pairs += [(k, j) for j in near[at].tolist()]
            group[np.isin(group, groups)] = group[k]
    return pairs


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of key: pairs that connect those of a key which may be linked."""
    held = None

    def pairs(table: pa.Table) -> pa.RecordBatch:
        key, row, size = (table.column(c).to_numpy() for c in ("key", "row", "n_shingles"))
        ranges = range(level_of(size.max(initial=1)) + 1)
        own = np.searchsorted([level(k)[1] for k in ranges], size) - table.column("below").to_numpy()
        own = np.array([halvings(k) for k in ranges])[own]
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(row), -1)
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        count = np.diff(np.append(starts, len(key)))
        lead = np.repeat(starts, count)
        near = np.bitwise_count(sketches ^ sketches[lead]).sum(1) <= most_different(size + size[lead], own)
        a, b = [np.flatnonzero(near & (lead != np.arange(len(lead))))], []
        b.append(lead[a[0]])
        # These pairs are enough where all may be linked with the first.
        open_ = np.add.reduceat(~near, starts) if len(starts) else starts
        for start, n in zip(starts[(open_ > 0) & (count > 2)].tolist(), count[(open_ > 0) & (count > 2)].tolist()):
            more = np.array(spanning(size[start : start + n], own[start : start + n], sketches[start : start + n]), int).reshape(-1, 2) + start
            a.append(more[:, 0])
            b.append(more[:, 1])
        a, b = row[np.concatenate(a)], row[np.concatenate(b)]
        both = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    waiting: list[pa.RecordBatch] = []  # with the key that may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held is not None and keys[0] != held:
            yield pairs(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
        held = keys[-1]
    if waiting:
        yield pairs(pa.Table.from_batches(waiting))


class SignatureTree:
    """Documents in order of likeness, with the nodes above them, lowest first.

    The bitmaps have a bit for each shingle that many of the documents share.
    ``hidden`` counts a document's other shared shingles, which could all be in
    an overlap too.
    """

    def __init__(self, sets: list[np.ndarray]):
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        marked = held >= max(2, len(sets) // 16)
        bit = (np.cumsum(marked) - 1)[shingle]
        signature = np.zeros((len(sets), (marked.sum() + 63) // 64 + 1), np.uint64)
        common = marked[shingle]
        np.bitwise_or.at(signature, (owner[common], bit[common] // 64), np.uint64(1) << (bit[common] % 64).astype(np.uint64))
        hidden = np.bincount(owner[~common & (held > 1)[shingle]], minlength=len(sets))
        self.levels = [(signature, size, size, hidden)]
        while len(self.levels[-1][0]) > 1:
            signature, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(signature), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(signature, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def overlap(self, k: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shared bits of pairs of nodes, and the most shingles that two documents below them can share."""
        signature, _, high, hidden = self.levels[k]
        common = np.bitwise_count(signature[a] & signature[b]).sum(1).astype(np.int64)
        return common, np.minimum(common + np.minimum(hidden[a], hidden[b]), np.minimum(high[a], high[b]))


def connect(sets: list[np.ndarray], groups: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links between them do.

    Documents of the same number in ``groups`` are known to be connected.
    """
    links, seen, place = [], {}, []
    for k, s in enumerate(sets):  # equal sets are compared once
        first = seen.setdefault(s.tobytes(), k)
        links.append((first, k)) if first != k else place.append(k)
    if len(place) < 2:
        return links
    place.sort(key=lambda k: (sets[k][0], len(sets[k])))
    tree = SignatureTree([sets[k] for k in place])
    size = tree.levels[0][1]
    group = np.arange(len(place)) if groups is None else np.array(groups)[place]
    waiting = [(len(tree.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while waiting:
        k, a, b = waiting.pop()
        if len(a) > PAIRS:
            waiting += [(k, a[PAIRS:], b[PAIRS:]), (k, a[:PAIRS], b[:PAIRS])]
            continue
        low, high = group, group
        for _ in range(k):
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        apart = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])) if k else (group[a] != group[b])
        a, b = a[apart], b[apart]
        common, most = tree.overlap(k, a, b)
        least = tree.levels[k][1]
        possible = 9 * most >= 4 * (least[a] + least[b])
        a, b, common = a[possible], b[possible], common[possible]
        if k:
            below, step = len(tree.levels[k - 1][0]), np.arange(FANOUT)
            c = np.repeat((a[:, None] * FANOUT + step), FANOUT, axis=1).ravel()
            d = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
            real = (c < below) & (d < below) & (c <= d if k > 1 else c < d)
            if real.any():
                waiting.append((k - 1, c[real], d[real]))
            continue
        sure = similar(common, size[a], size[b])
        for x, y, certain in zip(a.tolist(), b.tolist(), sure.tolist()):
            if group[x] != group[y] and (certain or similar(len(np.intersect1d(sets[place[x]], sets[place[y]], assume_unique=True)), size[x], size[y])):
                links.append((place[x], place[y]))
                group[group == group[y]] = group[x]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From documents in order of their block of candidates: the links that connect each block."""
    block, rows, sets, known = None, [], [], []

    def linked() -> list[tuple[int, int]]:
        return [(rows[a], rows[b]) for a, b in connect(sets, known)]

    for whole in batches:
        for k in range(0, len(whole), 1000):
            batch, links = whole.slice(k, 1000), []
            each = zip(*(batch.column(c).to_pylist() for c in ("row", "known", "component", "one", "two")))
            for w in word_blocks(batch.column("text"), True):
                shingles, bounds = shingle_sets(w)
                for a, b in zip(bounds, bounds[1:]):
                    row, group, *its_block = next(each)
                    if its_block != block:
                        links += linked()
                        block, rows, sets, known = its_block, [], [], []
                    rows.append(row)
                    known.append(group)
                    sets.append(shingles[a:b].copy())
            yield _edges(links)
    yield _edges(linked())


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def candidate_pairs(rows: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a``, ``b``) of rows with equal sets, and pairs that connect all other rows that may be linked."""
    keys = rows.select("row", "text").mapInArrow(_keys, "row long, key long, below boolean").repartition("key").sortWithinPartitions("key", "row")
    shared = stored(keys.mapInArrow(_shared, "row long, key long, below boolean, first long"), "shared")
    copies = stored(shared.filter("key & 1 = 1 and row != first").select(F.col("row").alias("a"), F.col("first").alias("b")), "copies")
    first = sizes.join(copies, sizes["row"] == copies["a"], "left_anti").select("row", "n_shingles", "sketches")
    half = F.when(F.col("below"), F.substring("sketches", SKETCH // 8 + 1, SKETCH // 8)).otherwise(F.substring("sketches", 1, SKETCH // 8))
    parts = shared.filter("key & 1 = 0").join(first, "row").select("key", "row", "below", "n_shingles", half.alias("sketch"))
    pairs = parts.repartition("key").sortWithinPartitions("key", "row").mapInArrow(_candidates, "a long, b long")
    # A row's partners are linked to the smallest of them, which leaves few different pairs in a large group.
    near = pairs.groupBy("a").agg(F.collect_set("b").alias("near")).select(F.explode(F.array_append("near", F.col("a"))).alias("a"), F.array_min("near").alias("b"))
    return copies, near.filter("a != b").distinct()


def compare(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the documents of each block (``component``, ``one``, ``two``)."""
    block = ["component", "one", "two"]
    candidates = with_listed(rows.select("row", "text"), blocks).filter("listed").drop("listed")
    # The candidates grow with the corpus, so they are never broadcast.
    texts = blocks.hint("merge").join(candidates, "row").repartition(*block).sortWithinPartitions(*block)
    return stored(texts.mapInArrow(_links, "a long, b long"), "links")


def left_over(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks in which the documents outside the largest connected part of their group meet all others of it."""
    found = components(links).select(F.col("node").alias("row"), F.col("component").alias("known"))
    now = stored(candidates.join(found, "row", "left").select("row", "component", F.coalesce("known", "row").alias("known")), "known")
    parts = now.groupBy("component", "known").agg(F.count("*").alias("n"))
    parts = parts.groupBy("component").agg(F.max_by("known", F.struct("n", "known")).alias("main"), F.max("n").alias("n"), F.sum("n").alias("total")).filter("n < total")
    counts = parts.select("component", "main", F.ceil(F.col("n") / BLOCK).alias("mains"), F.ceil((F.col("total") - F.col("n")) / BLOCK).alias("others"))
    main, last = F.col("known") == F.col("main"), F.col("mains") + F.col("others") - 1
    own = F.when(main, F.pmod(F.xxhash64("row"), "mains")).otherwise(F.col("mains") + F.pmod(F.xxhash64("row"), "others"))
    dealt = now.join(counts, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.when(main, F.col("mains")).otherwise(F.lit(0).cast("long")), last)))
    return dealt.select("row", "known", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))


def group_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``first_row`` of each document.

    ``component_id`` is the smallest id among the documents that links reach,
    its own included.  ``row`` numbers the rows of the table, so that repeated
    ids can be told apart, and ``first_row`` is the smallest of the group.  Words are separated by ASCII white space, A-Z read
    as a-z.  A text of fewer than five words is one shingle; null texts and
    those without words have none and are linked with nothing.
    """
    rows = numbered(docs, id_column, text_column)
    sizes = stored(rows.mapInArrow(_sizes, "row long, doc_id long, n_shingles long, sketches binary"), "sizes")
    copies, pairs = candidate_pairs(rows, sizes)
    candidates = stored(components(pairs).withColumnRenamed("node", "row"), "candidates")
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    candidates = candidates.join(blocks, "component")
    # The first document of a group is in all of its blocks.
    own = F.when(F.col("row") == F.col("component"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("row"), "blocks")))
    links = compare(candidates.select("row", F.col("row").alias("known"), "component", F.explode(own).alias("one"), F.lit(0).cast("long").alias("two")), rows)
    large = stored(candidates.filter("blocks > 1").select("row", "component"), "large")
    if not large.isEmpty():
        links = links.union(compare(left_over(large, links), rows))
    found = components(links.union(copies)).withColumnRenamed("node", "row")
    named = stored(sizes.drop("sketches").join(found, "row", "left"), "groups")
    smallest = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select("row", "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), F.coalesce("component", "row").alias("first_row"))
