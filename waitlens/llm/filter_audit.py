"""What each of several filters removes, for every order they could run in.

Filters that a corpus goes through one after the other hide each other's work:
what the first removes, the second never sees.  The audit counts, for each
filter and each of its places in each order, what it removes, what it would have
removed if it were not for the filters before it, and what it costs in good and
saves in toxic documents.

A document's fate depends only on the set of filters it fails.  So documents
are first counted by that set (a mask), and each of these few cells is then
folded across all orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filters' letters; bit ``k`` of a mask stands for the ``k``-th.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_faults(text: Column) -> Column:
    """Mask of the filters that a text fails by itself.

    A: fewer than 100 words; B: fewer than 80 % of them are distinct; C: more
    than 10 % of the characters are A-Z; D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    bit = lambda k, fails: F.when(fails, 1 << k).otherwise(0)
    own = bit(2, capitals * 100 > F.length(text) * 10) + bit(3, text.rlike(r"[#$%&*|]"))
    return F.transform(F.array(sizes), lambda s: bit(0, s["n"] < 100) + bit(1, s["distinct"] * 100 < s["n"] * 80))[0] + own


def mask_cells(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Documents by ``part``, ``mask``, ``good`` and ``toxic``: how many there are, as ``n``.

    E, the last filter, fails a text that a document with a smaller id has too.
    Copies are counted before they meet, so a text that much of the corpus
    shares is one row for each part.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").alias("id"), part.alias("part"), F.sha2(text, 256).alias("digest"), text_faults(text).alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    cell = ["part", "mask", "good", "toxic"]
    # Rows that share an id come first, so that none of them counts as another's copy.
    each = rows.groupBy("id", "digest", *cell).agg(F.count("*").alias("n"))
    with_id = F.col("id").isNotNull()
    texts = each.groupBy("digest", *cell).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(with_id, F.col("n"))), F.lit(0)).alias("with_id"), F.min(F.when(with_id, F.struct("id", "n"))).alias("first"),
    )
    lowest = F.min("first.id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("copies", F.col("with_id") - F.when(F.col("first.id") == lowest, F.col("first.n")).otherwise(0))
    last = 1 << FILTERS.index("E")
    split = F.explode(F.array(F.struct(F.col("mask"), (F.col("n") - F.col("copies")).alias("n")), F.struct((F.col("mask") + last).alias("mask"), F.col("copies").alias("n"))))
    return texts.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.mask", "good", "toxic").agg(F.sum("s.n").alias("n")).filter("n > 0")


def _fold(order: Column) -> Column:
    """The counts of a cell after each step of one order."""
    n, mask = F.col("n"), F.col("mask")
    count = lambda when: F.when(when, n).otherwise(F.lit(0).cast("long"))

    def step(state: Column, k: Column) -> Column:
        fails = F.call_function("getbit", mask, k) == 1
        here = fails & ~state["gone"]
        counts = {
            "kept": ~fails & ~state["gone"], "removed": here, "redundant": fails & state["gone"], "unique_fails": fails & (F.bit_count(mask) == 1),
            "good_lost": here & F.col("good"), "toxic_lost": here & F.col("toxic"),
        }
        each = F.struct(*[count(counts[name]).alias(name) for name in COUNTS])
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(each)).alias("steps"))

    none = F.array().cast("array<struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">>")
    return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda state: state["steps"])


def audit(docs: DataFrame, labels: DataFrame, part: Column | None = None) -> DataFrame:
    """One row for each part, order and step of the filters on ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``quality``, ``toxic``) marks good and toxic documents;
    one marked twice counts if either row says so.  ``part`` divides the corpus
    (null: an empty text); without it there is one.  Null texts are empty.
    Documents without an id are never copies of others.  ``shapley`` sums what
    the step's filter removes over all orders.
    """
    part = F.lit("") if part is None else F.coalesce(part.cast("string"), F.lit(""))
    orders = ["".join(p) for p in permutations(FILTERS)]
    numbers = F.array(*[F.array(*[F.lit(FILTERS.index(x)) for x in order]) for order in orders])
    cells = mask_cells(docs, labels, part).select("part", F.posexplode(F.flatten(F.transform(numbers, _fold))).alias("at", "counts"))
    sums = cells.groupBy("part", "at").agg(*[F.sum(f"counts.{name}").alias(name) for name in COUNTS])
    steps = len(FILTERS)
    named = F.array(*map(F.lit, orders))[F.floor(F.col("at") / steps).cast("int")]
    sums = sums.select("part", named.alias("filter_order"), (F.col("at") % steps + 1).alias("step"), *COUNTS)
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return sums.withColumn("shapley", F.sum("removed").over(own))
