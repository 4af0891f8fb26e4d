"""Published rollup totals against the detail rows they cover.

A rollup row holds a sentinel in one or more of its dimensions and covers the
detail rows of its quarter that equal it in the others.  Cleaning drops these
rows; before that they show missing or doubled detail, and how much they give
away about masked counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.text import strip_unicode
from ..operators.cleaning import count_from_stripped, percentile_from_stripped, trimmed_label
from ..schema import RAW_COUNTS, RAW_LABELS, RAW_PERCENTILES
from ..session import materialize

LABELS = [c.lower() for c in RAW_LABELS]
PERIOD = ["fiscal_year", "quarter"]
DIMENSIONS = [c for c in LABELS if c not in PERIOD]
MEASURES = [c.lower() for c in RAW_COUNTS]


def _in_rollup(params: Params) -> Column:
    return reduce(Column.__or__, [F.col(c) == label for c, label in params.sentinels().items()])


def _stripped(raw: DataFrame) -> DataFrame:
    """The labels as cleaning sees them, and the text of the measures without white space around it."""
    measures = [strip_unicode(F.col(c).cast("string")).alias(c.lower()) for c in RAW_COUNTS + RAW_PERCENTILES]
    return raw.select(*[trimmed_label(c).alias(c.lower()) for c in RAW_LABELS], *measures)


def _patterns(labels: DataFrame, params: Params) -> list[tuple[str, ...]]:
    """The dimensions that rollup rows name, for each kind of rollup there is (at most seven)."""
    named = [(F.col(c) != params.sentinels()[c]).alias(c) for c in DIMENSIONS]
    kinds = labels.filter(_in_rollup(params)).select(*named).distinct().collect()
    return sorted(tuple(c for c in DIMENSIONS if kind[c]) for kind in kinds)


def _by_measure(*columns: str) -> Column:
    """One row for each measure, from columns named ``<measure>_<column>``."""
    return F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{c}").alias(c) for c in columns]) for m in MEASURES]))


def reconcile_rollups(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Each published total with the lowest and highest sum of its detail rows.

    Repeated rows count once.  A masked count is taken as the least and the
    greatest number it may stand for.  Counts that are neither numbers nor
    masked are unknown: they add nothing, and no verdict is given on a total
    that covers any.
    """
    texts = _stripped(raw)
    masked = lambda m: F.coalesce(F.col(m) == params.masked_count, F.lit(False))
    counts = [x for m in MEASURES for x in (count_from_stripped(F.col(m), m).alias(f"{m}_count"), masked(m).alias(f"{m}_masked"))]
    rows = texts.select(*LABELS, *counts, *[percentile_from_stripped(F.col(c.lower())).alias(c.lower()) for c in RAW_PERCENTILES]).distinct()
    published = rows.filter(_in_rollup(params)).select(*LABELS, _by_measure("count")).withColumnRenamed("count", "published").distinct()

    least, most = params.masked_range
    sums = []
    for m in MEASURES:
        count, masked = F.col(f"{m}_count"), F.col(f"{m}_masked")
        sums += [
            F.sum(F.coalesce(count, F.when(masked, least), F.lit(0))).alias(f"{m}_detail_low"),
            F.sum(F.coalesce(count, F.when(masked, most), F.lit(0))).alias(f"{m}_detail_high"),
            F.count_if(count.isNull() & ~masked).alias(f"{m}_unknown_cells"),
        ]
    sets = [[*PERIOD, *kind] for kind in _patterns(texts, params)] or [PERIOD]
    detail = rows.filter(~_in_rollup(params)).groupingSets(sets, *LABELS).agg(*sums)
    detail = detail.select(*PERIOD, *[F.coalesce(c, F.lit(params.sentinels()[c])).alias(c) for c in DIMENSIONS], _by_measure("detail_low", "detail_high", "unknown_cells"))

    none = F.lit(0).cast("long")
    found = published.join(detail, [*LABELS, "measure"], "left").select(
        *LABELS, "measure", "published", *[F.coalesce(c, none).alias(c) for c in ("detail_low", "detail_high", "unknown_cells")]
    )
    verdict = (
        F.when(F.col("published").isNull() | (F.col("unknown_cells") > 0), "unknown")
        .when(F.col("published") < F.col("detail_low"), "below").when(F.col("published") > F.col("detail_high"), "above").otherwise("agrees")
    )
    return found.withColumn("verdict", verdict)


def count_ranges(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The numbers that each published cell may stand for: the labels, ``measure``, ``low`` and ``high``.

    ``high`` is NULL, and ``low`` 0, where a cell is neither a whole number nor
    masked, or where its rows disagree.
    """
    masked, open_ = -1, -2

    def code(text: Column) -> Column:
        whole = F.when(text.rlike(r"^\+?[0-9]+(\.0*)?$"), F.substring_index(text, ".", 1).try_cast("long"))
        return F.coalesce(whole, F.when(text == params.masked_count, masked), F.lit(open_))

    rows = _stripped(raw).select(*LABELS, *[code(F.col(m)).alias(f"{m}_code") for m in MEASURES])
    cells = rows.groupBy(*LABELS).agg(*[F.when(F.min(f"{m}_code") == F.max(f"{m}_code"), F.min(f"{m}_code")).otherwise(open_).alias(f"{m}_code") for m in MEASURES])
    least, most = params.masked_range
    value = F.when(F.col("code") >= 0, F.col("code"))
    return cells.select(*LABELS, _by_measure("code")).select(
        *LABELS, "measure", F.coalesce(value, F.when(F.col("code") == masked, least), F.lit(0)).alias("low"), F.coalesce(value, F.when(F.col("code") == masked, most)).alias("high")
    )


def _usable_totals(cells: DataFrame, kind: tuple[str, ...], params: Params) -> DataFrame:
    """What usable rollups of one kind leave for the hidden cells they cover: ``need_low`` and ``need_high``."""
    key = [*PERIOD, "measure", *kind]
    of_kind = reduce(Column.__and__, [F.col(c) != label if c in kind else F.col(c) == label for c, label in params.sentinels().items()])
    totals = cells.filter(of_kind & F.col("high").isNotNull()).select(*key, F.col("low").alias("_low"), F.col("high").alias("_high"))
    covered = cells.filter(~_in_rollup(params)).groupBy(*key).agg(
        F.sum("low").alias("_least"), F.when(F.count_if(F.col("high").isNull()) == 0, F.sum("high")).alias("_most"),
        F.coalesce(F.sum(F.when(F.col("low") == F.col("high"), F.col("low"))), F.lit(0)).alias("_known"),
    )
    possible = (F.col("_least") <= F.col("_high")) & F.coalesce(F.col("_most") >= F.col("_low"), F.lit(True))
    return totals.join(covered, key).filter(possible).select(*key, (F.col("_low") - F.col("_known")).alias("need_low"), (F.col("_high") - F.col("_known")).alias("need_high"))


def _narrowed(hidden: DataFrame, totals: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """The hidden cells' ranges after each total has been held against the other cells it covers."""
    out, lows, highs = hidden, [F.col("low")], [F.col("high")]
    for k, (kind, usable) in enumerate(totals.items()):
        key = [*PERIOD, "measure", *kind]
        sums = hidden.groupBy(*key).agg(F.sum("low").alias(f"_low{k}"), F.sum("high").alias(f"_high{k}"), F.count_if(F.col("high").isNull()).alias(f"_open{k}"))
        out = out.join(sums.join(usable, key).withColumnsRenamed({"need_low": f"_need_low{k}", "need_high": f"_need_high{k}"}), key, "left")
        others_open = F.col(f"_open{k}") - F.col("high").isNull().cast("int")
        others_most = F.coalesce(f"_high{k}", F.lit(0)) - F.coalesce("high", F.lit(0))
        lows.append(F.when(others_open == 0, F.col(f"_need_low{k}") - others_most))
        highs.append(F.col(f"_need_high{k}") - (F.col(f"_low{k}") - F.col("low")))
    low, high = (F.greatest(*lows), F.least(*highs)) if totals else (F.col("low"), F.col("high"))
    moved = ~(low.eqNullSafe(F.col("low")) & high.eqNullSafe(F.col("high")))
    return out.select(*LABELS, "measure", "first_low", "first_high", low.alias("low"), high.alias("high"), moved.alias("moved"))


def masked_count_bounds(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """How far published totals give away masked counts, by authority, quarter and measure.

    Each hidden cell has a range, and so has the sum of the others that a total
    covers; together they narrow the cell.  This is repeated until no range
    changes.  Quarters are independent, so those that are finished drop out.  If
    totals contradict each other, which shows in an empty range, the quarter
    keeps its first ranges for that measure.  No single cell is returned.
    """
    cells = materialize(count_ranges(raw, params))
    totals = {kind: materialize(_usable_totals(cells, kind, params)) for kind in _patterns(cells, params)}
    detail = cells.filter(~_in_rollup(params))
    is_hidden = F.coalesce(F.col("low") < F.col("high"), F.lit(True))
    live = detail.filter(is_hidden).withColumns({"first_low": F.col("low"), "first_high": F.col("high")})
    finished = []
    quarter = F.concat_ws("|", *PERIOD, "measure")
    while True:
        live = materialize(_narrowed(live, totals))
        # One row for each quarter and measure.
        states = live.groupBy(quarter.alias("of")).agg(F.max("moved").alias("moved"), F.max(F.coalesce(F.col("low") > F.col("high"), F.lit(False))).alias("empty")).collect()
        empty = [s["of"] for s in states if s["empty"]]
        going = [s["of"] for s in states if s["moved"] and not s["empty"]]
        reset = quarter.isin(empty)
        done = live.filter(~quarter.isin(going))
        finished.append(done.withColumns({"low": F.when(reset, F.col("first_low")).otherwise(F.col("low")), "high": F.when(reset, F.col("first_high")).otherwise(F.col("high"))}))
        if not going:
            break
        live = live.filter(quarter.isin(going)).drop("moved")
    hidden = reduce(DataFrame.unionByName, finished).select(*LABELS, "measure", "low", "high", F.lit(True).alias("hidden"))
    every = detail.filter(~is_hidden).withColumn("hidden", F.lit(False)).unionByName(hidden)
    return every.groupBy(*PERIOD, "health_authority", "measure").agg(
        F.count_if("hidden").alias("hidden_cells"), F.count_if(F.col("hidden") & F.coalesce(F.col("low") == F.col("high"), F.lit(False))).alias("exposed_cells"),
        F.sum("low").alias("low_sum"), F.when(F.count_if(F.col("high").isNull()) == 0, F.sum("high")).alias("high_sum"),
    )
