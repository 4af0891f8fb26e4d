"""Secrets in texts, found with SQL functions only.

Some secrets show by themselves: an assignment to a password, an access key,
a long run of hex digits.  Others are weak: a user name or a short pass code
means little alone.  Credentials come in parts, though (who, what and where),
so a weak candidate is reported if a part that completes it stands nearby.

The parts are linked by an interval join.  A text is divided into cells as
wide as the scope, and for each cell and role the first and last place are
kept.  A part then only looks at its own cell and the two beside it, so the
join makes at most nine rows for a part, however many others there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import numbered, stored

#: Characters between a weak candidate and the part that completes it, at most.
SCOPE = 200

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds that count by themselves: pattern, group that holds the secret, its least length.
STRONG = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)" + _VALUE, 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
}
#: Parts of credentials that do not: role and pattern.
WEAK = {
    "identifier": r"(?i)\b(?:access_?key_?id|client_?id|user_?name|user|login|account)" + _VALUE,
    "secret": r"(?i)\b(?:password|passwd|pwd|passphrase|pass_?code|secret|token|api_?key|private_?key|auth)" + _VALUE,
    "endpoint": r"""(?i)\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[^\x20\x09-\x0D"'<>]+|\b(?:host|endpoint|server)""" + _VALUE,
}
#: The role of a strong finding, and the kind under which a linked weak one is reported.
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"}
KIND = {"secret": "assign", "identifier": "access"}
#: What completes each role.
COMPLETES = {"secret": ("identifier", "endpoint"), "identifier": ("secret",)}

_ANY = "|".join(f"(?:{p})" for p in [*(p for p, _, _ in STRONG.values()), *WEAK.values()])


def _found(label: str, pattern: str, group: int, least: int) -> Column:
    """An array of the pattern's matches, each with the length of the text before it."""
    regex = F.lit(pattern)
    whole, gaps = F.regexp_extract_all("text", regex, F.lit(0)), F.split("text", pattern, -1)
    value = F.regexp_extract_all("text", regex, F.lit(group)) if group else whole
    return F.transform(
        F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(gaps, 1, F.size(whole)).alias("gap")),
        lambda x, i: F.struct(
            F.lit(label).alias("label"), i.alias("i"), F.length(x["gap"]).cast("long").alias("gap"),
            F.length(x["whole"]).cast("long").alias("size"), (F.length(x["value"]) >= least).alias("counts"),
        ),
    )


def parts(rows: DataFrame) -> DataFrame:
    """``row``, ``label``, ``start``, ``end``, ``counts`` of every match of every pattern."""
    # A cheap test for the whole text first: most texts have no candidate.
    rows = rows.filter(F.col("text").rlike(_ANY))
    found = [_found(kind, *rule) for kind, rule in STRONG.items()] + [_found("weak " + role, p, 0, 1) for role, p in WEAK.items()]
    each = rows.select("row", F.explode(F.concat(*found)).alias("m")).select("row", "m.*")
    upto = Window.partitionBy("row", "label").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    return each.select("row", "label", (end - F.col("size")).alias("start"), end.alias("end"), "counts")


def linked(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak candidates of ``parts`` that a complementary part stands near to."""
    strong = F.create_map(*[F.lit(x) for pair in ROLE.items() for x in pair])
    weak = F.col("label").startswith("weak ")
    found = found.filter(weak | F.col("counts")).withColumn("role", F.when(weak, F.substring("label", 6, 99)).otherwise(strong[F.col("label")]))
    found = found.withColumn("cell", F.floor(F.col("start") / scope))
    cells = found.groupBy("row", "cell", "role").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    needs = F.create_map(*[x for role, other in COMPLETES.items() for x in (F.lit(role), F.array(*map(F.lit, other)))])
    candidates = found.filter(weak & F.col("role").isin(*COMPLETES)).select(
        "row", F.col("role").alias("own"), "start", "end",
        F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])).alias("cell"), needs[F.col("role")].alias("needs"),
    )
    near = (F.col("low") - F.col("start")).between(0, scope) | (F.col("start") - F.col("high")).between(0, scope) | ((F.col("low") < F.col("start")) & (F.col("high") > F.col("start")))
    pairs = candidates.join(cells, ["row", "cell"]).filter(F.array_contains("needs", F.col("role")) & near)
    kind = F.create_map(*[F.lit(x) for pair in KIND.items() for x in pair])
    return pairs.select("row", kind[F.col("own")].alias("label"), "start", "end").distinct()


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", scope: int = SCOPE, *more: str) -> DataFrame:
    """Each document with its findings, one row for each row.

    ``base`` holds the strong ones and ``spans`` those and the linked weak
    ones that overlap none of them, as structs of ``start``, ``order`` (of the
    kind), ``kind`` and ``end``, in places of characters.  Null and empty
    texts have none.  ``more`` names columns to carry along.
    """
    rows = numbered(docs, id_column, text_column, *more)
    found = stored(parts(rows), "secret-parts")
    order = F.create_map(*[F.lit(x) for k, kind in enumerate(STRONG) for x in (kind, k)])
    span = F.struct("start", order[F.col("label")].alias("order"), F.col("label").alias("kind"), "end")
    base = found.filter(F.col("counts") & ~F.col("label").startswith("weak ")).select("row", span.alias("span"), F.lit(True).alias("strong"))
    weak = linked(found, scope).select("row", span.alias("span"), F.lit(False).alias("strong"))
    each = base.unionByName(weak).groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("strong"), F.col("span")))).alias("base"),
        F.sort_array(F.collect_list(F.when(~F.col("strong"), F.col("span")))).alias("weak"),
    )
    added = F.filter("weak", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    each = each.select("row", "base", F.sort_array(F.concat("base", added)).alias("spans"))
    none = F.array().cast(each.schema["base"].dataType)
    return rows.join(each, "row", "left").select("doc_id", "text", *more, F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by ``mark``; overlapping spans by one."""
    empty = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    step = lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(
        F.struct(
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("out"),
            s["end"].alias("at"),
        )
    )
    return F.aggregate(spans, empty, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
