"""License phrases and notices in texts, found with SQL functions only.

A template is a short text.  A block is a run of at most as many words as the
template has, and it matches if it holds a given share of the template's
distinct words.  Blocks and templates are joined as sets:

* Words are ordered by how often the corpus has them, rarest first.  A matching
  block must hold one of a template's first few words in that order (its
  prefix), so a text without them is left at once.
* The template's words in a text are looked at in order of their place.  A
  block can only begin where enough of them follow within the block's length.
* The distinct words of the blocks that remain are counted.

Templates are few, so each text is joined with all of them where it is read;
no text is shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most templates and words of a template, as every task holds them all.
MAX_TEMPLATES = 1000
MAX_TEMPLATE_WORDS = 1000

#: Phrases that name a license, with its label.  Their words must stand in this order.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that licenses ask to be put on a work, with a label for each.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    share: float
    ordered: bool

    @property
    def least(self) -> int:
        """Distinct words that a matching block has at least."""
        return max(1, math.ceil(len(set(self.words)) * self.share - 1e-9))


def templates(phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> list[Template]:
    """Phrases and notices (lower-case words divided by spaces) as templates."""
    made = [Template(label, tuple(t.split()), 1.0, True) for t, label in phrases.items()]
    made += [Template(label, tuple(t.split()), containment, False) for t, label in notices.items()]
    if len(made) > MAX_TEMPLATES or any(not 0 < len(t.words) <= MAX_TEMPLATE_WORDS for t in made):
        raise ValueError(f"at most {MAX_TEMPLATES} templates of 1 to {MAX_TEMPLATE_WORDS} words")
    return made


def text_words(text: Column) -> Column:
    """Words of a text, A-Z read as a-z: letters, digits and all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def word_counts(docs: DataFrame, text_column: str, words: list[str]) -> dict[str, int]:
    """How often the whole corpus has each of ``words``."""
    found = docs.select(F.explode(F.filter(text_words(F.col(text_column)), lambda w: w.isin(words))).alias("word"))
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(hits: Column, t: Column) -> Column:
    """The blocks of a text that hold enough of template ``t``: where they begin and their share of its words."""

    def blocks(own: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(own) - t["least"]),
            lambda i: own[i + t["least"] - 1]["place"] - own[i]["place"] < t["length"],
        )
        inside = lambda i: F.filter(F.slice(own, i + 1, t["length"]), lambda x: x["place"] - own[i]["place"] < t["length"])
        found = F.transform(starts, lambda i: _with(F.transform(inside(i), lambda x: x["word"]), lambda held: F.struct(
            own[i]["place"].cast("long").alias("start"),
            (F.size(F.array_distinct(held)) / t["distinct"]).alias("share"),
            (held == t["words"]).alias("in_order"),
        )))
        return F.filter(found, lambda b: (b["share"] * t["distinct"] > t["least"] - 0.5) & (b["in_order"] | ~t["ordered"]))

    own = F.filter(hits, lambda x: F.array_contains(t["words"], x["word"]))
    return _with(own, lambda own: F.when(F.size(own) >= t["least"], blocks(own)))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", known: list[Template] | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``notices`` of each document.

    ``phrases`` has every place where the words of an ordered template stand in
    a row, and ``notices`` every block that holds enough words of another
    template, as structs of ``label``, ``start`` (number of the word, from 0)
    and ``share``.  Null texts have no words.  Each row is judged by itself, so
    repeated rows and ids, and null ids, give a row each.
    """
    known = templates() if known is None else known
    counts = word_counts(docs, text_column, sorted({w for t in known for w in t.words}))
    # A block without any of these words lacks too many to match.
    prefix = {t: sorted(set(t.words), key=lambda w: (counts[w], w))[: len(set(t.words)) - t.least + 1] for t in known}
    table = F.array(*[
        F.struct(
            F.lit(t.label).alias("label"), F.lit(t.ordered).alias("ordered"), F.lit(len(t.words)).alias("length"), F.lit(len(set(t.words))).alias("distinct"),
            F.lit(t.least).alias("least"), F.array(*map(F.lit, t.words)).alias("words"), F.array(*map(F.lit, prefix[t])).alias("prefix"),
        )
        for t in known
    ])
    rare = sorted({w for own in prefix.values() for w in own})
    rows = docs.select(F.col(id_column).alias("doc_id"), text_words(F.col(text_column)).alias("words"))
    rows = rows.select("doc_id", "words", F.array_distinct(F.filter("words", lambda w: w.isin(rare))).alias("rare"))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))), lambda x: x["word"].isin(list(counts)))
    near = F.filter(table, lambda t: F.arrays_overlap(F.col("rare"), t["prefix"]))
    found = _with(hits, lambda hits: F.flatten(F.transform(near, lambda t: F.transform(
        F.coalesce(_matches(hits, t), F.array()),
        lambda b: F.struct(t["label"].alias("label"), b["start"].alias("start"), b["share"].alias("share"), t["ordered"].alias("ordered")),
    ))))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.size("rare") > 0, found).alias("found"))
    kept = lambda ordered: F.transform(
        F.filter(F.coalesce("found", F.array()), lambda b: b["ordered"] == ordered), lambda b: F.struct(b["label"], b["start"], b["share"])
    )
    return rows.select("doc_id", "n_words", kept(True).alias("phrases"), kept(False).alias("notices"))
