"""Personal data in texts: exact patterns, and a semi-Markov CRF for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers.  People also write such data in ways that no pattern foresees.
For these, a semi-Markov conditional random field scores whole spans of words
by their form (groups of digits, separators, checksum, the word before), and
dynamic programming picks the best set of spans and their kinds together.

A span may only start, end and go on with words that hold a digit or an ``@``,
and has at most ``LONGEST`` words, so the search is short and most texts need
none.  The model is trained on a bounded sample of the corpus, in which the
patterns' own findings serve as labels.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LONGEST = 4
#: Texts with digits from which the model learns, at most.
SAMPLE = 1500
#: Log-odds that a span must have over leaving it out.
MARGIN = 3.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SPACE = frozenset(" \t\n\v\f\r")
# Possessive forms of the patterns, which match the same texts in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_TRIGGER = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _EMAIL.match(text, start) if start < at else None
        if m:
            yield m.span()
        done = m.end() if m else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all that the patterns find, in that order."""
    out = [(0, *s) for s in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                out.append((3, *m.span()))
    return out


@dataclass
class Zone:
    """A run of words that each hold a digit or an ``@``, and the word before it."""

    before: str
    words: list[tuple[int, int]]


def zones(text: str) -> Iterator[Zone]:
    words: list[tuple[int, int]] = []
    before, done = "", 0
    m = _TRIGGER.search(text)
    while m:
        start = m.start()
        while start > done and text[start - 1] not in _SPACE:
            start -= 1
        end = m.end()
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        if words and text[words[-1][1] : start].isspace() and start - words[-1][1] <= 3:
            words.append((start, end))
        else:
            if words:
                yield Zone(before, words)
            words, before = [(start, end)], (text[max(0, start - 40) : start].split() or [""])[-1].lower().strip(":=,.")
        done = end
        m = _TRIGGER.search(text, end)
    if words:
        yield Zone(before, words)


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the punctuation around it."""
    while end > start and text[end - 1] in ".,;:!?\"'>]" or end > start and text[end - 1] == ")" and "(" not in text[start:end]:
        end -= 1
    while start < end and text[start] in "\"'<[" or start < end and text[start] == "(" and ")" not in text[start:end]:
        start += 1
    return start, end


def span_features(span: str, words: int, before: str) -> list[str]:
    """The form of a whole span."""
    groups = _DIGITS.findall(span)
    digits = "".join(groups)
    letters = sum(map(str.isalpha, span))
    marks = "".join(sorted(set(re.sub(r"[\w\s]|[^\x00-\x7f]", "", span)) - {"+"}))
    return [
        "any", f"words{words}", f"marks{marks}", f"digits{min(20, len(digits))}", f"groups{min(6, len(groups))}",
        "lengths" + "-".join(str(len(g)) for g in groups[-2:]), f"letters{min(3, letters)}", f"before {before}",
        f"luhn{len(digits) > 12 and luhn(digits)}", f"bytes{len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
        f"at{span.count('@')}{'.' in span.rpartition('@')[2]}",
    ]


@dataclass
class SpanModel:
    """Weights of each feature for each kind, and of one kind after another (0: no kind)."""

    weights: dict[str, np.ndarray]
    after: np.ndarray

    def scores(self, features: list[str]) -> np.ndarray:
        return sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(KINDS)))

    def best(self, n: int, spans: dict[tuple[int, int], np.ndarray]) -> list[tuple[int, int, int]]:
        """The best disjoint spans ``(kind, first word, end)`` among ``n`` words."""
        states = len(KINDS) + 1
        value = np.full((n + 1, states), -np.inf)
        value[0, 0] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for i in range(1, n + 1):
            for kind in range(states):
                for s in [i - 1] if kind == 0 else range(max(0, i - LONGEST), i):
                    if kind and (s, i) not in spans:
                        continue
                    gain = value[s] + self.after[:, kind] + (spans[s, i][kind - 1] - MARGIN if kind else 0)
                    if gain.max() > value[i, kind]:
                        value[i, kind], back[i, kind] = gain.max(), (s, int(gain.argmax()))
        out, i, kind = [], n, int(value[n].argmax())
        while i:
            s, previous = back[i, kind]
            if kind:
                out.append((kind - 1, s, i))
            i, kind = s, previous
        return out[::-1]

    def find(self, text: str) -> list[tuple[int, int, int]]:
        out = []
        for zone in zones(text):
            for k in range(0, len(zone.words), 64):  # a very long run is searched in stretches
                words = zone.words[k : k + 64]
                spans, places = {}, {}
                for s in range(len(words)):
                    for e in range(s + 1, min(len(words), s + LONGEST) + 1):
                        a, b = trimmed(text, words[s][0], words[e - 1][1])
                        if 6 <= b - a <= 80:
                            places[s, e] = (a, b)
                            spans[s, e] = self.scores(span_features(text[a:b], e - s, zone.before))
                if spans and max(v.max() for v in spans.values()) > MARGIN:
                    out += [(kind, *places[s, e]) for kind, s, e in self.best(len(words), spans)]
        return out


def train(texts: list[str], epochs: int = 12, rate: float = 0.3, shrink: float = 1e-3) -> SpanModel:
    """Maximise the conditional likelihood of the patterns' spans by gradient steps."""
    examples, seen = [], Counter()
    for text in texts:
        labels = {(a, b): k for k, a, b in pattern_spans(text)}
        for zone in zones(text):
            words, spans, gold = zone.words[:12], {}, {}
            for s in range(len(words)):
                for e in range(s + 1, min(len(words), s + LONGEST) + 1):
                    a, b = trimmed(text, words[s][0], words[e - 1][1])
                    if 6 <= b - a <= 80:
                        spans[s, e] = span_features(text[a:b], e - s, zone.before)
                        if (a, b) in labels:
                            gold[s, e] = labels[a, b]
                        seen.update(spans[s, e])
            if spans:
                examples.append((len(words), spans, gold))
    kinds = len(KINDS)
    weights = {f: np.zeros(kinds) for f, n in seen.items() if n >= 3}
    if "any" in weights:
        weights["any"] -= 2.0
    model = SpanModel(weights, np.zeros((kinds + 1, kinds + 1)))
    order = np.random.default_rng(7)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for k in order.permutation(len(examples)):
            n, spans, gold = examples[k]
            expected, moves = _expected(model, n, {at: model.scores(f) for at, f in spans.items()})
            moves = -moves
            i, previous, ends = 0, 0, {s: (e, kind + 1) for (s, e), kind in gold.items()}
            while i < n:
                i, kind = ends.get(i, (i + 1, 0))
                moves[previous, kind] += 1
                previous = kind
            model.after += step * (moves - shrink * model.after)
            for at, features in spans.items():
                change = -expected[at]
                if at in gold:
                    change[gold[at]] += 1
                if np.abs(change).max() > 1e-4:
                    for f in features:
                        if f in weights:
                            weights[f] += step * (change - shrink * weights[f])
    return model


def _expected(model: SpanModel, n: int, spans: dict[tuple[int, int], np.ndarray]) -> tuple[dict, np.ndarray]:
    """Probability of each span and kind, and expected number of moves between kinds (forward-backward)."""
    states = len(KINDS) + 1
    steps = [(i, i + 1, np.r_[0.0, np.full(states - 1, -np.inf)]) for i in range(n)] + [(s, e, np.r_[-np.inf, v]) for (s, e), v in spans.items()]
    forward, backward = np.full((n + 1, states), -np.inf), np.full((n + 1, states), -np.inf)
    forward[0, 0], backward[n] = 0.0, 0.0
    add = np.logaddexp.reduce
    for s, e, v in sorted(steps, key=lambda x: x[:2]):
        forward[e] = np.logaddexp(forward[e], add(forward[s][:, None] + model.after, axis=0) + v)
    for s, e, v in sorted(steps, key=lambda x: -x[0]):
        backward[s] = np.logaddexp(backward[s], add(model.after + (v + backward[e])[None], axis=1))
    total, moves, expected = add(forward[n]), np.zeros((states, states)), {}
    for s, e, v in steps:
        p = np.exp(forward[s][:, None] + model.after + (v + backward[e])[None] - total)
        moves += p
        if (s, e) in spans:
            expected[s, e] = expected.get((s, e), 0) + p.sum(0)[1:]
    return expected, moves


def fit(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE) -> SpanModel:
    """Train on at most ``sample`` texts that hold a digit or an ``@``, drawn by hash from all rows."""
    rows = docs.select(F.col(text_column).alias("text")).filter(F.col("text").rlike("[0-9@]") & (F.length("text") < 20_000))
    order = F.xxhash64("text")
    share = min(1.0, 4 * sample / max(1, docs.count()))
    drawn = rows.filter(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20)).orderBy(order).limit(sample)
    return train([r["text"] for r in drawn.collect()])


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, model: SpanModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of each document, one row for each row.

    ``n_*`` count what the patterns find, whose spans ``base_sha256`` digests;
    ``spans`` lists those and the ones that the model adds, by kind and place.
    The model adds none that overlaps another.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = pattern_spans(text) if _TRIGGER.search(text) else []
                more = []
                if _TRIGGER.search(text):
                    more = [x for x in shared.value.find(text) if not any(a < x[2] and x[1] < b for _, a, b in base)]
                n = Counter(k for k, _, _ in base)
                rows.append([*(n[k] for k in range(len(KINDS))), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + more)])
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string()), pa.array(columns[5], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    schema = f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string"
    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(search, schema)
