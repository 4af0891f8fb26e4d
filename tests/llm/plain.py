"""Plain single-process versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER) if lower else text)


def digest(x: str) -> str:
    return hashlib.sha256(x.encode()).hexdigest()


def base_scores(docs, folds: int = 7, out: int = 2):
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % folds == out
    counts = Counter()
    for i, text in docs:
        if not held(i):
            counts.update([*words(text), None])
    total = sum(counts.values())
    rows = []
    for i, text in docs:
        own = [*words(text), None]
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        rows.append((i, held(i), len(own), sum(counts[w] > 0 for w in own), total, round(score, 5)))
    return rows


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(len(x) <= 3 and int("0" + x) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    text, out = text or "", []
    for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII):
        if len(m[2]) >= 8:
            out.append((m.start(), 0, "assign", m.end()))
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 16:
            out.append((m.start(), 1, "access", m.end()))
    for m in re.finditer(r"[0-9a-f]+", text):
        if len(m[0]) >= 32:
            out.append((m.start(), 2, "hex", m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def listed(spans) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def shingles(text: str | None) -> frozenset:
    own = words(text)
    return frozenset(tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))) if own else frozenset()


def near_copies(docs):
    """Rows ``(doc_id, size of the set, smallest id reachable)``."""
    sets = [shingles(text) for _, text in docs]
    up = list(range(len(docs)))

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    holders = defaultdict(list)
    for k, s in enumerate(sets):
        for x in s:
            holders[x].append(k)
    for k, s in enumerate(sets):
        common = Counter(j for x in s for j in holders[x] if j < k)
        for j, n in common.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                up[max(root(j), root(k))] = min(root(j), root(k))
    low = {}
    for k, (i, _) in enumerate(docs):
        if i is not None:
            low[root(k)] = min(i, low.get(root(k), i))
    return [(i, len(s), low.get(root(k), i)) for k, ((i, _), s) in enumerate(zip(docs, sets))]


def without_repeats(docs, size: int = 35):
    own = [words(text, lower=False) for _, text in docs]
    seen = Counter(tuple(w[k : k + size]) for w in own for k in range(len(w) - size + 1))
    rows = []
    for (i, _), w in zip(docs, own):
        gone = set()
        for k in range(len(w) - size + 1):
            if seen[tuple(w[k : k + size])] > 1:
                gone.update(range(k, k + size))
        rows.append((i, len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone))))
    return rows


def benchmark_overlap(docs, items, size: int = 10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    known = defaultdict(set)
    for name, text in items:
        own = split(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            known[tuple(own[k : k + size])].add(str(name))
    sizes = {len(x) for x in known}
    rows = []
    for i, text in docs:
        own, hit, names = split(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if found := known.get(tuple(own[k : k + n])):
                    names |= found
                    hit.update(range(k, k + n))
        rows.append((i, len(own), len(hit), len(names), digest(",".join(sorted(names))), bool(hit)))
    return rows


def license_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[tuple[str, int]]]:
    """Number of words, and label and place of each phrase whose words stand in a row."""
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(label, k) for p, label in phrases.items() for k in range(len(own)) if own[k : k + len(p.split())] == p.split()]
    return len(own), sorted(places)


def notice_labels(text: str | None, notices: dict[str, str], share: float) -> list[str]:
    """Labels of notices of whose distinct words a run as long as the notice holds enough."""
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = set()
    for notice, label in notices.items():
        words = notice.split()
        if any(len(set(own[k : k + len(words)]) & set(words)) >= share * len(set(words)) - 1e-9 for k in range(len(own))):
            found.add(label)
    return sorted(found)


def filter_audit(docs, labels):
    """Rows of part, order, step and counts; ``docs`` are id, text and part, ``labels`` id, quality and toxic."""
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, _ in docs:
        text = text or ""
        own = words(text, lower=False)
        fails.append({
            x for x, bad in zip("ABCDE", (
                len(own) < 100, 100 * len(set(own)) < 80 * len(own), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                re.search(r"[#$%&*|]", text) is not None, i is not None and first[text] < i,
            )) if bad
        })
    rows = {}
    for order in permutations("ABCDE"):
        for (i, _, part), own in zip(docs, fails):
            gone = False
            for step, x in enumerate(order, 1):
                counts = rows.setdefault((part or "", "".join(order), step), [0] * 6)
                here = x in own and not gone
                for k, hit in enumerate((not gone and not here, here, x in own and gone, own == {x}, here and i in good, here and i in toxic)):
                    counts[k] += hit
                gone |= here
    total = Counter()
    for (part, order, step), counts in rows.items():
        total[part, order[step - 1]] += counts[1]
    return [(*key, *counts, total[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()]


def runs(own: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each stretch with at least three periods and 24 words."""
    found = {}
    for period in range(1, len(own) // 3 + 1):
        start = 0
        while start < len(own) - period:
            end = start
            while end < len(own) - period and own[end] == own[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((*place, period) for place, period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(own: list, found: list[tuple[int, int, int]]) -> list:
    gone = {k for start, length, period in found for k in range(start + period, start + length)}
    return [w for k, w in enumerate(own) if k not in gone]
