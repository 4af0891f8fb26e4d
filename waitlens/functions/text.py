"""Text helpers: Unicode-aware trimming and plain-number recognition.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space at either end of a label: the
# characters Python's ``str.isspace`` accepts (ASCII controls \t-\r and
# \x1c-\x1f, space, NEL, no-break space and the Unicode space separators).
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain set, for Spark's native btrim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: ASCII digits with an optional sign and an optional
# fraction ("12", "-3", "37.0", "17.899999999999999", ".5").
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


_WS_LITERALS: dict[int, list[Column]] = {}


def _whitespace_literals() -> list[Column]:
    """The white-space characters as literal Columns, built once per Spark context."""
    from pyspark import SparkContext

    key = id(SparkContext._active_spark_context)
    if key not in _WS_LITERALS:
        _WS_LITERALS.clear()
        _WS_LITERALS[key] = [F.lit(ch) for ch in WHITESPACE_CHARS]
    return _WS_LITERALS[key]


def strip_unicode(col: Column | str) -> Column:
    """Remove white space, Unicode spaces included, from both ends.

    Spark's ``btrim`` with an explicit character set works on code points
    natively.  Most labels need no trimming, so the first and last
    characters are tested first (an ``IN`` list, which the optimizer turns
    into a hash-set lookup) and ``btrim``, which copies the string, runs
    only when one of them is white space.
    """
    c = F.col(col) if isinstance(col, str) else col
    chars = _whitespace_literals()
    edge = F.substring(c, 1, 1).isin(*chars) | F.substring(c, -1, 1).isin(*chars)
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def is_plain_number(col: Column | str) -> Column:
    """True when the text, trimmed, is a plain decimal number; false otherwise.

    NULL, 'NaN', '<5' and 'n/a' are all false (never NULL).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip_unicode(c).rlike(PLAIN_NUMBER), F.lit(False))


def plain_number_value(col: Column | str) -> Column:
    """The double value of plain-number text, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_plain_number(c), strip_unicode(c).cast("double"))


def has_fraction(col: Column | str) -> Column:
    """True when plain-number text has a non-zero digit after the point."""
    c = F.col(col) if isinstance(col, str) else col
    return is_plain_number(c) & F.regexp_extract(strip_unicode(c), r"\.([0-9]*)$", 1).rlike("[1-9]")


def begins_with_all(col: Column | str, prefix: str = "All ") -> Column:
    """Case-sensitive test for the 'All …' prefix that marks rollup labels."""
    c = F.col(col) if isinstance(col, str) else col
    return c.startswith(prefix)
