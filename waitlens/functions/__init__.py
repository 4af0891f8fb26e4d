"""Column -> Column functions: text, calendar, rounding and measures."""

from .calendar import fiscal_year_start, period_sort_key, quarter_number
from .rounding import half_away_div, ratio_rounded, round_half_away
from .text import is_plain_number, strip_unicode

__all__ = [
    "fiscal_year_start",
    "period_sort_key",
    "quarter_number",
    "half_away_div",
    "ratio_rounded",
    "round_half_away",
    "is_plain_number",
    "strip_unicode",
]
