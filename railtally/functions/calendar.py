"""Calendar attributes derived from a month's start date."""

from __future__ import annotations

from collections.abc import Sequence

from railtally.functions.expressions import string_array

# French labels. Months start with January; seasons start with winter, which begins in December.
MONTH_NAMES = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)
SEASONS = ("Hiver", "Printemps", "Été", "Automne")


def _label_at(labels: Sequence[str], index: str) -> str:
    return f"{string_array(labels)}[int({index})]"


def year_of(month: str = "month_start") -> str:
    return f"bigint(year({month}))"


def month_label(month: str = "month_start") -> str:
    """Format the month as 'YYYY-MM'."""
    return f"left(string({month}), 7)"


def month_name(month: str = "month_start") -> str:
    return _label_at(MONTH_NAMES, f"month({month}) - 1")


def quarter_label(month: str = "month_start") -> str:
    """Format the quarter as 'T1' to 'T4'."""
    return f"concat('T', string(quarter({month})))"


def season_of(month: str = "month_start") -> str:
    return _label_at(SEASONS, f"month({month}) % 12 DIV 3")


def month_index(date_expr: str = "month_start") -> str:
    """Return a sequential index that increases by one per calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"
