"""Lenient parsing of source strings. Malformed values become null instead of failing the job."""

from __future__ import annotations

from railtally.functions.expressions import only_if

# Spark's cast validates decimal syntax, but also accepts Java literals such as '7d' and '0x1p3'.
# Restricting the character set rejects those at a third of the cost of matching the full grammar.
_DECIMAL_OR_INFINITY = (
    r"\A(?:[-+.0123456789eE \t\n\x0B\f\r]+|\s*+[+-]?(?i:infinity|inf)\s*+)\z"
)
_NOT_A_NUMBER = r"\A\s*+[+-]?(?i:nan)\s*+\z"
# Fast path: nearly all counts match this, and skipping the cast to double is more than twice as fast.
_PLAIN_COUNT = r"\A[0-9]{1,9}+\z"
_MONTH = r"\A[0-9]{4}-(?:1[0-2]|0?[1-9])\z"
_PADDED_MONTH = r"\A[0-9]{4}-(?:1[0-2]|0[1-9])\z"


def as_number(text: str) -> str:
    """Parse a signed decimal, NaN or infinity as a double. Strings such as '12,5', '1 204' or '7d' become null."""
    return (
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_OR_INFINITY}' THEN try_cast({text} AS double) "
        f"WHEN {text} RLIKE r'{_NOT_A_NUMBER}' THEN double('NaN') END"
    )


def as_count(text: str) -> str:
    """Parse a number as an int, rounding half away from zero. Returns null if non-finite or on 32-bit overflow."""
    return f"IF({text} RLIKE r'{_PLAIN_COUNT}', try_cast({text} AS int), try_cast(round({as_number(text)}) AS int))"


def is_month(text: str) -> str:
    """Check whether the string is a year and month, such as '2022-07' or '2022-7'."""
    return f"({text} RLIKE r'{_MONTH}')"


def is_padded_month(text: str) -> str:
    """Check whether the string is a month in the canonical 'YYYY-MM' format."""
    return f"({text} RLIKE r'{_PADDED_MONTH}')"


def as_month(text: str) -> str:
    """Parse a year-month string as the first day of that month, or null if it is invalid."""
    return only_if(is_month(text), f"try_cast({text} AS date)")


def trimmed_or_null(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def is_finite(number: str) -> str:
    """Check whether the number is finite. This also excludes NaN, which Spark orders above infinity."""
    return f"(abs({number}) < double('Infinity'))"
