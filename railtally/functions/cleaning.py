"""Cleaning rules that replace invalid values with null (unknown), so the rest of the row stays usable."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from railtally.functions.expressions import all_of, only_if, total


def null_if_below(value: str, min_value: float) -> str:
    """Nullify values below ``min_value``. NaN is preserved."""
    return only_if(f"{value} >= {min_value}", value)


def safe_subtract(left: str, right: str) -> str:
    """Return ``left - right``, or null if ``right`` is greater or the result overflows."""
    return only_if(f"{right} <= {left}", f"try_subtract({left}, {right})")


def nullify_inconsistent_buckets(
    upper_bound: str, buckets: Sequence[str]
) -> dict[str, str]:
    """Nullify all buckets unless they are non-null, non-negative and non-increasing from ``upper_bound``."""
    is_consistent = all_of(
        f"{previous} >= {current}"
        for previous, current in pairwise([upper_bound, *buckets, "0"])
    )
    return {bucket: only_if(is_consistent, bucket) for bucket in buckets}


def nullify_unreported_shares(shares: Sequence[str]) -> dict[str, str]:
    """Nullify all shares unless they are non-null with a positive sum. Publishers use zeros for 'not reported'."""
    return {share: only_if(f"{total(shares)} > 0", share) for share in shares}


def nullify_undefined_rate(rate: str, denominator: str) -> str:
    """Nullify the published rate when its denominator is zero. A null denominator leaves the rate unchanged."""
    return f"IF({denominator} = 0, NULL, {rate})"


def outside_percent_range(number: str) -> str:
    """Check whether the number is an invalid percentage: below 0, above 100 or NaN."""
    return f"({number} < 0 OR {number} > 100)"
