"""Rates and averages, computed as ratios of sums so that routes are weighted by traffic."""

from __future__ import annotations

from railtally.functions.expressions import all_not_null, only_if


def on_time_rate(trains_late: str, trains_ran: str) -> str:
    """Return the fraction of trains that were on time, or null if either count is null or no trains ran."""
    return f"(1 - try_divide({trains_late}, {trains_ran}))"


def sum_where(condition: str, value: str) -> str:
    """Sum the value over rows matching the condition. Returns null if none match."""
    return f"sum({only_if(condition, value)})"


def paired_sums(numerator: str, denominator: str) -> tuple[str, str]:
    """Sum each value over rows where both are non-null, so that a nullified value is not treated as zero."""
    both_not_null = all_not_null([numerator, denominator])
    return sum_where(both_not_null, numerator), sum_where(both_not_null, denominator)


def paired_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio of the two ``paired_sums`` aggregates."""
    return f"try_divide({', '.join(paired_sums(numerator, denominator))})"


def weighted_mean(value: str, weight: str) -> str:
    """Aggregate the non-null values into a weighted mean."""
    return paired_ratio(f"(({value}) * {weight})", weight)


def allocate_by_percent(percent: str, amount: str) -> str:
    """Return the given percentage of an amount, without rounding."""
    return f"({percent} / 100 * {amount})"
