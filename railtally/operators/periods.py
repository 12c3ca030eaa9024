"""Month spines and gap detection. Years have four digits, so a sequence holds at most 120,000 months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtally.functions.calendar import month_index, month_label
from railtally.functions.expressions import only_if
from railtally.functions.parsing import is_padded_month
from railtally.operators.relational import aggregate, with_columns


def _month_sequence(first: str, last: str) -> str:
    return f"transform(sequence(0, {month_index(last)} - {month_index(first)}), step -> add_months({first}, step))"


def build_month_spine(df: DataFrame, month_column: str = "month_start") -> DataFrame:
    """Return one row per month from the table's earliest to its latest, or no rows if it has no months."""
    bounds_df = aggregate(
        df, [], first_month=f"min({month_column})", last_month=f"max({month_column})"
    )
    return bounds_df.selectExpr(
        f"explode({_month_sequence('first_month', 'last_month')}) AS {month_column}"
    )


def find_missing_periods(
    df: DataFrame, period_column: str, condition: str = "true"
) -> DataFrame:
    """Return the months, as 'YYYY-MM', within the whole table's date range in which no row matches ``condition``.

    ``period_column`` is a string column. Values in any other format are ignored, so they cannot mask a gap.
    """
    months_df = aggregate(df, [period_column], filled=f"bool_or({condition})").filter(
        is_padded_month(period_column)
    )
    month_expr = f"try_cast({period_column} AS date)"
    coverage_df = aggregate(
        months_df,
        [],
        first_month=f"min({month_expr})",
        last_month=f"max({month_expr})",
        filled=f"collect_set({only_if('filled', month_expr)})",
    )
    gaps_df = coverage_df.selectExpr(
        f"explode(array_except({_month_sequence('first_month', 'last_month')}, filled)) AS gap"
    )
    return gaps_df.selectExpr(f"{month_label('gap')} AS missing_month")


def summarize_entity_history(
    df: DataFrame, keys: Sequence[str], month_column: str = "month_start"
) -> DataFrame:
    """Return the first month, last month and row count for each entity."""
    return aggregate(
        df,
        keys,
        first_month=f"min({month_column})",
        last_month=f"max({month_column})",
        months_available="count(*)",
    )


def find_history_gaps(
    df: DataFrame, keys: Sequence[str], month_column: str = "month_start"
) -> DataFrame:
    """Return the ranges of consecutive missing months between each entity's first and last month."""
    months_df = aggregate(df, keys, months=f"sort_array(collect_set({month_column}))")
    month_pairs_df = months_df.selectExpr(
        *keys,
        "inline(arrays_zip(months, slice(months, 2, size(months)))) AS (before, after)",
    )
    gaps_df = with_columns(
        month_pairs_df,
        months_missing=f"{month_index('after')} - {month_index('before')} - 1",
    )
    return gaps_df.filter("months_missing > 0").selectExpr(
        *keys,
        "add_months(before, 1) AS gap_start",
        "add_months(after, -1) AS gap_end",
        "months_missing",
    )
