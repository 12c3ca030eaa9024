"""Data quality checks that return the rows or groups that violate a rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from railtally.functions.expressions import labels_or_nulls
from railtally.operators.relational import aggregate

# Floating-point sums vary slightly with summation order, so a total this close to a limit is treated as equal to it.
_SUM_EPSILON = 1e-9


def find_violations(
    df: DataFrame, rules: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and matching rule, in a single scan. A null condition is not a violation."""
    flagged = df.selectExpr(
        f"explode({labels_or_nulls(rules)}) AS check_name", *columns
    )
    return flagged.filter("check_name IS NOT NULL")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their number of ``copies``. Null equals null."""
    return aggregate(df, keys, copies="count(*)").filter("copies > 1")


def find_incomplete_histories(
    df: DataFrame,
    entity_keys: Sequence[str],
    period_col: str,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return entities with fewer rows than there are distinct periods. Pass a ``calendar`` to avoid a second scan."""
    period_count = aggregate(
        df if calendar is None else calendar,
        [],
        table_months=f"count(DISTINCT {period_col})",
    )
    row_counts = aggregate(df, entity_keys, row_count="count(*)")
    return row_counts.withColumn("table_months", period_count.scalar()).filter(
        "row_count < table_months"
    )


def outside_tolerance(total: str, target: float, tolerance: float) -> str:
    """Build a SQL predicate for a sum that is NaN or differs from ``target`` by more than ``tolerance``."""
    return f"(abs({total} - {target}) > {tolerance + _SUM_EPSILON})"


def find_invalid_share_totals(
    df: DataFrame, key: str, share_col: str, target: float, tolerance: float
) -> DataFrame:
    """Return the keys whose shares sum to a ``total`` that is not within ``tolerance`` of ``target``."""
    return aggregate(df, [key], total=f"sum({share_col})").filter(
        outside_tolerance("total", target, tolerance)
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return the non-null keys in ``child`` that are missing from ``parent``, each with its ``row_count``.

    Aggregating before the join avoids skew: even a hot key found in a third of the rows is joined only once.
    """
    key_counts = aggregate(
        child.filter(f"{join_key} IS NOT NULL"), [join_key], row_count="count(*)"
    )
    return key_counts.join(parent.select(join_key), join_key, "left_anti")
