"""Column profiling for string-typed tables. Each profile takes a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtally.functions.expressions import literal, only_if
from railtally.functions.parsing import as_number, is_finite
from railtally.operators.relational import (
    aggregate,
    with_columns,
    explode_rows,
    create_local_df,
    melt,
)

# 2**15 HyperLogLog registers give a standard error under 0.6% and use 32 KB per column.
_SKETCH_BITS = 15


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, unparseable, non-finite and finite values per string column, and report the finite min and max."""
    values_df = with_columns(
        melt(df, [], columns, "column_name", "text"), number=as_number("text")
    )
    finite_condition = is_finite("number")
    stats_df = aggregate(
        values_df,
        ["column_name"],
        null_count="count_if(text IS NULL)",
        unreadable_count="count(text) - count(number)",
        not_finite_count=f"count_if(NOT {finite_condition})",
        finite_count=f"count_if({finite_condition})",
        min_value=f"min({only_if(finite_condition, 'number')})",
        max_value=f"max({only_if(finite_condition, 'number')})",
    )
    column_names_df = create_local_df(
        df.sparkSession, [(column,) for column in columns], "column_name string"
    )
    count_columns = [
        "null_count",
        "unreadable_count",
        "not_finite_count",
        "finite_count",
    ]
    return column_names_df.join(stats_df, "column_name", "left").fillna(
        0, count_columns
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    measures = {}
    for column in columns:
        # Hash the values first because the HLL sketch ignores empty strings.
        hash_expr = only_if(f"{column} IS NOT NULL", f"xxhash64({column})")
        measures[f"{column}_rows"] = f"count({column})"
        measures[f"{column}_distinct"] = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS}))"
        )
    return explode_rows(
        aggregate(df, [], **measures),
        [],
        (
            {
                "column_name": literal(column),
                "non_null_rows": f"{column}_rows",
                "approx_distinct": f"{column}_distinct",
            }
            for column in columns
        ),
    )
