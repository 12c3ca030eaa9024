"""Skew-aware windows and joins that stay parallel when one key dominates a table.

Aggregations need no special handling because Spark partially aggregates before the shuffle. Row numbering and joins
have no map-side combine, so these operators use a separate plan for skewed keys. Both plans return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from railtally.operators.relational import (
    SORT_HASH,
    aggregate,
    with_columns,
    join_null_safe,
    with_sort_hash,
)
from railtally.runtime import broadcast_if_small, checkpoint, get_shuffle_partitions

SKEW_THRESHOLD_ROWS = 10_000

# Expected number of sampled rows for a key at the skew threshold.
_TARGET_SAMPLE_HITS = 100
# A key outside the largest 4,096 holds less than 1/4,096 of the table, which a single task can handle.
_MAX_SKEWED_KEYS = 4096


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-skewed and skewed rows. The second result is None if no key is skewed.

    A key is skewed if it has roughly ``skew_threshold`` rows or more. Counts are estimated from a sample, which only
    affects the choice of plan: every row appears in exactly one output.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    fraction = min(1.0, _TARGET_SAMPLE_HITS / skew_threshold)
    sample_counts_df = aggregate(
        df.selectExpr(f"{key_hash} AS key").sample(fraction, seed=0),
        ["key"],
        hits="count(*)",
    )
    skewed_keys = (
        sample_counts_df.filter(f"hits >= {skew_threshold * fraction}")
        .orderBy(desc("hits"))
        .take(_MAX_SKEWED_KEYS)
    )
    if not skewed_keys:
        return df, None
    is_skewed = f"{key_hash} IN ({', '.join(str(row.key) for row in skewed_keys)})"
    return df.filter(f"NOT {is_skewed}"), df.filter(is_skewed)


def _number_rows_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_column: str,
    lead_column: str,
) -> DataFrame:
    hashed_df, keys = with_sort_hash(df, keys)
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(
        hashed_df,
        position=f"row_number() {window}",
        previous=f"lag({lag_column}) {window}",
        following=f"lead({lead_column}) {window}",
    ).drop(SORT_HASH)


def _number_rows_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_column: str,
    lead_column: str,
) -> DataFrame:
    """Number rows within balanced range partitions, then apply each partition's row offset and boundary values."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    # Range boundaries are non-deterministic, so checkpoint before two branches read the partitions.
    checkpointed_df = checkpoint(
        with_columns(partitioned_df, _slice="spark_partition_id()")
    )
    partition_keys = [*keys, "_slice"]
    sort_key = f"struct({', '.join(order_by)})"
    partition_stats_df = aggregate(
        checkpointed_df,
        partition_keys,
        _rows="count(*)",
        _head=f"min_by({lead_column}, {sort_key})",
        _tail=f"max_by({lag_column}, {sort_key})",
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice)"
    boundaries_df = partition_stats_df.selectExpr(
        *partition_keys,
        f"sum(_rows) {window} - _rows AS _rows_before",
        f"lag(_tail) {window} AS _before",
        f"lead(_head) {window} AS _after",
    )
    numbered_df = _number_rows_by_window(
        checkpointed_df, partition_keys, order_by, lag_column, lead_column
    )
    return with_columns(
        join_null_safe(numbered_df, boundaries_df, partition_keys),
        position="_rows_before + position",
        previous="coalesce(previous, _before)",
        following="coalesce(following, _after)",
    ).drop("_slice", "_rows_before", "_before", "_after")


def with_position_and_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_column: str,
    lead_column: str,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, plus ``previous`` and ``following`` columns.

    These hold the previous row's ``lag_column`` and the next row's ``lead_column``, or null if there is no such row.
    Both input columns must be non-null, and ``order_by`` must have no ties within a key.
    """
    non_skewed_df, skewed_df = split_skewed_keys(df, keys, skew_threshold)
    numbered_df = _number_rows_by_window(
        non_skewed_df, keys, order_by, lag_column, lead_column
    )
    return (
        numbered_df
        if skewed_df is None
        else numbered_df.unionByName(
            _number_rows_by_range(skewed_df, keys, order_by, lag_column, lead_column)
        )
    )


def match_categories(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    left_condition: str,
    right_condition: str,
    skew_threshold: int = 1000,
) -> DataFrame:
    """Join rows matching ``left_condition`` to rows matching ``right_condition`` on equal, non-null keys.

    Returns the keys, ``left_id`` and ``right_id``. Skewed keys are salted into a grid of buckets with about
    ``skew_threshold`` rows per side, because the join output is large even when a key's input rows fit in one task.
    """

    def select_side(
        source_df: DataFrame, condition: str, id_alias: str, *extra_exprs: str
    ) -> DataFrame:
        return source_df.filter(condition).selectExpr(
            *keys, f"{row_id} AS {id_alias}", *extra_exprs
        )

    non_skewed_df, skewed_df = split_skewed_keys(df, keys, skew_threshold)
    matches_df = select_side(non_skewed_df, left_condition, "left_id").join(
        select_side(non_skewed_df, right_condition, "right_id"), list(keys)
    )
    if skewed_df is None:
        return matches_df

    left_buckets, right_buckets = (
        f"ceil(count_if({condition}) / {skew_threshold})"
        for condition in (left_condition, right_condition)
    )
    bucket_counts_df = checkpoint(
        aggregate(skewed_df, keys, _rows=left_buckets, _columns=right_buckets).filter(
            "_rows > 0 AND _columns > 0"
        )
    )
    skewed_with_counts_df = skewed_df.join(
        broadcast_if_small(bucket_counts_df), list(keys)
    )
    salted_keys = [*keys, "_row", "_column"]

    def salt_side(
        condition: str, id_alias: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salt_exprs = (
            f"pmod(xxhash64({row_id}), {salt_axis}s) AS {salt_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return select_side(
            skewed_with_counts_df, condition, id_alias, *salt_exprs
        ).repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)

    salted_matches_df = salt_side(left_condition, "left_id", "_row", "_column").join(
        salt_side(right_condition, "right_id", "_column", "_row"), salted_keys
    )
    return matches_df.unionByName(salted_matches_df.drop("_row", "_column"))
