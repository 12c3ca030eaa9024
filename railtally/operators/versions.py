"""Row versioning for append-only tables. Keys are compared as stored, using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtally.functions.expressions import literal
from railtally.operators.relational import (
    SORT_HASH,
    aggregate,
    explode_rows,
    join_null_safe,
    with_sort_hash,
)
from railtally.operators.skew import (
    SKEW_THRESHOLD_ROWS,
    with_position_and_neighbors,
    split_skewed_keys,
)
from railtally.runtime import broadcast_if_small, checkpoint
from railtally.schemas import VERSION_ORDER


def _get_top_ranked_rows(
    df: DataFrame, rank_function: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    hashed_df, keys = with_sort_hash(df, keys)
    rank_expr = f"{rank_function}() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        hashed_df.selectExpr("*", f"{rank_expr} AS _place")
        .filter("_place = 1")
        .drop("_place", SORT_HASH)
    )


def _descending(columns: Sequence[str]) -> list[str]:
    return [f"{column} DESC" for column in columns]


def get_first_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first record for each key.

    Spark also applies the top-1 limit before the shuffle, so a skewed key shuffles only one row per task.
    """
    return _get_top_ranked_rows(df, "row_number", keys, order_by)


def get_latest_records(
    raw_df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest record for each key, using load order by default."""
    return get_first_records(raw_df, keys, _descending(order_by))


def latest_file_rows(
    raw_df: DataFrame, keys: Sequence[str], skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return all rows from each key's latest file, for feeds in which several series share a key."""
    file_order = ("_loaded_at", "_source_file")
    non_skewed_df, skewed_df = split_skewed_keys(raw_df, keys, skew_threshold)
    latest_rows_df = _get_top_ranked_rows(
        non_skewed_df, "rank", keys, _descending(file_order)
    )
    if skewed_df is None:
        return latest_rows_df
    # rank() keeps ties, so filter skewed keys with a semi join to avoid shuffling all their rows to one task.
    latest_files_df = aggregate(
        skewed_df, keys, _file=f"max(struct({', '.join(file_order)}))"
    )
    latest_files_df = checkpoint(latest_files_df.select(*keys, "_file.*"))
    return latest_rows_df.unionByName(
        join_null_safe(
            skewed_df,
            broadcast_if_small(latest_files_df),
            [*keys, *file_order],
            "left_semi",
        )
    )


def filter_loaded_before(raw_df: DataFrame, cutoff: str) -> DataFrame:
    """Return rows loaded strictly before ``cutoff``, given as 'YYYY-MM-DD HH:MM:SS'."""
    return raw_df.filter(f"_loaded_at < TIMESTAMP_NTZ {literal(cutoff)}")


def version_history(
    raw_df: DataFrame, keys: Sequence[str], skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with each version's number and validity interval."""
    versions_df = raw_df.select(*keys, *VERSION_ORDER)
    return with_position_and_neighbors(
        versions_df, keys, VERSION_ORDER, "_row_hash", "_loaded_at", skew_threshold
    ).selectExpr(
        "_row_hash",
        *keys,
        "_source_file",
        "int(position) AS version_no",
        "_loaded_at AS valid_from",
        "following AS valid_to",
        "following IS NULL AS is_current",
    )


def revision_changes(
    raw_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return one row for each version and value column whose text differs from the previous version."""
    versions_df = raw_df.selectExpr(
        *keys, *VERSION_ORDER, f"struct(_row_hash, {', '.join(value_columns)}) AS newer"
    )
    numbered_df = with_position_and_neighbors(
        versions_df, keys, VERSION_ORDER, "newer", "_row_hash", skew_threshold
    )
    comparison_df = explode_rows(
        numbered_df.filter("position > 1"),
        [
            "_row_hash",
            "previous._row_hash AS previous_row_hash",
            "int(position) AS version_no",
        ],
        (
            {
                "column_name": literal(name),
                "old_value": f"previous.{name}",
                "new_value": f"newer.{name}",
            }
            for name in value_columns
        ),
    )
    return comparison_df.filter("old_value IS DISTINCT FROM new_value")
