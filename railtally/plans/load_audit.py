"""Summarize the load log and reconcile it with the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from railtally.functions.expressions import literal
from railtally.functions.keys import source_file
from railtally.operators.relational import aggregate, with_columns, union_all
from railtally.runtime import broadcast_if_small, checkpoint
from railtally.schemas import LOADED, SKIPPED


def summarize_loads(log: DataFrame) -> DataFrame:
    """Count files and rows per load and table, with a running total per table. Duplicate log entries count once."""
    loads = aggregate(
        log.distinct(),
        ["load_id", "table_name"],
        started_at="min(loaded_at)",
        files_loaded=f"count_if(status = '{LOADED}')",
        files_skipped=f"count_if(status = '{SKIPPED}')",
        rows_read="coalesce(sum(rows_in_file), 0)",
        rows_added="sum(rows_inserted)",
    )
    return with_columns(
        loads,
        rows_total="sum(rows_added) OVER (PARTITION BY table_name ORDER BY started_at, load_id)",
    )


def filter_committed_rows(raw: DataFrame, log: DataFrame, table_name: str) -> DataFrame:
    """Keep rows whose load and file are committed in the log, for a strict view of history written by another loader.

    Both the table and the log are large, but uncommitted files are few. They are identified from the two lineage
    columns alone, which avoids shuffling full rows.
    """
    join_keys = ["_load_id", "_source_file"]
    loaded = log.filter(f"status = '{LOADED}' AND table_name = {literal(table_name)}")
    committed_files = loaded.selectExpr(
        "load_id AS _load_id", f"{source_file()} AS _source_file"
    )
    uncommitted_files = checkpoint(
        raw.select(join_keys).distinct().join(committed_files, join_keys, "left_anti")
    )
    return raw.join(
        broadcast_if_small(uncommitted_files), join_keys, "left_anti"
    ).select(raw.columns)


def reconcile_log(tables: Mapping[str, DataFrame], log: DataFrame) -> DataFrame:
    """Return loaded files that do not have exactly one log entry, or whose logged and stored row counts differ."""
    stored = [
        raw.selectExpr(
            f"{literal(name)} AS table_name",
            "_load_id AS load_id",
            "_source_file AS source_file",
            "bigint(NULL) AS rows_inserted",
        )
        for name, raw in tables.items()
    ]
    logged = log.filter(f"status = '{LOADED}'").selectExpr(
        "table_name",
        "load_id",
        f"{source_file()} AS source_file",
        "coalesce(rows_inserted, 0) AS rows_inserted",
    )
    counts_by_file = aggregate(
        union_all([*stored, logged]),
        ["table_name", "load_id", "source_file"],
        stored_rows="count_if(rows_inserted IS NULL)",
        log_entries="count(rows_inserted)",
        logged_rows="coalesce(sum(rows_inserted), 0)",
    )
    return counts_by_file.filter("stored_rows <> logged_rows OR log_entries <> 1")


def measure_table_growth(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's rows before and after a load, reading the tables directly rather than the log."""
    row_counts = union_all(
        table.selectExpr(
            f"{literal(name)} AS table_name",
            f"{is_after} AS is_after",
            "count(*) AS size",
        )
        for is_after, tables in (("false", before), ("true", after))
        for name, table in tables.items()
    )
    return aggregate(
        row_counts,
        ["table_name"],
        rows_before="sum(IF(is_after, 0, size))",
        rows_added="sum(IF(is_after, size, -size))",
        rows_total="sum(IF(is_after, size, 0))",
    )
