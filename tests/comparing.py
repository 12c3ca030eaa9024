"""Helpers for comparing Spark and DuckDB results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def connect(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of records written by each shuffle of an already collected DataFrame."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return counts


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records its Spark jobs read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    # Skipped stages read no input and are the first to be evicted from the status store in a long session.
    executed_stage_ids = [
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    ]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_frames(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str | Path) -> int:
    """Assert that column names, types and values match the DuckDB query result, and return the row count."""
    with connect(tables_dir) as connection:
        result = connection.execute(sql)
        assert actual_df.columns == [column[0] for column in result.description]
        expected_rows = result.fetchall()
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)
