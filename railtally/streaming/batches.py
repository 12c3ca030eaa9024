"""Helpers for running ``foreachBatch`` streams with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railtally.sources.published import MonthlyTable, PublishedTable
from railtally.sources.store import RawStore

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 256 * 1024**3


def is_batch_published(
    target: RawStore | MonthlyTable | PublishedTable, batch_id: int
) -> bool:
    """Return whether the batch is already published, which can happen when Spark replays it after a restart."""
    return target.notes.get("batch_id", -1) >= batch_id


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing under ``target_dir``."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target_dir}/_progress"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
