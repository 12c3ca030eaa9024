"""Ingest snapshot files as they arrive in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railtally.functions.expressions import literal
from railtally.jobs.load import write_new_rows
from railtally.operators.relational import with_columns, create_local_df
from railtally.plans.snapshots import FILE
from railtally.runtime import checkpoint
from railtally.schemas import REJECTED, ROUTES, Feed
from railtally.sources.landing import find_empty_files, stream_landing
from railtally.sources.published import PublishedTable
from railtally.sources.store import RawStore
from railtally.streaming.batches import (
    BATCH_BYTES,
    is_batch_published,
    start_foreach_batch,
)


def start_snapshot_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    feed: Feed = ROUTES,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    pattern: str = "*.csv",
) -> StreamingQuery:
    """Watch a landing folder whose datasets all feed one table, and append their unseen rows to the store.

    Each batch is an ordinary load with its own log entries. The table's hashes are the memory of what was seen, so
    there is no streaming state to grow. A file that is not accepted adds nothing and shows in ``rejected_files``.
    Files are recognised by path: a changed export needs a new name.
    """
    RawStore(spark, store_dir).declare(feed)

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        store = RawStore(files_df.sparkSession, store_dir)
        if is_batch_published(store, batch_id):
            return
        if not files_df.filter("large_file IS NOT NULL").count():
            files_df = files_df.drop("large_file")
        pending_load = write_new_rows(
            with_columns(files_df, table_name=literal(feed.name)), store
        )
        # Zero-byte files trigger a batch but produce no rows, so detect them from the directory listing.
        empty_files_df = find_empty_files(store.spark, landing_dir, pattern).selectExpr(
            *FILE, "'empty' AS reason"
        )
        rejected_df = pending_load.outcome.filter(f"status = '{REJECTED}'").select(
            *FILE, "reason"
        )
        _record_rejected_files(store, rejected_df.unionByName(empty_files_df), batch_id)
        pending_load.commit(batch_id=batch_id)

    return start_foreach_batch(
        stream_landing(spark, landing_dir, batch_bytes, pattern),
        load_batch,
        store_dir,
        interval,
    )


def read_rejected_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the files rejected by the stream, each with a ``reason``: 'empty', 'malformed' or 'unknown_columns'."""
    table = _get_rejections_table(RawStore(spark, store_dir))
    if not table.version:
        return create_local_df(
            spark, [], "dataset_id string, file_name string, reason string"
        )
    return table.read()


def _get_rejections_table(store: RawStore) -> PublishedTable:
    return PublishedTable(store.spark, f"{store.path}/rejected_files")


def _record_rejected_files(
    store: RawStore, rejected_df: DataFrame, batch_id: int
) -> None:
    """Add only the rejected files that are not yet recorded, so that replaying a batch is idempotent."""
    existing_df = read_rejected_files(store.spark, store.path)
    new_df = checkpoint(rejected_df.join(existing_df, FILE, "left_anti"))
    if not new_df.isEmpty():
        _get_rejections_table(store).replace(
            existing_df.unionByName(new_df), batch_id=batch_id
        )
