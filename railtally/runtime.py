"""Spark session setup, shared scratch storage and helpers for multi-step jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from railtally.sources.files import Folder

T = TypeVar("T")

# File, route and name lists use about 200 bytes per row, so this caps a broadcast at roughly 100 MB.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_VALUE_BYTES = 16 * 1024**2
# On-disk size, which is about a tenth of the in-memory size.
MAX_BROADCAST_LOOKUP_BYTES = 8 * 1024**2
MAX_CONCURRENT_ACTIONS = 8
# Lower bound for clusters whose executors have not started yet.
MIN_LISTING_TASKS = 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site adds about a dozen JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes. These two settings let stages and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Job results do not depend on its settings.

    Runs in local mode if ``local_cores`` is set; otherwise the master comes from ``spark-submit`` or the defaults.
    """
    config = dict(SESSION_SETTINGS)
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
        config["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            local_cores
        )
    return (
        SparkSession.builder.appName("railtally")
        .config(map={**config, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing to one task per core (at least ``MIN_LISTING_TASKS``), unless a limit is already set.

    By default Spark runs one task per path, and each task result sent to the driver is ten times the size of a file
    entry. The setting is not restored, because a streaming query keeps listing files for as long as it runs.
    """
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(
            config_key, max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
        )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(Folder(spark, configured_dir) / ""):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="railtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in shared storage for large intermediate results, and delete it on exit."""
    with Folder(spark, get_shared_dir(spark)).temporary_child(purpose) as path:
        yield path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that downstream steps tolerate executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to ``checkpoint`` when readers need only part of a large result."""
    return write_and_reopen(
        df, new_scratch_path(df.sparkSession, purpose), partition_by
    )


def get_table_codec(spark: SparkSession) -> str:
    """Return the session's compression codec for persistent tables. The default, zstd, halves the size of hex keys."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_and_reopen(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def can_broadcast(row_count: int, value_bytes: int = 0) -> bool:
    """Return whether ``row_count`` narrow rows and ``value_bytes`` of variable-length data fit the broadcast limits."""
    return row_count <= MAX_BROADCAST_ROWS and value_bytes <= MAX_BROADCAST_VALUE_BYTES


def broadcast_if_small(
    df: DataFrame, row_count: int | None = None, value_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast`` allows it, or a sort-merge join hint otherwise.

    Omitting ``row_count`` triggers a count, in which case ``df`` should already be materialized.
    """
    is_small = can_broadcast(
        df.count() if row_count is None else row_count, value_bytes
    )
    return broadcast(df) if is_small else df.hint("merge")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it is small. The size comes from plan statistics, so the check triggers no job.

    A larger table is checkpointed instead. It then enters the join through a plain shuffle, which lets Spark split
    skewed partitions.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return broadcast(df) if size_bytes <= MAX_BROADCAST_LOOKUP_BYTES else checkpoint(df)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
