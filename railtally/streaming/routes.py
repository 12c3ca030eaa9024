"""Tables maintained incrementally from a stream of raw route rows, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railtally.functions.expressions import only_if
from railtally.jobs.current_versions import MERGE_COLUMNS, CurrentVersions
from railtally.operators.relational import aggregate, with_columns, melt
from railtally.plans.metrics import PUNCTUALITY_RATE, TRAIN_SUMS
from railtally.plans.raw_checks import (
    ROW_CHECKS,
    get_feed_checks,
    parse_numeric_columns,
)
from railtally.plans.staging import clean_routes, parse_routes, filter_complete_keys
from railtally.runtime import limit_listing_tasks, session_setting
from railtally.schemas import ROUTES, VERSION_ORDER
from railtally.sources.published import PublishedTable
from railtally.streaming.batches import (
    BATCH_BYTES,
    is_batch_published,
    start_foreach_batch,
)

# Source count columns used to compute punctuality.
_PUNCTUALITY_COUNTS = ("nb_train_prevu", "nb_annulation", "nb_train_retard_arrivee")
_SERVICE_MONTH = ("service", "month_start")
_STATE_PARTITIONS = "4"


def read_route_stream(
    spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream raw route rows from the Parquet files in ``source_dir`` and its subdirectories."""
    limit_listing_tasks(spark)
    reader = spark.readStream.schema(ROUTES.schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    ).parquet(source_dir)


def start_current_versions(
    rows: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into a table of current versions. Late-arriving older versions are counted but not applied."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_versions = CurrentVersions(batch_df.sparkSession, table_dir, ROUTES.key)
        if not is_batch_published(current_versions.table, batch_id):
            current_versions.merge(batch_df, batch_id=batch_id)

    return start_foreach_batch(rows, upsert_batch, table_dir, interval)


def read_current_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the output of ``start_current_versions``: the latest raw row per key, with its ``versions_seen``."""
    return CurrentVersions(spark, table_dir, ROUTES.key).read().drop(*MERGE_COLUMNS)


def start_monthly_punctuality(
    rows: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a published table of punctuality by service and month.

    A revision must retract the previous version's contribution, so the job also stores each key's current counts. Each
    batch subtracts the old counts for its keys only and adds the new ones. Read it with ``read_monthly_punctuality``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table = PublishedTable(batch_df.sparkSession, table_dir)
        current_counts = CurrentVersions(
            batch_df.sparkSession, f"{table_dir}/current_counts", ROUTES.key
        )
        # Update the totals first, because they depend on the counts from before this batch.
        if not is_batch_published(totals_table, batch_id):
            deltas_df = _compute_signed_deltas(current_counts.effect_of(batch_df))
            deltas_df = (
                deltas_df.unionByName(totals_table.read())
                if totals_table.version
                else deltas_df
            )
            sum_exprs = {
                name: f"sum({name})"
                for name in deltas_df.columns
                if name not in _SERVICE_MONTH
            }
            totals_table.replace(
                aggregate(deltas_df, _SERVICE_MONTH, **sum_exprs), batch_id=batch_id
            )
        if not is_batch_published(current_counts.table, batch_id):
            current_counts.merge(batch_df, batch_id=batch_id)

    input_df = filter_complete_keys(rows).select(
        *ROUTES.key, *_PUNCTUALITY_COUNTS, *VERSION_ORDER
    )
    return start_foreach_batch(input_df, process_batch, table_dir, interval)


def read_monthly_punctuality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the output of ``start_monthly_punctuality``. A sum reverts to null once all its values are retracted."""
    sum_exprs = (
        f"{only_if(f'{name}_values > 0', name)} AS {name}" for name in TRAIN_SUMS
    )
    return with_columns(
        PublishedTable(spark, table_dir).read().selectExpr(*_SERVICE_MONTH, *sum_exprs),
        punctuality_rate=PUNCTUALITY_RATE,
    )


def _compute_signed_deltas(changes_df: DataFrame) -> DataFrame:
    """Return each row's signed contribution to the train sums and to their non-null value counts."""
    null_columns = {
        column: "string(NULL)"
        for column in ROUTES.values
        if column not in _PUNCTUALITY_COUNTS
    }
    return clean_routes(
        parse_routes(with_columns(changes_df, **null_columns), carry=("sign",)),
        carry=("sign",),
    ).selectExpr(
        *_SERVICE_MONTH,
        *(f"sign * {name} AS {name}" for name in TRAIN_SUMS),
        *(f"sign * int({name} IS NOT NULL) AS {name}_values" for name in TRAIN_SUMS),
    )


def count_violations(rows: DataFrame) -> DataFrame:
    """Count checked and failing rows per load and row-level route check, including checks with no violations."""
    check_exprs = {
        check.name: f"count_if({check.condition})"
        for check in get_feed_checks(ROUTES, ROW_CHECKS)
    }
    counts_df = aggregate(
        parse_numeric_columns(rows, ROUTES),
        ["_load_id"],
        rows_checked="count(*)",
        **check_exprs,
    )
    return melt(
        counts_df,
        ["_load_id", "rows_checked"],
        list(check_exprs),
        "check_name",
        "violations",
    ).selectExpr(
        "_load_id",
        "check_name",
        "rows_checked",
        "violations",
        "violations / rows_checked AS violation_rate",
    )


def start_violation_counts(
    rows: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the result of ``count_violations`` after each batch.

    The streaming state is one row of counters per load. Every batch emits the full result, so replays are idempotent.
    """

    def publish_batch(counts_df: DataFrame, batch_id: int) -> None:
        PublishedTable(counts_df.sparkSession, table_dir).replace(
            counts_df, batch_id=batch_id
        )

    # The number of state store partitions is fixed when a query first starts, and each writes a file on every batch.
    with session_setting(
        rows.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return start_foreach_batch(
            count_violations(rows),
            publish_batch,
            table_dir,
            interval,
            output_mode="complete",
        )
