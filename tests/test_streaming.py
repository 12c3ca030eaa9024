"""Test that streaming results match batch results across restarts and micro-batch replays."""

from __future__ import annotations

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railtally.operators.relational import join_null_safe
from railtally.operators.versions import get_latest_records
from railtally.queries.metrics import punctuality_by_month
from railtally.schemas import ROUTES
from railtally.sources.files import Manifest
from railtally.sources.published import PublishedTable
from railtally.sources.store import RawStore
from railtally.streaming import routes
from railtally.streaming.ingest import read_rejected_files, start_snapshot_ingest
from tests.builders import (
    make_arrow_table,
    to_snapshot_csv,
    write_landing_file,
    make_route_row,
    make_shares,
    write_store,
)
from tests.comparing import assert_same_frames, assert_same_rows


@contextmanager
def stop_after_publishing():
    """Fail the stream after a micro-batch is published but before Spark commits it to the checkpoint."""
    original_publish = Manifest.publish

    def publish_and_fail(self, **changes):
        original_publish(self, **changes)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Manifest, "publish", publish_and_fail)
        yield


def run_stream_with_replay(spark, store_dir, tmp_path, start_query) -> str:
    """Stream a store's route rows in three micro-batches, forcing the second to fail and be replayed."""
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "table")
    input_dir.mkdir()
    rows = pq.read_table(f"{store_dir}/route_monthly.parquet")

    def run_query() -> None:
        start_query(
            routes.read_route_stream(spark, str(input_dir), batch_bytes=1), table_dir
        ).awaitTermination()

    pq.write_table(rows[:300], input_dir / "1.parquet")
    run_query()
    pq.write_table(rows[300:600], input_dir / "2.parquet")
    pq.write_table(rows[600:], input_dir / "3.parquet")
    with stop_after_publishing():
        run_query()
    run_query()
    return table_dir


def test_current_versions_match_batch_after_replay(spark, messy_store, tmp_path):
    raw_df = RawStore(spark, messy_store).raw(ROUTES)
    version_counts_df = (
        raw_df.groupBy(*ROUTES.key).count().withColumnRenamed("count", "versions_seen")
    )

    table_dir = run_stream_with_replay(
        spark, messy_store, tmp_path, routes.start_current_versions
    )

    expected_df = join_null_safe(
        get_latest_records(raw_df, ROUTES.key), version_counts_df, ROUTES.key
    )
    assert_same_frames(routes.read_current_versions(spark, table_dir), expected_df)


def test_monthly_punctuality_matches_batch_after_replay(spark, messy_store, tmp_path):
    table_dir = run_stream_with_replay(
        spark, messy_store, tmp_path, routes.start_monthly_punctuality
    )

    assert_same_frames(
        routes.read_monthly_punctuality(spark, table_dir),
        punctuality_by_month(spark, messy_store),
    )


def test_sum_becomes_null_when_revision_retracts_its_only_value(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "table")
    input_dir.mkdir()
    batches = [
        [make_route_row(), make_route_row(date="2024-02")],
        [make_route_row(nb_train_retard_arrivee=None)],
    ]

    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(ROUTES.name, batch), input_dir / f"{batch_id}.parquet"
        )
        routes.start_monthly_punctuality(
            routes.read_route_stream(spark, str(input_dir)), table_dir
        ).awaitTermination()

    monthly_df = routes.read_monthly_punctuality(spark, table_dir).orderBy(
        "month_start"
    )
    assert [
        (row.trains_ran, row.trains_late_arrival) for row in monthly_df.collect()
    ] == [(96, None), (96, 20)]


def test_violations_are_counted_once_after_replay(spark, tmp_path):
    overrides_by_check = {
        "cancelled_over_planned": {"nb_annulation": "101"},
        "zero_planned": {"nb_train_prevu": "0", "nb_annulation": "0"},
        "negative_count": {"nb_train_depart_retard": "-1"},
        "buckets_not_nested": {"nb_train_retard_sup_60": "7"},
        "negative_late_delay": {"retard_moyen_depart": "-2"},
        "negative_all_delay": {"retard_moyen_tous_trains_arrivee": "-1"},
        "mirrored_column": {"retard_moyen_trains_retard_sup15": "5"},
        "causes_absent": make_shares(*"000000"),
        "causes_bad_total": make_shares(*"999999"),
        "rate_range": make_shares("101", "-1", *"0000"),
    }
    rows = [
        make_route_row(_load_id="dirty", **overrides)
        for n, overrides in enumerate(overrides_by_check.values(), 1)
        for _ in range(12 * n)
    ]
    rows += [
        make_route_row(_load_id=load_id) for load_id in ["dirty"] * 40 + ["sound"] * 5
    ]
    store_dir = write_store(tmp_path / "store", route_monthly=rows)

    table_dir = run_stream_with_replay(
        spark, store_dir, tmp_path, routes.start_violation_counts
    )

    expected = [
        ("dirty", check, 700, 12 * n, 12 * n / 700)
        for n, check in enumerate(overrides_by_check, 1)
    ]
    expected += [("sound", check, 5, 0, 0.0) for check in overrides_by_check]
    assert_same_rows(PublishedTable(spark, table_dir).read().collect(), expected)


def test_empty_file_is_recorded_as_rejected_when_only_file_in_batch(spark, tmp_path):
    for relative_path in ("east/1.txt", "east/2.txt", "east/3.csv"):
        write_landing_file(tmp_path / "landing", relative_path, "")
        start_snapshot_ingest(
            spark, f"{tmp_path}/landing", f"{tmp_path}/store", pattern="*.txt"
        ).awaitTermination()

    rejected_df = PublishedTable(spark, f"{tmp_path}/store/rejected_files").read()

    assert sorted(rejected_df.collect()) == [
        ("east", "1.txt", "empty"),
        ("east", "2.txt", "empty"),
    ]


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    num_datasets = 100
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    for i in range(num_datasets):
        write_landing_file(
            tmp_path / "landing",
            f"set{i}/1.csv",
            to_snapshot_csv([make_route_row(gare_depart=f"STOP {i}")]),
        )

    query = start_snapshot_ingest(session, f"{tmp_path}/landing", f"{tmp_path}/store")
    query.awaitTermination()

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < num_datasets / 4
    assert RawStore(spark, f"{tmp_path}/store").raw(ROUTES).count() == num_datasets
