"""Tests for published tables, lookups and incremental update jobs."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from railtally.jobs.current_versions import CurrentVersions, upsert_snapshots
from railtally.jobs.fact_refresh import refresh_fact
from railtally.operators.versions import get_latest_records, filter_loaded_before
from railtally.plans.marts import fact_punctuality
from railtally.plans.staging import stage_routes
from railtally.runtime import session_setting
from railtally.schemas import LOOKUP_SCHEMAS, ROUTES
from railtally.sources.lookups import read_lookup, write_lookup
from railtally.sources.published import MonthlyTable, PublishedTable
from railtally.sources.store import RawStore
from tests.builders import (
    download_row,
    to_snapshot_csv,
    read_files,
    make_df,
    write_landing_file,
    make_route_row,
    routes_frame,
    write_store,
)
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    count_rows_read,
    shuffle_row_counts,
)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))

    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(5).selectExpr("IF(id < 4, id, raise_error('stopped')) AS id")
        )

    assert (
        PublishedTable(spark, str(tmp_path)).read().count()
        == spark.read.parquet(table.location).count()
        == 3
    )


def test_lookup_round_trips_through_csv(spark, messy_store, tmp_path):
    causes = RawStore(spark, messy_store).lookup("delay_causes")

    write_lookup(causes, str(tmp_path / "delay_causes.csv"))

    assert_same_frames(RawStore(spark, str(tmp_path)).lookup("delay_causes"), causes)


@pytest.mark.parametrize(
    "text",
    [
        "disruption,month_start\nCrue,2024-03-01\n",
        "month_start,disruption\nmars,Crue\n",
    ],
)
def test_lookup_with_invalid_header_or_type_raises(spark, tmp_path, text):
    write_landing_file(tmp_path, "months.csv", text)

    with pytest.raises((PySparkException, Py4JJavaError)):
        read_lookup(
            spark, str(tmp_path / "months.csv"), LOOKUP_SCHEMAS["disrupted_months"]
        ).collect()


def test_fact_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    later_load = {"_loaded_at": datetime(2024, 9, 1)}
    raw = routes_frame(
        spark,
        *(
            make_route_row(date=month)
            for month in ("2024-01", "2024-02", "2024-03", None)
        ),
        make_route_row(date="2024-01", nb_annulation="10", **later_load),
        make_route_row(date="2024-2", **later_load),
        make_route_row(date=None, gare_depart="ZELL", **later_load),
        make_route_row(date="2024-13", **later_load),
    )
    refresh_fact(
        MonthlyTable(spark, str(tmp_path)),
        filter_loaded_before(raw, "2024-09-01 00:00:00"),
    )
    march_files = MonthlyTable(spark, str(tmp_path)).read(["2024-03"]).inputFiles()

    table = MonthlyTable(spark, str(tmp_path))
    refresh_summary = refresh_fact(table, raw)

    assert_same_rows(
        refresh_summary.collect(),
        [
            (date(2024, 1, 1), 1, 1, 90, 20, True),
            (date(2024, 2, 1), 1, 2, 192, 40, True),
            (date(2024, 3, 1), 1, 1, 96, 20, False),
            (None, 1, 2, 192, 40, True),
        ],
    )
    assert_same_frames(table.read(), fact_punctuality(stage_routes(raw)))
    assert table.read(["2024-03"]).inputFiles() == march_files

    files = read_files(tmp_path)
    assert refresh_fact(table, raw).filter("touched").isEmpty()
    assert read_files(tmp_path) == files


@pytest.mark.parametrize("split_bytes", ["128m", "1k"])
def test_partition_row_counts_read_only_file_metadata(spark, tmp_path, split_bytes):
    table = MonthlyTable(spark, str(tmp_path))
    counts = {}
    written = table.write_months(
        spark.range(1000), "IF(id < 900, make_date(2024, 1 + id % 2, 1), NULL)"
    )

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        rows_read = count_rows_read(
            spark, lambda: counts.update(table.row_counts(written))
        )

    assert counts == {"2024-01": 450, "2024-02": 450, "none": 100}
    assert rows_read == len(list(tmp_path.rglob("*.parquet")))


@pytest.mark.parametrize("stops", [0, 100])
def test_initial_merge_needs_no_extra_scan_to_find_partitions(spark, tmp_path, stops):
    months = ("2024-01", "2024-1", "soon", None)
    rows = [
        make_route_row(date=month, gare_depart=f"STOP {stop}")
        for stop in range(stops)
        for month in months
    ]
    raw = RawStore(
        spark, write_store(tmp_path / "store", route_monthly=rows + rows[:4])
    ).raw(ROUTES)
    current = CurrentVersions(spark, f"{tmp_path}/current", ROUTES.key)

    rows_read = count_rows_read(spark, lambda: current.merge(raw, batch_id=0))

    assert_same_frames(
        current.read().select(raw.columns), get_latest_records(raw, ROUTES.key)
    )
    assert sum(row.versions_seen for row in current.read().collect()) == raw.count()
    month_row_counts = dict.fromkeys(["2024-01", "none"], 2 * stops) if stops else {}
    assert current.table.notes == {
        "month_rows": month_row_counts,
        "deltas": {},
        "batch_id": 0,
    }
    assert rows_read == 3 * raw.count() + len(
        month_row_counts
    ), "the key hashes, the lone rows, the repeated rows, and the footers"


def test_deltas_accumulate_until_partition_rewrite_threshold(spark, tmp_path):
    earlier_load = {"_loaded_at": datetime(2020, 1, 1)}
    batches = [
        [make_route_row(date=month) for month in ("2024-01", "2024-02", None)],
        [make_route_row(), make_route_row(date=None, **earlier_load)],
        [make_route_row(), make_route_row(date="2024-02")],
        [make_route_row(**earlier_load), make_route_row(date=None)],
    ]
    ingested_rows, base_files = [], []

    for batch in batches:
        current = CurrentVersions(spark, str(tmp_path), ROUTES.key, rewrite_share=2)
        current.merge(routes_frame(spark, *batch))
        ingested_rows += batch
        raw = routes_frame(spark, *ingested_rows)
        assert_same_frames(
            current.read().select(raw.columns), get_latest_records(raw, ROUTES.key)
        )
        assert current.read(["2024-01"]).first().versions_seen == sum(
            row["date"] == "2024-01" for row in ingested_rows
        )
        base_files.append(set(current.table.read().inputFiles()))

    assert base_files[0] == base_files[1] == base_files[2]
    assert ["2024-01" in path for path in base_files[3] - base_files[2]] == [True]
    assert [*current.table.notes["deltas"].values()] == [
        {"none": 1, "2024-02": 1},
        {"none": 1},
    ]


@pytest.mark.parametrize("routes", [100, 10_000])
def test_batch_spanning_all_partitions_writes_only_its_own_rows(
    spark, tmp_path, routes
):
    def make_versions(route_count: int, loaded_at: int):
        month = "concat(2020 + id % 2, '-', 1 + id DIV 2 % 12) AS date"
        lineage = ("_source_file", "_row_hash")
        columns = [
            month,
            "id DIV 24 AS route",
            f"{loaded_at} AS _loaded_at",
            *(f"'' AS {name}" for name in lineage),
        ]
        return spark.range(24 * route_count).selectExpr(*columns)

    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    current = CurrentVersions(spark, str(tmp_path), ["date", "route"])
    current.merge(make_versions(routes, loaded_at=1))

    current.merge(make_versions(routes // 100, loaded_at=2))

    assert count_rows_on_disk() == 24 * (routes + routes // 100)
    assert dict(current.read().groupBy("_loaded_at").count().collect()) == {
        1: 24 * routes * 0.99,
        2: 24 * routes / 100,
    }


def test_partition_rewrite_does_not_shuffle_unmatched_stored_rows(
    spark, tmp_path, monkeypatch
):
    def make_versions(stops: range, month: int) -> list[dict]:
        return [
            make_route_row(
                gare_depart=f"STOP {stop}", _loaded_at=datetime(2024, month, 1)
            )
            for stop in stops
        ]

    def write_spy(writer, *args, **kwargs):
        writer._df.collect()
        shuffle_counts.extend(shuffle_row_counts(writer._df))
        original_write(writer, *args, **kwargs)

    stored = make_versions(range(100), month=5)
    batch = make_versions(range(98, 130), month=6) + make_versions(range(1), month=4)
    current = CurrentVersions(spark, str(tmp_path), ROUTES.key)
    original_write = DataFrameWriter.parquet
    shuffle_counts = []
    current.merge(routes_frame(spark, *stored))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    current.merge(routes_frame(spark, *batch))

    raw = routes_frame(spark, *stored, *batch)
    assert_same_frames(
        current.table.read().select(raw.columns), get_latest_records(raw, ROUTES.key)
    )
    assert dict(current.read().groupBy("versions_seen").count().collect()) == {
        1: 127,
        2: 3,
    }
    assert sorted(shuffle_counts) == [6, len(batch)]


def test_repeated_upsert_leaves_payload_unchanged(spark, tmp_path):
    store = RawStore(
        spark,
        write_store(
            tmp_path / "store",
            route_monthly=[make_route_row(), make_route_row(date="2024-02")],
        ),
    )
    snapshot = to_snapshot_csv(
        [make_route_row(nb_annulation="9"), make_route_row(date="2024-03")]
    )
    files = make_df(spark, "snapshot_files", [download_row("east/1.csv", snapshot)])

    first, second = (
        upsert_snapshots(f"{tmp_path}/current", files, store, ROUTES) for _ in "12"
    )

    assert_same_rows(
        first.select("date", "nb_annulation", "action").collect(),
        [
            ("2024-01", "9", "updated"),
            ("2024-02", "4", "unchanged"),
            ("2024-03", "4", "inserted"),
        ],
    )
    assert_same_frames(second.drop("action"), first.drop("action"))
