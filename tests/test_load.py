"""Tests that snapshot loads are idempotent, append-only, audited and atomic."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest

from railtally.jobs.current_versions import upsert_snapshots
from railtally.jobs.load import (
    RejectedFilesError,
    append_new_rows,
    load_snapshots,
    get_new_rows,
    write_new_rows,
)
from railtally.operators.versions import get_latest_records
from railtally.plans.load_audit import reconcile_log
from railtally.schemas import LINEAGE_COLUMNS, LINES, ROUTE_COMMENT, ROUTES
from railtally.sources.files import ConcurrentWriteError
from railtally.sources.landing import assign_tables, read_landing
from railtally.sources.store import RawStore
from tests.builders import (
    download_row,
    to_snapshot_csv,
    read_files,
    make_df,
    write_landing_file,
    make_route_row,
    write_store,
)
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    physical_plan,
    shuffle_row_counts,
)

COMMENT = 'Orage ; voie "B"\nReprise le soir'
FIRST = make_route_row()
SECOND = make_route_row(date="2024-02", **{ROUTE_COMMENT: COMMENT})
THIRD = make_route_row(date="2024-03")
REVISED_ROW = FIRST | {"nb_annulation": "5"}


def create_store(spark, store_dir: Path) -> RawStore:
    write_landing_file(
        store_dir,
        "datasets.csv",
        "dataset_id,table_name\neast,route_monthly\nwest,route_monthly\n",
    )
    store = RawStore(spark, str(store_dir))
    store.declare(ROUTES, LINES)
    return store


def snapshot_files_frame(spark, **contents: str):
    return make_df(
        spark,
        "snapshot_files",
        [download_row(f"east/{day}.csv", text) for day, text in contents.items()],
    )


def collect_load_results(result) -> dict[str, tuple]:
    return {
        f"{row[0]}/{row[1]}": (row.rows_in_file, row.rows_inserted, row.status)
        for row in result.collect()
    }


def test_successive_snapshots_insert_only_new_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    store = create_store(spark, tmp_path / "store")
    snapshots = {
        "east/1.csv": (to_snapshot_csv([FIRST, SECOND, FIRST]), (3, 2, "loaded")),
        "east/2.csv": (
            to_snapshot_csv([FIRST, SECOND, FIRST]),
            (None, 0, "skipped_known_file"),
        ),
        "west/2.csv": (to_snapshot_csv([FIRST, THIRD]), (2, 1, "loaded")),
        "east/3.csv": (to_snapshot_csv([REVISED_ROW, SECOND, THIRD]), (3, 1, "loaded")),
        "east/4.csv": (
            to_snapshot_csv([FIRST, SECOND], ROUTES.payload[::-1], "\r\n"),
            (2, 0, "loaded"),
        ),
        "east/5.csv": (
            to_snapshot_csv(
                [make_route_row(date="2024-04")], (*ROUTES.payload, "added")
            ),
            (None, 0, "rejected"),
        ),
        "east/6.csv": ("", (None, 0, "rejected")),
        "east/7.csv": (to_snapshot_csv([]), (0, 0, "loaded")),
        "unregistered/1.csv": (
            to_snapshot_csv([make_route_row(date="2024-05")]),
            (None, 0, "rejected"),
        ),
    }
    for name, (text, _) in snapshots.items():
        write_landing_file(landing, name, text)

    assert collect_load_results(load_snapshots(str(landing), store)) == {
        name: result for name, (_, result) in snapshots.items()
    }

    raw = RawStore(spark, store.path).raw(ROUTES)
    assert_same_rows(
        raw.select("date", "nb_annulation", ROUTE_COMMENT, "_source_file").collect(),
        [
            ("2024-01", "4", None, "east/1.csv"),
            ("2024-01", "5", None, "east/3.csv"),
            ("2024-02", "4", COMMENT, "east/1.csv"),
            ("2024-03", "4", None, "west/2.csv"),
        ],
    )
    assert (
        get_latest_records(raw, ROUTES.key)
        .filter("date = '2024-01'")
        .first()
        .nb_annulation
        == "5"
    ), "a revert is not new"
    assert store.log().groupBy("load_id").count().collect() == [
        (raw.first()._load_id, 6)
    ]

    rerun_results = collect_load_results(load_snapshots(str(landing), store))

    assert (
        sorted(rerun_results.values(), key=str)
        == [(None, 0, "rejected")] * 3 + [(None, 0, "skipped_known_file")] * 6
    )
    assert (store.raw(ROUTES).count(), store.log().count()) == (4, 12)
    assert reconcile_log(store.raw_tables(), store.log()).isEmpty()


def test_bulk_load_matches_incremental_load_and_compaction(spark, tmp_path):
    contents = {
        "d1": to_snapshot_csv([FIRST]),
        "d2": to_snapshot_csv([REVISED_ROW, SECOND]),
        "d3": to_snapshot_csv([FIRST, THIRD], ROUTES.key),
    }
    bulk_store = create_store(spark, tmp_path / "a")
    incremental_store = create_store(spark, tmp_path / "b")

    write_new_rows(snapshot_files_frame(spark, **contents), bulk_store).commit()
    for day, text in contents.items():
        write_new_rows(
            snapshot_files_frame(spark, **{day: text}), incremental_store
        ).commit()

    assert_same_frames(
        *(
            store.raw(ROUTES).drop("_load_id", "_loaded_at")
            for store in (bulk_store, incremental_store)
        )
    )
    assert_same_frames(
        *(
            store.log().drop("load_id", "loaded_at")
            for store in (bulk_store, incremental_store)
        )
    )

    rows = incremental_store.raw(ROUTES)
    log = incremental_store.log()
    incremental_store.compact()

    assert len(incremental_store.raw(ROUTES).inputFiles()) == 1
    assert_same_frames(incremental_store.raw(ROUTES), rows)
    assert_same_frames(incremental_store.log(), log)


def test_chunked_load_matches_whole_file_load(spark, tmp_path):
    full_csv = to_snapshot_csv([FIRST, SECOND])
    for day, text in enumerate(
        [
            full_csv,
            full_csv,
            to_snapshot_csv([THIRD], ["date"]),
            full_csv[:-30],
            "",
            to_snapshot_csv([REVISED_ROW]),
        ]
    ):
        write_landing_file(tmp_path, f"landing/east/{day}.csv", text)

    def load(large_bytes: int):
        store = create_store(spark, tmp_path / str(large_bytes))
        files = read_landing(spark, f"{tmp_path}/landing", large_bytes=large_bytes)
        result = write_new_rows(
            assign_tables(files, store.lookup("datasets")), store
        ).commit()
        return result, store.raw(ROUTES).drop("_load_id", "_loaded_at")

    for chunked_df, whole_file_df in zip(load(100), load(10**6)):
        assert_same_frames(chunked_df, whole_file_df)


def test_duplicate_dataset_registration_raises(spark):
    duplicate_datasets = make_df(
        spark,
        "datasets",
        [{"dataset_id": "east", "table_name": feed.name} for feed in (ROUTES, LINES)],
    )

    with pytest.raises(ValueError, match="more than once"):
        assign_tables(snapshot_files_frame(spark, d1=""), duplicate_datasets)


def test_reports_rejection_reason_for_each_file(spark, tmp_path):
    files = [
        download_row("a/1", 'date\n"'),
        download_row("b/1", "day\n"),
        download_row("c/1", "date\n", "ferry_monthly"),
    ]

    result = write_new_rows(
        make_df(spark, "snapshot_files", files), create_store(spark, tmp_path)
    ).commit()

    assert [row.reason for row in sorted(result.collect())] == [
        "malformed",
        "unknown_columns",
        "no_such_table",
    ]


def test_unregistered_dataset_file_is_rejected_and_fails_strict_load(spark, tmp_path):
    store = create_store(spark, tmp_path / "store")
    for dataset in ("east", "north"):
        write_landing_file(
            tmp_path, f"landing/{dataset}/1.csv", to_snapshot_csv([FIRST])
        )

    with pytest.raises(RejectedFilesError, match="north/1.csv"):
        load_snapshots(f"{tmp_path}/landing", store, strict=True)

    result = load_snapshots(f"{tmp_path}/landing", store)
    assert dict(result.select("dataset_id", "reason").collect()) == {
        "east": None,
        "north": "unregistered",
    }


def test_incremental_load_reads_only_history_hashes_and_shuffles_only_its_batch(
    spark, tmp_path
):
    history = [make_route_row(gare_depart=f"STOP {number}") for number in range(500)]
    store_dir = write_store(tmp_path, route_monthly=history)
    write_new_rows(
        snapshot_files_frame(spark, d1=to_snapshot_csv([FIRST])),
        RawStore(spark, store_dir),
    ).commit()

    rows = get_new_rows(
        snapshot_files_frame(spark, d2=to_snapshot_csv([history[7], FIRST, THIRD])),
        RawStore(spark, store_dir),
        ROUTES,
    )

    assert set(re.findall(r"ReadSchema: (\S+)", physical_plan(rows))) == {
        "struct<_row_hash:string>"
    }
    assert [row.date for row in rows.collect()] == ["2024-03"]
    assert sorted(shuffle_row_counts(rows)) == [2, 3]


def test_strict_load_writes_nothing_if_any_file_is_rejected(spark, tmp_path):
    store = create_store(spark, tmp_path)

    with pytest.raises(RejectedFilesError, match="east/d2.csv"):
        write_new_rows(
            snapshot_files_frame(
                spark, d1=to_snapshot_csv([FIRST]), d2=to_snapshot_csv([SECOND])[:-20]
            ),
            store,
            strict=True,
        )

    assert not (tmp_path / "loads").exists()


def test_uncommitted_load_is_invisible_and_retry_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    store_dir = write_store(tmp_path, route_monthly=[FIRST])
    files = snapshot_files_frame(spark, d1=to_snapshot_csv([FIRST, SECOND]))

    def fail_commit(*args):
        raise OSError("stopped after the rows and the log were written")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(RawStore, "commit", fail_commit)
        write_new_rows(files, RawStore(spark, store_dir)).commit()

    assert list(tmp_path.glob("loads/*/tables/route_monthly/*.parquet"))
    store = RawStore(spark, store_dir)
    assert (store.raw(ROUTES).count(), store.log().count()) == (1, 0)

    assert collect_load_results(write_new_rows(files, store).commit()) == {
        "east/d1.csv": (2, 1, "loaded")
    }
    assert (store.raw(ROUTES).count(), store.log().count()) == (2, 1)


def test_only_one_of_two_concurrent_loads_commits(spark, tmp_path):
    first = create_store(spark, tmp_path)
    second = RawStore(spark, str(tmp_path))
    files = snapshot_files_frame(spark, d1=to_snapshot_csv([FIRST]))

    append_new_rows(files, first, ROUTES)
    with pytest.raises(ConcurrentWriteError):
        append_new_rows(files, second, ROUTES)

    assert RawStore(spark, str(tmp_path)).raw(ROUTES).count() == 1


def test_append_to_copy_preserves_source_and_supersedes_future_timestamp(
    spark, tmp_path
):
    store_dir = write_store(
        tmp_path / "store", route_monthly=[FIRST | {"_loaded_at": datetime(2999, 1, 1)}]
    )
    original_files = read_files(store_dir)
    copy = RawStore(spark, store_dir).copy(str(tmp_path / "copy"))
    files = snapshot_files_frame(spark, d1=to_snapshot_csv([FIRST, REVISED_ROW]))

    assert append_new_rows(files, copy, ROUTES).count() == 1
    copy.index_history()
    assert append_new_rows(files, copy.copy(), ROUTES).count() == 0

    assert get_latest_records(copy.raw(ROUTES), ROUTES.key).first().nb_annulation == "5"
    assert not any(
        "route_monthly.parquet" in path
        for path in copy.payload_hashes(ROUTES.name, ()).inputFiles()
    )
    assert read_files(store_dir) == original_files


def test_upsert_and_append_detect_existing_rows_with_custom_schema(spark, tmp_path):
    store = RawStore(spark, f"{tmp_path}/store")
    columns = ["remark", "nb_annulation", *ROUTES.key]
    write_new_rows(
        snapshot_files_frame(spark, d1=to_snapshot_csv([FIRST], columns)),
        store,
        create_tables=True,
    ).commit()
    files = snapshot_files_frame(spark, d2=to_snapshot_csv([FIRST, THIRD], columns))

    merged = upsert_snapshots(f"{tmp_path}/current", files, store, ROUTES)
    appended = append_new_rows(files, store, ROUTES)

    assert dict(merged.select("date", "action").collect()) == {
        "2024-01": "unchanged",
        "2024-03": "inserted",
    }
    assert [row.date for row in appended.collect()] == ["2024-03"]
    assert store.columns_of(ROUTES.name) == columns


def test_new_table_keeps_schema_of_first_file(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    write_new_rows(
        snapshot_files_frame(spark, d1="b;line\n1;2\n"), store, create_tables=True
    ).commit()

    second_load = write_new_rows(
        snapshot_files_frame(spark, d0="c\n1\n", d2="line\n3\n"),
        store,
        create_tables=True,
    ).commit()

    assert collect_load_results(second_load) == {
        "east/d0.csv": (None, 0, "rejected"),
        "east/d2.csv": (1, 1, "loaded"),
    }
    table = store.table(ROUTES.name, store.payload_columns()[ROUTES.name])
    assert table.columns == ["_row_hash", "b", "line", *LINEAGE_COLUMNS]
    assert_same_rows(table.select("b", "line").collect(), [("1", "2"), (None, "3")])
