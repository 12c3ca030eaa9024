"""Tests for building, validating and releasing the marts, standalone and as the final step of a refresh."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from railtally.jobs import quarantine
from railtally.jobs.build import build_clean_marts, build_marts, register_views
from railtally.jobs.dashboard import control_totals, read_dashboard
from railtally.jobs.refresh import refresh
from railtally.operators import constraints
from railtally.operators.relational import create_local_df
from railtally.plans.marts import MART_LOOKUPS, MART_SOURCES, build_star_models
from railtally.plans.metrics import compute_punctuality
from railtally.plans.staging import stage_routes
from railtally.queries import metrics
from railtally.runtime import session_setting, write_and_reopen
from railtally.schemas import ROUTES
from railtally.sources.files import Folder
from railtally.sources.published import PublishedTable
from railtally.sources.releases import ReleaseStore
from railtally.sources.store import RawStore
from tests.builders import CAUSES, read_files, make_route_row, make_shares, write_store
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    connect,
    count_rows_read,
    shuffle_row_counts,
)


def test_each_constraint_type_reports_expected_failure_count(spark):
    rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("a", -1.0),
        ("b", float("nan")),
        ("c", 100.0),
        (None, None),
        (None, None),
    ]
    models = {
        "child": create_local_df(spark, rows, "key string, value double"),
        "parent": create_local_df(spark, [("b",), (None,)], "key string"),
    }
    expected = {
        constraints.expect_not_null("child", "key"): (2, "error"),
        constraints.expect_unique("child", "key"): (1, "error"),
        constraints.expect_unique("parent", "key"): (0, "pass"),
        constraints.expect_unique_combination("child", ["key", "value"]): (2, "error"),
        constraints.expect_values("child", "key", ["b"]): (2, "error"),
        constraints.expect_range("child", "value", 1, 100): (2, "error"),
        constraints.expect_parent("child", "key", "parent"): (4, "error"),
        constraints.expect_shares_total("child", "key", "value", 0.5, warn_up_to=2): (
            2,
            "warn",
        ),
    }

    report = constraints.evaluate_constraints(models, list(expected))

    assert_same_rows(
        report.collect(),
        [(c.model, c.test, c.subject, *result) for c, result in expected.items()],
    )


def test_common_values_hint_does_not_change_duplicate_detection(spark):
    rows = [
        (key, kind)
        for key in ("k", None)
        for kind in ("a", "a", "b", "x", "x", "x", "y", None, None)
    ]
    models = {
        "long": create_local_df(
            spark, [*rows, ("once", "a"), ("once", None)], "key string, kind string"
        )
    }

    plain, hinted = (
        constraints.expect_unique_combination("long", ["key", "kind"], hint)
        for hint in ("", "abc")
    )

    assert_same_frames(hinted.failing_rows(models), plain.failing_rows(models))
    assert [
        row.failures
        for row in constraints.evaluate_constraints(models, [plain, hinted]).collect()
    ] == [6, 6]


def test_keys_resembling_same_digest_remain_distinct(spark):
    digest = "0a" + "61" * 15
    similar_keys = [
        digest.upper(),
        digest[1:],
        f"{digest} ",
        bytes.fromhex(digest).decode(),
        "é" * 16,
        "",
        " ",
    ]
    models = {
        "child": create_local_df(
            spark, [(key,) for key in (digest, *similar_keys, None)], "key string"
        ),
        "parent": create_local_df(
            spark,
            [(digest,), ("childless",), ("childless",), (None,), (None,)],
            "key string",
        ),
    }
    checks = [
        check
        for model in models
        for check in constraints.expect_primary_key(model, "key")
    ]

    report = constraints.evaluate_constraints(
        models, [*checks, constraints.expect_parent("child", "key", "parent")]
    )

    assert {(row.model, row.test): row.failures for row in report.collect()} == {
        ("child", "unique"): 0,
        ("child", "not_null"): 1,
        ("child", "relationships"): len(similar_keys),
        ("parent", "unique"): 1,
        ("parent", "not_null"): 2,
    }


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    models = {
        "pairs": create_local_df(
            spark, [("a", None), (None, "a")], "one string, other string"
        )
    }

    report = constraints.evaluate_constraints(
        models, [constraints.expect_unique_combination("pairs", ["one", "other"])]
    )

    assert models["pairs"].selectExpr("xxhash64(one, other)").distinct().count() == 1
    assert report.first().failures == 0


def test_parent_keys_are_shuffled_once_across_constraints(spark):
    sizes = {"parent": 700, "child": 701}
    models = {
        name: spark.range(size).selectExpr("md5(string(id)) AS key")
        for name, size in sizes.items()
    }
    checks = [
        *constraints.expect_primary_key("parent", "key"),
        constraints.expect_parent("child", "key", "parent"),
    ]

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        report = constraints.evaluate_constraints(models, checks)
        assert sorted(row.failures for row in report.collect()) == [0, 0, 1]

    assert sorted(count for count in shuffle_row_counts(report) if count > 100) == [
        700,
        701,
    ]


@pytest.mark.parametrize(
    ("rows", "failures"),
    [
        ([], [0, 0, 0, 0]),
        ([("k", "a", 1), ("k", "a", -1), ("k", "b", None)], [1, 0, 1, 1]),
        (
            [("k", "a", 1), ("k", "x", -1), (None, None, -1), ("k", None, 1)] * 2,
            [4, 4, 4, 2],
        ),
    ],
)
def test_constraints_sharing_scan_count_failures_independently(spark, rows, failures):
    models = {
        "long": create_local_df(spark, rows, "key string, kind string, value int"),
        "kinds": create_local_df(spark, [("a",), ("a",), (None,)], "kind string"),
    }
    checks = [
        constraints.expect_unique_combination(
            "long", ["key", "kind"], last_is_usually="ab"
        ),
        constraints.expect_not_null("long", "kind"),
        constraints.expect_range("long", "value", low=0),
        constraints.expect_parent("long", "kind", "kinds", few_values=True),
        *constraints.expect_primary_key("kinds", "kind"),
    ]

    report = constraints.evaluate_constraints(models, checks).select(
        "model", "test", "failures"
    )

    assert_same_rows(
        report.collect(),
        [(c.model, c.test, count) for c, count in zip(checks, [*failures, 1, 1])],
    )


def test_build_scans_cause_fact_twice_and_punctuality_fact_three_times(spark, tmp_path):
    months = [f"{year}-{month}" for year in range(2020, 2024) for month in range(1, 13)]
    rows = [
        make_route_row(date=month, gare_depart=f"STOP {stop}")
        for month in months
        for stop in range(50)
    ]
    store = RawStore(spark, write_store(tmp_path / "store", route_monthly=rows))

    rows_read = count_rows_read(spark, lambda: build_marts(store, f"{tmp_path}/marts"))

    expected_scans = {
        "raw": 3,
        "staged": 6,
        "fact_punctuality": 3,
        "fact_delay_cause": 2 * len(CAUSES),
    }
    assert rows_read // len(rows) == sum(expected_scans.values())


@pytest.mark.parametrize("months", [[], [None], ["2024-05", None, "2024-5", "2023-11"]])
def test_dimensions_build_from_materialized_routes_without_rescanning_source(
    spark, tmp_path, months
):
    rows = [
        make_route_row(date=month, gare_depart=stop)
        for month, stop in zip(months, ["A", "B", "A", None])
    ]
    store = RawStore(spark, write_store(tmp_path, route_monthly=rows))
    inputs = stage_routes(store.raw(ROUTES)), *map(store.lookup, MART_LOOKUPS)

    lazy_models = build_star_models(*inputs)
    materialized_models = build_star_models(*inputs, store_routes=True)

    for name in ("route_history", "dim_route", "dim_date"):
        assert_same_frames(materialized_models[name], lazy_models[name])
        assert not any(
            ROUTES.name in path for path in materialized_models[name].inputFiles()
        )


def test_clean_build_writes_only_potential_duplicates_to_temp_storage(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_route_row(gare_depart=f"STOP {number}") for number in (*range(50), 0, "1 ")
    ]
    store = RawStore(spark, write_store(tmp_path / "store", route_monthly=rows))
    written_counts = []

    def write_and_record_count(df, path):
        written_df = write_and_reopen(df, path)
        written_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(quarantine, "write_and_reopen", write_and_record_count)
    summary = build_clean_marts(store, f"{tmp_path}/marts").summary.first()

    assert (summary.rows_kept, summary.rows_set_aside, written_counts) == (49, 2, [3])
    fact_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("marts/fact_*/*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in fact_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_warning_allows_release_and_error_keeps_previous_mart(spark, tmp_path):
    def run_build(num_bad_totals: int):
        rows = [
            make_route_row(date=f"2024-{n + 1}", **make_shares("90", *"00000"))
            for n in range(num_bad_totals)
        ]
        store = RawStore(
            spark, write_store(tmp_path / f"store{num_bad_totals}", route_monthly=rows)
        )
        return store, build_marts(store, marts_dir)

    marts_dir = str(tmp_path / "marts")

    _, warning_result = run_build(5)
    assert dict(warning_result.grades.groupBy("status").count().collect()) == {
        "pass": 39,
        "warn": 1,
    }
    assert all(mart.released for mart in warning_result.summary.collect())
    assert spark.table("delay_causes_long").count() == 30

    store, error_result = run_build(6)
    assert error_result.summary.filter("NOT released").collect() == [
        ("fact_delay_cause", 36, 1, False)
    ]
    assert set(MART_SOURCES) < set(register_views(store, marts_dir))
    assert (
        spark.table("fact_punctuality").count(),
        spark.table("fact_delay_cause").count(),
    ) == (6, 30)


def test_plain_parquet_reader_sees_only_latest_release(spark, tmp_path):
    def build_and_read_trains_planned(name: str, *rows: dict) -> list[int]:
        build_marts(
            RawStore(spark, write_store(tmp_path / name, route_monthly=rows)),
            f"{tmp_path}/marts",
        )
        assert pq.read_table(tmp_path / "marts/dim_delay_cause").num_rows == 6
        return pq.read_table(tmp_path / "marts/fact_punctuality")[
            "trains_planned"
        ].to_pylist()

    assert set(control_totals(spark, f"{tmp_path}/marts").drop("mart").collect()) == {
        (0, None)
    }
    assert build_and_read_trains_planned("first", make_route_row()) == [100]
    assert build_and_read_trains_planned(
        "second", make_route_row(nb_train_prevu="200")
    ) == [200]
    assert build_and_read_trains_planned(
        "failing", make_route_row(nb_train_prevu="300"), make_route_row(service="Fret")
    ) == [200]

    assert_same_rows(
        control_totals(spark, f"{tmp_path}/marts").collect(),
        zip(MART_SOURCES, [1, 6, 1, 1, 6], [200.0, 20.0, 1.0, 0.0, 21.0]),
    )


def test_interrupted_release_rolls_back_to_previous_version(
    spark, tmp_path, monkeypatch
):
    releases = ReleaseStore(spark, str(tmp_path))
    original_move = Folder.move
    releases.release("table", releases.draft("table", spark.range(3)))

    def fail_on_draft_move(folder, child, target):
        if child.startswith("_drafts"):
            raise OSError("stopped")
        original_move(folder, child, target)

    monkeypatch.setattr(Folder, "move", fail_on_draft_move)
    with pytest.raises(OSError, match="stopped"):
        releases.release("table", releases.draft("table", spark.range(4)))

    assert pq.read_table(tmp_path / "table").num_rows == 3


def test_clean_build_quarantines_invalid_rows_and_route_key_collisions(spark, tmp_path):
    routes = [("A-B", "C"), ("A", "B-C"), ("X-Y", "Z")]
    rows = [
        make_route_row(gare_depart=origin, gare_arrivee=destination)
        for origin, destination in routes
    ]
    rows += [
        make_route_row(
            gare_depart="X", gare_arrivee="Y-Z", nb_train_retard_arrivee="97"
        ),
        make_route_row(service=None),
    ]
    store = RawStore(spark, write_store(tmp_path / "store", route_monthly=rows))

    summary = build_clean_marts(store, f"{tmp_path}/marts").summary

    assert_same_rows(
        summary.collect(),
        [(*mart, 0, True, 2, 3) for mart in zip(MART_SOURCES, [1, 6, 2, 1, 6])],
    )
    quarantined = (
        PublishedTable(spark, f"{tmp_path}/marts/quarantined_rows")
        .read()
        .select("origin_station", "reasons")
    )
    collision_reasons = ["route_key_collision"]
    assert dict(quarantined.collect()) == {
        "A-B": collision_reasons,
        "A": collision_reasons,
        "X": ["late_over_ran"],
    }
    register_views(store, f"{tmp_path}/marts")
    assert spark.table("stage_route_monthly").count() == 2


def test_mart_metrics_match_raw_store_metrics_for_clean_data(spark, tmp_path):
    rows = [
        make_route_row(),
        make_route_row(date="2023-12", nb_annulation="50", retard_moyen_arrivee=None),
        make_route_row(
            gare_arrivee="ZELL",
            nb_train_retard_arrivee="40",
            **make_shares("0", "100", *"0000"),
        ),
        make_route_row(service="International", nb_train_retard_arrivee=None),
    ]
    store_dir = write_store(tmp_path / "store", route_monthly=rows)
    marts_dir = f"{tmp_path}/marts"
    build_marts(RawStore(spark, store_dir), marts_dir)
    files_before = read_files(marts_dir)

    for query in (
        metrics.punctuality_by_month,
        metrics.weighted_delay_averages,
        metrics.cause_mix,
    ):
        assert_same_frames(
            query(spark, f"{tmp_path}/no-store", marts_dir), query(spark, store_dir)
        )
    rates = read_dashboard(spark, marts_dir).filter(
        "kpi = 'punctuality_rate' AND route_pair = 'AVALE ↔ ZELL'"
    )
    assert rates.select("numerator", "denominator", "value").collect() == [
        (56, 96, 56 / 96)
    ]
    assert read_files(marts_dir) == files_before
