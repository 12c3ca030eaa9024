"""Tests for type casting, cleaning rules and fact tables, using hand-computed expected values."""

from __future__ import annotations

from datetime import datetime

import pytest

from railtally.jobs.quarantine import InvalidMonthError, quarantine_failing_rows
from railtally.plans import marts
from railtally.plans.staging import DELAY_BUCKETS, stage_routes
from railtally.queries.inputs import load_staged_routes
from railtally.queries.models import stage_route_monthly
from railtally.schemas import ROUTE_COMMENT, SHARE_COLUMNS
from railtally.sources.published import PublishedTable
from tests.builders import (
    CAUSES,
    make_df,
    make_route_row,
    routes_frame,
    make_shares,
    write_store,
)
from tests.comparing import assert_same_frames

NO_BUCKETS = dict.fromkeys(DELAY_BUCKETS)
NO_SHARES = dict.fromkeys(SHARE_COLUMNS)

# Each case pairs overrides to a valid baseline row with the expected differences in the staged row.
CASES = {
    "more cancelled than planned": (
        {"nb_annulation": "101"},
        {"trains_cancelled": 101, "trains_ran": None},
    ),
    "ran is worked out before blanking": (
        {"nb_annulation": "-3"},
        {"trains_cancelled": None, "trains_ran": 103},
    ),
    "ran overflows": (
        {"nb_annulation": "-2147483647"},
        {"trains_cancelled": None, "trains_ran": None},
    ),
    "unreadable count": (
        {"nb_train_prevu": "1 00"},
        {"trains_planned": None, "trains_ran": None},
    ),
    "half a train": (
        {"nb_annulation": "4.5"},
        {"trains_cancelled": 5, "trains_ran": 95},
    ),
    "bucket above the one before": ({"nb_train_retard_sup_30": "13"}, NO_BUCKETS),
    "bucket above the late trains": ({"nb_train_retard_sup_15": "21"}, NO_BUCKETS),
    "bucket missing": ({"nb_train_retard_sup_60": None}, NO_BUCKETS),
    "earliest plausible arrival": (
        {"retard_moyen_tous_trains_arrivee": "-15"},
        {"avg_delay_all_arrival": -15.0},
    ),
    "implausible arrival": (
        {"retard_moyen_tous_trains_arrivee": "-15.01"},
        {"avg_delay_all_arrival": None},
    ),
    "departures have no floor": (
        {"retard_moyen_tous_trains_depart": "-99"},
        {"avg_delay_all_departure": -99.0},
    ),
    "early late trains": (
        {"retard_moyen_arrivee": "-1"},
        {"avg_delay_late_arrival": None},
    ),
    "all shares zero": (make_shares(*"000000"), NO_SHARES),
    "one share unreadable": ({"prct_cause_infra": "n/a"}, NO_SHARES),
    "blank comment": ({ROUTE_COMMENT: "   "}, {}),
    "only spaces are trimmed": (
        {ROUTE_COMMENT: " \tx ", "gare_depart": " AVALE "},
        {"arrival_comment": "\tx"},
    ),
}


@pytest.fixture(scope="module")
def staged_cases(spark) -> dict[str, dict]:
    rows = [
        make_route_row(gare_arrivee=name, **overrides)
        for name, (overrides, _) in {"sound": ({}, {}), **CASES}.items()
    ]
    staged = [
        row.asDict()
        for row in stage_routes(routes_frame(spark, *rows)).drop("_row_hash").collect()
    ]
    return {row.pop("destination_station"): row for row in staged}


@pytest.mark.parametrize("name", CASES)
def test_cleaning_rule(staged_cases, name):
    assert staged_cases[name] == staged_cases["sound"] | CASES[name][1]


def test_deduplication_orders_by_load_time_then_file_name_then_hash(spark):
    later = datetime(2024, 3, 1)
    raw = routes_frame(
        spark,
        make_route_row(_source_file="east/9.csv", _row_hash="f"),
        make_route_row(_loaded_at=later, _source_file="east/1.csv", _row_hash="e"),
        make_route_row(_loaded_at=later, _source_file="east/2.csv", _row_hash="b"),
        make_route_row(_loaded_at=later, _source_file="east/2.csv", _row_hash="a"),
    )

    assert [row._row_hash for row in stage_routes(raw).collect()] == ["b"]


def test_builds_facts_from_valid_row(spark):
    staged = stage_routes(
        routes_frame(spark, make_route_row(), make_route_row(service=None))
    )

    (fact,) = marts.fact_punctuality(staged).collect()
    causes = marts.fact_delay_cause(
        staged, make_df(spark, "delay_causes", CAUSES)
    ).collect()

    assert (fact.trains_ran, fact.trains_on_time, fact.has_cause_data) == (96, 76, 1)
    assert (
        fact.delay_minutes_all_arrival,
        fact.delay_minutes_late_arrival,
        fact.journey_minutes,
    ) == (480, 500, 11520)
    assert sorted(cause.est_late_trains for cause in causes) == [0, 2, 2, 2, 4, 10]
    assert {cause.punctuality_key for cause in causes} == {fact.punctuality_key}


def test_invalid_month_is_quarantined_or_raises_in_strict_mode(spark, tmp_path):
    store_dir = write_store(
        tmp_path / "store",
        route_monthly=[make_route_row(date="2024-13"), make_route_row(date=None)],
    )
    output_dir = str(tmp_path / "output")

    assert [
        row.month_start
        for row in stage_route_monthly(spark, store_dir, output_dir).collect()
    ] == [None]
    assert (
        PublishedTable(spark, f"{output_dir}/invalid_month_rows").read().first().date
        == "2024-13"
    )
    with pytest.raises(InvalidMonthError, match="2024-13"):
        stage_route_monthly(spark, store_dir, output_dir, strict=True)


def test_every_staged_row_is_either_quarantined_or_clean(spark, messy_store, tmp_path):
    staged = load_staged_routes(spark, messy_store)

    quarantined_df = quarantine_failing_rows(staged, str(tmp_path))

    clean_df = PublishedTable(spark, str(tmp_path / "clean_rows")).read()
    assert not clean_df.isEmpty()
    assert_same_frames(clean_df.unionByName(quarantined_df.drop("reasons")), staged)
