"""Tests for scan counts, shuffle counts and column pruning in performance-critical physical plans."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from railtally.cli import QUERIES
from railtally.operators.constraints import evaluate_constraints
from railtally.plans import quality_report
from railtally.plans.build_tests import MART_TESTS
from railtally.plans.marts import MART_LOOKUPS, MART_SOURCES, build_star_models
from railtally.plans.staging import stage_routes
from railtally.runtime import checkpoint, session_setting
from railtally.schemas import ROUTES, VERSION_ORDER
from railtally.sources.store import RawStore
from tests.comparing import physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    "dq_route_counts": 0,
    "dim_date": 1,
    "fact_punctuality": 1,
    "fact_delay_cause": 1,
    "route_revision_changes": 1,
    "punctuality_by_month": 2,
    "dominant_cause_by_route": 2,
    "rolling_route_punctuality": 2,
    "forecast_backtest": 3,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_has_one_scan_and_expected_shuffle_count(spark, sample_store, name):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = physical_plan(QUERIES[name](spark, sample_store))

    assert len(re.findall(r"FileScan parquet \[[^\]]*\bdate#", plan)) == 1
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[name]


def test_monthly_punctuality_prunes_columns_and_pushes_down_date_filter(
    spark, sample_store
):
    plan = physical_plan(QUERIES["punctuality_by_month"](spark, sample_store))

    scanned_columns = set(
        re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
    )

    assert scanned_columns == {
        *ROUTES.key,
        *VERSION_ORDER,
        "nb_train_prevu",
        "nb_annulation",
        "nb_train_retard_arrivee",
    }
    assert "PushedFilters: [IsNotNull(date)" in plan


def test_count_findings_scans_routes_three_times(spark, sample_store, monkeypatch):
    store, plans = RawStore(spark, sample_store), []

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(quality_report, "checkpoint", checkpoint_spy)
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plans.append(
            physical_plan(
                quality_report.count_findings(
                    store.raw_tables(), store.lookup("name_changes")
                )
            )
        )

    scans = Counter(re.findall(r"Location: .*?/(\w+)_monthly\.parquet", "".join(plans)))
    assert scans == {
        "route": 3,
        "region": 2,
        "intercity": 2,
        "line": 1,
        "axis": 1,
        "national": 1,
    }


def test_fact_delay_cause_constraints_share_one_shuffle_by_key(
    spark, sample_store, tmp_path
):
    store = RawStore(spark, sample_store)
    models = build_star_models(
        stage_routes(store.raw(ROUTES)), *map(store.lookup, MART_LOOKUPS)
    )
    stored = {
        mart: spark.read.schema(models[mart].schema).parquet(str(tmp_path))
        for mart in MART_SOURCES
    }
    tests = [test for test in MART_TESTS if test.model == "fact_delay_cause"]

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = physical_plan(evaluate_constraints(stored, tests))

    assert (
        len(re.findall(r"Exchange hashpartitioning\(punctuality_key#\d+, \d", plan))
        == 2
    ), "its own and its parent's"
