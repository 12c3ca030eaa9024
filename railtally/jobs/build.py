"""Rebuild the star schema using write-audit-publish: write each mart, test it, and release it if it passes."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from railtally.jobs.quarantine import (
    quarantine_invalid_months,
    publish_quarantine_split,
)
from railtally.operators.constraints import WHOLE_ROW, Constraint, evaluate_constraints
from railtally.operators.relational import with_columns, create_local_df, union_all
from railtally.plans.build_tests import MART_TESTS, STAGING_TESTS
from railtally.plans.marts import (
    MART_LOOKUPS,
    MART_SOURCES,
    build_star_models,
    build_star_panel,
)
from railtally.plans.staging import stage_routes_split
from railtally.runtime import checkpoint, run_concurrently
from railtally.schemas import ROUTES
from railtally.sources.published import PublishedTable
from railtally.sources.releases import ReleaseStore
from railtally.sources.store import RawStore

STAGED_TABLE = "stage_route_monthly"
CLEAN_TABLE = "clean_rows"
TEST_RESULTS_TABLE = "test_grades"

_SUMMARY_SCHEMA = "mart string, row_count bigint, failed_tests bigint, released boolean"

# These constraints match every row, so the test scan also yields row counts. They are excluded from the test results.
_ROW_COUNTS = tuple(
    Constraint(mart, "row_count", WHOLE_ROW, fails_where="true")
    for mart in MART_SOURCES
)


@dataclass(frozen=True)
class Build:
    """Build output: models by name (including every written mart, released or not), test results and a mart summary.

    A released mart can be read through this object until the next release replaces it.
    """

    models: dict[str, DataFrame]
    grades: DataFrame
    summary: DataFrame

    def panel(self) -> DataFrame:
        """Join this build's fact table to its route dimension, as input for the metrics."""
        return build_star_panel(
            self.models["fact_punctuality"],
            self.models["dim_route"],
            self.models[STAGED_TABLE],
        )


def build_marts(store: RawStore, marts_dir: str, strict: bool = False) -> Build:
    """Fully rebuild the five marts and release each as plain Parquet under ``<marts_dir>/<mart>``.

    A mart replaces its current release only if no test on it or its sources has status 'error'. The staged panel, the
    test results and the rows with an invalid month are published alongside the marts; with ``strict``, an invalid month
    fails the build. Staged and intermediate models are registered as temporary views under their own names.
    """
    raw = store.raw(ROUTES)
    quarantine_invalid_months(raw, marts_dir, strict)
    PublishedTable(store.spark, f"{marts_dir}/{STAGED_TABLE}").replace(
        union_all(stage_routes_split(raw)).drop("_row_hash")
    )
    return _build_and_release_marts(STAGED_TABLE, store, marts_dir)


def build_clean_marts(
    store: RawStore, marts_dir: str, strict: bool = False, raw: DataFrame | None = None
) -> Build:
    """Build like ``build_marts``, after quarantining rows that would fail a test and routes with colliding keys.

    These are written to ``quarantined_rows`` with their reasons and are not repaired. The summary also includes
    ``rows_kept`` and ``rows_set_aside``. Pass ``raw`` to override the store's route rows and rebuild a past state.
    """
    raw = store.raw(ROUTES) if raw is None else raw
    quarantine_invalid_months(raw, marts_dir, strict)
    unique_df, candidates_df = stage_routes_split(raw)
    quarantined_df, valid_df = publish_quarantine_split(
        candidates_df, marts_dir, colliding_routes=True, alone=unique_df
    )
    steps = {
        "build": partial(_build_and_release_marts, CLEAN_TABLE, store, marts_dir),
        "kept": valid_df.count,
        "aside": quarantined_df.count,
    }
    results = run_concurrently(store.spark, steps)
    summary_df = with_columns(
        results["build"].summary,
        rows_kept=f"{results['kept']}L",
        rows_set_aside=f"{results['aside']}L",
    )
    return replace(results["build"], summary=summary_df)


def register_views(store: RawStore, marts_dir: str) -> list[str]:
    """Register temporary views for the raw tables, the last build's models and test results, and the released marts.

    Returns the view names. Marts that have never been released are skipped.
    """
    results_table = PublishedTable(store.spark, f"{marts_dir}/{TEST_RESULTS_TABLE}")
    releases = ReleaseStore(store.spark, marts_dir)
    models = _build_models(
        results_table.notes.get("panel", STAGED_TABLE), store, marts_dir
    )
    views = {
        **store.raw_tables(),
        "load_log": store.log(),
        TEST_RESULTS_TABLE: results_table.read(),
        **{name: model for name, model in models.items() if name not in MART_SOURCES},
        **{mart: releases.read(mart) for mart in MART_SOURCES if releases.has(mart)},
    }
    _register_temp_views(views)
    return list(views)


def _build_models(
    panel: str, store: RawStore, marts_dir: str, store_routes: bool = False
) -> dict[str, DataFrame]:
    staged_df = (
        PublishedTable(store.spark, f"{marts_dir}/{panel}").read().drop("_row_hash")
    )
    return build_star_models(
        staged_df, *map(store.lookup, MART_LOOKUPS), store_routes=store_routes
    )


def _build_and_release_marts(panel: str, store: RawStore, marts_dir: str) -> Build:
    """Write draft marts from the published table named ``panel``, test them, and release those that pass."""
    spark = store.spark
    releases = ReleaseStore(store.spark, marts_dir)
    for mart in MART_SOURCES:
        releases.restore(mart)

    models = _build_models(panel, store, marts_dir, store_routes=True)
    write_steps = {
        mart: partial(releases.draft, mart, models[mart]) for mart in MART_SOURCES
    }
    drafts = run_concurrently(
        spark,
        {
            **write_steps,
            TEST_RESULTS_TABLE: lambda: checkpoint(
                evaluate_constraints(models, STAGING_TESTS)
            ),
        },
    )
    staging_results_df = drafts.pop(TEST_RESULTS_TABLE)
    built_models = {**models, **drafts}

    mart_results_df, row_counts = _test_and_count_marts(built_models)
    test_results_df = staging_results_df.unionByName(mart_results_df).coalesce(1)
    test_results_df = PublishedTable(
        spark, f"{marts_dir}/{TEST_RESULTS_TABLE}"
    ).replace(test_results_df, panel=panel, build=releases.build)

    failed_tests = _count_failed_tests(test_results_df)
    built_models |= {
        mart: releases.release(mart, draft)
        for mart, draft in drafts.items()
        if not failed_tests[mart]
    }

    _register_temp_views(
        {name: model for name, model in models.items() if name not in MART_SOURCES}
    )
    summary_rows = [
        (mart, row_counts[mart], num_failed, not num_failed)
        for mart, num_failed in failed_tests.items()
    ]
    return Build(
        built_models,
        test_results_df,
        create_local_df(spark, summary_rows, _SUMMARY_SCHEMA),
    )


def _test_and_count_marts(
    models: dict[str, DataFrame],
) -> tuple[DataFrame, dict[str, int]]:
    """Run the mart tests and return their results along with each mart's row count."""
    report_df = evaluate_constraints(models, (*MART_TESTS, *_ROW_COUNTS))
    rows = report_df.collect()
    test_results_df = create_local_df(
        report_df.sparkSession,
        [row for row in rows if row.test != "row_count"],
        report_df.schema,
    )
    return test_results_df, {
        row.model: row.failures for row in rows if row.test == "row_count"
    }


def _count_failed_tests(test_results_df: DataFrame) -> dict[str, int]:
    """Count the tests with status 'error' for each mart, including tests on its sources."""
    error_counts = Counter(
        row.model for row in test_results_df.filter("status = 'error'").collect()
    )
    return {
        mart: sum(error_counts[model] for model in (mart, *sources))
        for mart, sources in MART_SOURCES.items()
    }


def _register_temp_views(views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
