"""Queries for the staging models, the star schema and their data quality tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.jobs.build import build_clean_marts, build_marts
from railtally.jobs.dashboard import read_dashboard
from railtally.jobs.quarantine import quarantine_invalid_months
from railtally.operators.constraints import evaluate_constraints
from railtally.operators.relational import union_all
from railtally.operators.versions import get_latest_records
from railtally.plans import marts, staging
from railtally.plans.build_tests import MART_TESTS, STAGING_TESTS
from railtally.queries.inputs import lookup, read_raw_routes, load_staged_routes
from railtally.runtime import materialize, new_scratch_path
from railtally.schemas import ROUTES
from railtally.sources.store import RawStore


def latest_route_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the most recently loaded raw record for each route and month."""
    return get_latest_records(read_raw_routes(spark, store_dir), ROUTES.key)


def typed_route_rows(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rename and cast the raw route columns. Rows with an invalid month are quarantined, or raise in strict mode."""
    raw_df = read_raw_routes(spark, store_dir)
    quarantine_invalid_months(
        raw_df, output_dir or new_scratch_path(spark, "quarantine"), strict
    )
    return staging.parse_routes(raw_df)


def stage_route_monthly(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast and clean the latest route records. Rows with an invalid month are quarantined, or raise in strict mode."""
    raw_df = read_raw_routes(spark, store_dir)
    quarantine_invalid_months(
        raw_df, output_dir or new_scratch_path(spark, "quarantine"), strict
    )
    return staging.stage_routes(raw_df).drop("_row_hash")


def route_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each route with its surrogate key and the date range it covers."""
    return marts.route_history(staging.stage_keys(read_raw_routes(spark, store_dir)))


def delay_causes_long(spark: SparkSession, store_dir: str) -> DataFrame:
    """Unpivot the six delay cause shares of each staged row into long format."""
    return marts.unpivot_cause_shares(
        load_staged_routes(spark, store_dir), lookup(spark, store_dir, "delay_causes")
    )


def fact_punctuality(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build the punctuality fact table at route-month grain. All measures are additive."""
    return marts.fact_punctuality(load_staged_routes(spark, store_dir))


def fact_delay_cause(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build the delay cause fact table, with each cause's share and estimated late trains per route and month."""
    return marts.fact_delay_cause(
        load_staged_routes(spark, store_dir), lookup(spark, store_dir, "delay_causes")
    )


def dim_route(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build the route dimension, with labels, countries and the capital-hub flag."""
    return marts.dim_route(
        route_history(spark, store_dir), lookup(spark, store_dir, "foreign_stations")
    )


def dim_date(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build a contiguous monthly date dimension, with French labels and disruption flags."""
    months_df = staging.parse_route_keys(read_raw_routes(spark, store_dir))
    return marts.dim_date(months_df, lookup(spark, store_dir, "disrupted_months"))


def build_star_schema(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build, test and write the five marts, and return each mart's row count, failed tests and release status."""
    return build_marts(
        RawStore(spark, store_dir),
        output_dir or new_scratch_path(spark, "marts"),
        strict,
    ).summary


def release_clean_marts(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid rows and routes with key collisions, then build, test and release the five marts."""
    return build_clean_marts(
        RawStore(spark, store_dir),
        output_dir or new_scratch_path(spark, "marts"),
        strict,
    ).summary


def dashboard_kpis_from_marts(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build clean marts and compute the dashboard KPIs per station pair and year using only those marts."""
    marts_dir = output_dir or new_scratch_path(spark, "marts")
    build_clean_marts(RawStore(spark, store_dir), marts_dir)
    return read_dashboard(spark, marts_dir, as_built=True)


def staging_test_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run the 17 tests on the staged routes, intermediate models and lookup tables."""
    return evaluate_constraints(_build_models(spark, store_dir), STAGING_TESTS)


def mart_test_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run the 23 tests on the marts: keys, referential integrity, value ranges and share totals."""
    return evaluate_constraints(_build_models(spark, store_dir), MART_TESTS)


def _build_models(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """Build the models, materializing the staged routes once for reuse across all tests."""
    store = RawStore(spark, store_dir)
    staged_df = materialize(
        union_all(staging.stage_routes_split(store.raw(ROUTES))).drop("_row_hash"),
        "staged",
    )
    return marts.build_star_models(staged_df, *map(store.lookup, marts.MART_LOOKUPS))
