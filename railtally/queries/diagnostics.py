"""Diagnostic queries for the impact of cleaning and the rows that fail build tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.jobs import quarantine
from railtally.operators.periods import find_history_gaps
from railtally.plans import diagnostics, marts, staging
from railtally.plans.build_tests import CAUSE_SHARE_TOTAL_TEST
from railtally.queries.inputs import (
    DEFAULT_AS_OF,
    lookup,
    read_raw_routes,
    load_route_panel,
    load_staged_routes,
)
from railtally.runtime import new_scratch_path
from railtally.schemas import ROUTE_COLUMNS, ROUTE_MONTH_COLUMNS


def cause_share_total_failures(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the fact rows whose cause share total differs from 100 by more than 0.5 percentage points."""
    fact = marts.fact_delay_cause(
        load_staged_routes(spark, store_dir), lookup(spark, store_dir, "delay_causes")
    )
    return CAUSE_SHARE_TOTAL_TEST.failing_rows({"fact_delay_cause": fact})


def late_trains_without_ran(spark: SparkSession, store_dir: str) -> DataFrame:
    """List staged rows with more late trains than trains that ran."""
    return diagnostics.find_late_exceeding_ran(load_staged_routes(spark, store_dir))


def staged_key_collisions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Trace each duplicate staged key to the raw rows that collide after trimming and parsing."""
    return diagnostics.find_staged_key_collisions(load_staged_routes(spark, store_dir))


def route_key_collisions(spark: SparkSession, store_dir: str) -> DataFrame:
    """List distinct routes that share a surrogate key and would duplicate fact rows in a star join."""
    return diagnostics.find_route_key_collisions(
        marts.route_history(staging.stage_keys(read_raw_routes(spark, store_dir)))
    )


def orphan_fact_rows(
    spark: SparkSession, store_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """List the months and routes in the current fact table that are missing from dimensions built at ``as_of``."""
    return diagnostics.find_orphan_facts(read_raw_routes(spark, store_dir), as_of)


def invalid_month_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the raw route rows that staging drops because their date is not a valid month."""
    return staging.find_invalid_month_rows(read_raw_routes(spark, store_dir))


def quarantine_failing_rows(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged rows that fail and pass the build tests to separate tables, and return the failing rows."""
    target_dir = output_dir or new_scratch_path(spark, "quarantine")
    unique_rows, duplicate_candidates = staging.stage_routes_split(
        read_raw_routes(spark, store_dir)
    )
    failing_rows = quarantine.quarantine_failing_rows(
        duplicate_candidates, target_dir, unique_rows
    )
    return failing_rows.select("_row_hash", *ROUTE_MONTH_COLUMNS, "reasons")


def cleaning_impact(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count the rows that each staging rule drops or changes."""
    return diagnostics.measure_cleaning_impact(read_raw_routes(spark, store_dir))


def route_history_gaps(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the ranges of consecutive missing months for each route."""
    return find_history_gaps(
        staging.parse_route_keys(
            staging.filter_complete_keys(read_raw_routes(spark, store_dir))
        ),
        ROUTE_COLUMNS,
    )


def cause_denominator_match(spark: SparkSession, store_dir: str) -> DataFrame:
    """Measure how often the cause shares are consistent with late arrivals as their unpublished denominator."""
    return diagnostics.measure_cause_denominator_match(
        load_route_panel(spark, store_dir)
    )
