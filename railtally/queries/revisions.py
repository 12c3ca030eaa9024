"""Queries for route revisions: what publishers changed, when, and the impact on reported metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.jobs.current_versions import upsert_snapshots
from railtally.operators.versions import revision_changes, version_history
from railtally.plans import revisions
from railtally.queries.inputs import DEFAULT_AS_OF, read_raw_routes
from railtally.runtime import new_scratch_path
from railtally.schemas import ROUTES
from railtally.sources.store import RawStore


def route_version_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return all versions of each route record in load order, with their validity intervals."""
    return version_history(read_raw_routes(spark, store_dir), ROUTES.key)


def route_revision_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return column-level changes between versions of each route record, with the old and new raw values."""
    return revision_changes(
        read_raw_routes(spark, store_dir), ROUTES.key, ROUTES.values
    )


def publication_lag(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the lag in months from the reporting month to the initial load and revision of route records."""
    return revisions.publication_lag(read_raw_routes(spark, store_dir), ROUTES)


def punctuality_restatement(
    spark: SparkSession, store_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Compare monthly punctuality as of a point in time with the values restated by later loads."""
    return revisions.compare_restated_punctuality(
        read_raw_routes(spark, store_dir), as_of
    )


def upsert_current_routes(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new route records from the downloads into the current-version table and return the merged table."""
    store = RawStore(spark, store_dir)
    return upsert_snapshots(
        output_dir or new_scratch_path(spark, "current-routes"),
        store.downloads(),
        store,
        ROUTES,
    )
