"""Input loaders shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.plans import staging
from railtally.plans.dashboard import build_mart_panel
from railtally.plans.marts import with_minutes
from railtally.schemas import ROUTES
from railtally.sources.releases import ReleaseStore
from railtally.sources.store import RawStore

# Default cutoff timestamp for queries that compare the store with an earlier state.
DEFAULT_AS_OF = "2025-10-01 00:00:00"


def read_raw_routes(spark: SparkSession, store_dir: str) -> DataFrame:
    return RawStore(spark, store_dir).raw(ROUTES)


def load_staged_routes(spark: SparkSession, store_dir: str) -> DataFrame:
    return staging.stage_routes(read_raw_routes(spark, store_dir))


def load_route_panel(spark: SparkSession, store_dir: str) -> DataFrame:
    return staging.build_route_panel(read_raw_routes(spark, store_dir))


def load_metric_panel(
    spark: SparkSession, store_dir: str, marts_dir: str | None
) -> DataFrame:
    """Load the panel with total minutes from the released marts if ``marts_dir`` is set, otherwise from the store."""
    if marts_dir is None:
        return with_minutes(load_route_panel(spark, store_dir))
    return build_mart_panel(
        *map(ReleaseStore(spark, marts_dir).read, ("fact_punctuality", "dim_route"))
    )


def lookup(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return RawStore(spark, store_dir).lookup(name)
