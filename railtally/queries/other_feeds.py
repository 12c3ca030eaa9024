"""Queries for the intercity, regional, suburban and official feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.operators.renames import resolve_renames
from railtally.plans import other_feeds
from railtally.queries.inputs import lookup, load_route_panel
from railtally.schemas import INTERCITY, NATIONAL, REGIONS
from railtally.sources.store import RawStore


def resolve_name_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Resolve renamed and merged stations and regions to their current names."""
    return resolve_renames(lookup(spark, store_dir, "name_changes"))


def clean_intercity_routes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the latest intercity records with current station names and a null rate where no train ran."""
    store = RawStore(spark, store_dir)
    return other_feeds.clean_intercity(
        store.raw(INTERCITY), store.lookup("name_changes")
    )


def region_long_trend(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute yearly regularity by current region name, keeping each series continuous across renames and mergers."""
    store = RawStore(spark, store_dir)
    return other_feeds.compute_region_trend(
        store.raw(REGIONS), store.lookup("name_changes")
    )


def published_rate_panel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Combine the latest rates from the regional, suburban, axis and national feeds into a typed long-format table."""
    return other_feeds.build_rate_panel(RawStore(spark, store_dir).raw_tables())


def reconcile_official_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare computed National punctuality with the official composite indicator, month by month."""
    return other_feeds.reconcile_with_official(
        load_route_panel(spark, store_dir), RawStore(spark, store_dir).raw(NATIONAL)
    )
