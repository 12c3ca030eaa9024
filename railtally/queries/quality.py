"""Data quality queries: raw table profiles, the quality report and the rows that fail each check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.expressions import literal
from railtally.jobs.quality import publish_quality_report
from railtally.operators.profiling import estimate_cardinalities, profile_numbers
from railtally.operators.relational import union_all
from railtally.plans import raw_checks, upkeep
from railtally.plans.quality_report import profile_tables
from railtally.queries.inputs import read_raw_routes
from railtally.runtime import new_scratch_path
from railtally.schemas import FEEDS, INTERCITY, REGIONS, ROUTES
from railtally.sources.store import RawStore


def raw_quality_report(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all 29 checks, publish the results and table profile as today's report, and return the findings."""
    return publish_quality_report(
        RawStore(spark, store_dir), output_dir or new_scratch_path(spark, "quality")
    )


def profile_raw_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the row count, first and last month, and month count for each raw table."""
    return profile_tables(RawStore(spark, store_dir).raw_tables())


def profile_route_columns(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report cast failures and the range of successfully parsed values for each numeric route column."""
    return profile_numbers(read_raw_routes(spark, store_dir), ROUTES.numbers)


def approx_raw_cardinalities(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw payload column."""
    return union_all(
        estimate_cardinalities(raw_df, FEEDS[name].payload).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, raw_df in RawStore(spark, store_dir).raw_tables().items()
    )


def dq_route_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return raw route rows with inconsistent or invalid train counts."""
    return raw_checks.find_failing_rows(
        read_raw_routes(spark, store_dir), raw_checks.ROUTE_COUNT_CHECKS, ROUTES.key
    )


def dq_route_delays(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return raw route rows with a negative average delay or an average copied from another column."""
    return raw_checks.find_failing_rows(
        read_raw_routes(spark, store_dir), raw_checks.ROUTE_DELAY_CHECKS, ROUTES.key
    )


def dq_route_cause_shares(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return raw route rows whose cause shares are missing despite late trains, or do not sum to 100."""
    columns = [*ROUTES.key, f"{raw_checks.SHARE_TOTAL} AS share_total"]
    return raw_checks.find_failing_rows(
        read_raw_routes(spark, store_dir), raw_checks.ROUTE_CAUSE_CHECKS, columns
    )


def dq_region_balance(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return regional rows where planned minus cancelled trains does not equal the number that ran."""
    count_exprs = (
        f"{column} AS {alias}"
        for column, alias in zip(REGIONS.values, ("planned", "cancelled", "ran"))
    )
    regions_df = RawStore(spark, store_dir).raw(REGIONS)
    return raw_checks.find_failing_rows(
        regions_df,
        [raw_checks.REGION_TRAIN_BALANCE_CHECK],
        [*REGIONS.key, *count_exprs],
    )


def dq_intercity_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return intercity rows where no train ran or a retired station name is used."""
    store = RawStore(spark, store_dir)
    flagged_df = raw_checks.with_retired_flags(
        store.raw(INTERCITY), store.lookup("name_changes")
    )
    return raw_checks.find_failing_rows(
        flagged_df, raw_checks.INTERCITY_CHECKS, INTERCITY.key
    )


def dq_missing_rates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return regional, suburban and axis rows with a missing published rate."""
    return raw_checks.find_missing_rates(RawStore(spark, store_dir).raw_tables())


def dq_rate_range(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return rows with a percentage outside the range 0 to 100, across all six tables."""
    return raw_checks.find_out_of_range_rates(RawStore(spark, store_dir).raw_tables())


def dq_duplicate_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """List route and intercity keys that are stored more than once."""
    return raw_checks.find_duplicate_raw_keys(RawStore(spark, store_dir).raw_tables())


def dq_missing_months(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the months missing from the route table, the suburban table and suburban line U."""
    return raw_checks.missing_months(RawStore(spark, store_dir).raw_tables())


def dq_short_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return routes and regions with fewer rows than the number of months in their table."""
    return raw_checks.find_short_histories(RawStore(spark, store_dir).raw_tables())


def dq_service_overlap(spark: SparkSession, store_dir: str) -> DataFrame:
    """Match International and National rows on month and station pair. Overlapping rows must never be summed."""
    return raw_checks.find_service_overlaps(read_raw_routes(spark, store_dir))


def service_overlap_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per month and station pair reported under both services, regardless of version count."""
    return raw_checks.count_service_overlaps(read_raw_routes(spark, store_dir))


def dataset_freshness(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report how many months each dataset lags behind its table, to detect stale sources."""
    return upkeep.dataset_freshness(RawStore(spark, store_dir).raw_tables())


def station_name_variants(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return station names that differ from their usual spelling only in case or whitespace."""
    return upkeep.find_station_name_variants(RawStore(spark, store_dir).raw_tables())
