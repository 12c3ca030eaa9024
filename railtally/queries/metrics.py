"""Metrics for the punctuality dashboard. Each is a ratio of sums within one service.

When ``marts_dir`` is set, a query reads the released marts there instead of restaging the raw history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.calendar import quarter_label, year_of
from railtally.functions.routes import ENDPOINT_COLUMNS
from railtally.operators.relational import with_columns
from railtally.plans import causes, dashboard, disruptions, metrics
from railtally.queries.inputs import lookup, load_metric_panel, load_route_panel
from railtally.sources.releases import ReleaseStore


def punctuality_by_month(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the on-time arrival rate for each service and month."""
    return metrics.compute_punctuality(
        load_metric_panel(spark, store_dir, marts_dir), ["month_start"]
    )


def weighted_delay_averages(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return each route's yearly average delay and journey time, weighted by train count."""
    panel = load_metric_panel(spark, store_dir, marts_dir)
    return metrics.compute_weighted_averages(
        metrics.with_year(panel), [*ENDPOINT_COLUMNS, "year"]
    )


def cancellation_and_severity_rates(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the cancellation, late-departure and long-delay rates for each service and quarter."""
    panel = with_columns(
        load_metric_panel(spark, store_dir, marts_dir),
        year=year_of(),
        quarter=quarter_label(),
    )
    return metrics.compute_severity_rates(panel, ["year", "quarter"])


def route_pair_punctuality(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return punctuality for each station pair, with both directions combined."""
    return metrics.route_pair_punctuality(
        load_metric_panel(spark, store_dir, marts_dir)
    )


def punctuality_cube(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return each service's totals for every combination of year, season and capital-hub flag."""
    return metrics.punctuality_cube(load_metric_panel(spark, store_dir, marts_dir))


def country_corridor_punctuality(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return yearly punctuality for each country corridor."""
    panel = load_metric_panel(spark, store_dir, marts_dir)
    return metrics.compute_corridor_punctuality(
        panel, lookup(spark, store_dir, "foreign_stations")
    )


def worst_routes_by_year(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Rank the ten least punctual routes for each service and year."""
    return metrics.find_worst_routes(load_metric_panel(spark, store_dir, marts_dir))


def station_punctuality(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return each station's yearly departure and arrival punctuality."""
    return metrics.station_punctuality(load_metric_panel(spark, store_dir, marts_dir))


def rolling_route_punctuality(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return each route's punctuality over the trailing twelve calendar months."""
    return metrics.compute_rolling_punctuality(
        load_metric_panel(spark, store_dir, marts_dir)
    )


def route_year_over_year(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compare each route's monthly punctuality with the same month of the previous year."""
    panel = load_metric_panel(spark, store_dir, marts_dir)
    return metrics.compare_year_over_year(
        panel, lookup(spark, store_dir, "disrupted_months")
    )


def approx_delay_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate quantiles of the average arrival delay across route-months, for each service and year."""
    return metrics.estimate_delay_quantiles(load_route_panel(spark, store_dir))


def cause_mix(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Estimate each cause's share of late trains by service and year."""
    panel = metrics.with_year(load_metric_panel(spark, store_dir, marts_dir))
    if marts_dir is None:
        mix = causes.cause_mix(
            panel, lookup(spark, store_dir, "delay_causes"), ["year"]
        )
    else:
        cause_marts = map(
            ReleaseStore(spark, marts_dir).read, ("fact_delay_cause", "dim_delay_cause")
        )
        mix = dashboard.compute_cause_mix_from_facts(panel, *cause_marts, ["year"])
    return mix.select(
        "service", "year", "cause_key", "cause_label_en", "est_late_trains", "est_share"
    )


def dominant_cause_by_route(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the cause estimated to delay the most trains on each route."""
    return causes.find_dominant_causes(
        load_route_panel(spark, store_dir), lookup(spark, store_dir, "delay_causes")
    )


def incident_comment_digest(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Extract a monthly list of incidents from the arrival comments, with the routes that mention each."""
    return causes.summarize_incidents(load_metric_panel(spark, store_dir, marts_dir))


def detect_disrupted_months(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Flag months with under 75% of February 2020's planned National trains, alongside the manually maintained list."""
    known_disruptions = lookup(spark, store_dir, "disrupted_months")
    return disruptions.detect_disrupted_months(
        load_metric_panel(spark, store_dir, marts_dir), known_disruptions
    )


def undisrupted_trend(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return each service's yearly punctuality with and without the disrupted months."""
    panel = load_metric_panel(spark, store_dir, marts_dir)
    return disruptions.undisrupted_trend(
        panel, lookup(spark, store_dir, "disrupted_months")
    )


def disruption_impact(
    spark: SparkSession, store_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compare each disrupted month with the same calendar month in undisrupted years."""
    panel = load_metric_panel(spark, store_dir, marts_dir)
    return disruptions.disruption_impact(
        panel, lookup(spark, store_dir, "disrupted_months")
    )
