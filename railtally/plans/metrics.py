"""Punctuality, delay and cancellation metrics.

``panel`` comes from ``build_route_panel`` (raw table) or ``build_mart_panel`` (marts). Every metric is grouped by
service, because the same trains can be reported as both National and International.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtally.functions.calendar import month_index, season_of, year_of
from railtally.functions.expressions import named, only_if
from railtally.functions.measures import on_time_rate, paired_ratio, sum_where
from railtally.functions.parsing import is_finite
from railtally.functions.routes import ENDPOINT_COLUMNS, route_pair, touches_hub
from railtally.operators.relational import (
    aggregate,
    with_columns,
    explode_rows,
    filter_without_pushdown,
)
from railtally.plans.marts import AVERAGES, with_countries
from railtally.runtime import prepare_lookup
from railtally.schemas import ROUTE_COLUMNS

TRAIN_SUMS = {
    "trains_ran": "sum(trains_ran)",
    "trains_late_arrival": "sum(trains_late_arrival)",
}
PUNCTUALITY_RATE = on_time_rate("trains_late_arrival", "trains_ran")
# Numerator and denominator of each rate. ``trains_ran`` is null where cancellations exceed planned trains.
SEVERITY_RATES = {
    "cancellation_rate": (
        only_if("trains_ran IS NOT NULL", "trains_cancelled"),
        "trains_planned",
    ),
    **{
        f"late_{kind}_rate": (f"trains_late_{kind}", "trains_ran")
        for kind in ("departure", "15", "30", "60")
    },
}

ROUTE_MONTH_WINDOW = f"PARTITION BY {', '.join(ROUTE_COLUMNS)} ORDER BY {month_index()}"


def with_year(panel: DataFrame) -> DataFrame:
    return with_columns(panel, year=year_of())


def compute_punctuality(
    panel: DataFrame, group_by: Sequence[str], **other_measures: str
) -> DataFrame:
    """Compute trains run, late arrivals and the on-time rate for each service and group."""
    return with_columns(
        aggregate(panel, ["service", *group_by], **other_measures, **TRAIN_SUMS),
        punctuality_rate=PUNCTUALITY_RATE,
    )


def aggregate_route_months(panel: DataFrame, **measures: str) -> DataFrame:
    """Aggregate to one row per route and month, partitioned by route for downstream window functions.

    The panel already has about one row per route and month, so map-side aggregation would save nothing, and the
    number of months bounds a route's size. A single shuffle by route serves both the aggregation and the windows.
    """
    return aggregate(
        panel.repartition(*ROUTE_COLUMNS), [*ROUTE_COLUMNS, "month_start"], **measures
    )


def compute_weighted_averages(panel: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute average delays and journey time, weighted by train count. Requires the fact's total-minutes columns."""
    averages = {
        average: paired_ratio(minutes, trains)
        for average, (minutes, trains) in AVERAGES.items()
    }
    return aggregate(panel, ["service", *group_by], **averages)


def compute_severity_rates(panel: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the shares of trains cancelled, late at departure and over 15, 30 and 60 minutes late.

    Rows with more cancelled than planned trains are excluded from the cancellation rate.
    """
    return aggregate(
        panel,
        ["service", *group_by],
        **{name: paired_ratio(*ratio) for name, ratio in SEVERITY_RATES.items()},
    )


def route_pair_punctuality(panel: DataFrame) -> DataFrame:
    """Compute punctuality per station pair, combining both directions."""
    routes = with_columns(
        aggregate(panel, ROUTE_COLUMNS, **TRAIN_SUMS),
        route_pair=route_pair(*ENDPOINT_COLUMNS),
    )
    return compute_punctuality(routes, ["route_pair"], directions="count(*)")


def punctuality_cube(panel: DataFrame) -> DataFrame:
    """Build a cube over year, season and hub flag, where null marks a total over that dimension.

    Rows are pre-aggregated at the finest grain, so only a few are expanded across the eight grouping sets.
    """
    dimensions = {
        "year": year_of(),
        "season": season_of(),
        "touches_paris": touches_hub(*ENDPOINT_COLUMNS),
    }
    preaggregated = aggregate(
        with_columns(panel, **dimensions),
        ["service", *dimensions],
        route_months="count(*)",
        **TRAIN_SUMS,
    )
    totals = preaggregated.cube("service", *dimensions).agg(
        *named(route_months="sum(route_months)", **TRAIN_SUMS)
    )
    return with_columns(
        totals.filter("service IS NOT NULL"), punctuality_rate=PUNCTUALITY_RATE
    )


def compute_corridor_punctuality(panel: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute yearly punctuality by origin and destination country."""
    route_years = with_countries(
        aggregate(with_year(panel), [*ROUTE_COLUMNS, "year"], **TRAIN_SUMS), stations
    )
    return compute_punctuality(
        route_years,
        ["origin_country", "destination_country", "year"],
        routes="count(*)",
    )


def find_worst_routes(
    panel: DataFrame, top_n: int = 10, min_trains: int = 100
) -> DataFrame:
    """Return the least punctual routes per service and year, among those with enough trains for a reliable rate."""
    rates = compute_punctuality(with_year(panel), ["year", *ENDPOINT_COLUMNS])
    eligible = rates.filter(
        f"punctuality_rate IS NOT NULL AND trains_ran >= {min_trains}"
    )
    rank_expr = f"row_number() OVER (PARTITION BY service, year ORDER BY punctuality_rate, {', '.join(ENDPOINT_COLUMNS)})"
    ranked = eligible.selectExpr(
        "service",
        "year",
        f"{rank_expr} AS position",
        *ENDPOINT_COLUMNS,
        *TRAIN_SUMS,
        "punctuality_rate",
    )
    return ranked.filter(f"position <= {top_n}")


def station_punctuality(panel: DataFrame) -> DataFrame:
    """Compute each station's yearly punctuality, separately for originating and terminating trains."""
    station_events = explode_rows(
        with_year(panel),
        ["service", "year", "trains_ran"],
        [
            {
                "station": "origin_station",
                "departs": "true",
                "late": "trains_late_departure",
            },
            {
                "station": "destination_station",
                "departs": "false",
                "late": "trains_late_arrival",
            },
        ],
    )
    departures = sum_where("departs", "trains_ran")
    arrivals = sum_where("NOT departs", "trains_ran")
    return aggregate(
        station_events,
        ["service", "station", "year"],
        trains_departed=departures,
        departure_rate=on_time_rate(sum_where("departs", "late"), departures),
        trains_arrived=arrivals,
        arrival_rate=on_time_rate(sum_where("NOT departs", "late"), arrivals),
    )


def compute_rolling_punctuality(panel: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute each route's punctuality over the trailing calendar months. Missing months do not extend the window."""
    window = f"OVER ({ROUTE_MONTH_WINDOW} RANGE BETWEEN {window_months - 1} PRECEDING AND CURRENT ROW)"
    rolling_totals = aggregate_route_months(panel, **TRAIN_SUMS).selectExpr(
        *ROUTE_COLUMNS,
        "month_start",
        f"count(*) {window} AS months_present",
        *(f"{sum_expr} {window} AS {name}" for name, sum_expr in TRAIN_SUMS.items()),
    )
    return with_columns(rolling_totals, punctuality_rate=PUNCTUALITY_RATE)


def compare_year_over_year(panel: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Compare each route's monthly punctuality year over year, flagging rows where either month was disrupted."""
    prior_year_window = (
        f"OVER ({ROUTE_MONTH_WINDOW} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
    )
    rates = with_columns(
        aggregate_route_months(panel, **TRAIN_SUMS), punctuality_rate=PUNCTUALITY_RATE
    )
    with_prior_rate = with_columns(
        rates, prior_rate=f"max(punctuality_rate) {prior_year_window}"
    )
    affected_months = disruptions.filter("disruption IS NOT NULL").selectExpr(
        "explode(array(month_start, add_months(month_start, 12))) AS month_start",
        "true AS disrupted",
    )
    return with_prior_rate.join(
        prepare_lookup(affected_months.distinct()), "month_start", "left"
    ).selectExpr(
        *ROUTE_COLUMNS,
        "month_start",
        "punctuality_rate",
        "prior_rate",
        "100 * (punctuality_rate - prior_rate) AS change_points",
        "coalesce(disrupted, false) AS disrupted",
    )


def estimate_delay_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = (5, 50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of average arrival delay across route-months, with a rank error of at most 1/accuracy."""
    delays = filter_without_pushdown(
        with_year(panel), is_finite("avg_delay_all_arrival")
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    approx_quantiles = aggregate(
        delays,
        ["service", "year"],
        route_months="count(*)",
        found=f"percentile_approx(avg_delay_all_arrival, array({fractions}), {accuracy})",
    )
    row_exprs = (
        {"percentile": str(percentile), "delay_minutes": f"found[{i}]"}
        for i, percentile in enumerate(percentiles)
    )
    return explode_rows(approx_quantiles, ["*"], row_exprs).select(
        "service", "year", "percentile", "route_months", "delay_minutes"
    )
