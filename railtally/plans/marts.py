"""The star schema: two fact tables with only additive measures, and three dimensions.

Surrogate keys are hashes of a row's own columns, so the facts are plain projections of the staged panel and need no
join with the route list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtally.functions.calendar import (
    month_label,
    month_name,
    quarter_label,
    season_of,
    year_of,
)
from railtally.functions.expressions import all_not_null, literal
from railtally.functions.keys import surrogate_key
from railtally.functions.measures import allocate_by_percent
from railtally.functions.routes import (
    ENDPOINT_COLUMNS,
    HOME_COUNTRY,
    route_label,
    route_pair,
    touches_hub,
)
from railtally.operators.periods import summarize_entity_history, build_month_spine
from railtally.operators.relational import (
    with_columns,
    with_column_no_inline,
    lookup_with_default,
    melt,
)
from railtally.plans.staging import DELAY_BUCKETS
from railtally.runtime import prepare_lookup, broadcast_if_small, checkpoint
from railtally.schemas import ROUTE_COLUMNS, ROUTE_MONTH_COLUMNS, SHARE_COLUMNS

ROUTE_KEY = surrogate_key(*ROUTE_COLUMNS)
PUNCTUALITY_KEY = surrogate_key("month_start", ROUTE_KEY)

# Maps each published average to its additive total and the train count used as its denominator.
AVERAGES = {
    "avg_delay_all_arrival": ("delay_minutes_all_arrival", "trains_ran"),
    "avg_delay_late_arrival": ("delay_minutes_late_arrival", "trains_late_arrival"),
    "avg_journey_minutes": ("journey_minutes", "trains_ran"),
}

# Maps each mart to its upstream models and lookups.
MART_SOURCES = {
    "fact_punctuality": ("stage_route_monthly", "route_history"),
    "fact_delay_cause": (
        "stage_route_monthly",
        "route_history",
        "delay_causes_long",
        "delay_causes",
    ),
    "dim_route": ("stage_route_monthly", "route_history", "foreign_stations"),
    "dim_date": ("stage_route_monthly", "disrupted_months"),
    "dim_delay_cause": ("delay_causes",),
}
MART_LOOKUPS = ("delay_causes", "foreign_stations", "disrupted_months")


def route_history(staged: DataFrame) -> DataFrame:
    """Return each route's surrogate key and date range. Service and direction are part of a route's natural key."""
    return summarize_entity_history(staged, ROUTE_COLUMNS).selectExpr(
        f"{ROUTE_KEY} AS route_key", "*"
    )


def unpivot_causes(
    df: DataFrame, id_columns: Sequence[str], causes: DataFrame, value_column: str
) -> DataFrame:
    """Unpivot the cause columns, drop null values and inner join the cause lookup."""
    unpivoted = melt(
        df, id_columns, SHARE_COLUMNS, "source_column", value_column
    ).filter(f"{value_column} IS NOT NULL")
    return unpivoted.join(prepare_lookup(causes), "source_column")


def unpivot_cause_shares(staged: DataFrame, causes: DataFrame) -> DataFrame:
    """Unpivot the cause shares so that cause can be used as a dimension. Zero shares are kept."""
    shares = unpivot_causes(
        staged, [*ROUTE_MONTH_COLUMNS, "trains_late_arrival"], causes, "cause_share_pct"
    )
    return shares.select(
        *ROUTE_MONTH_COLUMNS, "cause_key", "cause_share_pct", "trains_late_arrival"
    )


def with_minutes(staged: DataFrame) -> DataFrame:
    """Add total minutes for each average. Unlike averages, totals are additive across routes and months."""
    return with_columns(
        staged,
        **{
            minutes: f"{average} * {trains}"
            for average, (minutes, trains) in AVERAGES.items()
        },
    )


def with_countries(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``origin_country`` and ``destination_country``."""
    countries = prepare_lookup(stations.select("station", "country"))
    for endpoint in ("origin", "destination"):
        routes = lookup_with_default(
            routes,
            countries,
            f"{endpoint}_station",
            f"{endpoint}_country",
            literal(HOME_COUNTRY),
        )
    return routes


def with_disruption(months: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Add the month's ``disruption`` label. A month is disrupted if and only if the label is not null."""
    return months.join(
        prepare_lookup(disruptions.select("month_start", "disruption")),
        "month_start",
        "left",
    )


def fact_punctuality(staged: DataFrame) -> DataFrame:
    """Build the punctuality fact, with one row per staged row that has no null route columns."""
    return with_minutes(staged.filter(all_not_null(ROUTE_COLUMNS))).selectExpr(
        f"{PUNCTUALITY_KEY} AS punctuality_key",
        "month_start",
        f"{ROUTE_KEY} AS route_key",
        "trains_planned",
        "trains_cancelled",
        "trains_ran",
        "trains_late_arrival",
        "trains_ran - trains_late_arrival AS trains_on_time",
        *DELAY_BUCKETS,
        "trains_late_departure",
        *(minutes for minutes, _ in AVERAGES.values()),
        f"int({SHARE_COLUMNS[0]} IS NOT NULL) AS has_cause_data",
        "arrival_comment",
    )


def fact_delay_cause(staged: DataFrame, causes: DataFrame) -> DataFrame:
    """Build the delay cause fact: one share per cause and punctuality row, linked only by ``punctuality_key``.

    Late train counts are estimates because publishers do not specify the denominator of the shares.
    """
    keyed = with_column_no_inline(
        staged.filter(all_not_null(ROUTE_COLUMNS)), "punctuality_key", PUNCTUALITY_KEY
    )
    return unpivot_causes(
        keyed, ["punctuality_key", "trains_late_arrival"], causes, "cause_share_pct"
    ).selectExpr(
        "punctuality_key",
        "cause_key",
        "cause_share_pct",
        f"{allocate_by_percent('cause_share_pct', 'trains_late_arrival')} AS est_late_trains",
    )


def dim_route(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the route dimension from ``route_history``, adding labels, countries and a Paris endpoint flag."""
    return with_countries(routes, stations).selectExpr(
        "route_key",
        *ROUTE_COLUMNS,
        f"{route_label(*ENDPOINT_COLUMNS)} AS route_label",
        f"{route_pair(*ENDPOINT_COLUMNS)} AS route_pair",
        "origin_country",
        "destination_country",
        f"{touches_hub(*ENDPOINT_COLUMNS)} AS touches_paris",
        "first_month",
        "last_month",
        "months_available",
    )


def dim_date(staged: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Build the date dimension over the panel's full date range, at monthly grain to match the data."""
    return with_disruption(build_month_spine(staged), disruptions).selectExpr(
        "month_start",
        f"{year_of()} AS year",
        "bigint(month(month_start)) AS month",
        f"{month_label()} AS year_month",
        f"{month_name()} AS month_name_fr",
        f"{quarter_label()} AS quarter",
        f"{season_of()} AS season",
        "disruption",
        "int(disruption IS NOT NULL) AS is_disrupted",
    )


def dim_delay_cause(causes: DataFrame) -> DataFrame:
    """Build the delay cause dimension from the lookup, dropping its mapping to the staged columns."""
    return causes.drop("source_column")


def build_star_models(
    staged: DataFrame,
    delay_causes: DataFrame,
    foreign_stations: DataFrame,
    disrupted_months: DataFrame,
    store_routes: bool = False,
) -> dict[str, DataFrame]:
    """Return every lookup, model and mart by name. Most read ``staged``, so it should be materialized.

    With ``store_routes``, the route history is eagerly checkpointed for reuse and also supplies the date range.
    """
    routes, months = route_history(staged), staged
    if store_routes:
        routes = checkpoint(routes)
        months = routes.selectExpr(
            "explode(array(first_month, last_month)) AS month_start"
        )
    return {
        "delay_causes": delay_causes,
        "foreign_stations": foreign_stations,
        "disrupted_months": disrupted_months,
        "stage_route_monthly": staged,
        "route_history": routes,
        "delay_causes_long": unpivot_cause_shares(staged, delay_causes),
        "fact_punctuality": fact_punctuality(staged),
        "fact_delay_cause": fact_delay_cause(staged, delay_causes),
        "dim_route": dim_route(routes, foreign_stations),
        "dim_date": dim_date(months, disrupted_months),
        "dim_delay_cause": dim_delay_cause(delay_causes),
    }


def build_star_panel(
    fact: DataFrame, routes: DataFrame, staged: DataFrame
) -> DataFrame:
    """Build the metrics input by joining fact rows with a non-null month to their route's service and stations.

    A plain star join would duplicate rows when route keys collide. Those few rows are read from the staged
    panel instead, which still has their route columns.
    """
    flagged_routes = checkpoint(
        routes.selectExpr(
            "route_key",
            *ROUTE_COLUMNS,
            "count(*) OVER (PARTITION BY route_key) > 1 AS shared",
        )
    )
    route_counts = dict(flagged_routes.groupBy("shared").count().collect())
    unique_routes = broadcast_if_small(
        flagged_routes.filter("NOT shared"), route_counts.get(False, 0)
    )
    colliding_routes = broadcast_if_small(
        flagged_routes.filter("shared"), route_counts.get(True, 0)
    )

    staged_with_minutes = with_minutes(staged)
    columns = [
        column
        for column in staged_with_minutes.columns
        if column in (*ROUTE_COLUMNS, *fact.columns)
    ]
    panel = fact.join(unique_routes, "route_key").select(columns)
    if True in route_counts:
        panel = panel.unionByName(
            staged_with_minutes.join(
                colliding_routes, list(ROUTE_COLUMNS), "left_semi"
            ).select(columns)
        )
    return panel.filter("month_start IS NOT NULL")
