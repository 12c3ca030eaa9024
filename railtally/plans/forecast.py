"""Baseline forecast: predict next month's punctuality as the rate over a route's last three undisrupted months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.functions.expressions import all_not_null
from railtally.functions.measures import on_time_rate, sum_where, weighted_mean
from railtally.operators.relational import aggregate, with_columns
from railtally.plans.metrics import ROUTE_MONTH_WINDOW, aggregate_route_months
from railtally.runtime import prepare_lookup
from railtally.schemas import ROUTE_COLUMNS

RECENT_MONTHS = 3


def build_observations(panel: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Build the forecast input: ``ran`` and ``late`` for each route and undisrupted month in which trains ran."""
    has_counts = all_not_null(["trains_ran", "trains_late_arrival"])
    undisrupted = panel.join(
        prepare_lookup(disruptions.filter("disruption IS NOT NULL")),
        "month_start",
        "left_anti",
    )
    monthly = aggregate_route_months(
        undisrupted,
        ran=sum_where(has_counts, "trains_ran"),
        late=sum_where(has_counts, "trains_late_arrival"),
    )
    return monthly.filter("ran > 0")


def get_forecast_month(panel: DataFrame) -> DataFrame:
    """Return a single row with ``target_month``, the month after the panel's latest."""
    return aggregate(panel, [], target_month="add_months(max(month_start), 1)")


def trailing_sum(value: str, lookback_months: int | None = None) -> str:
    """Return a window sum over a route's previous ``lookback_months`` observations (default: all), skipping gaps."""
    return f"sum({value}) OVER ({ROUTE_MONTH_WINDOW} ROWS BETWEEN {lookback_months or 'UNBOUNDED'} PRECEDING AND 1 PRECEDING)"


def baseline_forecast_expr(lookback_months: int = RECENT_MONTHS) -> str:
    """Return a window expression for each observation's baseline forecast, which is null for a route's first."""
    return on_time_rate(
        trailing_sum("late", lookback_months), trailing_sum("ran", lookback_months)
    )


def forecast_baseline(
    observations: DataFrame, target: DataFrame, lookback_months: int = RECENT_MONTHS
) -> DataFrame:
    """Forecast every observed route, even with sparse or stale history. ``target`` is from ``get_forecast_month``."""
    recent = with_columns(
        observations, age=f"row_number() OVER ({ROUTE_MONTH_WINDOW} DESC)"
    ).filter(f"age <= {lookback_months}")
    forecasts = aggregate(
        recent,
        ROUTE_COLUMNS,
        forecast_rate=on_time_rate("sum(late)", "sum(ran)"),
        months_used="int(count(*))",
        last_month_used="max(month_start)",
    )
    return forecasts.select(
        *ROUTE_COLUMNS,
        target.scalar().alias("target_month"),
        "forecast_rate",
        "months_used",
        "last_month_used",
    )


def backtest(
    observations: DataFrame, lookback_months: int = RECENT_MONTHS
) -> DataFrame:
    """Compute the baseline's walk-forward MAE and bias by service and month, weighted by train count."""
    errors = with_columns(
        observations,
        error=f"{baseline_forecast_expr(lookback_months)} - {on_time_rate('late', 'ran')}",
    )
    return aggregate(
        errors.filter("error IS NOT NULL"),
        ["service", "month_start"],
        routes="count(*)",
        trains_ran="sum(ran)",
        mean_abs_error=weighted_mean("abs(error)", "ran"),
        bias=weighted_mean("error", "ran"),
    )
