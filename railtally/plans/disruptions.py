"""Detect months disrupted by strikes, floods or other events, and compute trends with and without them.

Each function first aggregates the panel to one row per service and month, so windows and joins stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.functions.expressions import literal, only_if
from railtally.functions.measures import on_time_rate, sum_where
from railtally.operators.relational import aggregate, with_columns
from railtally.plans.marts import with_disruption
from railtally.plans.metrics import compute_punctuality, with_year

# A month is detected as disrupted when its planned trains fall below this fraction of the last normal month's.
BASELINE_MONTH = "2020-02-01"
DISRUPTION_THRESHOLD = 0.75


def detect_disrupted_months(
    panel: DataFrame,
    disruptions: DataFrame,
    service: str = "National",
    baseline_month: str = BASELINE_MONTH,
    threshold: float = DISRUPTION_THRESHOLD,
) -> DataFrame:
    """Compare a service's monthly planned trains with a baseline month; flag detected and manually listed disruptions."""
    monthly = aggregate(
        panel.filter(f"service = {literal(service)}"),
        ["service", "month_start"],
        trains_planned="sum(trains_planned)",
    ).filter("trains_planned IS NOT NULL")
    baseline_trains = only_if(
        f"month_start = DATE {literal(baseline_month)}", "trains_planned"
    )
    with_baseline = with_columns(
        monthly, baseline=f"max({baseline_trains}) OVER (PARTITION BY service)"
    )
    return with_disruption(with_baseline, disruptions).selectExpr(
        "month_start",
        "trains_planned",
        "try_divide(trains_planned, baseline) AS baseline_ratio",
        f"coalesce(trains_planned < {threshold} * baseline, false) AS detected",
        "disruption IS NOT NULL AS listed",
    )


def undisrupted_trend(panel: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Compute yearly punctuality per service, both including and excluding disrupted months."""
    monthly = with_year(
        with_disruption(compute_punctuality(panel, ["month_start"]), disruptions)
    )
    is_undisrupted = "disruption IS NULL"
    return aggregate(
        monthly,
        ["service", "year"],
        months="count(*)",
        months_disrupted="count(disruption)",
        rate_all=on_time_rate("sum(trains_late_arrival)", "sum(trains_ran)"),
        rate_undisrupted=on_time_rate(
            sum_where(is_undisrupted, "trains_late_arrival"),
            sum_where(is_undisrupted, "trains_ran"),
        ),
    )


def disruption_impact(panel: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Compare each disrupted month with the same calendar month in all years when it was undisrupted."""
    monthly = with_disruption(compute_punctuality(panel, ["month_start"]), disruptions)
    is_normal = "disruption IS NULL AND punctuality_rate IS NOT NULL"
    calendar_month_window = "OVER (PARTITION BY service, month(month_start))"
    with_baseline = with_columns(
        monthly,
        normal_months=f"count_if({is_normal}) {calendar_month_window}",
        normal_ran=f"{sum_where(is_normal, 'trains_ran')} {calendar_month_window}",
        normal_late=f"{sum_where(is_normal, 'trains_late_arrival')} {calendar_month_window}",
    )
    return with_baseline.filter("disruption IS NOT NULL").selectExpr(
        "service",
        "month_start",
        "disruption",
        "trains_ran",
        "punctuality_rate",
        "normal_months",
        "try_divide(normal_ran, normal_months) AS normal_trains_ran",
        f"{on_time_rate('normal_late', 'normal_ran')} AS normal_rate",
    )
