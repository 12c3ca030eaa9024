"""The 40 data quality tests for a build: 17 on upstream models and 23 on the marts."""

from __future__ import annotations

from railtally.operators.constraints import (
    WHOLE_ROW,
    Constraint,
    expect_not_null,
    expect_parent,
    expect_primary_key,
    expect_range,
    expect_shares_total,
    expect_unique_combination,
    expect_values,
)
from railtally.plans.staging import MIN_AVG_ARRIVAL_DELAY
from railtally.schemas import CAUSE_KEYS, ROUTE_MONTH_COLUMNS, SERVICES

# Allowed deviation of a row's cause share total from 100, in points, and the number of known violations that only warn.
SHARE_TOLERANCE = 0.5
MAX_SHARE_TOTAL_WARNINGS = 5

# Counting more late trains than trains that ran would understate the punctuality rate.
LATE_EXCEEDS_RAN = "trains_late_arrival > coalesce(trains_ran, 0)"

STAGING_TESTS = (
    expect_unique_combination("stage_route_monthly", ROUTE_MONTH_COLUMNS),
    expect_not_null("stage_route_monthly", "month_start"),
    expect_not_null("stage_route_monthly", "origin_station"),
    expect_not_null("stage_route_monthly", "destination_station"),
    expect_values("stage_route_monthly", "service", SERVICES),
    expect_range("stage_route_monthly", "trains_ran", low=0),
    expect_range(
        "stage_route_monthly", "avg_delay_all_arrival", low=MIN_AVG_ARRIVAL_DELAY
    ),
    Constraint(
        "stage_route_monthly",
        "late_within_ran",
        WHOLE_ROW,
        fails_where=LATE_EXCEEDS_RAN,
    ),
    expect_unique_combination(
        "delay_causes_long",
        (*ROUTE_MONTH_COLUMNS, "cause_key"),
        last_is_usually=CAUSE_KEYS,
    ),
    *expect_primary_key("route_history", "route_key"),
    *expect_primary_key("delay_causes", "cause_key"),
    *expect_primary_key("foreign_stations", "station"),
    *expect_primary_key("disrupted_months", "month_start"),
)

CAUSE_SHARE_TOTAL_TEST = expect_shares_total(
    "fact_delay_cause",
    "punctuality_key",
    "cause_share_pct",
    SHARE_TOLERANCE,
    warn_up_to=MAX_SHARE_TOTAL_WARNINGS,
)

MART_TESTS = (
    *expect_primary_key("fact_punctuality", "punctuality_key"),
    expect_not_null("fact_punctuality", "month_start"),
    expect_not_null("fact_punctuality", "route_key"),
    expect_not_null("fact_punctuality", "trains_planned"),
    expect_parent("fact_punctuality", "month_start", "dim_date", few_values=True),
    expect_parent("fact_punctuality", "route_key", "dim_route"),
    expect_range("fact_punctuality", "trains_planned", low=0),
    expect_range("fact_punctuality", "trains_on_time", low=0),
    expect_unique_combination(
        "fact_delay_cause", ("punctuality_key", "cause_key"), last_is_usually=CAUSE_KEYS
    ),
    expect_not_null("fact_delay_cause", "punctuality_key"),
    expect_not_null("fact_delay_cause", "cause_key"),
    expect_parent("fact_delay_cause", "punctuality_key", "fact_punctuality"),
    expect_parent("fact_delay_cause", "cause_key", "dim_delay_cause", few_values=True),
    expect_range("fact_delay_cause", "cause_share_pct", low=0, high=100),
    CAUSE_SHARE_TOTAL_TEST,
    *expect_primary_key("dim_route", "route_key"),
    expect_values("dim_route", "service", SERVICES),
    *expect_primary_key("dim_date", "month_start"),
    *expect_primary_key("dim_delay_cause", "cause_key"),
)
