"""Delay cause analysis: estimates from published cause shares, and incidents extracted from comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtally.functions.measures import allocate_by_percent
from railtally.functions.parsing import is_finite
from railtally.functions.routes import ENDPOINT_COLUMNS
from railtally.operators.relational import aggregate, with_columns
from railtally.operators.versions import get_first_records
from railtally.plans.marts import unpivot_causes
from railtally.schemas import ROUTE_COLUMNS, ROUTE_MONTH_COLUMNS, SHARE_COLUMNS


def cause_mix(
    panel_df: DataFrame, causes_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute ``est_late_trains``, the group's ``est_total`` and ``est_share`` for each service, group and cause.

    Rows are weighted by late arrivals. The six share columns are aggregated before unpivoting.
    """
    group_keys = ["service", *group_by]
    sum_exprs = {
        share: f"sum({allocate_by_percent(share, 'trains_late_arrival')})"
        for share in SHARE_COLUMNS
    }
    return with_cause_shares(
        unpivot_causes(
            aggregate(panel_df, group_keys, **sum_exprs),
            group_keys,
            causes_df,
            "est_late_trains",
        ),
        group_keys,
    )


def with_cause_shares(estimates_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add the group's ``est_total`` and each cause's ``est_share`` of it. Expects one row per group and cause."""
    totals_df = with_columns(
        estimates_df,
        est_total=f"sum(est_late_trains) OVER (PARTITION BY {', '.join(group_keys)})",
    )
    return with_columns(totals_df, est_share="try_divide(est_late_trains, est_total)")


def find_dominant_causes(panel_df: DataFrame, causes_df: DataFrame) -> DataFrame:
    """Return the cause with the most estimated late trains per route, breaking ties by the lookup's sort order."""
    order_by = ["round(est_late_trains, 6) DESC", "sort_order NULLS LAST", "cause_key"]
    top_causes_df = get_first_records(
        cause_mix(panel_df, causes_df, ENDPOINT_COLUMNS), ROUTE_COLUMNS, order_by
    )
    valid_df = top_causes_df.filter(f"est_total > 0 AND {is_finite('est_total')}")
    return valid_df.select(*ROUTE_COLUMNS, "cause_key", "est_late_trains", "est_share")


def summarize_incidents(panel_df: DataFrame) -> DataFrame:
    """Count the routes citing each arrival comment line and sum their late trains, by service and month."""
    lines_expr = r"array_distinct(transform(split(arrival_comment, r'[\r\n]'), line -> trim(line)))"
    incidents_df = panel_df.selectExpr(
        *ROUTE_MONTH_COLUMNS,
        "trains_late_arrival",
        f"explode({lines_expr}) AS incident",
    )
    return aggregate(
        incidents_df.filter("incident <> ''"),
        ["service", "month_start", "incident"],
        routes=f"count(DISTINCT {', '.join(ENDPOINT_COLUMNS)})",
        trains_late_arrival="sum(trains_late_arrival)",
    )
