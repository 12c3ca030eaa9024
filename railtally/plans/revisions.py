"""Publication lag and restatements of previously published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.functions.calendar import month_index
from railtally.functions.expressions import literal
from railtally.functions.measures import on_time_rate, sum_where
from railtally.functions.parsing import is_month
from railtally.operators.relational import aggregate, with_columns, explode_rows
from railtally.operators.versions import get_latest_records
from railtally.plans.staging import clean_routes, parse_routes, filter_complete_keys
from railtally.schemas import ROUTES, Feed


def publication_lag(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count first loads and revisions by the lag, in calendar months, between reporting month and load time.

    A key's first version has the earliest load time and all others are revisions, so the counts can be derived by
    aggregation without sorting each key's versions.
    """
    lag_expr = f"{month_index('_loaded_at')} - {month_index('try_cast(date AS date)')}"
    row_lags = raw.filter(is_month("date")).selectExpr(
        *feed.key, f"{lag_expr} AS lag_months"
    )
    first_loads = aggregate(
        row_lags, feed.key, lag_months="min(lag_months)"
    ).selectExpr("lag_months", "true AS is_first")
    counts_by_lag = aggregate(
        row_lags.selectExpr("lag_months", "false AS is_first").unionByName(first_loads),
        ["lag_months"],
        versions="count_if(NOT is_first)",
        firsts="count_if(is_first)",
    )
    counts_by_kind = explode_rows(
        counts_by_lag,
        ["lag_months"],
        [
            {"kind": "'first'", "row_count": "firsts"},
            {"kind": "'revision'", "row_count": "versions - firsts"},
        ],
    )
    running_sum = "sum(row_count) OVER (PARTITION BY kind ORDER BY lag_months)"
    return counts_by_kind.filter("row_count > 0").selectExpr(
        "kind",
        "lag_months",
        "row_count",
        f"{running_sum} / sum(row_count) OVER (PARTITION BY kind) AS cumulative_share",
    )


def compare_restated_punctuality(raw: DataFrame, as_of: str) -> DataFrame:
    """Compare monthly punctuality from the rows loaded strictly before ``as_of`` with the current figures.

    A single pass keeps each key's latest version before the cutoff and its latest version at or after it. The former
    was current at the cutoff, and the later of the two is current now.
    """
    versions = with_columns(
        filter_complete_keys(raw),
        was_current=f"_loaded_at < TIMESTAMP_NTZ {literal(as_of)}",
    )
    candidates = get_latest_records(versions, [*ROUTES.key, "was_current"])
    flagged = with_columns(
        candidates,
        is_current=f"NOT was_current OR count(*) OVER (PARTITION BY {', '.join(ROUTES.key)}) = 1",
    )
    flag_columns = ("was_current", "is_current")
    monthly_totals = aggregate(
        clean_routes(parse_routes(flagged, flag_columns), flag_columns),
        ["service", "month_start"],
        existed="bool_or(was_current)",
        ran_then=sum_where("was_current", "trains_ran"),
        late_then=sum_where("was_current", "trains_late_arrival"),
        ran_now=sum_where("is_current", "trains_ran"),
        late_now=sum_where("is_current", "trains_late_arrival"),
    )
    is_unchanged = "ran_then <=> ran_now AND late_then <=> late_now"
    return monthly_totals.selectExpr(
        "service",
        "month_start",
        "ran_then",
        "late_then",
        f"{on_time_rate('late_then', 'ran_then')} AS rate_then",
        "ran_now",
        "late_now",
        f"{on_time_rate('late_now', 'ran_now')} AS rate_now",
        f"CASE WHEN NOT existed THEN 'new' WHEN {is_unchanged} THEN 'unchanged' ELSE 'restated' END AS status",
    )
