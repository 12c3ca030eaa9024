"""Incrementally refresh the punctuality fact table by rebuilding only the month partitions affected by new loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.functions.expressions import is_one_of, literal
from railtally.operators.relational import aggregate, with_columns
from railtally.plans.marts import fact_punctuality
from railtally.plans.staging import stage_routes, parse_route_keys
from railtally.sources.published import (
    NULL_MONTH_PARTITION,
    MonthlyTable,
    month_partition_expr,
)


def refresh_fact(table: MonthlyTable, raw_df: DataFrame) -> DataFrame:
    """Refresh the fact table from the raw route table, creating it if it does not exist.

    The table stores its latest load time as a high watermark. Any month with a row loaded after it, however old the
    month, is rebuilt from all of its versions; other partitions are left as they are. The new partitions and watermark
    are published atomically, so the refresh is idempotent and safe to restart.

    Returns one row per month with its row counts before and after, its train totals and a ``touched`` flag.
    """
    before_df = table.read() if table.version else None
    watermark = table.notes.get("loaded_through")
    new_rows_df = (
        raw_df.filter(f"_loaded_at > TIMESTAMP_NTZ {literal(watermark)}")
        if watermark
        else raw_df
    )
    with_month_df = with_columns(
        parse_route_keys(new_rows_df, carry=("_loaded_at",)),
        month=month_partition_expr("month_start"),
    )
    # Safe to collect: the result has only one row per month.
    last_load_by_month = dict(
        aggregate(with_month_df, ["month"], loaded_at="max(_loaded_at)").collect()
    )
    affected_months = sorted(last_load_by_month)

    if affected_months or before_df is None:
        new_watermark = max(last_load_by_month.values(), default=None)
        affected_df = (
            raw_df.filter(_month_predicate(affected_months)) if watermark else raw_df
        )
        fact_df = fact_punctuality(stage_routes(affected_df))
        table.replace_months(
            fact_df,
            "month_start",
            loaded_through=new_watermark and new_watermark.isoformat(sep=" "),
        )
    return _summarize_refresh(before_df, table.read(), affected_months)


def _month_predicate(months: list[str]) -> str:
    """Build a predicate on the raw date string, so it can be pushed down to skip Parquet row groups."""
    date_strings = {*months, *(month.replace("-0", "-") for month in months)} - {
        NULL_MONTH_PARTITION
    }
    return is_one_of("date", sorted(date_strings)) + (
        " OR date IS NULL" if NULL_MONTH_PARTITION in months else ""
    )


def _summarize_refresh(
    before_df: DataFrame | None, after_df: DataFrame, affected_months: list[str]
) -> DataFrame:
    tagged_df = after_df.selectExpr(
        "month_start", "true AS is_after", "trains_ran", "trains_late_arrival"
    )
    if before_df is not None:
        tagged_df = tagged_df.unionByName(
            before_df.selectExpr("month_start", "false AS is_after"),
            allowMissingColumns=True,
        )
    summary_df = aggregate(
        tagged_df,
        ["month_start"],
        rows_before="count_if(NOT is_after)",
        rows_after="count_if(is_after)",
        trains_ran="sum(trains_ran)",
        trains_late_arrival="sum(trains_late_arrival)",
    )
    return with_columns(
        summary_df,
        touched=is_one_of(month_partition_expr("month_start"), affected_months),
    )
