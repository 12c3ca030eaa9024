"""Warehouse maintenance: stale datasets, station name variants and the rename list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from railtally.functions.calendar import month_index
from railtally.functions.expressions import literal
from railtally.functions.keys import dataset_of
from railtally.functions.parsing import as_month
from railtally.operators.relational import aggregate, with_columns, union_all
from railtally.runtime import broadcast_if_small, checkpoint
from railtally.schemas import INTERCITY, ROUTES


def dataset_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's latest month, last insert time and lag in months behind the latest month in its table.

    This detects publishers that keep serving a stale export, which does not fail any load or data-quality check.
    """
    rows = union_all(
        raw.selectExpr(
            f"{literal(name)} AS table_name",
            f"{dataset_of()} AS dataset_id",
            "date",
            "_loaded_at",
        )
        for name, raw in tables.items()
    )
    datasets = aggregate(
        rows,
        ["table_name", "dataset_id"],
        last_month=f"max({as_month('date')})",
        last_added_at="max(_loaded_at)",
    )
    datasets = checkpoint(datasets)
    latest_months = broadcast_if_small(
        aggregate(datasets, ["table_name"], newest_month="max(last_month)"), len(tables)
    )
    lag_expr = f"{month_index('newest_month')} - {month_index('last_month')}"
    return with_columns(
        datasets.join(latest_months, "table_name"), months_behind=lag_expr
    ).drop("newest_month")


def find_station_name_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find station names that differ from a more common one only in case or spacing, splitting a route's history."""
    station_names = union_all(
        tables[feed.name].selectExpr(
            f"explode(array({', '.join(feed.entity[-2:])})) AS spelling"
        )
        for feed in (ROUTES, INTERCITY)
    )
    spelling_counts = aggregate(
        station_names.filter("spelling IS NOT NULL"), ["spelling"], mentions="count(*)"
    )
    normalised_name = "upper(trim(regexp_replace(spelling, ' +', ' ')))"
    window = f"OVER (PARTITION BY {normalised_name} ORDER BY mentions DESC, spelling)"
    with_usual_spelling = with_columns(
        spelling_counts,
        usual_spelling=f"first(spelling) {window}",
        usual_mentions=f"first(mentions) {window}",
    )
    return with_usual_spelling.filter("spelling <> usual_spelling")
