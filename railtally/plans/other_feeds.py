"""Transformations for the intercity, regional, suburban and official feeds, which publish precomputed rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from railtally.functions.calendar import year_of
from railtally.functions.cleaning import nullify_undefined_rate, outside_percent_range
from railtally.functions.expressions import literal, only_if
from railtally.functions.parsing import as_count, as_month, as_number, is_month
from railtally.operators.relational import (
    aggregate,
    with_columns,
    filter_without_pushdown,
    melt,
    union_all,
)
from railtally.operators.renames import canonicalise_names
from railtally.operators.versions import latest_file_rows, get_latest_records
from railtally.plans.metrics import compute_punctuality
from railtally.schemas import AXES, INTERCITY, LINES, NATIONAL, REGIONS, Feed


def _parse_valid_months(raw: DataFrame) -> DataFrame:
    return with_columns(raw.filter(is_month("date")), month_start=as_month("date"))


def clean_intercity(raw: DataFrame, name_changes: DataFrame) -> DataFrame:
    """Parse the latest intercity rows, canonicalise station names and set the rate to null where no train ran."""
    typed = _parse_valid_months(latest_file_rows(raw, INTERCITY.key)).selectExpr(
        "_row_hash",
        "month_start",
        "trim(depart) AS origin_station",
        "trim(arrivee) AS destination_station",
        f"{as_count('nombre_de_trains_ayant_circule')} AS trains_ran",
        f"{as_number('taux_de_regularite')} AS regularity_pct",
    )
    renamed = canonicalise_names(
        typed, ["origin_station", "destination_station"], name_changes, "station"
    )
    return with_columns(
        renamed, regularity_pct=nullify_undefined_rate("regularity_pct", "trains_ran")
    )


def compute_region_trend(raw: DataFrame, name_changes: DataFrame) -> DataFrame:
    """Compute yearly train-weighted regularity for each canonical region name.

    Rows are pre-aggregated so that the name lookup runs once per published name and year. Each year's months are
    stored as a bitmask, so distinct months can be counted for merged regions without rescanning the rows.
    """
    typed = _parse_valid_months(
        get_latest_records(raw.filter("region IS NOT NULL"), REGIONS.key)
    ).selectExpr(
        "trim(region) AS region",
        f"{year_of()} AS year",
        "month_start",
        f"{as_count('nombre_de_trains_ayant_circule')} AS ran",
        f"{as_number('taux_de_regularite')} AS rate",
    )
    yearly_totals = aggregate(
        filter_without_pushdown(
            typed, f"ran > 0 AND NOT {outside_percent_range('rate')}"
        ),
        ["region", "year"],
        month_bits="bit_or(shiftleft(1, month(month_start)))",
        trains="sum(ran)",
        points="sum(rate * ran)",
    )
    return aggregate(
        canonicalise_names(yearly_totals, ["region"], name_changes, "region"),
        ["region", "year"],
        source_names="count(*)",
        months="bigint(bit_count(bit_or(month_bits)))",
        trains_ran="sum(trains)",
        regularity_pct="sum(points) / sum(trains)",
    )


def _unpivot_current_rates(raw: DataFrame, feed: Feed) -> DataFrame:
    entity = feed.entity[0] if feed.entity else "string(NULL)"
    latest = _parse_valid_months(get_latest_records(raw, feed.key))
    id_exprs = [
        f"{literal(feed.name)} AS table_name",
        "_row_hash",
        f"{entity} AS entity",
        "month_start",
    ]
    return melt(latest, id_exprs, feed.rates, "indicator", "rate_text")


def build_rate_panel(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the latest rates of the regional, suburban, axis and national feeds into one long-format table.

    Invalid percentages are set to null; their rows are kept.
    """
    unpivoted = union_all(
        _unpivot_current_rates(tables[feed.name], feed)
        for feed in (REGIONS, LINES, AXES, NATIONAL)
    )
    valid_rate = only_if(f"NOT {outside_percent_range('rate')}", "rate")
    return with_columns(unpivoted, rate=as_number("rate_text")).selectExpr(
        "table_name",
        "_row_hash",
        "indicator",
        "entity",
        "month_start",
        f"{valid_rate} AS rate_pct",
    )


def reconcile_with_official(panel: DataFrame, national: DataFrame) -> DataFrame:
    """Compare National punctuality, in percent, with the official composite indicator, which is defined differently."""
    computed = compute_punctuality(
        panel.filter("service = 'National'"), ["month_start"]
    )
    official = get_latest_records(
        _parse_valid_months(national), ["month_start"]
    ).selectExpr("month_start", f"{as_number('regularite_composite')} AS official_pct")
    return computed.join(official, "month_start", "left").selectExpr(
        "month_start",
        "100 * punctuality_rate AS computed_pct",
        "official_pct",
        "100 * punctuality_rate - official_pct AS gap_points",
    )
