"""Deduplicate, parse and clean raw route rows into the staged panel used by all marts and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.functions.cleaning import (
    safe_subtract,
    null_if_below,
    nullify_unreported_shares,
    nullify_inconsistent_buckets,
)
from railtally.functions.expressions import all_not_null
from railtally.functions.parsing import (
    as_count,
    as_month,
    as_number,
    is_month,
    trimmed_or_null,
)
from railtally.operators.repeats import split_duplicate_candidates
from railtally.operators.versions import get_latest_records
from railtally.schemas import (
    ROUTE_COMMENT,
    ROUTE_COUNTS,
    ROUTE_DELAYS,
    ROUTE_JOURNEY,
    ROUTE_MONTH_COLUMNS,
    ROUTE_SHARES,
    ROUTES,
    SHARE_COLUMNS,
)

MAIN_COUNTS = (
    "trains_planned",
    "trains_cancelled",
    "trains_late_departure",
    "trains_late_arrival",
)
DELAY_BUCKETS = ("trains_late_15", "trains_late_30", "trains_late_60")
LATE_AVERAGES = ("avg_delay_late_departure", "avg_delay_late_arrival")

# In minutes. Trains can arrive slightly early on average, but values below this threshold are corrupt.
MIN_AVG_ARRIVAL_DELAY = -15

INVALID_MONTH = f"(date IS NOT NULL AND NOT {is_month('date')})"

TYPED_KEYS = {
    "month_start": as_month("date"),
    "service": "service",
    "origin_station": "trim(gare_depart)",
    "destination_station": "trim(gare_arrivee)",
}
TYPED_VALUES = {
    **{target: as_number(source) for source, target in ROUTE_JOURNEY.items()},
    **{target: as_count(source) for source, target in ROUTE_COUNTS.items()},
    **{
        target: as_number(source)
        for source, target in (ROUTE_DELAYS | ROUTE_SHARES).items()
    },
    "arrival_comment": trimmed_or_null(ROUTE_COMMENT),
}

# Cleaning rules and the columns each may set to null. Rules read the parsed values, never another rule's output.
BLANKING_RULES = {
    "negative_count": {column: null_if_below(column, 0) for column in MAIN_COUNTS},
    "buckets_not_nested": nullify_inconsistent_buckets(
        "trains_late_arrival", DELAY_BUCKETS
    ),
    "negative_late_average": {
        column: null_if_below(column, 0) for column in LATE_AVERAGES
    },
    "implausible_all_average": {
        "avg_delay_all_arrival": null_if_below(
            "avg_delay_all_arrival", MIN_AVG_ARRIVAL_DELAY
        )
    },
    "empty_shares": nullify_unreported_shares(SHARE_COLUMNS),
}
_CLEANING_EXPRS = {
    "trains_ran": safe_subtract("trains_planned", "trains_cancelled"),
    **{
        column: expr
        for rule in BLANKING_RULES.values()
        for column, expr in rule.items()
    },
}

STAGED_COLUMNS = (
    *ROUTE_MONTH_COLUMNS,
    *ROUTE_JOURNEY.values(),
    *MAIN_COUNTS,
    "trains_ran",
    *DELAY_BUCKETS,
    *ROUTE_DELAYS.values(),
    *SHARE_COLUMNS,
    "arrival_comment",
)


def _select_typed_columns(
    raw: DataFrame, carry: tuple[str, ...], column_exprs: dict[str, str]
) -> DataFrame:
    aliased_exprs = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    return raw.filter(f"NOT {INVALID_MONTH}").selectExpr(*carry, *aliased_exprs)


def find_invalid_month_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that parsing drops because their date is non-null but not a valid month."""
    return raw.filter(INVALID_MONTH)


def parse_route_keys(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse the month and route columns of each raw row whose date is null or a valid month."""
    return _select_typed_columns(raw, carry, TYPED_KEYS)


def parse_routes(raw: DataFrame, carry: tuple[str, ...] = ("_row_hash",)) -> DataFrame:
    """Select the ``carry`` columns, then the renamed and cast route columns. Null dates are kept as null months."""
    return _select_typed_columns(raw, carry, TYPED_KEYS | TYPED_VALUES)


def clean_routes(
    typed: DataFrame, carry: tuple[str, ...] = ("_row_hash",)
) -> DataFrame:
    """Set invalid values to null and derive ``trains_ran``. No rows are dropped."""
    return typed.selectExpr(
        *carry,
        *(f"{_CLEANING_EXPRS.get(name, name)} AS {name}" for name in STAGED_COLUMNS),
    )


def stage_routes(raw: DataFrame) -> DataFrame:
    """Build the staged panel, keeping the ``_row_hash`` of each source row.

    Deduplication uses the raw key strings, so 'A' and 'A ' are both kept and share a key after trimming. It requires
    one shuffle, pruned to the columns used downstream.
    """
    return clean_routes(parse_routes(get_latest_records(raw, ROUTES.key)))


def stage_routes_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``stage_routes`` as two DataFrames, for jobs that write every column.

    The first holds rows whose parsed month and route are unique in the raw data. They have no revisions or
    duplicates, so they are staged without a shuffle. Only the second DataFrame is shuffled.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        raw, TYPED_KEYS.values()
    )
    return clean_routes(parse_routes(unique_rows)), stage_routes(duplicate_candidates)


def stage_keys(raw: DataFrame) -> DataFrame:
    """Return the month and route of every staged row. All versions of a row share them, so ``distinct`` is enough."""
    return parse_route_keys(raw.select(*ROUTES.key).distinct())


def filter_complete_keys(raw: DataFrame) -> DataFrame:
    """Keep the raw rows with a valid month and non-null route columns."""
    return raw.filter(f"{is_month('date')} AND {all_not_null(ROUTES.entity)}")


def build_route_panel(raw: DataFrame) -> DataFrame:
    """Stage the rows with a valid month and a complete route key. Metrics are computed from this panel."""
    return stage_routes(filter_complete_keys(raw))
