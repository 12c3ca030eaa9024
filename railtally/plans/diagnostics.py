"""Build diagnostics: the impact of cleaning rules and the rows that cause build test failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from railtally.functions.calendar import year_of
from railtally.functions.cleaning import outside_percent_range
from railtally.functions.expressions import (
    all_of,
    all_not_null,
    any_of,
    is_one_of,
    matching_labels,
    literal,
    total,
)
from railtally.functions.measures import allocate_by_percent
from railtally.functions.routes import ENDPOINT_COLUMNS
from railtally.operators.audits import find_orphan_keys
from railtally.operators.periods import build_month_spine
from railtally.operators.relational import (
    SORT_HASH,
    aggregate,
    with_columns,
    filter_without_pushdown,
    melt,
    union_all,
    with_sort_hash,
)
from railtally.operators.versions import get_latest_records, filter_loaded_before
from railtally.plans.build_tests import LATE_EXCEEDS_RAN, SHARE_TOLERANCE
from railtally.plans.marts import ROUTE_KEY, route_history
from railtally.plans.staging import (
    BLANKING_RULES,
    INVALID_MONTH,
    TYPED_VALUES,
    parse_route_keys,
)
from railtally.runtime import broadcast_if_small, checkpoint
from railtally.schemas import (
    ROUTE_COLUMNS,
    ROUTE_MONTH_COLUMNS,
    ROUTES,
    SERVICES,
    SHARE_COLUMNS,
)

# Conditions that quarantine a staged row. ``copies`` is the number of staged rows with the same key.
QUARANTINE_REASONS = {
    "null_key": f"NOT {all_not_null(['month_start', *ENDPOINT_COLUMNS])}",
    "unknown_service": f"NOT {is_one_of('service', SERVICES)}",
    "repeated_key": "copies > 1",
    "no_planned": "trains_planned IS NULL",
    "late_over_ran": LATE_EXCEEDS_RAN,
    "share_range": any_of(map(outside_percent_range, SHARE_COLUMNS)),
    "share_total": f"abs({total(SHARE_COLUMNS)} - 100) > {SHARE_TOLERANCE}",
}
IS_VALID_ROW = "size(reasons) = 0"
_COLLISION_REASONS = "array('route_key_collision')"

# A share matches a denominator if the implied train count is within this tolerance of an integer.
WHOLE_TRAIN_TOLERANCE = 0.01


def find_late_exceeding_ran(staged: DataFrame) -> DataFrame:
    """Return staged rows with more late trains than trains known to have run."""
    counts = staged.select(
        "_row_hash", *ROUTE_MONTH_COLUMNS, "trains_late_arrival", "trains_ran"
    )
    return filter_without_pushdown(counts, LATE_EXCEEDS_RAN)


def _with_key_counts(staged: DataFrame) -> DataFrame:
    """Add ``copies``, the row count per key. Revisions are already deduplicated, so this counts spelling variants."""
    hashed, partition_columns = with_sort_hash(staged, ROUTE_MONTH_COLUMNS)
    return with_columns(
        hashed, copies=f"count(*) OVER (PARTITION BY {', '.join(partition_columns)})"
    ).drop(SORT_HASH)


def find_staged_key_collisions(staged: DataFrame) -> DataFrame:
    """Return duplicate staged keys with the hashes of their raw rows."""
    duplicates = _with_key_counts(staged).filter("copies > 1")
    return aggregate(
        duplicates,
        [*ROUTE_MONTH_COLUMNS, "copies"],
        row_hashes="sort_array(collect_list(_row_hash))",
    )


def find_route_key_collisions(routes: DataFrame) -> DataFrame:
    """Return ``route_history`` rows that share a surrogate key with another route."""
    key_count_expr = "count(*) OVER (PARTITION BY route_key) AS routes_sharing"
    return routes.selectExpr(
        "route_key", *ROUTE_COLUMNS, "months_available", key_count_expr
    ).filter("routes_sharing > 1")


def find_orphan_facts(raw: DataFrame, dimensions_built_at: str) -> DataFrame:
    """Return month and route keys in the current fact that are missing from dimensions built at an earlier time."""
    first_loads = aggregate(raw, ROUTES.key, _loaded_at="min(_loaded_at)")
    keys = checkpoint(parse_route_keys(first_loads, carry=("_loaded_at",)))
    keys_at_build = filter_loaded_before(keys, dimensions_built_at)
    fact = keys.filter(all_not_null(ROUTE_COLUMNS)).selectExpr(
        "month_start", f"{ROUTE_KEY} AS route_key"
    )
    dimensions = {
        "month_start": build_month_spine(keys_at_build),
        "route_key": route_history(keys_at_build),
    }
    return union_all(
        find_orphan_keys(fact, dimension, column).selectExpr(
            f"{literal(column)} AS column_name",
            f"string({column}) AS missing_value",
            "row_count AS fact_rows",
        )
        for column, dimension in dimensions.items()
    )


def with_quarantine_reasons(
    staged: DataFrame, keys_are_unique: bool = False
) -> DataFrame:
    """Add ``reasons``, an array of the row's build test violations that is empty for valid rows.

    Set ``keys_are_unique`` to skip the shuffle needed to count duplicates when keys are known to be unique.
    """
    counted = (
        with_columns(staged, copies="1")
        if keys_are_unique
        else _with_key_counts(staged)
    )
    return with_columns(counted, reasons=matching_labels(QUARANTINE_REASONS)).drop(
        "copies"
    )


def with_collision_reason(validated: DataFrame) -> DataFrame:
    """Flag otherwise valid rows with 'route_key_collision' if their route shares a key with another valid route."""
    routes = route_history(filter_without_pushdown(validated, IS_VALID_ROW))
    colliding_keys = (
        find_route_key_collisions(routes)
        .selectExpr("route_key AS shared_key")
        .distinct()
    )
    joined = validated.join(
        broadcast_if_small(checkpoint(colliding_keys)),
        expr(f"{ROUTE_KEY} = shared_key"),
        "left",
    )
    reasons = (
        f"IF({IS_VALID_ROW} AND shared_key IS NOT NULL, {_COLLISION_REASONS}, reasons)"
    )
    return with_columns(joined, reasons=reasons).drop("shared_key")


def explain_quarantined_rows(quarantined: DataFrame) -> DataFrame:
    """Add ``reasons`` to quarantined rows with unique keys, defaulting to a route key collision if no check fails."""
    validated = with_quarantine_reasons(quarantined, keys_are_unique=True)
    return with_columns(
        validated, reasons=f"IF({IS_VALID_ROW}, {_COLLISION_REASONS}, reasons)"
    )


def measure_cleaning_impact(raw: DataFrame) -> DataFrame:
    """Count the rows that each staging rule drops or changes. A row can count under several rules."""
    rule_conditions = {
        "cancelled_over_planned": "trains_cancelled > trains_planned",
        **{
            rule: any_of(
                f"{column} IS NOT NULL AND {cleaned} IS NULL"
                for column, cleaned in columns.items()
            )
            for rule, columns in BLANKING_RULES.items()
        },
    }
    latest = with_columns(
        get_latest_records(raw, ROUTES.key), is_invalid=INVALID_MONTH, **TYPED_VALUES
    )
    counts = aggregate(
        latest,
        [],
        current_rows="count(*)",
        invalid_month="count_if(is_invalid)",
        **{
            rule: f"count_if(NOT is_invalid AND {condition})"
            for rule, condition in rule_conditions.items()
        },
    )
    counts = counts.withColumn(
        "superseded_version",
        raw.selectExpr("count(*)").scalar() - counts["current_rows"],
    )
    return melt(
        counts,
        [],
        ["superseded_version", "invalid_month", *rule_conditions],
        "rule",
        "rows_affected",
    )


def measure_cause_denominator_match(panel: DataFrame) -> DataFrame:
    """Measure how often all six cause shares of late arrivals give integer train counts, by service and year."""
    implied_counts = [
        allocate_by_percent(share, "trains_late_arrival") for share in SHARE_COLUMNS
    ]
    all_integers = all_of(
        f"abs({count} - rint({count})) < {WHOLE_TRAIN_TOLERANCE}"
        for count in implied_counts
    )
    testable = filter_without_pushdown(
        panel, f"{all_not_null(SHARE_COLUMNS)} AND trains_late_arrival > 0"
    )
    yearly = with_columns(testable, year=year_of())
    counts = aggregate(
        yearly,
        ["service", "year"],
        rows_tested="count(*)",
        rows_matching=f"count_if({all_integers})",
    )
    return with_columns(counts, match_rate="rows_matching / rows_tested")
