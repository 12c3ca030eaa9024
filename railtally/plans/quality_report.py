"""Raw table profiles and finding counts for each data-quality check, without listing individual findings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.functions.expressions import is_one_of, literal
from railtally.operators.audits import find_duplicate_keys, find_incomplete_histories
from railtally.operators.periods import find_missing_periods
from railtally.operators.relational import (
    aggregate,
    with_columns,
    create_local_df,
    union_all,
)
from railtally.plans import raw_checks
from railtally.plans.raw_checks import RawTables
from railtally.runtime import checkpoint
from railtally.schemas import FEEDS, INTERCITY, ROUTES, Feed


def profile_tables(
    tables: RawTables, date_counts: DataFrame | None = None
) -> DataFrame:
    """Return each table's row count, min and max date, and distinct date count. Dates are compared as strings.

    Pass the result of ``compute_counts_by_date`` as ``date_counts`` to avoid rescanning the tables.
    """
    if date_counts is None:
        rows = union_all(
            raw.selectExpr(f"{literal(name)} AS table_name", "date")
            for name, raw in tables.items()
        )
        date_counts = aggregate(rows, ["table_name", "date"], rows_of_date="count(*)")
    profiles = aggregate(
        date_counts,
        ["table_name"],
        row_count="sum(rows_of_date)",
        first_month="min(date)",
        last_month="max(date)",
        months="count(date)",
    )
    table_names = create_local_df(
        date_counts.sparkSession, [(name,) for name in tables], "table_name string"
    )
    return table_names.join(profiles, "table_name", "left").fillna(
        0, ["row_count", "months"]
    )


def _count_check_hits_by_date(raw: DataFrame, feed: Feed) -> DataFrame:
    """For each raw date string, count all rows and the rows matching each row-level or missing-month condition."""
    checks = raw_checks.get_feed_checks(
        feed, (*raw_checks.ROW_CHECKS, *raw_checks.MISSING_MONTH_CHECKS)
    )
    hits = ", ".join(
        f"{literal(check.name)}, count_if({check.condition})" for check in checks
    )
    by_date = aggregate(
        raw_checks.parse_numeric_columns(raw, feed),
        ["date"],
        rows_of_date="count(*)",
        hits=f"map({hits})",
    )
    return with_columns(by_date, table_name=literal(feed.name))


def compute_counts_by_date(tables: RawTables, name_changes: DataFrame) -> DataFrame:
    """Compute and checkpoint ``rows_of_date`` and the per-check ``hits`` for each table and raw date string."""
    flagged = {
        **tables,
        INTERCITY.name: raw_checks.with_retired_flags(
            tables[INTERCITY.name], name_changes
        ),
    }
    return checkpoint(
        union_all(
            _count_check_hits_by_date(flagged[name], feed)
            for name, feed in FEEDS.items()
        )
    )


def _build_findings(tables: RawTables, date_counts: DataFrame) -> list[DataFrame]:
    """Build DataFrames of table name, check name, finding count (``weight``) and missing month, where applicable."""

    def to_findings(
        df: DataFrame, labels: tuple[str, str], weight: str = "1L", month: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            *labels, f"{weight} AS weight", f"string({month}) AS missing_month"
        )

    def get_dates(feed: Feed) -> DataFrame:
        return date_counts.filter(f"table_name = {literal(feed.name)}")

    hits = date_counts.selectExpr("table_name", "explode(hits) AS (check_name, found)")
    is_row_check = is_one_of(
        "check_name", {check.name: None for check in raw_checks.ROW_CHECKS}
    )
    by_key = with_columns(
        raw_checks.count_route_key_findings(tables[ROUTES.name]),
        table_name=literal(ROUTES.name),
    )
    findings = [
        to_findings(df, ("table_name", "check_name"), "found")
        for df in (hits.filter(is_row_check), by_key)
    ]
    for check in raw_checks.MISSING_MONTH_CHECKS:
        gaps = find_missing_periods(
            get_dates(check.feed), "date", f"hits[{literal(check.name)}] > 0"
        )
        findings.append(to_findings(gaps, check.labels, month="missing_month"))
    for check in raw_checks.get_feed_checks(INTERCITY, raw_checks.DUPLICATE_KEY_CHECKS):
        findings.append(
            to_findings(
                find_duplicate_keys(tables[check.feed.name], check.feed.key),
                check.labels,
            )
        )
    for check in raw_checks.SHORT_HISTORY_CHECKS:
        incomplete = find_incomplete_histories(
            tables[check.feed.name], check.feed.entity, "date", get_dates(check.feed)
        )
        findings.append(to_findings(incomplete, check.labels))
    return findings


def count_findings(
    tables: RawTables, name_changes: DataFrame, date_counts: DataFrame | None = None
) -> DataFrame:
    """Return each check's finding count, recommended action and missing months, including checks with no findings.

    A table's row-level and missing-month checks share one scan in ``compute_counts_by_date``, whose result can be
    passed as ``date_counts``. Key checks read only the key columns.
    """
    date_counts = (
        compute_counts_by_date(tables, name_changes)
        if date_counts is None
        else date_counts
    )
    check_keys = ["table_name", "check_name"]
    counts = aggregate(
        union_all(_build_findings(tables, date_counts)),
        check_keys,
        affected="sum(weight)",
        examples="array_join(sort_array(collect_list(missing_month)), ', ')",
    )
    all_checks = create_local_df(
        counts.sparkSession,
        [
            (check.feed.name, check.name, check.action)
            for check in raw_checks.ALL_CHECKS
        ],
        "table_name string, check_name string, action string",
    )
    return all_checks.join(counts, check_keys, "left").selectExpr(
        *check_keys,
        "coalesce(affected, 0) AS affected",
        "action",
        "coalesce(examples, '') AS examples",
    )
