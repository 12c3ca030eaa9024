"""The 29 data-quality checks on the raw tables. They see every stored version of a row, as it was published."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from railtally.functions.cleaning import outside_percent_range
from railtally.functions.expressions import (
    all_not_null,
    any_of,
    matching_labels,
    literal,
    only_if,
    total,
)
from railtally.functions.parsing import as_number
from railtally.operators.audits import (
    find_duplicate_keys,
    find_incomplete_histories,
    find_violations,
)
from railtally.operators.periods import find_missing_periods
from railtally.operators.relational import (
    aggregate,
    with_columns,
    explode_rows,
    lookup_with_default,
    union_all,
)
from railtally.operators.skew import match_categories
from railtally.runtime import prepare_lookup
from railtally.schemas import (
    AXES,
    FEEDS,
    INTERCITY,
    LINES,
    REGIONS,
    ROUTE_COUNTS,
    ROUTE_SHARES,
    ROUTES,
    Feed,
)

RawTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A check on one feed, and what to do about its findings.

    A ``condition`` is evaluated on ``with_numbers``, where a numeric column's published text is ``<column>_text``.
    """

    feed: Feed
    name: str
    action: str
    condition: str | None = None

    @property
    def labels(self) -> tuple[str, str]:
        return (
            f"{literal(self.feed.name)} AS table_name",
            f"{literal(self.name)} AS check_name",
        )


SHARE_TOTAL = total(ROUTE_SHARES)

ROUTE_COUNT_CHECKS = (
    Check(
        ROUTES,
        "cancelled_over_planned",
        "Staging blanks the trains that ran.",
        "nb_annulation > nb_train_prevu",
    ),
    Check(
        ROUTES, "zero_planned", "Expect no rate for these rows.", "nb_train_prevu = 0"
    ),
    Check(
        ROUTES,
        "negative_count",
        "Staging blanks the count.",
        any_of(f"{count} < 0" for count in ROUTE_COUNTS),
    ),
    Check(
        ROUTES,
        "buckets_not_nested",
        "Staging blanks all three delay buckets.",
        "nb_train_retard_sup_60 > nb_train_retard_sup_30 OR nb_train_retard_sup_30 > nb_train_retard_sup_15",
    ),
)
ROUTE_DELAY_CHECKS = (
    Check(
        ROUTES,
        "negative_late_delay",
        "Staging blanks the average.",
        "retard_moyen_arrivee < 0 OR retard_moyen_depart < 0",
    ),
    Check(
        ROUTES,
        "negative_all_delay",
        "Slightly early is plausible; staging blanks the rest.",
        "retard_moyen_tous_trains_arrivee < 0",
    ),
    Check(
        ROUTES,
        "mirrored_column",
        "Do not use the mean delay of the 15-minute bucket.",
        "retard_moyen_trains_retard_sup15_text = retard_moyen_tous_trains_arrivee_text",
    ),
)
ROUTE_CAUSE_CHECKS = (
    Check(
        ROUTES,
        "causes_absent",
        "Read these causes as unknown, not as zero.",
        f"{SHARE_TOTAL} < 0.01 AND nb_train_retard_arrivee > 0",
    ),
    Check(
        ROUTES,
        "causes_bad_total",
        "Ask the publisher; the shares are not rescaled.",
        f"{SHARE_TOTAL} >= 0.01 AND abs({SHARE_TOTAL} - 100) >= 0.5",
    ),
)
REGION_TRAIN_BALANCE_CHECK = Check(
    REGIONS,
    "region_balance",
    "Weigh rates by the published trains that ran.",
    "nombre_de_trains_programmes - nombre_de_trains_annules <> nombre_de_trains_ayant_circule",
)
MISSING_RATE_CHECKS = (
    Check(
        REGIONS,
        "null_rate",
        "Leave withheld months out of trends.",
        "taux_de_regularite_text IS NULL",
    ),
    Check(
        LINES,
        "null_rate",
        "Leave these months out of trends.",
        "nanvl(taux_de_ponctualite, NULL) IS NULL",
    ),
    Check(
        AXES,
        "null_rate",
        "Leave these months out of trends.",
        "regularite_composite_text IS NULL",
    ),
)
INTERCITY_CHECKS = (
    Check(
        INTERCITY,
        "zero_ran",
        "Cleaning blanks the rate.",
        "nombre_de_trains_ayant_circule = 0",
    ),
    Check(
        INTERCITY,
        "retired_station_name",
        "Cleaning uses today's name.",
        "depart_retired OR arrivee_retired",
    ),
)
RATE_RANGE_CHECKS = tuple(
    Check(
        feed,
        "rate_range",
        "Ask the publisher for a correction.",
        any_of(map(outside_percent_range, feed.rates)),
    )
    for feed in FEEDS.values()
)
ROW_CHECKS = (
    *ROUTE_COUNT_CHECKS,
    *ROUTE_DELAY_CHECKS,
    *ROUTE_CAUSE_CHECKS,
    REGION_TRAIN_BALANCE_CHECK,
    *MISSING_RATE_CHECKS,
    *INTERCITY_CHECKS,
    *RATE_RANGE_CHECKS,
)

# Here the condition says which rows count as filling a month.
MISSING_MONTH_CHECKS = (
    Check(ROUTES, "missing_months", "Allow for the gaps in trends.", "true"),
    Check(LINES, "missing_months", "Allow for the gaps in trends.", "true"),
    Check(
        LINES,
        "missing_months_line_u",
        "Allow for the gaps in this line's trend.",
        "ligne = 'U'",
    ),
)
DUPLICATE_KEY_CHECKS = (
    Check(ROUTES, "duplicate_key", "Mostly revisions; staging keeps the newest."),
    Check(
        INTERCITY,
        "duplicate_key",
        "Series can share a key; cleaning keeps the newest file's rows.",
    ),
)
SHORT_HISTORY_CHECKS = (
    Check(ROUTES, "short_history", "Forecasts have to work from few months."),
    Check(REGIONS, "short_history", "Follow renames and mergers for long trends."),
)
SERVICE_OVERLAP_CHECK = Check(
    ROUTES, "service_overlap", "Report each service on its own."
)

ALL_CHECKS = (
    *ROW_CHECKS,
    *MISSING_MONTH_CHECKS,
    *DUPLICATE_KEY_CHECKS,
    *SHORT_HISTORY_CHECKS,
    SERVICE_OVERLAP_CHECK,
)

_STATION_PAIR_MONTH = ("date", "gare_depart", "gare_arrivee")
_INTERNATIONAL = "service = 'International'"
_NATIONAL = "service = 'National'"


def get_feed_checks(feed: Feed, checks: Sequence[Check]) -> list[Check]:
    return [check for check in checks if check.feed == feed]


def parse_numeric_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse each numeric column once for all checks, keeping its text as ``<column>_text``."""
    parsed = (f"{as_number(f'{column}_text')} AS {column}" for column in feed.numbers)
    return raw.withColumnsRenamed(
        {column: f"{column}_text" for column in feed.numbers}
    ).selectExpr("*", *parsed)


def with_retired_flags(intercity: DataFrame, name_changes: DataFrame) -> DataFrame:
    """Add ``depart_retired`` and ``arrivee_retired``: whether that station has since been given another name."""
    renames = name_changes.filter("kind = 'station' AND old_name <> new_name")
    retired = prepare_lookup(renames.selectExpr("old_name", "true").distinct())
    for end in INTERCITY.entity:
        intercity = lookup_with_default(
            intercity, retired, on=end, into=f"{end}_retired", default="false"
        )
    return intercity


def find_failing_rows(
    raw: DataFrame, checks: Sequence[Check], columns: Sequence[str]
) -> DataFrame:
    """One row for each row of a feed and each of the given row checks that it fails, with ``columns`` to show."""
    feed = checks[0].feed
    rules = {check.name: check.condition for check in checks}
    found = find_violations(
        parse_numeric_columns(raw, feed), rules, ["_row_hash", *columns]
    )
    return found.selectExpr(f"{literal(feed.name)} AS table_name", "*")


def find_missing_rates(tables: RawTables) -> DataFrame:
    """The regional, suburban and axis rows without their main rate."""
    return union_all(
        find_failing_rows(
            tables[check.feed.name],
            [check],
            ["date", f"{check.feed.rates[0]}_text AS rate_text"],
        )
        for check in MISSING_RATE_CHECKS
    )


def find_out_of_range_rates(tables: RawTables) -> DataFrame:
    """The rows of any feed that hold a percentage outside 0 to 100, with the columns that do."""

    def bad_columns(feed: Feed) -> str:
        return (
            matching_labels({rate: outside_percent_range(rate) for rate in feed.rates})
            + " AS bad_columns"
        )

    return union_all(
        find_failing_rows(
            tables[check.feed.name], [check], ["date", bad_columns(check.feed)]
        )
        for check in RATE_RANGE_CHECKS
    )


def find_duplicate_raw_keys(tables: RawTables) -> DataFrame:
    """The route and intercity keys that are stored more than once."""
    service = {ROUTES: "service", INTERCITY: "string(NULL)"}
    found = (
        find_duplicate_keys(tables[check.feed.name], check.feed.key)
        .selectExpr(
            *check.labels,
            "date",
            service[check.feed],
            *check.feed.entity[-2:],
            "copies",
        )
        .toDF(
            "table_name",
            "check_name",
            "date",
            "service",
            "origin",
            "destination",
            "copies",
        )
        for check in DUPLICATE_KEY_CHECKS
    )
    return union_all(found)


def missing_months(tables: RawTables) -> DataFrame:
    """The months that are absent from the route table, the suburban table and suburban line U."""
    return union_all(
        find_missing_periods(
            tables[check.feed.name], "date", check.condition
        ).selectExpr(*check.labels, "missing_month")
        for check in MISSING_MONTH_CHECKS
    )


def find_short_histories(tables: RawTables) -> DataFrame:
    """The routes and regions that have fewer rows than their table has months."""
    entity = {
        ROUTES: ROUTES.entity,
        REGIONS: ("string(NULL)", "region", "string(NULL)"),
    }
    found = (
        find_incomplete_histories(tables[check.feed.name], check.feed.entity, "date")
        .selectExpr(*check.labels, *entity[check.feed], "row_count", "table_months")
        .toDF(
            "table_name",
            "check_name",
            "service",
            "name",
            "destination",
            "row_count",
            "table_months",
        )
        for check in SHORT_HISTORY_CHECKS
    )
    return union_all(found)


def find_service_overlaps(routes: DataFrame) -> DataFrame:
    """Each International row with each National row of the same month and stations."""
    matches = match_categories(
        routes, _STATION_PAIR_MONTH, "_row_hash", _INTERNATIONAL, _NATIONAL
    )
    return matches.selectExpr(
        *SERVICE_OVERLAP_CHECK.labels,
        *_STATION_PAIR_MONTH,
        "left_id AS international_row",
        "right_id AS national_row",
    )


def count_service_overlaps(routes: DataFrame) -> DataFrame:
    """The months and station pairs of ``service_overlap`` with each service's rows, counted without pairing them."""
    sizes = aggregate(
        routes.filter(all_not_null(_STATION_PAIR_MONTH)),
        _STATION_PAIR_MONTH,
        international_rows=f"count_if({_INTERNATIONAL})",
        national_rows=f"count_if({_NATIONAL})",
    )
    return sizes.filter("international_rows > 0 AND national_rows > 0")


def count_route_key_findings(routes: DataFrame) -> DataFrame:
    """Rows of ``check_name`` and ``found`` that add up to the repeated keys and the service overlaps, in one shuffle.

    The two services and a null one are counted side by side. Any other service has a group of its own.
    """
    keys = aggregate(
        with_columns(
            routes,
            other_service=only_if(f"NOT ({_INTERNATIONAL} OR {_NATIONAL})", "service"),
        ),
        [*_STATION_PAIR_MONTH, "other_service"],
        international=f"count_if({_INTERNATIONAL})",
        national=f"count_if({_NATIONAL})",
        copies="count(*)",
    )
    found = {
        DUPLICATE_KEY_CHECKS[0]: total(
            f"bigint({copies} > 1)"
            for copies in (
                "international",
                "national",
                "copies - international - national",
            )
        ),
        SERVICE_OVERLAP_CHECK: only_if(
            all_not_null(_STATION_PAIR_MONTH), "international * national"
        ),
    }
    return explode_rows(
        keys,
        [],
        (
            {"check_name": literal(check.name), "found": count}
            for check, count in found.items()
        ),
    )
