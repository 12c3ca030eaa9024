"""Test queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from railtally.cli import QUERIES
from railtally.schemas import CAUSE_KEYS, ROUTE_COMMENT
from tests.builders import make_raw_row, make_route_row, make_shares, write_store
from tests.comparing import assert_same_rows

NATIONAL = "National"
ABROAD = "International"
HUB = "PARIS EST"
FEBRUARY_2020 = date(2020, 2, 1)
MARCH_2023 = date(2023, 3, 1)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
EARLY_LOAD = datetime(2024, 2, 1)
LATE_LOAD = datetime(2025, 11, 3)
EXTERNAL, INFRASTRUCTURE = CAUSE_KEYS[:2]


def traffic_row(
    month: str,
    origin: str,
    destination: str,
    planned: int,
    cancelled: int,
    late: int,
    **overrides,
) -> dict:
    """Build a route row that defaults to 30 late departures and attributes all delays to external causes."""
    counts = {
        "nb_train_prevu": str(planned),
        "nb_annulation": str(cancelled),
        "nb_train_retard_arrivee": str(late),
    }
    values = counts | make_shares("100", *"00000") | overrides
    return make_route_row(
        date=month, gare_depart=origin, gare_arrivee=destination, **values
    )


@pytest.fixture(scope="module")
def traffic_store(tmp_path_factory) -> str:
    """Write a store with March 2024 disrupted, ZELL abroad, and the hub's January late count revised from 10 to 30."""
    revised = {"_loaded_at": LATE_LOAD, ROUTE_COMMENT: "Neige\r\n Panne \nNeige"}
    inbound = {
        "retard_moyen_tous_trains_arrivee": "-20",
        **make_shares("25", "75", *"0000"),
    }
    rows = [
        traffic_row("2020-02", HUB, "BRUME", 200, 0, 20),
        traffic_row("2023-03", HUB, "BRUME", 150, 50, 20),
        traffic_row("2024-01", HUB, "BRUME", 300, 0, 10),
        traffic_row("2024-01", HUB, "BRUME", 300, 0, 30, **revised),
        traffic_row(
            "2024-01", "BRUME", HUB, 100, 0, 40, **inbound, **{ROUTE_COMMENT: "Neige"}
        ),
        traffic_row(
            "2024-03",
            HUB,
            "BRUME",
            120,
            20,
            50,
            _loaded_at=LATE_LOAD,
            retard_moyen_tous_trains_arrivee="9",
        ),
        traffic_row("2024-01", "BRUME", "ZELL", 60, 10, 25, service=ABROAD),
    ]
    return write_store(tmp_path_factory.mktemp("traffic"), route_monthly=rows)


# Query name -> (filter condition, expected rows).
EXPECTED_TRAFFIC_RESULTS = {
    "punctuality_by_month": (
        "year(month_start) = 2024",
        [
            (NATIONAL, JANUARY, 400, 70, 0.825),
            (NATIONAL, MARCH, 100, 50, 0.5),
            (ABROAD, JANUARY, 50, 25, 0.5),
        ],
    ),
    "weighted_delay_averages": (
        "year = 2024 AND service = 'National'",
        [
            (NATIONAL, HUB, "BRUME", 2024, 6.0, 25.0, 120.0),
            (NATIONAL, "BRUME", HUB, 2024, None, 25.0, 120.0),
        ],
    ),
    "cancellation_and_severity_rates": (
        "year = 2024",
        [
            (NATIONAL, 2024, "T1", 20 / 520, 0.18, 0.072, 0.036, 0.012),
            (ABROAD, 2024, "T1", 1 / 6, 0.6, 0.24, 0.12, 0.04),
        ],
    ),
    "route_pair_punctuality": (
        "true",
        [
            (NATIONAL, "BRUME ↔ PARIS EST", 2, 800, 160, 0.8),
            (ABROAD, "BRUME ↔ ZELL", 1, 50, 25, 0.5),
        ],
    ),
    "punctuality_cube": (
        "year IS NULL AND touches_paris IS NOT NULL",
        [
            (NATIONAL, None, None, 1, 5, 800, 160, 0.8),
            (NATIONAL, None, "Hiver", 1, 3, 600, 90, 0.85),
            (NATIONAL, None, "Printemps", 1, 2, 200, 70, 0.65),
            (ABROAD, None, None, 0, 1, 50, 25, 0.5),
            (ABROAD, None, "Hiver", 0, 1, 50, 25, 0.5),
        ],
    ),
    "country_corridor_punctuality": (
        "year = 2024",
        [
            (NATIONAL, "France", "France", 2024, 2, 500, 120, 0.76),
            (ABROAD, "France", "Ostrie", 2024, 1, 50, 25, 0.5),
        ],
    ),
    "worst_routes_by_year": (
        "year = 2024",
        [
            (NATIONAL, 2024, 1, "BRUME", HUB, 100, 40, 0.6),
            (NATIONAL, 2024, 2, HUB, "BRUME", 400, 80, 0.8),
        ],
    ),
    "station_punctuality": (
        "year = 2024 AND station <> 'BRUME'",
        [
            (NATIONAL, HUB, 2024, 400, 0.85, 100, 0.6),
            (ABROAD, "ZELL", 2024, None, None, 50, 0.5),
        ],
    ),
    "rolling_route_punctuality": (
        "origin_station = 'PARIS EST' AND year(month_start) = 2024",
        [
            (NATIONAL, HUB, "BRUME", JANUARY, 2, 400, 50, 0.875),
            (NATIONAL, HUB, "BRUME", MARCH, 2, 400, 80, 0.8),
        ],
    ),
    "route_year_over_year": (
        "month(month_start) = 3",
        [
            (NATIONAL, HUB, "BRUME", MARCH_2023, 0.8, None, None, False),
            (NATIONAL, HUB, "BRUME", MARCH, 0.5, 0.8, -30.0, True),
        ],
    ),
    "cause_mix": (
        "year = 2024 AND service = 'National' AND est_share > 0",
        [
            (NATIONAL, 2024, EXTERNAL, None, 90.0, 0.75),
            (NATIONAL, 2024, INFRASTRUCTURE, None, 30.0, 0.25),
        ],
    ),
    "dominant_cause_by_route": (
        "service = 'National'",
        [
            (NATIONAL, HUB, "BRUME", EXTERNAL, 120.0, 1.0),
            (NATIONAL, "BRUME", HUB, INFRASTRUCTURE, 30.0, 0.75),
        ],
    ),
    "incident_comment_digest": (
        "true",
        [(NATIONAL, JANUARY, "Neige", 2, 70), (NATIONAL, JANUARY, "Panne", 1, 30)],
    ),
    "detect_disrupted_months": (
        "true",
        [
            (FEBRUARY_2020, 200, 1.0, False, False),
            (MARCH_2023, 150, 0.75, False, False),
            (JANUARY, 400, 2.0, False, False),
            (MARCH, 120, 0.6, True, True),
        ],
    ),
    "undisrupted_trend": (
        "year = 2024",
        [(NATIONAL, 2024, 2, 1, 0.76, 0.825), (ABROAD, 2024, 1, 0, 0.5, 0.5)],
    ),
    "disruption_impact": ("true", [(NATIONAL, MARCH, "Crue", 100, 0.5, 1, 100.0, 0.8)]),
    "publication_lag": (
        "true",
        [
            ("first", 1, 3, 3 / 6),
            ("first", 11, 1, 4 / 6),
            ("first", 20, 1, 5 / 6),
            ("first", 48, 1, 1.0),
        ]
        + [("revision", 22, 1, 1.0)],
    ),
    "punctuality_restatement": (
        "year(month_start) = 2024",
        [
            (NATIONAL, JANUARY, 400, 50, 0.875, 400, 70, 0.825, "restated"),
            (NATIONAL, MARCH, None, None, None, 100, 50, 0.5, "new"),
            (ABROAD, JANUARY, 50, 25, 0.5, 50, 25, 0.5, "unchanged"),
        ],
    ),
    "forecast_backtest": (
        "true",
        [
            (NATIONAL, MARCH_2023, 1, 100, 0.1, 0.1),
            (NATIONAL, JANUARY, 1, 300, 1 / 30, -1 / 30),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_TRAFFIC_RESULTS)
def test_traffic_query_returns_expected_rows(spark, traffic_store, name):
    condition, expected = EXPECTED_TRAFFIC_RESULTS[name]

    assert_same_rows(
        QUERIES[name](spark, traffic_store).filter(condition).collect(), expected
    )


@pytest.fixture(scope="module")
def faulty_store(tmp_path_factory) -> str:
    """Write a store where each ``_row_hash`` names the data quality issue or boundary case the row covers."""

    def make_region_row(
        row_hash: str, month: str, region: str, planned: str, ran: str, rate: str | None
    ) -> dict:
        counts = {"programmes": planned, "annules": "10", "ayant_circule": ran}
        counts = {f"nombre_de_trains_{kind}": count for kind, count in counts.items()}
        return make_raw_row(
            _row_hash=row_hash,
            date=month,
            region=region,
            taux_de_regularite=rate,
            **counts,
        )

    def make_intercity_row(row_hash: str, origin: str, ran: str) -> dict:
        key = {"date": "2024-01", "depart": origin, "arrivee": "BRUME"}
        return make_raw_row(
            _row_hash=row_hash, **key, nombre_de_trains_ayant_circule=ran
        )

    routes = {
        "limits": {
            "nb_annulation": "100",
            "retard_moyen_depart": "0",
            "retard_moyen_trains_retard_sup15": "5.0",
        },
        "counts": {
            "nb_train_prevu": "0",
            "nb_train_retard_sup_30": "-1",
            **make_shares("99.5", *"00000"),
        },
        "delays": {
            "service": ABROAD,
            "retard_moyen_arrivee": "-1",
            "retard_moyen_tous_trains_arrivee": "-0.1",
        },
        "causes": {
            "date": "2024-03",
            "retard_moyen_trains_retard_sup15": "5",
            **make_shares(*"000000"),
        },
    }
    lines = [
        ("unread", "2024-01", "U", "n/a", "west/1.csv"),
        ("high", "2024-03", "A", "100.5", "east/1.csv"),
    ]
    columns = ("_row_hash", "date", "ligne", "taux_de_ponctualite", "_source_file")
    return write_store(
        tmp_path_factory.mktemp("faulty"),
        route_monthly=[
            make_route_row(_row_hash=row_hash, **overrides)
            for row_hash, overrides in routes.items()
        ],
        region_monthly=[
            make_region_row("sound", "2024-01", "Vieux ", "110", "100", "80"),
            make_region_row("unbalanced", "2024-02", "Neuf", "311", "300", "100"),
            make_region_row("withheld", "2024-01", "Neuf", "60", "50", None),
        ],
        line_monthly=[make_raw_row(**dict(zip(columns, line))) for line in lines],
        intercity_monthly=[
            make_intercity_row("idle", "Avale", "0.0"),
            make_intercity_row("busy", "Avale", "5"),
            make_intercity_row("old", "OLD", "5"),
        ],
        name_changes=[
            {
                "old_name": "Vieux",
                "new_name": "Neuf",
                "kind": "region",
                "changed_on": JANUARY,
            },
            {
                "old_name": "OLD",
                "new_name": "NEW",
                "kind": "station",
                "changed_on": JANUARY,
            },
        ],
    )


# Query name -> (columns to compare, all expected rows).
EXPECTED_DQ_FINDINGS = {
    "dq_route_counts": (
        "_row_hash check_name",
        [
            ("counts", "cancelled_over_planned"),
            ("counts", "zero_planned"),
            ("counts", "negative_count"),
            ("counts", "buckets_not_nested"),
        ],
    ),
    "dq_route_delays": (
        "_row_hash check_name",
        [
            ("delays", "negative_late_delay"),
            ("delays", "negative_all_delay"),
            ("causes", "mirrored_column"),
        ],
    ),
    "dq_route_cause_shares": (
        "_row_hash check_name share_total",
        [("causes", "causes_absent", 0.0), ("counts", "causes_bad_total", 99.5)],
    ),
    "dq_region_balance": (
        "_row_hash planned cancelled ran",
        [("unbalanced", 311.0, 10.0, 300.0)],
    ),
    "dq_intercity_rows": (
        "_row_hash check_name",
        [("idle", "zero_ran"), ("old", "retired_station_name")],
    ),
    "dq_missing_rates": (
        "_row_hash rate_text",
        [("withheld", None), ("unread", "n/a")],
    ),
    "dq_rate_range": ("_row_hash bad_columns", [("high", ["taux_de_ponctualite"])]),
    "dq_duplicate_keys": (
        "service origin copies",
        [(NATIONAL, "AVALE", 2), (None, "Avale", 2)],
    ),
    "dq_missing_months": (
        "table_name check_name missing_month",
        [
            (table, "missing_months", "2024-02")
            for table in ("route_monthly", "line_monthly")
        ]
        + [
            ("line_monthly", "missing_months_line_u", month)
            for month in ("2024-02", "2024-03")
        ],
    ),
    "dq_short_history": (
        "service name row_count table_months",
        [(ABROAD, "AVALE", 1, 2), (None, "Vieux ", 1, 2)],
    ),
    "dq_service_overlap": (
        "international_row national_row",
        [("delays", "limits"), ("delays", "counts")],
    ),
    "region_long_trend": ("*", [("Neuf", 2024, 2, 2, 400, 95.0)]),
    "dataset_freshness": (
        "table_name dataset_id last_month last_added_at months_behind",
        [
            ("route_monthly", "east", MARCH, EARLY_LOAD, 0),
            ("region_monthly", "east", date(2024, 2, 1), EARLY_LOAD, 0),
            ("intercity_monthly", "east", JANUARY, EARLY_LOAD, 0),
            ("line_monthly", "east", MARCH, EARLY_LOAD, 0),
            ("line_monthly", "west", JANUARY, EARLY_LOAD, 2),
        ],
    ),
    "station_name_variants": (
        "spelling mentions usual_spelling usual_mentions",
        [("Avale", 2, "AVALE", 4)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_DQ_FINDINGS)
def test_data_quality_query_returns_expected_findings(spark, faulty_store, name):
    columns, expected = EXPECTED_DQ_FINDINGS[name]

    assert_same_rows(
        QUERIES[name](spark, faulty_store).select(columns.split()).collect(), expected
    )
