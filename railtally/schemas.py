"""Schemas for the source feeds, the load log and the manually maintained lookup tables."""

from __future__ import annotations

from dataclasses import dataclass

LINEAGE_COLUMNS = ("_load_id", "_source_file", "_loaded_at")

# Sort order for record versions, oldest first. Tiebreakers are needed because all files in a load share one
# timestamp and a file can contain duplicate keys.
VERSION_ORDER = ("_loaded_at", "_source_file", "_row_hash")

SERVICES = ("National", "International")

# Source-to-staging name mappings for the route feed's numeric columns, in file order.
ROUTE_JOURNEY = {"duree_moyenne": "avg_journey_minutes"}
ROUTE_COUNTS = {
    "nb_train_prevu": "trains_planned",
    "nb_annulation": "trains_cancelled",
    "nb_train_depart_retard": "trains_late_departure",
    "nb_train_retard_arrivee": "trains_late_arrival",
    "nb_train_retard_sup_15": "trains_late_15",
    "nb_train_retard_sup_30": "trains_late_30",
    "nb_train_retard_sup_60": "trains_late_60",
}
ROUTE_DELAYS = {
    "retard_moyen_depart": "avg_delay_late_departure",
    "retard_moyen_tous_trains_depart": "avg_delay_all_departure",
    "retard_moyen_arrivee": "avg_delay_late_arrival",
    "retard_moyen_tous_trains_arrivee": "avg_delay_all_arrival",
}
ROUTE_SHARES = {
    "prct_cause_externe": "cause_external_pct",
    "prct_cause_infra": "cause_infrastructure_pct",
    "prct_cause_gestion_trafic": "cause_traffic_management_pct",
    "prct_cause_materiel_roulant": "cause_rolling_stock_pct",
    "prct_cause_gestion_gare": "cause_station_management_pct",
    "prct_cause_prise_en_charge_voyageurs": "cause_passenger_handling_pct",
}
ROUTE_COMMENT = "commentaires_retard_arrivee"
# Mean delay of the 15-minute bucket. It often duplicates another column, so it is validated but never staged.
ROUTE_BUCKET_DELAY = "retard_moyen_trains_retard_sup15"

# Column groups of the staged route table.
ROUTE_COLUMNS = ("service", "origin_station", "destination_station")
ROUTE_MONTH_COLUMNS = ("month_start", *ROUTE_COLUMNS)
SHARE_COLUMNS = tuple(ROUTE_SHARES.values())
# Conventional keys for the share columns in the delay cause lookup.
CAUSE_KEYS = tuple(
    column.removeprefix("cause_").removesuffix("_pct") for column in SHARE_COLUMNS
)


@dataclass(frozen=True)
class Feed:
    """A source feed and its append-only raw table, which stores all payload columns as strings."""

    name: str
    entity: tuple[str, ...]
    values: tuple[str, ...]
    rates: tuple[str, ...]
    free_text: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key columns, shared by all versions of a record."""
        return ("date", *self.entity)

    @property
    def payload(self) -> tuple[str, ...]:
        return (*self.key, *self.values)

    @property
    def numbers(self) -> tuple[str, ...]:
        return tuple(column for column in self.values if column not in self.free_text)

    @property
    def schema(self) -> str:
        string_columns = ("_row_hash", *self.payload, "_load_id", "_source_file")
        return ", ".join(
            [
                *(f"{column} string" for column in string_columns),
                "_loaded_at timestamp_ntz",
            ]
        )


ROUTES = Feed(
    "route_monthly",
    entity=("service", "gare_depart", "gare_arrivee"),
    values=(
        *ROUTE_JOURNEY,
        *ROUTE_COUNTS,
        *ROUTE_DELAYS,
        *ROUTE_SHARES,
        ROUTE_COMMENT,
        ROUTE_BUCKET_DELAY,
    ),
    rates=tuple(ROUTE_SHARES),
    free_text=(ROUTE_COMMENT,),
)
REGIONS = Feed(
    "region_monthly",
    entity=("region",),
    values=(
        "nombre_de_trains_programmes",
        "nombre_de_trains_annules",
        "nombre_de_trains_ayant_circule",
        "taux_de_regularite",
    ),
    rates=("taux_de_regularite",),
)
LINES = Feed(
    "line_monthly",
    entity=("ligne",),
    values=("taux_de_ponctualite",),
    rates=("taux_de_ponctualite",),
)
INTERCITY = Feed(
    "intercity_monthly",
    entity=("depart", "arrivee"),
    values=("nombre_de_trains_ayant_circule", "taux_de_regularite"),
    rates=("taux_de_regularite",),
)
_OFFICIAL_RATES = ("regularite_composite", "ponctualite_origine")
AXES = Feed(
    "axis_monthly", entity=("axe",), values=_OFFICIAL_RATES, rates=_OFFICIAL_RATES
)
NATIONAL = Feed(
    "national_monthly", entity=(), values=_OFFICIAL_RATES, rates=_OFFICIAL_RATES
)

FEEDS = {
    feed.name: feed for feed in (ROUTES, REGIONS, LINES, INTERCITY, AXES, NATIONAL)
}

# File load statuses. Rejected files are reported but never written to the load log.
LOADED = "loaded"
SKIPPED = "skipped_known_file"
REJECTED = "rejected"

LOG_SCHEMA = (
    "load_id string, dataset_id string, table_name string, file_name string, file_sha256 string, "
    "rows_in_file bigint, rows_inserted bigint, status string, loaded_at timestamp_ntz"
)
DOWNLOADS_SCHEMA = (
    "dataset_id string, file_name string, table_name string, content string"
)
LOOKUP_SCHEMAS = {
    "delay_causes": (
        "cause_key string, source_column string, cause_label_fr string, cause_label_en string, sort_order int"
    ),
    "foreign_stations": "station string, country string",
    "disrupted_months": "month_start date, disruption string",
    "name_changes": "old_name string, new_name string, kind string, changed_on date",
    "datasets": "dataset_id string, table_name string",
}
