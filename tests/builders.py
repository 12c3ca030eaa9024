"""Builders for small test stores, rows and files. All data is synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from railtally.schemas import (
    CAUSE_KEYS,
    DOWNLOADS_SCHEMA,
    FEEDS,
    LOG_SCHEMA,
    LOOKUP_SCHEMAS,
    ROUTE_SHARES,
    ROUTES,
    SHARE_COLUMNS,
)

SCHEMAS = {
    **{name: feed.schema for name, feed in FEEDS.items()},
    **LOOKUP_SCHEMAS,
    "load_log": LOG_SCHEMA,
    "snapshot_files": DOWNLOADS_SCHEMA,
}
CAUSES = [
    {"cause_key": key, "source_column": share_column, "sort_order": sort_order}
    for sort_order, (key, share_column) in enumerate(zip(CAUSE_KEYS, SHARE_COLUMNS), 1)
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_row_numbers = itertools.count()


def make_shares(*shares: str | None) -> dict[str, str | None]:
    return dict(zip(ROUTE_SHARES, shares, strict=True))


def make_raw_row(**values) -> dict:
    """Build a row for any raw table, with a unique hash and default lineage from a single early load."""
    lineage = {
        "_load_id": "early",
        "_source_file": "east/2024-02-01.csv",
        "_loaded_at": datetime(2024, 2, 1),
    }
    return {"_row_hash": f"{next(_row_numbers):032x}", **lineage, **values}


def make_route_row(**overrides) -> dict:
    """Build a route row with valid defaults: 100 trains planned, 4 cancelled and 20 late."""
    defaults = {
        "date": "2024-01",
        "service": "National",
        "gare_depart": "AVALE",
        "gare_arrivee": "BRUME",
        "duree_moyenne": "120",
        "nb_train_prevu": "100",
        "nb_annulation": "4",
        "nb_train_depart_retard": "30",
        "nb_train_retard_arrivee": "20",
        "nb_train_retard_sup_15": "12",
        "nb_train_retard_sup_30": "6",
        "nb_train_retard_sup_60": "2",
        "retard_moyen_depart": "10",
        "retard_moyen_tous_trains_depart": "3",
        "retard_moyen_arrivee": "25",
        "retard_moyen_tous_trains_arrivee": "5",
        **make_shares("50", "20", "10", "10", "10", "0"),
    }
    return make_raw_row(**{**defaults, **overrides})


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def routes_frame(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, ROUTES.name, rows)


def write_store(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a store with the given rows. By default, required lookups get a few rows and other tables are empty."""
    defaults = {
        "delay_causes": CAUSES,
        "foreign_stations": [{"station": "ZELL", "country": "Ostrie"}],
        "disrupted_months": [{"month_start": date(2024, 3, 1), "disruption": "Crue"}],
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, defaults.get(name, []))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def to_snapshot_csv(
    rows: Iterable[Mapping],
    columns: Sequence[str] = ROUTES.payload,
    line_terminator: str = "\n",
) -> str:
    """Serialize rows in the semicolon-delimited CSV format of a snapshot file."""

    def escape_field(value: str | None) -> str:
        needs_quotes = value and any(char in value for char in ';"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    lines = [columns, *([row.get(column) for column in columns] for row in rows)]
    return "".join(
        ";".join(map(escape_field, line)) + line_terminator for line in lines
    )


def download_row(relative_path: str, content: str, table: str = ROUTES.name) -> dict:
    """Build a row for the downloads table. ``relative_path`` has the form '<dataset>/<file>'."""
    dataset_id, file_name = relative_path.split("/")
    return {
        "dataset_id": dataset_id,
        "file_name": file_name,
        "table_name": table,
        "content": content,
    }


def write_landing_file(landing_dir: Path, relative_path: str, content: str) -> None:
    (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / relative_path).write_bytes(content.encode())


def read_files(folder: str | Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
