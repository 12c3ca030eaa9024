"""Generate a small store with frequent data quality issues. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from pathlib import Path
from random import Random

from railtally.schemas import FEEDS, ROUTE_COMMENT, ROUTES, Feed
from tests.builders import (
    CAUSES,
    download_row,
    to_snapshot_csv,
    make_route_row,
    make_shares,
    write_store,
)

MONTHS = [
    "2020-02",
    *(
        f"{year}-{month:02}"
        for year in (2024, 2025)
        for month in (1, 2, 3, 6, 7, 9, 12)
    ),
]
EDGE_CASE_MONTHS = [
    None,
    None,
    "2024-7",
    "2025-1",
    "2024-13",
    "2024-00",
    " 2024-01",
    "2024-01\n",
    "24-01",
    "2024-01-15",
    "",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        None,
        "",
        " ",
        "n/a",
        "12,5",
        "1 204",
        "7d",
        "2f",
        "0x1p3",
        "1e",
        "--1",
        "1_0",
        "١٢",
    ),
    *(
        "0",
        "0",
        "-0",
        "-3",
        "-15",
        "-15.01",
        "12.0",
        "12.5",
        "-12.5",
        "12e0",
        " 12 ",
        "\t7\n",
        "+8",
        ".5",
        "9.",
    ),
    *(
        "140",
        "NaN",
        "-nan",
        "inf",
        "-Infinity",
        "2147483647",
        "-2147483648",
        "2147483648",
    ),
]
STATIONS = ["PARIS OUEST", "AVALE", "ZELL", "ÉCLUSE"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "AVALE ",
    " AVALE",
    "avale",
    "PARIS",
    "PARISOT",
    "U",
    'L\'ÎLE; "SUD"',
    "\U0001d538",
    "￮",
]
COMMENTS = [
    None,
    None,
    "  ",
    "Orage",
    " Orage \r\nPanne ; voie 2\n\nOrage",
    'Train "Azur"\rOrage',
    "\tOrage",
]
LOAD_TIMESTAMPS = {
    "first": datetime(2025, 3, 1),
    "second": datetime(2025, 10, 1),
    "third": datetime(2026, 1, 5, 4, 30),
}
RENAMES = [
    *(
        ("AVALE", "ZELL"),
        ("AVALE", "ÉCLUSE"),
        ("ÉCLUSE", "NEUVE"),
        ("ZELL", "NEUVE"),
        ("NEUVE", "NEUVE"),
    ),
    *(
        ("U", "PARIS"),
        ("PARIS", "PARISOT"),
        ("PARISOT", "PARIS"),
        ("avale", None),
        (None, "U"),
        ("", "VIDE"),
    ),
]


def _pick(
    rng: Random, normal_values: list, edge_cases: list, edge_case_rate: float = 0.12
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else normal_values)


def _generate_row(rng: Random, feed: Feed) -> dict:
    row = (
        make_route_row()
        if feed is ROUTES
        else {column: str(rng.randint(0, 100)) for column in feed.values}
    )
    row |= {column: _pick(rng, STATIONS, EDGE_CASE_NAMES) for column in feed.entity}
    if feed is ROUTES:
        row["service"] = _pick(
            rng,
            ["National", "National", "International"],
            [None, "national", "National "],
        )
        row["nb_train_prevu"] = str(rng.randint(40, 400))
        row["nb_train_retard_arrivee"] = str(rng.randint(10, 40))
        row["retard_moyen_trains_retard_sup15"] = rng.choice(["5", "5.0", "31"])
        row[ROUTE_COMMENT] = rng.choice(COMMENTS)
        shares = rng.choice(
            [["50", "20", "10", "10", "10", "0"]] * 4
            + [["0"] * 6, ["49.5", "50", *"0000"]]
        )
        row |= make_shares(*rng.sample(shares, 6))
    row |= {
        column: _pick(
            rng, [row[column]], EDGE_CASE_NUMBERS, 1 / (len(feed.numbers) + 3)
        )
        for column in feed.numbers
    }
    load_id = rng.choice(list(LOAD_TIMESTAMPS))
    return row | {
        "date": _pick(rng, MONTHS, EDGE_CASE_MONTHS),
        "_row_hash": f"{rng.getrandbits(128):032x}",
        "_load_id": load_id,
        "_source_file": f"{rng.choice('abc')}-{feed.name}/2025-0{rng.randint(1, 2)}-01.csv",
        "_loaded_at": LOAD_TIMESTAMPS[load_id],
    }


def _generate_edge_case_routes(rng: Random) -> list[dict]:
    """Return routes with key collisions (within and across services), plus a month and route only in the last load."""
    routes = [
        ("National", "A-B", "C"),
        ("National", "A", "B-C"),
        ("National-A", "B", "C"),
    ]
    colliding_rows = [
        _generate_row(rng, ROUTES) | dict(zip(ROUTES.key, ("2024-01", *route)))
        for route in routes
    ]
    return [
        *colliding_rows,
        make_route_row(
            date="2026-02",
            gare_depart="NOUVELLE",
            _load_id="third",
            _loaded_at=LOAD_TIMESTAMPS["third"],
        ),
    ]


def _generate_downloads(rng: Random, feed: Feed, stored_rows: list[dict]) -> list[dict]:
    files = []
    new_rows = [_generate_row(rng, feed) for _ in range(12)]
    for dataset in (f"a-{feed.name}", f"b-{feed.name}"):
        dataset_rows = [
            row for row in stored_rows if row["_source_file"].startswith(dataset)
        ] + new_rows

        def sample_rows() -> list[dict]:
            return rng.choices(dataset_rows, k=2 * len(dataset_rows))

        first_csv = to_snapshot_csv(sample_rows(), feed.payload)
        contents = [
            first_csv,
            first_csv,
            "\N{BYTE ORDER MARK}"
            + to_snapshot_csv(sample_rows(), feed.payload[::-1], "\r\n"),
            to_snapshot_csv(sample_rows(), feed.payload[:-1]).rstrip("\n"),
            first_csv,
            to_snapshot_csv(sample_rows(), (*feed.payload, "extra")),
            to_snapshot_csv([], feed.payload),
            "",
            to_snapshot_csv(sample_rows(), feed.payload, "\n\n"),
            first_csv + '2024-01;"cut off',
            "<html>\n<p>Unavailable</p>\n</html>\n",
            to_snapshot_csv([], feed.payload[::-1]),
        ]
        files += [
            download_row(f"{dataset}/2026-02-{day:02}.csv", text, feed.name)
            for day, text in enumerate(contents, 1)
        ]
    return files


def _generate_load_log(
    rng: Random, tables: dict[str, list[dict]], files: list[dict]
) -> list[dict]:
    def make_entry(
        load_id: str, table: str, source: str, content: str, rows_inserted: int
    ) -> dict:
        return download_row(source, "", table) | {
            "load_id": load_id,
            "file_sha256": hashlib.sha256(content.encode()).hexdigest(),
            "rows_in_file": rng.choice([None, 50]),
            "rows_inserted": _pick(rng, [rows_inserted], [rows_inserted + 1]),
            "status": _pick(rng, ["loaded"], ["skipped_known_file", "failed"], 0.3),
            "loaded_at": LOAD_TIMESTAMPS[load_id],
        }

    load_keys = [
        (row["_load_id"], table, row["_source_file"])
        for table, rows in tables.items()
        for row in rows
    ]
    entries = [
        make_entry(*key, repr(key), load_keys.count(key))
        for key in sorted(set(load_keys))
    ]
    for file in rng.sample(files, len(files) // 6):
        source = f"{file['dataset_id']}/2025-12-31.csv"
        entries.append(
            make_entry("third", file["table_name"], source, file["content"], 0)
        )
    return [entry for entry in entries for _ in range(_pick(rng, [1], [0, 2]))]


def write_messy_store(store_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    tables = {
        name: [_generate_row(rng, feed) for _ in range(900 if feed is ROUTES else 150)]
        for name, feed in FEEDS.items()
    }
    tables[ROUTES.name] += _generate_edge_case_routes(rng)
    for name, feed in FEEDS.items():
        tables[name].append(_generate_row(rng, feed) | dict.fromkeys(feed.values))
    files = [
        file
        for name, rows in tables.items()
        for file in _generate_downloads(rng, FEEDS[name], rows)
    ]
    files.append(
        download_row(
            "ferries/2026-01-01.csv",
            "date;Date;port.name;_load_id\n2024-01;x;y;z\n",
            "ferry monthly",
        )
    )
    name_changes = [
        {
            "old_name": old,
            "new_name": new,
            "kind": kind,
            "changed_on": rng.choice([None, date(2020, 1, 1)]),
        }
        for kind in ("station", "region", "station", None)
        for old, new in RENAMES
    ]
    causes = [
        *CAUSES[:-1],
        {
            "cause_key": "also_external",
            "source_column": "cause_external_pct",
            "cause_label_en": 'A, "b" ',
        },
        {"cause_key": "unused", "cause_label_fr": " é\nè", "cause_label_en": ""},
    ]
    disruptions = {
        date(2024, 3, 1): "Crue",
        date(2025, 7, 1): "Grève",
        date(2024, 6, 1): None,
        date(2024, 9, 15): "Feu",
    }
    return write_store(
        store_dir,
        **tables,
        snapshot_files=files,
        load_log=_generate_load_log(rng, tables, files),
        name_changes=name_changes,
        delay_causes=causes,
        foreign_stations=[
            {"station": "ZELL", "country": "Ostrie"},
            {"station": "ÉCLUSE"},
        ],
        disrupted_months=[
            {"month_start": month, "disruption": label}
            for month, label in disruptions.items()
        ],
    )
