"""End-to-end CLI tests, from loading CSV exports to running SQL on the marts."""

from __future__ import annotations

import pytest

from railtally.cli import EXIT_UNRELEASED_MARTS, QUERIES, main
from tests.builders import (
    to_snapshot_csv,
    write_landing_file,
    make_route_row,
    write_store,
)


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    landing, store, marts = (
        str(tmp_path / name) for name in ("landing", "store", "marts")
    )
    write_landing_file(
        tmp_path, "landing/east/2024-02-01.csv", to_snapshot_csv([make_route_row()])
    )
    assert main(["init", store]) == 0
    write_landing_file(
        tmp_path, "store/datasets.csv", "dataset_id,table_name\neast,route_monthly\n"
    )
    write_landing_file(
        tmp_path, "store/foreign_stations.csv", "station,country\r\nBRUME,Ostrie\r\n"
    )

    assert main(["init", store]) == 0, "a second time changes nothing"
    assert main(["load", landing, store]) == 0
    assert main(["quality", store, f"{tmp_path}/quality"]) == 0
    assert main(["build", store, marts]) == 0
    assert main(["query", "punctuality_by_month", store]) == 0
    assert (
        main(
            [
                "query",
                "punctuality_by_month",
                store,
                "--marts",
                marts,
                "--save",
                f"{tmp_path}/rates",
            ]
        )
        == 0
    )
    star_join = "SELECT destination_country, trains_on_time FROM fact_punctuality JOIN dim_route USING (route_key)"
    assert main(["sql", star_join, store, marts]) == 0

    assert "|Ostrie|76|" in capsys.readouterr().out.replace(" ", "")
    assert spark.read.parquet(f"{tmp_path}/rates").first().trains_ran == 96


def test_build_exit_code_reports_unreleased_marts(spark, tmp_path):
    store = write_store(
        tmp_path / "store", route_monthly=[make_route_row(service="Fret")]
    )

    assert main(["build", store, f"{tmp_path}/marts"]) == EXIT_UNRELEASED_MARTS
    assert main(["build", store, f"{tmp_path}/marts", "--clean"]) == 0
    assert (
        main(["dashboard", f"{tmp_path}/marts"])
        == main(["totals", f"{tmp_path}/marts"])
        == 0
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])

    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )
