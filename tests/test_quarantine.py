"""Tests for splitting staged rows into clean and quarantine tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from railtally.jobs.quarantine import publish_quarantine_split
from railtally.plans.diagnostics import (
    IS_VALID_ROW,
    with_collision_reason,
    with_quarantine_reasons,
)
from railtally.plans.staging import stage_routes_split, stage_routes
from railtally.runtime import checkpoint
from railtally.schemas import ROUTES
from railtally.sources.store import RawStore
from tests.builders import make_route_row, write_store
from tests.comparing import assert_same_frames, count_rows_read

INVALID_ROWS = [
    make_route_row(date=None),
    make_route_row(gare_depart=None),
    make_route_row(service="Fret", nb_train_prevu=None),
]
DUPLICATE_ROWS = [make_route_row(gare_depart="TWICE")] * 2 + [
    make_route_row(gare_depart=name) for name in ("SPELT", "SPELT ")
]
KEY_COLLISION_ROWS = [make_route_row(gare_depart="A-B", gare_arrivee="C")] * 2 + [
    make_route_row(gare_depart="A", gare_arrivee="B-C")
]
MIXED_ROWS = [
    make_route_row(service=None),
    *INVALID_ROWS,
    *DUPLICATE_ROWS,
    *KEY_COLLISION_ROWS,
]


@pytest.mark.parametrize("rows", [[], [make_route_row()], INVALID_ROWS, MIXED_ROWS])
def test_each_row_is_written_to_exactly_one_table_even_if_the_other_is_empty(
    spark, tmp_path, rows
):
    raw = RawStore(spark, write_store(tmp_path / "store", route_monthly=rows)).raw(
        ROUTES
    )
    unique_df, duplicate_candidates_df = stage_routes_split(raw)

    quarantined_df, clean_df = publish_quarantine_split(
        duplicate_candidates_df, str(tmp_path), colliding_routes=True, alone=unique_df
    )

    flagged_df = checkpoint(
        with_collision_reason(with_quarantine_reasons(stage_routes(raw)))
    )
    assert_same_frames(quarantined_df, flagged_df.filter(f"NOT {IS_VALID_ROW}"))
    assert_same_frames(clean_df, flagged_df.filter(IS_VALID_ROW).drop("reasons"))
    (clean_dir,) = tmp_path.glob("clean_rows/[!_]*")
    assert pq.read_table(clean_dir).column_names == clean_df.columns


def test_writes_both_tables_in_one_pass(spark, tmp_path):
    rows = [
        make_route_row(gare_depart=f"STOP {number}") for number in range(100)
    ] + INVALID_ROWS
    unique_df, duplicate_candidates_df = stage_routes_split(
        RawStore(spark, write_store(tmp_path / "store", route_monthly=rows)).raw(ROUTES)
    )

    rows_read = count_rows_read(
        spark,
        lambda: publish_quarantine_split(
            duplicate_candidates_df, str(tmp_path), alone=unique_df
        ),
    )

    assert rows_read == len(rows) + len(INVALID_ROWS)
