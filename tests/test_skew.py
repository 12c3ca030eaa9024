"""Tests that the separate plan for skewed keys returns the same results as the default plan."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from railtally.operators.skew import match_categories, split_skewed_keys
from railtally.operators.versions import (
    latest_file_rows,
    get_latest_records,
    revision_changes,
    version_history,
)
from railtally.schemas import ROUTES
from tests.builders import make_route_row, routes_frame
from tests.comparing import assert_same_frames, physical_plan

FEW, NEVER = 50, 10**9


@pytest.fixture(scope="module")
def raw(spark):
    """Build skewed rows: a third on one key, a third on a key with nulls, and the rest across many keys."""
    random = Random(0)
    keys = [{}] * 200 + [{"date": None, "gare_depart": None}] * 200
    keys += [{"gare_arrivee": str(random.randrange(60))} for _ in range(200)]
    rows = [
        make_route_row(
            service=random.choice(["National"] * 9 + ["International"]),
            nb_annulation=random.choice(["1", "2", None]),
            _row_hash=f"{random.getrandbits(64):x}",
            _source_file=f"east/{random.randrange(2)}.csv",
            _loaded_at=datetime(2024, random.randint(2, 3), 1),
            **key,
        )
        for key in keys
    ]
    return routes_frame(spark, *rows)


def test_split_detects_skewed_keys_and_preserves_all_rows(raw):
    non_skewed_df, skewed_df = split_skewed_keys(raw, ROUTES.key, FEW)

    assert skewed_df.select(*ROUTES.key).distinct().count() == 2
    assert_same_frames(non_skewed_df.unionByName(skewed_df), raw)
    assert split_skewed_keys(raw, ROUTES.key, NEVER)[1] is None


@pytest.mark.parametrize(
    "operator",
    [
        lambda raw, threshold: version_history(raw, ROUTES.key, threshold),
        lambda raw, threshold: revision_changes(
            raw, ROUTES.key, ROUTES.values, threshold
        ),
        lambda raw, threshold: latest_file_rows(raw, ROUTES.key, threshold),
        lambda raw, threshold: match_categories(
            raw,
            ["date", "gare_arrivee"],
            "_row_hash",
            "service = 'International'",
            "service = 'National'",
            threshold,
        ),
    ],
    ids=["version_history", "revision_changes", "latest_file_rows", "match_categories"],
)
def test_skew_plan_matches_default_plan(raw, operator):
    assert_same_frames(operator(raw, FEW), operator(raw, NEVER))


def test_get_latest_records_applies_window_group_limit_before_shuffle(raw):
    plan = physical_plan(get_latest_records(raw, ROUTES.key))

    assert "WindowGroupLimit" in plan.split("Exchange")[1]
