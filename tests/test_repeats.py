"""Tests for detecting duplicate keys and staging rows with unique keys without a shuffle."""

from __future__ import annotations

import pytest

from railtally.operators.relational import union_all
from railtally.operators.repeats import BLOOM_FILTER_WORDS, split_duplicate_candidates
from railtally.plans.staging import stage_routes_split, stage_routes
from tests.builders import make_route_row, routes_frame
from tests.comparing import assert_same_frames, shuffle_row_counts


@pytest.mark.parametrize(
    ("words", "least_alone"), [(BLOOM_FILTER_WORDS, 790), (16, 700), (1, 0)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, least_alone
):
    df = spark.range(1000).selectExpr(
        "id", "nullif(IF(id < 200, id DIV 2, id), 0) AS key"
    )

    unique_ids, candidate_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_duplicate_candidates(df, ["key"], words)
    )

    assert sorted(unique_ids + candidate_ids) == list(range(1000))
    assert set(range(200)) <= set(candidate_ids)
    assert len(unique_ids) >= least_alone


def test_staging_shuffles_only_rows_with_duplicate_normalized_keys(spark):
    pairs = [
        ({}, {"nb_annulation": "5"}),
        ({"date": "2024-02"}, {"date": "2024-2"}),
        ({"gare_depart": "ZELL"}, {"gare_depart": "ZELL "}),
        ({"date": None, "service": None},) * 2,
    ]
    rows = [make_route_row(**overrides) for pair in pairs for overrides in pair]
    raw = routes_frame(
        spark, *rows, make_route_row(date="2024-03"), make_route_row(date="2024-13")
    )

    unique_df, duplicate_candidates_df = stage_routes_split(raw)

    assert [row.month_start.month for row in unique_df.collect()] == [3]
    assert shuffle_row_counts(unique_df) == []
    assert_same_frames(
        union_all([unique_df, duplicate_candidates_df]), stage_routes(raw)
    )
