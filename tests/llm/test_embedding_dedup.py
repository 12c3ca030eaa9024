"""Tests for graph-based embedding deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from railtally.llm import embedding_dedup
from railtally.llm.embedding_dedup import (
    GraphSettings,
    LowRecallError,
    embedding_duplicates,
)
from railtally.llm.queries import similar_embeddings
from railtally.llm.vector_graph import RangeSearch, build_graph, medoid, robust_prune
from railtally.operators.relational import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import smallest_reachable, with_conflicting_columns


def embeddings_frame(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, list(rows), "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_with_duplicates(count: int, crowd: int) -> np.ndarray:
    """Generate random vectors plus near-duplicates, a dense cluster of `crowd` vectors, and exact duplicates.

    The near-duplicates have cosine similarities on both sides of 0.95.
    """
    rng = np.random.default_rng(11)
    originals = rng.normal(size=(count, 64))
    copies = originals[rng.integers(count // 4, size=count // 2)]
    copies = copies + rng.uniform(0.2, 0.36, (len(copies), 1)) * rng.normal(
        size=copies.shape
    )
    return rng.permutation(
        [
            *originals,
            *copies,
            *originals[0] + 0.1 * rng.normal(size=(crowd, 64)),
            *copies[:9],
        ]
    )


def test_robust_prune_drops_candidates_covered_by_closer_neighbour():
    angles = np.radians([0, 10, 15, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])

    assert robust_prune(vectors, np.tile([0, 1, 2, 3, 1, -1], (4, 1)), degree=3)[
        0
    ].tolist() == [1, 3, -1]


def test_range_search_from_medoid_finds_near_duplicates():
    rng = np.random.default_rng(12)
    vectors = l2_normalize(rng.normal(size=(1000, 64))).astype(np.float32)
    queries = l2_normalize(vectors[:200] + 0.03 * rng.normal(size=(200, 64))).astype(
        np.float32
    )

    matches = RangeSearch(vectors, build_graph(vectors, 12)).within(
        queries, np.full((200, 1), medoid(vectors)), 0.9, 16
    )

    assert matches.sum() == matches.diagonal().sum() >= 190


@pytest.mark.parametrize(
    "settings", [GraphSettings(), GraphSettings(cluster_rows=100, shard_rows=150)]
)
def test_recall_against_brute_force(spark, settings):
    vectors = generate_vectors_with_duplicates(2000, crowd=500)
    adjacency = np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95, 1)
    true_links = (adjacency | adjacency.T).sum(axis=1)
    roots = smallest_reachable(range(len(vectors)), np.argwhere(adjacency))

    rows = sorted(
        embedding_duplicates(
            embeddings_frame(spark, enumerate(vectors.tolist())), settings=settings
        ).collect()
    )

    n_links = np.array([row.n_links for row in rows])
    assert (n_links <= true_links).all() and all(
        roots[row.component_id] == roots[row.vec_id] for row in rows
    )
    recall = (n_links[true_links > 0] / true_links[true_links > 0]).mean()
    assert recall >= 0.97 and rows[0].audited_recall == pytest.approx(recall, abs=0.02)
    assert np.mean([row.component_id == roots[row.vec_id] for row in rows]) >= 0.99
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_dense_cluster_link_counts_are_exact_without_pairing_shards(spark, monkeypatch):
    rng = np.random.default_rng(13)
    shuffled_row_counts = []
    original_map_groups = embedding_dedup.map_groups
    vectors = np.vstack(
        [1 + 0.05 * rng.normal(size=(3000, 64)), rng.normal(size=(300, 64))]
    )

    def spy_map_groups(df, *args):
        shuffled_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    input_df = embeddings_frame(spark, enumerate(vectors.tolist()))

    result_df = embedding_duplicates(
        input_df, settings=GraphSettings(cluster_rows=4000, shard_rows=300)
    )

    assert result_df.filter("n_links > 0").groupBy(
        "n_links", "component_id"
    ).count().collect() == [(2999, 0, 3000)]
    assert max(shuffled_row_counts) <= 2 * 4 * len(vectors)


def test_failed_recall_audit_widens_search_or_raises(spark):
    input_df = embeddings_frame(
        spark, enumerate(generate_vectors_with_duplicates(400, crowd=0).tolist())
    )

    with pytest.raises(LowRecallError):
        embedding_duplicates(
            input_df,
            settings=GraphSettings(cluster_rows=40, overlap=1, max_widenings=0),
        )
    widened_df = embedding_duplicates(
        input_df, settings=GraphSettings(cluster_rows=40, overlap=1)
    )
    assert widened_df.first().audited_recall >= 0.95


@pytest.mark.parametrize(("crowd", "pairs", "audit_rows"), [(700, 7, 2048), (0, 1, 8)])
def test_audit_detects_zero_recall_with_dense_cluster_or_sparse_links(
    spark, monkeypatch, crowd, pairs, audit_rows
):
    rng = np.random.default_rng(14)
    original_search = embedding_dedup._search
    originals = rng.normal(size=(400, 64))
    copies = originals[:pairs] + 0.1 * rng.normal(size=(pairs, 64))
    vectors = np.vstack([originals, copies, 1 + 0.05 * rng.normal(size=(crowd, 64))])
    monkeypatch.setattr(
        embedding_dedup, "_search", lambda *args: original_search(*args).limit(0)
    )
    settings = GraphSettings(audit_rows=audit_rows, max_widenings=0)

    with pytest.raises(LowRecallError, match=" 0.0%"):
        embedding_duplicates(
            embeddings_frame(spark, enumerate(vectors.tolist())), settings=settings
        )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [4.0, 3.0]),
        (12, [-1.0, 0.0]),
        (12, [-1.0, 0.0]),
        (13, [1.0, 0.0, 0.0]),
    ]
    valid_rows += [(14, [1.0] * 3000), (15, [1e-300] * 3000), (None, [2.0, 0.0, 0.0])]

    result_df = embedding_duplicates(
        embeddings_frame(spark, [*enumerate(invalid_vectors), *valid_rows]),
        min_cosine=0.8,
    )

    assert_same_rows(
        result_df.drop("audited_recall").collect(),
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            *[
                (10, 1, 10, True),
                (11, 1, 10, False),
                (12, 1, 12, True),
                (12, 1, 12, True),
            ],
            *[
                (13, 1, 13, True),
                (None, 1, 13, False),
                (14, 1, 14, True),
                (15, 1, 14, False),
            ],
        ],
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_handles_empty_and_single_row_input(spark, vectors):
    result_df = embedding_duplicates(embeddings_frame(spark, enumerate(vectors)))

    assert result_df.collect() == [(0, 0, 0, True, None)] * len(vectors)


def test_report_has_one_row_per_vector(spark, sample_store):
    assert (
        similar_embeddings(spark, sample_store).filter("kept AND n_links = 0").count()
        == 500
    )
