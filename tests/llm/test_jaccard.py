"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import pytest

from railtally.llm import exchange, jaccard
from railtally.llm.jaccard import drop_near_duplicates, near_duplicates, similarity_join
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    smallest_reachable,
    split_words,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            "uvW", k=rng.randrange(2)
        )
    return " ".join(words)


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    rng = Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one two", "É", "é"]
    footer = random_text(rng, 25)
    for _ in range(25):
        variants = [
            random_text(rng, rng.choice([3, 8, 30, 90]))
            + rng.choice(["", f" {footer}"])
        ]
        for _ in range(rng.choice([0, 3, 40])):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randrange(12)))
        for _ in range(150)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "relayed"),
    [(4, 85, False), (5, 80, False), (1, 60, False), (2, 100, False), (3, 80, True)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, width, percent, relayed
):
    if relayed:
        monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 1)
    texts = generate_near_duplicate_texts(width)
    docs = documents(spark, enumerate(texts))
    shingle_sets = [shingle_set(text, width) for text in texts]

    result_df = near_duplicates(
        docs,
        width,
        percent / 100,
        block_bytes=9000,
        keys_per_bucket=500 if relayed else 4000,
    )

    roots = smallest_reachable(
        range(len(texts)), brute_force_similar_pairs(shingle_sets, percent)
    )
    sizes = Counter(roots.values())
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert_same_rows(result_df.drop("text_key").collect(), expected)


def test_similarity_join_finds_all_similar_pairs(spark):
    texts = generate_near_duplicate_texts(0)
    shingle_sets = [shingle_set(text, 2) for text in texts]

    pairs_df, membership_df = similarity_join(
        documents(spark, enumerate(texts)), 2, 0.75, block_bytes=9000
    )

    links = brute_force_similar_pairs(shingle_sets, 75)
    class_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    n_links = Counter(itertools.chain(*links))
    assert_same_rows(
        pairs_df.collect(),
        [link for link in links if all(class_ids[doc_id] == doc_id for doc_id in link)],
    )
    assert_same_rows(
        membership_df.collect(),
        [(i, class_id, n_links[i]) for i, class_id in enumerate(class_ids)],
    )


def test_dedup_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(20)]
    long_text = random_text(Random(7), 150_000)
    expected = [
        (1, " ".join(words)),
        (3, " ".join(words[4:])),
        (4, long_text),
        (6, None),
        (7, ""),
        (8, "a b"),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (2, " ".join(words[:17])),
            (5, long_text + " end"),
            (8, "a b"),
            (None, "B A"),
        ],
    )

    deduped_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.85)

    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    rng = Random(8)
    candidate_counts = []
    original_verified = jaccard._verified
    base_text = random_text(rng, 200)
    texts = [f"{apply_random_edits(rng, base_text, 1)} page{i}" for i in range(1500)]

    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)

    assert (
        near_duplicates(documents(spark, enumerate(texts)))
        .filter("component_id = 0")
        .count()
        == 1500
    )
    assert sum(candidate_counts) < 25 * 1500


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
