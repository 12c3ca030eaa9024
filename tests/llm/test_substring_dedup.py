"""Tests for substring deduplication by window doubling against a brute-force sliding-window reference."""

from __future__ import annotations

from random import Random

import pytest

from railtally.llm import exchange
from railtally.llm.substring_dedup import remove_repeated_passages, repeat_lengths
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, split_words


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


@pytest.mark.parametrize(
    ("window", "relayed"),
    [(1, False), (7, False), (20, False), (37, False), (20, True)],
)
def test_matches_reference_on_overlapping_excerpts(spark, monkeypatch, window, relayed):
    if relayed:
        monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 1)
    rng = Random(window)
    source_words = random_text(rng, 600).split()

    def sample_excerpt() -> str:
        start = rng.randrange(600)
        return " ".join(
            source_words[start : start + rng.choice([4, 10, 19, 20, 21, 60])]
        )

    texts = [
        "\n".join(rng.choice([sample_excerpt(), random_text(rng, 9)]) for _ in range(4))
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 90,
        "tick tock " * 40,
        texts[0].upper(),
        f"{random_text(rng, 60_000)} {texts[1]}",
    ]
    duplicate_text = random_text(rng, 50)
    rows = [
        *enumerate(texts, -5),
        (500, duplicate_text),
        (500, duplicate_text),
        (None, texts[2]),
    ]
    docs = documents(spark, rng.sample(rows, len(rows)))

    deduped_df = remove_repeated_passages(
        docs, window, block_bytes=5000, keys_per_bucket=300 if relayed else 9000
    )

    assert_same_rows(deduped_df.collect(), reference_substring_dedup(rows, window))


@pytest.mark.parametrize("texts", [[], [None, " "], [random_text(Random(9), 30)]])
def test_handles_input_without_repeated_passages(spark, texts):
    rows = list(enumerate(texts))

    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).collect(),
        reference_substring_dedup(rows, 20),
    )


def test_window_doubles_until_no_candidates_remain(spark):
    rng = Random(10)
    long_text = random_text(rng, 45)
    short_text = random_text(rng, 11)
    docs = documents(
        spark,
        enumerate(
            [
                f"{long_text} x {short_text}",
                f"y {long_text}",
                f"{short_text} z",
                random_text(rng, 99),
            ]
        ),
    )

    assert sorted(repeat_lengths(docs).collect()) == [
        *[(0, 5, 48), (0, 10, 38), (0, 20, 26), (0, 40, 6)],
        *[(1, 5, 41), (1, 10, 36), (1, 20, 26), (1, 40, 6)],
        *[(2, 5, 7), (2, 10, 2)],
    ]
