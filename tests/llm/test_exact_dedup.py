"""Tests for the cuckoo filter and the exact deduplication index built on it."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from railtally.llm import exact_dedup
from railtally.llm.cuckoo import CuckooFilter, FilterOverflow
from railtally.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents


def test_nearly_full_filter_has_no_false_negatives_and_few_false_positives():
    keys, absent_keys = np.random.default_rng(0).integers(1 << 60, size=(2, 60_000))
    cuckoo = CuckooFilter.with_capacity(65_536)

    cuckoo.add(keys)
    assert CuckooFilter.from_bytes(cuckoo.to_bytes()).contains(keys).all()
    assert cuckoo.contains(absent_keys).sum() < 30

    cuckoo.remove(keys[::2])
    assert (
        len(cuckoo) == 30_000
        and cuckoo.contains(keys[1::2]).all()
        and cuckoo.contains(keys[::2]).sum() < 15
    )
    with pytest.raises(FilterOverflow):
        cuckoo.add(absent_keys[:35_500])


def test_add_unseen_flags_repeated_keys():
    cuckoo = CuckooFilter.with_capacity(8)

    assert cuckoo.add_unseen(np.array([5, 6, 5, 7, 6, 5])).tolist() == [
        False,
        False,
        True,
        False,
        True,
        True,
    ]
    assert len(cuckoo) == 3
    with pytest.raises(KeyError):
        cuckoo.remove(np.array([8]))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (3, "a  b"),
        (1, "a\t\nb"),
        (None, "a b"),
        (2, " a b"),
        (4, None),
        (5, ""),
        (6, "twice"),
        (6, "twice"),
    ]
    rows += [
        (7, long_text + "x"),
        (8, long_text + "y"),
        (9, "a\N{NO-BREAK SPACE}b"),
        (None, "no id"),
        (3, "same id"),
    ]
    docs = documents(spark, rows)

    result_df = exact_duplicates(docs)

    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept").collect(),
        [
            *[
                (1, 1, 3, True),
                (3, 1, 3, False),
                (None, 1, 3, False),
                (4, 4, 2, True),
                (5, 4, 2, False),
            ],
            *[(6, 6, 2, True), (6, 6, 2, False)],
            *((doc_id, doc_id, 1, True) for doc_id in (2, 7, 8, 9, None, 3)),
        ],
    )
    assert (
        result_df.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        set(rows) - {(3, "a  b"), (None, "a b"), (5, "")},
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_index_supports_resize_delete_and_reload(spark, tmp_path):
    def make_docs(start: int, end: int, first_id: int):
        return spark.range(start, end).selectExpr(
            f"id + {first_id - start} AS doc_id", "string(id) AS text"
        )

    def get_size_and_capacity(index: DigestIndex) -> list[int]:
        filters = [
            CuckooFilter.from_bytes(row.slots) for row in index.filters.collect()
        ]
        return [sum(map(len, filters)), sum(cuckoo.capacity for cuckoo in filters)]

    small_index = (
        DigestIndex.empty(spark, buckets=2)
        .insert(make_docs(0, 100, first_id=10**6))
        .index()
    )
    assert get_size_and_capacity(small_index) == [100, 2048]

    insertion = small_index.insert(make_docs(50, 120_000, first_id=50))
    assert sorted(
        insertion.verdicts()
        .filter("NOT kept")
        .select("doc_id", "keep_id", "group_size")
        .collect()
    ) == [(doc_id, doc_id + 10**6, 2) for doc_id in range(50, 100)]
    insertion.index().save(str(tmp_path))
    large_index = DigestIndex.open(spark, str(tmp_path))
    assert get_size_and_capacity(large_index) == [
        120_000,
        131_072,
    ], "false hits have fingerprints of their own"

    pruned_index = large_index.delete(make_docs(-5, 119_990, first_id=0))
    assert get_size_and_capacity(pruned_index)[0] == pruned_index.entries.count() == 10
    reinserted_df = pruned_index.insert(
        make_docs(119_985, 119_995, first_id=0)
    ).verdicts()
    assert [row.kept for row in sorted(reinserted_df.collect())] == [True] * 5 + [
        False
    ] * 5


def test_key_collisions_are_resolved_by_content(spark, monkeypatch):
    distinct_texts = exact_dedup._distinct_texts
    monkeypatch.setattr(
        exact_dedup,
        "_distinct_texts",
        lambda *args: distinct_texts(*args).selectExpr("* EXCEPT (key)", "7L AS key"),
    )

    insertion = DigestIndex.empty(spark, 2).insert(documents(spark, enumerate("abab")))
    assert sorted(insertion.verdicts().select("doc_id", "keep_id").collect()) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]

    reinsertion = (
        insertion.index()
        .delete(documents(spark, [(0, "a")]))
        .insert(documents(spark, [(8, "a"), (9, "b")]))
    )
    assert sorted(reinsertion.verdicts().select("doc_id", "keep_id").collect()) == [
        (8, 8),
        (9, 1),
    ]
