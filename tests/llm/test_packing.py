"""Tests for sequence packing against a naive first-fit implementation and the original tokenized documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtally.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from railtally.llm.queries import packed_pieces, packing_vocabulary
from tests.comparing import assert_same_frames, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]

    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_packs_each_token_of_edge_case_rows_once_without_gaps(spark):
    rng, vocabulary = Random(4), packing_vocabulary()
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 31,
                random_text(rng, 20_000),
                *(random_text(rng, n % 9) for n in range(99)),
            ]
        )
    )
    rows += [(None, "no id"), rows[4], rows[4]]
    tokenizer = Tokenizer.from_file(vocabulary.path)

    packed_df = pack_documents(
        documents(spark, rows), vocabulary, sequence_length=32, pieces_per_group=500
    )

    pieces, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, len(ids), ids[start : start + 32].tobytes())
            for start in range(0, len(ids), 32)
        ]
    assert_same_rows(
        [(row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in pieces],
        expected,
    )
    assert all(
        row.ids_crc32 == zlib.crc32(row.ids) and 4 * row.length == len(row.ids)
        for row in pieces
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 32, pad_id=5).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    for sequence in sequences.values():
        assert sequence.n_padding == (
            0 if sequence.n_tokens in (1, 2, 4, 8, 16, 32) else 32 - sequence.n_tokens
        )
        assert (
            sequence.ids[4 * sequence.n_tokens :] == b"\x05\0\0\0" * sequence.n_padding
        )

    repartitioned_df = pack_documents(
        documents(spark, rows[::-1], partitions=2), vocabulary, 32, pieces_per_group=500
    )
    assert_same_frames(repartitioned_df, packed_df)


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), packing_vocabulary())
        ).collect()
        == []
    )


def test_sample_corpus_has_low_padding_overhead(spark, sample_store):
    pieces_df = packed_pieces(spark, sample_store)

    n_tokens, n_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert n_tokens > 0.99 * 1024 * n_sequences
