"""Round-trip tests for patched frame-of-reference (PFOR) blocks and token files."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtally.llm.pfor import decode_blocks, encode_blocks
from railtally.llm.queries import table, token_file_contents
from railtally.llm.token_files import TokenFile, read_token_files, write_token_files
from railtally.llm.tokenizing import Vocabulary
from railtally.llm.words import lengths_to_offsets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text


def vocabulary() -> Vocabulary:
    return Vocabulary.named("word_bpe_49k.json", end_id=1)


def reference_token_stream(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary().path)
    stream = []
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        stream.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return stream


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(1, 200)), min_size=1, max_size=8
    ),
    st.integers(0, 100),
)
def test_blocks_round_trip_at_any_bit_width(runs, percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(1 << bits, size=count) for bits, count in runs]
    )

    data, sizes = encode_blocks(values, percentile)

    assert (
        decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] += 1 << 18

    assert encode_blocks(values)[1].tolist() == [7 + 3 * 16 + 2 * 3]
    assert encode_blocks(values, percentile=100)[1].tolist() == [7 + 19 * 16]


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rng = Random(5)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 100_000),
                *(random_text(rng, 50) for _ in range(60)),
            ],
            -3,
        )
    )
    rows += [(900, "a"), (900, "a"), (900, "b"), (None, "no id")]
    (tmp_path / "00000000-0000000-lost-attempt.pfor").write_bytes(b"half a file")

    write_token_files(
        documents(spark, rng.sample(rows, len(rows))), vocabulary(), str(tmp_path), 1000
    )

    assert read_token_files(spark, str(tmp_path)).orderBy(
        "start"
    ).collect() == reference_token_stream(rows)
    assert len(list(tmp_path.glob("*.pfor"))) > 5
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), vocabulary(), str(tmp_path))


def test_supports_range_reads_and_rejects_truncated_file(spark, tmp_path):
    rows = [(0, random_text(Random(6), 300))]
    write_token_files(
        documents(spark, rows), vocabulary(), str(tmp_path / "with space")
    )
    content = next(tmp_path.glob("*/*.pfor")).read_bytes()

    token_file = TokenFile(pa.BufferReader(content))
    expected_bytes = reference_token_stream(rows)[0][3]

    for start, end in [
        (0, 0),
        (0, 1),
        (127, 129),
        (128, 256),
        (300, 300),
        (5, len(expected_bytes) // 4),
    ]:
        assert (
            token_file.ids(start, end).tobytes() == expected_bytes[4 * start : 4 * end]
        )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_handles_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), vocabulary(), str(tmp_path))

    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_report_matches_reference_on_sample_corpus(spark, sample_store):
    stream = reference_token_stream(
        sorted(
            table(spark, sample_store, "documents").select("doc_id", "text").collect()
        )
    )

    report_df = token_file_contents(spark, sample_store)

    assert sorted(report_df.collect()) == [
        (*row[:3], zlib.crc32(row[3])) for row in stream
    ]
