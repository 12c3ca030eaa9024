"""Round-trip tests for WARC files. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.errors import PySparkException

from railtally.llm import warc
from railtally.operators.relational import create_local_df
from tests.comparing import assert_same_frames, assert_same_rows
from tests.llm.corpora import with_conflicting_columns

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "é" * 500


def pages_frame(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(2)
    )


def build_warc_record(payload: bytes, *fields: str) -> bytes:
    header = "".join(
        f"{field}\r\n"
        for field in ("WARC/1.0", f"content-length: {len(payload)}", *fields)
    )
    return f"{header}\r\n".encode() + payload + b"\r\n\r\n"


def test_round_trip_handles_edge_case_pages_and_revisits(spark, tmp_path):
    expected = [
        *[
            (5, RECORD_LIKE_PAYLOAD, 2),
            (2, RECORD_LIKE_PAYLOAD, None),
            (2, RECORD_LIKE_PAYLOAD, None),
        ],
        *[
            (None, RECORD_LIKE_PAYLOAD, None),
            (0, "x" * 99, None),
            (1, "x" * 99, None),
            (3, None, None),
            (4, "", None),
        ],
        *[
            (6, "é" * 50, None),
            (7, "é" * 50, 6),
            (7, "é" * 50, 6),
            (8, "long" * 50_000, None),
        ],
    ]
    urls = [None, "https://example.org/é x\r\nPage-ID: 99"]
    pages_df = pages_frame(
        spark,
        [(page_id, urls[i % 2], html) for i, (page_id, html, _) in enumerate(expected)],
    )

    warc.write_archives(
        warc.page_chunks(pages_df, chunk_bytes=100), str(tmp_path), archive_bytes=1000
    )

    assert_same_rows(
        warc.describe_records(warc.read_archives(spark, str(tmp_path), chunk_bytes=333))
        .drop("url")
        .collect(),
        [
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                "revisit" if ref_id else "response",
                ref_id,
            )
            for page_id, html, ref_id in expected
            for payload in [(html or "").encode()]
        ],
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(archives) > 2 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )
    assert (
        b"".join(archives).count(RECORD_LIKE_PAYLOAD.encode()) == 3
    ), "a revisit carries no payload"


def test_chunks_have_cumulative_digests_and_can_be_rewritten(spark, tmp_path):
    warc.write_archives(
        warc.page_chunks(pages_frame(spark, [(1, "https://example.org/", "abcdefg")])),
        f"{tmp_path}/a",
    )

    chunks = warc.read_archives(spark, f"{tmp_path}/a", chunk_bytes=3)

    assert chunks.select(
        "chunk_number", "is_last", "chunk", "bytes_so_far", "digest_so_far"
    ).collect() == [
        (
            index,
            index == 2,
            prefix[3 * index :],
            len(prefix),
            hashlib.sha256(prefix).hexdigest(),
        )
        for index, prefix in enumerate([b"abc", b"abcdef", b"abcdefg"])
    ]
    warc.write_archives(chunks, f"{tmp_path}/b")
    assert_same_frames(
        warc.read_archives(spark, f"{tmp_path}/b", chunk_bytes=3), chunks
    )
    with pytest.raises(PySparkException, match="do not follow each other"):
        warc.write_archives(chunks.filter("chunk_number != 1"), f"{tmp_path}/c")


def test_reads_third_party_archives_without_catalog(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(build_warc_record(b"note", "warc-type: warcinfo"))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(build_warc_record(b"text", "WARC-Type: conversion"))
    )

    chunks = warc.read_archives(spark, str(tmp_path))

    assert sorted(chunks.select("record_type", "chunk").collect()) == [
        ("conversion", b"text"),
        ("warcinfo", b"note"),
    ]


def test_reads_large_record_with_bounded_memory():
    stream = io.BytesIO(build_warc_record(bytes(50_000_000)))

    tracemalloc.start()
    size = sum(len(row["chunk"]) for row in warc.read_chunks(stream))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert size == 50_000_000 and peak < 8 * warc.CHUNK_BYTES


@pytest.mark.parametrize(
    "archive",
    [
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        build_warc_record(b"payload")[:-6],
        build_warc_record(b"payload")[:-1],
        build_warc_record(
            b"payload", "WARC-Type: response", "WARC-Payload-Digest: sha256:" + "0" * 64
        ),
    ],
)
def test_corrupt_archive_raises(archive):
    with pytest.raises(warc.DamagedArchiveError):
        list(warc.read_chunks(io.BytesIO(archive)))


def test_round_trip_handles_empty_table(spark, tmp_path):
    warc.write_archives(warc.page_chunks(pages_frame(spark, [])), str(tmp_path))

    assert (
        warc.describe_records(warc.read_archives(spark, str(tmp_path))).collect() == []
    )
