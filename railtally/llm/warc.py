"""Read and write WARC 1.1 archives as a chunked record table, with one row per record id and chunk number.

Both directions stream payloads instead of buffering them in full. The writer compresses chunks incrementally, and the
reader emits each chunk with the running payload length and SHA-256, so the last chunk has the final values.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from railtally.llm.files import CATALOG, attempt_file_name, create_file, open_file
from railtally.llm.frames import (
    BatchIterator,
    map_batches,
    materialize,
    text_of,
    write_table,
)
from railtally.runtime import broadcast_if_small
from railtally.sources.files import Folder

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 * 1024**2
MIN_REVISIT_BYTES = 100
MAX_HEADER_BYTES = 16 * 1024**2

# The standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "declared_bytes": pa.int64(),
        "declared_digest": pa.string(),
    }
)

_BATCH_BYTES = 4 * 1024**2
_BATCH_ROWS = 4096
_GZIP_LEVEL = 3
_RECORD_END = b"\r\n\r\n"


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or has a payload digest mismatch."""


def page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Convert pages to a chunked record table, using the UTF-8 encoded HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the ``response``
    and each duplicate a ``revisit`` with one empty chunk. Null HTML gives an empty payload, and long HTML spans
    multiple chunks. Null URLs are preserved, and a page with a null id is always a response. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input gives empty output.
    """
    records = pages.select(
        pages[id_col].cast("long").alias("page_id"),
        pages[url_col].cast("string").alias("url"),
        text_of(pages, html_col).cast("binary").alias("payload"),
    ).selectExpr("*", "sha2(payload, 256) AS declared_digest")
    originals = (
        records.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("declared_digest")
        .agg(expr("min(page_id) AS original_id"), expr("max(page_id) AS last_id"))
        .where("original_id < last_id")
    )
    records = records.join(
        broadcast_if_small(materialize(originals, "originals")),
        "declared_digest",
        "left",
    )
    records = records.selectExpr(
        "*", "coalesce(page_id > original_id, false) AS revisits"
    ).selectExpr(
        f"{_record_id('page_id')} AS record_id",
        "IF(revisits, 'revisit', 'response') AS record_type",
        "page_id",
        "url",
        f"'{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}' AS date",
        f"IF(revisits, {_record_id('original_id')}, NULL) AS refers_to_record",
        "IF(revisits, 0L, length(payload)) AS declared_bytes",
        "declared_digest",
        "IF(revisits, X'', payload) AS payload",
    )
    starts = f"sequence(1, greatest(length(whole), 1), {chunk_bytes})"
    chunk_array = f"transform({starts}, at -> substring(whole, at, {chunk_bytes}))"
    # The outer lambda reads the payload once per row instead of once per chunk.
    chunks = f"posexplode(transform(array(payload), whole -> {chunk_array})[0]) AS (chunk_number, chunk)"
    is_last = f"(chunk_number + 1L) * {chunk_bytes} >= declared_bytes AS is_last"
    return records.selectExpr("* EXCEPT (payload)", chunks).selectExpr("*", is_last)


def write_archives(
    chunks: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write a chunked record table of HTML pages to a new folder of ``.warc.gz`` files, one gzip member per record.

    A record's chunks must be consecutive within one partition, as produced by ``page_chunks`` and ``read_archives``.
    """
    folder = Folder(chunks.sparkSession, path)
    if folder.has(CATALOG):
        raise FileExistsError(f"{folder.uri} holds archives already.")
    uri = folder.uri

    def write_partition(batches: BatchIterator) -> BatchIterator:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        for file_index, first_row in enumerate(rows):
            name = attempt_file_name(file_index, ".warc.gz")
            n_records = 0
            n_bytes = 0
            with create_file(f"{uri}/{name}") as file:
                for first_chunk in itertools.chain([first_row], rows):
                    n_bytes += sum(
                        map(
                            file.write,
                            _gzip_member(_serialize_record(first_chunk, rows)),
                        )
                    )
                    n_records += 1
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    write_table(
        map_batches(
            chunks, write_partition, "file string, n_records long, n_bytes long"
        ),
        folder / CATALOG,
    )


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives listed in a folder's catalog into a chunked record table with ``CHUNK_SCHEMA``.

    If there is no catalog, all ``.warc`` and ``.warc.gz`` files are read. A corrupt archive fails the job.
    """
    folder = Folder(spark, path)
    uri = folder.uri
    if folder.has(CATALOG):
        files = spark.read.parquet(folder / CATALOG).select("file")
    else:
        listing = spark.read.load(uri, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
        files = listing.selectExpr("substring_index(path, '/', -1) AS file")

    def read_partition(batches: BatchIterator) -> BatchIterator:
        for name in itertools.chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with open_file(f"{uri}/{name}") as file:
                stream = (
                    pa.CompressedInputStream(file, "gzip")
                    if name.endswith(".gz")
                    else file
                )
                yield from _batch_rows(
                    read_chunks(io.BufferedReader(stream, 1024**2), chunk_bytes)
                )

    return map_batches(
        files.repartition(max(files.count(), 1)),
        read_partition,
        from_arrow_schema(CHUNK_SCHEMA).toDDL(),
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarize each response and revisit read as ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` (a page id) and ``url``.

    A revisit inherits the length and digest of its referenced response, or nulls if that is missing from ``chunks``.
    """
    records = materialize(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").drop(
            "chunk"
        ),
        "records",
    )
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    payload_cols = ["bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"]
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    ref_ids = revisits.select("refers_to_record").distinct()
    originals = materialize(
        originals.join(ref_ids, "refers_to_record").dropDuplicates(
            ["refers_to_record"]
        ),
        "originals",
    )
    resolved = revisits.join(broadcast_if_small(originals), "refers_to_record", "left")
    summary = responses.selectExpr(
        "page_id", *payload_cols, "record_type", "bigint(NULL) AS refers_to", "url"
    )
    return summary.unionByName(resolved.select(summary.columns))


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Yield the chunk rows of an uncompressed archive. HTTP headers are excluded from the payload."""
    while version := stream.readline(64):
        if not version.startswith(b"WARC/"):
            raise DamagedArchiveError(
                f"Expected the start of a record, found {version!r}."
            )
        fields, _ = _read_fields(stream, MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdigit():
            raise DamagedArchiveError("A record does not state its length.")
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= _read_fields(stream, min(size, MAX_HEADER_BYTES))[1]
        record = _parse_record_metadata(fields) | {"declared_bytes": size}
        digest = hashlib.sha256()
        for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            if len(chunk := stream.read(end - start)) < end - start:
                raise DamagedArchiveError(f"Record {record['record_id']} is cut off.")
            digest.update(chunk)
            progress = {
                "is_last": end == size,
                "bytes_so_far": end,
                "digest_so_far": digest.hexdigest(),
            }
            yield record | progress | {"chunk_number": chunk_number, "chunk": chunk}
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise DamagedArchiveError(
                f"Record {record['record_id']} does not end where its length says."
            )
        if record["record_type"] == "response" and record["declared_digest"] not in (
            None,
            digest.hexdigest(),
        ):
            raise DamagedArchiveError(
                f"The payload of record {record['record_id']} does not match its digest."
            )


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next blank line and return them with the number of bytes read."""
    fields, bytes_read = {}, 0
    while (line := stream.readline(max_bytes - bytes_read)).rstrip(b"\r\n"):
        bytes_read += len(line)
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read + len(line)


def _parse_record_metadata(fields: dict[str, str]) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").lower().partition(":")
    url = fields.get("warc-target-uri")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": None if url == UNKNOWN_URL else url,
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "declared_digest": (
            digest if algorithm == "sha256" and len(digest) == 64 else None
        ),
    }


def _serialize_record(first_chunk: dict, rows: Iterator[dict]) -> Iterator[bytes]:
    """Serialize one WARC record incrementally, consuming its remaining chunks from ``rows``."""
    length = (
        f"Content-Length: {first_chunk['declared_bytes']}\r\n"
        if first_chunk["record_type"] == "response"
        else ""
    )
    http_header = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{length}\r\n"
    )
    fields = {
        "WARC-Type": first_chunk["record_type"],
        "WARC-Record-ID": first_chunk["record_id"],
        "WARC-Date": first_chunk["date"],
        "WARC-Target-URI": quote(
            first_chunk["url"] or UNKNOWN_URL, safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": first_chunk["declared_digest"]
        and f"sha256:{first_chunk['declared_digest']}",
        "WARC-Refers-To": first_chunk["refers_to_record"],
        "WARC-Profile": (
            REVISIT_PROFILE if first_chunk["record_type"] == "revisit" else None
        ),
        "Page-ID": first_chunk["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + first_chunk["declared_bytes"],
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode()
    for chunk_number, row in enumerate(itertools.chain([first_chunk], rows)):
        if (row["record_id"], row["chunk_number"]) != (
            first_chunk["record_id"],
            chunk_number,
        ):
            break
        yield row["chunk"]
        if row["is_last"]:
            yield _RECORD_END
            return
    raise ValueError(
        f"The chunks of record {first_chunk['record_id']} do not follow each other in one partition."
    )


def _gzip_member(chunks: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def _batch_rows(rows: Iterator[dict]) -> BatchIterator:
    for first_row in rows:
        batch, size = [first_row], len(first_row["chunk"])
        while (
            size < _BATCH_BYTES
            and len(batch) < _BATCH_ROWS
            and (row := next(rows, None))
        ):
            batch.append(row)
            size += len(row["chunk"])
        yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)


def _record_id(id_col: str) -> str:
    """Build SQL for a name-based UUID of page id and digest, so a revisit can reference its response without a join."""
    name_hash = f"md5(concat_ws(':', string({id_col}), declared_digest))"
    return f"regexp_replace({name_hash}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
