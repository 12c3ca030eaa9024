"""Store a corpus as one stream of token ids, in document order, in files of patched frame-of-reference (PFOR) blocks.

Each file contains the encoded blocks, a block offset index, document metadata, and a footer with the block and document
counts. This allows random access to any range of ids without decoding the preceding data. The directory's catalog lists
each file with its offset in the stream.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railtally.llm.files import CATALOG, attempt_file_name, create_file, open_file
from railtally.llm.frames import (
    BatchIterator,
    select_id_and_text,
    map_batches,
    materialize,
    write_table,
)
from railtally.llm.pfor import BLOCK_SIZE, PERCENTILE, decode_blocks, encode_blocks
from railtally.llm.tokenizing import ENCODE_BYTES, ID_TYPE, Vocabulary
from railtally.llm.words import pack_binary_array, lengths_to_offsets, split_batches
from railtally.sources.files import Folder

TOKENS_PER_FILE = 64 * 1024**2

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<QQ8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<i8")])
_TOKENS_PER_BATCH = 2048 * BLOCK_SIZE


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    tokens_per_file: int = TOKENS_PER_FILE,
    percentile: float = PERCENTILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize all documents and write them to a new directory in ascending document id order.

    Null or empty text is encoded as just the end-of-text token. A document is never split across files, regardless of
    length. Every row is written: null ids sort last, and rows with the same id are ordered by text. Other columns are
    ignored, and empty input produces an empty catalog.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.has(CATALOG):
        raise FileExistsError(f"{folder.uri} holds token files already.")
    uri = folder.uri

    def write_partition(batches: BatchIterator) -> BatchIterator:
        pending = split_batches(
            batches, min(ENCODE_BYTES, tokens_per_file), max_rows=1 << 16
        )
        for file_index, first_batch in enumerate(pending):
            file_name = attempt_file_name(file_index, ".pfor")
            with create_file(f"{uri}/{file_name}") as file:
                writer = _TokenFileWriter(file, percentile)
                for batch in itertools.chain([first_batch], pending):
                    writer.add(batch["doc_id"], *vocabulary.encode(batch["text"]))
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            yield pa.record_batch({"file": [file_name], "n_tokens": [writer.n_tokens]})

    texts = select_id_and_text(docs, id_col, text_col)
    sort_key = texts["doc_id"].asc_nulls_last()
    sorted_docs = texts.repartitionByRange(
        sort_key, texts["text"].substr(1, 16)
    ).sortWithinPartitions(sort_key, "text")
    files = materialize(
        map_batches(sorted_docs, write_partition, "file string, n_tokens long"),
        "token-files",
    )
    # This unpartitioned window processes only one row per file.
    write_table(
        files.selectExpr("*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"),
        folder / CATALOG,
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (32-bit little-endian)."""
    uri = Folder(spark, path).uri

    def read_partition(batches: BatchIterator) -> BatchIterator:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_file(f"{uri}/{entry['file']}") as file:
                yield from TokenFile(file).documents(entry["start"])

    catalog = spark.read.parquet(f"{uri}/{CATALOG}")
    files = catalog.repartition(max(catalog.count(), 1))
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, file: pa.NativeFile) -> None:
        end = file.size() - _FOOTER.size
        if end < 0 or not (footer := file.read_at(_FOOTER.size, end)).endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 1)
        document_bytes = _DOCUMENT_DTYPE.itemsize * n_documents
        self._file = file
        self._block_starts = np.frombuffer(
            file.read_at(index_bytes, end - document_bytes - index_bytes), "<i8"
        )
        self._documents = np.frombuffer(
            file.read_at(document_bytes, end - document_bytes), _DOCUMENT_DTYPE
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the file-relative range ``[start, end)``, reading only the required blocks."""
        parts = [np.empty(0, ID_TYPE)]
        for first in range(start - start % BLOCK_SIZE, end, _TOKENS_PER_BATCH):
            last = min(first + _TOKENS_PER_BATCH, end) - 1
            offsets = self._block_starts[first // BLOCK_SIZE : last // BLOCK_SIZE + 2]
            data = np.frombuffer(
                self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
            )
            parts.append(
                decode_blocks(data, offsets[:-1] - offsets[0])[
                    max(start - first, 0) : end - first
                ]
            )
        return np.concatenate(parts)

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        doc_offsets = lengths_to_offsets(self._documents["n_tokens"])
        batch_starts = np.unique(
            doc_offsets[:-1] // _TOKENS_PER_BATCH, return_index=True
        )[1]
        for start, end in itertools.pairwise([*batch_starts, len(self._documents)]):
            entries = self._documents[start:end]
            offsets = doc_offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["lacks_id"].copy()
                    ),
                    "start": file_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_binary_array(
                        self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


class _TokenFileWriter:
    """Streaming block writer that buffers only the block index, the document metadata and one partial block."""

    def __init__(self, file: pa.NativeFile, percentile: float) -> None:
        self._file, self._percentile = file, percentile
        self._unfinished = np.empty(0, ID_TYPE)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            np.diff(offsets),
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._unfinished, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % BLOCK_SIZE
        self._write_blocks(token_ids[:aligned_length])
        self._unfinished = token_ids[aligned_length:].copy()

    def finish(self) -> None:
        self._write_blocks(self._unfinished)
        sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        self._file.write(lengths_to_offsets(sizes).astype("<i8").tobytes())
        self._file.write(documents.tobytes())
        self._file.write(_FOOTER.pack(len(sizes), len(documents), _MAGIC))

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), _TOKENS_PER_BATCH):
            data, sizes = encode_blocks(
                token_ids[start : start + _TOKENS_PER_BATCH], self._percentile
            )
            self._file.write(data)
            self._block_sizes.append(sizes)
