"""Stage a corpus as text blocks for multi-pass operators that compare hashes across the corpus.

Texts are written to the shared folder once and never shuffled. In each pass, a task reads a block together with the
rows keyed to it, such as the responses from an ``Exchange``. A task needs roughly 16 times ``block_bytes`` of memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from railtally.llm.files import attempt_file_name, create_file, open_file
from railtally.llm.frames import (
    BatchIterator,
    select_id_and_text,
    map_batches,
    map_groups,
    materialize,
)
from railtally.llm.words import SLICE_BYTES, SLICE_ROWS, split_batches
from railtally.runtime import broadcast_if_small

BLOCK_BYTES = 8 * 1024**2
# A document address packs the block number in the high bits and the position within the block in this many low bits.
POSITION_BITS = 20

_ORDINAL_BITS = 18
_TYPICAL_WORD_BYTES = 6


@dataclass(frozen=True)
class Block:
    """A numbered block of documents (``doc_id``, ``text``, ``text_key``), sorted by id with nulls last."""

    number: int
    docs: pa.RecordBatch

    @property
    def addresses(self) -> np.ndarray:
        return (self.number << POSITION_BITS) + np.arange(len(self.docs))

    def places(self, addresses: np.ndarray) -> np.ndarray:
        return addresses - (self.number << POSITION_BITS)


class TextBlocks:
    """A staged corpus: files of about ``block_bytes`` of text in a shared folder, plus a catalog of those files."""

    def __init__(
        self, docs: DataFrame, id_col: str, text_col: str, folder: str, block_bytes: int
    ) -> None:
        self._folder = folder

        def write_blocks(batches: BatchIterator) -> BatchIterator:
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for ordinal, batch in enumerate(_rebatch_by_size(batches, block_bytes)):
                file_name = attempt_file_name(ordinal, ".arrow")
                with create_file(f"{folder}/{file_name}") as file:
                    with pa.ipc.new_file(file, batch.schema, options=options) as writer:
                        writer.write(
                            batch.sort_by(
                                [("doc_id", "ascending"), ("text_key", "ascending")]
                            )
                        )
                block_number = (
                    TaskContext.get().partitionId() << _ORDINAL_BITS
                ) + ordinal
                text_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
                yield pa.record_batch(
                    {
                        "block": [block_number],
                        "file": [file_name],
                        "n_bytes": [text_bytes],
                    }
                )

        texts = select_id_and_text(docs, id_col, text_col).withColumn(
            "text_key", xxhash64("text")
        )
        self._catalog = materialize(
            map_batches(texts, write_blocks, "block long, file string, n_bytes long"),
            "catalog",
        )
        self.count, n_bytes = self._catalog.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)"
        ).first()
        self.estimated_words = n_bytes // _TYPICAL_WORD_BYTES

    def map(
        self,
        func: Callable[[Block, BatchIterator], BatchIterator],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every block or, given ``side_input``, only to the blocks in its ``block`` column."""
        folder = self._folder
        block_inputs = self._catalog.select("block", "file")
        if side_input is not None:
            block_inputs = side_input.join(
                broadcast_if_small(block_inputs, self.count), "block"
            )

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_batch = next(batches)
            with open_file(f"{folder}/{first_batch['file'][0]}") as file:
                docs = pa.ipc.open_file(
                    file, options=pa.ipc.IpcReadOptions(use_threads=False)
                ).get_batch(0)
            yield from func(
                Block(first_batch["block"][0].as_py(), docs),
                itertools.chain([first_batch], batches),
            )

        return map_groups(block_inputs, ["block"], self.count, process_block, schema)


def _rebatch_by_size(batches: BatchIterator, block_bytes: int) -> BatchIterator:
    """Regroup rows into batches of about ``block_bytes``, regardless of Spark's input batch size."""
    slices = split_batches(batches, min(block_bytes // 8, SLICE_BYTES))
    for first_slice in slices:
        buffer = [first_slice]
        n_bytes = first_slice.nbytes
        n_rows = len(first_slice)
        while (
            n_bytes < block_bytes
            and n_rows + SLICE_ROWS <= 1 << POSITION_BITS
            and (next_slice := next(slices, None))
        ):
            buffer.append(next_slice)
            n_bytes = n_bytes + next_slice.nbytes
            n_rows = n_rows + len(next_slice)
        yield pa.concat_batches(buffer)
