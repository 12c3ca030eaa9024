"""Pack documents into fixed-length training sequences using first-fit decreasing within random groups.

A document is split into pieces only if it exceeds the sequence length. Token ids are materialized once. Bin packing
shuffles only the piece lengths, and the token ids are shuffled only if the caller selects them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr, monotonically_increasing_id

from railtally.llm.frames import (
    BatchIterator,
    select_id_and_text,
    map_batches,
    map_groups,
    materialize,
)
from railtally.llm.tokenizing import ENCODE_BYTES, ID_TYPE, Vocabulary
from railtally.llm.words import (
    pack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)

SEQUENCE_LENGTH = 1024
PIECES_PER_GROUP = 50_000


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node holds the maximum of its two children."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._free = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity. Return the bin index and the item's offset in it."""
        free, node = self._free, 1
        while node < self._first_leaf:
            node = 2 * node + (free[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= length
        while node > 1 and free[node // 2] != (
            max_free := max(free[node], free[node ^ 1])
        ):
            node //= 2
            free[node] = max_free
        return placement


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each item. Items of equal length are placed in input order."""
    order = np.argsort(-lengths, kind="stable")
    tree = TournamentTree(len(lengths), capacity)
    placements = np.empty((len(lengths), 2), np.int64)
    placements[order] = np.reshape(
        [tree.place(length) for length in lengths[order].tolist()], (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece with its position in a sequence.

    The columns are ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    (unique, with gaps between groups), ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers.

    Null or empty text encodes to just the end-of-text token, and long texts span as many sequences as needed. Every
    row is packed, including duplicates and rows with a null id. Ties in length are broken by id, so the result does
    not depend on the partitioning. Other columns are ignored, and empty input returns no rows.
    """

    def tokenize_and_split(batches: BatchIterator) -> BatchIterator:
        # Token ids are returned to Spark uncompressed, so use half the usual batch size.
        for batch in split_batches(batches, ENCODE_BYTES // 2, max_rows=1 << 16):
            token_ids, doc_offsets = vocabulary.encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            n_pieces = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(0, n_pieces) * sequence_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
            }
            columns |= {
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pack_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids_crc32", "piece")]
        )
        bins, offsets = first_fit_decreasing(
            group["length"].to_numpy(), sequence_length
        )
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = map_batches(
        select_id_and_text(docs, id_col, text_col), tokenize_and_split, schema
    ).withColumn("ids_crc32", crc32("ids"))
    pieces = materialize(
        pieces.withColumn("piece", monotonically_increasing_id()), "pieces"
    )

    # Full-length pieces of a long document each fill a bin, so they can be assigned to any group.
    n_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    group_expr = (
        f"pmod(xxhash64({seed}, doc_id, start, ids_crc32), {n_groups}) AS group"
    )
    piece_lengths = pieces.selectExpr(
        group_expr, "piece", "doc_id", "start", "length", "ids_crc32"
    )
    placements = map_groups(
        piece_lengths,
        ["group"],
        n_groups,
        pack_group,
        "piece long, sequence_id long, offset long",
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    return pieces.join(placements, "piece").select(columns)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence with ``n_tokens``, ``n_padding``, piece ``offsets`` and ``ids``.

    A sequence is padded to ``sequence_length``, unless its length is a power of two and so fits a shorter batch.
    """
    sorted_parts = expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    padding_expr = (
        f"unhex(repeat('{np.array(pad_id, ID_TYPE).tobytes().hex()}', int(n_padding)))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts, expr("sum(length) AS n_tokens"))
        .selectExpr(
            "*",
            f"IF(bit_count(n_tokens) = 1, 0, {sequence_length} - n_tokens) AS n_padding",
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "n_padding",
            "parts.offset AS offsets",
            f"concat(aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids)), {padding_expr}) AS ids",
        )
    )
