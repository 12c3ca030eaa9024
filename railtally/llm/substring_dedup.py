"""Substring deduplication by iterative window doubling.

A window of words can be a duplicate only if both of its halves are. Only the first level therefore scans every
position, using short windows and short keys. Each later level extends the duplicate windows to twice the length and
counts again, until no candidates remain or the requested length is reached.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railtally.llm.blocks import BLOCK_BYTES, Block, TextBlocks
from railtally.llm.exchange import (
    KEYS_PER_BUCKET,
    DistinctKeys,
    Exchange,
    decode_replies,
    unpack_packets,
)
from railtally.llm.frames import BatchIterator
from railtally.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    mark_run_starts,
    hash_ngrams,
)
from railtally.runtime import new_scratch_path

WINDOW_WORDS = 20
# Most shorter windows repeat by chance, so counting them would prune too few candidates.
FIRST_LEVEL_WORDS = 5


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """Remove all words in windows that already occurred earlier in the same document or in one with a lower id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces) for
    each row. Words are split on ASCII whitespace and compared without normalization, using a hash of at least 64 bits
    per window. Longer duplicates are covered by their windows, so doubling can stop at ``window``.

    Null or empty text has no words, and long texts are not truncated. Null ids sort last. Rows with the same id are
    ordered arbitrarily, so a duplicated row loses its passages in all but one copy. Other columns are ignored, and
    empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= FIRST_LEVEL_WORDS:
        lengths.insert(0, half)
    blocks = TextBlocks(
        docs,
        id_col,
        text_col,
        new_scratch_path(docs.sparkSession, "blocks"),
        block_bytes,
    )
    *_, (level, replies) = _iter_levels(
        blocks,
        (_Level(length, length == window) for length in lengths),
        keys_per_bucket,
    )

    def deduplicate_block(block: Block, reply_batches: BatchIterator) -> BatchIterator:
        words = TokenizedTexts.of(block.docs["text"])
        # If doubling stopped early, no window is marked.
        coverage = np.cumsum(
            level.marked(words.hashes(), reply_batches), dtype=np.int32
        )
        coverage[window:] = coverage[window:] - coverage[:-window]
        yield pa.record_batch(
            {
                "doc_id": block.docs["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(coverage > 0)[words.bounds]),
                "kept_text": words.joined(coverage == 0),
            }
        )

    return blocks.map(
        deduplicate_block,
        "doc_id long, n_words long, n_removed long, kept_text string",
        replies,
    )


def repeat_lengths(
    docs: DataFrame,
    first_length: int = FIRST_LEVEL_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """Profile duplicate lengths to help choose a window size, doubling the length until no duplicates remain.

    Returns ``doc_id``, ``length`` and ``n_windows`` (windows that also occur elsewhere) for each row and length with
    duplicates. These levels use short keys, so about 1 in 4,000 candidates is a false positive. Edge cases are handled
    as in ``remove_repeated_passages``.
    """
    blocks = TextBlocks(
        docs,
        id_col,
        text_col,
        new_scratch_path(docs.sparkSession, "blocks"),
        block_bytes,
    )

    def count_duplicates(block: Block, reply_batches: BatchIterator) -> BatchIterator:
        words = TokenizedTexts.of(block.docs["text"])
        reply_table = pa.Table.from_batches(reply_batches)
        hashes = words.hashes()
        lengths = reply_table["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            is_duplicate = _Level(length).marked(
                hashes, reply_table.filter(lengths == length).to_batches()
            )
            counts = np.diff(lengths_to_offsets(is_duplicate)[words.bounds])
            columns = {
                "doc_id": block.docs["doc_id"],
                "length": np.full(len(counts), length),
                "n_windows": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)

    levels = (_Level(first_length << doublings) for doublings in itertools.count())
    all_replies = None
    for level, replies in _iter_levels(blocks, levels, keys_per_bucket):
        replies = replies.withColumn("length", lit(level.length))
        all_replies = replies if all_replies is None else all_replies.union(replies)
    return blocks.map(
        count_duplicates, "doc_id long, length long, n_windows long", all_replies
    )


def _iter_levels(
    blocks: TextBlocks, levels: Iterator[_Level], keys_per_bucket: int
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield each level with its bucket replies, stopping after the first level with no duplicates."""
    previous = None
    replies = None
    n_candidates = blocks.estimated_words
    for level in levels:
        replies = level.replies(
            blocks, previous, replies, n_candidates, keys_per_bucket
        )
        yield level, replies
        previous = level
        n_candidates = replies.selectExpr("sum(n_repeated + n_marked)").first()[0]
        if not n_candidates:
            return


@dataclass(frozen=True)
class _Level:
    """Duplicate detection at one window length. Marks every occurrence, or all but the first if ``later_only``."""

    length: int
    later_only: bool = False

    def replies(
        self,
        blocks: TextBlocks,
        prev: _Level | None,
        prev_replies: DataFrame | None,
        n_keys: int,
        keys_per_bucket: int,
    ) -> DataFrame:
        """Check other blocks for the windows whose halves were both marked at the previous level, ``prev``."""
        extra_dtypes = (
            {"checks": np.uint64, "doc_ids": np.int64} if self.later_only else {}
        )
        exchange = Exchange.sized(n_keys, keys_per_bucket, **extra_dtypes)

        def emit_packets(block: Block, reply_batches: BatchIterator) -> BatchIterator:
            words = TokenizedTexts.of(block.docs["text"])
            hashes = words.hashes()
            candidates = words.window_fits(self.length)
            if prev:
                duplicate_halves = prev.marked(hashes, reply_batches)
                candidates &= duplicate_halves & np.roll(
                    duplicate_halves, prev.length - self.length
                )
            keys = DistinctKeys(hash_ngrams(hashes, self.length)[candidates])
            extra_fields = {}
            if self.later_only:
                first_positions = np.flatnonzero(candidates)[keys.firsts()]
                doc_ids = (
                    block.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                )
                extra_fields["checks"] = hash_ngrams(hashes, self.length, seed=1)[
                    first_positions
                ]
                extra_fields["doc_ids"] = doc_ids[words.owners()[first_positions]]
            packets = exchange.packets(block.number, keys, **extra_fields)
            counts = keys.counts()
            # The block's candidate bitmap is attached to the first packet and returned with the replies.
            n_remaining = len(packets) - 1
            bitmaps = pa.array(
                [np.packbits(candidates).tobytes(), *[b""] * n_remaining]
            )
            n_local_duplicates = pa.array(
                [int(counts[counts > 1].sum()), *[0] * n_remaining]
            )
            yield packets.append_column("candidates", bitmaps).append_column(
                "n_repeated", n_local_duplicates
            )

        packets = blocks.map(
            emit_packets,
            f"{exchange.packet_schema}, candidates binary, n_repeated long",
            prev_replies,
        )
        return exchange.replies(
            packets, _occurs_earlier if self.later_only else _occurs_elsewhere
        )

    def marked(self, word_hashes: np.ndarray, replies: BatchIterator) -> np.ndarray:
        """Return a mask of the words in a block that start a duplicate window, given this level's replies."""
        replies = pa.Table.from_batches(replies)
        mask = np.unpackbits(
            unpack_packets(replies["candidates"], np.uint8), count=len(word_hashes)
        ).astype(bool)
        keys = DistinctKeys(hash_ngrams(word_hashes, self.length)[mask])
        in_other_block = decode_replies(replies).astype(bool)
        is_duplicate = keys.per_occurrence(in_other_block | (keys.counts() > 1))
        if self.later_only:
            is_duplicate[keys.firsts()] = in_other_block
        mask[np.flatnonzero(mask)] = is_duplicate
        return mask


def _occurs_elsewhere(keys: np.ndarray) -> np.ndarray:
    distinct = DistinctKeys(keys)
    return distinct.per_occurrence(distinct.counts() > 1)


def _occurs_earlier(
    keys: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    order = np.lexsort((doc_ids, checks, keys))
    seen_before = np.empty(len(keys), bool)
    seen_before[order] = ~mark_run_starts(keys[order], checks[order])
    return seen_before
