"""Vectorized word tokenization and n-gram hashing, using NumPy arrays over Arrow buffers."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2 * 1024**2
SLICE_ROWS = 2048


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


# Byte translation tables that normalize text before it is split on spaces.
PRESERVE_CASE = _build_translation_table(WHITESPACE, fold_case=False)
LOWER_CASE = _build_translation_table(WHITESPACE, fold_case=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    WHITESPACE + string.punctuation.encode(), fold_case=True
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def get_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values``, delimited by ``offsets``, into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of ``texts`` within the byte and row limits. A text over ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by row count and the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], max_bytes, max_rows)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes = PRESERVE_CASE
    ) -> TokenizedTexts:
        raw, text_offsets = get_bytes_and_offsets(texts)
        # Pad the buffer so an 8-byte read from any position in a word stays in bounds.
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != ord(" ")
        continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:]])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts
        return cls(
            data,
            starts,
            lengths.astype(np.int32),
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def window_fits(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        is_valid = np.ones(len(self), bool)
        tail_counts = np.minimum(self.counts, n - 1)
        is_valid[concat_ranges(self.bounds[1:] - tail_counts, tail_counts)] = False
        return is_valid

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to ``max_bytes``."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = np.empty(len(self), np.uint64)
        for batch in _iter_cache_sized_slices(len(self)):
            starts = self.starts[batch]
            lengths = self.lengths[batch].clip(max=max_bytes)
            sums = (
                mix64(blocks[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
                + lengths.astype(np.uint64) * _GOLDEN
            )
            long_words = np.flatnonzero(lengths > 8)
            n_extra_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_extra_blocks)
            offsets = 8 * concat_ranges(1, n_extra_blocks)
            masked = (
                blocks[starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[(lengths[word_idx] - offsets).clip(max=8)]
            )
            np.add.at(sums, word_idx, mix64(mix64(masked) + offsets.astype(np.uint64)))
            hashes[batch] = sums
        return hashes

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        starts = self.starts[mask]
        offsets = np.append(
            np.column_stack([starts, starts + self.lengths[mask]]), len(self.data)
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        words = with_gaps.take(np.arange(0, len(with_gaps), 2)).cast(pa.string())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(mask)[self.bounds], words),
            " ",
        )


def hash_ngrams(word_hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash the n-gram starting at each position. Values are unspecified for n-grams that run past the end."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for batch in _iter_cache_sized_slices(len(word_hashes) - n + 1, at_least=n):
        current = word_hashes[batch.start : batch.stop + n - 1] + np.uint64(seed)
        width = 1
        while width < n:
            step = min(width, n - width)
            current = mix64(current[:-step] * _GOLDEN + current[step:])
            width = width + step
        hashes[batch] = current
    return hashes


def _iter_cache_sized_slices(count: int, at_least: int = 0) -> Iterator[slice]:
    size = max(1 << 15, at_least)
    return (slice(start, min(start + size, count)) for start in range(0, count, size))
