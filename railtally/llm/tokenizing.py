"""Batch tokenization with a per-worker cache that avoids tokenizing the same word repeatedly."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from railtally.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    iter_text_slices,
)

# Token ids are serialized to binary with this dtype between pipeline steps.
ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 8 * 1024**2
MAX_CACHED_BYTES = 32 * 1024**2

_PROBE_TEXT = "It's 12  o'clock,\n\n naïve\tone.Two, \nΟΔΟΣ of the\xa0 end... "
# A space or line feed followed by one or more ASCII or Latin-1 letters.
_PLAIN_WORD = r"\A[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+\z"


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` file accessible to every executor, and the end-of-document token id.

    Special token strings in the input are encoded as their special ids unless ``special_as_text`` is set.
    """

    path: str
    end_id: int
    special_as_text: bool = False

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Create a vocabulary from a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, offsets = _get_encoder(self.path, self.special_as_text).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """Splits texts at word ends and caches the token ids of each word, including its leading whitespace.

    Byte-level and word-level tokenizers never merge across these boundaries, so the ids match whole-text encoding.
    If splitting changes the ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, special_as_text: bool) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        # These two characters represent a space and a line feed in a byte-level vocabulary.
        self._opens_word = np.array([token.startswith(("Ġ", "Ċ")) for token in tokens])
        self._closes_word = np.array(
            [bool(suffix) and token.endswith(suffix) for token in tokens]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._cuts_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )
        self._words, self._ids = self._words[:0], self._ids[:0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._cuts_words and _word_end_mask(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary)
        id_offsets = ids.offsets.to_numpy()
        word_indices = dict_encoded.indices.to_numpy().astype(np.int64)
        counts = np.diff(id_offsets)[word_indices]
        flat_ids = ids.values.to_numpy().astype(ID_TYPE, copy=False)[
            concat_ranges(id_offsets[word_indices], counts)
        ]
        return flat_ids, lengths_to_offsets(counts)[splits.searchsorted(text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES:
            # Evict the newest entries: frequent words appear early, so older entries get more cache hits.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(False)
            & self._cuts_words
        )
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        new_words = words.take(misses[is_plain]), words.take(misses[~is_plain])
        new_ids = [
            tokenize(word_group[batch].to_pylist())
            for word_group, tokenize in zip(
                new_words, (self._tokenize_together, self._tokenize_apart)
            )
            for batch in iter_text_slices(word_group, max_bytes=1 << 16, max_rows=256)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, *new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize_together(self, words: list[str]) -> pa.Array:
        """Tokenize plain words as one string, which is twice as fast, and recover word boundaries from the tokens."""
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                ["".join(words)], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )
        boundaries = (
            np.flatnonzero(self._closes_word[ids[:-1]] | self._opens_word[ids[1:]]) + 1
        )
        if len(boundaries) != len(words) - 1:
            return self._tokenize_apart(words)
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], boundaries, [len(ids)]]), ids
        )

    def _tokenize_apart(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag word ends in ``data[:-1]``: a visible character before whitespace, or a letter before a period or comma."""
    current, following = data[:-1], data[1:]
    # Visible ASCII and two-byte UTF-8 characters from U+00C0 onwards are never whitespace.
    is_visible = (current > 0x20) & (current < 0x7F)
    is_visible[1:] |= (current[:-1] >= 0xC3) & (current[:-1] <= 0xDF)
    is_letter = (current >= ord("a")) & (current <= ord("z"))
    # Lowercase Latin-1 letters, excluding the division sign in the same range.
    is_letter[1:] |= (
        (current[:-1] == 0xC3) & (current[1:] >= 0x9F) & (current[1:] != 0xB7)
    )
    next_is_space, next_is_punct = (
        (following == a) | (following == b) for a, b in (b" \n", b".,")
    )
    return is_visible & next_is_space | is_letter & next_is_punct


@lru_cache(maxsize=1)
def _get_encoder(path: str, special_as_text: bool) -> _CachingEncoder:
    # Each task has one core, so tokenizer threads would only add context switches.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(path, special_as_text)
