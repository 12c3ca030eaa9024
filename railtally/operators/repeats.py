"""Find candidate duplicates with a Bloom filter, without shuffling full rows.

Most keys in a table are unique, so a window or aggregation would shuffle their rows unnecessarily. Here only key
hashes are shuffled. Duplicate hashes are added to a fixed-size Bloom filter, which is broadcast.

The filter has no false negatives. Its false positive rate is about 1% at 2.5 million keys and rises as it fills.
False positives only send more rows to the exact check downstream, so they do not affect results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from railtally.operators.relational import aggregate, with_columns
from railtally.runtime import MAX_BROADCAST_ROWS, checkpoint

# The Bloom filter is a table of at most this many 64-bit words. Each key sets four bits in a single word.
BLOOM_FILTER_WORDS = MAX_BROADCAST_ROWS

_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_key_hash, {shift}) & 63))"
    for shift in (40, 46, 52, 58)
)


def split_duplicate_candidates(
    df: DataFrame, keys: Iterable[str], num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with guaranteed unique keys and candidate duplicates, which include all rows of duplicate keys.

    ``keys`` are SQL expressions, and nulls compare equal. Both outputs rescan ``df``, so it should be materialized.
    """
    hashed_df = _with_key_hash(df, keys)
    bloom_df = checkpoint(_build_bloom_filter(hashed_df, "count(*) > 1", num_words))
    return _apply_bloom_filter(
        hashed_df, bloom_df, num_words, "left_anti"
    ), _apply_bloom_filter(hashed_df, bloom_df, num_words, "left_semi")


def find_candidate_rows(
    df: DataFrame, keys: Iterable[str], having: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows for keys that satisfy the aggregate condition ``having``, and for a few false positive keys.

    Keys with colliding hashes are aggregated together, so the condition must remain true when a group gains rows.
    """
    hashed_df = _with_key_hash(df, keys)
    return _apply_bloom_filter(
        hashed_df,
        _build_bloom_filter(hashed_df, having, num_words),
        num_words,
        "left_semi",
    )


def _with_key_hash(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    return with_columns(df, _key_hash=f"xxhash64({', '.join(keys)})")


def _build_bloom_filter(hashed_df: DataFrame, having: str, num_words: int) -> DataFrame:
    matched_df = aggregate(hashed_df, ["_key_hash"], _wanted=having).filter("_wanted")
    return aggregate(
        with_columns(matched_df, _word=f"pmod(_key_hash, {num_words})"),
        ["_word"],
        _bits=f"bit_or({_BLOOM_MASK_EXPR})",
    )


def _apply_bloom_filter(
    hashed_df: DataFrame, bloom_df: DataFrame, num_words: int, how: str
) -> DataFrame:
    might_contain = expr(
        f"pmod(_key_hash, {num_words}) = _word AND (_bits | {_BLOOM_MASK_EXPR}) = _bits"
    )
    return hashed_df.join(broadcast(bloom_df), might_contain, how).drop("_key_hash")
