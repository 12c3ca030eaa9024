"""Tests for direct and relayed hash exchange between blocks and buckets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from railtally.llm.blocks import BLOCK_BYTES
from railtally.llm.exchange import (
    KEYS_PER_BUCKET,
    DistinctKeys,
    Exchange,
    decode_replies,
)
from railtally.llm.words import mix64


@pytest.mark.parametrize(("lanes", "width"), [(7, 1), (3, 5), (2, 200)])
def test_every_key_receives_reply_from_its_bucket(spark, lanes, width):
    rng = np.random.default_rng(21)
    exchange = Exchange(lanes, width, {"keys": np.uint32, "uses": np.int64})
    blocks = [
        mix64(rng.integers(400, size=size, dtype=np.uint64))
        for size in (0, 1, 300, 50, 0, 700, 120, 9, 260)
    ]
    keys = [DistinctKeys(hashes) for hashes in blocks]
    packets = pa.Table.from_batches(
        exchange.packets(block, block_keys, uses=block_keys.counts())
        for block, block_keys in enumerate(keys)
    )

    def count_other_occurrences(keys: np.ndarray, uses: np.ndarray) -> np.ndarray:
        return (keys[:, None] == keys) @ uses - 1

    packets_df = spark.createDataFrame(packets, exchange.packet_schema).withColumn(
        "note", -col("block")
    )
    replies = exchange.replies(packets_df, count_other_occurrences).toArrow()

    global_counts = Counter(np.concatenate(blocks).tolist())
    for block, hashes in enumerate(blocks):
        block_replies = replies.filter(pc.field("block") == block)
        expected = [global_counts[key] - 1 for key in hashes.tolist()]
        assert (
            keys[block].per_occurrence(decode_replies(block_replies)).tolist()
            == expected
        )
        assert pc.sum(block_replies["n_marked"]).as_py() == np.count_nonzero(
            decode_replies(block_replies)
        )
        assert set(block_replies["note"].to_pylist()) == {-block}


@pytest.mark.parametrize("terabytes", [1, 10, 100])
def test_avoids_small_packets_at_scale(terabytes):
    bytes_per_word = 6
    exchange = Exchange.sized(terabytes * 10**12 // bytes_per_word, KEYS_PER_BUCKET)
    keys = DistinctKeys(
        mix64(np.arange(BLOCK_BYTES // bytes_per_word, dtype=np.uint64))
    )

    assert len(keys.hashes) / len(exchange.packets(0, keys)) > 200
    assert KEYS_PER_BUCKET / exchange.width > 200
