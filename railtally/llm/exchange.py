"""Corpus-wide lookup of each block's hashes, returning a one-byte result per hash.

Equal hashes are shuffled to the same bucket of bounded size. They are packed into binary packets to avoid the overhead
of one Spark row per hash. Each block deduplicates its hashes first, so even a hot key is sent only once per block.

Buckets are grouped into lanes, and a block sends one packet per lane. With few buckets, each bucket is its own lane.
With millions, each packet would hold a single hash, so the lane count drops to the square root of the bucket count, and
relays regroup the packets of many blocks by bucket and route the results back. This costs two extra shuffles, but keeps
hundreds of hashes per packet at 100 TB. Both modes give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from railtally.llm.frames import map_groups, materialize
from railtally.llm.words import (
    pack_binary_array,
    lengths_to_offsets,
    mark_run_starts,
    get_bytes_and_offsets,
)
from railtally.runtime import temporary_folder, write_and_reopen

# A task needs about 64 bytes of memory per key in a bucket.
KEYS_PER_BUCKET = 1_000_000
# With more buckets, a packet from a default-sized block would be smaller than its Spark row overhead.
MAX_DIRECT_BUCKETS = 1 << 16

_KEY_TYPE = np.uint32
# A slot is a bucket's index within its lane.
_SLOT_TYPE = np.uint16

# Takes a bucket's ``keys`` and their payload values as keyword arguments, and returns an integer below 256 per key.
KeyResolver = Callable[..., np.ndarray]


class DistinctKeys:
    """A block's distinct ``hashes``, in the sorted order used for both requests and replies."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._starts = np.flatnonzero(mark_run_starts(hashes[self._order]))
        self.hashes = hashes[self._order[self._starts]]

    def counts(self) -> np.ndarray:
        return np.diff(self._starts, append=len(self._order))

    def firsts(self) -> np.ndarray:
        """Return the index of each distinct hash's first occurrence in the input."""
        return np.minimum.reduceat(self._order, self._starts)

    def per_occurrence(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct hash to one value per input hash, in input order."""
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(values, self.counts())
        return expanded


@dataclass(frozen=True)
class Exchange:
    """One lookup round over ``lanes`` lanes of ``width`` buckets each. ``kinds`` maps each field sent to its dtype.

    The high 32 bits of a hash select the bucket, and only the low 32 bits are sent as its key. Distinct hashes can
    therefore collide, about once per 4,000 keys at the default bucket size, but equal hashes always match.
    """

    lanes: int
    width: int
    kinds: Mapping[str, type]

    @classmethod
    def sized(
        cls, n_keys: int, keys_per_bucket: int, **payload_dtypes: type
    ) -> Exchange:
        n_buckets = max(1, math.ceil(n_keys / keys_per_bucket))
        width = 1 if n_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(n_buckets)
        return cls(
            math.ceil(n_buckets / width), width, {"keys": _KEY_TYPE, **payload_dtypes}
        )

    @property
    def buckets(self) -> int:
        return self.lanes * self.width

    @property
    def packet_schema(self) -> str:
        return f"lane long, block long, {self._values_schema}" + (
            ", slots binary" if self.width > 1 else ""
        )

    @property
    def _values_schema(self) -> str:
        return ", ".join(f"{name} binary" for name in self.kinds)

    def packets(
        self, block: int, keys: DistinctKeys, **payload: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a block's keys and payload into rows matching ``packet_schema``. Always returns at least one row."""
        lanes, slots = np.divmod(
            ((keys.hashes >> 32) * self.buckets >> 32).astype(np.uint32), self.width
        )
        used_lanes = (
            lanes[mark_run_starts(lanes)]
            if len(lanes)
            else np.array([block % self.lanes])
        )
        offsets = np.append(lanes.searchsorted(used_lanes), len(lanes))
        fields = {"keys": keys.hashes, **payload}
        columns = {
            "lane": used_lanes.astype(np.int64),
            "block": np.full(len(used_lanes), block),
        }
        columns |= {
            name: pack_binary_array(np.asarray(fields[name], dtype), offsets)
            for name, dtype in self.kinds.items()
        }
        if self.width > 1:
            columns["slots"] = pack_binary_array(slots.astype(_SLOT_TYPE), offsets)
        return pa.record_batch(columns)

    def replies(self, packets: DataFrame, resolver: KeyResolver) -> DataFrame:
        """Return one materialized row per packet: ``lane``, ``block``, ``answers`` and the nonzero count ``n_marked``.

        Extra columns are passed through unchanged. Every bucket processes the blocks in the same order.
        """
        if self.width == 1:
            return materialize(
                self._answered(packets, ["lane"], "block", resolver), "replies"
            )
        with temporary_folder(packets.sparkSession, "packets") as folder:
            # A lane has as many relays as buckets, so a relay holds as many keys as a bucket.
            packets = packets.withColumn("relay", pmod(xxhash64("block"), self.width))
            packets = write_and_reopen(packets, f"{folder}/sent")
            relay_replies = self._answered(
                self._forwarded(packets), ["lane", "slot"], "relay", resolver
            )
            return materialize(
                self._handed_back(packets.drop(*self.kinds), relay_replies), "replies"
            )

    def _answered(
        self, packets: DataFrame, bucket: list[str], sender: str, resolver: KeyResolver
    ) -> DataFrame:
        def resolve_bucket(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by(sender)
            results = resolver(
                **{
                    name: unpack_packets(rows[name], dtype)
                    for name, dtype in self.kinds.items()
                }
            )
            return _with_results(
                rows.drop_columns(list(self.kinds)),
                results,
                _packet_offsets(rows["keys"], _KEY_TYPE),
            )

        return map_groups(
            packets,
            bucket,
            self.buckets,
            resolve_bucket,
            _reply_schema(packets.drop(*self.kinds)),
        )

    def _forwarded(self, packets: DataFrame) -> DataFrame:
        """Regroup each relay's keys into one packet per destination bucket."""

        def regroup_by_bucket(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("block")
            slots = unpack_packets(rows["slots"], _SLOT_TYPE)
            order, (used_slots, counts) = np.argsort(slots, kind="stable"), np.unique(
                slots, return_counts=True
            )
            columns = {
                name: np.full(len(used_slots), rows[name][0].as_py())
                for name in ("lane", "relay")
            }
            columns["slot"] = used_slots.astype(np.int64)
            for name, dtype in self.kinds.items():
                columns[name] = pack_binary_array(
                    unpack_packets(rows[name], dtype)[order], lengths_to_offsets(counts)
                )
            return pa.table(columns)

        requests = packets.select("lane", "relay", "block", "slots", *self.kinds)
        schema = f"lane long, relay long, slot long, {self._values_schema}"
        return map_groups(
            requests, ["lane", "relay"], self.buckets, regroup_by_bucket, schema
        )

    def _handed_back(self, requests: DataFrame, relay_replies: DataFrame) -> DataFrame:
        """Route the results back to their original packets by inverting each relay's regrouping."""
        passthrough = requests.drop("relay", "slots")
        passthrough_cols = passthrough.columns

        def regroup_by_block(rows: pa.Table) -> pa.Table:
            packets, replies = (
                rows.filter(rows[name].is_valid()).sort_by(name)
                for name in ("block", "slot")
            )
            order = np.argsort(
                unpack_packets(packets["slots"], _SLOT_TYPE), kind="stable"
            )
            results = np.empty(len(order), np.uint8)
            results[order] = unpack_packets(replies["answers"], np.uint8)
            return _with_results(
                packets.select(passthrough_cols),
                results,
                _packet_offsets(packets["slots"], _SLOT_TYPE),
            )

        combined = requests.unionByName(
            relay_replies.drop("n_marked"), allowMissingColumns=True
        )
        return map_groups(
            combined,
            ["lane", "relay"],
            self.buckets,
            regroup_by_block,
            _reply_schema(passthrough),
        )


def decode_replies(replies: pa.Table) -> np.ndarray:
    """Decode a block's replies into one result per distinct key, in request order."""
    return unpack_packets(replies.sort_by("lane")["answers"], np.uint8)


def unpack_packets(packets: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(get_bytes_and_offsets(packets)[0].tobytes(), kind)


def _packet_offsets(packets: pa.ChunkedArray, kind: type) -> np.ndarray:
    return (
        lengths_to_offsets(pc.binary_length(packets).to_numpy())
        // np.dtype(kind).itemsize
    )


def _with_results(rows: pa.Table, results: np.ndarray, offsets: np.ndarray) -> pa.Table:
    rows = rows.append_column(
        "answers", pack_binary_array(results.astype(np.uint8), offsets)
    )
    return rows.append_column(
        "n_marked", pa.array(np.diff(lengths_to_offsets(results != 0)[offsets]))
    )


def _reply_schema(passthrough: DataFrame) -> str:
    return ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in passthrough.dtypes),
            "answers binary",
            "n_marked long",
        ]
    )
