"""A vectorized cuckoo filter (Fan et al., 2014) for arrays of 64-bit keys."""

from __future__ import annotations

import numpy as np

from railtally.llm.words import mix64

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500


class FilterOverflow(Exception):
    """Raised when a fingerprint is dropped for lack of a free slot. Rebuild a larger filter from the original keys."""


class CuckooFilter:
    """Stores 16-bit fingerprints, each in one of two four-slot buckets. Lookups have no false negatives.

    The false positive rate is about 1 in 8,000. The bucket count is a power of two, and 0 marks an empty slot.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self._slots = slots.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def with_capacity(cls, capacity: int) -> CuckooFilter:
        return cls(
            np.zeros(1 << (max(capacity, 2 * SLOTS_PER_BUCKET) - 1).bit_length(), "<u2")
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").copy())

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    @property
    def capacity(self) -> int:
        return self._slots.size

    def __len__(self) -> int:
        return np.count_nonzero(self._slots)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other_row(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Insert a fingerprint for each key. If a bucket is full, evict an existing entry to its alternate bucket."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        if len(self) + len(keys) > self.capacity:
            raise FilterOverflow
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                return
            bucket_idx, first_idx = np.unique(buckets, return_index=True)
            is_empty = self._slots[bucket_idx] == 0
            slot_idx = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(bucket_idx)),
            )
            self._slots[bucket_idx, slot_idx], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self._slots[bucket_idx, slot_idx],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other_row(buckets, fingerprints)
        raise FilterOverflow

    def add_unseen(self, keys: np.ndarray) -> np.ndarray:
        """Insert missing keys as if processed sequentially, and return a mask of the keys that were already present."""
        found = np.ones(len(keys), bool)
        pending = np.arange(len(keys))
        while len(pending := pending[~self.contains(keys[pending])]):
            # Duplicate keys share a bucket, so inserting one key per bucket lets the rest match on the next pass.
            first_idx = pending[
                np.unique(self._locate(keys[pending])[1], return_index=True)[1]
            ]
            self.add(keys[first_idx])
            found[first_idx] = False
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Delete one fingerprint per key. Removing a key that was never added may delete another key's fingerprint."""
        fingerprints, buckets = self._locate(keys)
        for _ in range(4 * SLOTS_PER_BUCKET):
            is_match = self._slots[buckets] == fingerprints[:, None]
            matched_idx = np.flatnonzero(is_match.any(axis=1))
            first_idx = matched_idx[
                np.unique(buckets[matched_idx], return_index=True)[1]
            ]
            self._slots[buckets[first_idx], is_match[first_idx].argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            buckets = np.delete(buckets, first_idx)
            buckets = self._other_row(buckets, fingerprints)
        if len(fingerprints):
            raise KeyError(f"{len(fingerprints)} keys were never added.")

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64))
        return ((hashes >> 40) % 0xFFFF + 1).astype("<u2"), (
            hashes % len(self._slots)
        ).astype(np.int64)

    def _other_row(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % len(self._slots) | 1
        ).astype(np.int64)
