"""A static membership filter using about nine bits per key (Graf and Lemire, *Binary Fuse Filters*, 2022).

It has no false negatives and a false positive rate of 1/256.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from tapetalk.llm.kernels.arrays import hash_uint64


@dataclass(frozen=True)
class BinaryFuseFilter:
    """Maps each key to one slot in each of three consecutive segments. The slots XOR to the key's fingerprint."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "BinaryFuseFilter":
        """Build a filter from 64-bit ``keys``. Construction is deterministic."""
        keys = np.unique(keys)
        num_keys = max(len(keys), 2)
        segment_length = 1 << int(math.log(num_keys, 3.33) + 2.25)
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        num_slots = max(math.ceil(capacity / segment_length), 3) * segment_length
        candidates = (
            cls(seed, segment_length, np.zeros(num_slots, np.uint8))
            for seed in itertools.count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        slot_indices, fingerprints = self._hashed(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _hashed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_hashes = hash_uint64(
            hash_uint64(keys.view(np.uint64)) + np.uint64(self.seed)
        )
        offset_hashes = hash_uint64(key_hashes).view(np.int64)
        segments = (key_hashes >> np.uint64(8)).view(np.int64) % (
            len(self.slots) // self.segment_length - 2
        )
        offsets = (offset_hashes[:, None] >> np.array([0, 21, 42])) & (
            self.segment_length - 1
        )
        return (
            segments[:, None] + np.arange(3)
        ) * self.segment_length + offsets, key_hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if peeling fails."""
        slot_indices, fingerprints = self._hashed(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )
        peeled = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            rows, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peeled.append((rows, singletons[first_indices]))
            affected_slots = slot_indices[rows].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(rows, 3))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        for rows, targets in reversed(peeled):
            self.slots[targets] = fingerprints[rows] ^ np.bitwise_xor.reduce(
                self.slots[slot_indices[rows]], axis=1
            )
        return not key_counts.any()
