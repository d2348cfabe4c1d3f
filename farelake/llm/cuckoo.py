"""A cuckoo filter: a compact set with deletion. It has false positives but no false negatives."""

import math
import random
from typing import Self

import numpy as np
from numpy.typing import ArrayLike

from farelake.llm.arrays import hash_integers

_FINGERPRINT_DTYPE = np.dtype("<u2")
_SLOTS_PER_BUCKET = 4
_EMPTY = 0
_MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """An insertion found no free slot. The filter has lost an entry and must be rebuilt."""


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit key in one of two four-slot candidate buckets.

    The false positive rate is at most about 1 in 8,000. Only remove keys that were added, because
    another key could have the same fingerprint.
    """

    def __init__(self, slots: bytes):
        self._buckets = (
            np.frombuffer(slots, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from distinct keys, with capacity for at least 25% more."""
        num_buckets = 2 ** math.ceil(
            math.log2(len(keys) / _SLOTS_PER_BUCKET / 0.75 + 1)
        )
        while True:
            cuckoo_filter = cls(
                bytes(num_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
            try:
                cuckoo_filter.add(keys)
            except FilterFullError:
                num_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the slots. Pass the result to the constructor to restore the filter."""
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, *candidate_buckets = self._addresses(keys)
        return (
            np.hstack(self._buckets[candidate_buckets]) == fingerprints[:, None]
        ).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys. If both buckets are full, evict entries to their alternate buckets."""
        rng = random.Random(0)
        for fingerprint, primary_bucket, bucket in np.column_stack(
            self._addresses(keys)
        ).tolist():
            if self._replace(primary_bucket, _EMPTY, fingerprint):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, _EMPTY, fingerprint):
                    break
                evicted = int(rng.choice(self._buckets[bucket].tolist()))
                self._replace(bucket, evicted, fingerprint)
                fingerprint = evicted
                bucket = self._other_bucket(bucket, evicted)
            else:
                raise FilterFullError

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys."""
        for fingerprint, *candidate_buckets in np.column_stack(
            self._addresses(keys)
        ).tolist():
            if not any(
                self._replace(bucket, fingerprint, _EMPTY)
                for bucket in candidate_buckets
            ):
                raise KeyError("Only a key that was added can be removed")

    def _addresses(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hash_integers(keys)
        fingerprints = np.maximum(hashes >> 48, 1).view(np.int64)
        primary_buckets = (hashes & len(self._buckets) - 1).view(np.int64)
        return (
            fingerprints,
            primary_buckets,
            self._other_bucket(primary_buckets, fingerprints),
        )

    def _other_bucket(self, bucket: ArrayLike, fingerprint: ArrayLike) -> ArrayLike:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER >> 8) & len(self._buckets) - 1

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
