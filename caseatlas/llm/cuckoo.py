"""A cuckoo filter, based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014)."""

from __future__ import annotations

import numpy as np

from caseatlas.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
# The filter is considered full if an insert has not finished after this many eviction rounds.
_MAX_KICKS = 500


class FilterFullError(Exception):
    """An insert found no free slot. The filter has lost entries and must be rebuilt."""


class CuckooFilter:
    """An approximate set of 64-bit hashes that supports deletion, using 16-bit fingerprints.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Only hashes
    present in the filter may be deleted; the caller must confirm this against an exact table.
    """

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct ``hashes`` with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(np.zeros((n_buckets, _SLOTS_PER_BUCKET), "<u2"))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._buckets)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary = self._locate(hashes)
        stored = np.hstack(
            [self._buckets[primary], self._buckets[self._other(primary, fingerprints)]]
        )
        return (stored == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        if len(self) + len(hashes) > self._buckets.size:
            raise FilterFullError
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return
            # Insert one fingerprint per bucket per pass, evicting another if the bucket is full.
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._buckets[targets] == _EMPTY_SLOT
            random_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), random_slots)
            evicted = self._buckets[targets, slots]
            self._buckets[targets, slots], fingerprints[first_idx] = (
                fingerprints[first_idx],
                evicted,
            )
            pending = fingerprints != _EMPTY_SLOT
            fingerprints, buckets = (
                fingerprints[pending],
                self._other(buckets, fingerprints)[pending],
            )
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        fingerprints, primary = self._locate(hashes)
        while len(fingerprints):
            in_primary = (self._buckets[primary] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_primary, primary, self._other(primary, fingerprints))
            targets, first_idx = np.unique(buckets, return_index=True)
            matches = self._buckets[targets] == fingerprints[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("a hash to delete is not in the filter")
            self._buckets[targets, matches.argmax(axis=1)] = _EMPTY_SLOT
            fingerprints = np.delete(fingerprints, first_idx)
            primary = np.delete(primary, first_idx)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's non-zero fingerprint and primary bucket index."""
        hashes = hashes.astype(np.uint64)
        fingerprints = (
            (hashes >> np.uint64(40)) % np.uint64(0xFFFF) + np.uint64(1)
        ).astype("<u2")
        return fingerprints, (hashes % np.uint64(len(self._buckets))).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's alternate bucket index, given either of its two buckets."""
        xor_masks = mix64(fingerprints.astype(np.uint64)) % np.uint64(
            len(self._buckets)
        )
        return buckets ^ xor_masks.astype(np.int64)
