"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np

from chatterlake.llm.texts import hash_each, run_bounds

_TRIAL_BATCH_SIZE = 32


class PerfectHash:
    """Maps ``n`` distinct byte strings to slots 0 to ``n - 1`` without collisions. Unknown keys get an arbitrary slot.

    Keys are hashed into ``n`` buckets. Buckets are processed largest first, and each is assigned a displacement that
    maps all its keys to free slots. Single-key buckets store a remaining slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._size = len(keys)
        self._seed = next(
            seed
            for seed in count()
            if len(np.unique(hash_each(keys, seed))) == len(keys)
        )
        self._displacements = np.zeros(self._size, np.int64)

        hashes = hash_each(keys, self._seed)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        colliding_indices = np.lexsort([buckets, -bucket_sizes])[
            : np.count_nonzero(bucket_sizes > 1)
        ]
        is_free = np.ones(self._size, bool)
        for key_indices in np.split(
            colliding_indices, run_bounds(buckets[colliding_indices])
        )[1:-1]:
            self._displacements[buckets[key_indices[0]]], slots = self._search(
                hashes[key_indices], is_free
            )
            is_free[slots] = False
        self._displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot for each key."""
        hashes = hash_each(keys, self._seed)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def _search(
        self, hashes: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, np.ndarray]:
        for batch_start in count(0, _TRIAL_BATCH_SIZE):
            candidate_slots = self._displaced(
                hashes, np.arange(batch_start, batch_start + _TRIAL_BATCH_SIZE)[:, None]
            )
            for trial in np.flatnonzero(is_free[candidate_slots].all(axis=1)):
                if len(set(candidate_slots[trial].tolist())) == len(hashes):
                    return batch_start + trial, candidate_slots[trial]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        multiplier = np.uint64(0x9E3779B97F4A7C15)
        return (
            ((hashes ^ displacements.astype(np.uint64) * multiplier) * multiplier >> 32)
            % self._size
        ).astype(np.int64)
