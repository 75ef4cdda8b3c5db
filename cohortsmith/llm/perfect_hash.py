"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho, Dietzfelbinger 2009)."""

from __future__ import annotations

from itertools import count

import numpy as np

from cohortsmith.llm.arrays import sizes_to_offsets, splitmix64_mix

KEYS_PER_BUCKET = 2
SEEDS_PER_TRY = 32


class MinimalPerfectHash:
    """Maps n distinct 64-bit keys one-to-one onto [0, n), and unknown keys to arbitrary slots.

    Keys are hashed into small buckets. In descending size order, each bucket is assigned the first
    seed that maps its keys to free slots. Single-key buckets encode a free slot directly as a
    negative seed.
    """

    def __init__(self, keys: np.ndarray):
        if not len(keys) or len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._size = len(keys)
        self._seeds = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int32)
        buckets = self._buckets(keys)
        sizes = np.bincount(buckets, minlength=len(self._seeds))
        bucketed_keys = keys[np.argsort(buckets)]
        offsets = sizes_to_offsets(sizes)
        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            self._seeds[bucket] = self._place(
                bucketed_keys[offsets[bucket] : offsets[bucket + 1]], occupied
            )
        self._seeds[sizes == 1] = ~np.flatnonzero(~occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._buckets(keys)]
        return np.where(seeds < 0, ~seeds, self._displace(keys, seeds))

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self._seeds))).astype(np.int64)

    def _displace(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (
            splitmix64_mix(keys + seeds.astype(np.uint64)) % np.uint64(self._size)
        ).astype(np.int64)

    def _place(self, keys: np.ndarray, occupied: np.ndarray) -> int:
        for base_seed in count(0, SEEDS_PER_TRY):
            candidate_slots = self._displace(
                keys, np.arange(base_seed, base_seed + SEEDS_PER_TRY)[:, None]
            )
            for offset in np.flatnonzero(~occupied[candidate_slots].any(axis=1)):
                if len(set(candidate_slots[offset].tolist())) == len(keys):
                    occupied[candidate_slots[offset]] = True
                    return base_seed + offset
