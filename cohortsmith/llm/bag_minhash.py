"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Weights are discretised to integers. Each weight level of a shingle has a Poisson process of rate 1,
whose points are assigned to random signature components, and each component keeps its earliest
point. Two bags match on a component if and only if that point comes from a level present in both,
which happens with probability equal to their weighted Jaccard similarity.

The processes form a hierarchy. One parent process generates the points for each range of levels 1,
2, 3-4, 5-8, ..., and random binary splits assign each point to a single level. A shingle of weight
w thus needs about log2(w) generators, each stopping once it exceeds its bag's maximum component time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from cohortsmith.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    splitmix64_mix,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from cohortsmith.llm.words import NON_WHITESPACE, split_words

MAX_BURST_SIZE = 32
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
# Points pack a float32 time in the high bits and a 32-bit id in the low bits, so they sort by time.
_NO_POINT = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF_BITS


@dataclass(frozen=True)
class Bags:
    """Shingle multisets. Bag `i` spans `bounds[i]:bounds[i + 1]` of `shingles` and `weights`.

    Shingles are sorted within each bag.
    """

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], shingle_size: int) -> Bags:
        """Count shingles of `shingle_size` words. A shorter or empty text yields one shingle."""
        words = split_words(texts, NON_WHITESPACE)
        padded_counts = np.maximum(words.counts, shingle_size)
        pad_positions = np.repeat(words.bounds[1:], padded_counts - words.counts)
        word_hashes = np.insert(words.vocabulary_hashes()[words.ids], pad_positions, 0)
        ngram_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        sizes = padded_counts - shingle_size + 1
        shingles = ngram_hashes[
            concat_ranges(sizes_to_offsets(padded_counts)[:-1], sizes)
        ]
        bounds = sizes_to_offsets(sizes)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = np.diff(run_starts, append=len(shingles))
        return cls(shingles[run_starts], weights, np.searchsorted(run_starts, bounds))

    def digests(self) -> list[bytes]:
        """Return a 128-bit content hash of each bag."""
        entries = np.column_stack([self.shingles, self.weights.view(np.uint64)])
        return [
            xxhash.xxh3_128_digest(entries[a:b])
            for a, b in pairwise(self.bounds.tolist())
        ]


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute BagMinHash signatures, as one row of `num_hashes` 32-bit components per bag."""
    min_points = np.full((len(bags.bounds) - 1, num_hashes), _NO_POINT)
    bag_ids, seeds, rates, levels = _poisson_processes(bags)
    last_times, num_drawn = np.zeros(len(bag_ids)), 0
    while bag_ids.size:
        # Use the same burst sizes for every bag so that a point's time never depends on its bag.
        burst_size = min(num_drawn // 2 + 1, MAX_BURST_SIZE)
        counters = np.arange(num_drawn, num_drawn + burst_size, dtype=np.uint64)[
            :, None
        ]
        draws = splitmix64_mix(seeds + counters * GOLDEN_GAMMA)
        interarrivals = -np.log(((draws >> _HALF_BITS) + 0.5) / 2**32) / rates
        times = last_times + (
            interarrivals.cumsum(axis=0) if burst_size > 1 else interarrivals
        )

        eligible = np.flatnonzero(times <= _stopping_times(min_points)[bag_ids])
        process = eligible % len(bag_ids)
        point = splitmix64_mix(draws.ravel()[eligible])
        component = (draws.ravel()[eligible] & _LOW_HALF_MASK) * np.uint64(
            num_hashes
        ) >> _HALF_BITS
        level = (point >> _HALF_BITS).view(np.int64) & (rates[process] - 1)
        time_bits = (
            times.ravel()[eligible].astype(np.float32).view(np.uint32).astype(np.uint64)
        )
        packed = (time_bits << _HALF_BITS) | (point & _LOW_HALF_MASK)
        slot = bag_ids[process] * num_hashes + component.view(np.int64)
        np.minimum.at(
            min_points.ravel(),
            slot,
            np.where(level < levels[process], packed, _NO_POINT),
        )

        active = np.flatnonzero(times[-1] <= _stopping_times(min_points)[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        levels = levels[active]
        last_times = times[-1, active]
        num_drawn = num_drawn + burst_size
    return min_points.astype(np.uint32)


def _poisson_processes(bags: Bags) -> tuple[np.ndarray, ...]:
    """Return each parent process's bag id, seed, rate and number of levels present in the bag."""
    depths = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = segment_ids(depths)
    depth = concat_ranges(np.zeros_like(depths), depths)
    levels_below = (1 << depth) >> 1
    seeds = splitmix64_mix(bags.shingles[shingle_idx] + depth.view(np.uint64))
    bag_ids = segment_ids(np.diff(bags.bounds))[shingle_idx]
    return (
        bag_ids,
        seeds,
        np.maximum(levels_below, 1),
        bags.weights[shingle_idx] - levels_below,
    )


def _stopping_times(min_points: np.ndarray) -> np.ndarray:
    """Return, for each bag, a time after which no point can change its signature."""
    max_times = (
        (min_points.max(axis=1) >> _HALF_BITS).astype(np.uint32).view(np.float32)
    )
    return np.nextafter(max_times, np.float32(np.inf)).astype(np.float64)


class BagOverlap:
    """Exact weighted Jaccard similarity checks between the bags of one tile."""

    def __init__(self, bags: Bags, threshold: float):
        self._threshold = threshold
        _, ids, doc_freqs = np.unique(
            bags.shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[ids] > 1
        self._totals = np.add.reduceat(bags.weights, bags.bounds[:-1])
        self._shared_totals = np.add.reduceat(
            bags.weights * is_shared, bags.bounds[:-1]
        )
        self._ids = ids[is_shared]
        self._weights = bags.weights[is_shared]
        self._bounds = sizes_to_offsets(is_shared)[bags.bounds]
        self._pivot_weights = np.zeros(len(doc_freqs), np.int64)

    def __call__(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose similarity to `pivot` meets the threshold."""
        # The overlap is bounded by the weight that either bag shares with the rest of the tile.
        max_overlaps = np.minimum(
            self._shared_totals[pivot], self._shared_totals[candidates]
        )
        candidates = self._reaching(pivot, candidates, max_overlaps)
        if not candidates.size:
            return candidates
        pivot_slice = slice(self._bounds[pivot], self._bounds[pivot + 1])
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        entry_idx = concat_ranges(self._bounds[candidates], sizes)
        self._pivot_weights[self._ids[pivot_slice]] = self._weights[pivot_slice]
        min_weights = np.minimum(
            self._weights[entry_idx], self._pivot_weights[self._ids[entry_idx]]
        )
        self._pivot_weights[self._ids[pivot_slice]] = 0
        return self._reaching(
            pivot,
            candidates,
            np.add.reduceat(min_weights, sizes_to_offsets(sizes)[:-1]),
        )

    def _reaching(
        self, pivot: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        unions = self._totals[pivot] + self._totals[candidates] - overlaps
        return candidates[overlaps / unions >= self._threshold]
