"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with batched queries."""

from __future__ import annotations

import numpy as np

from cohortsmith.llm.arrays import (
    RankBitVector,
    sizes_to_offsets,
    run_start_mask,
    stable_argsort,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum.

    Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    radix = max(size, int(symbols.max()) + 1)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    step = 1
    while tied.size:
        suffixes = order[tied]
        keys = rank[suffixes] * radix + rank.take(suffixes + step, mode="clip")
        sort_indices = stable_argsort(keys)
        suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        step *= 2
    return order


class WaveletTree:
    """A wavelet tree in the pointerless level-wise layout known as a wavelet matrix."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, int)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions)
            ones = level.rank(positions)
            symbols |= is_set.astype(np.int64) << bit
            positions = np.where(is_set, level.zeros + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in enumerate(self._levels):
            ones = level.rank(positions)
            positions = np.where(
                (symbols >> bit) & 1, level.zeros + ones, positions - ones
            )
        return positions


class FmIndex:
    """Counts and locates phrases in a text of positive symbols without storing the text.

    The index stores the Burrows-Wheeler transform in a wavelet tree, along with the position of
    every `sample_rate`-th suffix.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0)
        suffixes = suffix_array(text)
        self._smaller = sizes_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffixes - 1], len(self._smaller) - 1)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase `symbols[start:start + length]`.

        Uses backward search, stopping early for phrases whose row range becomes empty. A negative
        symbol represents an out-of-vocabulary word.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        oov_prefix_sum = sizes_to_offsets(symbols < 0)
        active = np.flatnonzero(
            oov_prefix_sum[starts + lengths] == oov_prefix_sum[starts]
        )
        rows[1, active] = self._smaller[-1]
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (rows[0, active] < rows[1, active])
            ]
            if not active.size:
                break
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            rows[:, active] = self._smaller[symbol] + self._transform.rank(
                symbol, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while pending.size:
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
