"""Elias-Fano encoding of non-decreasing integers, using about 2 + log2(mean gap) bits each."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from cohortsmith.llm.arrays import pack_bits

_HEADER_WORDS = 2
# A value's low bits must fit in a single 64-bit load from the byte where they start.
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode `values` as 64-bit words: count, low-bit width, packed low bits, unary high bits."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max(0, (max_value // max(count, 1)).bit_length() - 1), _MAX_LOW_BITS)
    high = np.zeros(count + (max_value >> width) + 1, bool)
    high[(values >> width) + np.arange(count)] = True
    low = np.zeros(_low_word_count(count, width), np.uint64)
    offsets = np.arange(count) * width
    word = offsets >> 6
    shift = (offsets & 63).view(np.uint64)
    low_bits = (values & ((1 << width) - 1)).astype(np.uint64)
    np.add.at(low, word, low_bits << shift)
    np.add.at(low, word + 1, low_bits >> (np.uint64(64) - shift))
    return np.concatenate([np.array([count, width], np.uint64), low, pack_bits(high)])


class EliasFano:
    """Random access and successor search over encoded words, which may be memory-mapped.

    Lookups are batched, so the select indexes for the high bits are built lazily on first use.
    """

    def __init__(self, words: np.ndarray):
        self._count, self._width = words[:_HEADER_WORDS].tolist()
        high_start = _HEADER_WORDS + _low_word_count(self._count, self._width)
        low = words[_HEADER_WORDS:high_start]
        self._high = words[high_start:]
        self._low_from_byte = np.ndarray(low.nbytes - 7, "<i8", low, strides=1)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._width | self._low_bits(
            positions
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match.

        The high bits select a bucket, which is then binary searched on the low bits.
        """
        bucket_starts = self._bucket_starts
        bucket = np.minimum(targets >> self._width, len(bucket_starts) - 1)
        positions = bucket_starts[bucket]
        ends = bucket_starts.take(bucket + 1, mode="clip")
        target_low_bits = targets & ((1 << self._width) - 1)
        active = np.flatnonzero(positions < ends)
        sizes = (ends - positions)[active]
        while active.size:
            left = positions[active]
            active_targets = target_low_bits[active]
            # Keep finished searches in the batch until filtering them out is worth the copy.
            while 2 * np.count_nonzero(sizes) > len(sizes):
                half = sizes >> 1
                left += (self._low_bits(left + half) < active_targets) * (sizes - half)
                sizes = half
            positions[active] = left
            active = active.compress(sizes > 0)
            sizes = sizes.compress(sizes > 0)
        return positions, (positions < ends) & (
            self._low_bits(positions) == target_low_bits
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        offsets = positions * self._width
        return (self._low_from_byte[offsets >> 3] >> (offsets & 7)) & (
            (1 << self._width) - 1
        )

    def _high_bits(self) -> np.ndarray:
        return np.unpackbits(self._high.view(np.uint8), bitorder="little").view(bool)

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(self._high_bits())

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(~self._high_bits())
        return np.append(0, zero_positions - np.arange(len(zero_positions)))


def _low_word_count(count: int, width: int) -> int:
    return count * width // 64 + 2
