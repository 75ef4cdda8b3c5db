"""NumPy helpers for hashing, sorting and ragged arrays."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
import xxhash
import zstandard

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FAST_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(
    1, window_log=17, min_match=7
)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    If key and index fit in one word, they are packed before sorting, which is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.int64, copy=False) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def lexsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort rows of non-negative integers lexicographically, several columns per pass."""
    num_rows = len(columns[0])
    order = np.arange(num_rows)
    key = np.zeros(num_rows, np.int64)
    key_bits = 0
    for values in reversed(columns):
        width = int(values.max(initial=0)).bit_length()
        if key_bits and key_bits + width + num_rows.bit_length() > 63:
            order = order[stable_argsort(key[order])]
            key = 0
            key_bits = 0
        key = key | (values.astype(np.int64, copy=False) << key_bits)
        key_bits = key_bits + width
    return order[stable_argsort(key[order])]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans into 64-bit words, lowest bit first, with at least one trailing padding bit."""
    words = np.zeros(len(bits) // 64 + 1, np.uint64)
    packed = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    return words


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = pack_bits(bits)
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words.view(np.int64)[positions >> 6] >> (positions & 63)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        mask = ~(-1 << (positions & 63))
        return self._ones_before[word] + np.bitwise_count(
            self._words[word] & mask.view(np.uint64)
        )


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress arrays of non-negative integers for a shuffle, one byte plane at a time."""
    widths = [(int(values.max(initial=0)).bit_length() + 7) // 8 for values in columns]
    header = np.array([len(columns), *map(len, columns), *widths], "<u4")
    compressor = zstandard.ZstdCompressor(
        compression_params=_FAST_COMPRESSION
    ).compressobj()
    chunks = [compressor.compress(header.tobytes())]
    for values, width in zip(columns, widths):
        raw_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8)
        for plane in range(width):
            chunks.append(compressor.compress(raw_bytes[plane::8].copy()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    num_cols = int.from_bytes(payload[:4], "little")
    sizes, widths = (
        np.frombuffer(payload, "<u4", 2 * num_cols, 4).reshape(2, num_cols).tolist()
    )
    columns = [np.zeros(size, "<i8") for size in sizes]
    offset = 4 + 8 * num_cols
    for values, width in zip(columns, widths):
        for plane in range(width):
            values.view(np.uint8)[plane::8] = np.frombuffer(
                payload, np.uint8, len(values), offset
            )
            offset += len(values)
    return columns
