"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortsmith.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash_strings,
    splitmix64_mix,
)


def byte_class_table(pattern: bytes) -> bytes:
    """Build a lookup table that maps bytes matching a regex to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")

_CHUNK_BYTES, _LONG_WORD_BYTES = 8, 64
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Text `i` is `ids[bounds[i]:bounds[i+1]]`.

    `ids` index into `vocabulary`, the distinct words. `edges` holds the start and end of each word,
    and `origins` the start of each text, as byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary.to_numpy(zero_copy_only=False))

    def byte_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words `start` to `end - 1`, relative to their text."""
        offset = self.bounds[text_index]
        text_start = self.origins[text_index]
        return (
            self.edges[offset + start, 0] - text_start,
            self.edges[offset + end - 1, 1] - text_start,
        )


def split_words(
    texts: Sequence[bytes], word_bytes: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split each text into maximal runs of `word_bytes`. `lower` lowercases ASCII letters only."""
    joined, boundaries, text_starts = _find_words(texts, word_bytes)
    # Words and separators alternate in one Arrow array over the same buffer; separators are null.
    buffers = [b"\x55" * (len(boundaries) // 8 + 1), np.append(boundaries, len(joined))]
    buffers.append(joined.lower() if lower else joined)
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries), list(map(pa.py_buffer, buffers))
    )
    encoded = segments.dictionary_encode()
    ids = np.frombuffer(encoded.indices.buffers()[1] or b"", np.int32)[
        : len(boundaries) : 2
    ]
    offsets = np.searchsorted(boundaries, text_starts) // 2
    return TokenizedTexts(
        encoded.dictionary,
        ids.astype(np.int64),
        offsets,
        boundaries.reshape(-1, 2),
        text_starts,
    )


def hash_words(
    texts: Sequence[bytes], word_bytes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, in order, and each text's word count.

    Hashing is vectorized across words, eight bytes at a time. Only very long words are hashed
    individually.
    """
    joined, boundaries, text_starts = _find_words(texts, word_bytes)
    joined = joined.lower() + bytes(_CHUNK_BYTES)
    chunk_view = np.ndarray(len(joined) - _CHUNK_BYTES, "<u8", joined, strides=1)
    sizes = boundaries[1::2] - boundaries[::2]
    hashes = _hash_chunks(
        sizes.view(np.uint64) * GOLDEN_GAMMA, chunk_view, boundaries[::2], sizes
    )
    long_words = np.flatnonzero(sizes > _LONG_WORD_BYTES)
    hashes[long_words] = hash_strings(
        [
            joined[start:end]
            for start, end in boundaries.reshape(-1, 2)[long_words].tolist()
        ]
    )
    return hashes, np.diff(np.searchsorted(boundaries, text_starts)) // 2


def _hash_chunks(
    state: np.ndarray, chunk_view: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Recursively mix each word's chunks into its hash state, beginning at `starts`."""
    state = splitmix64_mix(
        state ^ (chunk_view[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero((sizes > _CHUNK_BYTES) & (sizes <= _LONG_WORD_BYTES))
    if pending.size:
        remaining_spans = starts[pending] + _CHUNK_BYTES, sizes[pending] - _CHUNK_BYTES
        state[pending] = _hash_chunks(state[pending], chunk_view, *remaining_spans)
    return state


def _find_words(
    texts: Sequence[bytes], word_bytes: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the space-joined texts and the byte offsets of word boundaries and text starts."""
    joined = b" ".join([b"", *texts, b""])
    is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    return joined, boundaries, sizes_to_offsets([len(text) + 1 for text in texts]) + 1
