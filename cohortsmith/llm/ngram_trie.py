"""An n-gram model shard stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level d stores the last word of every d-gram, grouped by context. Each word ID is offset by the last
value of the previous context, so the whole level is a monotonic sequence, as are the pointers to
each context's range. Smoothing uses interpolated absolute discounting:

    P(word | context) = discounted(context, word) + backoff(context) * P(word | shorter context)

Discounted probabilities and backoff weights are quantized to one byte each. The trie is serialized
to a flat buffer and queried in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from cohortsmith.llm import elias_fano
from cohortsmith.llm.arrays import sizes_to_offsets, lexsort_rows, run_start_mask
from cohortsmith.llm.elias_fano import EliasFano

# Word IDs are positive. IDs >= HASHED_ID_OFFSET are sparse, and each trie remaps them to local IDs.
PADDING = 0
HASHED_ID_OFFSET = 1 << 61

# Code c decodes to 10 ** -(DECADES * (c / 254) ** 2), most precise near 1; the last code means 0.
# All tries share this quantization grid so that scores do not depend on how the model is sharded.
DECADES = 14
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10 ** (-DECADES * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0)


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Quantize each positive probability to the nearest one-byte code."""
    scaled_neg_log = np.clip(-np.log10(probabilities) / DECADES, 0, 1)
    return np.rint(np.sqrt(scaled_neg_log) * (IMPOSSIBLE - 1)).astype(np.uint8)


def backoff_codes(
    successor_counts: np.ndarray, counts: np.ndarray, discount: float
) -> np.ndarray:
    """Quantize each context's backoff weight: the mass discounting frees, or 1 if no successors."""
    return quantize(
        np.where(
            successor_counts > 0,
            discount * successor_counts / np.maximum(counts, 1),
            1.0,
        )
    )


def sum_window_counts(
    windows: Sequence[np.ndarray], counts: np.ndarray
) -> list[np.ndarray]:
    """Sum counts by distinct window; return the sorted window columns followed by the sums."""
    columns, _, _ = _remap_hashed_ids(windows)
    sort_order = lexsort_rows(columns)
    run_starts = np.flatnonzero(
        run_start_mask(*(words[sort_order] for words in columns))
    )
    distinct_rows = sort_order[run_starts]
    return [
        *(words[distinct_rows] for words in windows),
        np.add.reduceat(counts[sort_order], run_starts),
    ]


def build_trie(
    windows: Sequence[np.ndarray],
    counts: np.ndarray,
    totals: np.ndarray,
    discount: float,
) -> bytes:
    """Build a serialized trie from distinct, sorted n-gram windows, padded at the end of each text.

    Leading words with IDs below `len(totals)` span multiple shards, and `totals` holds their
    corpus-wide counts.
    """
    columns, hashed_ids, num_dense_ids = _remap_hashed_ids(windows)
    sections = [
        np.array([num_dense_ids]),
        elias_fano.encode(hashed_ids - HASHED_ID_OFFSET),
    ]
    is_new_prefix = np.zeros(len(counts), bool)
    row_contexts = np.zeros(len(counts), np.int64)
    context_counts = counts.sum(keepdims=True)
    for depth, words in enumerate(columns):
        is_new_prefix |= run_start_mask(words)
        is_node = is_new_prefix & (words != PADDING)
        rows = np.flatnonzero(is_node)
        node_counts = np.add.reduceat(counts * (words != PADDING), rows)
        contexts = row_contexts[rows]
        last_words = words[rows]
        if depth == 0:
            is_multi_shard = last_words < min(len(totals), num_dense_ids)
            node_counts[is_multi_shard] = totals[last_words[is_multi_shard]]
            sections.append(elias_fano.encode(sizes_to_offsets(node_counts)))
        successor_counts = np.bincount(contexts, minlength=len(context_counts))
        pointers = sizes_to_offsets(successor_counts)
        base_offsets = sizes_to_offsets(
            np.append(0, last_words)[pointers[1:]] * (successor_counts > 0)
        )
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(np.append(0, base_offsets[contexts] + last_words)),
            quantize((node_counts - discount) / context_counts[contexts]),
            backoff_codes(successor_counts, context_counts, discount),
        ]
        row_contexts = np.cumsum(is_node) - 1
        context_counts = node_counts
    parts = [section.tobytes() + bytes(-section.nbytes % 8) for section in sections]
    return b"".join(
        [np.array([len(parts), *map(len, parts)], np.int64).tobytes(), *parts]
    )


def _remap_hashed_ids(
    windows: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray, int]:
    """Remap hashed IDs to a contiguous range after the dense IDs.

    Returns the remapped columns, the distinct original hashed IDs and the start of the new range.
    """
    hashed_masks = [words >= HASHED_ID_OFFSET for words in windows]
    hashed_ids = np.unique(
        np.concatenate([words[mask] for words, mask in zip(windows, hashed_masks)])
    )
    columns = [np.where(mask, 0, words) for words, mask in zip(windows, hashed_masks)]
    num_dense_ids = 1 + max(int(words.max(initial=0)) for words in columns)
    for remapped, words, mask in zip(columns, windows, hashed_masks):
        remapped[mask] = num_dense_ids + np.searchsorted(hashed_ids, words[mask])
    return columns, hashed_ids, num_dense_ids


class _TrieLevel:
    """Each context's successor words, discounted probabilities (`shares`) and backoff weight."""

    def __init__(self, *sections: np.ndarray):
        self.pointers, self._words = map(EliasFano, sections[:2])
        self.shares, self.backoffs = (codes.view(np.uint8) for codes in sections[2:])

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index of each (context, word) pair, or -1 if it is missing.

        Consecutive duplicate pairs are looked up only once.
        """
        is_run_start = run_start_mask(contexts, words)
        contexts = contexts.compress(is_run_start)
        words = words.compress(is_run_start)
        position, is_match = self._words.successor(
            self._words[self.pointers[contexts]] + words
        )
        found = (
            is_match & (words != PADDING) & (position <= self.pointers[contexts + 1])
        )
        return np.where(found, position - 1, -1)[np.cumsum(is_run_start) - 1]


class NgramTrie:
    """A zero-copy view of a trie serialized by `build_trie`."""

    def __init__(self, buffer: bytes | pa.Buffer):
        data = np.frombuffer(buffer, np.uint64)
        num_sections = int(data[0])
        offsets = (
            1
            + num_sections
            + sizes_to_offsets(data[1 : 1 + num_sections].view(np.int64) // 8)
        )
        num_dense_ids, hashed_ids, counts, *levels = (
            data[start:end] for start, end in pairwise(offsets)
        )
        self._dense_ids = int(num_dense_ids[0])
        self._hashed = EliasFano(hashed_ids)
        self._counts_before = EliasFano(counts)
        self._levels = [_TrieLevel(*sections) for sections in batched(levels, 4)]

    def lookup(self, windows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Look up each window, returning its first word's count and two codes per subsequent word.

        The codes are the context's backoff weight and the word's discounted probability.
        """
        size = len(windows[0])
        rows, nodes = self._roots(windows[0])
        results = [np.zeros(size, np.int64)]
        results[0][rows] = self._counts_before[nodes + 1] - self._counts_before[nodes]
        for level, words in zip(self._levels[1:], windows[1:]):
            backoffs = np.full(size, CERTAIN, np.uint8)
            prob_codes = np.full(size, IMPOSSIBLE, np.uint8)
            backoffs[rows] = level.backoffs[nodes]
            nodes = level.find(nodes, self._own_ids(words[rows]))
            rows = rows.compress(nodes >= 0)
            nodes = nodes.compress(nodes >= 0)
            prob_codes[rows] = level.shares[nodes]
            results += [backoffs, prob_codes]
        return results

    def followers(self, words: np.ndarray) -> np.ndarray:
        """Return the number of distinct successors of each word in this trie."""
        rows, nodes = self._roots(words)
        pointers = self._levels[1].pointers
        counts = np.zeros(len(words), np.int64)
        counts[rows] = pointers[nodes + 1] - pointers[nodes]
        return counts

    def _roots(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes = self._levels[0].find(
            np.zeros(len(words), np.int64), self._own_ids(words)
        )
        rows = np.flatnonzero(nodes >= 0)
        return rows, nodes[rows]

    def _own_ids(self, words: np.ndarray) -> np.ndarray:
        """Map global word IDs to this trie's local IDs, using `PADDING` for unmapped words."""
        local_ids = np.where(words < self._dense_ids, words, PADDING)
        hashed_rows = np.flatnonzero(words >= HASHED_ID_OFFSET)
        position, found = self._hashed.successor(words[hashed_rows] - HASHED_ID_OFFSET)
        local_ids[hashed_rows[found]] = self._dense_ids + position[found]
        return local_ids
