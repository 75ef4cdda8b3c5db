"""Detect and remove benchmark contamination using one FM-index per corpus shard.

The corpus is never shuffled: each task indexes its documents shard by shard and searches them for
every benchmark n-gram. The benchmark is broadcast in blocks of bounded size. Each block takes one
pass over the corpus, and the result does not depend on the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from cohortsmith.llm.fm_index import FmIndex
from cohortsmith.llm.tasks import SLICE_BYTES, add_batch_columns, to_utf8_bytes
from cohortsmith.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from cohortsmith.sinks.scratch import materialize

_SPANS_TYPE = "array<struct<first_word long, end_word long>>"
_MATCHES_SCHEMA = (
    f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text binary"
)
_DOCUMENT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of one benchmark block, stored as slices of `words` (`vocabulary` indices)."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkNgrams:
        words = split_words(items["text"].to_pylist(), ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = segment_ids(ngram_counts)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        ids = items["item_id"].to_pylist()
        return cls(
            words.vocabulary,
            words.ids,
            starts,
            lengths[item_indices],
            item_indices,
            ids,
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate `docs_df` where `text` matches `window` consecutive words of a benchmark item.

    `benchmark_df` needs `item_id, text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Items shorter than `window` must match in full. Added columns:

    - `n_words`, the document's word count;
    - `spans`, the merged word ranges to remove (`first_word` zero-based, `end_word` exclusive);
    - `item_ids`, the distinct ids of the matched items, as sorted strings;
    - `clean_text`, the text without those spans. N-grams created by a removal are not rechecked.

    These replace columns with the same names. Each row is processed independently and in full, so
    ids may be null or duplicated. Null and empty texts have no words and are unchanged. Matches of
    an item with a null id are removed but not listed. An empty benchmark produces no matches.
    """
    require_columns(docs_df, ["text"], "decontamination")
    require_columns(benchmark_df, ["item_id", "text"], "a benchmark")
    if window < 1:
        raise InvalidJobError("a window needs at least one word")
    result_df = docs_df.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        ngrams_bc = docs_df.sparkSession.sparkContext.broadcast(
            _BenchmarkNgrams.of(items, window)
        )
        result_df = add_batch_columns(
            materialize(result_df.drop("clean_text")) if block_idx else result_df,
            "text",
            partial(_search_shard, ngrams_bc),
            _MATCHES_SCHEMA,
            more=[F.col("spans"), F.col("item_ids")],
            max_bytes=shard_bytes,
        )
    return result_df.withColumn(
        "clean_text", F.coalesce(F.col("clean_text").cast("string"), "text")
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more blocks of up to about `block_bytes`."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.octet_length(to_utf8_bytes("item_id"))
    num_blocks = max(
        1, ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes)
    )
    for block_idx in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()


def _search_shard(
    block: Broadcast, texts: list[bytes], known_spans: pa.Array, known_items: pa.Array
) -> tuple:
    """Search a shard for one block's n-grams and merge the matches with those of earlier blocks."""
    words = split_words(texts, ALPHANUMERIC)
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in known_spans.to_pylist()
    ]
    matched_items = [set(doc_items) for doc_items in known_items.to_pylist()]
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    for positions, length, item_ids in _find_occurrences(block.value, words):
        docs = np.searchsorted(doc_offsets, positions, "right") - 1
        for doc, start in zip(docs.tolist(), (positions - doc_offsets[docs]).tolist()):
            spans[doc].append((start, start + length))
        for doc in set(docs.tolist()):
            matched_items[doc] |= item_ids
    spans = list(map(_merge_spans, spans))
    clean_texts = [
        (
            _remove_spans(text, (words.byte_span(doc, *span) for span in spans[doc]))
            if spans[doc]
            else None
        )
        for doc, text in enumerate(texts)
    ]
    return words.counts, spans, list(map(sorted, matched_items)), clean_texts


def _find_occurrences(
    ngrams: _BenchmarkNgrams, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, int, set[str]]]:
    """Yield the positions, length and item ids of each distinct n-gram found in the shard."""
    index = FmIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END))
    word_to_symbol = pc.add(
        pc.index_in(ngrams.vocabulary, words.vocabulary), _FIRST_WORD
    )
    symbols = word_to_symbol.fill_null(-1).to_numpy()[ngrams.words]
    first_rows, match_counts = index.search(symbols, ngrams.starts, ngrams.lengths)

    # Identical n-grams resolve to the same index rows, so deduplicate them and locate each once.
    hits = np.flatnonzero(match_counts)
    hits = hits[np.lexsort((ngrams.lengths[hits], first_rows[hits]))]
    run_starts = np.flatnonzero(run_start_mask(first_rows[hits], ngrams.lengths[hits]))
    unique_hits = hits[run_starts]
    all_positions = index.locate(
        concat_ranges(first_rows[unique_hits], match_counts[unique_hits])
    )
    hit_positions = np.split(
        all_positions, sizes_to_offsets(match_counts[unique_hits])[1:-1]
    )
    for ngram, group, positions in zip(
        unique_hits, np.split(hits, run_starts[1:]), hit_positions
    ):
        item_ids = {ngrams.item_ids[item] for item in ngrams.items[group]} - {None}
        yield positions, int(ngrams.lengths[ngram]), item_ids


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, byte_spans: Iterable[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in byte_spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
