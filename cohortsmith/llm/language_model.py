"""Distributed n-gram language model training and scoring.

The model grows with the corpus, so it is never broadcast or collected. It is stored as a folder of
tries, sharded by n-gram prefix. Training shuffles each block's n-gram counts to their shards.
Scoring shuffles each block's distinct n-grams to their shards and regroups the lookup results by
block. N-grams are shuffled as compressed payloads, one per block and shard. The layout needed to
reassemble a block's results is written to the shared scratch folder and is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.llm.arrays import (
    sizes_to_offsets,
    pack_columns,
    concat_ranges,
    run_start_mask,
    stable_argsort,
    unpack_columns,
)
from cohortsmith.llm.ngram_trie import (
    PADDING,
    PROBABILITIES,
    NgramTrie,
    backoff_codes,
    build_trie,
    sum_window_counts,
)
from cohortsmith.llm.shared_files import memory_map_file, write_file
from cohortsmith.llm.tasks import (
    map_batches,
    iter_text_slices,
    eager_shuffle_cleanup,
    to_utf8_bytes,
)
from cohortsmith.llm.vocabulary import BEGIN, END, Vocabulary
from cohortsmith.llm.words import NON_WHITESPACE, hash_words
from cohortsmith.sinks.location import Location
from cohortsmith.sinks.scratch import allocate_scratch_path

_VOCABULARY_FILE = "vocabulary.npz"
# A payload is skewed if it exceeds both this n-gram count and this multiple of its block's mean.
_CROWDED_WINDOWS, _CROWDED_FACTOR = 4096, 8
_BUNDLES_PER_LOOKUP = 8
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token.
    """

    folder: str
    vocabulary: Vocabulary

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        order: int = 3,
        discount: float = 0.9,
        shard_tokens: int = 1 << 20,
        listed_words: int = 1 << 21,
    ) -> LanguageModel:
        """Train on all n-grams in `text`, writing the model to a new shared `folder` or to scratch.

        Null text is treated as empty, and duplicate rows are all counted. If the input is empty,
        every token has probability 1. `shard_tokens` and `listed_words` bound memory usage and do
        not affect scores.
        """
        require_columns(docs, ["text"], "training a language model")
        if order < 2 or not 0 < discount < 1:
            raise InvalidJobError(
                "the order must be at least 2, and the discount between 0 and 1"
            )
        spark = docs.sparkSession
        texts = docs.select(to_utf8_bytes("text"))
        target = Location(
            spark, folder or allocate_scratch_path(spark, "language-model")
        )
        if target.child_names():
            raise FileExistsError(f"{target} is not empty")
        target.make_folder()
        with eager_shuffle_cleanup(spark):
            vocabulary = Vocabulary.count(texts, order, shard_tokens, listed_words)
            successor_counts = _write_tries(
                texts, vocabulary, target.qualified, discount
            )
        backoffs = backoff_codes(successor_counts, vocabulary.totals, discount)
        vocabulary = replace(vocabulary, backoffs=backoffs)
        write_file(f"{target.qualified}/{_VOCABULARY_FILE}", vocabulary.to_bytes())
        return cls(target.qualified, vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        folder = Location(spark, folder).qualified
        return cls(
            folder,
            Vocabulary.from_bytes(memory_map_file(f"{folder}/{_VOCABULARY_FILE}")),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, n_tokens, n_known, base_score, score` for each row's full `text`.

        `score` is the log10 probability of the text. `base_score` is its log10 probability under
        the add-one unigram model, the final backoff level. `n_known` counts tokens seen in
        training. Null or empty text is scored as a single end token. IDs may be null or
        duplicated; other columns are ignored.
        """
        require_columns(docs, ["doc_id", "text"], "language-model scoring")
        spark = docs.sparkSession
        broadcast_vocab = spark.sparkContext.broadcast(self.vocabulary)
        layout_dir = Location(spark, allocate_scratch_path(spark, "layouts"))
        layout_dir.make_folder()
        # Texts are sorted within partitions so that a retried task produces the same blocks.
        texts = docs.select(
            to_utf8_bytes("text").alias("text"), F.col("doc_id").cast("long")
        )
        num_tasks = max(
            self.vocabulary.shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        requests = map_batches(
            texts.sortWithinPartitions("doc_id", "text"),
            partial(
                _build_lookup_requests, broadcast_vocab, layout_dir.qualified, num_tasks
            ),
            "shard long, task int, block string, payload binary",
        )
        responses = map_batches(
            requests.repartitionById(num_tasks, F.col("task")).sortWithinPartitions(
                "shard"
            ),
            partial(_serve_lookup_requests, broadcast_vocab, self.folder),
            "block string, shard long, payload binary",
        )
        unigram_mass = self.vocabulary.tokens + self.vocabulary.distinct_tokens + 1
        by_block = responses.repartition("block").sortWithinPartitions("block", "shard")
        return map_batches(
            by_block,
            partial(_aggregate_scores, unigram_mass, layout_dir.qualified),
            _SCORES_SCHEMA,
        )


class _NgramBlock:
    """N-gram counts for a batch of texts, sorted by shard and then by prefix.

    An n-gram window starts at every position of a text, including its begin and end markers.
    `places` maps each position to its window index, and `lengths` holds the number of positions
    in each text.
    """

    def __init__(self, texts: list[bytes], vocabulary: Vocabulary):
        hashes, word_counts = hash_words(texts, NON_WHITESPACE)
        ids, ranks = vocabulary.number(hashes)
        self.lengths = word_counts + 2
        offsets = sizes_to_offsets(self.lengths)
        tokens = np.full(offsets[-1], END, np.int32)
        tokens[offsets[:-1]] = BEGIN
        tokens[concat_ranges(offsets[:-1] + 1, word_counts)] = ranks
        columns = [tokens]
        for _ in range(1, vocabulary.order):
            columns.append(np.roll(columns[-1], -1))
            columns[-1][offsets[1:] - 1] = PADDING

        self._order = stable_argsort(_sort_keys(columns, len(ids).bit_length()))
        self._heads = run_start_mask(*(values.take(self._order) for values in columns))
        run_starts = np.flatnonzero(self._heads)
        window_starts = self._order.take(run_starts)
        windows = [ids.take(values.take(window_starts)) for values in columns]
        shards = vocabulary.shards_of(*windows[:2])
        self._by_shard = shards.astype(np.min_scalar_type(vocabulary.shards)).argsort(
            kind="stable"
        )
        self.windows = [words.take(self._by_shard) for words in windows]
        self.counts = np.diff(run_starts, append=len(tokens)).take(self._by_shard)
        self._shards = shards.take(self._by_shard)

    @property
    def places(self) -> np.ndarray:
        inverse_order = np.empty_like(self._by_shard)
        window_indices = np.empty_like(self._order)
        inverse_order[self._by_shard] = np.arange(len(inverse_order))
        window_indices[self._order] = inverse_order.take(np.cumsum(self._heads) - 1)
        return window_indices

    def bundles(
        self, *extra_columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Pack windows and `extra_columns` by shard; return shard IDs, row counts and payloads."""
        offsets = np.append(
            np.flatnonzero(run_start_mask(self._shards)), len(self._shards)
        )
        table = np.stack([*self.windows, *extra_columns])
        payloads = [
            _pack_windows(table[:, start:end]) for start, end in pairwise(offsets)
        ]
        return self._shards[offsets[:-1]], np.diff(offsets), payloads


def _sort_keys(columns: list[np.ndarray], word_bits: int) -> np.ndarray:
    """Pack each window into a key for a single-pass sort; truncated words keep their low bits.

    Windows with colliding keys may interleave and be emitted more than once, which does not
    affect counts or scores.
    """
    keys = np.zeros(len(columns[0]), np.int64)
    free_bits = 63 - len(columns[0]).bit_length()
    for words in columns:
        bits = min(word_bits, free_bits)
        keys = (keys << bits) | (words & ((1 << bits) - 1))
        free_bits = free_bits - bits
    return keys


def _pack_windows(table: np.ndarray) -> bytes:
    """Serialize windows, storing the few wide hashed IDs separately so the rest pack compactly."""
    narrow_values = table.flatten()
    wide_indices = np.flatnonzero(narrow_values >> 32)
    wide_values = narrow_values[wide_indices]
    narrow_values[wide_indices] = 0
    return pack_columns(
        [
            np.diff(wide_indices, prepend=0),
            wide_values,
            *narrow_values.reshape(table.shape),
        ]
    )


def _unpack_windows(packed: bytes) -> np.ndarray:
    index_deltas, wide_values, *columns = unpack_columns(packed)
    table = np.stack(columns)
    table.ravel()[np.cumsum(index_deltas)] = wide_values
    return table


def _group_by_first_column(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Any, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    return groupby(
        (tuple(value.as_py() for value in row) for row in rows), itemgetter(0)
    )


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.trie"


def _write_tries(
    texts: DataFrame, vocabulary: Vocabulary, folder: str, discount: float
) -> np.ndarray:
    """Write one trie per shard and return the distinct successor count of each multi-shard word."""
    spark = texts.sparkSession
    totals = vocabulary.totals
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, _ in iter_text_slices(batches):
            block = _NgramBlock(batch, broadcast_vocab.value)
            shards, _, payloads = block.bundles(block.counts)
            yield shards, payloads

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, rows in _group_by_first_column(batches):
            *windows, counts = _merge_counts(
                _unpack_windows(payload) for _, payload in rows
            )
            trie_bytes = build_trie(windows, counts, totals, discount)
            write_file(_trie_path(folder, shard), trie_bytes)
            multi_shard_words = np.unique(windows[0][windows[0] < len(totals)])
            yield multi_shard_words, NgramTrie(trie_bytes).followers(multi_shard_words)

    empty_payload = _pack_windows(np.empty((vocabulary.order + 1, 0), np.int64))
    ngram_counts = map_batches(texts, count_ngrams, "shard long, payload binary").union(
        spark.range(vocabulary.shards, numPartitions=1).select(
            "id", F.lit(empty_payload)
        )
    )
    by_shard = ngram_counts.repartitionById(
        vocabulary.shards, F.col("shard").cast("int")
    )
    partial_counts = map_batches(by_shard, write_shards, "word long, followers long")
    summed = (
        partial_counts.groupBy("word")
        .agg(F.sum("followers").alias("followers"))
        .toArrow()
    )
    successor_counts = np.zeros(len(totals), np.int64)
    successor_counts[summed["word"].to_numpy()] = summed["followers"].to_numpy()
    return successor_counts


def _merge_counts(
    tables: Iterable[np.ndarray], limit: int = 1 << 21
) -> list[np.ndarray]:
    """Sum a shard's partial counts, compacting periodically so duplicates cannot exhaust memory."""

    def merge_buffer() -> list[np.ndarray]:
        *windows, counts = np.concatenate(buffer, axis=1)
        buffer.clear()
        return sum_window_counts(windows, counts)

    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        buffered_rows += table.shape[1]
        if buffered_rows > limit:
            buffer.append(np.stack(merge_buffer()))
            buffered_rows = buffer[0].shape[1]
            limit = max(limit, 2 * buffered_rows)
    return merge_buffer()


def _build_lookup_requests(
    shared: Broadcast, layouts: str, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Write each block's layout and yield its lookup requests with their assigned tasks.

    Tasks are divided evenly among shards. Any task can memory-map any trie, so skewed payloads
    from a hot context are salted across all tasks.
    """
    vocabulary = shared.value
    for block_index, (texts, rows) in enumerate(iter_text_slices(batches)):
        block = _NgramBlock(texts, vocabulary)
        doc_ids = rows["doc_id"]
        id_halves = doc_ids.fill_null(0).to_numpy().view(np.uint32)
        null_id_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        layout = pack_columns([id_halves, null_id_mask, block.lengths, block.places])
        block_id = f"{TaskContext.get().partitionId()}-{block_index}-{xxhash.xxh3_64_hexdigest(layout)}"
        write_file(f"{layouts}/{block_id}", layout)

        shards, sizes, payloads = block.bundles()
        is_skewed = sizes > max(
            _CROWDED_WINDOWS, _CROWDED_FACTOR * sizes.sum() / vocabulary.shards
        )
        salt = xxhash.xxh32_intdigest(block_id.encode())
        default_task_ids = shards + vocabulary.shards * (
            salt % (tasks // vocabulary.shards)
        )
        task_ids = np.where(is_skewed, (shards + salt) % tasks, default_task_ids)
        yield shards, task_ids, [block_id] * len(shards), payloads


def _serve_lookup_requests(
    shared: Broadcast, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for shard, requests in _group_by_first_column(batches):
        trie = NgramTrie(memory_map_file(_trie_path(folder, shard)))
        for request_batch in batched(requests, _BUNDLES_PER_LOOKUP):
            shards, _, block_ids, payloads = zip(*request_batch)
            yield block_ids, shards, _lookup_ngrams(trie, shared.value, payloads)


def _lookup_ngrams(
    trie: NgramTrie, vocabulary: Vocabulary, requests: Iterable[bytes]
) -> list[bytes]:
    tables = list(map(_unpack_windows, requests))
    windows = np.concatenate(tables, axis=1)
    counts, backoffs, *remaining_codes = trie.lookup(windows)
    multi_shard_rows = np.flatnonzero(windows[0] < len(vocabulary.totals))
    counts[multi_shard_rows] = vocabulary.totals[windows[0, multi_shard_rows]]
    backoffs[multi_shard_rows] = vocabulary.backoffs[windows[0, multi_shard_rows]]
    return [
        pack_columns(
            [values[start:end] for values in (counts, backoffs, *remaining_codes)]
        )
        for start, end in pairwise(
            sizes_to_offsets([table.shape[1] for table in tables])
        )
    ]


def _aggregate_scores(
    unigram_mass: int, layouts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for block_id, rows in _group_by_first_column(batches):
        id_halves, null_id_mask, lengths, window_indices = unpack_columns(
            memory_map_file(f"{layouts}/{block_id}")
        )
        responses = [unpack_columns(payload) for _, _, payload in rows]
        counts, *codes = (np.concatenate(parts) for parts in zip(*responses))
        counts = counts[window_indices]
        doc_starts = sizes_to_offsets(lengths)[:-1]
        unigram_probs = (counts + 1) / unigram_mass
        smoothed_probs = unigram_probs.copy()
        for context_len, code_pair in enumerate(zip(codes[::2], codes[1::2]), start=1):
            backoffs, discounted_probs = (
                PROBABILITIES[c.astype(np.uint8)[window_indices[:-context_len]]]
                for c in code_pair
            )
            smoothed_probs[context_len:] = np.minimum(
                discounted_probs + backoffs * smoothed_probs[context_len:], 1.0
            )
        # The begin marker only provides context and is not scored as a token.
        counts[doc_starts], unigram_probs[doc_starts], smoothed_probs[doc_starts] = (
            0,
            1.0,
            1.0,
        )
        yield (
            pa.array(id_halves.astype(np.uint32).view(np.int64), mask=null_id_mask > 0),
            lengths - 1,
            np.add.reduceat(np.sign(counts), doc_starts),
            np.add.reduceat(np.log10(unigram_probs), doc_starts),
            np.add.reduceat(np.log10(smoothed_probs), doc_starts),
        )
