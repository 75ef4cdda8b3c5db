"""Word ids and n-gram shard assignment for an n-gram model."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import sizes_to_offsets, splitmix64_mix
from cohortsmith.llm.ngram_trie import HASHED_ID_OFFSET, PADDING
from cohortsmith.llm.tasks import map_batches, preaggregate_counts, iter_text_slices
from cohortsmith.llm.words import NON_WHITESPACE, hash_words
from cohortsmith.sinks.scratch import materialize

BEGIN, END, FIRST_WORD = 1, 2, 3
# To limit skew, a first word that exceeds 1 / PARTS_PER_SHARD of a shard is salted across shards.
PARTS_PER_SHARD = 8


@dataclass(frozen=True)
class Vocabulary:
    """A size-bounded vocabulary and the corpus statistics that every task needs.

    The most frequent words go in a lookup table, with ids assigned by descending count so that
    they compress well. Other words are identified by 61 bits of their hash. The lowest ids belong
    to hot keys salted across shards: `totals` holds their counts and `backoffs` their backoff codes.
    """

    hashes: np.ndarray
    ids: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    tokens: int
    distinct_tokens: int
    shards: int
    part_tokens: int
    order: int

    @classmethod
    def count(
        cls, texts: DataFrame, order: int, shard_tokens: int, max_words: int
    ) -> Vocabulary:
        """Count all words in a `to_utf8_bytes` column and index at most the top `max_words`."""
        partial_counts = map_batches(texts, _count_words, "word long, count long")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Choose the count cutoff from a log histogram: four bins per doubling, at most 256 rows.
        histogram = counts.groupBy(F.floor(4 * F.log2("count"))).agg(
            F.min("count").alias("least"),
            F.count("*").alias("words"),
            F.sum("count").alias("sum"),
        )
        min_count, num_words, num_tokens = None, 0, 0
        for row in sorted(histogram.collect(), key=lambda row: -row["least"]):
            num_words = num_words + row["words"]
            num_tokens = num_tokens + row["sum"]
            min_count = row["least"] if num_words <= max_words else min_count
        frequent = counts.filter(F.col("count") >= F.lit(min_count)).toArrow()
        hashes = frequent["word"].to_numpy()
        word_counts = frequent["count"].to_numpy()
        by_count = np.lexsort((hashes, -word_counts))
        by_hash = np.argsort(hashes[by_count])

        num_texts = texts.count()
        part_tokens = ceil(shard_tokens / PARTS_PER_SHARD)
        hot_key_counts = word_counts[
            by_count[: np.count_nonzero(word_counts > part_tokens)]
        ]
        totals = np.concatenate([[0, num_texts, num_texts], hot_key_counts])
        return cls(
            hashes=hashes[by_count][by_hash],
            ids=(by_hash + FIRST_WORD).astype(np.int32),
            totals=totals,
            backoffs=np.zeros(len(totals), np.uint8),
            tokens=num_tokens + num_texts,
            distinct_tokens=num_words + (num_texts > 0),
            shards=max(1, ceil((num_tokens + 2 * num_texts) / shard_tokens)),
            part_tokens=part_tokens,
            order=order,
        )

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct ids, including special tokens, and each word's index into them."""
        hashes = hashes.view(np.int64)
        ids = self._listed_ids(hashes)
        oov_positions = np.flatnonzero(ids == PADDING)
        is_present = np.zeros(FIRST_WORD + len(self.ids), bool)
        is_present[:FIRST_WORD] = is_present[ids] = True
        present_ids = np.flatnonzero(is_present)
        id_to_index = np.empty(len(is_present), np.int32)
        id_to_index[present_ids] = np.arange(len(present_ids))
        oov_hashes, oov_inverse = np.unique(
            hashes[oov_positions] & (HASHED_ID_OFFSET - 1), return_inverse=True
        )
        indices = id_to_index.take(ids)
        indices[oov_positions] = len(present_ids) + oov_inverse
        return np.append(present_ids, HASHED_ID_OFFSET | oov_hashes), indices

    def _listed_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Look up word ids by linear probing from each bucket's start. Misses return `PADDING`."""
        if not len(self.hashes):
            return np.full(len(hashes), PADDING)
        slots = self._bucket_starts.take(self._buckets(hashes)).astype(np.int64)
        probed_hashes = self.hashes.take(slots, mode="clip")
        pending = np.flatnonzero(probed_hashes < hashes)
        while pending.size:
            slots[pending] = next_slots = slots[pending] + 1
            probed_hashes[pending] = next_hashes = self.hashes.take(
                next_slots, mode="clip"
            )
            pending = pending.compress(
                (next_hashes < hashes[pending]) & (next_slots < len(self.hashes))
            )
        return np.where(
            probed_hashes == hashes, self.ids.take(slots, mode="clip"), PADDING
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Bucket signed hashes by their leading bits, using enough bits for one bucket per word."""
        bits = len(self.hashes).bit_length()
        return (hashes >> (64 - bits)) + (1 << (bits - 1))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        num_buckets = 1 << len(self.hashes).bit_length()
        sizes = np.bincount(self._buckets(self.hashes), minlength=num_buckets)
        return sizes_to_offsets(sizes).astype(np.int32)

    def shards_of(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        """Assign n-grams to shards by first word, salting hot keys with the second word."""
        shard = splitmix64_mix(first_ids.view(np.uint64)) >> np.uint64(1)
        hot_rows = np.flatnonzero(first_ids < len(self.totals))
        num_salts = self.totals[first_ids[hot_rows]] // self.part_tokens + 1
        shard[hot_rows] += splitmix64_mix(
            second_ids[hot_rows].view(np.uint64)
        ) % num_salts.view(np.uint64)
        return (shard % np.uint64(self.shards)).view(np.int64)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes | pa.Buffer) -> Vocabulary:
        arrays = np.load(io.BytesIO(content))
        return cls(
            **{
                name: value if value.ndim else int(value)
                for name, value in arrays.items()
            }
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    def count_slice(texts: list[bytes]) -> pa.Table:
        hashes, _ = hash_words(texts, NON_WHITESPACE)
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        return pa.table({"word": words, "count": counts})

    return preaggregate_counts(
        count_slice(texts) for texts, _ in iter_text_slices(batches)
    )
