"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter, and all use the same hash functions. A slot holds one bit per
language, so a few probes yield the mask of all languages that contain an n-gram. The prediction is
the language with the most hits after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.errors import require_columns
from cohortsmith.llm.arrays import (
    GOLDEN_GAMMA,
    RankBitVector,
    sizes_to_offsets,
    splitmix64_mix,
)
from cohortsmith.llm.tasks import (
    add_batch_columns,
    map_batches,
    preaggregate_counts,
    iter_text_slices,
    to_utf8_bytes,
)
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame

UNDETERMINED = "und"
NUM_PROBES = 3
SLOTS_PER_NGRAM = 16
_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters. Bit i of each row of `slots` corresponds to `languages[i]`."""

    languages: list[str]
    orders: tuple[int, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        orders: Sequence[int] = (2, 3, 4),
        min_ratio: float = 0.1,
        min_frequency: float = 1e-7,
        max_bytes: int = 32 << 20,
    ) -> LanguageFilters:
        """Train on the full `text` of every row with a non-null `lang`, including duplicates.

        An n-gram is added to a language's filter if its relative frequency there is at least
        `min_ratio` times its highest in any language, which keeps quotations and mislabelled rows
        from polluting every filter. The filters use at most `max_bytes`. To keep a growing corpus
        from saturating them, the relative frequency must also be at least `min_frequency`.
        """
        require_columns(docs_df, ["text", "lang"], "training language filters")
        labelled_df = docs_df.select(
            to_utf8_bytes("text"), F.col("lang").cast("string")
        ).dropna(subset="lang")
        count_fn = partial(_count_ngrams, orders)
        partial_counts_df = map_batches(
            labelled_df, count_fn, "lang string, gram long, count long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        lang_stats = (
            counts_df.groupBy("lang").agg(F.sum("count"), F.count("*")).collect()
        )
        lang_stats.sort(key=lambda row: (-row[1], row[0]))
        slot_bytes = len(lang_stats) // 8 + 1
        target_slots = SLOTS_PER_NGRAM * max(
            (num_ngrams for _, _, num_ngrams in lang_stats), default=1
        )
        num_slots = max(8, min(target_slots, max_bytes // slot_bytes) // 8 * 8)

        lang_rows = [
            (lang, total, bit) for bit, (lang, total, _) in enumerate(lang_stats)
        ]
        totals_df = create_parameter_frame(
            docs_df.sparkSession, lang_rows, "lang string, total long, bit long"
        )
        frequency = F.col("count") / F.col("total")
        meets_min_ratio = frequency >= min_ratio * F.max(frequency).over(
            Window.partitionBy("gram")
        )
        frequent_df = counts_df.join(totals_df, "lang").filter(
            frequency >= min_frequency
        )
        ngrams_df = frequent_df.withColumn("typical", meets_min_ratio).filter("typical")
        slots = _set_bits(ngrams_df, num_slots, slot_bytes)
        fill_ratios = np.array(
            [_bit_slice(slots, bit).mean() for bit in range(len(lang_stats))]
        )
        return cls(
            [lang for lang, _, _ in lang_stats],
            tuple(orders),
            slots,
            fill_ratios**NUM_PROBES,
        )

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` columns, computed only from each row's full `text`.

        `score` is the estimated fraction of the text's n-grams that the language contains. Ties go
        to the language with more training text. Null texts and texts without letters get `und`
        with score 0, as does every text if the model has no languages. All rows are preserved, and
        existing columns with the same names are replaced.
        """
        require_columns(docs_df, ["text"], "language identification")
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        return add_batch_columns(
            docs_df,
            "text",
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred string, score double",
            max_bytes=_SLICE_BYTES,
        )

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        normalized = _NormalizedTexts(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for unique_hashes, indices, is_valid in normalized.grams(self.orders):
            masks = self._masks(unique_hashes).take(indices, axis=0)
            ngram_counts += normalized.count(is_valid)
            for bit in range(len(self.languages)):
                hits[bit] += normalized.count(_bit_slice(masks, bit) & is_valid)
        fp_rates = self.false_positive_rates[:, None]
        scores = (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        labels = np.where(
            normalized.present, np.take(self.languages, scores.argmax(0)), UNDETERMINED
        )
        return labels.tolist(), scores.max(axis=0).clip(0, 1) * normalized.present

    def _masks(self, hashes: np.ndarray) -> np.ndarray:
        start = hashes & 0xFFFFFFFF
        step = (hashes >> 32) & 0xFFFFFFFF
        probed = [
            self.slots[(start + probe * step) % len(self.slots)]
            for probe in range(NUM_PROBES)
        ]
        return np.bitwise_and.reduce(probed)


class _NormalizedTexts:
    """Lower-cased texts as code points, with one space around each run of letters and marks."""

    def __init__(self, texts: Sequence[bytes]):
        padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        offsets = sizes_to_offsets(list(map(len, padded)))
        kinds = _character_kinds().take(code_points)
        self.present = np.diff(RankBitVector(kinds == _LETTER).rank(offsets)) > 0
        in_word = kinds != _OTHER
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[offsets[:-1]] = True
        self._points = np.where(in_word, code_points, _SPACE).compress(keep_mask)
        self._bounds = RankBitVector(keep_mask).rank(offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the true values in each text's slice of `mask`."""
        return np.diff(RankBitVector(mask).rank(self._bounds))

    def grams(
        self, orders: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield `(unique_hashes, indices, is_valid)` for each n-gram order.

        `indices` maps each position to its hash. `is_valid` is false where the n-gram would
        extend past the end of its text.
        """
        size = len(self._points)
        hashes = np.ones(size, np.uint64)
        is_valid = np.ones(size, bool)
        for offset in range(max(orders)):
            hashes *= GOLDEN_GAMMA
            hashes[: max(size - offset, 0)] += self._points[offset:]
            if offset:
                is_valid[np.maximum(self._bounds[1:] - offset, 0)] = False
            if offset + 1 in orders:
                encoded = pa.array(hashes).dictionary_encode()
                unique_hashes = splitmix64_mix(encoded.dictionary.to_numpy()).view(
                    np.int64
                )
                yield unique_hashes, encoded.indices.to_numpy(), is_valid


@cache
def _character_kinds() -> np.ndarray:
    kinds = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (kinds.get(category[0], _OTHER) for category in categories), np.uint8
    )


def _bit_slice(masks: np.ndarray, bit: int) -> np.ndarray:
    return masks[:, bit // 8] & (1 << bit % 8) != 0


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    def iter_count_tables() -> Iterator[pa.Table]:
        for texts, rows in iter_text_slices(batches, 2 * _SLICE_BYTES):
            texts_by_lang = defaultdict(list)
            for text, lang in zip(texts, rows["lang"].to_pylist()):
                texts_by_lang[lang].append(text)
            for lang, lang_texts in texts_by_lang.items():
                for hashes, indices, is_valid in _NormalizedTexts(lang_texts).grams(
                    orders
                ):
                    counts = np.bincount(indices[is_valid], minlength=len(hashes))
                    columns = {
                        "lang": pa.repeat(lang, len(hashes)),
                        "gram": hashes,
                        "count": counts,
                    }
                    yield pa.table(columns).filter(counts > 0)

    return preaggregate_counts(iter_count_tables())


def _set_bits(ngrams_df: DataFrame, num_slots: int, slot_bytes: int) -> np.ndarray:
    """Set each n-gram's Bloom filter bits in Spark, collecting only the aggregated 64-bit words."""
    start = F.col("gram").bitwiseAND(0xFFFFFFFF)
    step = F.shiftrightunsigned("gram", 32)
    slots = F.array(
        *((start + probe * step) % num_slots for probe in range(NUM_PROBES))
    )
    words = (
        ngrams_df.select("bit", F.explode(slots).alias("slot"))
        .select((F.col("slot") * slot_bytes * 8 + F.col("bit")).alias("address"))
        .groupBy(F.shiftright("address", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(address % 64))")).alias("bits"))
        .toArrow()
    )
    packed = np.zeros(num_slots * slot_bytes // 8, "<i8")
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    return packed.view(np.uint8).reshape(num_slots, slot_bytes)
