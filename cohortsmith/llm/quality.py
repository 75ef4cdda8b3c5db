"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

N-grams are extracted from both words and word shapes (`Hello,` has the shape `Aa,`), with
consecutive repeats of a word flagged. Shape features generalize to out-of-vocabulary words.

In each epoch, every shard runs one pass of follow-the-regularised-leader updates (McMahan et al.,
2013) from the same initial state, and the resulting states are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, tanh
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import require_columns
from cohortsmith.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    segment_ids,
    run_start_mask,
)
from cohortsmith.llm.tasks import (
    add_batch_columns,
    ship_package,
    iter_text_slices,
    eager_shuffle_cleanup,
    to_utf8_bytes,
)
from cohortsmith.llm.words import NON_WHITESPACE, split_words
from cohortsmith.sinks.scratch import materialize

_SLICE_BYTES = 1 << 20
_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of up to `longest` words, hashed to `bits` bits, plus a bias feature."""

    longest: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return square roots of relative n-gram frequencies as CSR offsets, indices and values."""
        words = split_words(texts, NON_WHITESPACE)
        row_ids = segment_ids(words.counts)
        shapes = split_words(_to_word_shapes(texts), NON_WHITESPACE, lower=False)
        is_repeat = ~run_start_mask(row_ids, words.ids)
        token_streams = [
            words.vocabulary_hashes()[words.ids],
            ~shapes.vocabulary_hashes()[shapes.ids] + is_repeat,
        ]
        row_keys = np.arange(len(texts) + 1) * self.size
        keys = [row_keys[1:] - 1]
        for tokens in token_streams:
            ngrams = np.zeros(len(tokens) + 1, np.uint64)
            for shift in range(self.longest):
                ngrams = (ngrams[:-1] + tokens[shift:]) * GOLDEN_GAMMA
                buckets = (ngrams >> np.uint64(64 - self.bits)).view(np.int64)
                keys.append(
                    (row_ids[shift:] * self.size + buckets)[
                        row_ids[shift:] == row_ids[: len(ngrams)]
                    ]
                )
        keys = np.sort(np.concatenate(keys).astype(np.min_scalar_type(row_keys[-1])))
        run_starts = np.flatnonzero(run_start_mask(keys))
        offsets = np.searchsorted(keys[run_starts], row_keys)
        counts = np.diff(run_starts, append=len(keys))
        totals = np.maximum(np.add.reduceat(counts, offsets[:-1]) - 1, 1)
        values = np.sqrt(counts / np.repeat(totals, np.diff(offsets)))
        values[offsets[1:] - 1] = 1.0
        return (
            offsets,
            keys[run_starts] - np.repeat(row_keys[:-1], np.diff(offsets)),
            values,
        )


def _to_word_shapes(texts: list[bytes]) -> list[bytes]:
    char_classes = np.frombuffer(b"".join(texts).translate(_SHAPE_TABLE), np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))
    is_run_start = np.append(run_start_mask(char_classes), False)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    collapsed = char_classes[run_starts].tobytes()
    return [
        collapsed[start:end]
        for start, end in pairwise(np.searchsorted(run_starts, offsets).tolist())
    ]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    The state has two rows: adjusted gradient sums (z) and squared gradient sums (n).
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        thresholded = z - z.clip(-self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, state: np.ndarray, values: np.ndarray, label: float) -> np.ndarray:
        """Return the updated state for the active features of one training example."""
        (z, n), weights = state, self.weights(state)
        gradient = (0.5 + 0.5 * tanh(weights @ values / 2) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        return np.stack([z + gradient - sigma * weights, new_n])


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with one weight per feature."""

    features: HashedNgramFeatures
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        shard_examples: int = 4_000,
        epochs: int = 3,
        features: HashedNgramFeatures = HashedNgramFeatures(),
        learner: Ftrl = Ftrl(),
    ) -> QualityModel:
        """Fit on `docs.text` and `labels.quality` (0 or 1), joined on `doc_id`.

        At most `max_examples` labelled ids are sampled by hash. Each id yields one example: its
        text with the lowest hash and the mean of its labels. Null ids and other label values are
        ignored, and null text is treated as empty. With no examples, every score is 0.5.
        """
        require_columns(docs, ["doc_id", "text"], "training a quality classifier")
        require_columns(labels, ["doc_id", "quality"], "quality labels")
        spark = docs.sparkSession
        ship_package(spark)
        state = np.zeros((2, features.size), np.float32)
        with eager_shuffle_cleanup(spark):
            examples = materialize(_examples(docs, labels, max_examples))
            num_shards = ceil(examples.count() / shard_examples)
            for epoch in range(epochs if num_shards else 0):
                state = _train_epoch(
                    examples, num_shards, epoch, state, features, learner
                )
        return cls(features, learner.weights(state))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, based only on the full `text`.

        Null and empty texts are scored on the bias alone. All rows are returned, and any existing
        `score` column is replaced.
        """
        require_columns(docs, ["text"], "quality scoring")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return add_batch_columns(
            docs,
            "text",
            lambda texts: [broadcast_model.value.predict(texts)],
            "score double",
            max_bytes=_SLICE_BYTES,
        )

    def predict(self, texts: list[bytes]) -> np.ndarray:
        offsets, indices, values = self.features.of(texts)
        margins = np.add.reduceat(self.weights[indices] * values, offsets[:-1])
        return 0.5 + 0.5 * np.tanh(margins / 2)


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .select("text", "label", "doc_id")
    )


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    state: np.ndarray,
    features: HashedNgramFeatures,
    learner: Ftrl,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    train_fn = partial(_train_shard, broadcast_state, features, learner)
    keyed_examples = examples.withColumn(
        "turn", F.xxhash64(F.lit(epoch), "doc_id", "text")
    )
    states = (
        keyed_examples.groupBy(F.pmod("turn", F.lit(num_shards)))
        .applyInArrow(lambda shard: train_fn(shard), "state binary")
        .toArrow()["state"]
    )
    total = sum(
        np.frombuffer(packed.as_buffer(), np.float32).astype(float) for packed in states
    )
    return (total / len(states)).astype(np.float32).reshape(state.shape)


def _train_shard(
    start: Broadcast, features: HashedNgramFeatures, learner: Ftrl, shard: pa.Table
) -> pa.Table:
    state = start.value.copy()
    for texts, batch in iter_text_slices(
        shard.sort_by("turn").to_batches(), _SLICE_BYTES
    ):
        offsets, indices, values = features.of(texts)
        for (row_start, row_end), label in zip(
            pairwise(offsets), batch["label"].to_pylist()
        ):
            feature_ids = indices[row_start:row_end]
            state[:, feature_ids] = learner.update(
                state[:, feature_ids], values[row_start:row_end], label
            )
    return pa.table({"state": [state.tobytes()]})
