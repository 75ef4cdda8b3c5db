"""Tests for sharded-trie scoring against a dictionary-based reference model."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsmith.llm.language_model import LanguageModel
from cohortsmith.llm.ngram_trie import PROBABILITIES, quantize
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, collect_rows

DOCS_SCHEMA = "doc_id long, text string"


class ReferenceNgramModel:
    def __init__(
        self, texts, order, rounded=lambda p: PROBABILITIES[quantize(np.array(p))]
    ):
        self.order, self.rounded = order, rounded
        self.counts = Counter(
            tokens[i : i + size]
            for tokens in map(self.tokens, texts)
            for size in range(1, order + 1)
            for i in range(len(tokens) - size + 1)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.words = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("begin",)
        ]
        self.mass = sum(self.counts[word,] + 1 for word in self.words) + 1

    @staticmethod
    def tokens(text):
        return ("begin", *(text or "").encode().lower().split(), "end")

    def probability(self, history, word):
        prob = (self.counts[word,] + 1) / self.mass
        for size in range(1, min(self.order - 1, len(history)) + 1):
            context = history[-size:]
            if context_count := self.counts[context]:
                ngram_count = self.counts[*context, word]
                discounted_prob = (
                    self.rounded((ngram_count - 0.9) / context_count)
                    if ngram_count
                    else 0
                )
                prob = min(
                    1,
                    discounted_prob
                    + self.rounded(0.9 * self.followers[context] / context_count)
                    * prob,
                )
        return prob

    def score(self, text):
        tokens = self.tokens(text)
        histories = [tokens[max(0, i - self.order) : i] for i in range(1, len(tokens))]
        return (
            len(tokens) - 1,
            sum((word,) in self.counts for word in tokens[1:]),
            sum(log10(self.probability((), word)) for word in tokens[1:]),
            sum(map(log10, map(self.probability, histories, tokens[1:]))),
        )


def generate_sentences(count, seed):
    rng = random.Random(seed)
    return [
        generate_text(rng.randrange(40), rng.random(), ["a", "B", "é"])
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "order, sizes",
    [
        (3, {}),
        (3, {"shard_tokens": 100, "listed_words": 15}),
        (2, {"shard_tokens": 500, "listed_words": 0}),
        (5, {"shard_tokens": 700}),
        (10, {"listed_words": 1}),
    ],
)
def test_scores_match_reference_model_regardless_of_sharding(frame, order, sizes):
    train_texts = generate_sentences(100, seed=1) + [None, "", "same", "same"]
    eval_texts = (
        train_texts[::5]
        + generate_sentences(20, seed=2)
        + [None, " \t", "never seen a", "a\vB\fa"]
    )
    model = LanguageModel.train(
        frame(DOCS_SCHEMA, *enumerate(train_texts)), order=order, **sizes
    )
    reference = ReferenceNgramModel(train_texts, order)
    expected = [
        (doc_id, *reference.score(text)) for doc_id, text in enumerate(eval_texts)
    ]
    assert_rows_equal(model.score(frame(DOCS_SCHEMA, *enumerate(eval_texts))), expected)


def test_smoothed_probabilities_sum_to_one_and_quantization_error_is_small():
    texts = generate_sentences(100, seed=1)
    exact = ReferenceNgramModel(texts, 3, rounded=lambda p: p)
    quantized = ReferenceNgramModel(texts, 3)
    for history in [("begin",), (b"a", b"b"), (b"unseen", b"a")]:
        total = sum(
            exact.probability(history, word) for word in [*exact.words, b"unknown"]
        )
        assert total == pytest.approx(1)
    text = " ".join(generate_sentences(10, seed=2))
    assert quantized.score(text)[-1] == pytest.approx(exact.score(text)[-1], rel=0.005)


def test_counts_are_exact_when_ngrams_overflow_one_sort_key(frame):
    text = " ".join(f"of the {n % 40_000}" for n in range(80_000))
    docs = frame(DOCS_SCHEMA, (1, text))
    assert_rows_equal(
        LanguageModel.train(docs).score(docs),
        [(1, *ReferenceNgramModel([text], 3).score(text))],
    )


def test_saved_model_scores_edge_case_rows(spark, frame, tmp_path):
    skewed_text = " ".join(f"of the {n}" for n in range(30_000))
    model_dir = str(tmp_path / "a model")
    LanguageModel.train(
        frame(DOCS_SCHEMA, (1, skewed_text)), model_dir, shard_tokens=2_000
    )
    with pytest.raises(FileExistsError):
        LanguageModel.train(frame(DOCS_SCHEMA), model_dir)
    rows = [
        (None, "of the 7"),
        (-(2**63), skewed_text),
        (3, "of"),
        (3, "of"),
        (3, None),
    ]
    docs = frame(DOCS_SCHEMA, *rows).withColumn("score", F.lit("clash"))
    reference = ReferenceNgramModel([skewed_text], 3)
    scores = LanguageModel.load(spark, model_dir).score(docs)
    assert_rows_equal(
        scores, [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )


def test_handles_empty_input(frame):
    model = LanguageModel.train(frame(DOCS_SCHEMA))
    assert model.score(frame(DOCS_SCHEMA)).collect() == []
    assert collect_rows(model.score(frame(DOCS_SCHEMA, (1, "two words")))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
