"""Tests for language identification and quality scoring on synthetic languages and spam."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsmith.llm.language_id import LanguageFilters
from cohortsmith.llm.quality import HashedNgramFeatures, Ftrl, QualityModel
from tests.llm.corpus import generate_text
from tests.support import collect_rows, collect_values

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def generate_language_text(language_id, num_words, seed):
    rng = random.Random(language_id)
    syllables = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäñ", k=2)) for _ in range(12)
    ]
    return generate_text(num_words, seed, syllables)


@pytest.fixture(scope="module")
def polyglot(frame):
    rows = [
        (n, generate_language_text(n % 11, 400, n), f"l{n % 11}") for n in range(44)
    ]
    return frame(
        DOCS,
        *rows,
        (50, None, "l0"),
        (51, "ъъъ ъъъ", None),
        (52, generate_language_text(1, 3, 1), "l2"),
    )


def test_language_id_supports_more_than_eight_languages(frame, polyglot):
    docs = frame(
        DOCS,
        *((n, generate_language_text(n, 10, 99).upper(), "wrong") for n in range(11)),
    )
    predictions = LanguageFilters.train(polyglot).identify(docs).orderBy("doc_id")
    assert collect_values(predictions, "lang_pred") == [f"l{n}" for n in range(11)]
    assert min(collect_values(predictions, "score")) > 0.9


def test_language_id_corrects_for_false_positives_in_saturated_filters(polyglot):
    filters = LanguageFilters.train(polyglot, max_bytes=4_000)
    assert filters.false_positive_rates.min() > 0.7
    unknown_script_text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x9FA0), k=20_000))
    )
    languages, scores = filters.predict(
        [generate_language_text(3, 200, 77).encode(), unknown_script_text.encode()]
    )
    assert languages[0] == "l3" and scores[0] > 0.9 and scores[1] < 0.05


def test_language_id_handles_edge_case_rows(frame, polyglot):
    long_mixed_text = (
        generate_language_text(1, 2_000, 1)
        + " "
        + generate_language_text(2, 300_000, 2)
    )
    texts = [None, "", "12 + 3 = ́?", "ъъъ", long_mixed_text, long_mixed_text]
    docs = frame(DOCS, *((None, text, None) for text in texts)).withColumn(
        "score", F.lit("clash")
    )
    predictions = collect_rows(
        LanguageFilters.train(polyglot).identify(docs.coalesce(1)), "lang_pred", "score"
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3][0].startswith("l") and predictions[3][1] < 0.2
    assert predictions[4] == predictions[5] and predictions[4][0] == "l2"


def test_language_id_handles_empty_tables(frame):
    filters = LanguageFilters.train(frame(DOCS))
    assert filters.identify(frame(DOCS)).collect() == []
    assert collect_values(
        filters.identify(frame(DOCS, (1, "word", "en"))), "lang_pred"
    ) == ["und"]


def test_ftrl_update_produces_expected_state_and_weights():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.0)
    values = np.array([1.0, 0.1])
    state = optimizer.update(np.zeros((2, 2)), values, label=1)
    assert state.ravel().tolist() == pytest.approx([-0.5, -0.05, 0.25, 0.0025])
    assert optimizer.weights(state).tolist() == pytest.approx([0.4 / 3, 0.0])


def test_features_have_unit_norm_and_are_independent_of_batching():
    texts = [b"One two, two!", b"", b"x", b" a a a ", b"\n"]
    offsets, indices, values = HashedNgramFeatures(longest=3).of(texts)
    for row, text in enumerate(texts):
        _, unbatched_indices, unbatched_values = HashedNgramFeatures(longest=3).of(
            [text]
        )
        assert (
            indices[offsets[row] : offsets[row + 1]].tolist()
            == unbatched_indices.tolist()
        )
        assert (
            values[offsets[row] : offsets[row + 1]].tolist()
            == unbatched_values.tolist()
        )
        assert (unbatched_values[:-1] ** 2).sum() == pytest.approx(
            1 if text.strip() else 0
        )


def sample(doc_id):
    text = generate_text(60, doc_id)
    return [text, text.replace(" ", " | "), text, f"spam{doc_id} " * 60][doc_id % 4]


def test_quality_model_detects_unseen_spam_and_handles_edge_case_rows(frame):
    edge_case_rows = [
        (400, None, None),
        (401, "", None),
        (None, generate_text(300_000, 1), None),
        (0, sample(0), None),
    ]
    docs = frame(DOCS, *((n, sample(n), None) for n in range(400)), *edge_case_rows)
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (999, 0),
    ]
    model = QualityModel.train(
        docs, frame(LABELS, *labels), max_examples=200, shard_examples=100
    )
    scores = collect_rows(
        model.score(docs.withColumn("score", F.lit("clash"))), "doc_id", "score"
    )
    assert len(scores) == 404
    scores = dict(scores)
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(300, 400))
    assert 0 < scores[400] == scores[401] < 1 and scores[None] > 0.5


def test_quality_model_trains_on_one_example_per_doc_id(frame):
    texts = [f"word{n}" for n in range(300)]
    docs = frame(DOCS, *((1, text, None) for text in texts))
    model = QualityModel.train(docs, frame(LABELS, (1, 1)), epochs=1)
    scores = model.predict([text.encode() for text in texts])
    assert np.count_nonzero(scores > scores.min()) == 1


def test_quality_model_handles_empty_tables(frame):
    model = QualityModel.train(frame(DOCS), frame(LABELS))
    assert model.score(frame(DOCS)).collect() == []
    assert collect_values(model.score(frame(DOCS, (1, "word", None))), "score") == [0.5]
