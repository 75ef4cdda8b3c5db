"""Tests for BagMinHash and near-duplicate clustering."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsmith.llm import near_dedup
from cohortsmith.llm.bag_minhash import BagOverlap, Bags, compute_signatures
from cohortsmith.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cohortsmith.llm.prefix_filter import find_candidate_components
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import assert_rows_equal

DOCS_SCHEMA = "doc_id long, text string"


def count_shingles(text, width=5):
    words = text.encode().lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def jaccard(left, right):
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def cluster_brute_force(texts):
    bags, labels = list(map(count_shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and jaccard(bags[i], bags[j]) >= 0.8:
            labels_to_merge = {labels[i], labels[j]}
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


@pytest.mark.parametrize(
    "one, other",
    [
        ("a " * 3, "a " * 7),
        ("a " * 600 + "b", "a " * 700 + "c " * 90),
        ("a a b c c c d", "a b b c c e"),
        (
            generate_text(500, seed=1),
            generate_text(500, seed=1) + " " + generate_text(200, seed=2),
        ),
    ],
    ids=["one word", "heavy words", "light words", "prose"],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    left_signature, right_signature = compute_signatures(
        Bags.of([one.encode(), other.encode()], 1), 4_000
    )
    expected = jaccard(count_shingles(one, 1), count_shingles(other, 1))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(size, seed=size).encode() for size in (0, 3, 40, 2_000)]
    unbatched_signatures = [
        compute_signatures(Bags.of([text], 5), 125)[0] for text in texts
    ]
    assert (compute_signatures(Bags.of(texts, 5), 125) == unbatched_signatures).all()


def test_threshold_is_inclusive_and_counts_repeated_shingles():
    texts = [b"a " * (n_shingles + 4) for n_shingles in (100, 80, 79, 125, 126)]
    assert BagOverlap(Bags.of(texts, 5), 0.8)(0, np.arange(1, 5)).tolist() == [1, 3]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_signatures=8, tile_bytes=9_000),
        SimilarityConfig(tile_signatures=1, tile_bytes=2_000),
    ],
    ids=["one tile", "visits", "untangled"],
)
def test_clusters_match_brute_force_regardless_of_tiling(frame, similarity):
    base_text = generate_text(150, seed=1)
    shared_prefix = generate_text(80, seed=2)
    texts = [replace_random_words(base_text, seed % 6, seed) for seed in range(60)]
    texts += [f"{shared_prefix} {generate_text(20, seed)}" for seed in range(10, 40)]
    texts.append(generate_text(100, seed=3))
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], 1, seed))
    expected = cluster_brute_force(texts)
    assert 30 < len({label for _, label, _ in expected}) < 90
    assert_rows_equal(
        near_duplicate_classes(frame(DOCS_SCHEMA, *enumerate(texts)), similarity),
        expected,
    )


def test_prefix_filter_ignores_shared_template_and_keeps_pair_at_threshold(frame):
    template = generate_text(340, seed=0)
    texts = [f"{template} {generate_text(60, seed)}" for seed in range(1, 41)]
    texts += [replace_random_words(texts[0], 1, seed=1), "a " * 104, "a " * 84]
    rows = [(node, text.encode()) for node, text in enumerate(texts)]
    components = find_candidate_components(
        frame("node long, payload binary", *rows), 5, 0.8
    )
    actual = components.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_rows_equal(actual.select("nodes"), [([0, 40],), ([41, 42],)])


def test_keeps_one_row_per_cluster(frame, monkeypatch):
    monkeypatch.setattr(near_dedup, "BROADCAST_ROWS", 3)
    text = generate_text(200, seed=1)
    long_text = generate_text(200_000, seed=2)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, replace_random_words(text, 1, seed=1)),
        (6, "its own words"),
    ]
    rows += [
        (7, None),
        (8, ""),
        (9, " \n"),
        (10, "Two words"),
        (11, "two  WORDS"),
        (None, "alone"),
    ]
    rows += [
        (12, long_text),
        (13, long_text + " more"),
        (14, long_text[: len(long_text) // 2]),
    ]
    docs = frame(DOCS_SCHEMA, *rows).withColumns(
        {"version": F.lit("x"), "row": F.lit(1), "count": F.lit(2)}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [rows[i] for i in (1, 4, 5, 8, 10, 11, 13)],
    )


def test_handles_empty_input(frame):
    assert drop_near_duplicates(frame(DOCS_SCHEMA)).collect() == []
