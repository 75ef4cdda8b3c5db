"""Tests for exact top-k search against a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from cohortsmith.llm.top_k import MAX_SCORE, quantize, top_k_search
from tests.support import assert_rows_equal, get_physical_plan, collect_values

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def find_top_k_brute_force(queries, corpus, k):
    def clamped_dot_product(left, right):
        return max(-MAX_SCORE, min(MAX_SCORE, sum(a * b for a, b in zip(left, right))))

    for query_id, query in queries:
        ranked = sorted(
            (-clamped_dot_product(query, v), vec_id)
            for vec_id, v in corpus
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "largest, block_rows", [(1, 7), (10**5, 1_000), (10**9, 50), (2**62, 50)]
)
def test_ties_and_large_values_match_brute_force_for_any_merge_tree(
    frame, largest, block_rows
):
    rng = random.Random(largest)
    corpus = [
        (n, [rng.randint(-largest, largest) for _ in range(3)]) for n in range(90)
    ]
    queries = corpus[::6]
    actual = top_k_search(
        frame(VECTORS_SCHEMA, *queries),
        frame(VECTORS_SCHEMA, *corpus),
        5,
        block_rows=block_rows,
        fan_in=3,
    )
    assert_rows_equal(actual, find_top_k_brute_force(queries, corpus, 5))
    assert not any(
        operator in get_physical_plan(actual)
        for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    valid_rows = [(0, [1, 2]), (1, [3]), (1, [3]), (2, []), (3, [-1, -1, 5])]
    corpus = frame(
        VECTORS_SCHEMA, *valid_rows, (4, None), (5, [1, None]), (None, [9, 9])
    )
    corpus = corpus.withColumns({"score": F.lit("clash"), "shard": F.lit(3)})
    actual = top_k_search(corpus.filter("vec_id IN (0, 1, 4, 5)"), corpus, block_rows=1)
    assert_rows_equal(actual, find_top_k_brute_force(valid_rows[:2], valid_rows, 20))


@pytest.mark.parametrize("block_rows", [8, 1_000])
def test_merges_results_for_duplicate_query_ids(frame, block_rows):
    rng = random.Random(1)
    corpus = [
        (n if n % 3 else 0, [rng.randint(-4, 4) for _ in range(3)]) for n in range(90)
    ]
    queries = [row for row in corpus if row[0] == 0]
    top_matches = sorted(
        (-score, vec_id)
        for _, _, vec_id, score in find_top_k_brute_force(queries, corpus, 5)
    )[:5]
    actual = top_k_search(
        frame(VECTORS_SCHEMA, *queries),
        frame(VECTORS_SCHEMA, *corpus),
        5,
        block_rows=block_rows,
        fan_in=3,
    )
    assert_rows_equal(
        actual,
        [
            (0, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ],
    )


def test_handles_empty_input_and_self_matches(frame):
    single_df = frame(VECTORS_SCHEMA, (0, [1]))
    empty_df = frame(VECTORS_SCHEMA)
    assert all(
        top_k_search(*pair).collect() == []
        for pair in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        ]
    )
    assert_rows_equal(
        top_k_search(single_df, single_df, exclude_own=False), [(0, 1, 0, 1)]
    )


def test_quantize_floors_values_and_rejects_non_finite_vectors(frame):
    vectors = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    quantized = frame("x array<float>", *zip(vectors)).select(quantize("x").alias("x"))
    assert collect_values(quantized, "x") == [[32, -1], None, None, None, None]
