"""Tests for benchmark contamination detection."""

import random

import pytest
from pyspark.sql import functions as F

from cohortsmith.llm.decontamination import find_contamination
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"
QUESTION = "one two three four five six seven eight nine ten eleven twelve"


def make_span(first_word, end_word):
    return {"first_word": first_word, "end_word": end_word}


def test_merges_and_removes_contaminated_spans(frame):
    docs = frame(
        DOCS,
        (
            1,
            "Né: TWO, three-four five six seven eight nine ten eleven twelve! Short item. End",
        ),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven twelve short"),
        (4, "item, short_item and short items"),
    )
    items = frame(ITEMS, (9, QUESTION), (10, "Short item"), (11, "..."), (12, None))
    result = find_contamination(docs, items)
    assert_rows_equal(
        result.select("doc_id", "n_words", "spans", "item_ids", "clean_text"),
        [
            (1, 15, [make_span(1, 14)], ["10", "9"], "Né: . End"),
            (2, 9, [], [], "one two three four five six seven eight nine"),
            (3, 4, [], [], "ten eleven twelve short"),
            (4, 6, [make_span(1, 3)], ["10"], "item,  and short items"),
        ],
    )
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2_000, "block_bytes": 60}])
def test_matches_brute_force_across_shard_and_block_sizes(frame, sizes):
    rng = random.Random(5)
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(60)]
    items = [rng.choices("abc", k=rng.randrange(4, 12)) for _ in range(10)]
    expected = []
    for doc_id, words in enumerate(texts):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            ngram_size = min(len(item), 6)
            ngrams = [
                item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
            ):
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(str(item_id))
        expected.append((doc_id, sorted(matched_positions), sorted(matched_item_ids)))
    docs = frame(DOCS, *enumerate(map(" ".join, texts)))
    result = find_contamination(
        docs, frame(ITEMS, *enumerate(map(" ".join, items))), 6, **sizes
    )
    rows = collect_rows(result.orderBy("doc_id"), "doc_id", "spans", "item_ids")
    assert expected == [
        (
            doc_id,
            [position for span in spans for position in range(*span.values())],
            item_ids,
        )
        for doc_id, spans, item_ids in rows
    ]


def test_handles_edge_case_rows(frame):
    long_text = generate_text(300_000, seed=1) + " again" * 20_000
    docs = frame(
        DOCS, (1, None), (2, ""), (None, QUESTION), (None, QUESTION), (3, long_text)
    )
    docs = docs.withColumns({"spans": F.lit("clash"), "n_words": F.lit("clash")})
    items = frame(ITEMS, (None, QUESTION), (1, "again " * 500), (1, "again " * 500))
    assert_rows_equal(
        find_contamination(docs, items).select(
            "doc_id", "spans", "item_ids", F.length("clean_text")
        ),
        [
            (1, [], [], None),
            (2, [], [], 0),
            *[(None, [make_span(0, 12)], [], 0)] * 2,
            (3, [make_span(300_000, 320_000)], ["1"], len(long_text) - 119_999),
        ],
    )


def test_handles_empty_tables(frame):
    assert find_contamination(frame(DOCS), frame(ITEMS, (1, QUESTION))).collect() == []
    result = find_contamination(frame(DOCS, (1, QUESTION)), frame(ITEMS))
    assert collect_rows(result, "n_words", "spans") == [(12, [])]
