"""Tests for the corpus pipeline, using synthetic documents with one test case per stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from cohortsmith.llm.queries import load_multilingual_tokenizer
from cohortsmith.sinks.scratch import materialize
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import assert_rows_equal, collect_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, frame, tmp_path
):
    boilerplate = generate_text(60, seed=100)
    question = generate_text(15, seed=101)
    clean_texts = {n: generate_text(200, seed=n) for n in range(10)}
    texts_by_id = clean_texts | {
        n: f"{clean_texts[n]}\n{boilerplate}" for n in range(5)
    }
    texts_by_id |= {20: None, 21: "", 22: "123 456", 23: "совсем другой язык"}
    texts_by_id |= {
        30: clean_texts[5],
        31: replace_random_words(clean_texts[6], 1, seed=1),
        7: f"{clean_texts[7]}\n{question}",
        40: question,
    }
    rows = [
        (n, text, "xx" if n < 9 else None, None, len(text or ""))
        for n, text in texts_by_id.items()
    ]
    docs = frame(DOCS_SCHEMA, *rows, rows[8]).withColumns(
        {"score": F.lit("mine"), "spans": F.lit("mine")}
    )
    frame(ITEMS_SCHEMA, (1, question)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected_changes = [
        ({20, 21, 22, 23}, {}),
        (set(), {n: clean_texts[n] for n in range(4)}),
        ({30, 31}, {}),
        ({40}, {7: clean_texts[7] + "\n"}),
    ]
    input_dtypes = docs.dtypes
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        texts_by_id = {
            n: text
            for n, text in (texts_by_id | updated_texts).items()
            if n not in dropped_ids
        }
        assert docs.dtypes == input_dtypes
        actual = set(collect_rows(docs, "doc_id", "text", "n_chars", "score", "spans"))
        assert actual == {
            (n, text, len(text), "mine", "mine") for n, text in texts_by_id.items()
        }
    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).toArrow()
    decoded = load_multilingual_tokenizer(spark).decode(
        tokens["token_ids"].combine_chunks()
    )
    assert_rows_equal(
        zip(tokens["doc_id"].to_pylist(), decoded.cast("string").to_pylist()),
        texts_by_id.items(),
    )


def test_handles_empty_input(spark, frame, tmp_path):
    frame(DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    frame(ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
