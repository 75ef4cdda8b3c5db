"""Tests for corpus queries on the shared tables against SQL, brute force or held-out labels."""

import html
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortsmith.llm import queries, queries_sql
from tests.llm.test_near_dedup import cluster_brute_force
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.common_line_removal, queries_sql.COMMON_LINE_REMOVAL),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["contamination", "lines", "embeddings"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    assert assert_matches_sql(query(spark, small_dir), small_dir, sql) > 0


def test_language_model_outperforms_unigram_baseline(spark, medium_dir, tmp_path):
    docs = pq.read_table(f"{medium_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    pq.write_table(
        docs.append_column("held_out", pa.array(held_out)),
        tmp_path / "documents.parquet",
    )
    scores = queries.language_model_scores(spark, medium_dir)
    assert_matches_sql(scores.drop("score"), str(tmp_path), queries_sql.UNIGRAM_SCORES)
    model_score, baseline_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0


def test_near_duplicates_match_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    ids = docs["doc_id"].to_pylist()
    expected = cluster_brute_force(docs["text"].to_pylist())
    actual = queries.near_duplicates(spark, small_dir)
    assert_rows_equal(
        actual, [(ids[i], ids[label], size) for i, label, size in expected]
    )


def test_tokens_decode_to_original_text(spark, small_dir):
    text_hashes = queries.read_table(spark, small_dir, "documents").select(
        "doc_id", F.sha2("text", 256)
    )
    decoded_hashes = queries.token_round_trip(spark, small_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows_equal(decoded_hashes, collect_rows(text_hashes))


@pytest.mark.parametrize(
    "query, table, right",
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, medium_dir, query, table, right):
    ground_truth = queries.read_table(spark, medium_dir, table)
    predictions = (
        query(spark, medium_dir).filter("held_out").join(ground_truth, "doc_id")
    )
    assert predictions.agg(F.avg(F.expr(right).cast("int"))).first()[0] > 0.97


def test_page_texts_match_article_content(spark, small_dir):
    def extract_article(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(pq.read_table(f"{small_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, small_dir), expected)
