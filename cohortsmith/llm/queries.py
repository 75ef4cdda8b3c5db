"""Queries that run each operator on a directory of corpus tables and report counts and digests.

Digests make two runs cheap to compare without transferring the full texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.llm.bpe import ByteBpe, encode_texts
from cohortsmith.llm.chat import (
    turns_to_messages,
    format_reply_trees,
    loss_masked_text,
    parse_turns,
)
from cohortsmith.llm.decontamination import find_contamination
from cohortsmith.llm.html_extraction import (
    TokenWeights,
    extract_main_text,
    label_by_markup,
)
from cohortsmith.llm.language_id import LanguageFilters
from cohortsmith.llm.language_model import LanguageModel
from cohortsmith.llm.line_dedup import drop_common_lines
from cohortsmith.llm.near_dedup import near_duplicate_classes
from cohortsmith.llm.quality import QualityModel
from cohortsmith.llm.tasks import to_utf8_bytes
from cohortsmith.llm.top_k import quantize, top_k_search

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load the 50k multilingual tokenizer from a local directory (default: TOKENIZER_DIR)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE).resolve()
    return ByteBpe.from_file(spark, f"file://{path}")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then digest the turns and loss-masked text parsed from the output."""
    parsed = format_reply_trees(turns_to_messages(turns)).select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        loss_masked_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of matched benchmark items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matched_word_count = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        matched_word_count.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's dropped boilerplate line count and a digest of the remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        _sha256(to_utf8_bytes("text")).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = LanguageModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, load_multilingual_tokenizer(spark), round_trip=True)
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return the report columns for a DataFrame encoded with `round_trip=True`."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    ]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on 3 of 4 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageFilters.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained on 4 of 5 folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = QualityModel.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors, excluding itself, of each embedding with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, TokenWeights.train(label_by_markup(pages)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null ids belong to no fold.

    Uses CRC32 so that other engines can reproduce the split.
    """
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)
