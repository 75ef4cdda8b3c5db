"""A five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns and update `n_chars` when the text changes. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.columns import column
from cohortsmith.llm.bpe import encode_texts
from cohortsmith.llm.decontamination import find_contamination
from cohortsmith.llm.language_id import LanguageFilters
from cohortsmith.llm.line_dedup import drop_common_lines
from cohortsmith.llm.near_dedup import drop_near_duplicates
from cohortsmith.llm.queries import (
    load_multilingual_tokenizer,
    read_table,
    token_digests,
)
from cohortsmith.llm.tasks import eager_shuffle_cleanup
from cohortsmith.sinks.scratch import materialize

# Low enough to accept a mix of three known languages, high enough to reject an unknown script.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the corpus's labelled languages.

    Filtering uses the predicted score rather than the row's own label, which may be null. If no
    rows are labelled, only texts without letters are dropped.
    """
    filters = LanguageFilters.train(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_docs = filters.identify(_pack_metadata(docs)).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_metadata(identified_docs, docs, "text", changed=F.lit(False))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines. Every row is kept, even if all its lines are removed."""
    return _unpack_metadata(
        drop_common_lines(_pack_metadata(docs)),
        docs,
        "text",
        changed=F.col("n_dropped") > 0,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop fully contaminated documents."""
    annotated_docs = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    is_fully_contaminated = F.exists(
        "spans", lambda span: span.end_word - span.first_word == F.col("n_words")
    )
    return _unpack_metadata(
        annotated_docs.filter(~is_fully_contaminated),
        docs,
        "clean_text",
        changed=F.size("spans") > 0,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the IDs and decoded bytes."""
    encoded_docs = encode_texts(
        docs, load_multilingual_tokenizer(spark), round_trip=True
    )
    return encoded_docs.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so operator outputs cannot overwrite them."""
    metadata_cols = [column(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*metadata_cols).alias("others"))


def _unpack_metadata(
    packed_docs: DataFrame, original_docs: DataFrame, text_col: str, changed: Column
) -> DataFrame:
    """Restore the columns of `original_docs`, taking the text from `text_col`."""
    output_cols = {name: F.col("others")[name] for name in original_docs.columns} | {
        "text": F.col(text_col)
    }
    if "n_chars" in output_cols:
        length = F.length(text_col).cast(original_docs.schema["n_chars"].dataType)
        output_cols["n_chars"] = F.when(changed, length).otherwise(
            output_cols["n_chars"]
        )
    return packed_docs.select(*(expr.alias(name) for name, expr in output_cols.items()))
