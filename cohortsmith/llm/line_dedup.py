"""Line-level deduplication across documents, using only built-in Spark expressions.

Lines are shuffled as 128-bit hashes with their positions. Document text is shuffled at most once,
to join it with the line positions to drop.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import require_columns
from cohortsmith.functions.columns import column
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.sinks.scratch import materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove common lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line is
    common if it has at least `min_length` code points and occurs in at least `min_documents`
    distinct `doc_id`s. It is removed from all of them except the one with the largest ID.

    All rows and other columns are preserved; existing `n_lines` or `n_dropped` columns are
    overwritten. Null or empty text counts as one empty line and is unchanged. Rows that share an
    ID count as one document but keep their own texts. Rows with a null ID have common lines
    removed but do not count toward `min_documents`.
    """
    require_columns(docs, ["doc_id", "text"], "line deduplication")
    line_hashes = materialize(_line_hashes(docs, min_length))
    common_lines = (
        line_hashes.groupBy("high", "low")
        .agg(
            F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
        )
        .filter(F.col("holders") >= min_documents)
    )
    dropped_positions = (
        null_safe_join(line_hashes, common_lines, ["high", "low"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )
    keyed_docs = docs.select(
        "doc_id", _text_hash(), F.struct(*map(column, docs.columns)).alias("row")
    )
    split_docs = null_safe_join(
        keyed_docs, dropped_positions, ["doc_id", "version"], "left"
    ).select("row", "dropped", _split_lines(F.col("row.text")).alias("lines"))
    return _reassemble_documents(split_docs, docs.columns)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_hash() -> Column:
    """Hash `text` to distinguish rows that share an ID."""
    return F.xxhash64("text").alias("version")


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    is_ascii = F.octet_length(line) == F.length(line)
    dedup_key = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    trimmed = F.transform(
        _split_lines(F.col("text")), lambda raw: F.btrim(raw, F.lit(ASCII_WHITESPACE))
    )
    return (
        docs.select("doc_id", _text_hash(), "text")
        .select("doc_id", "version", F.posexplode(trimmed).alias("position", "line"))
        .filter(F.length(line) >= min_length)
        .withColumn("key", dedup_key)
        .withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")})
        .drop("line", "key")
    )


def _reassemble_documents(split_docs: DataFrame, column_names: list[str]) -> DataFrame:
    lines = F.col("lines")
    dropped_positions = F.col("dropped")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    deduped_text = F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
    updates = {
        "text": F.when(dropped_positions.isNull(), F.col("row.text")).otherwise(
            deduped_text
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast("long"),
    }
    existing_columns = [
        updates.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in column_names
    ]
    return split_docs.select(
        *existing_columns, *(value.alias(name) for name, value in updates.items())
    )
