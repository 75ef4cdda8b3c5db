"""Convert reply trees into training conversations using only built-in Spark expressions.

Paths are found by pointer doubling, so a tree of depth d takes log2(d) self-joins. These joins
carry only ids and scores; the text is joined once, to the selected paths.

The chat template is `<s>`, followed by one of these for each turn::

    [SYS]text[/SYS]    [INST]text[/INST]    [REPLY]text</s>    [ROLE]name[TEXT]text[/ROLE]

A control string inside a message is escaped by inserting a backslash after its first character,
even if it already has backslashes there. All other text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cohortsmith.errors import require_columns
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.sinks.scratch import materialize

BEGIN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
TRAINED_ROLE = "assistant"

_CHUNK_SIZE = 1024
_OPENERS = [opener for opener, _ in TURN_MARKERS.values()]
_CLOSERS = [closer for _, closer in TURN_MARKERS.values()] + [ROLE_CLOSE]
CONTROL_STRINGS = [BEGIN, ROLE_OPEN, ROLE_TEXT, *_OPENERS, *_CLOSERS]
_CONTROL_TAIL = (
    r"(?=\\*(?:" + "|".join(re.escape(mark[1:]) for mark in CONTROL_STRINGS) + "))"
)


def escape(text: Column) -> Column:
    """Escape the control strings in `text`. Reversed by `unescape`."""
    return F.regexp_replace(text, r"([<\[])" + _CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL_TAIL, "$1")


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert `conv_id, turn, role, text` rows to messages whose parent is the previous turn.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken
    by role and then text.
    """
    require_columns(turns_df, ["conv_id", "turn", "role", "text"], "chaining turns")
    sort_cols = [
        F.asc_nulls_last("turn"),
        _string_or_empty("role"),
        _string_or_empty("text"),
    ]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    messages_df = turns_df.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return messages_df.withColumns({"parent_id": parent_id, "score": F.lit(0.0)})


def format_reply_trees(messages_df: DataFrame, branches: int = 1) -> DataFrame:
    """Format the top-scoring root-to-leaf paths of each tree, one conversation per path.

    `messages_df` needs `conv_id, message_id, parent_id, role, text, score`; other columns are
    ignored. Paths within a `conv_id` are ranked by mean score, with ties going to the smaller leaf
    id, and the top `branches` are returned as `conv_id, branch, leaf_id, score, text, loss_spans`.
    A loss span is the zero-based `start` and `length`, in code points, of one assistant message.

    A null role or text is treated as empty, a null or NaN score as 0, and null `conv_id`s as one
    tree. A message with a null or missing parent is a root. Duplicate ids keep the first row
    ordered by parent, score, role and text. Rows without an id, and those in or descended from a
    cycle, are dropped. Text is never truncated, and empty input produces empty output.
    """
    required_cols = ["conv_id", "message_id", "parent_id", "role", "text", "score"]
    require_columns(messages_df, required_cols, "formatting reply trees")
    nodes_df = materialize(_deduplicate_messages(messages_df))
    *ancestor_tables, paths_df = _build_ancestor_tables(nodes_df)
    turns_df = _select_top_leaves(paths_df, nodes_df, branches)
    for level in reversed(range(len(ancestor_tables))):
        turns_df = _add_ancestors(turns_df, ancestor_tables[level], 2**level)
    content_df = nodes_df.select("conv_id", "node", "role", "text")
    return _render_conversations(
        null_safe_join(turns_df, content_df, ["conv_id", "node"])
    )


def parse_turns(conversation: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped `role, text` structs."""
    turns = F.split(
        F.substr(conversation, F.lit(len(BEGIN) + 1)),
        "|".join(map(re.escape, _CLOSERS)),
    )

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_TEXT, 1), F.lit(len(ROLE_OPEN) + 1)
        )
        text = F.substring_index(turn, ROLE_TEXT, -1)
        for role_name, (opener, _) in TURN_MARKERS.items():
            has_opener = turn.startswith(opener)
            role = F.when(has_opener, role_name).otherwise(role)
            text = F.when(has_opener, F.substr(turn, F.lit(len(opener) + 1))).otherwise(
                text
            )
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(turns, ""), parse_turn)


def loss_masked_text(conversation: Column, spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, in order.

    Locating a code point requires a scan from the start of the string, so the text is chunked first.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk = F.floor(span["start"] / _CHUNK_SIZE) + 1
        num_chunks = F.floor(span["length"] / _CHUNK_SIZE) + 2
        enclosing_text = F.array_join(F.slice(chunks, first_chunk, num_chunks), "")
        return unescape(
            F.substr(enclosing_text, span["start"] % _CHUNK_SIZE + 1, span["length"])
        )

    def concat_spans(chunks: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda span: extract_span(chunks, span)), ""
        )

    text_chunks = F.regexp_extract_all(
        conversation, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0
    )
    return F.transform(F.array(text_chunks), concat_spans)[0]


def _string_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    content = F.struct(
        "parent_id",
        score.alias("score"),
        _string_or_empty("role").alias("role"),
        _string_or_empty("text").alias("text"),
    )
    return (
        messages_df.filter(F.col("message_id").isNotNull())
        .groupBy("conv_id", F.col("message_id").alias("node"))
        .agg(F.min(content).alias("content"))
        .select("conv_id", "node", "content.*")
    )


def _build_ancestor_tables(nodes_df: DataFrame) -> list[DataFrame]:
    """Build pointer-doubling tables, where table k holds each node's 2^k-th ancestor in `up`.

    `length` and `total` are the node count and score sum of the path below that ancestor. `up` is
    null past the root. If an iteration resolves no more paths, the rest all lead into cycles.
    """
    parents_df = nodes_df.select(
        "conv_id", F.col("node").alias("parent_id"), F.col("node").alias("up")
    )
    ancestors_df = null_safe_join(
        nodes_df, parents_df, ["conv_id", "parent_id"], "left"
    ).select(
        "conv_id",
        "node",
        "up",
        F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total"),
    )
    tables, prev_num_unresolved = [], None
    while True:
        metrics = Observation()
        tables.append(
            materialize(ancestors_df.observe(metrics, F.count("up").alias("climbing")))
        )
        num_unresolved = metrics.get["climbing"]
        if num_unresolved in (0, prev_num_unresolved):
            return tables
        ancestors_df = _double_ancestor_pointers(tables[-1])
        prev_num_unresolved = num_unresolved


def _double_ancestor_pointers(ancestors_df: DataFrame) -> DataFrame:
    next_hop_df = ancestors_df.toDF(
        "conv_id", "up", "next_up", "next_length", "next_total"
    )
    doubled_df = null_safe_join(
        ancestors_df.filter("up IS NOT NULL"), next_hop_df, ["conv_id", "up"]
    ).select(
        "conv_id",
        "node",
        F.col("next_up").alias("up"),
        (F.col("length") + F.col("next_length")).alias("length"),
        (F.col("total") + F.col("next_total")).alias("total"),
    )
    return ancestors_df.filter("up IS NULL").unionByName(doubled_df)


def _select_top_leaves(
    paths_df: DataFrame, nodes_df: DataFrame, branches: int
) -> DataFrame:
    parents_df = nodes_df.select("conv_id", F.col("parent_id").alias("node")).distinct()
    leaves_df = null_safe_join(
        paths_df.filter("up IS NULL"), parents_df, ["conv_id", "node"], "left_anti"
    )
    rank_window = Window.partitionBy("conv_id").orderBy(F.desc("score"), "node")
    return (
        leaves_df.withColumn("score", F.col("total") / F.col("length"))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches)
        .withColumns({"leaf_id": F.col("node"), "position": F.col("length")})
        .select("conv_id", "branch", "leaf_id", "score", "node", "position")
    )


def _add_ancestors(
    turns_df: DataFrame, ancestors_df: DataFrame, distance: int
) -> DataFrame:
    """Extend each path with the ancestor `distance` steps above each of its current messages."""
    pointers_df = ancestors_df.filter("up IS NOT NULL").select("conv_id", "node", "up")
    ancestor = F.struct(
        F.col("up").alias("node"), (F.col("position") - distance).alias("position")
    )
    node_and_ancestor = F.inline(F.array(F.struct("node", "position"), ancestor))
    return (
        null_safe_join(turns_df, pointers_df, ["conv_id", "node"], "left")
        .select("conv_id", "branch", "leaf_id", "score", node_and_ancestor)
        .filter("node IS NOT NULL")
    )


def _render_conversations(turns_df: DataFrame) -> DataFrame:
    role = F.col("role")
    opener = F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_TEXT))
    closer = F.lit(ROLE_CLOSE)
    for role_name, (open_marker, close_marker) in TURN_MARKERS.items():
        opener = F.when(role == role_name, open_marker).otherwise(opener)
        closer = F.when(role == role_name, close_marker).otherwise(closer)
    path_cols = ["conv_id", "branch", "leaf_id", "score"]
    running_window = (
        Window.partitionBy(*path_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_df = turns_df.select(
        *path_cols,
        "position",
        (role == TRAINED_ROLE).alias("trained"),
        F.concat(opener, escape(F.col("text")), closer).alias("piece"),
    ).withColumn("end", F.sum(F.length("piece")).over(running_window) + len(BEGIN))
    opener_len, closer_len = map(len, TURN_MARKERS[TRAINED_ROLE])
    span = F.struct(
        (F.col("end") - F.length("piece") + opener_len).cast("int").alias("start"),
        (F.length("piece") - opener_len - closer_len).alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "piece")))["piece"]
    return rendered_df.groupBy(*path_cols).agg(
        F.concat(F.lit(BEGIN), F.array_join(sorted_turns, "")).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
            "loss_spans"
        ),
    )
