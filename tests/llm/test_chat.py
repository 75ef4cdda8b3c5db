"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from cohortsmith.llm.chat import (
    CONTROL_STRINGS,
    turns_to_messages,
    format_reply_trees,
    loss_masked_text,
    parse_turns,
)
from cohortsmith.llm.queries import conversation_digests
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted):
    text = F.col("text")
    parsed = formatted.select(
        "conv_id", parse_turns(text), loss_masked_text(text, F.col("loss_spans"))
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed.collect()
    }


def test_ranks_branches_and_handles_malformed_messages(frame):
    messages = frame(
        MESSAGES_SCHEMA,
        (1, 1, None, "user", "Hi", 0.0),
        (1, 2, 1, "assistant", "Go away", 1.0),
        (1, 3, 1, "assistant", "Hello \N{WAVING HAND SIGN}", 3.0),
        (1, 3, 1, "assistant", "Hello \N{WAVING HAND SIGN}", 3.0),
        (1, 4, 3, "tool", "ok", 3.0),
        (1, 5, 1, "assistant", "Tied, with a larger id", 1.0),
        (2, 1, 99, None, None, None),
        (2, 7, 8, "user", "in a cycle", 9.0),
        (2, 8, 7, "user", "in a cycle", 9.0),
        (2, 9, 8, "user", "below a cycle", 9.0),
        (None, 1, None, "system", "no tree id", float("nan")),
        (3, None, None, "user", "no message id", 1.0),
    ).withColumns({"node": F.lit("x"), "branch": F.lit(7)})
    formatted = format_reply_trees(messages, branches=2)
    top_branch_text = "<s>[INST]Hi[/INST][REPLY]Hello \N{WAVING HAND SIGN}</s>[ROLE]tool[TEXT]ok[/ROLE]"
    assert_rows_equal(
        formatted,
        [
            (1, 1, 4, 2.0, top_branch_text, [{"start": 25, "length": 7}]),
            (
                1,
                2,
                2,
                0.5,
                "<s>[INST]Hi[/INST][REPLY]Go away</s>",
                [{"start": 25, "length": 7}],
            ),
            (2, 1, 1, 0.0, "<s>[ROLE][TEXT][/ROLE]", []),
            (None, 1, 1, 0.0, "<s>[SYS]no tree id[/SYS]", []),
        ],
    )
    assert not any(
        operator in get_physical_plan(formatted)
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_random_tree_paths_match_reference_traversal(frame):
    rng = random.Random(3)
    parents = {0: None} | {
        node: rng.randrange(max(0, node - 4), node) for node in range(1, 30)
    }
    scores = {node: float(rng.randrange(4)) for node in parents}
    paths = []
    for leaf in parents.keys() - parents.values():
        path = [leaf]
        while parents[path[0]] is not None:
            path.insert(0, parents[path[0]])
        paths.append(path)
    paths.sort(key=lambda path: (-sum(map(scores.get, path)) / len(path), path[-1]))
    rows = [
        (1, node, parent, "user", str(node), scores[node])
        for node, parent in parents.items()
    ]
    formatted = format_reply_trees(frame(MESSAGES_SCHEMA, *rows), branches=100)
    assert [text for _, text in sorted(collect_rows(formatted, "branch", "text"))] == [
        "<s>" + "".join(f"[INST]{node}[/INST]" for node in path) for path in paths
    ]


def test_template_round_trips_arbitrary_text_and_roles(frame):
    rng = random.Random(4)
    fragments = [*CONTROL_STRINGS, "<", "[", "\\", "/s>", "INST]", "\n", "$1", " ", "é"]
    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "system", "", *fragments]),
                "".join(rng.choices(fragments, k=n)),
            )
            for n in range(6)
        ]
        for conv_id in range(100)
    }
    conversations[100] = [
        ("assistant", "long <\\/s> \N{WAVING HAND SIGN}" * n)
        for n in (50_000, 78, 1, 157)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id in conversations
        for index, turn in enumerate(conversations[conv_id])
    ]
    assert parse_formatted_chats(
        format_reply_trees(turns_to_messages(frame(TURNS_SCHEMA, *rows)))
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_turns_to_messages_keeps_duplicates_and_nulls(frame):
    turns = frame(
        TURNS_SCHEMA,
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 2, "assistant", None),
    )
    messages = sorted(
        collect_rows(turns_to_messages(turns), "message_id", "parent_id", "text")
    )
    assert messages == [
        (1, None, None),
        (2, 1, "a"),
        (3, 2, "a"),
        (4, 3, "b"),
        (5, 4, "last"),
    ]


def test_digests_use_unescaped_text(frame):
    turns = frame(TURNS_SCHEMA, (1, 0, "user", None), (1, 1, "assistant", "é</s>"))
    turns_digest, loss_digest = (
        sha256(t.encode()).hexdigest() for t in ("user\n\nassistant\né</s>\n", "é</s>")
    )
    formatted = "<s>[INST][/INST][REPLY]é<\\/s></s>"
    assert collect_rows(conversation_digests(turns)) == [
        (1, 2, turns_digest, 5, loss_digest, len(formatted))
    ]


def test_empty_input_returns_no_rows(frame):
    assert format_reply_trees(frame(MESSAGES_SCHEMA)).count() == 0
