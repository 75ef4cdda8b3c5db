"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import os
import random
import sys
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortsmith import InvalidJobError
from cohortsmith.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts
from cohortsmith.llm.queries import RANKS_FILE, load_multilingual_tokenizer
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, collect_values


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_multilingual_tokenizer(spark)


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


def test_encoding_matches_tiktoken_on_random_texts(tokenizer, expected_ids):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x1c\x85\xa0 \0's1٣a!é漢😀",
        "  ",
        "'ll",
        "'S",
        "the",
        "<|endoftext|>",
        "aaa",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    token_ids = tokenizer.encode([text.encode() for text in texts])
    assert token_ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_across_unicode_scripts(tokenizer, expected_ids):
    characters = map(chr, [*range(0x3400), *range(0x3400, sys.maxunicode, 7)])
    assigned_chars = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"{c}'s {c}" for c in assigned_chars)
    assert tokenizer.encode([text.encode()]).to_pylist() == [expected_ids(text)]


def test_edge_case_rows_round_trip(frame, tokenizer, expected_ids):
    texts = [
        None,
        "",
        "same",
        "same",
        generate_text(100_000, seed=1),
        "ab" * 20_000 + " " * 5_000,
    ]
    docs = frame("text string", *zip(texts)).withColumn("token_ids", F.lit("clash"))
    expected = [
        (text, expected_ids(text or ""), (text or "").encode()) for text in texts
    ]
    assert_rows_equal(encode_texts(docs, tokenizer, round_trip=True), expected)
    assert_rows_equal(decode_tokens(encode_texts(docs, tokenizer), tokenizer), expected)
    assert encode_texts(docs.limit(0), tokenizer).collect() == []


def test_invalid_token_ids_decode_to_null(frame, tokenizer, expected_ids):
    token_id_lists = [None, [-1], [10**6], [1, None], [], expected_ids("fine")]
    decoded = decode_tokens(
        frame("token_ids array<int>", *zip(token_id_lists)).coalesce(1), tokenizer
    )
    assert collect_values(decoded, "decoded") == [None, None, None, None, b"", b"fine"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(InvalidJobError):
        ByteBpe({b"a": 0})
