"""The data structures inside the tasks, each against its naive counterpart."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortsmith.llm import elias_fano
from cohortsmith.llm.arrays import (
    splitmix64_mix,
    pack_columns,
    lexsort_rows,
    unpack_columns,
)
from cohortsmith.llm.fm_index import FmIndex, WaveletTree, suffix_array
from cohortsmith.llm.perfect_hash import MinimalPerfectHash
from cohortsmith.llm.tasks import preaggregate_counts, iter_text_slices
from cohortsmith.llm.words import ALPHANUMERIC, NON_WHITESPACE, hash_words, split_words

fast_settings = settings(max_examples=100, deadline=None, database=None)
naturals = st.integers(0, 9) | st.integers(0, 70_000) | st.integers(0, 2**61)
symbols = st.lists(st.integers(1, 3), max_size=200)


def to_int64_array(values):
    return np.array(values, np.int64)


@fast_settings
@given(st.lists(st.binary(max_size=30), min_size=1, max_size=5))
def test_words_are_those_of_the_pattern(texts):
    words = split_words(texts, ALPHANUMERIC)
    found = words.vocabulary.take(words.ids).to_pylist()
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    assert [found[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == expected


@fast_settings
@given(st.lists(st.binary(max_size=90), min_size=1, max_size=5))
def test_words_share_a_hash_only_if_they_are_equal(texts):
    # Made-up words that differ in one byte or in length, on both sides of every chunk boundary.
    endings = [b"", b"\0", b"a", b"A", b"b"]
    texts = [
        b" ".join(b"x" * size + end for size in range(75) for end in endings),
        *texts,
    ]
    hashes, counts = hash_words(texts, NON_WHITESPACE)
    words = [word for text in texts for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@fast_settings
@given(st.lists(st.tuples(naturals, naturals, naturals), min_size=1))
def test_rows_sort_lexically(rows):
    assert [rows[at] for at in lexsort_rows(list(to_int64_array(rows).T))] == sorted(
        rows
    )


@fast_settings
@given(st.lists(st.lists(naturals), max_size=4))
def test_packed_columns_come_back(columns):
    unpacked = unpack_columns(pack_columns(list(map(to_int64_array, columns))))
    assert [values.tolist() for values in unpacked] == columns


@fast_settings
@given(st.lists(naturals), st.lists(naturals))
def test_elias_fano_access_and_successor(values, others):
    values, targets = np.sort(to_int64_array(values)), to_int64_array(values + others)
    coded = elias_fano.EliasFano(elias_fano.encode(values))
    assert coded[np.arange(len(coded))].tolist() == values.tolist()
    positions, equal = coded.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert equal.tolist() == [target in values.tolist() for target in targets.tolist()]


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 64, 10_000))
    assert elias_fano.encode(values).nbytes * 8 / len(values) < 2 + 5 + 0.1


@fast_settings
@given(symbols)
def test_suffixes_are_sorted(text):
    text = text + [0]
    assert suffix_array(to_int64_array(text)).tolist() == sorted(
        range(len(text)), key=lambda at: text[at:]
    )


def test_wavelet_ranks_and_access():
    text = np.random.default_rng(1).integers(0, 300, 2_000)
    tree = WaveletTree(text, 300)
    places = np.arange(len(text))
    before = [int((text[:at] == text[at]).sum()) for at in places]
    assert tree.rank(text, places).tolist() == before
    assert [found.tolist() for found in tree.access(places)] == [text.tolist(), before]


@fast_settings
@given(symbols, st.lists(st.integers(1, 3), min_size=1, max_size=5))
def test_the_index_locates_every_occurrence(text, phrase):
    text = text + [3]
    index = FmIndex(to_int64_array(text), sample_rate=5)
    (first,), (matches,) = index.search(
        to_int64_array(phrase), to_int64_array([0]), to_int64_array([len(phrase)])
    )
    expected = [at for at in range(len(text)) if text[at : at + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + matches))) == expected


@pytest.mark.parametrize("size", [1, 2, 3, 257, 5_000])
def test_the_perfect_hash_is_minimal(size):
    keys = splitmix64_mix(np.arange(size, dtype=np.uint64))
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(size))


def test_slices_are_bounded_and_cut_no_text():
    texts = [b"a" * 400, b"", b"b" * 5_000, b"c", b"d"]
    slices = iter_text_slices([pa.record_batch({"text": texts})], max_bytes=1_000)
    assert [part for part, _ in slices] == [texts[:2], texts[2:3], texts[3:]]


def test_counts_survive_early_flushes():
    tables = [
        pa.table({"key": [n, n + 1, 0], "count": [1, 1, 1]}) for n in range(1, 20)
    ]
    totals = np.zeros(21, int)
    for keys, counts in preaggregate_counts(tables, max_rows=4):
        np.add.at(totals, keys.to_numpy(), counts.to_numpy())
    assert totals.tolist() == [19, 1, *[2] * 18, 1]
