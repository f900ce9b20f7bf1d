"""Test vectorised tokenization and hashing against pure Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.llm.arrays import HashIndex, mix64, rolling_forward, window_hashes
from tablesync.llm.words import (
    tokenize_lowercase,
    tokenize_alphanumeric,
    tokenize_whitespace,
)
from tests.llm.support import folded

TEXTS = st.lists(
    st.none() | st.text("aAbé二\x00 \t\n\x0b\x1c\xa0", max_size=40), max_size=6
)


def same_equivalence_classes(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_tokens_are_equal(texts, width):
    words = tokenize_lowercase(pa.array(["skipped", *texts], pa.string())[1:])
    expected_tokens = [folded(text) for text in texts]
    windows = [
        tuple(tokens[i : i + width])
        for tokens in expected_tokens
        for i in range(len(tokens))
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in expected_tokens]
    assert same_equivalence_classes(
        windows, window_hashes(words.hashes(), words.bounds, width).tolist()
    )


def test_long_word_hashes_depend_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    hashes = tokenize_whitespace(
        pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c} {a}{b}{c}"])
    ).hashes()
    assert same_equivalence_classes([0, 1, 2, 0], hashes.tolist())


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    text = "«L’ÉTÉ» — it's 42,\xa0ok。二"
    words = tokenize_alphanumeric(pa.array([text]))
    tokens = [words.passage(0, i, i + 1) for i in range(words.counts[0])]
    assert tokens == re.findall(r"\w+", text.lower())


@given(st.lists(st.integers(0, 9)), st.integers(1, 9))
def test_rolling_minimum_matches_reference(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values))]
    assert rolling_forward(np.minimum, np.array(values), width).tolist() == expected


@given(st.sets(st.integers(0, 50)), st.lists(st.integers(0, 50)))
def test_hash_index_lookup_matches_set_membership(keys, lookup_keys):
    key_hashes = np.sort(mix64(np.array(list(keys), np.uint64)))
    lookup_hashes = mix64(np.array(lookup_keys, np.uint64))
    lookup_indices, key_indices = HashIndex(key_hashes).find(lookup_hashes)
    assert lookup_indices.tolist() == [
        i for i, key in enumerate(lookup_keys) if key in keys
    ]
    assert (key_hashes[key_indices] == lookup_hashes[lookup_indices]).all()
