"""Tests for the executor-side text functions against plain Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.arrays import KeyIndex, groups
from marketlens.llm.text import (
    hash_spans,
    tokenize_normalized,
    hash_shingles,
    slice_by_size,
    tokenize_whitespace,
    tokenize_with_stems,
)

TEXTS = st.lists(st.none() | st.text("ab é\n\t.,\x00", max_size=40), max_size=8)


def assert_hashes_match_values(hashes, expected: list[list]) -> None:
    """Assert that row lengths match and that hashes map one-to-one to the expected values."""
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    expected_values = [value for row in expected for value in row]
    hash_values = hashes.values.tolist()
    assert (
        len(set(zip(expected_values, hash_values)))
        == len(set(expected_values))
        == len(set(hash_values))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_tokens_and_shingles_match_python_reference(texts, size):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    tokens = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert_hashes_match_values(tokenize_whitespace(column), tokens)
    full_shingles = [
        [tuple(row[i : i + size]) for i in range(len(row) - size + 1)] for row in tokens
    ]
    assert_hashes_match_values(
        hash_shingles(tokenize_whitespace(column), size), full_shingles
    )
    with_short_shingles = [
        shingles or [tuple(row)] * bool(row)
        for shingles, row in zip(full_shingles, tokens)
    ]
    assert_hashes_match_values(
        hash_shingles(tokenize_whitespace(column), size, keep_short=True),
        with_short_shingles,
    )


def test_normalized_tokens_ignore_case_and_unicode_punctuation():
    texts = ["Élan, it's 42!", "élan it’s—42", None, "文字 列", "文 字列。"]
    expected = [["élan", "it", "s", "42"]] * 2 + [[]] + [list("文字列")] * 2
    assert_hashes_match_values(tokenize_normalized(pa.array(texts)), expected)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé .", max_size=40), max_size=8))
def test_each_word_is_followed_by_its_stems(texts):
    def with_stems(word: bytes) -> list:
        return [word, *(("stem", word[:size]) for size in (4, 6) if len(word) >= size)]

    words = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    expected = [
        [token for word in row for token in with_stems(word.encode())] for row in words
    ]
    assert_hashes_match_values(
        tokenize_with_stems(pa.array(texts, pa.string())), expected
    )


def test_span_hashes_are_independent_of_batching():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    starts = rng.integers(0, 4000, 900)
    lengths = rng.integers(1, 100, 900)
    unbatched_hashes = [
        hash_spans(data, starts[[i]], lengths[[i]])[0] for i in range(900)
    ]
    assert hash_spans(data, starts, lengths).tolist() == unbatched_hashes


def test_slices_groups_and_key_index():
    assert list(slice_by_size(np.array([3, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert not list(slice_by_size(np.array([], int)))
    for labels in ([7, -2, 7, 300], [7, -2, 7, 2**62]):
        actual = [
            (label, members.tolist()) for label, members in groups(np.array(labels))
        ]
        assert actual == [(-2, [1]), (7, [0, 2]), (labels[3], [3])]
    actual = KeyIndex(np.array([-5, 3, 99])).find(np.array([99, 4, -5, 99 + 2**20]))
    assert [indices.tolist() for indices in actual] == [[0, 2], [2, 0]]
    assert not len(KeyIndex(np.array([], np.int64)).find(np.array([0, 1]))[0])
