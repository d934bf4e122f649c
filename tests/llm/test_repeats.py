"""Tests for substring deduplication and its run-length index against a brute-force reference."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import plans, postings
from marketlens.llm.repeats import remove_repeats
from marketlens.llm.run_index import RunIndex
from marketlens.llm.text import to_ragged_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], size: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + size]
        for text in encoded_texts
        for i in range(len(text) - size + 1)
    )
    results = []
    for text in encoded_texts:
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                is_removed[i : i + size] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        results.append((list(map(tuple, spans.tolist())), kept_bytes))
    return results


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab\x00", min_size=1, max_size=45), st.integers(1, 3), min_size=1
    )
)
def test_matching_statistics_give_longest_repeat_at_each_position(text_counts):
    index = RunIndex.build(
        to_ragged_bytes(pa.array(list(text_counts))),
        np.array(list(text_counts.values())),
    )
    substring_counts = Counter()
    for text, count in text_counts.items():
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            substring_counts[text[start:end]] += count
    expected = [
        sum(
            substring_counts[text[start:end]] > 1
            for end in range(start + 1, len(text) + 1)
        )
        for text in text_counts
        for start in range(len(text))
    ]
    assert index.matching_statistics().values.tolist() == expected
    assert (
        index.run_lengths.sum()
        == sum((len(text) + 1) * n for text, n in text_counts.items()) + 1
    )


def test_near_duplicates_add_few_runs():
    rng = random.Random(1)
    original = generate_text(rng, 500)
    strings = to_ragged_bytes(
        pa.array([replace_random_words(rng, original, 1) for _ in range(50)])
    )
    assert (
        len(RunIndex.build(strings, np.ones(50, int)).symbols)
        < len(strings.values) / 30
    )


@pytest.mark.parametrize("size, shard_bytes", [(200, 1 << 19), (24, 600)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, size, shard_bytes):
    monkeypatch.setattr(postings, "_HOT_FROM", 20)
    rng = random.Random(size)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 45)
    long_text = generate_text(rng, 25_000)
    boundary_text = "".join(rng.choices("ABCDEFGH", k=2 * size))
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 3,
        *(replace_random_words(rng, base, 4) for _ in range(12)),
        *(
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
            for _ in range(60)
        ),
        *(generate_text(rng, 80) for _ in range(10)),
        *(
            f"{sep}{boundary_text[:size]}{sep}{boundary_text[size + 1 :]}{sep}"
            for sep in "12"
        ),
        *("xy" * (size // 2) + suffix for suffix in ("", "z")),
        *("q" * size, "r" * (size + 1), "short twin", "short twin"),
        *(
            long_text,
            long_text[65_000:66_000],
            long_text[100_000:].upper() + long_text[5:300],
        ),
    ]
    actual = index_by_key(
        remove_repeats(make_documents_df(spark, texts), size, shard_bytes)
    )
    for doc_id, (spans, kept_bytes) in enumerate(
        brute_force_remove_repeats(texts, size)
    ):
        row = actual[doc_id]
        assert ([tuple(span) for span in row.spans], row.kept) == (
            spans,
            kept_bytes,
        ), doc_id
        assert row.n_bytes == len((texts[doc_id] or "").encode())


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    text = generate_text(random.Random(3), 100)
    rows = [(1, text), (1, text), (None, text), (-2, None), (-2, "later")]
    docs_df = add_conflicting_columns(
        table(spark, rows), "spans kept start end family shard"
    )
    actual = index_by_key(remove_repeats(docs_df))
    assert {key: row.kept for key, row in actual.items()} == {
        1: text.encode(),
        -2: b"later",
    }
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_plan_matches_brute_force_on_sample_data(spark, data_root):
    sample = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    actual = index_by_key(plans.repeated_substrings(spark, str(data_root / "sf0.001")))
    for doc_id, (spans, kept_bytes) in zip(
        sample["doc_id"], brute_force_remove_repeats(sample["text"], 200)
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc_id][1:] == (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            digest,
        )
