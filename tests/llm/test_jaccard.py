"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.llm import jaccard, plans, postings
from marketlens.llm.jaccard import (
    SimilarityConfig,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)


def shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], percent: int = 75
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    }


def connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for i, j in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_adversarial_corpus() -> list[str | None]:
    """Build a corpus of hard cases for the similarity join.

    Includes exact duplicates, a cluster near the similarity threshold, a chain of
    near-duplicates, texts that share a passage, and borderline pairs.
    """
    rng = random.Random(8)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    unique_words = [f"w{number}" for number in range(90)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "one two", "one\ttwo\n", "two one", "É", "é"),
        *[replace_random_words(rng, base, 3)] * 5,
        *(replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(70)),
        *(f"{passage} {generate_text(rng, rng.randint(3, 30))}" for _ in range(40)),
        *chain,
        *(
            " ".join(unique_words[start:end])
            for start, end in [(0, 44), (0, 34), (45, 89), (45, 78)]
        ),
        *(lambda text: [text, replace_random_words(rng, text, 300)])(
            generate_text(rng, 20_000)
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the limits so that test-sized data triggers hot-token handling and tiling."""
    monkeypatch.setattr(postings, "_HOT_FROM", 30)
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 5000)


def test_components_match_brute_force(spark, small_limits):
    texts = make_adversarial_corpus()
    sets = list(map(shingle_set, texts))
    expected = zip(
        itertools.count(),
        map(len, sets),
        connected_components(len(sets), brute_force_similar_pairs(sets)),
    )
    actual = find_similarity_components(make_documents_df(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == list(expected)


@pytest.mark.parametrize("percent, size", [(75, 5), (50, 2)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, small_limits, percent, size
):
    texts = make_adversarial_corpus()
    sets = [shingle_set(text, size) for text in texts]
    representatives = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    members_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, texts), SimilarityConfig(percent / 100, size)
    )
    assert [
        row.representative for row in members_df.orderBy("doc_id").collect()
    ] == representatives
    expected = [
        (*pair, score)
        for pair, score in brute_force_similar_pairs(sets, percent).items()
        if {*pair} <= {*representatives}
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_additional_prefix_orderings_prune_low_overlap_pairs():
    rng, config = random.Random(2), SimilarityConfig()
    shared_text = generate_text(rng, 6)
    sets = config.sets(
        pa.array([f"{shared_text} {generate_text(rng, 60)}" for _ in range(2)])
    )
    prefixes = [config.prefixes(sets, order) for order in range(1, 6)]
    assert all(prefix.lengths.tolist() == [16, 16] for prefix in prefixes)
    assert not all(len(np.intersect1d(prefix[0], prefix[1])) for prefix in prefixes)


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "a b"), (-1, "A B"), (7, None), (7, "z")]
    docs_df = add_conflicting_columns(
        table(spark, rows), "component_id n_shingles token size left count"
    )
    actual = sorted(map(tuple, find_similarity_components(docs_df).collect()))
    assert actual == [(-1, 1, -1), (5, 1, -1), (7, 1, 7)]
    assert find_similarity_components(docs_df.limit(0)).count() == 0


def test_plan_matches_brute_force_on_sample_data(spark, data_root):
    sample = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    ids = sample["doc_id"]
    sets = list(map(shingle_set, sample["text"]))
    component_ids = [
        ids[i] for i in connected_components(len(sets), brute_force_similar_pairs(sets))
    ]
    actual = plans.near_duplicate_components(
        spark, str(data_root / "sf0.001")
    ).collect()
    assert sorted(map(tuple, actual)) == list(zip(ids, map(len, sets), component_ids))
