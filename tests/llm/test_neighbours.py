"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.llm import neighbours, plans
from marketlens.llm.neighbours import SearchConfig, find_nearest_neighbours, recall
from marketlens.llm.projected_search import (
    KdTree,
    Projection,
    ShardIndex,
    chi_square_quantile,
)
from tests.llm.corpus import add_conflicting_columns


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows)
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(3)


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(1, 0.95), (6, 0.99), (12, 0.5)]]
    assert actual == pytest.approx([3.841, 16.812, 11.340], abs=1e-3)


def test_leaf_distance_is_a_lower_bound_on_point_distance():
    points, probes = np.random.default_rng(1).normal(size=(2, 200, 5))
    tree = KdTree.build(points, 16)
    leaves = tree.leaf_of(points)
    assert np.ptp(np.bincount(leaves)) <= 1
    assert (
        tree.distances(probes)[:, leaves] <= ((probes[:, None] - points) ** 2).sum(2)
    ).all()


def test_lower_confidence_terminates_search_earlier():
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k = np.argsort(-vectors[:50] @ vectors[50:].T)[:, :10]

    def measure_recall(confidence: float) -> float:
        index = ShardIndex(vectors[50:], Projection.draw(32, 1.0, 8, confidence, 0))
        rows, _ = index.search(vectors[:50], np.full(50, -np.inf), 10)
        return np.mean(
            [np.isin(expected, actual) for expected, actual in zip(top_k, rows)]
        )

    assert 0.5 <= measure_recall(0.5) < 0.9 and measure_recall(0.98) >= 0.97


def test_recall_across_shards_with_varying_norms_and_duplicate_vector_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_LANE", 40)
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)]
        + rng.normal(size=(3000, 24)) / 3
    )
    vectors *= rng.uniform(0.7, 1.3, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors))
    config = SearchConfig(shard_vectors=150, max_cells=8)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, config
    ).cache()
    exact_df = spark.createDataFrame(
        brute_force_neighbours(vectors, range(0, 3000, 20), 10), result_df.schema
    )
    assert recall(result_df, exact_df) >= 0.95 and result_df.count() == 1500
    for row in result_df.collect():
        assert row.score == np.cumsum(vectors[row.query_id] * vectors[row.vec_id])[-1]


def test_handles_edge_case_rows_ties_conflicting_columns_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = add_conflicting_columns(
        vectors_df, "score rank query_id shard ids floor"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).count() == 0


def test_plan_schema_and_recall_on_sample_data(spark, data_root):
    sample = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(sample["embedding"].to_pylist())
    result_df = plans.nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    exact_df = spark.createDataFrame(
        brute_force_neighbours(vectors, range(0, len(vectors), 20), 20),
        result_df.schema,
    )
    assert recall(result_df, exact_df) >= 0.95
