"""Approximate nearest neighbour search by inner product, using a kd-tree over 2-stable projections.

The top-level tree is fitted on a bounded sample and partitions the projected space into cells.
Vectors are sharded by cell, and each shard builds its own subtree. A query first searches its home
shard (the one it falls into). The top scores there set its search radius, and it then probes only
the shards that the chi-square test cannot prune. See ``projected_search`` for that test.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from marketlens.llm.arrays import Ragged, concat_ranges
from marketlens.llm.projected_search import KdTree, Projection, ShardIndex
from marketlens.llm.text import slice_by_size
from marketlens.operators.skew import broadcast_or_skew_join
from marketlens.sources.folders import checkpoint_df

_SAMPLED_PER_CELL = 64
# A shard's queries are salted into lanes of about this size, and the shard is replicated per lane.
_QUERIES_PER_LANE = 16_384
# Number of query-to-cell distances computed per batch.
_ROUTED_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Index build parameters and the confidence level for early termination."""

    projections: int = 12
    # Minimum probability of finding each true neighbour, over the random projections.
    confidence: float = 0.98
    shard_vectors: int = 8_192
    # The top-level tree is fitted on 64 sampled points per cell and is sent to every task.
    max_cells: int = 8_192
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top k: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1 and scores are exact. Both inputs need ``vec_id`` and ``embedding``; other
    columns are ignored. A query never matches its own id, and ties are broken by the smaller id.
    Rows are dropped if the id or vector is null, or if the vector is zero or contains a null or
    non-finite value. Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are
    zero-padded. The result is empty if either input is empty.
    """
    if k < 1 or not 0 < config.confidence < 1:
        raise ValueError("k must be positive and the confidence lie between 0 and 1")
    queries = checkpoint_df(
        _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    # Keep k + 1 candidates throughout, because one of them may be the query itself.
    index = _VectorIndex(
        _deduplicate_vectors(_clean_vectors(vectors), k + 1), queries, k + 1, config
    )

    unbounded = queries.withColumn("floor", lit(-math.inf))
    home_hits = checkpoint_df(index.search(index.routed(unbounded, to_home=True)))
    min_scores = home_hits.groupBy("query_id").agg(
        when(F.count("*") > k, F.min("score")).alias("floor")
    )
    bounded = queries.join(min_scores, "query_id", "left").fillna({"floor": -math.inf})
    candidates = home_hits.union(index.search(index.routed(bounded, to_home=False)))

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", explode("ids").alias("vec_id"), "score")
        .where(col("vec_id") != col("query_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (``query_id``, ``vec_id``) pairs that were retrieved."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    total, num_hits = joined.agg(F.count("*"), F.count("hit")).first()
    return num_hits / total if total else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_zero = forall("embedding", lambda x: x == 0)
    return (
        typed.where(col("vec_id").isNotNull() & is_finite & ~is_zero)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _deduplicate_vectors(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Return each distinct vector with its smallest ``ids``; larger ids always lose the tie."""
    row_num = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    top_rows = vectors.withColumn("place", row_num).where(col("place") <= max_ids)
    ids = sort_array(collect_list("vec_id")).alias("ids")
    return checkpoint_df(top_rows.groupBy("embedding").agg(ids))


def _to_matrix(embeddings: pa.Array, projection: Projection) -> np.ndarray:
    rows = Ragged.from_arrow(embeddings)
    matrix = np.zeros((len(rows), len(projection.matrix) - 1))
    matrix[rows.rows(), concat_ranges(0, rows.lengths)] = rows.values
    return matrix


class _VectorIndex:
    """Sharded index of distinct vectors. Beyond ``max_cells`` shards, cells are split by hash."""

    def __init__(
        self, vectors: DataFrame, queries: DataFrame, top_k: int, config: SearchConfig
    ):
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        max_size = coalesce(F.max(size("embedding")), lit(1))
        count, max_norm, vector_dims = vectors.agg(
            F.count("*"), F.max(norm), max_size
        ).first()
        dimensions = max(vector_dims, queries.agg(max_size).first()[0])
        projection = Projection.draw(
            dimensions,
            max_norm or 1.0,
            config.projections,
            config.confidence,
            config.seed,
        )
        num_shards = max(math.ceil(count / config.shard_vectors), 1)
        top_tree = self._top(
            vectors, count, min(num_shards, config.max_cells), projection
        )

        @arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            points = projection.of_candidates(_to_matrix(embeddings, projection))
            return pa.array(top_tree.leaf_of(points))

        self._kept = top_k
        self._projection = projection
        self._top_tree = top_tree
        self._parts = math.ceil(num_shards / len(top_tree))
        shard = assign_cell("embedding") * self._parts + pmod(
            xxhash64("ids"), lit(self._parts)
        )
        self._sharded = checkpoint_df(vectors.withColumn("shard", shard))

    @staticmethod
    def _top(
        vectors: DataFrame, count: int, num_cells: int, projection: Projection
    ) -> KdTree:
        projected_dims = projection.matrix.shape[1]
        sample_size = _SAMPLED_PER_CELL * num_cells
        if num_cells == 1:
            return KdTree.build(np.empty((0, projected_dims)), 1)

        @arrow_udf("array<double>")
        def project(embeddings: pa.Array) -> pa.Array:
            points = projection.of_candidates(_to_matrix(embeddings, projection))
            return Ragged(
                points.ravel(), np.full(len(points), projected_dims)
            ).to_arrow()

        sample = vectors.where(pmod(xxhash64("embedding"), lit(count)) < sample_size)
        sample = sample.orderBy("ids").limit(2 * sample_size)
        points = sample.select(
            col("ids")[0].alias("id"), project("embedding").alias("point")
        )
        collected = Ragged.from_arrow(points.toArrow().sort_by("id")["point"])
        return KdTree.build(collected.values.reshape(-1, projected_dims), num_cells)

    def routed(self, queries: DataFrame, to_home: bool) -> DataFrame:
        """Route each query to its home shard, or else to all other shards in its search radius."""
        projection = self._projection
        top_tree = self._top_tree
        shards_per_cell = self._parts

        def select_shards(vectors: np.ndarray, min_scores: np.ndarray) -> pa.Array:
            points = projection.of_queries(vectors)
            home_shards = top_tree.leaf_of(points) * shards_per_cell
            if to_home:
                return Ragged(home_shards, np.ones(len(home_shards), int)).to_arrow()
            sq_radii = projection.horizon(
                min_scores, projection.highest_scores(vectors)
            )
            in_radius = np.repeat(
                top_tree.distances(points) <= sq_radii[:, None], shards_per_cell, axis=1
            )
            in_radius[np.arange(len(home_shards)), home_shards] = False
            return Ragged(np.nonzero(in_radius)[1], in_radius.sum(axis=1)).to_arrow()

        @arrow_udf("array<long>")
        def route(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
            slices = slice_by_size(
                np.full(len(min_scores), len(top_tree) * shards_per_cell),
                _ROUTED_AT_ONCE,
            )
            vectors, min_scores = (
                _to_matrix(embeddings, projection),
                min_scores.to_numpy(),
            )
            return pa.concat_arrays(
                [select_shards(vectors[rows], min_scores[rows]) for rows in slices]
            )

        routes = checkpoint_df(queries.withColumn("shard", route("embedding", "floor")))
        return routes.withColumn("shard", explode("shard"))

    def search(self, routed_queries: DataFrame) -> DataFrame:
        """Return the ``ids`` and ``score`` of the top vectors per ``query_id`` and probed shard."""
        projection, top_k = self._projection, self._kept

        def search_shard(shard_vectors: pa.Table, shard_queries: pa.Table) -> pa.Table:
            shard_vectors = shard_vectors.take(
                np.argsort(shard_vectors["first_id"].to_numpy())
            )
            rows = np.zeros((0, top_k), int)
            scores = np.zeros((0, top_k))
            if len(shard_vectors) and len(shard_queries):
                index = ShardIndex(
                    _to_matrix(shard_vectors["embedding"], projection), projection
                )
                queries = _to_matrix(shard_queries["embedding"], projection)
                rows, scores = index.search(
                    queries, shard_queries["floor"].to_numpy(), top_k
                )
            hits = np.nonzero(np.isfinite(scores))
            ids = shard_vectors["ids"].take(rows[hits]).cast(pa.list_(pa.int64()))
            columns = [shard_queries["query_id"].take(hits[0]), ids, scores[hits]]
            return pa.table(columns, ["query_id", "ids", "score"])

        lane_counts = checkpoint_df(
            routed_queries.groupBy("shard").agg(
                ceil(F.count("*") / _QUERIES_PER_LANE).alias("lanes")
            )
        )
        replicated_vectors = broadcast_or_skew_join(
            self._sharded, lane_counts, ["shard"], "inner"
        ).select(
            *("shard", "embedding", "ids", col("ids")[0].alias("first_id")),
            explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        )
        salted_queries = broadcast_or_skew_join(
            routed_queries, lane_counts, ["shard"], "inner"
        ).select(
            *routed_queries.columns, pmod(xxhash64("query_id"), "lanes").alias("lane")
        )
        cogrouped = replicated_vectors.groupBy("shard", "lane").cogroup(
            salted_queries.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, ids array<long>, score double"
        )
