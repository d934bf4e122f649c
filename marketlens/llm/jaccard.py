"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering, two sets can be similar only if their prefixes overlap. Following Rong et
al., "Efficient and Scalable Processing of String Similarity Join" (2013), a candidate pair must
pass this filter under several orderings before its sets are intersected. The first ordering sorts
shingles by ascending corpus frequency and generates the candidates. The others are independent
permutations that prune them.

Text is lowercased (ASCII only), split on ASCII whitespace and represented as a set of shingles.
Text shorter than a shingle becomes a single shingle, and null or blank text has an empty set and
matches nothing. Shingles are compared by 64-bit hash. Rows with a null id are dropped, duplicate
ids keep the greatest text, other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketlens.llm.arrays import Ragged, groups, mix64, concat_ranges
from marketlens.llm.documents import select_unique_texts
from marketlens.llm.memory import releasing_memory
from marketlens.llm.parcels import choose_bucket_count
from marketlens.llm.postings import find_shared_postings
from marketlens.llm.text import hash_shingles, split_batches, tokenize_whitespace
from marketlens.operators.identity import find_connected_components
from marketlens.operators.skew import broadcast_if_small, broadcast_or_skew_join
from marketlens.sources.folders import checkpoint_df

# Documents that share a prefix token are compared in tiles of about this many shingles. Each
# document adds a fixed overhead, which also bounds the number of documents per tile.
_TILE_SHINGLES = 1 << 18
_SHINGLES_PER_DOCUMENT = 512
_SHINGLES_PER_BUCKET = 1_000_000

# Pivot comparisons use smaller tiles, since only the pivot is replicated to each tile.
_PIVOT_TILES_PER_TILE = 16

# Shingle frequencies are keyed on 48 bits of the hash. A collision can only add candidates.
_COUNTED_BITS = (1 << 48) - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and number of orderings used for prefix filtering."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    orders: int = 3

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        words = tokenize_whitespace(pc.ascii_lower(texts))
        return hash_shingles(words, self.shingle_words, keep_short=True).as_sets()

    def is_reached(self, intersection, union):
        """Check whether ``intersection / union`` meets the threshold. Accepts columns or arrays."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def prefixes(self, sets: Ragged, order: int) -> Ragged:
        """Return set prefixes under permutation ``order``. Prefixes of similar sets overlap."""
        ranks = Ragged(mix64(sets.values + np.uint64(order)), sets.lengths).as_sets()
        sizes = np.repeat(sets.lengths, sets.lengths)
        return ranks.where(
            self.is_reached(sizes - concat_ranges(0, sets.lengths), sizes)
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Run the full self-join, representing documents with identical sets by their smallest id.

    Returns the membership (``doc_id``, ``n_shingles``, ``representative``) and all edges between
    representatives (``left`` < ``right``, ``jaccard``). A cluster of near-duplicates has
    quadratically many edges, so use ``find_similarity_components`` if only the clusters are needed.
    """
    join = _PrefixJoin(docs, config)
    pairs = join.pairs_between(
        join.entries, join.entries, col("a.doc_id") < col("b.doc_id")
    )
    return join.members, join.verified(pairs)


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's smallest id.

    The connected components match those of the full join, without evaluating every pair. Each
    document is first compared with the pivot (the most typical document) of each of its prefix
    tokens, which connects a cluster of near-duplicates in linear time. After that, only candidates
    that are still in different components are compared.
    """
    join = _PrefixJoin(docs, config)
    roots = _find_component_roots(join.verified(join.pairs_with_pivots()))

    non_pivots = join.entries.where(col("doc_id") != col("pivot.doc_id"))
    labelled = non_pivots.withColumns(
        {"label": col("doc_id"), "main": col("pivot.doc_id")}
    )
    labelled = checkpoint_df(
        _replace_with_roots(
            _replace_with_roots(labelled, "label", roots), "main", roots
        )
    )
    is_cross_component = col("a.label") != col("b.label")
    is_canonical_pair = (col("b.label") == col("b.main")) | (
        col("a.doc_id") < col("b.doc_id")
    )
    unmatched = labelled.where(col("label") != col("main"))
    remaining_edges = join.verified(
        join.pairs_between(unmatched, labelled, is_cross_component & is_canonical_pair)
    )

    roots = _find_component_roots(remaining_edges.select("left", "right").union(roots))
    members = join.members.withColumnRenamed("representative", "component_id")
    return _replace_with_roots(members, "component_id", roots).select(
        "doc_id", "n_shingles", "component_id"
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to ``parent``, the smallest id in its connected component."""
    endpoints = greatest("left", "right").alias("id"), least("left", "right").alias(
        "parent"
    )
    return find_connected_components(edges.select(*endpoints))


def _replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with the smallest id in its component."""
    joined = broadcast_or_skew_join(rows, roots.toDF(column, "_root"), [column])
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


class _PrefixJoin:
    """A frequency-ordered prefix index of a corpus, with candidate generation and verification."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self.similarity = config
        texts = select_unique_texts(docs)
        self.members = checkpoint_df(self._members(texts))
        self.entries = checkpoint_df(
            self._with_pivots(checkpoint_df(self._prefixes(texts)))
        )
        candidate_ids = broadcast_if_small(self.entries.select("doc_id").distinct())
        self._texts = checkpoint_df(texts.join(candidate_ids, "doc_id", "left_semi"))

    def _members(self, texts: DataFrame) -> DataFrame:
        """Map each document to the smallest id with the same set, compared by 128-bit digest."""
        config = self.similarity

        @releasing_memory
        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = config.sets(batch["text"])
                high, low = (
                    sets.sums(x).view(np.int64)
                    for x in (sets.values, mix64(sets.values))
                )
                columns = [batch["doc_id"], sets.lengths, high, low]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "high", "low"])

        schema = "doc_id long, n_shingles long, high long, low long"
        digests = checkpoint_df(texts.mapInArrow(compute_digests, schema))
        duplicate_digests = (
            digests.where(col("n_shingles") > 0)
            .groupBy("high", "low")
            .agg(when(count("*") > 1, F.min("doc_id")).alias("first"))
            .dropna()
        )
        return broadcast_or_skew_join(
            digests, duplicate_digests, ["high", "low"]
        ).select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return the representatives' prefix tokens, excluding those unique to one document.

        Shingles that occur in the same documents are adjacent in the ordering and are grouped into
        one ``token``. Its ``reach`` counts the document's shingles from that token onward, which is
        an upper bound on the overlap with any document that shares no earlier token.
        """
        config = self.similarity

        def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = config.sets(batch["text"])
            ids = np.repeat(batch["doc_id"].to_numpy(), sets.lengths)
            keys = sets.values.view(np.int64) & _COUNTED_BITS
            return pa.record_batch({"key": keys, "doc_id": ids})

        shared_postings = find_shared_postings(
            texts, build_postings, "doc_id long, frequency long, signature long"
        )
        tokens = shared_postings.groupBy(
            "doc_id", "frequency", col("signature").alias("token")
        ).count()
        suffix_window = Window.partitionBy("doc_id").orderBy(
            desc("frequency"), desc("token")
        )
        representatives = self.members.where(col("doc_id") == col("representative"))
        return (
            tokens.withColumn("reach", F.sum("count").over(suffix_window))
            .join(
                representatives.select("doc_id", col("n_shingles").alias("size")),
                "doc_id",
            )
            .where(config.is_reached(col("reach"), col("size")))
            .withColumn(
                "own", col("size") - F.max("reach").over(Window.partitionBy("doc_id"))
            )
            .select("token", "doc_id", "size", "reach", "own")
        )

    def _with_pivots(self, prefixes: DataFrame) -> DataFrame:
        """Add each token's ``pivot`` and number of ``tiles``, and prune entries that cannot match.

        The pivot is the document with the fewest shingles that occur in no other document.
        """
        weight = F.sum(col("size") + _SHINGLES_PER_DOCUMENT)
        token_stats = prefixes.groupBy("token").agg(
            when(count("*") > 1, F.min("size")).alias("smallest"),
            F.min(struct("own", "doc_id", "size", "reach")).alias("pivot"),
            ceil(weight / _TILE_SHINGLES).alias("tiles"),
        )
        entries = broadcast_or_skew_join(
            prefixes.drop("own"), token_stats.dropna(), ["token"]
        )
        min_union = col("size") + col("smallest") - col("reach")
        return entries.where(self.similarity.is_reached(col("reach"), min_union))

    def _candidates(self, entry_pairs: DataFrame, tile: Column) -> DataFrame:
        """Filter pairs (``a``, ``b``) by overlap bound, deduplicate them and assign each a tile."""
        max_overlap = least("a.reach", "b.reach")
        weight = col("a.size") + col("b.size")
        finest_tile = F.max(struct("b.tiles", tile.alias("tile")))["tile"]
        return (
            entry_pairs.where(
                self.similarity.is_reached(max_overlap, weight - max_overlap)
            )
            .groupBy(col("a.doc_id").alias("left"), col("b.doc_id").alias("right"))
            .agg(finest_tile.alias("tile"), F.min(weight).alias("weight"))
        )

    def pairs_with_pivots(self) -> DataFrame:
        """Return the candidate pairs in which one document is the pivot of a shared token."""
        entry_pairs = self.entries.where(col("doc_id") != col("pivot.doc_id")).select(
            col("pivot").alias("a"),
            struct("doc_id", "size", "reach", "tiles").alias("b"),
        )
        num_tiles = (col("b.tiles") - 1) * _PIVOT_TILES_PER_TILE + 1
        tile = pmod(xxhash64("b.doc_id"), num_tiles)
        return self._candidates(entry_pairs, xxhash64("a.doc_id", tile))

    def pairs_between(
        self, few: DataFrame, many: DataFrame, condition: Column
    ) -> DataFrame:
        """Return candidate pairs (``a`` in ``few``, ``b`` in ``many``) that satisfy ``condition``.

        This is a salted join: for each token, ``many`` is partitioned across the token's tiles and
        ``few`` is replicated to all of them.
        """
        tile_ids = explode(sequence(lit(0), col("tiles") - 1))
        replicated = few.select(
            "token", tile_ids.alias("part"), struct(*few.columns).alias("a")
        )
        salted = many.select("token", struct("*").alias("b")).withColumn(
            "part", _tile_id("b")
        )
        entry_pairs = replicated.join(salted, ["token", "part"]).where(condition)
        return self._candidates(
            entry_pairs, xxhash64("a.pivot.doc_id", _tile_id("a"), "part")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs that meet the threshold. Texts are shuffled per bucket, not per pair."""
        config = self.similarity
        pairs = checkpoint_df(pairs)
        (total_weight,) = pairs.agg(F.sum("weight")).first()
        num_buckets = choose_bucket_count(
            pairs.sparkSession, total_weight or 0, _SHINGLES_PER_BUCKET
        )
        bucket = pmod("tile", lit(num_buckets))
        bucket_doc_ids = pairs.select(bucket, explode(array("left", "right"))).toDF(
            "bucket", "doc_id"
        )
        texts = bucket_doc_ids.distinct().join(self._texts, "doc_id")

        @releasing_memory
        def verify_bucket(candidates: pa.Table, documents: pa.Table) -> pa.Table:
            return _links(candidates, documents.sort_by("doc_id"), config)

        grouped_pairs = pairs.select(bucket.alias("bucket"), "left", "right").groupBy(
            "bucket"
        )
        schema = "left long, right long, jaccard double"
        return grouped_pairs.cogroup(texts.groupBy("bucket")).applyInArrow(
            verify_bucket, schema
        )


def _tile_id(entry_col: str) -> Column:
    return pmod(xxhash64(f"{entry_col}.doc_id"), f"{entry_col}.tiles")


def _links(
    candidates: pa.Table, documents: pa.Table, config: SimilarityConfig
) -> pa.Table:
    """Prefix-filter candidates under the remaining orderings, then verify by exact Jaccard."""
    ids = documents["doc_id"].to_numpy()
    sets = config.sets(documents["text"])
    pairs = np.searchsorted(
        ids, [candidates["left"].to_numpy(), candidates["right"].to_numpy()]
    )
    for order in range(1, config.orders):
        pairs = pairs[:, _intersection_sizes(config.prefixes(sets, order), pairs) > 0]
    intersection = _intersection_sizes(sets, pairs)
    union = sets.lengths[pairs].sum(axis=0) - intersection
    edges = pa.table(
        {"left": ids[pairs[0]], "right": ids[pairs[1]], "jaccard": intersection / union}
    )
    return edges.filter(config.is_reached(intersection, union))


def _intersection_sizes(sets: Ragged, pairs: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of sets, which must be sorted and non-empty."""
    overlaps = np.zeros(pairs.shape[1], np.int64)
    for left, pair_indices in groups(pairs[0]):
        left_set = sets[left]
        right_sets = sets.take(pairs[1, pair_indices])
        nearest = left_set.take(
            np.searchsorted(left_set, right_sets.values), mode="clip"
        )
        overlaps[pair_indices] = right_sets.where(nearest == right_sets.values).lengths
    return overlaps
