"""Detect documents that leak benchmark test items, even when the passages are reordered.

Items and documents are compared by greedy string tiling, and a document is contaminated if the
tiles cover enough of an item. Every tile starts with a *seed*, an n-gram of ``min_tile`` words, so
a join on seeds generates the candidate pairs. Case and punctuation are ignored.

Null and empty texts never match, nor do items shorter than ``min_tile`` words. Documents with a
null id are skipped, and duplicate ids are resolved by keeping the greatest text. Items are
deduplicated, other columns are ignored, and empty input on either side produces no matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marketlens.llm.arrays import Ragged, concat_ranges
from marketlens.llm.documents import (
    select_unique_texts,
    sanitized_text,
    exclude_documents,
)
from marketlens.llm.memory import releasing_memory
from marketlens.llm.text import tokenize_normalized, hash_shingles, split_batches
from marketlens.llm.tiling import find_greedy_tiles
from marketlens.operators.skew import skew_join, broadcast_or_skew_join
from marketlens.sources.folders import checkpoint_df

MIN_TILE = 4
MIN_COVERAGE = 0.6

# The Bloom filter of all seeds is broadcast, so it is capped at this many 64-bit words (32 MB).
_MAX_FILTER_WORDS = 1 << 22
_FILTER_WORDS_PER_SEED = 8
_FILTER_SHIFTS = (46, 52, 58)

_TILE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)
_TILED = """doc_id long, item_id long, n_words int,
    tiles array<struct<item_start: int, doc_start: int, length: int>>"""


def find_leaked_items(
    docs: DataFrame,
    items: DataFrame,
    min_tile: int = MIN_TILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair with ``coverage`` of at least ``min_coverage``.

    ``n_words`` is the item's length, and ``tiles`` lists the matches with zero-based word offsets.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_tile must be positive and min_coverage lie in (0, 1]")
    items = checkpoint_df(_prepare_items(items, min_tile, min_coverage))
    candidate_docs = checkpoint_df(
        _extract_candidate_seeds(
            select_unique_texts(docs), _build_bloom_filter(items), min_tile
        )
    )

    doc_seeds = candidate_docs.select("doc_id", explode("seeds").alias("seed"))
    candidate_pairs = checkpoint_df(
        broadcast_or_skew_join(
            doc_seeds, _select_join_seeds(items, min_tile), ["seed"], "inner"
        )
        .groupBy("doc_id", "item")
        .agg((F.sum("places") * min_tile >= F.min("lacking")).alias("may_suffice"))
        .where("may_suffice")
    )
    pairs = skew_join(
        candidate_pairs, items.select("item", "item_id", "pattern"), ["item"], "inner"
    )

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compute_tiles(batch, min_tile) for batch in batches)

    covered_words = aggregate(
        "tiles.length", lit(0), lambda total, length: total + length
    )
    return (
        pairs.join(candidate_docs.drop("seeds"), "doc_id")
        .mapInArrow(tile_batches, _TILED)
        .withColumn("coverage", covered_words / col("n_words"))
        .where(col("coverage") >= min_coverage)
    )


def detect_contamination(docs: DataFrame, items: DataFrame, **thresholds) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, ``n_items`` leaked and its best match.

    The best match is the item with the highest ``coverage``, with ties broken by the smallest id.
    Clean documents have a null ``item_id`` and a ``coverage`` of 0.
    """
    best_item_id = F.min(struct((-col("coverage")).alias("rank"), "item_id"))["item_id"]
    leaks = (
        find_leaked_items(docs, items, **thresholds)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("coverage").alias("most"),
        )
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("most", lit(0.0)).alias("coverage"),
    )


def decontaminate(docs: DataFrame, items: DataFrame, **thresholds) -> DataFrame:
    """Filter out contaminated documents, preserving all input columns."""
    return exclude_documents(docs, find_leaked_items(docs, items, **thresholds))


def _prepare_items(items: DataFrame, min_tile: int, min_coverage: float) -> DataFrame:
    """Return each item's key, words (``pattern``), ``seeds`` and the word count ``needed``."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            columns = [
                batch["item_id"],
                words.to_arrow(),
                hash_shingles(words, min_tile).to_arrow(),
            ]
            yield pa.record_batch(columns, ["item_id", "pattern", "seeds"])

    # Subtract an epsilon so floating-point error cannot round the requirement up by one word.
    required_words = greatest(ceil(size("pattern") * min_coverage - 1e-6), lit(1)).cast(
        "int"
    )
    return (
        items.select(col("item_id").cast("long"), sanitized_text())
        .mapInArrow(
            tokenize_items, "item_id long, pattern array<long>, seeds array<long>"
        )
        .where(size("seeds") > 0)
        .distinct()
        .withColumns({"item": xxhash64("item_id", "pattern"), "needed": required_words})
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter in which each seed sets three bits of a single 64-bit word."""
    (num_seeds,) = items.agg(F.sum(size("seeds"))).first()
    filter_size = min(
        _FILTER_WORDS_PER_SEED << (num_seeds or 0).bit_length(), _MAX_FILTER_WORDS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(col("seed").bitwiseAND(filter_size - 1).alias("word"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(filter_size, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _extract_candidate_seeds(
    texts: DataFrame, bloom_filter: np.ndarray, min_tile: int
) -> DataFrame:
    """Return each document's ``seeds`` that pass the Bloom filter, and the words they cover.

    Only these words can be part of a tile, so the full text is dropped after this scan.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    @releasing_memory
    def filter_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            seeds = hash_shingles(words, min_tile)
            hashes = seeds.values.view(np.int64)
            bits = broadcast_filter.value[hashes & (len(broadcast_filter.value) - 1)]
            passes_filter = np.all(
                [bits >> (hashes >> shift & 63) & 1 for shift in _FILTER_SHIFTS], 0
            )

            is_covered = np.zeros(len(words.values), bool)
            starts = concat_ranges(words.offsets[:-1], seeds.lengths)[passes_filter]
            is_covered[starts[:, None] + np.arange(min_tile)] = True
            positions = Ragged(concat_ranges(0, words.lengths), words.lengths).where(
                is_covered
            )
            list_columns = [
                seeds.where(passes_filter).as_sets(),
                words.where(is_covered),
                positions,
            ]
            columns = [batch["doc_id"], *(column.to_arrow() for column in list_columns)]
            candidates = pa.record_batch(
                columns, ["doc_id", "seeds", "words", "places"]
            )
            yield candidates.filter(positions.lengths > 0)

    schema = "doc_id long, seeds array<long>, words array<long>, places array<long>"
    return texts.select("doc_id", sanitized_text()).mapInArrow(filter_seeds, schema)


def _select_join_seeds(items: DataFrame, min_tile: int) -> DataFrame:
    """Select the seeds to use as join keys, with their occurrence count per item (``places``).

    Many items and documents share boilerplate instructions. Each item's most frequent seeds are
    therefore dropped, as long as they cannot reach the threshold on their own. The words they cover
    are assumed to match, and ``lacking`` is the number of words the remaining seeds must cover.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("place", "seed"))
    seeds_with_counts = broadcast_or_skew_join(
        seeds, seeds.groupBy("seed").count(), ["seed"]
    )
    sorted_seeds = sort_array(collect_list(struct("place", "seed", "count")))

    def get_max_seed_frequency(position):
        start = greatest(position - min_tile + 1, lit(1))
        return array_max(F.slice("seeds", start, position - start + 1)["count"])

    word_positions = sequence(lit(1), size("seeds") + min_tile - 1)
    assumed_matches = array_position("spread", col("cut")) - 1
    return (
        seeds_with_counts.groupBy("item", "needed")
        .agg(sorted_seeds.alias("seeds"))
        .withColumn(
            "spread",
            sort_array(transform(word_positions, get_max_seed_frequency), asc=False),
        )
        .withColumn("cut", element_at("spread", col("needed")))
        .withColumn("lacking", col("needed") - assumed_matches)
        .select("item", "cut", "lacking", inline("seeds"))
        .where(col("count") <= col("cut"))
        .groupBy("item", "lacking", "seed")
        .agg(count("*").alias("places"))
    )


def _compute_tiles(pairs: pa.RecordBatch, min_tile: int) -> pa.RecordBatch:
    patterns, words, positions = map(
        Ragged.from_arrow, pairs.select(["pattern", "words", "places"])
    )
    tiles = []
    for row in range(len(pairs)):
        # Insert a non-matching sentinel where words were filtered out, so tiles cannot span a gap.
        gaps = np.flatnonzero(np.diff(positions[row]) > 1) + 1
        doc_words = np.insert(words[row].astype(object), gaps, None)
        doc_positions = np.insert(positions[row], gaps, 0)
        matches = find_greedy_tiles(patterns[row].tolist(), doc_words, min_tile)
        tiles.append(
            [
                (item_start, doc_positions[doc_index], length)
                for item_start, doc_index, length in matches
            ]
        )
    return (
        pairs.select(["doc_id", "item_id"])
        .append_column("n_words", pa.array(patterns.lengths, pa.int32()))
        .append_column("tiles", pa.array(tiles, pa.list_(_TILE)))
    )
