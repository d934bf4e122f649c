"""Exact substring deduplication of a corpus using sharded run-length BWT indexes.

A *window* is ``min_length`` consecutive bytes of one text. A single corpus-wide index can't be
built in parallel, so the windows are sharded to co-locate identical ones:

1. Each window selects a *seed*, a minimizer of half its length that depends only on its content. A
   window whose seed is unique has no duplicate and is not indexed.
2. The remaining windows are grouped into a *family*, keyed by the first document containing their
   seed. Consecutive windows usually share a family, so they are shuffled as one *region* of text.
3. Families are hash-partitioned into shards. Each shard is highly repetitive, and its run-length
   index provides the matching statistics used to mark long matches.
4. A family too large for one shard is salted across several. These shards then compare fingerprints
   of their distinct windows to find cross-shard matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    lag,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from marketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    run_start_mask,
    to_contiguous_array,
    concat_ranges,
)
from marketlens.llm.documents import select_unique_texts
from marketlens.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    choose_bucket_count,
    assign_buckets,
    buffer_batches,
    pack_by_bucket,
    unpack_records,
)
from marketlens.llm.postings import find_shared_postings
from marketlens.llm.run_index import RunIndex
from marketlens.llm.text import to_ragged_bytes, hash_spans, uint64_windows
from marketlens.operators.skew import broadcast_if_small
from marketlens.sources.folders import checkpoint_df

_SPAN_SCHEMA = "doc_id long, start int, end int"

# Windows per chunk during seed selection. Also the approximate maximum number of windows per region.
_CHUNK_SIZE = 1 << 16


def remove_repeats(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Texts are processed as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single text, and matches never cross document boundaries. Returns one row per
    document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``,
    exclusive ``end``) and the ``kept`` bytes, which may begin or end inside a multi-byte character.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids are deduplicated
    to their maximum text, other columns are ignored, and empty input returns no rows.
    ``shard_bytes`` sets the target size of each index and does not affect the result.
    """
    if min_length < 16:
        raise ValueError("min_length must be at least 16")
    texts = select_unique_texts(docs).withColumn("text", col("text").cast("binary"))
    regions = checkpoint_df(_find_candidate_regions(texts, min_length))
    regions, num_shards = _sharded(regions, shard_bytes)

    def find_shard_matches(packed_shard: pa.Table) -> pa.Table:
        return _find_intra_shard_matches(unpack_records(packed_shard), min_length)

    intra_shard_spans = (
        _pack_regions(texts, regions)
        .groupBy("bucket")
        .applyInArrow(find_shard_matches, _SPAN_SCHEMA)
    )
    cross_shard_spans = _find_cross_shard_matches(
        _pack_regions(texts, regions.where("is_split")), min_length, num_shards
    )
    merged_spans = _merge_spans(
        intra_shard_spans.unionByName(cross_shard_spans), lit(0)
    )
    spans_by_doc = merged_spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return (
        texts.join(spans_by_doc, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id", length("text").cast("long").alias("n_bytes"), "spans", _kept()
        )
    )


def _build_seed_postings(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Build one posting, with its byte span, for each run of windows that share a seed.

    If the seed position changes within a run, as it does in periodic text, the run may match
    itself, so its posting is emitted twice.
    """
    text_bytes = to_ragged_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    seed_length = min_length // 2
    postings = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(text_bytes.values) - min_length + 1, _CHUNK_SIZE):
        chunk = text_bytes.values[
            chunk_start : chunk_start + _CHUNK_SIZE + min_length - 1
        ]
        offsets = text_bytes.offsets - chunk_start
        minimizers = _find_minimizers(chunk, seed_length, min_length)
        is_run_start = run_start_mask(minimizers)
        is_run_start[offsets[(offsets >= 0) & (offsets < len(minimizers))]] = True
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(minimizers)) + min_length - 1, offsets[rows + 1]
        )
        starts, ends, rows = np.stack([starts, ends, rows])[
            :, ends - starts >= min_length
        ]

        keys = hash_spans(chunk, minimizers[starts], seed_length).view(np.int64)
        run_starts = np.flatnonzero(run_start_mask(keys) | run_start_mask(rows))
        run_lengths = np.diff(run_starts, append=len(keys))
        doc_offsets = offsets[rows[run_starts]]
        span = (
            starts[run_starts] - doc_offsets,
            ends[run_starts + run_lengths - 1] - doc_offsets,
        )
        runs = np.stack([keys[run_starts], doc_ids[rows[run_starts]], *span])
        postings.append(np.repeat(runs, np.minimum(run_lengths, 2), axis=1))
    key, doc_id, start, end = np.concatenate(postings, axis=1)
    span = {"start": start.astype(np.int32), "length": (end - start).astype(np.int32)}
    return pa.record_batch({"key": key, "doc_id": doc_id, **span})


def _find_minimizers(data: np.ndarray, seed_length: int, min_length: int) -> np.ndarray:
    """Return the offset of each window's leftmost seed with the lowest eight-byte prefix hash."""
    num_seeds = len(data) - seed_length + 1
    seeds_per_window = min_length - seed_length + 1
    min_keys = (uint64_windows(data)[:num_seeds] * GOLDEN_RATIO_64).view(np.int64) & (
        -1 << 32
    ) | np.arange(num_seeds)
    covered = 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return min_keys & 0xFFFFFFFF


def _merge_spans(spans: DataFrame, merge_key: Column) -> DataFrame:
    """Merge each document's consecutive spans that touch or overlap and share a ``merge_key``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_previous = (col("start") <= prev_max_end) & (
        col("kind") == lag("kind").over(doc_window)
    )
    return (
        spans.withColumn("kind", merge_key)
        .withColumn("begins", when(extends_previous, 0).otherwise(1))
        .withColumn("run", F.sum("begins").over(doc_window))
        .groupBy("doc_id", "run", "kind")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _find_candidate_regions(texts: DataFrame, min_length: int) -> DataFrame:
    """Find the regions that may contain duplicate windows, along with their family.

    Each window belongs to at most one region.
    """
    schema = "doc_id long, start int, length int, leader long"
    shared_postings = find_shared_postings(
        texts, partial(_build_seed_postings, min_length=min_length), schema
    )
    spans = shared_postings.withColumn("end", col("start") + col("length"))
    merged = _merge_spans(spans, struct("leader", floor(col("start") / _CHUNK_SIZE)))
    return merged.select("doc_id", "start", "end", col("kind.leader").alias("family"))


def _sharded(regions: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Assign each region a ``shard``, salting oversized families and flagging them ``is_split``.

    Returns the sharded regions and the number of shards.
    """
    family_sizes = regions.groupBy("family").agg(
        F.sum(col("end") - col("start")).alias("size")
    )
    (total_bytes,) = family_sizes.agg(F.sum("size")).first()
    num_shards = choose_bucket_count(
        regions.sparkSession, total_bytes or 0, shard_bytes
    )
    num_parts = ceil(col("size") / shard_bytes).alias("parts")
    oversized_families = broadcast_if_small(
        family_sizes.select("family", num_parts).where(col("parts") > 1)
    )
    salt = pmod(xxhash64("doc_id", "start"), "parts")
    sharded = regions.join(oversized_families, "family", "left").select(
        *("doc_id", "start", "end"),
        pmod(xxhash64("family", salt), lit(num_shards)).alias("shard"),
        col("parts").isNotNull().alias("is_split"),
    )
    return sharded, num_shards


def _slice_text(start: Column, end: Column) -> Column:
    return substring("text", start + 1, end - start)


def _pack_regions(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """Extract each region's bytes and pack them into batches keyed by shard."""

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buffer_batches(batches):
            yield from pack_by_bucket(
                table.drop_columns("shard"), table["shard"].to_numpy()
            ).to_batches()

    content = _slice_text(col("start"), col("end")).alias("text")
    region_texts = regions.join(texts, "doc_id").select(
        "shard", "doc_id", "start", content
    )
    return region_texts.mapInArrow(pack_by_shard, PACKED_BATCH_SCHEMA)


def _deduplicate_regions(regions: pa.Table) -> tuple[Ragged, np.ndarray]:
    """Return the distinct region texts and each region's index into them."""
    encoded = to_contiguous_array(regions["text"]).dictionary_encode()
    return to_ragged_bytes(encoded.dictionary), encoded.indices.to_numpy()


def _to_document_spans(
    regions: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert region-relative spans for the given rows to document-relative spans."""
    region_starts = regions["start"].to_numpy()[rows]
    return {
        "doc_id": regions["doc_id"].to_numpy()[rows],
        "start": (region_starts + starts).astype(np.int32),
        "end": (region_starts + ends).astype(np.int32),
    }


def _find_intra_shard_matches(regions: pa.Table, min_length: int) -> pa.Table:
    """Find the spans covered by matches of at least ``min_length`` bytes within one shard."""
    strings, region_to_string = _deduplicate_regions(regions)
    match_lengths = RunIndex.build(
        strings, np.bincount(region_to_string)
    ).matching_statistics()
    # A long match can't start in the last bytes of a string, so no run of starts spans two strings.
    run_bounds = np.flatnonzero(
        np.diff(match_lengths.values >= min_length, prepend=False)
    ).reshape(-1, 2)
    string_ids = np.searchsorted(strings.offsets, run_bounds[:, 0], side="right") - 1
    spans = run_bounds - strings.offsets[string_ids, None] + [0, min_length - 1]
    region_spans = Ragged(spans, np.bincount(string_ids, minlength=len(strings))).take(
        region_to_string
    )
    return pa.table(
        _to_document_spans(regions, region_spans.rows(), *region_spans.values.T)
    )


def _find_cross_shard_matches(
    packed_regions: DataFrame, min_length: int, num_buckets: int
) -> DataFrame:
    """Find the windows that are unique within their shard but also occur in another shard.

    Each shard emits one 128-bit fingerprint per distinct window.
    """

    def emit_fingerprints(shard: pa.Table) -> pa.Table:
        windows = _fingerprint_windows(unpack_records(shard), min_length)
        return pack_by_bucket(
            windows, assign_buckets(windows["high"].to_numpy(), num_buckets)
        )

    def match_fingerprints(bucket: pa.Table) -> pa.Table:
        windows = unpack_records(bucket)
        order, counts = _group_fingerprints(
            windows["high"].to_numpy(), windows["low"].to_numpy()
        )
        duplicates = windows.take(order[np.repeat(counts > 1, counts)])
        duplicates = duplicates.filter(duplicates["is_alone"])
        return pa.table(
            _to_document_spans(duplicates, np.arange(len(duplicates)), 0, min_length)
        )

    fingerprints = packed_regions.groupBy("bucket").applyInArrow(
        emit_fingerprints, PACKED_BATCH_SCHEMA
    )
    return fingerprints.groupBy("bucket").applyInArrow(match_fingerprints, _SPAN_SCHEMA)


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints and the size of each group of equal ones."""
    order = np.lexsort([low, high])
    group_starts = np.flatnonzero(
        run_start_mask(high[order]) | run_start_mask(low[order])
    )
    return order, np.diff(group_starts, append=len(order))


def _fingerprint_windows(regions: pa.Table, min_length: int) -> pa.Table:
    """Return each distinct window's fingerprint, one location, and whether it occurs only once."""
    strings, region_to_string = _deduplicate_regions(regions)
    _, string_to_region, copy_counts = np.unique(
        region_to_string, return_index=True, return_counts=True
    )
    window_counts = strings.lengths - min_length + 1
    starts = Ragged(concat_ranges(strings.offsets[:-1], window_counts), window_counts)
    high, low = (
        hash_spans(strings.values, starts.values, min_length, seed) for seed in (1, 2)
    )

    order, group_sizes = _group_fingerprints(high, low)
    representatives = order[np.cumsum(group_sizes) - 1]
    text_order = np.argsort(representatives)
    representatives = representatives[text_order]
    group_sizes = group_sizes[text_order]
    string_ids = starts.rows()[representatives]
    offsets = starts.values[representatives] - strings.offsets[string_ids]
    locations = _to_document_spans(
        regions, string_to_region[string_ids], offsets, offsets
    )
    return pa.table(
        {
            "high": high[representatives],
            "low": low[representatives],
            "doc_id": locations["doc_id"],
            "start": locations["start"],
            "is_alone": (group_sizes == 1) & (copy_counts[string_ids] == 1),
        }
    )


def _kept() -> Column:
    """Return the bytes of ``text`` outside its ``spans``. Casting to string and back is lossless."""
    gaps = zip_with(
        array_prepend(col("spans.end"), lit(0)),
        array_append(col("spans.start"), length("text")),
        lambda start, end: _slice_text(start, end).cast("string"),
    )
    return array_join(gaps, "").cast("binary").alias("kept")
