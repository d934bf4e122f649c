"""Find the fingerprints that occur more than once in a corpus.

A *posting* records that a ``key``, the hash of a text fragment, occurs in the document ``doc_id``.
Most keys occur only once, and dropping them keeps the downstream joins small.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc
from pyspark.sql.types import StructType

from marketlens.llm.arrays import GOLDEN_RATIO_64, KeyIndex, run_start_mask, mix64
from marketlens.llm.memory import releasing_memory
from marketlens.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    choose_bucket_count,
    assign_buckets,
    buffer_batches,
    pack_by_bucket,
    unpack_records,
)
from marketlens.llm.text import split_batches

PostingsFn = Callable[[pa.RecordBatch], pa.RecordBatch]

_SUMMARY = "key long, frequency long, leader long, signature long"

_POSTINGS_PER_BUCKET = 1_000_000

# Minimum count in a task's buffer to report a key. The reported counts are summed to find hot keys.
_REPORTED_FROM = 4
_HOT_FROM = 1000
# Each key takes four longs, so the broadcast stays under 16 MB.
_MAX_HOT_KEYS = 500_000


def find_shared_postings(
    texts: DataFrame, postings_fn: PostingsFn, columns: str
) -> DataFrame:
    """Return the postings of ``texts`` whose key occurs at least twice.

    ``postings_fn`` maps a batch of texts to ``key``, ``doc_id`` and any extra columns. ``columns``
    is the output schema as DDL. It can include any of those columns and three per-key aggregates:
    ``frequency``, ``leader`` (the smallest ``doc_id``) and ``signature`` (a hash of all the key's
    document ids, so keys that always co-occur have the same signature).

    A first pass detects hot keys. To avoid skew, their postings are partitioned by document instead
    of by key, and their aggregates cover only the occurrences reported in that pass.
    """

    def iter_posting_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return buffer_batches(map(postings_fn, split_batches(batches)))

    num_postings, hot_keys = _collect_posting_stats(texts, iter_posting_tables)
    spark = texts.sparkSession
    column_names = StructType.fromDDL(columns).names
    num_buckets = choose_bucket_count(spark, num_postings, _POSTINGS_PER_BUCKET)
    hot_keys_bc = spark.sparkContext.broadcast(hot_keys)

    @releasing_memory
    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_posting_tables(batches):
            partition_keys = table["key"].to_numpy().copy()
            hot_rows, _ = _lookup_keys(table, hot_keys_bc.value)
            partition_keys[hot_rows] = table["doc_id"].to_numpy()[hot_rows]
            yield from pack_by_bucket(
                table, assign_buckets(partition_keys, num_buckets)
            ).to_batches()

    @releasing_memory
    def filter_shared(packed: pa.Table) -> pa.Table:
        table = unpack_records(packed)
        summaries = _summarize_hot_keys(table, 2)
        cold_keys = summaries.take(
            np.delete(
                np.arange(len(summaries)), _lookup_keys(summaries, hot_keys_bc.value)[0]
            )
        )
        return pa.concat_tables(
            _join_summaries(table, keys, column_names)
            for keys in (hot_keys_bc.value, cold_keys)
        )

    return (
        texts.mapInArrow(partition_postings, PACKED_BATCH_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_shared, columns)
    )


def _collect_posting_stats(
    texts: DataFrame, iter_posting_tables: Callable
) -> tuple[int, pa.Table]:
    """Return the posting count and hot key summaries. The count is aggregated under a null key."""

    @releasing_memory
    def emit_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_posting_tables(batches):
            summaries = _summarize_hot_keys(table, _REPORTED_FROM)
            yield from summaries.to_batches()
            yield pa.RecordBatch.from_pylist(
                [{"frequency": len(table)}], summaries.schema
            )

    merged = (
        texts.mapInArrow(emit_partial_stats, _SUMMARY)
        .groupBy("key")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.min("leader").alias("leader"),
            bit_xor("signature").alias("signature"),
        )
    )
    hot_keys = merged.where(col("frequency") >= _HOT_FROM).orderBy(
        desc("frequency"), "key"
    )
    top_keys = hot_keys.limit(1 + _MAX_HOT_KEYS).toArrow()
    return sum(top_keys["frequency"][:1].to_pylist()), top_keys[1:].sort_by("key")


def _summarize_hot_keys(postings: pa.Table, min_count: int) -> pa.Table:
    """Return one summary row per key with at least ``min_count`` postings, sorted by key."""
    keys = postings["key"].to_numpy()
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[min_count - 1 :]
    frequent_keys = shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
    frequent_keys = frequent_keys[run_start_mask(frequent_keys)]

    matched_rows, key_indices = KeyIndex(frequent_keys).find(keys)
    doc_ids = postings["doc_id"].to_numpy()[matched_rows]
    min_doc_id = np.full(len(frequent_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, key_indices, doc_ids)
    signature = np.zeros(len(frequent_keys), np.int64)
    np.add.at(
        signature,
        key_indices,
        mix64(doc_ids.view(np.uint64) + GOLDEN_RATIO_64).view(np.int64),
    )
    frequency = np.bincount(key_indices, minlength=len(frequent_keys))
    return pa.table(
        {
            "key": frequent_keys,
            "frequency": frequency,
            "leader": min_doc_id,
            "signature": signature,
        }
    )


def _lookup_keys(rows: pa.Table, summaries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return KeyIndex(summaries["key"].to_numpy()).find(rows["key"].to_numpy())


def _join_summaries(
    postings: pa.Table, summaries: pa.Table, column_names: list[str]
) -> pa.Table:
    """Inner join postings with summaries on ``key`` and select ``column_names``."""
    posting_rows, summary_rows = _lookup_keys(postings, summaries)
    posting_columns = postings.column_names
    columns = [
        (
            postings[name].take(posting_rows)
            if name in posting_columns
            else summaries[name].take(summary_rows)
        )
        for name in column_names
    ]
    return pa.table(columns, column_names)
