"""Shuffle large numbers of small records as compressed Arrow batches.

Shuffling one row per word or shingle takes several times the space of the text, and per-row
overhead dominates the runtime. Instead, each task packs its records by bucket and emits one row
per bucket, which Spark groups like any other row.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketlens.llm.arrays import groups, mix64

PACKED_BATCH_SCHEMA = "bucket long, parcel binary"

_BUFFER_BYTES = 32 << 20


def choose_bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Size buckets at about ``per_bucket``, with at least as many buckets as shuffle partitions."""
    return max(
        math.ceil(total / per_bucket),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash 64-bit keys uniformly into buckets."""
    return (mix64(keys) % np.uint64(num_buckets)).view(np.int64)


def buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into tables of bounded size, so packing emits fewer, larger payloads."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= _BUFFER_BYTES:
            table = pa.Table.from_batches(pending).combine_chunks()
            pending = []
            pending_bytes = 0
            yield table
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def pack_by_bucket(records: pa.Table, buckets: np.ndarray) -> pa.Table:
    """Serialise each bucket's records into one compressed Arrow IPC payload, preserving order."""
    records = records.combine_chunks()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    bucket_ids, payloads = [], []
    for bucket, indices in groups(buckets):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records.take(indices))
        bucket_ids.append(bucket)
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "bucket": pa.array(bucket_ids, pa.int64()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table) -> pa.Table:
    """Deserialise one or more packed batches into a single table of records."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(payload.as_buffer(), options=options)
        for payload in packed["parcel"]
    )
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()
