"""Spark session setup tuned for these jobs. None of the settings affect results."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Without this, a long-running job would never clean up its checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single session needs no isolated class loader, which slows down codegen for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_BUCKETS = 64
_MAX_BUCKETS = 20_000

_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("marketlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for splitting work evenly: about one per shuffle partition."""
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return min(max(num_partitions, _MIN_BUCKETS), _MAX_BUCKETS)


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` shuffle partitions inside a short ``with`` block, then restore the setting."""
    with _conf_lock:
        original = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original)
