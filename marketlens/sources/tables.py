"""Readers for the five input tables, each stored as ``<name>.parquet`` in a data directory.

A table may be a single file or a directory of files. Schemas are explicit and never inferred.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens import schema
from marketlens.sources.folders import Folder

FILE_STREAM_OPTIONS = {
    # Cap the micro-batch size so that a failure reprocesses only one batch of a backlog.
    "maxBytesPerTrigger": str(64 * 2**30),
    # By default Spark skips files a week older than the newest, but late files must be processed.
    "maxFileAge": "36500d",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published quotes, normally a single cycle covering all assets."""
    return spark.read.schema(schema.QUOTE_SCHEMA).parquet(
        table_path(data_dir, "market_snapshot")
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quotes for all stored cycles."""
    return spark.read.schema(schema.QUOTE_SCHEMA).parquet(
        table_path(data_dir, "market_history")
    )


def read_feed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed feed records before cleaning."""
    return spark.read.schema(schema.FEED_QUOTE_SCHEMA).parquet(
        table_path(data_dir, "feed_quotes")
    )


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded feed responses, one row per request."""
    return spark.read.schema(schema.FEED_RESPONSE_SCHEMA).parquet(
        table_path(data_dir, "feed_pages")
    )


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed JSON files, one row per file."""
    return spark.read.schema(schema.LANDED_FILE_SCHEMA).parquet(
        table_path(data_dir, "landing_files")
    )


def stream_feed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsed feed records, picking up each file added to the table."""
    return _stream(spark, schema.FEED_QUOTE_SCHEMA, data_dir, "feed_quotes")


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed JSON files, picking up each file added to the table."""
    return _stream(spark, schema.LANDED_FILE_SCHEMA, data_dir, "landing_files")


def _stream(
    spark: SparkSession, table_schema: StructType, data_dir: str, table_name: str
) -> DataFrame:
    if not Folder(spark, table_path(data_dir, table_name)).exists():
        raise FileNotFoundError(f"no such table: {table_path(data_dir, table_name)}")
    # The file source treats a plain path as a directory, while a glob can also match a single file.
    path_glob = table_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(table_schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(path_glob)
    )
