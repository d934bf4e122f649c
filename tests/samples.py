"""Builders for small test inputs. All assets, prices and corrupt files are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens import schema

# Two hours before the spring-forward DST transition in New York.
START = datetime(2026, 3, 8)

SCHEMAS = {
    "market_snapshot": schema.QUOTE_SCHEMA,
    "market_history": schema.QUOTE_SCHEMA,
    "feed_quotes": schema.FEED_QUOTE_SCHEMA,
    "feed_pages": schema.FEED_RESPONSE_SCHEMA,
    "landing_files": schema.LANDED_FILE_SCHEMA,
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def quote(id: str = "a", fetched_at: datetime = START, **values) -> dict:
    """Build a quote in the storage schema, using defaults for unspecified columns."""
    numeric_defaults = dict.fromkeys(schema.NUMERIC_COLUMNS, 1.0) | {
        "market_cap_rank": 1
    }
    identity_fields = {"id": id, "symbol": str(id).upper(), "name": id}
    return identity_fields | numeric_defaults | {"fetched_at": fetched_at} | values


def make_feed_quote(
    id: str | None = "a", fetched_at: datetime = START, **values
) -> dict:
    """Build a quote as a decoded feed record. Overrides use the storage column names."""
    stored_quote = {"received_at": fetched_at} | quote(id, fetched_at, **values)
    return {
        schema.FEED_KEY_BY_COLUMN.get(name, name): value
        for name, value in stored_quote.items()
    }


def make_response(
    response_id: int, run_at: datetime, body, page: int = 1, status: int | None = 200
):
    """Build a recorded feed response. A list body is serialized as JSON."""
    return {
        "response_id": response_id,
        "run_at": run_at,
        "page": page,
        "per_page": 250,
        "status_code": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_landed_file(file_path: str, batch_id: int, content: str | list[dict]) -> dict:
    """Build a landed file row. A list of quotes is serialized as JSON or JSONL by file extension."""
    if isinstance(content, list) and file_path.endswith(".jsonl"):
        content = "".join(f"{json.dumps(record, default=str)}\n" for record in content)
    elif isinstance(content, list):
        content = json.dumps(content, default=str, indent=2)
    return {
        "file_path": file_path,
        "batch_id": batch_id,
        "landed_at": START,
        "content": content,
    }


def _to_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    spark_schema: StructType = schema.QUOTE_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from the rows with the given schema."""
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def append_rows(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table]), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def inject_task_failure(quotes_df: DataFrame, id: str) -> DataFrame:
    """Return the quotes with an error injected into the task that processes the given id."""
    name_col = when(col("id") == id, raise_error("made-up failure")).otherwise(
        col("name")
    )
    return quotes_df.repartition(2).withColumn("name", name_col)
