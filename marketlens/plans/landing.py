"""Validation and loading of landed JSON files, in batch or streaming mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, coalesce, col, lit

from marketlens.jobs import load, upkeep
from marketlens.operators import landed
from marketlens.plans import sql_parts as sql
from marketlens.schema import NUMERIC_COLUMNS, QUOTE_COLUMNS
from marketlens.sources.folders import checkpoint_df
from marketlens.sources.tables import (
    read_landing_files,
    read_snapshot,
    stream_landing_files,
)
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.files import RefreshStream, IngestAndDeleteStream

_CHECKED = rf"""
split AS (
    SELECT *,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '\S')] AS lines
    FROM landing_files
), parsed AS (
    SELECT file_path, batch_id,
           if(file_path LIKE '%.jsonl', [try_cast(line AS JSON) FOR line IN lines],
              {sql.json_array_items_sql("content")}) AS items
    FROM split
), readable AS (
    SELECT * FROM parsed
    WHERE len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
), items AS (
    SELECT file_path, batch_id, generate_subscripts(items, 1)::INT AS record_no,
           unnest(items) AS item
    FROM readable
), cells AS (
    SELECT *, item ->> field AS text, try_cast(item ->> field AS DOUBLE) AS number
    FROM (SELECT *, unnest({list(QUOTE_COLUMNS)}) AS field FROM items)
), rejects AS (
    SELECT file_path, record_no, field, batch_id,
           CASE WHEN NOT list_contains(json_keys(item), field) THEN 'missing'
                WHEN field IN ('id', 'name') THEN NULL
                WHEN text IS NULL THEN 'missing'
                WHEN field = 'symbol' THEN NULL
                WHEN field = 'fetched_at' THEN if(
                    strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text,
                    NULL, 'bad_time'
                )
                WHEN isfinite(number) IS NOT TRUE THEN 'not_number'
                WHEN field = 'market_cap_rank' AND trunc(number) NOT BETWEEN 0 AND 4294967295
                THEN 'out_of_range'
           END AS problem
    FROM cells WHERE problem IS NOT NULL
    UNION ALL
    SELECT file_path, 0, '', batch_id, 'malformed' FROM parsed ANTI JOIN readable USING (file_path)
), files AS (
    SELECT file_path, batch_id, file_path NOT IN (SELECT file_path FROM rejects) AS good,
           len(items) AS size
    FROM parsed
), batches AS (
    SELECT batch_id, count(*) AS files, bool_and(good) AS loaded,
           if(loaded, sum(size), NULL)::BIGINT AS rows_in
    FROM files GROUP BY 1
), records AS (
    SELECT file_path, batch_id, coalesce(item ->> 'id', 'unknown') AS id,
           item ->> 'symbol' AS symbol, coalesce(item ->> 'name', 'unknown') AS name,
           {sql.json_numbers_sql(list(NUMERIC_COLUMNS))},
           try_cast(item ->> 'fetched_at' AS TIMESTAMP) AS fetched_at
    FROM items WHERE file_path IN (SELECT file_path FROM files WHERE good)
)
"""


def _create_snapshot_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with a copy of the snapshot as version 0."""
    snapshot = read_snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.snapshot.publish(snapshot)
    return warehouse


def _split_into_two_runs(landing_df: DataFrame) -> list[DataFrame]:
    """Split the landing files at the median batch ID to simulate two consecutive job runs."""
    (median_batch_id,) = landing_df.agg(approx_percentile("batch_id", 0.5)).first()
    is_first_run = col("batch_id") <= (median_batch_id or 0)
    return [landing_df.where(is_first_run), landing_df.where(~is_first_run)]


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landing files and return their untyped records (JSON array or JSON Lines)."""
    landing_df = read_landing_files(spark, data_dir)
    inbox = Warehouse.temporary(spark).inbox()
    files_df = inbox.read(inbox.receive(landing_df), "delivered_as")
    return landed.raw_records(files_df.withColumn("file_path", col("delivered_as")))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error that would fail a load, by file, record and field."""
    return landed.landing_rejects(read_landing_files(spark, data_dir))


LANDING_REJECTS_SQL = f"WITH {_CHECKED} SELECT * FROM rejects"


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the records of valid landing files to the table schema, keeping their source file."""
    validated_df = landed.check_files(read_landing_files(spark, data_dir))
    return landed.file_records(validated_df, "file_path", "batch_id")


CAST_TO_SCHEMA_SQL = f"WITH {_CHECKED} SELECT * FROM records"


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's load status, input row count and snapshot row counts before and after."""
    landing_df = read_landing_files(spark, data_dir)
    audit_df = load.load_files(landing_df, _create_snapshot_warehouse(spark, data_dir))
    return audit_df.select(
        "batch_id", "files", "loaded", "rows_before", "rows_in", "rows_after"
    )


LOAD_AUDIT_SQL = f"""
WITH {_CHECKED}
SELECT batch_id, files, loaded,
       coalesce(lag(rows_in IGNORE NULLS) OVER so_far, (SELECT count(*) FROM market_snapshot))
       AS rows_before,
       rows_in,
       coalesce(last_value(rows_in IGNORE NULLS) OVER so_far,
                (SELECT count(*) FROM market_snapshot)) AS rows_after
FROM batches WINDOW so_far AS (ORDER BY batch_id)
"""


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on a copy of the snapshot and return the resulting table."""
    landing_df = read_landing_files(spark, data_dir)
    warehouse = _create_snapshot_warehouse(spark, data_dir)
    load.load_deliveries(landing_df, warehouse)
    return warehouse.snapshot.read()


LOAD_SNAPSHOT_SQL = f"""
WITH {_CHECKED}
SELECT {sql.STORED_COLUMNS} FROM records
WHERE batch_id = (SELECT max(batch_id) FROM batches WHERE loaded)
UNION ALL
SELECT * FROM market_snapshot WHERE NOT EXISTS (SELECT 1 FROM batches WHERE loaded)
"""


def drain_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job twice on the same inbox and return the final state of each file."""
    landing_df = read_landing_files(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox, manifests = warehouse.inbox(), []
    for run_files_df in _split_into_two_runs(landing_df):
        manifests.append(inbox.receive(run_files_df))
        load.drain(inbox, Warehouse(spark, warehouse.root, warehouse.database))
    return load.file_states(manifests[0].union(manifests[1]), inbox, warehouse)


DRAIN_INBOX_SQL = f"""
WITH {_CHECKED}
SELECT file_path, batch_id, if(loaded, 'removed', if(good, 'held', 'bad')) AS state,
       if(loaded, size, 0) AS rows_loaded,
       batch_id IS NOT DISTINCT FROM (SELECT max(batch_id) FROM batches WHERE loaded) AS published
FROM files JOIN batches USING (batch_id)
"""


def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch as a version, expire all but the published one, and report their status."""
    landing_df = read_landing_files(spark, data_dir)
    warehouse = _create_snapshot_warehouse(spark, data_dir)
    initial_df = checkpoint_df(
        warehouse.snapshot.stored_versions().toDF("version", "rows_written")
    )
    for run_files_df in _split_into_two_runs(landing_df):
        load.load_files(
            run_files_df,
            Warehouse(spark, warehouse.root, warehouse.database, keep=None),
        )
    upkeep.apply_retention(warehouse, keep=1)

    loaded_df = warehouse.load_log.read_all().where("loaded")
    versions_df = loaded_df.unionByName(initial_df, allowMissingColumns=True)
    return versions_df.join(
        warehouse.snapshot.stored_versions(), "version", "left"
    ).select(
        *("version", "batch_id", "rows_written"),
        col("rows").isNull().alias("expired"),
        coalesce("rows", lit(0)).alias("rows_left"),
    )


EXPIRE_SNAPSHOTS_SQL = f"""
WITH {_CHECKED}, versions AS (
    SELECT row_number() OVER (ORDER BY batch_id) AS version, batch_id, rows_in AS rows_written
    FROM batches WHERE loaded
    UNION ALL
    SELECT 0, NULL, count(*) FROM market_snapshot
)
SELECT *, if(expired, 0, rows_written) AS rows_left
FROM (SELECT *, version < max(version) OVER () AS expired FROM versions)
"""


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into the history and snapshot tables, and return the history."""
    files_df = stream_landing_files(spark, data_dir)
    return RefreshStream(Warehouse.temporary(spark)).catch_up(files_df)


STREAM_REFRESH_SQL = f"""
WITH {_CHECKED}
SELECT {sql.STORED_COLUMNS}, fetched_at = max(fetched_at) OVER () AS in_snapshot
FROM records WHERE batch_id IN (SELECT batch_id FROM batches WHERE loaded)
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY fetched_at)
"""


def stream_retire_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid landing file once, delete it, and return the status of every file."""
    files_df = stream_landing_files(spark, data_dir)
    return IngestAndDeleteStream(Warehouse.temporary(spark)).catch_up(files_df)


STREAM_RETIRE_INPUTS_SQL = f"""
WITH {_CHECKED} SELECT file_path, good AS retired, if(good, size, 0) AS rows_loaded FROM files
"""
