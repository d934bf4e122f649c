"""Writes and maintenance for the landing zone and the snapshot, history and latest quote tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import upkeep
from marketlens.operators.snapshots import current_snapshot
from marketlens.plans import sql_parts as sql
from marketlens.plans.cleaning import CLEAN_QUOTES_SQL, clean_quotes
from marketlens.schema import QUOTE_COLUMNS
from marketlens.sources import landing
from marketlens.sources.tables import read_history, read_snapshot
from marketlens.sources.warehouse import Warehouse


def write_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned quotes to a landing zone as JSON, one batch per cycle, and read them back."""
    quotes = clean_quotes(spark, data_dir)
    landing_dir = Warehouse.temporary(spark).path("inbox")
    landing.write_landing(quotes, landing_dir)
    return landing.read_landed_quotes(spark, landing_dir)


WRITE_LANDING_SQL = f"""
SELECT * REPLACE (date_trunc('second', fetched_at) AS fetched_at) FROM ({CLEAN_QUOTES_SQL})
"""


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog database and table, load the snapshot into it, and read it by name."""
    snapshot = read_snapshot(spark, data_dir)
    table = Warehouse.temporary(spark).snapshot
    table.ensure()
    table.publish(snapshot)
    return spark.table(table.name)


ENSURE_TABLE_SQL = "SELECT * FROM market_snapshot"


def replace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the snapshot with the latest feed cycle and read it from the catalog."""
    snapshot = read_snapshot(spark, data_dir)
    quotes = clean_quotes(spark, data_dir)
    table = Warehouse.temporary(spark).snapshot
    table.publish(snapshot)
    table.publish(current_snapshot(quotes))
    return spark.table(table.name)


REPLACE_SNAPSHOT_SQL = f"""
SELECT * FROM ({CLEAN_QUOTES_SQL}) QUALIFY fetched_at = max(fetched_at) OVER ()
"""


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's cycles to a copy of the history, overwriting any that already exist."""
    history = read_history(spark, data_dir)
    quotes = clean_quotes(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upkeep.append_history(history, warehouse)
    upkeep.append_history(quotes, warehouse)
    return warehouse.history.read()


APPEND_HISTORY_SQL = f"""
SELECT * FROM market_history ANTI JOIN feed_quotes USING (fetched_at) UNION ALL {CLEAN_QUOTES_SQL}
"""


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history's many small cycles into daily partitions, dropping duplicate rows."""
    history = read_history(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upkeep.compact_history(history, warehouse)
    return warehouse.daily_history.read()


COMPACT_HISTORY_SQL = "SELECT DISTINCT *, fetched_at::DATE AS day FROM market_history"


def upsert_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's quotes into a latest-quote-per-asset table seeded from the snapshot."""
    snapshot = read_snapshot(spark, data_dir)
    quotes = clean_quotes(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.latest_quotes.publish(snapshot)
    upkeep.upsert_latest_quotes(quotes, warehouse)
    return warehouse.latest_quotes.read()


UPSERT_LATEST_QUOTES_SQL = f"""
SELECT DISTINCT ON (id) {sql.STORED_COLUMNS}
FROM (SELECT * FROM market_snapshot UNION ALL {CLEAN_QUOTES_SQL}) WHERE id <> 'unknown'
ORDER BY fetched_at DESC, {", ".join(f"{name} DESC" for name in QUOTE_COLUMNS)}
"""
