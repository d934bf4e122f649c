"""Data quality checks for late-arriving records, conflicting duplicates and stale prices."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality
from marketlens.plans import sql_parts as sql
from marketlens.schema import QUOTE_COLUMNS
from marketlens.sources.tables import read_feed_quotes, read_history


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle's delivery latency and count of records received after the next poll."""
    return quality.delivery_delays(read_feed_quotes(spark, data_dir))


DELIVERY_DELAYS_SQL = """
WITH delays AS (
    SELECT fetched_at, (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 AS seconds
    FROM feed_quotes
)
SELECT fetched_at, count(*) AS records, count(*) FILTER (seconds > 600) AS late_records,
       avg(trunc(seconds)) AS mean_delay_seconds, max(trunc(seconds))::BIGINT AS max_delay_seconds
FROM delays GROUP BY 1
"""


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets with conflicting duplicate rows in a cycle and list the columns that differ."""
    return quality.conflicting_quotes(read_history(spark, data_dir))


_DIFFERING = ", ".join(
    f"if(count(DISTINCT {name}) > 1, '{name}', NULL)" for name in QUOTE_COLUMNS
)
CONFLICTING_QUOTES_SQL = f"""
SELECT id, fetched_at, count(*) AS stored_rows, concat_ws(',', {_DIFFERING}) AS fields
FROM market_history WHERE id <> 'unknown' GROUP BY 1, 2 HAVING fields <> ''
"""


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six hours or more in which an asset's price was unchanged."""
    return quality.frozen_prices(read_history(spark, data_dir))


FROZEN_PRICES_SQL = f"""
WITH {sql.observations_cte()}, islands AS (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY id) AS is_last,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at)
           - row_number() OVER (PARTITION BY id, price ORDER BY fetched_at) AS island
    FROM observations
)
SELECT id, price, min(fetched_at) AS frozen_from, max(fetched_at) AS frozen_until,
       count(*) AS observations, bool_or(is_last) AS ongoing
FROM islands GROUP BY id, price, island HAVING frozen_until >= frozen_from + INTERVAL 6 HOUR
"""
