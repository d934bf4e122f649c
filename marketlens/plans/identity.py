"""Plans for ticker collisions, renames and id changes in the stored history."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import identity
from marketlens.sources.tables import read_history

_LABELLED = "id <> 'unknown' AND name <> 'unknown' AND symbol <> ''"


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers shared within a cycle, each with the largest asset that last used it."""
    return identity.symbol_collisions(read_history(spark, data_dir))


SYMBOL_COLLISIONS_SQL = """
WITH held AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY symbol, fetched_at) AS holders
    FROM market_history WHERE id <> 'unknown' AND symbol <> ''
)
SELECT symbol, count(DISTINCT id) AS assets,
       count(DISTINCT fetched_at) FILTER (holders > 1) AS shared_cycles,
       first(id ORDER BY fetched_at DESC, market_cap DESC, id) AS leader_id
FROM held GROUP BY 1 HAVING shared_cycles > 0
"""


def asset_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's ticker and name history as SCD Type 2 versions with validity periods."""
    return identity.asset_identity_history(read_history(spark, data_dir))


ASSET_IDENTITY_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT id, fetched_at, min([symbol, name]) AS label FROM market_history
    WHERE {_LABELLED} GROUP BY ALL
), marked AS (
    SELECT *,
           label IS DISTINCT FROM lag(label) OVER (PARTITION BY id ORDER BY fetched_at) AS changed
    FROM sightings
), versioned AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY id ORDER BY fetched_at))::INT AS version
    FROM marked
)
SELECT id, version, label[1] AS symbol, label[2] AS name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM versioned GROUP BY id, version, label
"""


def asset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that one asset had over time, linked transitively by renames and id changes."""
    return identity.asset_lineage(read_history(spark, data_dir))


ASSET_LINEAGE_SQL = f"""
WITH RECURSIVE labels AS (
    SELECT DISTINCT id, symbol, name FROM market_history WHERE {_LABELLED}
), reached(id, relative) AS (
    SELECT DISTINCT id, id FROM market_history WHERE id <> 'unknown'
    UNION
    SELECT r.id, b.id FROM reached r
    JOIN labels a ON a.id = r.relative JOIN labels b ON b.symbol = a.symbol AND b.name = a.name
)
SELECT id, min(relative) AS lineage_id, count(*) AS lineage_size FROM reached GROUP BY id
"""
