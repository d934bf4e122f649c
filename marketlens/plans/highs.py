"""Plans for distance from the all-time high (ATH) and for new-high events."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import highs
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_history, read_snapshot

_GAP = {
    "price_usd": sql.PRICE_USD,
    "ath_usd": sql.round_sql("ath", 4),
    "ath_gap_pct": sql.ATH_CHANGE_PCT,
}


def ath_gap_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from the all-time high for the 15 top-ranked assets."""
    return highs.ath_gap_by_rank(read_snapshot(spark, data_dir))


ATH_GAP_BY_RANK_SQL = sql.top_n_sql(
    "market_cap_rank", 15, **sql.RANKED_NAME_COLUMNS, **_GAP
)


def ath_gap_top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from the all-time high for every asset ranked 20th or better."""
    return highs.ath_gap_top_ranks(read_snapshot(spark, data_dir))


ATH_GAP_TOP_RANKS_SQL = f"""
SELECT * EXCLUDE (position)
FROM ({sql.top_n_sql("market_cap_rank", None, "market_cap_rank <= 20", **sql.NAME_COLUMNS, **_GAP)})
"""


def nearest_ath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten assets closest to their all-time highs."""
    return highs.nearest_ath(read_snapshot(spark, data_dir))


NEAREST_ATH_SQL = sql.top_n_sql(
    "ath_change_pct DESC", 10, "ath > 0", **sql.NAME_COLUMNS, **_GAP
)


def furthest_from_ath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten assets furthest below their all-time highs among the 100 top-ranked."""
    return highs.furthest_from_ath(read_snapshot(spark, data_dir))


FURTHEST_FROM_ATH_SQL = sql.top_n_sql(
    "ath_change_pct",
    10,
    "ath > 0 AND market_cap_rank <= 100",
    **sql.NAME_COLUMNS,
    **_GAP,
)


def new_high_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each cycle in which an asset set a new all-time high."""
    return highs.new_high_events(read_history(spark, data_dir))


NEW_HIGH_EVENTS_SQL = """
WITH sightings AS (
    SELECT id, fetched_at, max(ath) AS ath FROM market_history
    WHERE id <> 'unknown' AND ath > 0 GROUP BY ALL
)
SELECT *, max(ath) OVER (
           PARTITION BY id ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_ath
FROM sightings QUALIFY ath > previous_ath
"""
