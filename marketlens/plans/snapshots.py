"""Market-wide views: the latest cycle, snapshot diffs and per-asset scorecards."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import snapshots
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_history, read_snapshot


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest cycle in the history table."""
    return snapshots.current_snapshot(read_history(spark, data_dir))


CURRENT_SNAPSHOT_SQL = (
    "SELECT * FROM market_history QUALIFY fetched_at = max(fetched_at) OVER ()"
)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the snapshot against the latest history cycle by membership, rank and price."""
    previous_df = current_snapshot(spark, data_dir)
    return snapshots.snapshot_changes(previous_df, read_snapshot(spark, data_dir))


_SIDE = """
SELECT id, min(market_cap_rank) FILTER (market_cap_rank > 0) AS rank,
       max(current_price) FILTER (current_price > 0) AS price
FROM {} WHERE id <> 'unknown' GROUP BY id
"""
SNAPSHOT_CHANGES_SQL = f"""
SELECT coalesce(old.id, new.id) AS id,
       CASE WHEN old.id IS NULL THEN 'entered' WHEN new.id IS NULL THEN 'left' ELSE 'stayed' END
       AS status,
       old.rank AS rank_before, new.rank AS rank_after, old.rank - new.rank AS places_gained,
       old.price AS price_before, new.price AS price_after
FROM ({_SIDE.format(f"({CURRENT_SNAPSHOT_SQL})")}) AS old
FULL JOIN ({_SIDE.format("market_snapshot")}) AS new ON old.id = new.id
"""


def asset_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's dominance, turnover, range, all-time-high gap, sentiment and trend."""
    return snapshots.asset_scorecard(read_snapshot(spark, data_dir))


ASSET_SCORECARD_SQL = f"""
SELECT id, symbol, {sql.DOMINANCE_PCT} AS dominance_pct,
       if(market_cap > 0, {sql.TURNOVER_PCT}, NULL) AS turnover_pct,
       if(low_24h > 0, {sql.RANGE_PCT}, NULL) AS range_pct,
       if(ath > 0, {sql.ATH_CHANGE_PCT}, NULL) AS ath_gap_pct,
       {sql.SENTIMENT_BUCKET} AS bucket, {sql.TREND} AS trend
FROM market_snapshot
"""
