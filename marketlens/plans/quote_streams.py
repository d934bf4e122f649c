"""Streaming queries on decoded feed records, run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import sql_parts as sql
from marketlens.plans.cleaning import CLEAN_QUOTES_SQL
from marketlens.sources.tables import stream_feed_quotes
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming import quotes


def stream_market_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's metric cards per cycle, updating them as quotes arrive."""
    feed_df = stream_feed_quotes(spark, data_dir)
    return quotes.MarketCardsStream(Warehouse.temporary(spark)).catch_up(feed_df)


STREAM_MARKET_CARDS_SQL = f"""
SELECT fetched_at, count(*) AS total_rows,
       {sql.round_sql("sum(market_cap) / 1e12", 2)} AS total_cap_tn,
       {sql.ADVANCER_COUNT} AS advancers, {sql.DECLINER_COUNT} AS decliners,
       {sql.symbol_share_sql("BTC")} AS dominance_pct
FROM ({CLEAN_QUOTES_SQL}) GROUP BY 1
"""


def stream_dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the quote stream so that redelivered quotes are stored once."""
    feed_df = stream_feed_quotes(spark, data_dir)
    return quotes.DedupQuotesStream(Warehouse.temporary(spark)).catch_up(feed_df)


STREAM_DEDUP_QUOTES_SQL = f"SELECT DISTINCT * FROM ({CLEAN_QUOTES_SQL})"


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC candles per asset, updating them when late quotes arrive."""
    feed_df = stream_feed_quotes(spark, data_dir)
    return quotes.HourlyCandlesStream(Warehouse.temporary(spark)).catch_up(feed_df)


STREAM_HOURLY_CANDLES_SQL = f"""
WITH {sql.observations_cte("feed_quotes")}
SELECT id, date_trunc('hour', fetched_at) AS hour_start, {sql.CANDLE_AGGREGATES}
FROM observations GROUP BY 1, 2
"""


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an asset enters the ``strong_up`` or ``strong_down`` band."""
    feed_df = stream_feed_quotes(spark, data_dir)
    return quotes.MoveAlertsStream(Warehouse.temporary(spark)).catch_up(feed_df)


STREAM_MOVE_ALERTS_SQL = """
WITH sightings AS (
    SELECT id, fetched_at, max(price_change_percentage_24h) AS change_pct,
           CASE WHEN change_pct > 5 THEN 'strong_up' WHEN change_pct <= -5 THEN 'strong_down'
                ELSE 'calm' END AS band
    FROM feed_quotes WHERE id <> 'unknown' AND price_change_percentage_24h IS NOT NULL GROUP BY 1, 2
)
SELECT id, fetched_at, band, lag(band) OVER (PARTITION BY id ORDER BY fetched_at) AS previous_band,
       change_pct
FROM sightings QUALIFY band <> 'calm' AND previous_band IS DISTINCT FROM band
"""
