"""Trend label analytics over the market history."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import trends
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_history


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trend label stability by counting transitions between consecutive labels."""
    return trends.trend_transitions(read_history(spark, data_dir))


TREND_TRANSITIONS_SQL = f"""
WITH sightings AS (
    SELECT DISTINCT ON (id, fetched_at) id, fetched_at, {sql.TREND} AS trend
    FROM market_history WHERE id <> 'unknown'
    ORDER BY price_change_pct_24h DESC, price_change_pct_7d DESC
), steps AS (
    SELECT trend AS from_trend, lead(trend) OVER (PARTITION BY id ORDER BY fetched_at) AS to_trend
    FROM sightings
)
SELECT from_trend, to_trend, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_trend) * 100 AS share_pct
FROM steps WHERE to_trend IS NOT NULL GROUP BY 1, 2
"""


def trend_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trend labels as signals using their 24-hour forward returns."""
    return trends.trend_forward_returns(read_history(spark, data_dir))


TREND_FORWARD_RETURNS_SQL = f"""
WITH {sql.observations_cte()}, signals AS (
    SELECT id, fetched_at + INTERVAL 24 HOUR AS due, current_price, {sql.TREND} AS trend
    FROM market_history WHERE id <> 'unknown' AND current_price > 0
)
SELECT trend, count(*) AS signals, count(*) FILTER (price > current_price) AS rises,
       median((price / current_price - 1) * 100) AS median_return_pct
FROM signals s ASOF JOIN observations o ON s.id = o.id AND s.due <= o.fetched_at
WHERE o.fetched_at <= s.due + INTERVAL 1 HOUR GROUP BY 1
"""


def gain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive cycles in which an asset was up over both 24 hours and 7 days."""
    return trends.gain_streaks(read_history(spark, data_dir))


GAIN_STREAKS_SQL = f"""
WITH {sql.CYCLES_CTE}, gains AS (
    SELECT id, fetched_at, n, n - dense_rank() OVER (PARTITION BY id ORDER BY n) AS run
    FROM market_history JOIN cycles USING (fetched_at)
    WHERE id <> 'unknown' AND least(price_change_pct_24h, price_change_pct_7d) > 0
)
SELECT id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(DISTINCT n) AS cycles, max(n) = (SELECT max(n) FROM cycles) AS ongoing
FROM gains GROUP BY id, run
"""
