"""Gainer, loser, sentiment and trend queries on the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import movers
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_snapshot

_MOVER = {
    **sql.RANKED_NAME_COLUMNS,
    "price_usd": sql.PRICE_USD,
    "change_24h_pct": sql.CHANGE_24H,
}
_CHANGES = {"change_24h_pct": sql.CHANGE_24H, "change_7d_pct": sql.CHANGE_7D}


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gainers by 24-hour price change."""
    return movers.top_gainers(read_snapshot(spark, data_dir))


TOP_GAINERS_SQL = sql.top_n_sql(
    "price_change_pct_24h DESC", 10, "price_change_pct_24h > 0", **_MOVER
)


def top_gainers_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gainers with only their symbol, name and 24-hour change."""
    return movers.top_gainers_brief(read_snapshot(spark, data_dir))


TOP_GAINERS_BRIEF_SQL = sql.top_n_sql(
    "price_change_pct_24h DESC",
    10,
    "price_change_pct_24h > 0",
    **sql.NAME_COLUMNS,
    change_24h_pct=sql.CHANGE_24H,
)


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 losers by 24-hour price change."""
    return movers.top_losers(read_snapshot(spark, data_dir))


TOP_LOSERS_SQL = sql.top_n_sql(
    "price_change_pct_24h", 10, "price_change_pct_24h < 0", **_MOVER
)


def consistent_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 gainers over 24 hours whose 7-day change is also positive."""
    return movers.consistent_gainers(read_snapshot(spark, data_dir))


CONSISTENT_GAINERS_SQL = sql.top_n_sql(
    "price_change_pct_24h DESC",
    15,
    "least(price_change_pct_24h, price_change_pct_7d) > 0",
    **sql.RANKED_NAME_COLUMNS,
    **_CHANGES,
)


def sentiment_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets by 24-hour change bucket: strong up, up, flat, down or strong down."""
    return movers.sentiment_buckets(read_snapshot(spark, data_dir))


SENTIMENT_BUCKETS_SQL = f"""
SELECT {sql.SENTIMENT_BUCKET} AS bucket, count(*) AS assets FROM market_snapshot GROUP BY 1 ORDER BY 2 DESC, 1
"""


def trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trend label for each of the 20 top-ranked assets."""
    return movers.trend_labels(read_snapshot(spark, data_dir))


TREND_LABELS_SQL = sql.top_n_sql(
    "market_cap_rank", 20, **sql.NAME_COLUMNS, **_CHANGES, trend=sql.TREND
)
