"""Volume, turnover and price range queries on the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import trading
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_snapshot

_EXTREMES = {"high": sql.round_sql("high_24h", 4), "low": sql.round_sql("low_24h", 4)}


def top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 assets by 24-hour trading volume."""
    return trading.top_volume(read_snapshot(spark, data_dir))


TOP_VOLUME_SQL = sql.top_n_sql(
    "total_volume DESC", 10, **sql.RANKED_NAME_COLUMNS, volume_mn=sql.VOLUME_MN
)


def volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most traded assets with a positive market cap, including cap and turnover."""
    return trading.volume_leaders(read_snapshot(spark, data_dir))


VOLUME_LEADERS_SQL = sql.top_n_sql(
    "total_volume DESC",
    15,
    "market_cap > 0",
    **sql.NAME_COLUMNS,
    volume_mn=sql.VOLUME_MN,
    cap_bn=sql.CAP_BN,
    turnover_pct=sql.TURNOVER_PCT,
)


def top_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 assets by turnover (volume as a percentage of market cap)."""
    return trading.top_turnover(read_snapshot(spark, data_dir))


TOP_TURNOVER_SQL = sql.top_n_sql(
    f"{sql.TURNOVER_PCT} DESC",
    15,
    "market_cap > 0",
    **sql.NAME_COLUMNS,
    price_usd=sql.PRICE_USD,
    turnover_pct=sql.TURNOVER_PCT,
)


def most_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 assets with the widest 24-hour price range."""
    return trading.most_volatile(read_snapshot(spark, data_dir))


MOST_VOLATILE_SQL = sql.top_n_sql(
    f"{sql.RANGE_PCT} DESC",
    15,
    "low_24h > 0",
    **sql.RANKED_NAME_COLUMNS,
    **_EXTREMES,
    range_pct=sql.RANGE_PCT,
)


def most_volatile_large_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 assets with the widest 24-hour price range among the top 50 by rank."""
    return trading.most_volatile_large_cap(read_snapshot(spark, data_dir))


MOST_VOLATILE_LARGE_CAP_SQL = sql.top_n_sql(
    f"{sql.RANGE_PCT} DESC",
    15,
    "low_24h > 0 AND market_cap_rank <= 50",
    **sql.NAME_COLUMNS,
    range_pct=sql.RANGE_PCT,
    **_EXTREMES,
)


def least_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 assets with the narrowest 24-hour price range."""
    return trading.least_volatile(read_snapshot(spark, data_dir))


_FINE_RANGE = sql.round_sql("(high_24h - low_24h) / low_24h * 100", 4)
LEAST_VOLATILE_SQL = sql.top_n_sql(
    _FINE_RANGE,
    10,
    "low_24h > 0",
    **sql.NAME_COLUMNS,
    price_usd=sql.PRICE_USD,
    range_pct=_FINE_RANGE,
)
