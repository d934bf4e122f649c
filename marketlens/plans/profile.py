"""Table profiling queries: row counts, freshness, price statistics and previews."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import profile
from marketlens.plans import sql_parts as sql
from marketlens.sources.tables import read_history, read_snapshot


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the snapshot."""
    return profile.row_count(read_snapshot(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM market_snapshot"


def last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest cycle in the history table."""
    return profile.last_updated(read_history(spark, data_dir))


LAST_UPDATED_SQL = "SELECT max(fetched_at) AS last_updated FROM market_history"


def cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cycles in the history table."""
    return profile.cycle_count(read_history(spark, data_dir))


CYCLE_COUNT_SQL = "SELECT count(DISTINCT fetched_at) AS cycles FROM market_history"


def lookup_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full snapshot row of the largest asset with the symbol BTC."""
    return profile.lookup_symbol(read_snapshot(spark, data_dir))


LOOKUP_SYMBOL_SQL = f"""
SELECT * FROM market_snapshot WHERE symbol = 'BTC'
ORDER BY market_cap DESC, {sql.STORED_COLUMNS} LIMIT 1
"""


def count_price_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets priced above one dollar."""
    return profile.count_price_above(read_snapshot(spark, data_dir))


COUNT_PRICE_ABOVE_SQL = (
    "SELECT count(*) FILTER (current_price > 1) AS assets FROM market_snapshot"
)


def share_price_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of assets priced below one dollar."""
    return profile.share_price_below(read_snapshot(spark, data_dir))


SHARE_PRICE_BELOW_SQL = f"""
SELECT {sql.round_sql("count(*) FILTER (current_price < 1) * 1e2 / nullif(count(*), 0)", 1)}
       AS share_pct
FROM market_snapshot
"""


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean price in the snapshot."""
    return profile.price_stats(read_snapshot(spark, data_dir))


PRICE_STATS_SQL = """
SELECT min(current_price) AS min_price, max(current_price) AS max_price,
       avg(current_price) AS avg_price
FROM market_snapshot
"""


def ranked_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 assets by the feed's rank, with unrounded values."""
    return profile.ranked_listing(read_snapshot(spark, data_dir))


_RAW_FIGURES = {
    name: name for name in ("current_price", "price_change_pct_24h", "market_cap")
}
RANKED_LISTING_SQL = sql.top_n_sql(
    "market_cap_rank", 10, **sql.RANKED_NAME_COLUMNS, **_RAW_FIGURES
)


def ranked_listing_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 assets by the feed's rank, with values rounded for display."""
    return profile.ranked_listing_rounded(read_snapshot(spark, data_dir))


RANKED_LISTING_ROUNDED_SQL = sql.top_n_sql(
    "market_cap_rank",
    10,
    **sql.RANKED_NAME_COLUMNS,
    price_usd=sql.PRICE_USD,
    change_24h_pct=sql.CHANGE_24H,
    cap_bn=sql.CAP_BN,
)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-row preview that the load job shows on completion."""
    return profile.load_preview(read_snapshot(spark, data_dir))


LOAD_PREVIEW_SQL = sql.top_n_sql(
    "market_cap_rank", 5, rank="market_cap_rank", symbol="symbol", **_RAW_FIGURES
)
