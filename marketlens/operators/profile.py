"""Basic table profiling: row counts, freshness, price statistics and top-ranked rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, try_divide

from marketlens.functions import measures as m
from marketlens.functions.numbers import round_half_even
from marketlens.operators.ranking import Columns, top_n_by, bottom_n_by


def row_count(snapshot: DataFrame) -> DataFrame:
    """Count the rows, including duplicates."""
    return snapshot.agg(count("*").alias("total_rows"))


def last_updated(history: DataFrame) -> DataFrame:
    """Return the timestamp of the latest cycle, or null for an empty table."""
    return history.agg(F.max("fetched_at").alias("last_updated"))


def cycle_count(history: DataFrame) -> DataFrame:
    """Return the exact number of stored cycles."""
    return history.agg(count_distinct("fetched_at").alias("cycles"))


def lookup_symbol(snapshot: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Return the full row for this ticker, picking the largest market cap if several match."""
    matches = snapshot.where(col("symbol") == symbol)
    return top_n_by(matches, "market_cap", 1, snapshot.columns).drop("position")


def count_price_above(snapshot: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Count the assets priced strictly above the threshold."""
    return snapshot.where(col("current_price") > threshold).agg(
        count("*").alias("assets")
    )


def share_price_below(snapshot: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Return the percentage of assets priced strictly below the threshold."""
    count_below = count_if(col("current_price") < threshold)
    return snapshot.agg(
        round_half_even(try_divide(count_below * 100.0, count("*")), 1).alias(
            "share_pct"
        )
    )


def price_stats(snapshot: DataFrame) -> DataFrame:
    """Return the minimum, maximum and mean price, unrounded."""
    return snapshot.agg(
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        avg("current_price").alias("avg_price"),
    )


def ranked_listing(
    snapshot: DataFrame, n: int | None = 10, columns: Columns = ()
) -> DataFrame:
    """Return the top assets by feed rank, by default with unrounded price, change and market cap."""
    default_columns = [
        m.rank(),
        "symbol",
        "name",
        "current_price",
        "price_change_pct_24h",
        "market_cap",
    ]
    return bottom_n_by(snapshot, "market_cap_rank", n, columns or default_columns)


def ranked_listing_rounded(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Return the top assets by feed rank, with values rounded for display."""
    columns = [
        m.rank(),
        "symbol",
        "name",
        m.price_usd(),
        m.change_24h_pct(),
        m.cap_bn(),
    ]
    return ranked_listing(snapshot, n, columns)


def load_preview(snapshot: DataFrame, n: int = 5) -> DataFrame:
    """Return the top-ranked rows that a load displays as a preview of the published data."""
    columns = [
        m.rank(),
        "symbol",
        "current_price",
        "price_change_pct_24h",
        "market_cap",
    ]
    return ranked_listing(snapshot, n, columns)
