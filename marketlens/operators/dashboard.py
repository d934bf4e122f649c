"""Dashboard metrics and chart data for a snapshot, and the post-load sanity check."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from marketlens.functions import measures as m
from marketlens.operators import market_cap, movers, profile, trading
from marketlens.operators.ranking import take_first_n, top_n_by

_SENTIMENT_SLICES = 4


def _union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union the DataFrames, tagging rows with their key in ``label_col``. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def dashboard_cards(snapshot: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Compute the five metric cards in a single pass over three columns."""
    return snapshot.agg(
        count("*").alias("total_rows"),
        m.total_cap_label(),
        m.advancers(),
        m.decliners(),
        m.symbol_dominance_pct(symbol),
    )


def chart_points(snapshot: DataFrame) -> DataFrame:
    """Return the data points for all seven charts: ``chart``, ``position``, ``label`` and ``value``.

    Points that represent an asset also include its ticker and tooltip metrics.
    """

    def build_point_cols(value, *tooltip_cols):
        return [
            col("name").alias("label"),
            value.alias("value"),
            "symbol",
            *tooltip_cols,
        ]

    sentiment_slices = movers.sentiment_buckets(snapshot, flat=False).select(
        col("bucket").alias("label"), col("assets").cast("double").alias("value")
    )
    change_cols = build_point_cols(m.change_24h_pct(), m.price_usd())
    volume_cols = build_point_cols(m.volume_mn(), m.cap_bn(), m.turnover_pct())
    volatility_cols = build_point_cols(m.range_pct(), m.high(), m.low())
    ath_gap_cols = build_point_cols(m.ath_gap_pct(), m.price_usd(), m.ath_usd())
    charts = {
        "market_cap": market_cap.top_market_cap(
            snapshot, columns=build_point_cols(m.cap_bn())
        ),
        "sentiment": take_first_n(
            sentiment_slices, [desc("value"), "label"], _SENTIMENT_SLICES
        ),
        "gainers": movers.top_gainers(snapshot, columns=change_cols),
        "losers": movers.top_losers(snapshot, columns=change_cols),
        "volume": trading.volume_leaders(snapshot, columns=volume_cols),
        "volatility": trading.most_volatile_large_cap(
            snapshot, columns=volatility_cols
        ),
        "ath": profile.ranked_listing(
            snapshot.where(m.is_within_rank(20)), None, ath_gap_cols
        ),
    }
    return _union_with_label(charts, "chart")


def post_load_check(snapshot: DataFrame) -> DataFrame:
    """Build a four-section report for sanity-checking a load, with one row per report line.

    The sections are the row count, the top ten by rank, the top gainers and major tickers' dominance.
    """
    dominance = m.dominance_pct(market_cap.market_total(snapshot))
    major_quotes = snapshot.where(col("symbol").isin(*market_cap.MAJOR_SYMBOLS))
    sections = {
        "count": profile.row_count(snapshot).select(
            lit(1).alias("position"), "total_rows"
        ),
        "listing": profile.ranked_listing_rounded(snapshot),
        "gainers": movers.top_gainers_brief(snapshot),
        "dominance": top_n_by(major_quotes, dominance, None, ["symbol", dominance]),
    }
    return _union_with_label(sections, "section")
