"""Measures and labels shared by the reports, defined as column expressions over stored quotes.

Output columns are aliased to the names used in the reports. A missing number is stored as 0
and is treated like any other value, so a missing rank counts as the best one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat, count_if, lit, when

from marketlens.functions.numbers import percent_of, round_half_even
from marketlens.schema import UNKNOWN

# The 24-hour change, in percent, that separates the strong sentiment buckets from the mild ones.
STRONG_MOVE_PCT = 5.0


def has_asset_id() -> Column:
    """Whether the quote has an asset id, which is required to track the asset across cycles."""
    return col("id") != UNKNOWN


def is_rising() -> Column:
    """Whether the price is up over 24 hours."""
    return col("price_change_pct_24h") > 0


def is_falling() -> Column:
    """Whether the price is down over 24 hours."""
    return col("price_change_pct_24h") < 0


def is_consistent_gainer() -> Column:
    """Whether the price is up over both 24 hours and 7 days."""
    return is_rising() & (col("price_change_pct_7d") > 0)


def is_within_rank(max_rank: int) -> Column:
    """Whether the feed's rank is ``max_rank`` or better. True for a missing rank."""
    return col("market_cap_rank") <= max_rank


def rank() -> Column:
    """The feed's rank by market cap."""
    return col("market_cap_rank").alias("rank")


def price_usd(digits: int = 4) -> Column:
    """The price in dollars."""
    return round_half_even("current_price", digits).alias("price_usd")


def change_24h_pct() -> Column:
    """The percentage price change over 24 hours."""
    return round_half_even("price_change_pct_24h", 2).alias("change_24h_pct")


def change_7d_pct() -> Column:
    """The percentage price change over 7 days."""
    return round_half_even("price_change_pct_7d", 2).alias("change_7d_pct")


def cap_bn() -> Column:
    """The market cap in billions."""
    return round_half_even(col("market_cap") / 1e9, 2).alias("cap_bn")


def dominance_pct(total_cap: Column) -> Column:
    """The market cap as a percentage of ``total_cap``."""
    return round_half_even(percent_of("market_cap", total_cap), 2).alias(
        "dominance_pct"
    )


def volume_mn() -> Column:
    """The 24-hour trading volume in millions."""
    return round_half_even(col("total_volume") / 1e6, 1).alias("volume_mn")


def turnover() -> Column:
    """The trading volume as a percentage of the market cap, unrounded."""
    return percent_of("total_volume", "market_cap")


def turnover_pct() -> Column:
    """The trading volume as a percentage of the market cap."""
    return round_half_even(turnover(), 2).alias("turnover_pct")


def high() -> Column:
    """The highest price of the last 24 hours."""
    return round_half_even("high_24h", 4).alias("high")


def low() -> Column:
    """The lowest price of the last 24 hours."""
    return round_half_even("low_24h", 4).alias("low")


def price_range() -> Column:
    """The 24-hour high-low range as a percentage of the low, unrounded."""
    return percent_of(col("high_24h") - col("low_24h"), "low_24h")


def range_pct(digits: int = 2) -> Column:
    """The 24-hour high-low range as a percentage of the low."""
    return round_half_even(price_range(), digits).alias("range_pct")


def ath_usd() -> Column:
    """The all-time high in dollars."""
    return round_half_even("ath", 4).alias("ath_usd")


def ath_gap_pct() -> Column:
    """The percentage change from the all-time high; 0 means the price is at the high."""
    return round_half_even("ath_change_pct", 2).alias("ath_gap_pct")


def sentiment_bucket(
    threshold: float = STRONG_MOVE_PCT, include_flat: bool = True
) -> Column:
    """Bucket the 24-hour price change by direction and magnitude.

    Upper bounds are inclusive: ``threshold`` is ``up`` and ``-threshold`` is ``strong_down``.
    If ``include_flat`` is false, an unchanged price counts as ``down``.
    """
    change = col("price_change_pct_24h")
    return (
        when(change > threshold, "strong_up")
        .when(change > 0, "up")
        .when(change == 0, "flat" if include_flat else "down")
        .when(change > -threshold, "down")
        .otherwise("strong_down")
        .alias("bucket")
    )


def trend() -> Column:
    """Classify the trend from the 24-hour and 7-day changes. A zero in either is a ``downtrend``."""
    change_7d = col("price_change_pct_7d")
    return (
        when(is_rising() & (change_7d < 0), "recovery")
        .when(is_rising() & (change_7d > 0), "uptrend")
        .when(is_falling() & (change_7d > 0), "correction")
        .otherwise("downtrend")
        .alias("trend")
    )


def advancers() -> Column:
    """Aggregate: the number of rising quotes."""
    return count_if(is_rising()).alias("advancers")


def decliners() -> Column:
    """Aggregate: the number of falling quotes."""
    return count_if(is_falling()).alias("decliners")


def total_cap_tn(digits: int = 3) -> Column:
    """Aggregate: the total market cap in trillions."""
    return round_half_even(F.sum("market_cap") / 1e12, digits).alias("total_cap_tn")


def total_cap_label() -> Column:
    """Aggregate: the total market cap as a formatted string, such as ``$3T`` or ``$2.47T``."""
    amount = call_function("format_number", total_cap_tn(2), lit("0.##"))
    return concat(lit("$"), amount, lit("T")).alias("total_cap_label")


def symbol_dominance_pct(symbol: str) -> Column:
    """Aggregate: the market share of the largest asset with ``symbol``, since tickers aren't unique."""
    max_cap = F.max(when(col("symbol") == symbol, col("market_cap")).otherwise(0.0))
    return round_half_even(percent_of(max_cap, F.sum("market_cap")), 1).alias(
        "dominance_pct"
    )
