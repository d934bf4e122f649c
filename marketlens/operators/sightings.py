"""Base datasets for every time series, at two grains: one row per asset and cycle, or per cycle.

Stored rows contain duplicates, and an id can appear twice in a cycle with different values.
Deduplicating first, with an aggregate that Spark partially computes before the shuffle, keeps
duplicates from skewing any later step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlens.functions.measures import has_asset_id
from marketlens.functions.numbers import log_ratio
from marketlens.operators.sequences import (
    with_time_window_columns,
    previous_non_null,
    sum_before,
    sum_overall,
)
from marketlens.operators.skew import broadcast_or_skew_join


def aggregate_by_asset_cycle(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per asset and cycle, ignoring quotes without a known asset id."""
    return quotes.where(has_asset_id()).groupBy("id", "fetched_at").agg(*aggregates)


def get_cycle_prices(quotes: DataFrame) -> DataFrame:
    """Return the highest positive ``price`` stored for each asset in each cycle."""
    price = col("current_price")
    return aggregate_by_asset_cycle(
        quotes.where(price > 0), F.max(price).alias("price")
    )


def build_cycle_calendar(history: DataFrame) -> DataFrame:
    """Return each cycle with its zero-based index, previous cycle timestamp and ``is_newest`` flag."""
    calendar = with_time_window_columns(
        history.select("fetched_at").distinct(),
        [],
        cycle=sum_before(lit(1)),
        previous_cycle_at=previous_non_null("fetched_at"),
        cycles=sum_overall(lit(1)),
    )
    return calendar.withColumn("is_newest", col("cycle") == col("cycles") - 1).drop(
        "cycles"
    )


def join_cycle_calendar(df: DataFrame, history: DataFrame) -> DataFrame:
    """Inner join ``df`` with ``build_cycle_calendar(history)`` on ``fetched_at``."""
    return broadcast_or_skew_join(
        df, build_cycle_calendar(history), ["fetched_at"], "inner"
    )


def compute_cycle_returns(
    history: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Compute each asset's ``log_return`` per ``cycle``, if it was also priced in the previous one.

    Pass a precomputed ``calendar`` for the history to save a scan.
    """
    calendar = build_cycle_calendar(history) if calendar is None else calendar
    with_previous_price = with_time_window_columns(
        get_cycle_prices(history),
        ["id"],
        last_seen=previous_non_null("fetched_at"),
        last_price=previous_non_null("price"),
    )
    return (
        broadcast_or_skew_join(with_previous_price, calendar, ["fetched_at"], "inner")
        .where(col("last_seen") == col("previous_cycle_at"))
        .select(
            "id",
            "fetched_at",
            "cycle",
            log_ratio("price", "last_price").alias("log_return"),
        )
    )
