"""Clean decoded feed records into the stored quote schema."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    upper,
)

from marketlens.functions.times import SECOND, floor_time, time_literal
from marketlens.operators.ranking import take_first_n_per_group
from marketlens.schema import (
    FEED_KEY_BY_COLUMN,
    NUMERIC_COLUMNS,
    QUOTE_COLUMNS,
    STRING_DEFAULTS,
)


def project_fields(records: DataFrame) -> DataFrame:
    """Select the stored feed fields, renamed to their column names, along with ``fetched_at``."""
    return records.select(
        *(col(key).alias(name) for name, key in FEED_KEY_BY_COLUMN.items()),
        "fetched_at"
    )


def fill_numeric_defaults(quotes: DataFrame) -> DataFrame:
    """Fill nulls with 0 in every numeric column, including the rank."""
    return quotes.withColumns(
        {name: coalesce(name, lit(0)) for name in NUMERIC_COLUMNS}
    )


def normalize_identity(quotes: DataFrame) -> DataFrame:
    """Fill null strings with their defaults and uppercase the ticker. Whitespace is not trimmed."""
    return quotes.fillna(STRING_DEFAULTS).withColumn("symbol", upper("symbol"))


def clean_quotes(records: DataFrame) -> DataFrame:
    """Convert each timestamped feed record to a quote row with no nulls."""
    return normalize_identity(fill_numeric_defaults(project_fields(records)))


def add_fetched_at(
    df: DataFrame, poll_time: Column | datetime | None = None
) -> DataFrame:
    """Add ``fetched_at``: the poll time (now by default), truncated to the second.

    The current time is read once on the driver, so retried tasks produce the same timestamp.
    """
    timestamp = (
        poll_time
        if isinstance(poll_time, Column)
        else time_literal(poll_time or datetime.now(timezone.utc))
    )
    return df.withColumn("fetched_at", floor_time(timestamp, SECOND))


def select_universe(quotes: DataFrame, n: int = 250) -> DataFrame:
    """Return the top ``n`` quotes by market cap in each poll cycle, with their ``position``."""
    tiebreakers = [
        name for name in QUOTE_COLUMNS if name not in ("market_cap", "fetched_at")
    ]
    return take_first_n_per_group(
        quotes, ["fetched_at"], [desc("market_cap"), *tiebreakers], n
    )


def feed_quality(records: DataFrame) -> DataFrame:
    """Count null values and values equal to the default, per poll cycle and feed field.

    The two are indistinguishable after cleaning. All fields are aggregated in a single pass,
    and only the per-cycle totals are unpivoted into rows.
    """
    field_stats = (
        struct(
            lit(key).alias("field"),
            count("*").alias("records"),
            count_if(col(key).isNull()).alias("missing"),
            count_if(col(key) == STRING_DEFAULTS.get(key, 0)).alias("like_default"),
        )
        for key in FEED_KEY_BY_COLUMN.values()
    )
    return (
        records.groupBy("fetched_at")
        .agg(array(*field_stats).alias("tallies"))
        .select("fetched_at", inline("tallies"))
        .withColumn("missing_pct", col("missing") * 100 / col("records"))
    )
