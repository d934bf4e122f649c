"""Explicit schemas for the feed, landing files and stored tables.

Monetary values are in US dollars, percentages are in points (5 means 5%), and all timestamps are
``timestamp_ntz`` in UTC. Rows from the same poll share a ``fetched_at`` and form a *cycle*.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Row schema shared by the snapshot and history tables.
QUOTE_SCHEMA = build_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=LONG,
    total_volume=DOUBLE,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_pct_24h=DOUBLE,
    price_change_pct_7d=DOUBLE,
    circulating_supply=DOUBLE,
    ath=DOUBLE,
    ath_change_pct=DOUBLE,
    fetched_at=TIMESTAMP_NTZ,
)
QUOTE_COLUMNS = tuple(QUOTE_SCHEMA.names)
NUMERIC_COLUMNS = tuple(
    field.name for field in QUOTE_SCHEMA if field.dataType in (DOUBLE, LONG)
)
STORAGE_SORT_COLUMNS = ("fetched_at", "market_cap_rank")

# Defaults for string fields missing from the feed. Missing numeric fields default to 0.
UNKNOWN = "unknown"
STRING_DEFAULTS = {"id": UNKNOWN, "symbol": "", "name": UNKNOWN}

# Stored ranks must fit in an unsigned 32-bit integer.
MAX_RANK = 2**32 - 1

# Stored columns that have a different field name in the feed.
_FEED_KEY_OVERRIDES = {
    "price_change_pct_24h": "price_change_percentage_24h",
    "price_change_pct_7d": "price_change_percentage_7d_in_currency",
    "ath_change_pct": "ath_change_percentage",
}
FEED_KEY_BY_COLUMN = {
    name: _FEED_KEY_OVERRIDES.get(name, name)
    for name in QUOTE_COLUMNS
    if name != "fetched_at"
}

# Fields retained from a feed record, using the feed's field names. All are nullable.
FEED_RECORD_SCHEMA = build_schema(
    **{key: QUOTE_SCHEMA[name].dataType for name, key in FEED_KEY_BY_COLUMN.items()}
)

# A parsed feed record with its cycle timestamp and arrival time.
FEED_QUOTE_SCHEMA = build_schema(
    FEED_RECORD_SCHEMA, fetched_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ
)

# The HTTP response to one page request. Status and body are null after a timeout.
FEED_RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    run_at=TIMESTAMP_NTZ,
    page=LONG,
    per_page=INT,
    status_code=INT,
    body=STRING,
)

# One landed JSON file. Files with the same batch_id make up one delivery of a cycle.
LANDED_FILE_SCHEMA = build_schema(
    file_path=STRING, batch_id=LONG, landed_at=TIMESTAMP_NTZ, content=STRING
)
