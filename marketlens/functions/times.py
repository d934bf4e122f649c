"""UTC timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert a ``timestamp_ntz`` through the
session time zone, which shifts timestamps that fall in a daylight-saving gap. Interval arithmetic
and casts to date or string do not, so only those are used here.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, translate, unix_micros, when

from marketlens.functions.numbers import as_column, integer_divide

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
POLL_INTERVAL = timedelta(minutes=10)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``timestamp_ntz`` literal. A naive datetime is assumed to be UTC."""
    utc = dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())
    return lit(utc.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_date(timestamp: Column | str = "fetched_at") -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def intervals_between(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Count the complete intervals between two timestamps."""
    return integer_divide(as_column(end) - as_column(start), lit(interval))


def to_microseconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since ``datetime.min``, so it is never negative."""
    return intervals_between(
        time_literal(datetime.min), timestamp, timedelta.resolution
    )


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``, aligned to midnight."""
    origin = time_literal(datetime.min)
    return origin + lit(interval) * intervals_between(origin, timestamp, interval)


def to_utc_timestamp(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return time_literal(datetime(1970, 1, 1)) + lit(timedelta.resolution) * unix_micros(
        instant
    )


def parse_stamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp; return null for any other string."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_to_number(timestamp: Column | str) -> Column:
    """Encode a timestamp as the integer ``yyyyMMddHHmmss``, which is sortable and path-safe."""
    truncated = substring(as_column(timestamp).cast("string"), 1, 19)
    return translate(truncated, "-: ", "").cast("long")
