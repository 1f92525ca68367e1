"""UTC date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and similar functions convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.numeric import as_column

MINUTE = 60
HOUR = 3600

# Use the earliest supported date as the origin so that offsets are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal. Plain ``lit`` would use the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def bucket_number(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the timestamp's fixed-width bucket index; adjacent buckets differ by one."""
    elapsed_seconds = (as_column(timestamp) - F.expr(_ORIGIN)).cast("long")
    return F.floor(elapsed_seconds / width_seconds)


def bucket_start_time(bucket_index: Column | str, width_seconds: int) -> Column:
    """Return the start time for a bucket index from :func:`bucket_number`."""
    return F.expr(_ORIGIN) + interval_seconds(width_seconds) * as_column(bucket_index)


def bucket_start(timestamp: Column | str, width_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-width time bucket."""
    return bucket_start_time(bucket_number(timestamp, width_seconds), width_seconds)


def hour_start(timestamp: Column | str = "event_time") -> Column:
    """Truncate a timestamp to the hour, aliased as ``hour_start``."""
    return bucket_start(timestamp, HOUR).alias("hour_start")


def log_day(timestamp: Column | str = "event_time") -> Column:
    """Return the timestamp's date, aliased as ``log_day``."""
    return as_column(timestamp).cast("date").alias("log_day")


def week_start(timestamp: Column | str = "event_time") -> Column:
    """Return the Monday of the timestamp's week, aliased as ``week_start``."""
    day = as_column(timestamp).cast("date")
    return F.date_sub(day, F.weekday(day)).alias("week_start")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to the equivalent ``timestamp_ntz`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
