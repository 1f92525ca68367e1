"""Sets of UTC days that identify the partitions a job reads or writes.

Their cardinality is bounded by the date range, so they are safe to collect to the driver.
"""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import log_day

# A UTC day, or None for rows with a null timestamp.
Day = date | None

# Partition column of persisted tables.
PARTITION_COLUMN = "utc_day"

_EPOCH = date(1970, 1, 1)
_NULL_DAY_SENTINEL = -(2**31)


def partition_day(time_col: Column | str) -> Column:
    """Return the partition date for a timestamp, clamped to the years 1 to 9999."""
    day = log_day(time_col)
    min_day = F.expr(f"DATE '{date.min}'")
    max_day = F.expr(f"DATE '{date.max}'")
    return F.when(day < min_day, min_day).when(day > max_day, max_day).otherwise(day)


def distinct_days(time_col: Column | str, where: Column | None = None) -> Column:
    """Aggregate timestamps into distinct epoch days; decode them with :func:`decode_days`."""
    epoch_day = F.coalesce(
        F.unix_date(partition_day(time_col)), F.lit(_NULL_DAY_SENTINEL)
    )
    return F.collect_set(epoch_day if where is None else F.when(where, epoch_day))


def decode_days(epoch_days: Iterable[int]) -> set[Day]:
    """Convert :func:`distinct_days` output to dates, mapping the null sentinel to ``None``."""
    return {
        None if epoch_day == _NULL_DAY_SENTINEL else _EPOCH + timedelta(epoch_day)
        for epoch_day in epoch_days
    }


def collect_days(df: DataFrame, time_col: Column | str) -> set[Day]:
    """Collect the distinct partition dates of a timestamp column."""
    return {day for (day,) in df.select(partition_day(time_col)).distinct().collect()}


def filter_by_days(logs_df: DataFrame, days: Collection[Day]) -> DataFrame:
    """Filter logs to ``days``, pruning partitions if the partition column is present."""
    day = (
        F.col(PARTITION_COLUMN)
        if PARTITION_COLUMN in logs_df.columns
        else partition_day("event_time")
    )
    is_selected = F.unix_date(day).isin(
        [(day - _EPOCH).days for day in days if day is not None]
    )
    return logs_df.filter(is_selected | (day.isNull() & F.lit(None in days)))
