"""Conform six- and eight-column log tables to a common schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from logtally.schema import (
    LOG_SCHEMA,
    RESOURCE_COLUMNS,
    STAGED_SCHEMA,
    TIME_KEY,
    conform_to_schema,
)


def stage(*tables: DataFrame) -> DataFrame:
    """Union log tables in the six-column staging schema, without filtering or cleaning rows."""
    staged = [
        conform_to_schema(_with_utc_time(table), STAGED_SCHEMA) for table in tables
    ]
    return reduce(DataFrame.union, staged)


def conform_to_log_schema(logs: DataFrame) -> DataFrame:
    """Conform logs to the eight-column schema, filling missing CPU and memory columns with nulls."""
    missing_columns = {
        name: F.lit(None) for name in RESOURCE_COLUMNS if name not in logs.columns
    }
    return conform_to_schema(
        _with_utc_time(logs).withColumns(missing_columns), LOG_SCHEMA
    )


def utc_time_sql(logs: DataFrame) -> str:
    """Return a SQL expression that reads ``event_time`` or ``timestamp`` as timezone-naive UTC."""
    time_column = "event_time" if "event_time" in logs.columns else TIME_KEY
    if isinstance(logs.schema[time_column].dataType, TimestampType):
        return f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(`{time_column}`)"
    return f"`{time_column}`"


def _with_utc_time(logs: DataFrame) -> DataFrame:
    return logs.withColumn("event_time", F.expr(utc_time_sql(logs)))
