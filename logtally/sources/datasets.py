"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from logtally.schema import (
    BATCH_SCHEMA,
    LOG_COLUMNS,
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    RESOURCE_COLUMNS,
    STAGED_SCHEMA,
)
from logtally.sources.days import PARTITION_COLUMN
from logtally.sources.files import Location

SCHEMAS = {
    "raw_logs": LOG_SCHEMA,
    "legacy_logs": STAGED_SCHEMA,
    "log_batches": BATCH_SCHEMA,
    "log_payloads": MESSAGE_SCHEMA,
    "request_readings": READING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, which has one row per logged request and no primary key."""
    return _read_dataset(spark, data_dir, "raw_logs")


def read_legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy request logs, which lack the CPU and memory columns."""
    return _read_dataset(spark, data_dir, "legacy_logs")


def read_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read decoded rows pending load into the fact table, including late and redelivered rows."""
    return _read_dataset(spark, data_dir, "log_batches")


def read_logs_with_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of :func:`raw_logs` and :func:`read_log_batches` in the log schema.

    Spark fuses a scan with downstream operators, but a union copies every row. Both tables are
    therefore read in a single scan, unless either has Hive-style partition directories.
    """
    paths = [table_path(data_dir, name) for name in ("raw_logs", "log_batches")]
    if any(
        "=" in entry.name
        for path in paths
        for entry in Location(spark, path).data_children()
    ):
        pending_df = read_log_batches(spark, data_dir).select(*LOG_COLUMNS)
        return raw_logs(spark, data_dir).select(*LOG_COLUMNS).union(pending_df)
    return spark.read.schema(LOG_SCHEMA).parquet(*paths)


def read_log_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event feed messages, each expected to contain one JSON event."""
    return _read_dataset(spark, data_dir, "log_payloads")


def request_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated request measurements that have no cost or log level yet."""
    return _read_dataset(spark, data_dir, "request_readings")


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a log table, partitioned or not, inferring its six- or eight-column schema.

    A table partitioned by day includes ``utc_day``; filtering on it enables partition pruning.
    """
    names = [entry.name for entry in Location(spark, path).data_children()]
    is_day_partitioned = bool(names) and all(
        name.startswith(f"{PARTITION_COLUMN}=") for name in names
    )
    logs_df = spark.read.parquet(path, recursiveFileLookup=not is_day_partitioned)
    if set(RESOURCE_COLUMNS) <= set(logs_df.columns):
        return logs_df
    # The schema was inferred from one file. Merge schemas only if it lacks the resource columns.
    return spark.read.parquet(
        path, recursiveFileLookup=not is_day_partitioned, mergeSchema=True
    )


def _read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
