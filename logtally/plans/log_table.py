"""Log table maintenance: full loads, merges and compaction."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.clock import log_day
from logtally.operators.staging import conform_to_log_schema
from logtally.scale.joins import LookupTable
from logtally.schema import COST, LOG_COLUMNS
from logtally.session import clone_session
from logtally.sources.datasets import read_logs
from logtally.sources.days import PARTITION_COLUMN, Day, decode_days, distinct_days
from logtally.sources.files import validate_no_overlap
from logtally.sources.scratch import scratch_scope
from logtally.sources.tables import DayPartitionedTable, log_table

TARGET_FILE_BYTES = 128 * 1024 * 1024

_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_BYTES_PER_FILE_BYTE = 4


def reload_history(spark: SparkSession, source: str, table_path: str) -> int:
    """Overwrite the log table's data and schema from ``source`` and return the new row count.

    If the source cannot be read completely, the existing rows are preserved.
    """
    validate_no_overlap(spark, source, table_path)
    table = log_table(spark, table_path)
    table.replace(conform_to_log_schema(read_logs(spark, source)))
    return table.read().count()


def describe_stored_logs(spark: SparkSession, table_path: str) -> DataFrame:
    """Return a one-row summary of size, time range and spend for a log table in either schema."""
    stored_logs = read_logs(spark, table_path).drop(PARTITION_COLUMN)
    return conform_to_log_schema(stored_logs).agg(
        F.lit(len(stored_logs.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        F.count("cpu_utilization").alias("rows_with_cpu"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum(COST).alias("total_cost_usd"),
    )


def describe_days(table: DayPartitionedTable) -> DataFrame:
    """Return the log table's row count, distinct row count, spend and file count per day."""
    logs = table.read().select(log_day(), *LOG_COLUMNS, "_metadata.file_path")
    return logs.groupBy("log_day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*LOG_COLUMNS)).alias("distinct_rows"),
        F.sum(COST).alias("total_cost_usd"),
        F.count_distinct("file_path").alias("file_count"),
    )


@scratch_scope()
def merge_logs(table: DayPartitionedTable, incoming: DataFrame) -> set[Day]:
    """Deduplicate incoming requests, insert those not in the table, and return the affected days.

    Requests are matched by null-safe equality on all eight log columns. Only the day partitions of
    the incoming rows are read, and for a small load only existing rows with a matching hash are
    shuffled. An interrupted merge is safe to rerun.
    """
    table.recover()
    row_hash = F.xxhash64(*LOG_COLUMNS).alias("row_hash")
    incoming_hashes = LookupTable(
        incoming.select(row_hash, "event_time").distinct(),
        ["row_hash", "event_time"],
        days=distinct_days("event_time"),
    )
    existing_rows = table.read(decode_days(incoming_hashes.measured["days"])).select(
        *LOG_COLUMNS, row_hash
    )
    candidate_matches = incoming_hashes.narrow(existing_rows).select(
        *LOG_COLUMNS, F.lit(True).alias("is_stored")
    )

    non_key_aggs = [
        F.min(name).alias(name)
        for name in table.schema.names
        if name not in LOG_COLUMNS
    ]
    deduplicated = (
        incoming.unionByName(candidate_matches, allowMissingColumns=True)
        .groupBy(*LOG_COLUMNS)
        .agg(F.count("is_stored").alias("times_stored"), *non_key_aggs)
    )
    return table.append(deduplicated.filter(F.col("times_stored") == 0))


def compact(
    table: DayPartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> set[Day]:
    """Compact each day's files under half of ``target_file_bytes`` and return the affected days.

    Row contents are unchanged. Larger files are neither read nor rewritten.
    """
    # Spark splits large partitions by shuffle size, which exceeds the resulting Parquet file size.
    shuffle_bytes = target_file_bytes * _SHUFFLE_BYTES_PER_FILE_BYTE
    spark = clone_session(table.spark, {_ADVISORY_SIZE: shuffle_bytes})
    return replace(table, spark=spark).merge_small_files(target_file_bytes // 2)
