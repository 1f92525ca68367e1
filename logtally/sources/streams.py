"""Structured Streaming file sources, and replay of persisted tables in arrival order."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logtally.functions.clock import to_utc_ntz, time_literal
from logtally.scale.parallel import ensure_min_parallelism
from logtally.schema import MESSAGE_SCHEMA
from logtally.sources.files import Location
from logtally.sources.scratch import create_scratch_folder

# Approximate default micro-batch input size per cluster core.
_BATCH_BYTES_PER_CORE = 1024**3
_BATCH_SPLITS_PER_CORE = 8


def parquet_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory of incoming files, in bounded micro-batches."""
    return (
        _bounded_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_stream_source_path(spark, source))
    )


def message_stream(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from ``parquet`` files or from ``text`` files with one event per line.

    Text lines get a null ``message_id`` and use the file modification time as ``received_at``.
    Unlike processing time, it stays the same when a micro-batch is retried.
    """
    if file_format == "parquet":
        return parquet_stream(spark, source, MESSAGE_SCHEMA, files_per_batch)
    if file_format != "text":
        raise ValueError(f"messages come as 'parquet' or 'text', not {file_format!r}")
    lines_df = _bounded_stream_reader(spark, files_per_batch).text(
        _stream_source_path(spark, source)
    )
    return lines_df.select(
        F.lit(None).cast("long").alias("message_id"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.col("value").alias("payload"),
    )


def batched_stream(df: DataFrame, *order: str, at_least: int = 3) -> DataFrame:
    """Stream a persisted backlog in several bounded micro-batches, even if it is a single file.

    Rows are range-partitioned into files by ``order``. File processing order is not guaranteed.
    """
    spark = df.sparkSession
    num_batches = _batch_count(df, at_least)
    staging_dir = create_scratch_folder(spark, "spool")
    num_partitions = max(num_batches, df.rdd.getNumPartitions())
    df.repartitionByRange(num_partitions, *order).write.mode("append").parquet(
        staging_dir
    )
    num_files = sum(
        file.name.endswith(".parquet")
        for file in Location(spark, staging_dir).children()
    )
    return parquet_stream(
        spark, staging_dir, df.schema, files_per_batch=max(1, num_files // num_batches)
    )


def split_backlog(
    df: DataFrame, arrival_col: str, at_least: int = 3
) -> list[DataFrame]:
    """Split a backlog into consecutive ``arrival_col`` intervals; larger inputs get more."""
    min_time, max_time = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_time == max_time:
        return [df]
    num_batches = _batch_count(df, at_least)
    arrival_time = F.col(arrival_col)
    start_times = [
        time_literal(min_time + (max_time - min_time) * i / num_batches)
        for i in range(num_batches)
    ]
    bounded_dfs = [
        df.filter((arrival_time >= start) & (arrival_time < end))
        for start, end in pairwise(start_times)
    ]
    return [
        *bounded_dfs,
        df.filter((arrival_time >= start_times[-1]) | arrival_time.isNull()),
    ]


def replay(
    df: DataFrame, arrival_col: str, process_available: Callable[[DataFrame], None]
) -> None:
    """Backfill a streaming job from persisted rows in arrival order.

    Each batch is appended to a landing directory, then ``process_available`` is called with that
    directory's stream. It must process all available data and return, resuming from its
    checkpoint on the next call.
    """
    landing_dir = create_scratch_folder(df.sparkSession, "inbox")
    stream_df = _stream_reader(df.sparkSession).schema(df.schema).parquet(landing_dir)
    for batch_df in split_backlog(df, arrival_col, at_least=2):
        ensure_min_parallelism(batch_df).write.mode("append").parquet(landing_dir)
        process_available(stream_df)


def _batch_count(df: DataFrame, at_least: int) -> int:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        at_least, df.rdd.getNumPartitions() // (num_cores * _BATCH_SPLITS_PER_CORE)
    )


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark silently skips files that are a week older than the newest it has seen.
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def _bounded_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return _stream_reader(spark).option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return _stream_reader(spark).option("maxBytesPerTrigger", batch_bytes)


def _stream_source_path(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    location = Location(spark, source)
    if location.is_folder() or not location.exists():
        return source
    return f"{source.removesuffix(location.name)}{{{location.name}}}"
