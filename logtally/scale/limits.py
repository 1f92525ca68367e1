"""Broadcast and partitioning thresholds, read from the session config for per-cluster tuning."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.logtally.broadcastBytes"
GROUP_ROWS = "spark.logtally.groupRows"

# Use several slices per shuffle partition to reduce imbalance from hash partitioning.
_SLICES_PER_PARTITION = 4

# High enough to saturate any cluster, low enough that the slice boundaries can be broadcast.
_MAX_SLICES = 50_000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_group_split_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(spark.conf.get(GROUP_ROWS, "65536"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target slice size for splitting groups in a table of ``total_rows`` rows.

    The size scales with the data, so the number of slices is bounded.
    """
    num_slices = min(get_shuffle_partitions(spark) * _SLICES_PER_PARTITION, _MAX_SLICES)
    return max(get_group_split_threshold(spark), total_rows // num_slices)


def get_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target row count per shuffle task. Larger groups must be split."""
    return max(
        slice_rows(spark, total_rows), total_rows // get_shuffle_partitions(spark)
    )


def get_window_partitions(spark: SparkSession, total_rows: int) -> int | None:
    """Return a higher partition count for an expensive window, or ``None`` if not needed.

    With about one partition per core, a task that receives several large groups is a straggler.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        total_rows // get_group_split_threshold(spark),
    )
    num_partitions = parallelism * _SLICES_PER_PARTITION
    return num_partitions if num_partitions > get_shuffle_partitions(spark) else None
