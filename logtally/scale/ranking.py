"""Global ranking without shuffling the whole table into a single window partition."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.scale import limits
from logtally.sources.scratch import materialize, materialize_with_metrics


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows strictly earlier in ``order_by``.

    Each row is counted ``weight`` times. The table is range-partitioned, and each partition is
    ranked independently and offset by the size of the preceding partitions. Ties share a rank and
    a partition, so use :func:`with_descending_rank` when large ties could cause skew.
    """
    weight = F.lit(1) if weight is None else weight
    # Range boundaries are sampled, so materialize before counting to keep them stable.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    # Collects only one count per partition.
    partition_sizes = dict(
        partitioned_df.groupBy("_range").agg(F.sum(weight)).collect()
    )
    preceding_sizes = (
        partition_sizes.get(range_id, 0)
        for range_id in range(max(partition_sizes, default=0))
    )
    offset = _lookup_by_range_id(accumulate(preceding_sizes, initial=0))

    range_window = Window.partitionBy("_range").orderBy(*order_by)
    tied_weight = F.sum(weight).over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    preceding_weight = F.sum(weight).over(range_window) - tied_weight
    return partitioned_df.withColumn(output_col, offset + preceding_weight + 1).drop(
        "_range"
    )


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a higher ``value_col``, nulls last.

    Ties of any size are supported because they can span range partitions. Tied rows in later
    partitions get the rank of the first row in the tie.
    """
    df, metrics = materialize_with_metrics(df, total=F.count("*"))
    order_by = F.desc_nulls_last(value_col)
    local_rank = (
        F.rank().over(Window.partitionBy("_range").orderBy(order_by)).cast("long")
    )
    if metrics["total"] <= limits.get_group_split_threshold(df.sparkSession):
        single_partition_df = df.coalesce(1).withColumn(
            "_range", F.spark_partition_id()
        )
        return single_partition_df.withColumn(output_col, local_rank).drop("_range")

    partitioned_df = df.withColumn("_range", F.monotonically_increasing_id())
    partitioned_df = partitioned_df.repartitionByRange(order_by, "_range").withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    value_counts_df = partitioned_df.groupBy("_range", value_col).count()
    tie_struct = F.struct(
        value_col,
        F.col(value_col).cast("string").alias("text"),
        F.col("count").alias("rows"),
    )
    # Collects only one row per partition.
    partition_stats = sorted(
        value_counts_df.groupBy("_range")
        .agg(F.sum("count"), F.max(tie_struct), F.min(tie_struct))
        .collect()
    )

    offsets, first_ranks = ([0] * (partition_stats[-1][0] + 1) for _ in range(2))
    preceding_rows, rank_by_value = 0, {}
    for range_id, size, first_tie, last_tie in partition_stats:
        offsets[range_id] = preceding_rows
        first_ranks[range_id] = rank_by_value.setdefault(
            first_tie.text, preceding_rows + 1
        )
        preceding_rows += size
        rank_by_value.setdefault(last_tie.text, preceding_rows - last_tie.rows + 1)
    global_rank = F.when(local_rank == 1, _lookup_by_range_id(first_ranks)).otherwise(
        _lookup_by_range_id(offsets) + local_rank
    )
    return partitioned_df.withColumn(output_col, global_rank).drop("_range")


def _lookup_by_range_id(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[_range]")
