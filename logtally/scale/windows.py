"""Ordered window functions that scale to large or skewed groups."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.scale import limits
from logtally.scale.joins import LookupTable
from logtally.scale.slices import (
    IS_OVERLAP,
    SLICE,
    GroupSizes,
    SliceBoundaries,
    asc_nulls_last,
    compute_slice_boundaries,
    compute_group_sizes,
)
from logtally.sources.scratch import materialize

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]
BulkColumns = Callable[[DataFrame, Sequence[str]], DataFrame]


def with_trailing_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    frame_rows: int,
    build_columns: WindowColumns,
    sizes: GroupSizes | None = None,
    in_bulk: BulkColumns | None = None,
) -> DataFrame:
    """Add window columns over the current row and up to ``frame_rows - 1`` preceding rows.

    ``build_columns`` takes an ordered window spec and returns the new columns by name. The result
    matches ``Window.partitionBy(keys).orderBy(order)``, nulls last, with the remaining columns as
    tiebreakers. Large groups are split into slices that each receive a copy of the immediately
    preceding rows, so the table is still shuffled only once.

    ``df`` is scanned more than once and must be deterministic. Passing precomputed group
    ``sizes`` saves one scan.

    ``in_bulk`` is an alternative implementation of the same columns that is only faster on large
    tables. It takes the repartitioned, sorted DataFrame and the names of its grouping columns.
    """
    order = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    sizes = sizes or compute_group_sizes(df, keys)
    num_partitions = limits.get_window_partitions(df.sparkSession, sizes.total)

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        if in_bulk and sizes.total > limits.get_group_split_threshold(df.sparkSession):
            input_df = (
                input_df.repartition(num_partitions, *partition_cols)
                if num_partitions
                else input_df.repartition(*partition_cols)
            )
            return in_bulk(
                input_df.sortWithinPartitions(*partition_cols, *asc_nulls_last(order)),
                partition_cols,
            )
        input_df = (
            input_df.repartition(num_partitions, *partition_cols)
            if num_partitions
            else input_df
        )
        return input_df.withColumns(
            build_columns(
                Window.partitionBy(*partition_cols).orderBy(*asc_nulls_last(order))
            )
        )

    boundaries = compute_slice_boundaries(df, keys, order, sizes, reach=frame_rows - 1)
    if boundaries is None:
        return apply_window(df, keys)

    def apply_sliced_window(input_df: DataFrame) -> DataFrame:
        windowed_df = apply_window(
            _with_overlap_rows(input_df, boundaries), [*keys, SLICE]
        )
        return windowed_df.filter(~F.col("_borrowed")).drop(SLICE, "_borrowed")

    if not boundaries.has_hot_copies:
        return apply_sliced_window(df)

    # Identical rows cannot be split across slices. However, once a frame holds only duplicates
    # of one row, all remaining duplicates get the same result and can bypass the window.
    counts_df = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    capped_df = _replicate_rows(counts_df, F.least("_copies", F.lit(frame_rows))).drop(
        "_copies"
    )
    remaining_df = _expand_remaining_duplicates(
        counts_df, order, frame_rows, build_columns
    )
    return apply_sliced_window(capped_df).unionByName(remaining_df)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the max of ``value_col`` over all preceding rows in the group; null for its first row."""

    def preceding_max(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *asc_nulls_last(order_cols)
        )
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    boundaries = compute_slice_boundaries(
        df, keys, order, compute_group_sizes(df, keys)
    )
    if boundaries is None:
        return df.withColumn(output_col, preceding_max(value_col, keys, order))

    sliced_df = boundaries.assign(df)
    slice_keys = [*keys, SLICE]
    prior_slices_max_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.max(value_col).alias("_carried"))
        .withColumn("_carried", preceding_max("_carried", keys, [SLICE]))
        .filter(F.col("_carried").isNotNull())
    )
    running_max = F.greatest("_carried", preceding_max(value_col, slice_keys, order))
    return (
        LookupTable(prior_slices_max_df, slice_keys)
        .join(sliced_df)
        .select(*df.columns, running_max.alias(output_col))
    )


def _with_overlap_rows(df: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
    """Assign each row a ``SLICE`` and copy overlap rows to the next, flagged as ``_borrowed``."""
    copy_flags = F.when(F.col(IS_OVERLAP), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        boundaries.assign(df)
        .withColumn("_borrowed", F.explode(copy_flags))
        .withColumn(SLICE, F.col(SLICE) + F.col("_borrowed").cast("int"))
        .drop(IS_OVERLAP)
    )


def _expand_remaining_duplicates(
    counts_df: DataFrame,
    order: Sequence[str],
    frame_rows: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Emit window results for duplicates beyond the first ``frame_rows``, spread across tasks."""
    duplicates_window = Window.partitionBy(*counts_df.columns).orderBy(
        *asc_nulls_last(order)
    )
    results_df = (
        _replicate_rows(
            counts_df.filter(F.col("_copies") > frame_rows), F.lit(frame_rows)
        )
        .withColumns(
            {
                **build_columns(duplicates_window),
                "_number": F.row_number().over(duplicates_window),
            }
        )
        .filter(F.col("_number") == frame_rows)
    )
    chunk_size = limits.get_group_split_threshold(counts_df.sparkSession)
    chunk_offsets = F.sequence(
        F.lit(frame_rows), F.col("_copies") - 1, F.lit(chunk_size)
    )
    # An explicit partition count stops AQE from coalescing these few rows before they are exploded.
    num_partitions = limits.get_shuffle_partitions(counts_df.sparkSession)
    chunks_df = results_df.withColumn("_start", F.explode(chunk_offsets)).repartition(
        num_partitions, "_start", *order
    )
    duplicates_df = _replicate_rows(
        chunks_df, F.least(F.col("_copies") - F.col("_start"), F.lit(chunk_size))
    )
    return duplicates_df.drop("_copies", "_number", "_start")


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    placeholders = F.array_repeat(F.lit(True), num_copies.cast("int"))
    return df.withColumn("_mark", F.explode(placeholders)).drop("_mark")
