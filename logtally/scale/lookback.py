"""Aggregates over lookback windows ending at given timestamps, without a range join.

Time is bucketed into blocks of the lookback length, so each lookback is a suffix of one block plus
a prefix of the next. Two running aggregates cover it, for maxima as well as sums. They are computed
at two granularities: whole seconds within a block and timestamps within a second. Window partition
size is therefore bounded by seconds per block or microseconds per second, at any event volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.functions.clock import bucket_number, interval_seconds
from logtally.scale.joins import LookupTable, null_safe_join

AggregateFunction = Callable[[Column | str], Column]


def compute_lookback_totals(
    events_df: DataFrame,
    timestamps_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
    aggregations: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Aggregate each group's events over the lookback before each distinct ``timestamps_df`` row.

    Both DataFrames must have ``keys`` and ``time_col``. The window for timestamp ``t`` is
    ``[t - lookback_seconds, t)``. ``aggregations`` maps columns of ``events_df`` to ``F.sum``,
    ``F.min`` or ``F.max``. An aggregate is null if its window has no values.
    """
    second_bucket = bucket_number(time_col, 1).alias("_second")
    events_df = events_df.filter(F.col(time_col).isNotNull()).select(
        *keys, time_col, *aggregations, second_bucket
    )

    # Each window adds two marker rows with null values, one at its end and one at its start.
    ends_df = timestamps_df.select(*keys, time_col, F.lit(True).alias("_ends"))
    start_time = (F.col(time_col) - interval_seconds(lookback_seconds)).alias(time_col)
    starts_df = timestamps_df.select(*keys, start_time, F.lit(True).alias("_starts"))
    markers_df = ends_df.unionByName(starts_df, allowMissingColumns=True).select(
        "*", second_bucket
    )

    # Aggregate the seconds fully contained in the window.
    whole_seconds_df = _aggregate_intervals(
        events_df.unionByName(markers_df, allowMissingColumns=True),
        keys,
        aggregations,
        point="_second",
        block=F.floor(F.col("_second") / lookback_seconds),
        length=F.lit(lookback_seconds),
        include_start=False,
    )

    # Aggregate the two partial seconds at the window boundaries.
    boundary_lookup = LookupTable(
        markers_df.select(*keys, "_second").distinct(), [*keys, "_second"]
    )
    partial_seconds_df = _aggregate_intervals(
        boundary_lookup.narrow(events_df).unionByName(
            markers_df, allowMissingColumns=True
        ),
        keys,
        aggregations,
        point=time_col,
        block=bucket_number(time_col, 1),
        length=interval_seconds(lookback_seconds),
        include_start=True,
    )

    totals_struct = F.struct(*aggregations)
    boundary_df = partial_seconds_df.select(
        *keys, time_col, second_bucket, totals_struct.alias("_edges")
    )
    interior_df = whole_seconds_df.select(
        *keys, "_second", totals_struct.alias("_middle")
    )
    joined_df = null_safe_join(boundary_df, interior_df, [*keys, "_second"])
    subtotals_df = joined_df.select(
        *keys, time_col, F.inline(F.array("_edges", "_middle"))
    )
    return subtotals_df.groupBy(*keys, time_col).agg(
        *_build_aggregate_exprs(aggregations)
    )


def _aggregate_intervals(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, AggregateFunction],
    point: str,
    block: Column,
    length: Column,
    include_start: bool,
) -> DataFrame:
    """For each end marker, aggregate the start block's suffix and the end block's prefix."""
    marker_flags = [
        F.max(flag_col).alias(flag_col) for flag_col in ("_starts", "_ends")
    ]
    points_df = df.groupBy(*keys, point).agg(
        *_build_aggregate_exprs(aggregations), *marker_flags
    )
    points_df = points_df.withColumn("_block", block)

    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy(point).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc(point))
    suffix_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_start else -1
    )

    def build_partial_aggregate(
        flag_col: str, interval_end: Column, window: WindowSpec
    ) -> Column:
        totals = [
            agg_func(name).over(window).alias(name)
            for name, agg_func in aggregations.items()
        ]
        return F.when(F.col(flag_col), F.struct(interval_end.alias(point), *totals))

    partial_aggregates = F.array(
        build_partial_aggregate("_ends", F.col(point), prefix_window),
        build_partial_aggregate("_starts", F.col(point) + length, suffix_window),
    )
    return (
        points_df.select(*keys, partial_aggregates.alias("_sides"))
        .select(*keys, F.inline("_sides"))
        .filter(F.col(point).isNotNull())
        .groupBy(*keys, point)
        .agg(*_build_aggregate_exprs(aggregations))
    )


def _build_aggregate_exprs(
    aggregations: Mapping[str, AggregateFunction],
) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
