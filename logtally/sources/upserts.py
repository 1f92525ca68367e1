"""Idempotent upserts into day-partitioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.sources.days import Day, decode_days, distinct_days
from logtally.sources.scratch import materialize_with_metrics
from logtally.sources.tables import DayPartitionedTable


def add_totals(
    table: DayPartitionedTable,
    totals_df: DataFrame,
    keys: Sequence[str],
    change_id: str,
) -> set[Day]:
    """Add totals to the rows with matching keys and insert the rest. Return the affected days."""
    sum_exprs = [
        F.sum(name).alias(name) for name in totals_df.columns if name not in keys
    ]
    return merge_partitions(
        table, totals_df, lambda df: df.groupBy(*keys).agg(*sum_exprs), change_id
    )


def merge_partitions(
    table: DayPartitionedTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    change_id: str,
) -> set[Day]:
    """Rewrite the affected days by applying ``merge_fn`` to old and new rows. Return those days."""
    updates_df, metrics = materialize_with_metrics(
        updates_df, days=distinct_days(table.time_column)
    )
    days = decode_days(metrics["days"])
    table.rewrite_days(
        days,
        lambda df: merge_fn(df.select(*updates_df.columns).union(updates_df)),
        change_id,
    )
    return days
