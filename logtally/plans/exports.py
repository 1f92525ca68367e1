"""Parquet exports of the raw logs, for the warehouse and other consumers."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from logtally.operators.staging import conform_to_log_schema
from logtally.sources.days import PARTITION_COLUMN, Day, filter_by_days
from logtally.sources.tables import log_table


def export_logs(logs: DataFrame, folder: str) -> None:
    """Overwrite the export with all rows and the eight raw columns, without a shuffle."""
    conform_to_log_schema(logs).write.mode("overwrite").parquet(folder)


def export_logs_by_day(
    logs: DataFrame, folder: str, days: Collection[Day] | None = None
) -> None:
    """Export logs partitioned by UTC day. If ``days`` is given, overwrite only those partitions.

    ``DayPartitionedTable.append`` returns the days affected by a load. Other partitions are left
    unchanged, and are also pruned from the scan if ``logs`` comes from ``read_logs`` on a
    day-partitioned table. An interrupted refresh is safe to rerun.
    """
    export_table = log_table(logs.sparkSession, folder)
    if days is None:
        export_table.replace(conform_to_log_schema(logs))
    else:
        filtered_logs = filter_by_days(
            logs if PARTITION_COLUMN in logs.columns else conform_to_log_schema(logs),
            days,
        )
        export_table.overwrite_days(
            export_table.gather(conform_to_log_schema(filtered_logs)), days
        )
