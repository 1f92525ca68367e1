"""Roll up expired log partitions into daily totals so all-time metrics remain available."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import log_day
from logtally.functions.numeric import sum_or_zero
from logtally.functions.requests import is_server_error
from logtally.schema import (
    COST,
    DATE,
    DOUBLE,
    LATENCY,
    LONG,
    SERVICE,
    STRING,
    build_schema,
)
from logtally.sources.days import Day, collect_days
from logtally.sources.files import validate_no_overlap
from logtally.sources.scratch import scratch_scope
from logtally.sources.tables import DayPartitionedTable, Table
from logtally.sources.upserts import add_totals

_KEYS = (SERVICE, "log_day")
_TOTALS_SCHEMA = build_schema(
    service_name=STRING,
    log_day=DATE,
    requests=LONG,
    server_errors=LONG,
    total_cost_usd=DOUBLE,
    wasted_cost_usd=DOUBLE,
    timed_requests=LONG,
    total_latency_ms=DOUBLE,
)


@scratch_scope()
def expire_logs(table: DayPartitionedTable, totals_path: str, cutoff: date) -> set[Day]:
    """Roll up and delete rows before the UTC day ``cutoff``, and return the expired days.

    Only the expiring partitions are read. Rows with a null timestamp never expire, and
    late-arriving rows are added to the totals of previously expired days.

    Totals are staged first, under the ID of the change that then deletes the rows. They are merged
    exactly once, if and only if that change was committed. A run can therefore fail at any point
    without losing or double-counting rows, even if the table receives appends before the next run.
    """
    validate_no_overlap(table.spark, table.path, totals_path)
    totals = _get_totals_table(table, totals_path)
    staging_root = totals.folder / "_expiring"

    table.recover()
    staging_folder = staging_root.make_work_folder("expiry")
    staged_totals = Table(table.spark, staging_folder.uri, _TOTALS_SCHEMA)
    candidate_days = {day for day in table.days() if day and day < cutoff}
    staged_totals.replace(_aggregate_daily_totals(table.read(candidate_days)))
    expired_days = collect_days(staged_totals.read(), "log_day")
    if expired_days:
        table.rewrite_days(expired_days, lambda df: df.limit(0), staging_folder.name)

    for folder in staging_root.children():
        if table.has_taken(folder.name) and not totals.has_taken(folder.name):
            pending_totals = Table(table.spark, folder.uri, _TOTALS_SCHEMA)
            add_totals(totals, pending_totals.read(), _KEYS, folder.name)
    staging_folder.remove()
    return expired_days


def compute_all_time_totals(table: DayPartitionedTable, totals_path: str) -> DataFrame:
    """Return retained and expired row counts with combined errors, spend and latency per service and day."""
    retained = _aggregate_daily_totals(table.read()).withColumnRenamed(
        "requests", "kept_rows"
    )
    expired = (
        _get_totals_table(table, totals_path)
        .read()
        .withColumnRenamed("requests", "expired_rows")
    )
    sum_columns = (
        "kept_rows",
        "expired_rows",
        "server_errors",
        "total_cost_usd",
        "wasted_cost_usd",
    )
    avg_latency = F.try_divide(F.sum("total_latency_ms"), F.sum("timed_requests"))
    return (
        retained.unionByName(expired, allowMissingColumns=True)
        .fillna(0, ["kept_rows", "expired_rows"])
        .groupBy(*_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            avg_latency.alias("avg_latency_ms")
        )
    )


def _get_totals_table(table: DayPartitionedTable, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(table.spark, path, _TOTALS_SCHEMA, "log_day")


def _aggregate_daily_totals(logs: DataFrame) -> DataFrame:
    return logs.groupBy(SERVICE, log_day()).agg(
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("server_errors"),
        sum_or_zero(COST).alias("total_cost_usd"),
        sum_or_zero(COST, is_server_error()).alias("wasted_cost_usd"),
        F.count(LATENCY).alias("timed_requests"),
        sum_or_zero(LATENCY).alias("total_latency_ms"),
    )
