"""Streaming jobs for server error alerts and burst detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import MINUTE, log_day, interval_seconds
from logtally.functions.numeric import sum_or_zero
from logtally.functions.requests import is_failing, is_server_error
from logtally.operators.events import valid_events
from logtally.operators.incidents import (
    error_counts,
    build_partial_error_bursts,
    merge_bursts,
)
from logtally.rules import FailureRule
from logtally.scale.parallel import ensure_min_parallelism
from logtally.schema import (
    COST,
    DOUBLE,
    LONG,
    SERVICE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from logtally.sources.days import decode_days, collect_days, distinct_days
from logtally.sources.scratch import materialize_with_metrics
from logtally.sources.tables import DayPartitionedTable
from logtally.sources.upserts import add_totals
from logtally.streaming.runner import MicroBatch, StreamJob

_WINDOW_KEYS = (SERVICE, "window_start", "window_end")
_WINDOW_SCHEMA = build_schema(
    service_name=STRING,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    requests=LONG,
    server_errors=LONG,
    wasted_cost_usd=DOUBLE,
)
_BURST_SCHEMA = build_schema(
    service_name=STRING,
    first_error=TIMESTAMP_NTZ,
    last_error=TIMESTAMP_NTZ,
    server_errors=LONG,
    wasted_cost_usd=DOUBLE,
)


@dataclass(frozen=True)
class ErrorAlerts(StreamJob):
    """Writes an alert for each sliding window in which a service is failing.

    Counts are retained for all windows, so late data can create, update or retract an alert.
    """

    length: str = "10 minutes"
    slide: str = "5 minutes"
    rule: FailureRule = FailureRule()

    @property
    def windows(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/windows", _WINDOW_SCHEMA, "window_start"
        )

    @property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/alerts", _WINDOW_SCHEMA, "window_start"
        )

    def commit(self, batch: MicroBatch) -> None:
        counts_df = (
            valid_events(ensure_min_parallelism(batch.rows))
            .groupBy(SERVICE, F.window("event_time", self.length, self.slide))
            .agg(
                *error_counts(),
                sum_or_zero(COST, is_server_error()).alias("wasted_cost_usd"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )
        affected_days = add_totals(
            self.windows, counts_df, _WINDOW_KEYS, batch.change_id
        )
        self.table.overwrite_days(
            self.windows.read(affected_days).filter(is_failing(self.rule)),
            affected_days,
        )


@dataclass(frozen=True)
class ErrorBursts(StreamJob):
    """Sessionizes each service's server errors into bursts, including bursts that are still open.

    Consecutive errors at most ``gap`` seconds apart belong to the same burst. Errors are ordered
    by event time, so a late error can merge two existing bursts.
    """

    gap: int = 2 * MINUTE

    @property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/bursts", _BURST_SCHEMA, "last_error"
        )

    def commit(self, batch: MicroBatch) -> None:
        partial_bursts_df, metrics = materialize_with_metrics(
            build_partial_error_bursts(batch.rows, self.gap),
            earliest=distinct_days(F.col("first_error") - interval_seconds(self.gap)),
            ends=distinct_days("last_error"),
            latest=distinct_days(F.col("last_error") + interval_seconds(self.gap)),
        )
        if not metrics["ends"]:
            return

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            return merge_bursts(existing_df.unionByName(partial_bursts_df), self.gap)

        # Bursts are partitioned by end day. Only those within `gap` of the batch's range can change.
        self.table.recover()
        first_day = min(decode_days(metrics["earliest"]))
        candidates_df = self.table.read(
            {day for day in self.table.days() if day >= first_day}
        )
        overlapping_df = candidates_df.filter(
            F.unix_date(log_day("first_error")) <= max(metrics["latest"])
        )
        affected_days = collect_days(overlapping_df, "last_error") | decode_days(
            metrics["ends"]
        )
        self.table.rewrite_days(affected_days, merge_batch, batch.change_id)
