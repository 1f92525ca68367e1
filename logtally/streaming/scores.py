"""Streaming jobs that score requests for cost and latency anomalies.

A stateful function keyed by service would have to sort all of a hot key's rows in a single task.
These jobs use the batch operators instead, which split skewed services across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logtally.functions.clock import log_day
from logtally.functions.scoring import is_latency_tail, severity
from logtally.operators.anomalies import list_anomalies
from logtally.operators.enrichment import (
    TAIL_LIMIT,
    with_cost_baseline,
    with_cost_scores,
)
from logtally.operators.events import valid_events
from logtally.operators.restatement import (
    HOURLY_COUNT_SCHEMA,
    count_hourly_requests,
    find_restatement_scope,
)
from logtally.operators.staging import stage
from logtally.rules import Thresholds
from logtally.scale.joins import LookupTable
from logtally.scale.parallel import cached, ensure_min_parallelism, run_concurrently
from logtally.scale.windows import with_preceding_max
from logtally.schema import (
    ANOMALY_SCHEMA,
    BOOLEAN,
    COST,
    DATE,
    DOUBLE,
    LONG,
    SERVICE,
    STAGED_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from logtally.sources.scratch import materialize
from logtally.sources.tables import DayPartitionedTable, SubpartitionedTable, Table
from logtally.sources.upserts import add_totals, merge_partitions
from logtally.streaming.runner import MicroBatch, StreamJob

_MONTHLY_COUNTS_SCHEMA = build_schema(
    service_name=STRING,
    month=DATE,
    days=ArrayType(build_schema(log_day=DATE, requests=LONG)),
)
_ARRIVAL_SCHEMA = build_schema(
    message_id=LONG, received_at=TIMESTAMP_NTZ, service_name=STRING
)
# The last two columns are tie-breakers for messages without an ID.
_ARRIVAL_ORDER = ("batch", "received_at", "message_id", "event_time", COST)
_FRAME_SCHEMA = build_schema(
    *_ARRIVAL_SCHEMA, batch=LONG, event_time=TIMESTAMP_NTZ, estimated_cost_usd=DOUBLE
)
_SCORE_SCHEMA = build_schema(
    *_ARRIVAL_SCHEMA,
    event_time=TIMESTAMP_NTZ,
    is_late=BOOLEAN,
    cost_z_score=DOUBLE,
    is_cost_anomaly=BOOLEAN,
    severity=STRING,
    rolling_unit_cost_per_1k_req_usd=DOUBLE,
)
_TAIL_SCHEMA = build_schema(
    *_ARRIVAL_SCHEMA,
    response_ms=DOUBLE,
    baseline_p95_ms=DOUBLE,
    is_latency_tail=BOOLEAN,
)


@dataclass(frozen=True)
class CostAnomalies(StreamJob):
    """Incrementally maintains the anomaly table to match a batch run over all events so far.

    Late events are scored in event-time order. Each batch rescores only the affected hours, which
    can insert, update or retract anomalies. It first finds the affected days from the daily counts
    of the services in the batch, then the affected hours from the hourly counts for those days.
    """

    thresholds: Thresholds = Thresholds()

    @property
    def events(self) -> SubpartitionedTable:
        path = f"{self.folder}/events"
        return SubpartitionedTable(
            self.spark, path, STAGED_SCHEMA, part="hour(event_time)"
        )

    @property
    def hourly_counts(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/counts", HOURLY_COUNT_SCHEMA, "hour_start"
        )

    @property
    def calendar(self) -> DayPartitionedTable:
        """Daily request counts, nested in one row per service and month."""
        return DayPartitionedTable(
            self.spark, f"{self.folder}/calendar", _MONTHLY_COUNTS_SCHEMA, "month"
        )

    @property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/anomalies", ANOMALY_SCHEMA
        )

    def commit(self, batch: MicroBatch) -> None:
        new_events_df = materialize(
            stage(valid_events(ensure_min_parallelism(batch.rows)))
        )
        new_hourly_df = count_hourly_requests(new_events_df)
        change_id = batch.change_id
        new_daily_df = new_hourly_df.select(SERVICE, log_day("hour_start"), "requests")
        service_lookup, *_ = run_concurrently(
            self.spark,
            lambda: LookupTable(new_events_df.select(SERVICE).distinct(), [SERVICE]),
            lambda: self.events.append(new_events_df, change_id),
            lambda: add_totals(
                self.hourly_counts, new_hourly_df, [SERVICE, "hour_start"], change_id
            ),
            lambda: merge_partitions(
                self.calendar, _nest_by_month(new_daily_df), _merge_months, change_id
            ),
        )

        daily_df = _explode_days(service_lookup.join(self.calendar.read(), "semi"))
        coarse_scope = find_restatement_scope(
            *map(_daily_to_hourly_counts, (daily_df, new_daily_df)), self.thresholds
        )
        hourly_df = service_lookup.join(
            self.hourly_counts.read(coarse_scope.needed_days), "semi"
        )
        scope = find_restatement_scope(hourly_df, new_hourly_df, self.thresholds)
        required_hours_df = scope.hours.table.withColumnRenamed(
            "hour_start", "event_time"
        )

        def restate_anomalies(existing_df: DataFrame) -> DataFrame:
            scored_df = scope.rescore(
                self.events.read_parts(self.events.parts_of(required_hours_df))
            )
            return scope.undisturbed(existing_df).union(
                list_anomalies(scored_df, self.thresholds)
            )

        self.table.rewrite_days(scope.stale_days, restate_anomalies, change_id)


@dataclass(frozen=True)
class ArrivalScores(StreamJob):
    """Scores each event on arrival against its service's recent costs. Scores are never updated.

    Within a batch, messages are ordered by ``received_at`` and ``message_id``. An event is late if
    a newer one from the same service arrived first. Late events are not scored or used in baselines.
    """

    thresholds: Thresholds = Thresholds()

    @property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/scores", _SCORE_SCHEMA, "received_at"
        )

    def commit(self, batch: MicroBatch) -> None:
        window_size = self.thresholds.frame_rows
        events_df = self._mark_late(batch)
        on_time_df = events_df.filter(~F.col("is_late"))

        def write_scores() -> None:
            baseline_df = with_cost_baseline(on_time_df, window_size, _ARRIVAL_ORDER)
            scored_df = with_cost_scores(baseline_df, self.thresholds)
            scored_df = scored_df.withColumn(
                "severity", severity("cost_z_score", self.thresholds)
            )
            result_df = scored_df.unionByName(
                events_df.filter("is_late"), allowMissingColumns=True
            )
            self.table.append(
                result_df.filter(F.col("batch") == batch.number), batch.change_id
            )

        def write_window_state() -> None:
            # Spark applies this top-N limit within each input partition before the shuffle.
            sort_cols = map(F.desc_nulls_first, _ARRIVAL_ORDER)
            recency_rank = F.row_number().over(
                Window.partitionBy(SERVICE).orderBy(*sort_cols)
            )
            latest_df = on_time_df.withColumn("age", recency_rank).filter(
                F.col("age") < window_size
            )
            self._frames_after(batch.number).replace(latest_df)

        run_concurrently(self.spark, write_scores, write_window_state)

    def _mark_late(self, batch: MicroBatch) -> DataFrame:
        """Union the stored window state with the batch's events and add an ``is_late`` flag."""
        events_df = valid_events(ensure_min_parallelism(batch.rows)).withColumn(
            "batch", F.lit(batch.number)
        )
        state_df = self._frames_after(batch.number - 1).read()
        with cached(state_df.union(events_df.select(*state_df.columns))) as combined_df:
            running_max_df = with_preceding_max(
                combined_df, [SERVICE], _ARRIVAL_ORDER, "event_time", "latest"
            )
            is_late = F.coalesce(F.col("event_time") < F.col("latest"), F.lit(False))
            return materialize(
                running_max_df.withColumn("is_late", is_late).drop("latest")
            )

    def _frames_after(self, batch_id: int) -> Table:
        """Return the window state table after a batch. Two tables alternate to allow replays."""
        return Table(self.spark, f"{self.folder}/frames-{batch_id % 2}", _FRAME_SCHEMA)


@dataclass(frozen=True)
class TailLatencyFlags(StreamJob):
    """Flags incoming requests whose latency exceeds their service's historical p95.

    ``limits`` is a static lookup, computed from historical logs by ``enrichment.tail_limits``.
    """

    limits: LookupTable

    @property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/flags", _TAIL_SCHEMA, "received_at"
        )

    def commit(self, batch: MicroBatch) -> None:
        threshold = F.col(TAIL_LIMIT)
        flag_cols = {
            "baseline_p95_ms": threshold,
            "is_latency_tail": is_latency_tail(threshold),
        }
        flagged_df = self.limits.join(
            valid_events(ensure_min_parallelism(batch.rows))
        ).withColumns(flag_cols)
        self.table.append(flagged_df, batch.change_id)


def _nest_by_month(days: DataFrame) -> DataFrame:
    days = days.groupBy(SERVICE, "log_day").agg(F.sum("requests").alias("requests"))
    by_month = days.groupBy(SERVICE, F.trunc("log_day", "month").alias("month"))
    return by_month.agg(F.collect_list(F.struct("log_day", "requests")).alias("days"))


def _explode_days(months: DataFrame) -> DataFrame:
    return months.select(SERVICE, F.inline("days"))


def _merge_months(months: DataFrame) -> DataFrame:
    return _nest_by_month(_explode_days(months))


def _daily_to_hourly_counts(days: DataFrame) -> DataFrame:
    """Convert daily counts to hourly counts by assigning all requests to the day's first hour."""
    return days.withColumn("hour_start", F.col("log_day").cast(TIMESTAMP_NTZ))
