"""Streaming per-service metrics: running totals, hourly series and daily latency estimates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import hour_start, log_day
from logtally.functions.numeric import all_not_null, sum_or_zero
from logtally.functions.requests import is_server_error
from logtally.operators.events import valid_events
from logtally.operators.spend import compute_service_metrics, with_cost_rank
from logtally.scale import sketches
from logtally.schema import (
    BINARY,
    COST,
    DATE,
    DOUBLE,
    LATENCY,
    LONG,
    SERVICE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from logtally.sources.tables import DayPartitionedTable, Table
from logtally.sources.upserts import add_totals, merge_partitions
from logtally.streaming.runner import MicroBatch, StreamJob

_METRICS_SCHEMA = build_schema(
    service_name=STRING,
    total_requests=LONG,
    avg_latency_ms=DOUBLE,
    total_cost_usd=DOUBLE,
)
_HOURLY_SCHEMA = build_schema(
    service_name=STRING,
    hour_start=TIMESTAMP_NTZ,
    requests=LONG,
    total_cost_usd=DOUBLE,
    wasted_cost_usd=DOUBLE,
    timed_requests=LONG,
    total_latency_ms=DOUBLE,
)
_ESTIMATE_SCHEMA = build_schema(
    service_name=STRING,
    log_day=DATE,
    requests=LONG,
    max_latency_ms=DOUBLE,
    p95_estimate_ms=DOUBLE,
    sketch=BINARY,
)


class LiveMetrics(StreamJob):
    """Maintains each service's running request count, mean latency and total cost."""

    output_mode = "complete"

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.folder}/metrics", _METRICS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_service_metrics(valid_events(stream_df))

    def commit(self, batch: MicroBatch) -> None:
        self.table.replace(batch.rows)

    def current(self) -> DataFrame:
        """Return the metrics as of the last batch, ranked by cost."""
        return with_cost_rank(self.table.read())


class HourlySeries(StreamJob):
    """Maintains hourly cost and latency per service from a stream of log rows.

    The table stores only sums and counts, so late rows can be added to their hour at any time.
    """

    @property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/hours", _HOURLY_SCHEMA, "hour_start"
        )

    def load_history(self, logs_df: DataFrame) -> None:
        """Backfill the table from historical logs. Call this before the stream's first run."""
        self.table.replace(_hourly_totals(logs_df))

    def commit(self, batch: MicroBatch) -> None:
        add_totals(
            self.table,
            _hourly_totals(batch.rows),
            [SERVICE, "hour_start"],
            batch.change_id,
        )

    def current(self) -> DataFrame:
        """Return the hourly series as of the last batch."""
        avg_latency = F.try_divide("total_latency_ms", "timed_requests")
        series_df = self.table.read().withColumn("avg_latency_ms", avg_latency)
        return series_df.drop("total_latency_ms", "timed_requests")


@dataclass(frozen=True)
class DailyLatency(StreamJob):
    """Maintains an approximate daily p95 latency per service without storing raw latencies.

    The table stores one KLL sketch per service and day. Each batch rewrites only the affected days.
    """

    # Large enough for a rank error well below 1%; see :mod:`logtally.scale.sketches`.
    sketch_size: int = 2000

    @property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/estimates", _ESTIMATE_SCHEMA, "log_day"
        )

    def commit(self, batch: MicroBatch) -> None:
        keys = [SERVICE, "log_day"]

        def merge_sketches(df: DataFrame) -> DataFrame:
            merged_sketch = F.kll_merge_agg_double(sketches.SKETCH)
            return df.groupBy(*keys).agg(
                sketches.value_count(merged_sketch).alias("requests"),
                F.max("max_latency_ms").alias("max_latency_ms"),
                sketches.quantile(0.95, merged_sketch).alias("p95_estimate_ms"),
                merged_sketch.alias(sketches.SKETCH),
            )

        valid_df = batch.rows.filter(all_not_null("event_time", LATENCY))
        sketches_df = valid_df.groupBy(SERVICE, log_day()).agg(
            F.max(LATENCY).alias("max_latency_ms"),
            F.kll_sketch_agg_double(LATENCY, self.sketch_size).alias(sketches.SKETCH),
        )
        merge_partitions(self.table, sketches_df, merge_sketches, batch.change_id)

    def current(self) -> DataFrame:
        """Return the latency estimates as of the last batch."""
        return self.table.read().drop(sketches.SKETCH)


def _hourly_totals(logs_df: DataFrame) -> DataFrame:
    return logs_df.groupBy(SERVICE, hour_start()).agg(
        F.count("*").alias("requests"),
        sum_or_zero(COST).alias("total_cost_usd"),
        sum_or_zero(COST, is_server_error()).alias("wasted_cost_usd"),
        F.count(LATENCY).alias("timed_requests"),
        sum_or_zero(LATENCY).alias("total_latency_ms"),
    )
