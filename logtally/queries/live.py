"""Reports that run a streaming job over the stored feed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.enrichment import tail_limits
from logtally.queries import shared_sql as sql
from logtally.queries.anomalies import anomalies_sql
from logtally.queries.spend import metrics_sql
from logtally.sources.datasets import (
    read_log_batches,
    read_log_payloads,
    raw_logs,
    table_path,
)
from logtally.sources.scratch import create_scratch_folder
from logtally.sources.streams import message_stream, replay
from logtally.streaming.errors import ErrorAlerts, ErrorBursts
from logtally.streaming.metrics import DailyLatency, HourlySeries, LiveMetrics
from logtally.streaming.scores import ArrivalScores, CostAnomalies, TailLatencyFlags


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each service's request count, mean latency and spend."""
    job = LiveMetrics(spark, create_scratch_folder(spark, "live-metrics"))
    replay(read_log_payloads(spark, data_dir), "received_at", job.run)
    return job.current()


STREAM_LIVE_METRICS_SQL = metrics_sql(sql.VALID_EVENTS)


def stream_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the cost anomaly table, correcting earlier scores when late events change them."""
    job = CostAnomalies(spark, create_scratch_folder(spark, "anomalies"))
    replay(read_log_payloads(spark, data_dir), "received_at", job.run)
    return job.table.read()


STREAM_COST_ANOMALIES_SQL = anomalies_sql(sql.VALID_EVENTS)


def stream_arrival_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event once on arrival, flagging late events instead of scoring them."""
    job = ArrivalScores(spark, create_scratch_folder(spark, "scores"))
    replay(read_log_payloads(spark, data_dir), "received_at", job.run)
    return job.table.read().drop("received_at")


STREAM_ARRIVAL_SCORES_SQL = f"""
WITH arrivals AS MATERIALIZED (
    SELECT *, event_time < max(event_time) OVER (
        PARTITION BY service_name ORDER BY received_at, message_id) AS is_late
    FROM {sql.VALID_EVENTS}
)
SELECT message_id, arrivals.service_name, arrivals.event_time, arrivals.is_late, cost_z_score,
    is_cost_anomaly, severity, rolling_unit_cost_per_1k_req_usd
FROM arrivals
LEFT JOIN {sql.with_cost_scores("(FROM arrivals WHERE NOT is_late)", order="received_at, message_id")}
    USING (message_id)
"""


def stream_tail_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming events whose latency exceeds their service's historical p95."""
    job = TailLatencyFlags(
        spark,
        create_scratch_folder(spark, "tail"),
        tail_limits(raw_logs(spark, data_dir)),
    )
    job.run(message_stream(spark, table_path(data_dir, "log_payloads")))
    return job.table.read().drop("received_at")


STREAM_TAIL_AGAINST_HISTORY_SQL = f"""
SELECT message_id, service_name, response_ms, p95 AS baseline_p95_ms,
    response_ms > p95 AS is_latency_tail
FROM {sql.VALID_EVENTS} LEFT JOIN (
    SELECT service_name, {sql.percentile("response_ms", 0.95)} AS p95 FROM raw_logs GROUP BY 1
) USING (service_name)
"""


def stream_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly spend and latency table, then upsert metrics from new and late logs."""
    job = HourlySeries(spark, create_scratch_folder(spark, "series"))
    job.load_history(raw_logs(spark, data_dir))
    replay(read_log_batches(spark, data_dir), "flushed_at", job.run)
    return job.current()


STREAM_SERIES_UPSERT_SQL = f"""
SELECT service_name, date_trunc('hour', event_time) AS hour_start, count(*) AS requests,
    coalesce(sum(estimated_cost_usd), 0) AS total_cost_usd,
    coalesce(sum({sql.WASTED_COST}), 0) AS wasted_cost_usd, avg(response_ms) AS avg_latency_ms
FROM {sql.LOGS_WITH_BATCHES} GROUP BY ALL
"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute sliding windows where a service's server errors reach the threshold."""
    job = ErrorAlerts(spark, create_scratch_folder(spark, "alerts"))
    replay(read_log_payloads(spark, data_dir), "received_at", job.run)
    return job.table.read()


STREAM_ERROR_ALERTS_SQL = f"""
SELECT service_name, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS requests, count(*) FILTER (http_status >= 500) AS server_errors,
    sum({sql.WASTED_COST}) AS wasted_cost_usd
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM {sql.VALID_EVENTS}
)
GROUP BY 1, 2 HAVING server_errors >= 3 AND 4 * server_errors >= requests
"""


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each service's incoming server errors into bursts."""
    job = ErrorBursts(spark, create_scratch_folder(spark, "bursts"))
    replay(read_log_batches(spark, data_dir), "flushed_at", job.run)
    return job.table.read()


STREAM_ERROR_BURSTS_SQL = """
WITH errors AS (
    SELECT *,
        event_time - lag(event_time) OVER (PARTITION BY service_name ORDER BY event_time) AS gap
    FROM log_batches WHERE http_status >= 500 AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 120 SECOND)
        OVER (PARTITION BY service_name ORDER BY event_time) AS burst
    FROM errors
)
SELECT service_name, min(event_time) AS first_error, max(event_time) AS last_error,
    count(*) AS server_errors, coalesce(sum(estimated_cost_usd), 0) AS wasted_cost_usd
FROM numbered GROUP BY service_name, burst
"""


def stream_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each service's approximate daily p95 latency as logs arrive."""
    job = DailyLatency(spark, create_scratch_folder(spark, "latency"))
    replay(read_log_batches(spark, data_dir), "flushed_at", job.run)
    return job.current()
