"""Reports that stream the message feed into the log table and return the ingestion results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.health import aggregate_spend_by_label
from logtally.plans.quarantine import get_repair_history_table, replay_quarantine
from logtally.plans.warehouse import run_warehouse_pipeline
from logtally.queries import shared_sql as sql
from logtally.queries.spend import metrics_sql
from logtally.schema import COST, LOG_COLUMNS, SERVICE
from logtally.sources.datasets import read_log_payloads, raw_logs, table_path
from logtally.sources.scratch import create_scratch_folder, unique_scratch_name
from logtally.sources.streams import batched_stream, replay
from logtally.streaming.ingest import Ingestion, ingest, ingest_and_report


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid events into an empty log table and quarantine invalid messages."""
    feed_path = table_path(data_dir, "log_payloads")
    return ingest(spark, feed_path, create_scratch_folder(spark, "ingest")).logs.read()


STREAM_INGEST_SQL = f"SELECT {sql.LOG_COLUMNS_SQL} FROM {sql.VALID_EVENTS}"


def stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the message backlog in bounded micro-batches, including the final partial batch."""
    job = Ingestion(spark, create_scratch_folder(spark, "ingest"))
    job.run(
        batched_stream(read_log_payloads(spark, data_dir), "received_at", "message_id")
    )
    return job.logs.read()


STREAM_DRAIN_SQL = STREAM_INGEST_SQL


def stream_drain_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion after one micro-batch, restart it twice, and return each message's outcome."""
    backlog = batched_stream(
        read_log_payloads(spark, data_dir), "received_at", "message_id"
    )
    job = Ingestion(spark, create_scratch_folder(spark, "ingest"), traced=True)
    job.run(backlog, max_batches=1)
    job.run(backlog)
    job.run(backlog)

    outcome = F.lit("stored").alias("outcome")
    stored = job.logs.read().select("message_id", outcome, "event_time", SERVICE, COST)
    quarantined = job.quarantine.read().select(
        "message_id", F.lit("quarantined").alias("outcome")
    )
    return stored.unionByName(quarantined, allowMissingColumns=True)


STREAM_DRAIN_RESTART_SQL = f"""
SELECT message_id, if(event_time IS NULL, 'quarantined', 'stored') AS outcome, event_time,
    service_name, estimated_cost_usd
FROM log_payloads LEFT JOIN {sql.VALID_EVENTS} USING (message_id)
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with deduplication so that each event is stored and billed only once."""
    job = Ingestion(spark, create_scratch_folder(spark, "ingest"), deduplicate=True)
    replay(read_log_payloads(spark, data_dir), "received_at", job.run)
    return job.logs.read()


STREAM_DEDUP_EVENTS_SQL = (
    f"SELECT DISTINCT {sql.LOG_COLUMNS_SQL} FROM {sql.VALID_EVENTS}"
)


def ingest_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of historical logs; return service metrics, costliest first."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    Ingestion(spark, scratch_dir).logs.replace(raw_logs(spark, data_dir))
    return ingest_and_report(spark, table_path(data_dir, "log_payloads"), scratch_dir)


INGEST_WITH_SNAPSHOT_SQL = metrics_sql(f"(FROM raw_logs UNION ALL {STREAM_INGEST_SQL})")


def ingest_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse pipeline and return request counts and spend by service and health label."""
    feed_path = table_path(data_dir, "log_payloads")
    scratch_dir = create_scratch_folder(spark, "warehouse")
    view_name = unique_scratch_name("warehouse")
    return aggregate_spend_by_label(
        run_warehouse_pipeline(spark, feed_path, scratch_dir, name=view_name)
    )


INGEST_TO_WAREHOUSE_SQL = f"""
WITH valid AS MATERIALIZED {sql.VALID_EVENTS}
SELECT service_name, service_health_status, count(*) AS requests,
    sum(estimated_cost_usd) AS total_cost_usd, sum({sql.WASTED_COST}) AS wasted_cost_usd
FROM {sql.with_health_labels("valid")} GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, replay the quarantined messages twice, and return the recovered events."""
    ingestion = ingest(
        spark,
        table_path(data_dir, "log_payloads"),
        create_scratch_folder(spark, "ingest"),
    )
    replay_quarantine(ingestion)
    replay_quarantine(ingestion)
    repairs = get_repair_history_table(ingestion).read()
    return repairs.select("message_id", *LOG_COLUMNS, "level_filled", "cost_filled")


QUARANTINE_REPLAY_SQL = f"""
SELECT message_id, coalesce(sent_time, received_at) AS event_time, service_name,
    coalesce(log_level, {sql.LEVEL}) AS log_level, http_status, response_ms, cpu_utilization,
    memory_utilization, coalesce(estimated_cost_usd, round({sql.PRICE}, 6)) AS estimated_cost_usd,
    level_filled, cost_filled
FROM (
    SELECT *, (body ->> '$.log_level') IS NULL AS level_filled,
        (body ->> '$.estimated_cost_usd') IS NULL AS cost_filled
    FROM {sql.DECODED_MESSAGES}
)
WHERE (level_filled OR cost_filled)
    AND (level_filled OR log_level IS NOT NULL) AND (cost_filled OR estimated_cost_usd IS NOT NULL)
    AND (sent_time IS NOT NULL OR NOT json_exists(body, '$.timestamp'))
    AND service_name IS NOT NULL AND http_status IS NOT NULL AND {sql.PRICE} IS NOT NULL
"""
