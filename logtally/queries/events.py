"""Reports on JSON event serialization, parsing and validation."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.audits import audit_feed
from logtally.operators.events import decode_messages, validate_messages
from logtally.plans.emit import emit_events
from logtally.queries import shared_sql as sql
from logtally.scale.parallel import ensure_min_parallelism
from logtally.schema import LOG_COLUMNS
from logtally.sources.datasets import read_log_payloads, raw_logs, table_path
from logtally.sources.json_lines import read_json_events, write_json_events
from logtally.sources.scratch import create_scratch_folder


def emit_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cost and log level to raw readings, validate them, and return the emitted JSON events."""
    scratch_dir = create_scratch_folder(spark, "events")
    readings_path = table_path(data_dir, "request_readings")
    emit_events(spark, readings_path, f"{scratch_dir}/events", f"{scratch_dir}/rejects")
    return read_json_events(spark, f"{scratch_dir}/events").select(*LOG_COLUMNS)


EMIT_LOG_EVENTS_SQL = f"""
SELECT coalesce(event_time, collected_at) AS event_time, service_name, {sql.LEVEL} AS log_level,
    http_status, response_ms, cpu_utilization, memory_utilization,
    round({sql.PRICE}, 6) AS estimated_cost_usd
FROM (
    SELECT * REPLACE (TRY_CAST(http_status AS INT) AS http_status) FROM request_readings
    WHERE regexp_full_match(http_status, ' *[0-9]{{1,9}} *')
)
WHERE service_name IS NOT NULL AND {sql.PRICE} IS NOT NULL
"""


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored logs as gzipped JSON Lines and return each line with its parsed values."""
    scratch_dir = create_scratch_folder(spark, "json")
    write_json_events(raw_logs(spark, data_dir), scratch_dir, gzip=True)
    return read_json_events(spark, scratch_dir)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into typed log columns, keeping any readable fields of malformed events."""
    decoded = decode_messages(
        ensure_min_parallelism(read_log_payloads(spark, data_dir))
    )
    return decoded.select("message_id", "is_object", *LOG_COLUMNS)


JSON_DECODE_SQL = f"""
SELECT message_id, is_object, sent_time AS event_time, {", ".join(LOG_COLUMNS[1:])}
FROM {sql.DECODED_MESSAGES}
"""


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the event schema, reporting the failing field and reason."""
    validated = validate_messages(
        ensure_min_parallelism(read_log_payloads(spark, data_dir))
    )
    return validated.select(
        "message_id", "is_valid", "reason", "bad_key", "event_time", "time_defaulted"
    )


VALIDATE_EVENTS_SQL = f"""
SELECT message_id, is_valid,
    CASE WHEN is_valid THEN NULL WHEN NOT is_object THEN 'not_object'
        WHEN NOT json_exists(body, '$.' || bad_key) THEN 'missing'
        WHEN json_type(body, '$.' || bad_key) = 'NULL' THEN 'null_value'
        ELSE 'bad_value' END AS reason,
    bad_key, event_time, if(is_valid, sent_time IS NULL, NULL) AS time_defaulted
FROM {sql.VALIDATED_MESSAGES}
"""


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics for rejected messages, missing timestamps and late events."""
    return audit_feed(ensure_min_parallelism(read_log_payloads(spark, data_dir)))


INGEST_HEALTH_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (NOT is_valid) AS rejected,
    count(*) FILTER (is_valid AND sent_time IS NULL) AS untimed,
    count(*) FILTER (lag > 60) AS late_events, {sql.percentile("lag", 0.95)} AS p95_lag_s,
    max(lag) AS max_lag_s
FROM (
    SELECT *, if(is_valid, date_diff('microsecond', sent_time, received_at) / 1e6, NULL) AS lag
    FROM {sql.VALIDATED_MESSAGES}
)
GROUP BY 1
"""
