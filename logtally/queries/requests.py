"""Reports with one row per request: the enriched logs and their individual metrics."""

from pyspark.sql import DataFrame, SparkSession

from logtally.functions import requests, scoring
from logtally.operators import enrichment
from logtally.operators.latency import with_service_percentiles
from logtally.operators.staging import stage
from logtally.plans.views import CORE_VIEW, register_live_views, STAGED_VIEW
from logtally.queries import shared_sql as sql
from logtally.schema import COST, LATENCY, RESOURCE_COLUMNS, SERVICE
from logtally.sources.datasets import read_legacy_logs, raw_logs, table_path

_REQUEST = ("event_time", SERVICE)
_UNIT_COST = "rolling_unit_cost_per_1k_req_usd"


def stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw and legacy logs under the staging schema and register them as a temp view."""
    staged = stage(raw_logs(spark, data_dir), read_legacy_logs(spark, data_dir))
    staged.createOrReplaceTempView(STAGED_VIEW)
    return staged


STAGE_LOGS_SQL = f"SELECT * FROM {sql.LOGS_WITH_LEGACY}"


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add wasted spend, unit cost, error and tail latency flags, cost z-score and health status."""
    return enrichment.enrich(raw_logs(spark, data_dir))


ENRICH_LOGS_SQL = f"""
SELECT event_time, service_name, log_level, http_status, response_ms, service_p95_ms,
    estimated_cost_usd, round({sql.WASTED_COST}, 6) + 0 AS wasted_cost_usd,
    round(1000 * estimated_cost_usd, 4) + 0 AS cost_per_1k_req_usd, {_UNIT_COST},
    http_status >= 400 AS is_error, http_status >= 500 AS is_server_error, is_latency_tail,
    cost_z_score, is_cost_anomaly, service_health_status
FROM {sql.with_health_labels("raw_logs")}
"""


def enrich_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the six-column legacy logs with p95, tail latency flag and cost z-score."""
    register_live_views(spark, table_path(data_dir, "legacy_logs"))
    return spark.table(CORE_VIEW)


ENRICH_CORE_SQL = f"SELECT {', '.join(enrichment.CORE_COLUMNS)} FROM {sql.with_health_labels('legacy_logs')}"


def service_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its service's exact p95 and p99 and flags for exceeding them."""
    return with_service_percentiles(
        raw_logs(spark, data_dir).select(*_REQUEST, LATENCY)
    )


SERVICE_PERCENTILES_SQL = f"""
SELECT event_time, service_name, response_ms, p95 AS service_p95_ms, p99 AS service_p99_ms,
    response_ms > p95 AS is_latency_tail, response_ms > p99 AS is_p99_tail
FROM {sql.with_percentiles("raw_logs")}
"""


def service_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's latency and its service's exact p95."""
    return service_percentiles(spark, data_dir).select(
        *_REQUEST, LATENCY, "service_p95_ms"
    )


SERVICE_P95_SQL = f"""
SELECT event_time, service_name, response_ms, service_p95_ms FROM ({SERVICE_PERCENTILES_SQL})
"""


def service_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's latency and its service's exact p99."""
    return service_percentiles(spark, data_dir).select(
        *_REQUEST, LATENCY, "service_p99_ms"
    )


SERVICE_P99_SQL = f"""
SELECT event_time, service_name, response_ms, service_p99_ms FROM ({SERVICE_PERCENTILES_SQL})
"""


def latency_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose latency exceeds their service's p95."""
    return service_percentiles(spark, data_dir).select(
        *_REQUEST, LATENCY, "is_latency_tail"
    )


LATENCY_TAIL_SQL = f"""
SELECT event_time, service_name, response_ms, is_latency_tail FROM ({SERVICE_PERCENTILES_SQL})
"""


def rolling_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling cost mean, stddev, sum and unit cost over a 50-request window per service."""
    stat_columns = (
        "frame_rows",
        "rolling_cost_mean",
        "rolling_cost_std",
        "rolling_cost_sum",
    )
    rolling_stats = _cost_scores(spark, data_dir, *stat_columns, _UNIT_COST)
    return rolling_stats.withColumnRenamed(
        "rolling_cost_sum", "rolling_50_req_cost_usd"
    )


def _cost_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return enrichment.score_costs(raw_logs(spark, data_dir)).select(
        *_REQUEST, COST, *columns
    )


def _cost_scores_sql(columns: str) -> str:
    return f"SELECT event_time, service_name, {COST}, {columns} FROM {sql.with_cost_scores('raw_logs')}"


ROLLING_COST_STATS_SQL = _cost_scores_sql(
    f"""frame_rows::INT AS frame_rows, frame_mean AS rolling_cost_mean,
    frame_std AS rolling_cost_std, frame_sum AS rolling_50_req_cost_usd, {_UNIT_COST}"""
)


def rolling_cost_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cost over each request's rolling window."""
    return _cost_scores(spark, data_dir, "rolling_cost_mean")


ROLLING_COST_MEAN_SQL = _cost_scores_sql("frame_mean AS rolling_cost_mean")


def rolling_cost_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of cost over each request's rolling window."""
    return _cost_scores(spark, data_dir, "rolling_cost_std")


ROLLING_COST_STD_SQL = _cost_scores_sql("frame_std AS rolling_cost_std")


def rolling_cost_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cost over each request's rolling window."""
    return _cost_scores(spark, data_dir, "rolling_cost_sum")


ROLLING_COST_SUM_SQL = _cost_scores_sql("frame_sum AS rolling_cost_sum")


def rolling_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per 1,000 requests over each request's rolling window."""
    return _cost_scores(spark, data_dir, _UNIT_COST)


ROLLING_UNIT_COST_SQL = _cost_scores_sql(_UNIT_COST)


def cost_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's cost z-score relative to its rolling window."""
    return _cost_scores(spark, data_dir, "cost_z_score")


COST_Z_SCORE_SQL = _cost_scores_sql("cost_z_score")


def cost_anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose cost is more than three standard deviations above the rolling mean."""
    return _cost_scores(spark, data_dir, "is_cost_anomaly")


COST_ANOMALY_FLAG_SQL = _cost_scores_sql("is_cost_anomaly")


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's cost z-score as NORMAL, WARNING or CRITICAL."""
    scores = _cost_scores(spark, data_dir, "cost_z_score")
    return scores.withColumn("severity", scoring.severity("cost_z_score"))


ANOMALY_SEVERITY_SQL = _cost_scores_sql("cost_z_score, severity")


def health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's health label and the three flags it is derived from."""
    flag_columns = ("is_server_error", "is_latency_tail", "is_cost_anomaly")
    return enrich_logs(spark, data_dir).select(
        *_REQUEST, *flag_columns, "service_health_status"
    )


HEALTH_STATUS_SQL = f"""
SELECT event_time, service_name, is_server_error, is_latency_tail, is_cost_anomaly,
    service_health_status
FROM ({ENRICH_LOGS_SQL})
"""


def request_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's cost at the standard rates."""
    cost = requests.request_cost().alias(COST)
    return raw_logs(spark, data_dir).select(*_REQUEST, LATENCY, *RESOURCE_COLUMNS, cost)


REQUEST_COST_SQL = f"""
SELECT event_time, service_name, response_ms, cpu_utilization, memory_utilization,
    round({sql.PRICE}, 6) AS estimated_cost_usd
FROM raw_logs
"""


def status_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's log level from its HTTP status."""
    level = requests.status_log_level().alias("log_level")
    return raw_logs(spark, data_dir).select(*_REQUEST, "http_status", level)


STATUS_LOG_LEVEL_SQL = f"""
SELECT event_time, service_name, http_status, {sql.LEVEL} AS log_level FROM raw_logs
"""


def error_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's error (status >= 400) and server error (status >= 500) flags."""
    flagged = enrichment.with_spend(raw_logs(spark, data_dir))
    return flagged.select(*_REQUEST, "http_status", "is_error", "is_server_error")


ERROR_FLAGS_SQL = """
SELECT event_time, service_name, http_status, http_status >= 400 AS is_error,
    http_status >= 500 AS is_server_error
FROM raw_logs
"""


def wasted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's wasted spend: its cost for a server error, otherwise zero."""
    spend = enrichment.with_spend(raw_logs(spark, data_dir))
    return spend.select(*_REQUEST, "http_status", COST, "wasted_cost_usd")


WASTED_SPEND_SQL = f"""
SELECT event_time, service_name, http_status, estimated_cost_usd,
    round({sql.WASTED_COST}, 6) + 0 AS wasted_cost_usd
FROM raw_logs
"""


def request_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each request's cost to a cost per 1,000 requests."""
    spend = enrichment.with_spend(raw_logs(spark, data_dir))
    return spend.select(*_REQUEST, COST, "cost_per_1k_req_usd")


REQUEST_UNIT_COST_SQL = """
SELECT event_time, service_name, estimated_cost_usd,
    round(1000 * estimated_cost_usd, 4) + 0 AS cost_per_1k_req_usd
FROM raw_logs
"""
