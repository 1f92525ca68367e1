"""Reports on service health."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import health, releases
from logtally.operators.enrichment import enrich
from logtally.operators.restatement import compare_labels
from logtally.plans.dashboards import publish_dashboards
from logtally.queries import shared_sql as sql
from logtally.schema import REQUEST_ORDER
from logtally.sources.datasets import read_log_batches, raw_logs
from logtally.sources.scratch import create_scratch_folder


def service_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency, total and wasted spend, unit cost, error rate and anomalies per service."""
    return health.service_summary(raw_logs(spark, data_dir))


SERVICE_HEALTH_SUMMARY_SQL = f"""
SELECT service_name, n AS total_requests, round(mean_ms, 2) AS avg_latency_ms,
    service_p95_ms AS p95_latency_ms, round(most_ms, 2) AS max_latency_ms,
    round(spend, 6) AS total_cost_usd, round(waste, 6) AS wasted_cost_usd,
    round(spend / n * 1000, 4) AS unit_cost_per_1k_req_usd,
    round(failed * 1e2 / n, 2) AS server_error_rate_pct, cost_anomaly_count, critical_count
FROM (
    SELECT service_name, service_p95_ms, count(*) AS n, avg(response_ms) AS mean_ms,
        max(response_ms) AS most_ms, sum(estimated_cost_usd) AS spend,
        sum(round({sql.WASTED_COST}, 6)) AS waste, count(*) FILTER (http_status >= 500) AS failed,
        count(*) FILTER (z > 3) AS cost_anomaly_count,
        count(*) FILTER (z > 3 AND http_status >= 500) AS critical_count
    FROM {sql.with_health_labels("raw_logs")} GROUP BY ALL
)
"""


def health_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HEALTHY, WARNING and CRITICAL requests per service."""
    return health.count_health_labels(enrich(raw_logs(spark, data_dir)))


HEALTH_BREAKDOWN_SQL = f"""
SELECT service_name, service_health_status, count(*) AS requests
FROM {sql.with_health_labels("raw_logs")} GROUP BY ALL
"""


def approx_health_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per service and health label, using an approximate p95 latency."""
    return health.estimate_health_label_counts(raw_logs(spark, data_dir))


def error_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client and server errors per service to distinguish user errors from outages."""
    return health.summarize_errors_by_class(raw_logs(spark, data_dir))


ERROR_TRIAGE_SQL = """
SELECT service_name, count(*) AS total_requests,
    count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) - count(http_status) AS unknown_status,
    (client_errors + server_errors) * 1e2 / count(*) AS error_rate_pct
FROM raw_logs GROUP BY service_name
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard tables and return the service-by-day drill-down cube, with totals."""
    tables = publish_dashboards(
        raw_logs(spark, data_dir), create_scratch_folder(spark, "dashboards")
    )
    return tables["drill_down"].read()


DASHBOARD_REFRESH_SQL = f"""
SELECT ['service_day', 'service', 'day', 'all'][grouping(service_name, log_day) + 1] AS grain,
    service_name, log_day, count(*) AS requests,
    count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) FILTER (z > 3) AS cost_anomaly_count,
    count(*) FILTER (z > 3 AND http_status >= 500) AS critical_count,
    coalesce(sum(estimated_cost_usd), 0) AS total_cost_usd,
    coalesce(sum({sql.WASTED_COST}), 0) AS wasted_cost_usd,
    total_cost_usd / requests * 1000 AS unit_cost_per_1k_req_usd
FROM (SELECT *, event_time::DATE AS log_day FROM {sql.with_cost_scores("raw_logs")})
GROUP BY CUBE (service_name, log_day) HAVING count(*) > 0
"""


def late_log_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the health labels of stored requests with and without the pending log batches."""
    return compare_labels(raw_logs(spark, data_dir), read_log_batches(spark, data_dir))


_NUMBERED_ORDER = ", ".join((*REQUEST_ORDER, "number"))

LATE_LOG_RESTATEMENT_SQL = f"""
WITH published AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM raw_logs),
    restated AS (FROM published UNION ALL SELECT {sql.LOG_COLUMNS_SQL}, NULL FROM log_batches)
SELECT was.service_name, was.service_health_status AS health_before,
    now.service_health_status AS health_after, count(*) AS requests
FROM {sql.with_health_labels("published", _NUMBERED_ORDER)} was
JOIN {sql.with_health_labels("restated", _NUMBERED_ORDER)} now USING (number)
GROUP BY ALL
"""


def canary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each canary's latency, cost and errors with its base service over the same hours."""
    return releases.compare_canaries(raw_logs(spark, data_dir))


CANARY_COMPARISON_SQL = f"""
WITH logs AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start, if(http_status >= 500, 1, 0) AS failed
    FROM raw_logs WHERE response_ms + estimated_cost_usd IS NOT NULL
), usual AS (
    SELECT service_name, hour_start, avg(response_ms) AS ms, avg(estimated_cost_usd) AS cost,
        avg(failed) AS failure_rate
    FROM logs WHERE service_name <> '' GROUP BY ALL
)
SELECT logs.service_name AS canary_name, usual.service_name, count(*) AS requests,
    sum(response_ms) / nullif(sum(ms), 0) AS latency_ratio,
    sum(estimated_cost_usd) / nullif(sum(cost), 0) AS cost_ratio,
    sum(failed)::BIGINT AS server_errors, sum(failure_rate) AS expected_errors,
    if(requests >= 30, greatest(latency_ratio, cost_ratio) > 1.25
        OR server_errors > expected_errors + 3 * sqrt(expected_errors + 1), NULL) AS is_worse
FROM logs JOIN usual ON logs.hour_start = usual.hour_start
    AND regexp_extract(logs.service_name, '{releases.CANARY_NAME_PATTERN}', 1) = usual.service_name
GROUP BY 1, 2
"""


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's daily error budget burn rate for a 99% SLO over a 28-day window."""
    return releases.track_error_budget(raw_logs(spark, data_dir))


ERROR_BUDGET_BURN_SQL = """
WITH days AS (
    SELECT service_name, event_time::DATE AS log_day, count(*) AS requests,
        count(*) FILTER (http_status >= 500) AS server_errors
    FROM raw_logs WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT now.*, now.server_errors / now.requests / 1e-2 AS burn_rate,
    sum(was.server_errors) / sum(was.requests) / 1e-2 AS budget_used,
    budget_used > 1 AS objective_missed
FROM days now JOIN days was ON now.service_name IS NOT DISTINCT FROM was.service_name
    AND now.log_day - was.log_day BETWEEN 0 AND 27
GROUP BY 1, 2, 3, 4
"""
