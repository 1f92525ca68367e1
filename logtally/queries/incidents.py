"""Reports on failures and outages."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import incidents
from logtally.operators.cofailure import group_by_shared_failures
from logtally.operators.root_cause import rank_root_cause_candidates
from logtally.queries import shared_sql as sql
from logtally.sources.datasets import raw_logs


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous failure periods per service, with their request counts and wasted spend."""
    return incidents.find_failure_episodes(raw_logs(spark, data_dir))


INCIDENT_EPISODES_SQL = f"""
WITH failing AS (
    SELECT service_name, time_bucket(INTERVAL 10 MINUTE, event_time) AS bucket, count(*) AS n,
        count(*) FILTER (http_status >= 500) AS errors, sum({sql.WASTED_COST}) AS waste,
        max(response_ms) AS slowest
    FROM raw_logs WHERE event_time IS NOT NULL GROUP BY 1, 2 HAVING errors >= 3 AND 4 * errors >= n
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY service_name ORDER BY bucket) AS number FROM failing
)
SELECT service_name, min(bucket) AS episode_start, max(bucket) + INTERVAL 10 MINUTE AS episode_end,
    sum(n)::BIGINT AS requests, sum(errors)::BIGINT AS server_errors,
    coalesce(sum(waste), 0) AS wasted_cost_usd, max(slowest) AS max_latency_ms
FROM numbered GROUP BY service_name, bucket - to_minutes(10 * number)
"""


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a service's 4xx or 5xx rate is at least triple that of the prior 24 hours."""
    return incidents.find_error_spikes(raw_logs(spark, data_dir))


ERROR_SPIKES_SQL = """
WITH hours AS (
    SELECT service_name, date_trunc('hour', event_time) AS hour_start,
        unnest(['client', 'server']) AS error_class, count(*) AS requests,
        unnest([count(*) FILTER (http_status BETWEEN 400 AND 499),
            count(*) FILTER (http_status >= 500)]) AS errors
    FROM raw_logs WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT now.*, sum(was.requests)::BIGINT AS baseline_requests,
    sum(was.errors)::BIGINT AS baseline_errors
FROM hours now JOIN hours was ON now.service_name IS NOT DISTINCT FROM was.service_name
    AND now.error_class = was.error_class
    AND date_diff('hour', was.hour_start, now.hour_start) BETWEEN 1 AND 24
WHERE now.errors >= 3
GROUP BY 1, 2, 3, 4, 5
HAVING now.errors * baseline_requests >= 3 * baseline_errors * now.requests
"""


def service_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one hour in each service's logs."""
    return incidents.find_log_gaps(raw_logs(spark, data_dir))


SERVICE_SILENCES_SQL = """
SELECT service_name, event_time AS last_seen,
    lead(event_time) OVER (PARTITION BY service_name ORDER BY event_time) AS resumed_at,
    date_diff('microsecond', event_time, coalesce(resumed_at, max(event_time) OVER ())) / 1e6
        AS silent_seconds
FROM (SELECT DISTINCT service_name, event_time FROM raw_logs WHERE event_time IS NOT NULL)
QUALIFY silent_seconds > 3600
"""


def critical_request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five minutes before each critical request, for its service and all others."""
    return incidents.get_critical_request_context(raw_logs(spark, data_dir))


CRITICAL_REQUEST_CONTEXT_SQL = f"""
SELECT event_time, service_name, http_status, estimated_cost_usd,
    count(*) OVER own AS own_requests, count(failure) OVER own AS own_server_errors,
    max(response_ms) OVER own AS own_max_latency_ms,
    count(failure) OVER fleet - own_server_errors AS other_server_errors
FROM (SELECT *, if(http_status >= 500, 1, NULL) AS failure FROM {sql.with_cost_scores("raw_logs")})
WHERE event_time IS NOT NULL
WINDOW own AS (PARTITION BY service_name ORDER BY epoch_us(event_time)
        RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING),
    fleet AS (ORDER BY epoch_us(event_time) RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
QUALIFY z > 3 AND http_status >= 500
"""


def cofailure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services into connected components, linked by repeated failures in the same hours."""
    return group_by_shared_failures(raw_logs(spark, data_dir))


COFAILURE_GROUPS_SQL = """
WITH RECURSIVE failing AS (
    SELECT service_name, date_trunc('hour', event_time) AS hour_start
    FROM raw_logs WHERE service_name IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
    HAVING count(*) FILTER (http_status >= 500) >= greatest(3, count(*) / 4)
), links AS (
    SELECT a.service_name AS one, b.service_name AS other
    FROM failing a JOIN failing b USING (hour_start)
    WHERE a.service_name <> b.service_name GROUP BY 1, 2 HAVING count(*) >= 2
), reach(origin, reached) AS (
    SELECT service_name, service_name FROM failing
    UNION SELECT origin, other FROM reach JOIN links ON reached = one
)
SELECT origin AS service_name,
    (SELECT count(*) FROM failing WHERE failing.service_name = origin) AS failing_hours,
    (SELECT count(*) FROM links WHERE one = origin) AS linked_services,
    min(reached) AS group_name, count(*) AS group_size
FROM reach GROUP BY origin
"""


def incident_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the services in each multi-service incident by likelihood of being the root cause."""
    return rank_root_cause_candidates(raw_logs(spark, data_dir))
