"""Reports on latency."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import latency
from logtally.operators.enrichment import tail_limits
from logtally.queries import shared_sql as sql
from logtally.sources.datasets import raw_logs
from logtally.sources.scratch import create_scratch_folder
from logtally.sources.tables import Table


def slowest_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count and mean, p95 and max latency per service, sorted by p95 descending."""
    return latency.sort_by_p95_desc(latency.profile_latency(raw_logs(spark, data_dir)))


SLOWEST_SERVICES_SQL = f"""
SELECT service_name, n AS total_requests, round(mean_ms, 2) AS avg_latency_ms,
    round(p95, 2) AS p95_latency_ms, round(most_ms, 2) AS max_latency_ms
FROM (
    SELECT service_name, p95, count(*) AS n, avg(response_ms) AS mean_ms,
        max(response_ms) AS most_ms
    FROM {sql.with_percentiles("raw_logs")} GROUP BY ALL
)
"""


def latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's latency profile and p95 rank, slowest first."""
    profile = latency.profile_latency(raw_logs(spark, data_dir))
    return latency.sort_by_p95_desc(latency.with_latency_rank(profile))


LATENCY_PROFILE_SQL = f"""
SELECT *, rank() OVER (ORDER BY p95_latency_ms DESC NULLS LAST) AS latency_rank
FROM ({SLOWEST_SERVICES_SQL})
"""


def latency_tail_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each service's share of tail-latency requests is within the expected range."""
    logs = raw_logs(spark, data_dir)
    return latency.compute_tail_ratios(logs, tail_limits(logs))


LATENCY_TAIL_SHARE_SQL = f"""
SELECT service_name, count(response_ms) AS timed_requests,
    count(*) FILTER (response_ms > p95) AS tail_requests,
    tail_requests / nullif(timed_requests, 0) AS tail_share,
    tail_share BETWEEN 0.01 AND 0.10 AS plausible
FROM {sql.with_percentiles("raw_logs")} GROUP BY service_name
"""


def latency_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's daily p95 latency with its p95 over the previous seven days."""
    return latency.detect_latency_degradation(raw_logs(spark, data_dir))


LATENCY_DEGRADATION_SQL = f"""
WITH timed AS (
    SELECT service_name, event_time::DATE AS log_day, response_ms FROM raw_logs
    WHERE event_time IS NOT NULL AND response_ms IS NOT NULL
), days AS (
    SELECT service_name, log_day, count(*) AS requests,
        {sql.percentile("response_ms", 0.95)} AS p95_latency_ms
    FROM timed GROUP BY service_name, log_day
)
SELECT *, if(least(requests, baseline_requests) >= 20, p95_latency_ms > 1.5 * baseline_p95_ms, NULL)
    AS is_degraded
FROM (
    SELECT days.*, count(response_ms) AS baseline_requests,
        {sql.percentile("response_ms", 0.95)} AS baseline_p95_ms
    FROM days LEFT JOIN timed ON days.service_name IS NOT DISTINCT FROM timed.service_name
        AND days.log_day - timed.log_day BETWEEN 1 AND 7
    GROUP BY 1, 2, 3, 4
)
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median, p95 and p99 latency per service and overall in a single scan."""
    return latency.estimate_percentiles(raw_logs(spark, data_dir))


def latency_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a latency sketch per service and day, then roll them up into weekly percentiles."""
    sketches = latency.build_daily_sketches(raw_logs(spark, data_dir))
    sketch_table = Table(
        spark, create_scratch_folder(spark, "latency-summaries"), sketches.schema
    )
    sketch_table.replace(sketches)
    return latency.estimate_weekly_percentiles(sketch_table.read())
