"""Reports on spend."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import spend
from logtally.queries import shared_sql as sql
from logtally.sources.datasets import raw_logs


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's request count, mean latency and spend from the raw logs."""
    return spend.compute_service_metrics(raw_logs(spark, data_dir))


def metrics_sql(logs: str) -> str:
    """Build a query for per-service metrics and cost rank over the ``logs`` relation."""
    return f"""
    SELECT service_name, n AS total_requests, round(mean_ms, 2) AS avg_latency_ms,
        round(spend, 6) AS total_cost_usd,
        rank() OVER (ORDER BY round(spend, 6) DESC NULLS LAST) AS cost_rank
    FROM (
        SELECT service_name, count(*) AS n, avg(response_ms) AS mean_ms,
            sum(estimated_cost_usd) AS spend
        FROM {logs} GROUP BY ALL
    )
    """


LIVE_METRICS_SQL = f"SELECT * EXCLUDE (cost_rank) FROM ({metrics_sql('raw_logs')})"


def costliest_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-service metrics sorted by total cost in descending order."""
    return spend.sort_by_cost_desc(live_metrics(spark, data_dir))


COSTLIEST_SERVICES_SQL = f"{LIVE_METRICS_SQL} ORDER BY cost_rank, service_name"


def spend_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total spend, wasted spend and cost per 1,000 requests across all services."""
    return spend.summarize_fleet(raw_logs(spark, data_dir))


SPEND_OVERVIEW_SQL = f"""
SELECT n AS total_requests, round(spend, 6) AS total_cost_usd, round(waste, 6) AS wasted_cost_usd,
    round(spend / n * 1000, 4) AS unit_cost_per_1k_req_usd
FROM (
    SELECT count(*) AS n, sum(estimated_cost_usd) AS spend, sum(round({sql.WASTED_COST}, 6)) AS waste
    FROM raw_logs
)
"""


def cost_latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's hourly spend and mean latency."""
    return spend.build_hourly_series(raw_logs(spark, data_dir))


COST_LATENCY_SERIES_SQL = """
SELECT service_name, date_trunc('hour', event_time) AS hour_start, count(*) AS requests,
    sum(estimated_cost_usd) AS total_cost_usd, avg(response_ms) AS avg_latency_ms
FROM raw_logs GROUP BY ALL
"""


def cost_latency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's Pearson correlation of cost and latency, per request and per hour."""
    return spend.correlate_cost_with_latency(raw_logs(spark, data_dir))


_PEARSON = "if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)"

COST_LATENCY_CORRELATION_SQL = f"""
WITH pairs AS (
    SELECT service_name, event_time, response_ms AS x, estimated_cost_usd AS y FROM raw_logs
    WHERE x IS NOT NULL AND y IS NOT NULL
), hours AS (
    SELECT service_name, avg(x) AS x, sum(y) AS y FROM pairs WHERE event_time IS NOT NULL
    GROUP BY service_name, date_trunc('hour', event_time)
)
SELECT a.service_name, a.n AS paired_requests, a.r AS request_correlation,
    coalesce(b.n, 0) AS active_hours, b.r AS hourly_correlation
FROM (SELECT service_name, count(*) AS n, {_PEARSON} AS r FROM pairs GROUP BY 1) a
LEFT JOIN (SELECT service_name, count(*) AS n, {_PEARSON} AS r FROM hours GROUP BY 1) b
    ON a.service_name IS NOT DISTINCT FROM b.service_name
"""


def cost_driver_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down spend into CPU, memory and latency costs by service, day and server error flag."""
    return spend.split_cost_by_resource(raw_logs(spark, data_dir))


COST_DRIVER_BREAKDOWN_SQL = f"""
SELECT service_name, event_time::DATE AS log_day, http_status >= 500 AS is_server_error,
    count(*) AS requests, sum(cpu_utilization) * 5e-6 AS cpu_cost_usd,
    sum(memory_utilization) * 2e-6 AS memory_cost_usd, sum(response_ms) * 1e-6 AS latency_cost_usd,
    sum(estimated_cost_usd) AS stored_cost_usd
FROM raw_logs WHERE event_time IS NOT NULL AND {sql.PRICE} IS NOT NULL GROUP BY ALL
"""


def weekly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each service's week-over-week spend change to request volume and unit cost."""
    return spend.explain_weekly_change(raw_logs(spark, data_dir))


WEEKLY_SPEND_CHANGE_SQL = """
WITH weeks AS (
    SELECT service_name, date_trunc('week', event_time)::DATE AS week_start, count(*) AS requests,
        coalesce(sum(estimated_cost_usd), 0) AS total_cost_usd
    FROM raw_logs WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT now.*, now.total_cost_usd / now.requests * 1000 AS unit_cost_per_1k_req_usd,
    was.requests AS prior_requests, was.total_cost_usd AS prior_cost_usd,
    now.requests * was.total_cost_usd / was.requests AS cost_at_prior_unit_usd
FROM weeks now LEFT JOIN weeks was
    ON now.service_name IS NOT DISTINCT FROM was.service_name
    AND now.week_start = was.week_start + 7
"""


def rogue_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three services per day by spend wasted on server errors."""
    return spend.rank_services_by_wasted_spend(raw_logs(spark, data_dir))


ROGUE_SERVICES_SQL = """
SELECT log_day,
    row_number() OVER (PARTITION BY log_day ORDER BY waste DESC, service_name)::INT AS waste_rank,
    service_name, server_errors, waste AS wasted_cost_usd,
    waste / sum(waste) OVER (PARTITION BY log_day) AS share_of_day
FROM (
    SELECT event_time::DATE AS log_day, service_name, count(*) AS server_errors,
        round(sum(estimated_cost_usd), 6) AS waste
    FROM raw_logs WHERE event_time IS NOT NULL AND http_status >= 500 GROUP BY ALL
)
WHERE waste > 0 QUALIFY waste_rank <= 3
"""
