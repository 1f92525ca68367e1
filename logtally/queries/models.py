"""Reports based on statistical and machine learning models fitted to the logs."""

from pyspark.sql import DataFrame, SparkSession

from logtally.models.change_points import find_cost_shifts
from logtally.models.clipping import clip_costs
from logtally.models.clusters import cluster_requests
from logtally.models.early_warning import backtest_warnings
from logtally.models.forecast import backtest_spend
from logtally.models.outliers import fit_service_gaussians, with_outlier_scores
from logtally.models.rates import fit_rates
from logtally.models.seasonality import find_seasonal_anomalies
from logtally.schema import COST
from logtally.sources.datasets import read_log_batches, raw_logs


def clipped_cost_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's baseline request cost using iterative three-sigma clipping."""
    return clip_costs(raw_logs(spark, data_dir))


def cost_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days with a sustained shift in a service's typical request cost."""
    return find_cost_shifts(raw_logs(spark, data_dir))


def cost_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's effective cost per unit of CPU, memory and latency."""
    return fit_rates(raw_logs(spark, data_dir))


def failure_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each service's failure probability over the last week with a ten-minute horizon."""
    return backtest_warnings(raw_logs(spark, data_dir))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's forecast and actual daily spend for the last week."""
    return backtest_spend(raw_logs(spark, data_dir))


def seasonal_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in the last week with spend far above the hour-of-day baseline."""
    return find_seasonal_anomalies(raw_logs(spark, data_dir))


SEASONAL_SPEND_ANOMALIES_SQL = """
WITH busy AS (
    SELECT service_name, date_trunc('hour', event_time) AS hour_start,
        round(sum(estimated_cost_usd), 6) AS spend
    FROM raw_logs WHERE event_time IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT service_name, cutoff, unnest(range(first_day, cutoff + 7, INTERVAL 1 HOUR)) AS hour_start
    FROM (
        SELECT service_name, min(hour_start)::DATE AS first_day,
            (SELECT max(hour_start)::DATE - 6 FROM busy) AS cutoff
        FROM busy GROUP BY service_name
    ) WHERE cutoff - first_day >= 7
), hours AS (
    SELECT calendar.*, coalesce(spend, 0) AS total_cost_usd,
        if(calendar.hour_start < cutoff, total_cost_usd, NULL) AS learnt
    FROM calendar LEFT JOIN busy ON calendar.service_name IS NOT DISTINCT FROM busy.service_name
        AND calendar.hour_start = busy.hour_start
)
SELECT service_name, hour_start, total_cost_usd, avg(learnt) OVER alike AS expected_cost_usd,
    (total_cost_usd - expected_cost_usd) / stddev_samp(learnt) OVER alike AS z_score
FROM hours WINDOW alike AS (PARTITION BY service_name, hour(hour_start))
QUALIFY hour_start >= cutoff AND min(learnt) OVER alike < max(learnt) OVER alike AND z_score > 3
"""


def request_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost and failures for four request clusters based on latency, CPU and memory."""
    return cluster_requests(raw_logs(spark, data_dir))


def resource_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending requests by their distance from their service's baseline resource usage."""
    requests = read_log_batches(spark, data_dir).drop("flushed_at", "log_level", COST)
    return with_outlier_scores(
        requests, fit_service_gaussians(raw_logs(spark, data_dir))
    )
