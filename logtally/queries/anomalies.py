"""Reports on request cost anomalies."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import anomalies
from logtally.operators.enrichment import score_costs
from logtally.operators.staging import stage
from logtally.queries import shared_sql as sql
from logtally.sources.datasets import read_legacy_logs, raw_logs


def cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a cost z-score of 2 or more against their service's last 50 requests."""
    return anomalies.list_anomalies(score_costs(raw_logs(spark, data_dir)))


def anomalies_sql(relation: str) -> str:
    """Build the SQL that selects cost anomalies from a relation of log rows."""
    return f"""
    SELECT event_time, service_name, http_status, estimated_cost_usd, cost_z_score, severity
    FROM {sql.with_cost_scores(relation)} WHERE severity <> 'NORMAL'
    """


COST_ANOMALIES_SQL = anomalies_sql("raw_logs")


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the union of legacy and current logs and return all cost anomalies, newest first."""
    all_logs = stage(raw_logs(spark, data_dir), read_legacy_logs(spark, data_dir))
    return anomalies.build_anomaly_feed(anomalies.list_anomalies(score_costs(all_logs)))


ANOMALY_FEED_SQL = f"""
SELECT *, rank() OVER (ORDER BY event_time DESC NULLS LAST) AS feed_position
FROM ({anomalies_sql(sql.LOGS_WITH_LEGACY)})
"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring cost anomaly per service, ranked by z-score descending."""
    return anomalies.worst_per_service(cost_anomalies(spark, data_dir))


TOP_ANOMALIES_SQL = f"""
SELECT * EXCLUDE (place), row_number() OVER (ORDER BY place) AS overall_rank
FROM (
    SELECT DISTINCT ON (service_name) *, row_number() OVER (
        ORDER BY cost_z_score DESC, estimated_cost_usd DESC, event_time DESC NULLS LAST,
            http_status DESC NULLS LAST, service_name NULLS LAST) AS place
    FROM ({COST_ANOMALIES_SQL}) ORDER BY place
)
"""


def min_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum cost z-score per service, to help detect a broken baseline."""
    return anomalies.lowest_scores(score_costs(raw_logs(spark, data_dir)))


MIN_Z_SCORE_SQL = f"""
SELECT service_name, count(z) AS scored_requests, min(cost_z_score) AS min_z_score,
    count(*) FILTER (cost_z_score <= -3) AS low_outliers
FROM {sql.with_cost_scores("raw_logs")} GROUP BY ALL
"""


def anomaly_excess_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cost of anomalies in excess of their rolling baseline, per service and day."""
    return anomalies.excess_spend(score_costs(raw_logs(spark, data_dir)))


ANOMALY_EXCESS_SPEND_SQL = f"""
SELECT service_name, event_time::DATE AS log_day, count(*) AS anomalies,
    sum(estimated_cost_usd) AS anomaly_cost_usd,
    sum(estimated_cost_usd - frame_mean) AS excess_cost_usd,
    sum(if(http_status >= 500, estimated_cost_usd - frame_mean, 0)) AS wasted_excess_usd
FROM {sql.with_cost_scores("raw_logs")} WHERE z > 3 GROUP BY ALL
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window sizes and z-score thresholds by alerts raised and server errors detected."""
    return anomalies.sweep_thresholds(raw_logs(spark, data_dir))


THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {frame_size} AS frame_size, z_threshold, count(*) FILTER (alert) AS alerts,
        count(*) FILTER (http_status >= 500 AND alert) AS caught_errors,
        count(*) FILTER (http_status >= 500 AND alert IS NOT TRUE) AS missed_errors,
        coalesce(sum({sql.WASTED_COST}) FILTER (alert), 0) AS caught_waste_usd
    FROM (
        SELECT *, cost_z_score >= z_threshold AS alert
        FROM (VALUES (2), (3), (4), (5)) limits(z_threshold)
        LEFT JOIN {sql.with_cost_scores("raw_logs", frame_size)} ON true
    ) GROUP BY z_threshold
    """ for frame_size in (20, 50, 200))
