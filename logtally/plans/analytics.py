"""Batch analytics job: register views, export raw logs and run the two bundled report queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.exports import export_logs
from logtally.plans.views import register_views
from logtally.rules import Thresholds
from logtally.scale.parallel import run_concurrently
from logtally.sources.datasets import read_logs
from logtally.sources.files import validate_no_overlap
from logtally.sources.sql_files import bundled_sql_path, run_query_file


@dataclass(frozen=True)
class AnalyticsReports:
    """The latency report (slowest service first) and the anomaly report (newest first)."""

    latency: DataFrame
    anomalies: DataFrame


def run_analytics(
    spark: SparkSession,
    table_path: str,
    export_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> AnalyticsReports:
    """Register views over a log table, export it and return the reports. Reruns overwrite all outputs."""
    validate_no_overlap(spark, table_path, export_dir)
    logs = read_logs(spark, table_path)
    run_concurrently(
        spark,
        lambda: register_views(logs, thresholds),
        lambda: export_logs(logs, export_dir),
    )
    return AnalyticsReports(
        latency=run_query_file(spark, bundled_sql_path("queries/slowest_services.sql")),
        anomalies=run_query_file(
            spark, bundled_sql_path("queries/newest_anomalies.sql")
        ),
    )
