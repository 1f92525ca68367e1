"""Reports that build or refresh the marts and summarize the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.staging import stage
from logtally.plans import marts as jobs
from logtally.plans.mart_refresh import RefreshableMarts, refresh_marts, store_marts
from logtally.plans.marts import Marts
from logtally.queries import shared_sql as sql
from logtally.queries.anomalies import anomalies_sql
from logtally.scale.joins import null_safe_join
from logtally.schema import SERVICE
from logtally.sources.datasets import read_legacy_logs, read_log_batches, raw_logs
from logtally.sources.scratch import create_scratch_folder
from logtally.sources.streams import split_backlog


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the raw and legacy logs separately and report each step's outcome."""

    def build_and_report(table_name: str, logs: DataFrame) -> DataFrame:
        marts = Marts(spark, create_scratch_folder(spark, "marts"))
        jobs.build_marts(logs, marts)
        return marts.step_report.read().select(
            F.lit(table_name).alias("input_table"), "*"
        )

    raw_report = build_and_report("raw_logs", raw_logs(spark, data_dir))
    return raw_report.union(
        build_and_report("legacy_logs", read_legacy_logs(spark, data_dir))
    )


BUILD_MARTS_SQL = " UNION ALL ".join(f"""
    SELECT '{logs}' AS input_table, relation,
        if(reached, if(failed > 0, 'failed', 'passed'), 'skipped') AS outcome,
        if(reached, size, NULL) AS row_count, if(reached, failed, NULL)::INT AS failed_checks
    FROM (
        SELECT count(*) AS n,
            (count(event_time) < n)::INT + (count(service_name) < n)::INT
                + (count(http_status) < n)::INT + (count(response_ms) < n)::INT
                + (count(estimated_cost_usd) < n)::INT AS gaps,
            sign(count(*) FILTER (least(response_ms, estimated_cost_usd) < 0)) AS negative,
            gaps + negative = 0 AS clean
        FROM {logs}
    ), LATERAL (VALUES
        ('source', true, n, gaps),
        ('staged', gaps = 0, n, negative),
        ('enriched', clean, n, 0),
        ('summary', clean, (SELECT count(DISTINCT [service_name]) FROM {logs}), 0),
        ('anomalies', clean, (SELECT count(*) FROM ({anomalies_sql(logs)})), 0)
    ) steps(relation, reached, size, failed)
    """ for logs in ("raw_logs", "legacy_logs"))


def _summarize_marts(marts: Marts) -> DataFrame:
    """Return one row per service with metrics from all three stored marts."""
    tail_rows = F.count_if("is_latency_tail").alias("tail_rows")
    tail_counts = marts.enriched.read().groupBy(SERVICE).agg(tail_rows)
    anomaly_counts = (
        marts.anomalies.read().groupBy(SERVICE).agg(F.count("*").alias("anomaly_rows"))
    )
    summary = marts.summary.read().select(
        SERVICE, "total_requests", "p95_latency_ms", "total_cost_usd", "critical_count"
    )
    joined = null_safe_join(
        null_safe_join(summary, tail_counts, [SERVICE], "left"),
        anomaly_counts,
        [SERVICE],
        "left",
    )
    return joined.fillna(0, ["anomaly_rows"])


def _mart_summary_sql(logs: str) -> str:
    return f"""
    SELECT service_name, count(*) AS total_requests, service_p95_ms AS p95_latency_ms,
        round(sum(estimated_cost_usd), 6) AS total_cost_usd,
        count(*) FILTER (z > 3 AND http_status >= 500) AS critical_count,
        count(*) FILTER (is_latency_tail) AS tail_rows,
        count(*) FILTER (cost_z_score >= 2) AS anomaly_rows
    FROM {sql.with_health_labels(logs)} GROUP BY ALL
    """


def build_marts_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the raw logs, quarantining rows that would fail the quality checks."""
    marts = Marts(spark, create_scratch_folder(spark, "marts"))
    jobs.build_marts_with_quarantine(raw_logs(spark, data_dir), marts)
    return _summarize_marts(marts)


BUILD_MARTS_WITH_QUARANTINE_SQL = _mart_summary_sql(
    """(FROM raw_logs WHERE event_time IS NOT NULL AND service_name IS NOT NULL
    AND http_status IS NOT NULL AND response_ms >= 0 AND estimated_cost_usd >= 0)"""
)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then refresh them incrementally with the pending batches."""
    marts = RefreshableMarts(spark, create_scratch_folder(spark, "marts"))
    logs = stage(raw_logs(spark, data_dir))
    store_marts(logs, marts)
    for batch_index, batch in enumerate(
        split_backlog(read_log_batches(spark, data_dir), "flushed_at")
    ):
        logs = stage(logs, batch)
        refresh_marts(marts, logs, batch, f"load-{batch_index}")
    return _summarize_marts(marts)


INCREMENTAL_MART_REFRESH_SQL = _mart_summary_sql(sql.LOGS_WITH_BATCHES)
