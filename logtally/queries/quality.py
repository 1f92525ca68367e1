"""Reports on data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import quality
from logtally.operators.enrichment import enrich, enrich_core, with_spend
from logtally.operators.health import service_summary
from logtally.operators.reconciliation import PARITY_COLUMNS, reconcile_totals
from logtally.operators.spend import compute_service_metrics
from logtally.operators.staging import stage
from logtally.plans import checks
from logtally.queries import shared_sql as sql
from logtally.queries.anomalies import COST_ANOMALIES_SQL
from logtally.queries.health import SERVICE_HEALTH_SUMMARY_SQL
from logtally.queries.requests import ENRICH_LOGS_SQL
from logtally.scale.parallel import run_concurrently
from logtally.schema import COST, ENRICHED_SCHEMA, LATENCY, SERVICE
from logtally.session import NARROW_ROW_SETTINGS, clone_session
from logtally.sources.datasets import read_log_batches, read_logs_with_batches, raw_logs
from logtally.sources.scratch import create_scratch_folder
from logtally.sources.tables import Table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of all twenty quality checks on the source, staging view and marts."""
    violations_dir = create_scratch_folder(spark, "violations")
    return checks.check_without_building(raw_logs(spark, data_dir), violations_dir)


def _violation_count_sql(
    relation: str, check_name: str, column: str, violation_condition: str
) -> str:
    return f"""
    SELECT '{relation}' AS relation, '{check_name}' AS check_name, '{column}' AS column_name,
        count(*) AS violations, count(*) = 0 AS passed
    FROM (SELECT 1 FROM {relation} WHERE {violation_condition})
    """


def _not_null_sql(relation: str, *columns: str) -> list[str]:
    return [
        _violation_count_sql(relation, "not_null", column, f"{column} IS NULL")
        for column in columns
    ]


_CHECKS_SQL = [
    *_not_null_sql("source", "event_time", SERVICE, "http_status", LATENCY, COST),
    *_not_null_sql("enriched", "event_time", SERVICE, "service_health_status"),
    *_not_null_sql("enriched", "is_server_error", "wasted_cost_usd"),
    *_not_null_sql("summary", SERVICE, "total_requests"),
    *_not_null_sql("anomalies", "severity"),
    _violation_count_sql(
        "staged", "non_negative", "*", f"least({LATENCY}, {COST}) < 0"
    ),
    _violation_count_sql(
        "enriched",
        "accepted_values",
        "service_health_status",
        "service_health_status NOT IN ('HEALTHY', 'WARNING', 'CRITICAL')",
    ),
    _violation_count_sql(
        "enriched",
        "critical_is_5xx",
        "*",
        "http_status < 500 AND service_health_status = 'CRITICAL'",
    ),
    _violation_count_sql(
        "enriched",
        "wasted_cost",
        "*",
        f"is_server_error = (wasted_cost_usd = 0) AND (NOT is_server_error OR {COST} > 1e-6)",
    ),
    _violation_count_sql(
        "summary",
        "unique",
        SERVICE,
        "service_name IS NOT NULL GROUP BY service_name HAVING count(*) > 1",
    ),
    _violation_count_sql(
        "summary", "p95_within_max", "*", "max_latency_ms < p95_latency_ms"
    ),
    _violation_count_sql(
        "anomalies",
        "accepted_values",
        "severity",
        "severity NOT IN ('WARNING', 'CRITICAL')",
    ),
]

QUALITY_REPORT_SQL = f"""
WITH source AS (FROM raw_logs), staged AS (FROM raw_logs),
    enriched AS MATERIALIZED ({ENRICH_LOGS_SQL}),
    summary AS MATERIALIZED ({SERVICE_HEALTH_SUMMARY_SQL}),
    anomalies AS MATERIALIZED ({COST_ANOMALIES_SQL})
{" UNION ALL ".join(_CHECKS_SQL)}
"""


def _single_check_sql(relation: str, check_name: str) -> str:
    return f"""
    SELECT * EXCLUDE (relation) FROM ({QUALITY_REPORT_SQL})
    WHERE relation = '{relation}' AND check_name = '{check_name}'
    """


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the raw logs."""
    not_null_checks = [quality.not_null(column) for column in quality.REQUIRED_COLUMNS]
    return quality.count_violations(raw_logs(spark, data_dir), not_null_checks)


CHECK_NOT_NULL_SQL = _single_check_sql("source", "not_null")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged requests with a negative latency or cost."""
    staged = stage(raw_logs(spark, data_dir))
    return quality.count_violations(staged, [quality.non_negative(LATENCY, COST)])


CHECK_NON_NEGATIVE_SQL = _single_check_sql("staged", "non_negative")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched requests with an unknown health label."""
    enriched = enrich(raw_logs(spark, data_dir))
    return quality.count_violations(enriched, [quality.known_health_label()])


CHECK_ACCEPTED_VALUES_SQL = _single_check_sql("enriched", "accepted_values")


def check_critical_is_5xx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched requests labeled CRITICAL that are not server errors."""
    return quality.count_violations(
        enrich(raw_logs(spark, data_dir)), [quality.critical_is_5xx()]
    )


CHECK_CRITICAL_IS_5XX_SQL = _single_check_sql("enriched", "critical_is_5xx")


def check_wasted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests whose wasted spend is inconsistent with their HTTP status."""
    spend = with_spend(raw_logs(spark, data_dir))
    return quality.count_violations(spend, [quality.wasted_cost_matches_status()])


CHECK_WASTED_COST_SQL = _single_check_sql("enriched", "wasted_cost")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the services with duplicate rows in the summary."""
    summary = service_summary(raw_logs(spark, data_dir))
    return quality.count_violations(summary, [quality.unique(SERVICE)])


CHECK_UNIQUE_SQL = _single_check_sql("summary", "unique")


def check_p95_within_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the services whose p95 in the summary exceeds their maximum latency."""
    summary = service_summary(raw_logs(spark, data_dir))
    return quality.count_violations(summary, [quality.p95_within_max()])


CHECK_P95_WITHIN_MAX_SQL = _single_check_sql("summary", "p95_within_max")


def source_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail a not-null or non-negative check, one row per violation."""
    return quality.find_row_violations(
        raw_logs(spark, data_dir), quality.raw_row_checks()
    )


def _violating_rows_sql(
    check_name: str, violation_condition: str, columns: Sequence[str]
) -> list[str]:
    return [
        f"SELECT '{check_name}' AS check_name, '{column}' AS column_name, * "
        f"FROM raw_logs WHERE {column} {violation_condition}"
        for column in columns
    ]


SOURCE_VIOLATIONS_SQL = " UNION ALL ".join(
    _violating_rows_sql(
        "not_null", "IS NULL", ("event_time", SERVICE, "http_status", LATENCY, COST)
    )
    + _violating_rows_sql("non_negative", "< 0", (LATENCY, COST))
)


def _union_fresh_and_stale(fresh: DataFrame, stale: DataFrame) -> DataFrame:
    fresh = fresh.select(F.lit("fresh").alias("comparison"), "*")
    return fresh.union(stale.select(F.lit("stale"), "*"))


def check_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the enriched mart with the live view, before and after loading pending batches."""
    spark = clone_session(spark, NARROW_ROW_SETTINGS)
    logs = raw_logs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "parity")
    mart = Table(spark, f"{scratch_dir}/enriched", ENRICHED_SCHEMA)
    _, view_before_load, view_after_load = run_concurrently(
        spark,
        lambda: mart.replace(enrich(logs)),
        lambda: enrich_core(logs),
        lambda: enrich_core(stage(read_logs_with_batches(spark, data_dir))),
    )
    fresh, stale = run_concurrently(
        spark,
        lambda: checks.check_parity(
            mart.read(), view_before_load, f"{scratch_dir}/differences/fresh"
        ),
        lambda: checks.check_parity(
            mart.read(), view_after_load, f"{scratch_dir}/differences/stale"
        ),
    )
    return _union_fresh_and_stale(fresh, stale)


_COMPARISONS = {"fresh": "raw_logs", "stale": sql.LOGS_WITH_BATCHES}

CHECK_PARITY_SQL = " UNION ALL ".join(f"""(
    WITH mart AS MATERIALIZED (SELECT {", ".join(PARITY_COLUMNS)} FROM {sql.with_health_labels("raw_logs")}),
        live AS MATERIALIZED (SELECT {", ".join(PARITY_COLUMNS)} FROM {sql.with_health_labels(logs)})
    SELECT '{comparison}' AS comparison, service_name, count(*) FILTER (side = 0) AS matched_rows,
        count(*) FILTER (side = 1) AS mart_only_rows, count(*) FILTER (side = 2) AS view_only_rows,
        max(side) = 0 AS passed
    FROM (
        SELECT 0 AS side, service_name FROM (FROM mart INTERSECT ALL FROM live)
        UNION ALL SELECT 1, service_name FROM (FROM mart EXCEPT ALL FROM live)
        UNION ALL SELECT 2, service_name FROM (FROM live EXCEPT ALL FROM mart)
    ) GROUP BY service_name
    )""" for comparison, logs in _COMPARISONS.items())


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile summary totals with the raw logs, before and after loading pending batches."""
    logs = raw_logs(spark, data_dir)
    summary = compute_service_metrics(logs)
    updated_logs = stage(logs, read_log_batches(spark, data_dir))
    return _union_fresh_and_stale(
        reconcile_totals(logs, summary), reconcile_totals(updated_logs, summary)
    )


_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT '{comparison}' AS comparison, count(*) AS raw_requests,
        (SELECT count(*) FROM raw_logs) AS summary_requests,
        coalesce(sum(estimated_cost_usd), 0) AS raw_cost_usd,
        (SELECT coalesce(sum(spend), 0) FROM (
            SELECT round(sum(estimated_cost_usd), 6) AS spend FROM raw_logs GROUP BY service_name
        )) AS summary_cost_usd
    FROM {logs}
    """ for comparison, logs in _COMPARISONS.items())

CHECK_TOTALS_SQL = f"""
SELECT *, raw_requests = summary_requests AS counts_match,
    abs(raw_cost_usd - summary_cost_usd) <= 1e-4 * abs(raw_cost_usd) AS costs_match,
    counts_match AND costs_match AS passed
FROM ({_TOTALS_SQL})
"""
