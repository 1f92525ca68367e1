"""Data quality audit reports for the logs."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import audits
from logtally.operators.spellings import map_canonical_service_names
from logtally.queries import shared_sql as sql
from logtally.sources.datasets import raw_logs


def cost_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each service's stored costs with costs recomputed at the standard rates."""
    return audits.audit_prices(raw_logs(spark, data_dir))


COST_FORMULA_AUDIT_SQL = f"""
SELECT service_name, count(gap) AS audited_rows, count(*) - count(gap) AS skipped_rows,
    count(*) FILTER (gap > 0.01 * abs(price)) AS overpriced_rows,
    count(*) FILTER (gap < -0.01 * abs(price)) AS underpriced_rows,
    sum(if(gap IS NULL, 0, estimated_cost_usd)) AS stored_cost_usd,
    sum(if(gap IS NULL, 0, price)) AS formula_cost_usd
FROM (SELECT *, {sql.PRICE} AS price, estimated_cost_usd - price AS gap FROM raw_logs)
GROUP BY service_name
"""


def log_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests whose stored log level differs from the one expected for their HTTP status."""
    return audits.audit_levels(raw_logs(spark, data_dir))


LOG_LEVEL_AUDIT_SQL = f"""
SELECT service_name, http_status, upper(trim(log_level, ' ')) AS stored_level,
    {sql.LEVEL} AS expected_level, count(*) AS requests
FROM raw_logs WHERE stored_level IS DISTINCT FROM expected_level GROUP BY ALL
"""


def duplicate_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate request count, spend and wasted spend per service."""
    return audits.audit_duplicates(raw_logs(spark, data_dir))


DUPLICATE_SPEND_SQL = f"""
SELECT service_name, count(*) AS total_requests, count(*) FILTER (nth > 1) AS surplus_rows,
    max(nth) AS max_copies,
    coalesce(sum(estimated_cost_usd) FILTER (nth > 1), 0) AS surplus_cost_usd,
    coalesce(sum({sql.WASTED_COST}) FILTER (nth > 1), 0) AS surplus_wasted_usd
FROM (SELECT *, row_number() OVER (PARTITION BY {sql.LOG_COLUMNS_SQL}) AS nth FROM raw_logs)
GROUP BY service_name
"""


def service_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map service name variants to the most frequent spelling and report their combined spend."""
    return map_canonical_service_names(raw_logs(spark, data_dir))
