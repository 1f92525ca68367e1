"""Register the logs and their derived datasets as temporary SQL views.

Views are lazy: creating one reads no rows and stores only its definition. Each query computes
only what it needs, from the logs as of query time.
"""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.enrichment import CORE_COLUMNS
from logtally.operators.staging import utc_time_sql
from logtally.plans import view_sql
from logtally.rules import Thresholds
from logtally.schema import TIME_KEY
from logtally.sources.files import Location
from logtally.sources.sql_files import register_view_folder, run_query_file

LOGS_VIEW = "raw_logs"
STAGED_VIEW = "staged_logs"
CORE_VIEW = "core_enriched_logs"
ENRICHED_VIEW = "enriched_logs"


def register_live_views(
    spark: SparkSession, table_path: str, thresholds: Thresholds = Thresholds()
) -> None:
    """Create or replace the standard temporary views over a stored log table.

    Each query re-lists the table's files, so appends and reloads are visible without a refresh.
    """
    _create_temp_view(
        spark, LOGS_VIEW, f"SELECT * FROM {parquet_relation_sql(spark, table_path)}"
    )
    _create_derived_views(spark, thresholds)


def register_views(logs: DataFrame, thresholds: Thresholds = Thresholds()) -> None:
    """Create or replace the standard temporary views over a DataFrame of logs.

    The DataFrame's file listing is cached at creation; run ``REFRESH TABLE raw_logs`` to update it.
    """
    logs.createOrReplaceTempView(LOGS_VIEW)
    _create_derived_views(logs.sparkSession, thresholds)


def run_saved_query(logs: DataFrame, views_dir: str, query_file: str) -> DataFrame:
    """Register ``logs`` as ``raw_logs``, create the views in ``views_dir``, and run a query file."""
    logs.createOrReplaceTempView(LOGS_VIEW)
    register_view_folder(logs.sparkSession, views_dir)
    return run_query_file(logs.sparkSession, query_file)


def parquet_relation_sql(spark: SparkSession, path: str) -> str:
    """Return a SQL table reference that reads the Parquet files under ``path`` at query time."""
    return f"parquet.`{Location(spark, path).qualified.replace('`', '``')}`"


def _create_derived_views(spark: SparkSession, thresholds: Thresholds) -> None:
    logs = spark.table(LOGS_VIEW)
    other_columns = ", ".join(
        f"`{name}`" for name in logs.columns if name not in ("event_time", TIME_KEY)
    )
    utc_logs_sql = (
        f"(SELECT {utc_time_sql(logs)} AS event_time, {other_columns} FROM {LOGS_VIEW})"
    )
    views = {
        STAGED_VIEW: view_sql.staged_sql(utc_logs_sql),
        ENRICHED_VIEW: view_sql.enriched_sql(utc_logs_sql, thresholds),
        CORE_VIEW: f"SELECT {', '.join(CORE_COLUMNS)} FROM {ENRICHED_VIEW}",
        "latency_profile": view_sql.latency_profile_sql(utc_logs_sql, thresholds),
        "cost_anomalies": view_sql.anomalies_sql(ENRICHED_VIEW, thresholds),
        "service_summary": view_sql.summary_sql(ENRICHED_VIEW),
    }
    for name, query in views.items():
        _create_temp_view(spark, name, query)


def _create_temp_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
