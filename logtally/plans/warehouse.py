"""Load exports into the warehouse table and run the end-to-end pipeline from the event feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.numeric import rounded
from logtally.plans.catalog import publish_views
from logtally.plans.exports import export_logs
from logtally.plans.view_sql import enriched_sql
from logtally.plans.views import parquet_relation_sql
from logtally.rules import Thresholds
from logtally.scale.joins import null_safe_join
from logtally.schema import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    SERVICE,
    TIMESTAMP_NTZ,
    TIME_KEY,
    build_schema,
)
from logtally.sources.days import PARTITION_COLUMN
from logtally.sources.files import Location, validate_no_overlap
from logtally.sources.tables import log_table
from logtally.streaming.ingest import ingest

WAREHOUSE_VIEW = "warehouse_logs"

_logger = logging.getLogger(__name__)


def load_exports(spark: SparkSession, export_dir: str, table_path: str) -> bool:
    """Overwrite the table with all ``*.parquet`` files found recursively under ``export_dir``.

    Accepts both the six-column and eight-column schemas. Returns False and changes nothing if no
    files are found. An unreadable file raises an error and leaves the table unchanged.
    """
    validate_no_overlap(spark, export_dir, table_path)
    exports = _read_exports(spark, export_dir)
    if exports is None:
        _logger.warning(
            "no Parquet files under %s; %s is left as it is", export_dir, table_path
        )
        return False
    log_table(spark, table_path).replace(exports)
    return True


def sync_warehouse(
    spark: SparkSession,
    export_dir: str,
    table_path: str,
    view_file: str | None = None,
    thresholds: Thresholds = Thresholds(),
    name: str = WAREHOUSE_VIEW,
) -> bool:
    """Run :func:`load_exports`, then publish views over the table if anything was loaded.

    Creates the catalog views ``name`` and ``<name>_enriched``, which are readable from any session
    and always reflect the current table. ``view_file`` may define more views on top of them; see
    :func:`logtally.plans.catalog.publish_views`.
    """
    loaded = load_exports(spark, export_dir, table_path)
    if loaded:
        select_clause = f"SELECT {', '.join(LOG_COLUMNS)}, CAST({PARTITION_COLUMN} AS DATE) AS {PARTITION_COLUMN}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {select_clause} FROM {parquet_relation_sql(spark, table_path)}"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {name}_enriched AS {enriched_sql(name, thresholds)}"
        )
        if view_file:
            publish_views(spark, name, view_file, thresholds)
    return loaded


def describe_warehouse(spark: SparkSession, name: str = WAREHOUSE_VIEW) -> DataFrame:
    """Return per-service row counts from the last sync, with metrics from the enriched view."""
    row_counts = (
        spark.table(name)
        .groupBy(SERVICE)
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count("cpu_utilization").alias("rows_with_cpu"),
        )
    )
    enriched_metrics = (
        spark.table(f"{name}_enriched")
        .groupBy(SERVICE)
        .agg(
            F.max("service_p95_ms").alias("service_p95_ms"),
            F.count_if("is_latency_tail").alias("tail_rows"),
            rounded(F.sum("wasted_cost_usd"), 6).alias("wasted_cost_usd"),
        )
    )
    return null_safe_join(row_counts, enriched_metrics, [SERVICE])


def run_warehouse_pipeline(
    spark: SparkSession,
    source: str,
    folder: str,
    file_format: str = "parquet",
    name: str = WAREHOUSE_VIEW,
) -> DataFrame:
    """Ingest new messages, export the log table, sync the warehouse, and return its enriched view.

    All data is stored under ``folder``. The pipeline is safe to rerun after a failure at any
    stage: ingestion resumes where it stopped and the later steps overwrite their output.
    """
    ingestion = ingest(spark, source, folder, file_format=file_format)
    export_logs(ingestion.logs.read(), f"{folder}/export")
    sync_warehouse(spark, f"{folder}/export", f"{folder}/warehouse", name=name)
    return spark.table(f"{name}_enriched")


def _read_exports(spark: SparkSession, export_dir: str) -> DataFrame | None:
    if not Location(spark, export_dir).exists():
        return None
    read_schema = build_schema(*LOG_SCHEMA, **{TIME_KEY: TIMESTAMP_NTZ})
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    exports = spark.read.schema(read_schema).parquet(export_dir, **options)
    exports = exports.withColumn("event_time", F.coalesce("event_time", TIME_KEY))
    # inputFiles() is slow, so call it only to distinguish empty files from no files.
    return exports if not exports.isEmpty() or exports.inputFiles() else None
