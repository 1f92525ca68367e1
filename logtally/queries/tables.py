"""Queries that load, merge, export or read the log table and return the resulting data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.clock import log_day
from logtally.operators.staging import conform_to_log_schema
from logtally.plans import views
from logtally.plans.analytics import run_analytics
from logtally.plans.archive import archive_logs, estimate_from_archive
from logtally.plans.catalog import append_to_catalog_table, publish_views
from logtally.plans.exports import export_logs, export_logs_by_day
from logtally.plans.log_table import describe_stored_logs, merge_logs, reload_history
from logtally.plans.retention import compute_all_time_totals, expire_logs
from logtally.plans.warehouse import load_exports
from logtally.queries import shared_sql as sql
from logtally.queries.health import SERVICE_HEALTH_SUMMARY_SQL
from logtally.scale.joins import null_safe_join
from logtally.schema import (
    BOOLEAN,
    COST,
    LOG_SCHEMA,
    SERVICE,
    STAGED_SCHEMA,
    build_schema,
)
from logtally.session import clone_session
from logtally.sources.datasets import (
    read_legacy_logs,
    read_log_batches,
    raw_logs,
    read_logs,
    table_path,
)
from logtally.sources.scratch import (
    materialize,
    create_scratch_folder,
    unique_scratch_name,
)
from logtally.sources.sql_files import bundled_sql_path
from logtally.sources.streams import split_backlog
from logtally.sources.tables import DayPartitionedTable, Table, log_table

_RAW_LOGS_SQL = f"SELECT {sql.LOG_COLUMNS_SQL} FROM raw_logs"
_WIDE_LEGACY_SQL = f"""
SELECT {sql.LOG_COLUMNS_SQL}
FROM (FROM legacy_logs UNION ALL BY NAME (FROM raw_logs WHERE false))
"""


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current logs and the legacy six-column logs in the eight-column schema."""
    current_df = read_logs(spark, table_path(data_dir, "raw_logs"))
    legacy_df = read_logs(spark, table_path(data_dir, "legacy_logs"))
    return conform_to_log_schema(current_df).union(conform_to_log_schema(legacy_df))


LOG_SCAN_SQL = f"{_RAW_LOGS_SQL} UNION ALL {_WIDE_LEGACY_SQL}"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the log table."""
    return raw_logs(spark, data_dir).agg(F.count("*").alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM raw_logs"


def table_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a log table and load the pending batches. Table creation is idempotent."""
    table = log_table(spark, create_scratch_folder(spark, "logs"))
    table.create()
    table.append(read_log_batches(spark, data_dir))
    table.create()
    return table.read()


TABLE_INIT_SQL = f"SELECT {sql.LOG_COLUMNS_SQL} FROM log_batches"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append historical logs, then pending batches incrementally, creating the table if needed."""
    table = log_table(spark, create_scratch_folder(spark, "logs"))
    loads = [
        raw_logs(spark, data_dir),
        *split_backlog(read_log_batches(spark, data_dir), "flushed_at"),
    ]
    for load_no, load_df in enumerate(loads):
        table.create()
        table.append(load_df, f"load-{load_no}")
    return table.read()


TABLE_APPEND_SQL = f"SELECT * FROM {sql.LOGS_WITH_BATCHES}"


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batches into a log table, then overwrite it with the historical logs."""
    table = log_table(spark, create_scratch_folder(spark, "logs"))
    table.append(read_log_batches(spark, data_dir))
    table.replace(raw_logs(spark, data_dir))
    return table.read()


TABLE_REPLACE_SQL = _RAW_LOGS_SQL


def history_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload history twice into a legacy six-column table and return table stats at each step."""
    path = create_scratch_folder(spark, "logs")

    def snapshot_stats(load_no: int) -> DataFrame:
        stats_df = describe_stored_logs(spark, path)
        return materialize(stats_df.select(F.lit(load_no).alias("load_no"), "*"))

    Table(spark, path, STAGED_SCHEMA).replace(read_legacy_logs(spark, data_dir))
    snapshots_df = snapshot_stats(0)
    for load_no in (1, 2):
        reload_history(spark, table_path(data_dir, "raw_logs"), path)
        snapshots_df = snapshots_df.union(snapshot_stats(load_no))
    return snapshots_df


HISTORY_RELOAD_SQL = " UNION ALL ".join(
    f"""
    SELECT {load_no} AS load_no, {column_count} AS column_count, count(*) AS row_count,
        count(cpu_utilization) AS rows_with_cpu, min(event_time) AS first_time,
        max(event_time) AS last_time, sum(estimated_cost_usd) AS total_cost_usd
    FROM ({logs_sql})
    """
    for load_no, column_count, logs_sql in [
        (0, 6, _WIDE_LEGACY_SQL),
        (1, 8, _RAW_LOGS_SQL),
        (2, 8, _RAW_LOGS_SQL),
    ]
)


def merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending batches into the log table twice without inserting duplicates."""
    flagged_schema = build_schema(*LOG_SCHEMA, was_inserted=BOOLEAN)
    table = DayPartitionedTable(
        spark, create_scratch_folder(spark, "logs"), flagged_schema
    )
    table.replace(raw_logs(spark, data_dir).withColumn("was_inserted", F.lit(False)))
    incoming_df = read_log_batches(spark, data_dir).withColumn(
        "was_inserted", F.lit(True)
    )
    merge_logs(table, incoming_df)
    merge_logs(table, incoming_df)
    return table.read()


MERGE_NEW_LOGS_SQL = f"""
SELECT *, false AS was_inserted FROM raw_logs
UNION ALL SELECT *, true FROM (SELECT {sql.LOG_COLUMNS_SQL} FROM log_batches EXCEPT FROM raw_logs)
"""


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw logs to a new Parquet folder, overwrite the export, and read it back."""
    export_dir = f"{create_scratch_folder(spark, 'export')}/exports/raw_logs"
    export_logs(raw_logs(spark, data_dir), export_dir)
    export_logs(raw_logs(spark, data_dir), export_dir)
    return read_logs(spark, export_dir)


PARQUET_EXPORT_SQL = _RAW_LOGS_SQL


def parquet_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw logs, load the export into the warehouse table, and return that table."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    export_logs(raw_logs(spark, data_dir), f"{warehouse_dir}/exports/raw_logs")
    load_exports(spark, f"{warehouse_dir}/exports", f"{warehouse_dir}/table")
    return log_table(spark, f"{warehouse_dir}/table").read()


PARQUET_SYNC_SQL = _RAW_LOGS_SQL


def incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a day-partitioned export with the pending batches and flag rewritten partitions."""
    export_table = log_table(spark, create_scratch_folder(spark, "export"))
    source_table = log_table(spark, create_scratch_folder(spark, "logs"))
    source_table.replace(raw_logs(spark, data_dir))

    def get_partition_stats() -> DataFrame:
        export_df = export_table.read().select(log_day(), COST, "_metadata.file_name")
        # min() on a string uses a sort-based aggregate, so pre-aggregate to one row per file.
        file_stats_df = export_df.groupBy("log_day", "file_name").agg(
            F.count("*").alias("row_count"), F.sum(COST).alias(COST)
        )
        return file_stats_df.groupBy("log_day").agg(
            F.sum("row_count").alias("row_count"),
            F.sum(COST).alias("total_cost_usd"),
            F.min("file_name").alias("file"),
        )

    export_logs_by_day(source_table.read(), export_table.path)
    previous_state = F.struct("row_count", "file").alias("before")
    before_df = materialize(get_partition_stats().select("log_day", previous_state))
    affected_days = source_table.append(read_log_batches(spark, data_dir))
    export_logs_by_day(
        source_table.read(affected_days), export_table.path, affected_days
    )
    return null_safe_join(get_partition_stats(), before_df, ["log_day"], "left").select(
        "log_day",
        "row_count",
        "total_cost_usd",
        (F.col("row_count") - F.coalesce("before.row_count", F.lit(0))).alias(
            "added_rows"
        ),
        (~F.col("file").eqNullSafe(F.col("before.file"))).alias("rewritten"),
    )


INCREMENTAL_EXPORT_SQL = """
SELECT event_time::DATE AS log_day, count(*) AS row_count,
    sum(estimated_cost_usd) AS total_cost_usd,
    count(batch_id) AS added_rows, added_rows > 0 AS rewritten
FROM (FROM raw_logs UNION ALL BY NAME FROM log_batches) GROUP BY 1
"""


def sampled_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all server errors and 10% of other rows, then extrapolate traffic and spend."""
    logs_df = raw_logs(spark, data_dir)
    archive_table = archive_logs(logs_df, create_scratch_folder(spark, "archive"))
    return estimate_from_archive(logs_df, archive_table.read())


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the logs and derived datasets as views, then query the summary with SQL."""
    views.register_live_views(spark, table_path(data_dir, "raw_logs"))
    return spark.sql("SELECT * FROM service_summary")


REGISTER_VIEWS_SQL = SERVICE_HEALTH_SUMMARY_SQL


def live_view_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the core view once, then query it initially, after an append and after a reload."""
    table = log_table(spark, create_scratch_folder(spark, "logs"))
    table.replace(raw_logs(spark, data_dir))
    views.register_live_views(spark, table.path)

    def snapshot_view(read_no: int) -> DataFrame:
        by_service = spark.table(views.CORE_VIEW).groupBy(
            F.lit(read_no).alias("read_no"), SERVICE
        )
        return materialize(
            by_service.agg(
                F.count("*").alias("requests"),
                F.max("service_p95_ms").alias("service_p95_ms"),
                F.count_if("is_latency_tail").alias("tail_rows"),
                F.count_if("is_cost_anomaly").alias("cost_anomaly_count"),
            )
        )

    snapshots_df = snapshot_view(1)
    table.append(read_log_batches(spark, data_dir))
    snapshots_df = snapshots_df.union(snapshot_view(2))
    table.replace(conform_to_log_schema(read_legacy_logs(spark, data_dir)))
    return snapshots_df.union(snapshot_view(3))


LIVE_VIEW_READS_SQL = " UNION ALL ".join(
    f"""
    SELECT {read_no} AS read_no, service_name, count(*) AS requests, service_p95_ms,
        count(*) FILTER (is_latency_tail) AS tail_rows,
        count(*) FILTER (is_cost_anomaly) AS cost_anomaly_count
    FROM {sql.with_health_labels(logs_sql)} GROUP BY ALL
    """
    for read_no, logs_sql in enumerate(
        ["raw_logs", sql.LOGS_WITH_BATCHES, "legacy_logs"], 1
    )
)


def publish_catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish health views over a catalog table, append data, and query from a new session."""
    table_name = unique_scratch_name("logs")
    append_to_catalog_table(
        raw_logs(spark, data_dir), table_name, create_scratch_folder(spark, "logs")
    )
    publish_views(spark, table_name, bundled_sql_path("catalog/health_views.sql"))
    publish_views(spark, table_name, bundled_sql_path("catalog/health_views.sql"))
    append_to_catalog_table(read_log_batches(spark, data_dir), table_name)
    return clone_session(spark, {}).table(f"{table_name}_health")


PUBLISH_CATALOG_VIEWS_SQL = f"""
SELECT service_name, service_health_status, count(*) AS requests,
    count(*) FILTER (http_status >= 500) AS server_errors,
    coalesce(sum(round({sql.WASTED_COST}, 6)), 0) AS wasted_cost_usd
FROM {sql.with_health_labels(sql.LOGS_WITH_BATCHES)} GROUP BY ALL
"""


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up and expire old logs before and after a load; return daily totals per service."""
    table = log_table(spark, create_scratch_folder(spark, "logs"))
    totals_dir = create_scratch_folder(spark, "totals")
    table.replace(raw_logs(spark, data_dir))
    expire_logs(table, totals_dir, date(2025, 3, 27))
    table.append(read_log_batches(spark, data_dir))
    expire_logs(table, totals_dir, date(2025, 3, 29))
    expire_logs(table, totals_dir, date(2025, 3, 29))
    return compute_all_time_totals(table, totals_dir)


LOG_RETENTION_SQL = f"""
SELECT service_name, event_time::DATE AS log_day,
    count(*) - count(*) FILTER (event_time < DATE '2025-03-29') AS kept_rows,
    count(*) FILTER (event_time < DATE '2025-03-29') AS expired_rows,
    count(*) FILTER (http_status >= 500) AS server_errors,
    coalesce(sum(estimated_cost_usd), 0) AS total_cost_usd,
    coalesce(sum({sql.WASTED_COST}), 0) AS wasted_cost_usd, avg(response_ms) AS avg_latency_ms
FROM {sql.LOGS_WITH_BATCHES} GROUP BY ALL
"""


def saved_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved query for wasted spend per service and status over the bundled SQL views."""
    query_file = bundled_sql_path("queries/wasted_spend.sql")
    return views.run_saved_query(
        raw_logs(spark, data_dir), bundled_sql_path("views"), query_file
    )


SAVED_QUERY_SQL = """
SELECT service_name, http_status, count(*) AS failed_requests,
    sum(estimated_cost_usd) AS wasted_cost_usd
FROM raw_logs WHERE http_status >= 500 GROUP BY ALL
"""


def analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch analytics job and summarize its two reports and its export per service."""
    export_dir = create_scratch_folder(spark, "export")
    reports = run_analytics(spark, table_path(data_dir, "raw_logs"), export_dir)
    latency_df = reports.latency.select(SERVICE, "total_requests", "p95_latency_ms")
    anomalies_df = reports.anomalies.groupBy(SERVICE).agg(
        F.count("*").alias("anomaly_rows"), F.max("event_time").alias("newest_anomaly")
    )
    export_df = read_logs(spark, export_dir)
    export_counts_df = export_df.groupBy(SERVICE).agg(
        F.count("*").alias("exported_rows")
    )
    summary_df = null_safe_join(
        null_safe_join(latency_df, anomalies_df, [SERVICE], "left"),
        export_counts_df,
        [SERVICE],
        "left",
    )
    return summary_df.fillna(0, ["anomaly_rows", "exported_rows"])


ANALYTICS_RUN_SQL = f"""
SELECT service_name, count(*) AS total_requests, service_p95_ms AS p95_latency_ms,
    count(*) FILTER (cost_z_score >= 2) AS anomaly_rows,
    max(event_time) FILTER (cost_z_score >= 2) AS newest_anomaly, count(*) AS exported_rows
FROM {sql.with_health_labels("raw_logs")} GROUP BY ALL
"""
