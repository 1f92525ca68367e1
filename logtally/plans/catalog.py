"""Register log tables and views in the Spark catalog so other sessions can query them by name.

With Spark's built-in catalog they last until the application ends; with a metastore they persist.
A session that has already read a catalog table must run ``REFRESH TABLE`` to see later loads.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.staging import conform_to_log_schema
from logtally.plans.view_sql import enriched_sql
from logtally.rules import Thresholds
from logtally.schema import LOG_SCHEMA
from logtally.sources.days import PARTITION_COLUMN, partition_day
from logtally.sources.files import Location
from logtally.sources.sql_files import register_view_file

_logger = logging.getLogger(__name__)


def append_to_catalog_table(
    logs: DataFrame, table: str, location: str | None = None
) -> None:
    """Append logs to a day-partitioned catalog table, creating it if it does not exist.

    A new table is created at ``location`` if given, otherwise in the catalog's warehouse directory.
    """
    spark = logs.sparkSession
    create_sql = (
        f"CREATE TABLE IF NOT EXISTS {table} ({LOG_SCHEMA.toDDL()}, {PARTITION_COLUMN} DATE) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN})"
    )
    if location:
        escaped_location = (
            Location(spark, location)
            .qualified.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        create_sql += f" LOCATION '{escaped_location}'"
    spark.sql(create_sql)
    logs_with_day = conform_to_log_schema(logs).withColumn(
        PARTITION_COLUMN, partition_day("event_time")
    )
    logs_with_day.hint("rebalance", PARTITION_COLUMN).write.insertInto(table)


def publish_views(
    spark: SparkSession,
    table: str,
    view_file: str,
    thresholds: Thresholds = Thresholds(),
) -> bool:
    """Execute the statements in a view file, in order, against a catalog log table or view.

    ``${table}`` is replaced with the table name and ``${enriched_logs}`` with the query for its
    sixteen-column enriched view. Returns False and makes no changes if the file is missing.
    """
    variables = {"table": table, "enriched_logs": enriched_sql(table, thresholds)}
    file_found = register_view_file(spark, view_file, variables)
    if not file_found:
        _logger.warning("view definition %s is missing", view_file)
    return file_found
