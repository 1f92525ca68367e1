"""Compact log archive containing all server errors and a weighted sample of other requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.numeric import sum_or_zero
from logtally.functions.requests import is_server_error
from logtally.operators.staging import conform_to_log_schema
from logtally.scale.joins import null_safe_join
from logtally.schema import COST, INT, LOG_SCHEMA, SERVICE, build_schema
from logtally.sources.tables import Table

ARCHIVE_SCHEMA = build_schema(*LOG_SCHEMA, weight=INT)


def archive_logs(logs: DataFrame, path: str, one_in: int = 10, seed: int = 0) -> Table:
    """Archive all server errors and a random sample of the remaining requests.

    Server errors have weight 1. Other requests are sampled with probability ``1 / one_in`` and have
    weight ``one_in``. Rows are sampled independently, including duplicates. There is no shuffle
    between sampling and writing, so a task retry cannot drop or duplicate rows.
    """
    weighted = conform_to_log_schema(logs).withColumn(
        "weight", F.when(is_server_error(), 1).otherwise(one_in)
    )
    archive = Table(logs.sparkSession, path, ARCHIVE_SCHEMA)
    archive.replace(weighted.filter(F.rand(seed) * F.col("weight") < 1))
    return archive


def estimate_from_archive(logs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each service's actual request count with archive-based traffic and spend estimates."""
    actual_counts = logs.groupBy(SERVICE).agg(F.count("*").alias("total_requests"))
    estimates = archive.groupBy(SERVICE).agg(
        F.count_if(is_server_error()).alias("server_errors"),
        F.count("*").alias("kept_rows"),
        F.sum("weight").alias("estimated_requests"),
        sum_or_zero(F.col("weight") * F.col(COST)).alias("estimated_total_usd"),
    )
    return null_safe_join(actual_counts, estimates, [SERVICE], "left").fillna(0)
