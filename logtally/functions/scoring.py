"""Expressions for scoring a request against its service's baselines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.numeric import as_column
from logtally.functions.requests import is_server_error
from logtally.rules import CRITICAL, HEALTHY, NORMAL, WARNING, Thresholds


def z_score(value: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """Return the z-score; null if the standard deviation is zero or null."""
    return F.try_divide(as_column(value) - as_column(mean), as_column(stddev))


def is_cost_anomaly(z: Column | str, thresholds: Thresholds = Thresholds()) -> Column:
    """Return whether the unrounded z-score is anomalous: false if it is null, null if the cost is."""
    exceeds_threshold = F.coalesce(as_column(z) > thresholds.anomaly_z, F.lit(False))
    return F.when(F.col("estimated_cost_usd").isNotNull(), exceeds_threshold)


def is_latency_tail(threshold: Column | str) -> Column:
    """Return whether the latency is strictly above an unrounded percentile threshold."""
    return F.col("response_ms") > as_column(threshold)


def severity(rounded_z: Column | str, thresholds: Thresholds = Thresholds()) -> Column:
    """Map a rounded z-score to a severity level, regardless of HTTP status."""
    rounded_z = as_column(rounded_z)
    return (
        F.when(rounded_z >= thresholds.critical_z, CRITICAL)
        .when(rounded_z >= thresholds.warning_z, WARNING)
        .otherwise(NORMAL)
    )


def health_status(is_anomaly: Column | str, is_tail: Column | str) -> Column:
    """Return a request's health status, never null. A server error with neither flag is HEALTHY."""
    is_anomaly = as_column(is_anomaly)
    is_tail = as_column(is_tail)
    return (
        F.when(is_anomaly & is_server_error(), CRITICAL)
        .when(is_anomaly | is_tail, WARNING)
        .otherwise(HEALTHY)
    )
