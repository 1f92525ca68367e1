"""Data quality checks for the request logs and the event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import hour_start, seconds_between
from logtally.functions.numeric import all_not_null, sum_or_zero
from logtally.functions.requests import is_server_error, list_price, status_log_level
from logtally.operators.events import validate_messages
from logtally.rules import CostRates
from logtally.scale.joins import null_safe_join
from logtally.scale.percentiles import exact_percentiles
from logtally.schema import COST, LATENCY, LOG_COLUMNS, RESOURCE_COLUMNS, SERVICE
from logtally.sources.scratch import materialize


def audit_prices(
    logs: DataFrame, rates: CostRates = CostRates(), tolerance: float = 0.01
) -> DataFrame:
    """Recompute request costs and count mismatches beyond the relative ``tolerance`` per service."""
    is_auditable = all_not_null(COST, LATENCY, *RESOURCE_COLUMNS)
    expected_cost = list_price(rates)
    cost_diff = F.col(COST) - expected_cost
    max_diff = F.abs(expected_cost) * tolerance
    return logs.groupBy(SERVICE).agg(
        F.count_if(is_auditable).alias("audited_rows"),
        F.count_if(~is_auditable).alias("skipped_rows"),
        F.count_if(cost_diff > max_diff).alias("overpriced_rows"),
        F.count_if(-cost_diff > max_diff).alias("underpriced_rows"),
        sum_or_zero(COST, is_auditable).alias("stored_cost_usd"),
        sum_or_zero(expected_cost, is_auditable).alias("formula_cost_usd"),
    )


def audit_levels(logs: DataFrame) -> DataFrame:
    """Count requests whose trimmed, uppercased log level does not match their HTTP status."""
    levels = logs.select(
        SERVICE,
        "http_status",
        F.upper(F.trim("log_level")).alias("stored_level"),
        status_log_level().alias("expected_level"),
    )
    mismatches = levels.filter(
        ~F.col("stored_level").eqNullSafe(F.col("expected_level"))
    )
    return mismatches.groupBy(*levels.columns).agg(F.count("*").alias("requests"))


def audit_duplicates(logs: DataFrame) -> DataFrame:
    """Report each service's extra rows and cost from duplicates across all eight log columns."""
    copies = F.col("count")
    duplicate_cost = (copies - 1) * F.col(COST)
    return (
        logs.groupBy(*LOG_COLUMNS)
        .count()
        .groupBy(SERVICE)
        .agg(
            F.sum(copies).alias("total_requests"),
            F.sum(copies - 1).alias("surplus_rows"),
            F.max(copies).alias("max_copies"),
            sum_or_zero(duplicate_cost).alias("surplus_cost_usd"),
            sum_or_zero(duplicate_cost, is_server_error()).alias("surplus_wasted_usd"),
        )
    )


def audit_feed(messages: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Report rejected messages, missing timestamps and delivery lag per hour of arrival."""
    lag = F.when(~F.col("time_defaulted"), seconds_between("event_time", "received_at"))
    # Materialize only the required columns, so payloads are parsed once for all the scans below.
    arrivals = materialize(
        validate_messages(messages)
        .withColumn("lag", lag)
        .select(hour_start("received_at"), "time_defaulted", "lag")
    )
    counts = arrivals.groupBy("hour_start").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("time_defaulted").isNull()).alias("rejected"),
        F.count_if("time_defaulted").alias("untimed"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_events"),
        F.max("lag").alias("max_lag_s"),
    )
    lag_percentiles = exact_percentiles(
        arrivals, ["hour_start"], "lag", {"p95_lag_s": 0.95}
    )
    return null_safe_join(counts, lag_percentiles, ["hour_start"], "left").select(
        "hour_start",
        "messages",
        "rejected",
        "untimed",
        "late_events",
        "p95_lag_s",
        "max_lag_s",
    )
