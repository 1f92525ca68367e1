"""Aggregate individual server errors into incidents for on-call engineers.

Requests are pre-aggregated by service and time bucket. The number of buckets per service is bounded
by the date range rather than by traffic, so window partitions stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start,
    bucket_start_time,
    interval_seconds,
    seconds_between,
)
from logtally.functions.numeric import all_not_null, sum_or_zero
from logtally.functions.requests import is_client_error, is_failing, is_server_error
from logtally.operators.enrichment import score_costs
from logtally.rules import FailureRule, Thresholds
from logtally.scale.joins import LookupTable
from logtally.scale.lookback import compute_lookback_totals
from logtally.scale.parallel import run_concurrently
from logtally.schema import COST, LATENCY, SERVICE
from logtally.sources.scratch import materialize

BUCKET_SECONDS = 10 * MINUTE


def error_counts() -> list[Column]:
    """Return the request and server error count aggregates that ``is_failing`` requires."""
    return [
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("server_errors"),
    ]


def find_failure_episodes(
    logs: DataFrame,
    rule: FailureRule = FailureRule(),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Merge each service's consecutive failing buckets into episodes, with counts and wasted spend."""
    buckets = (
        logs.filter(all_not_null("event_time"))
        .groupBy(SERVICE, bucket_start("event_time", bucket_seconds).alias("bucket"))
        .agg(
            *error_counts(),
            sum_or_zero(COST, is_server_error()).alias("wasted_cost_usd"),
            F.max(LATENCY).alias("max_latency_ms"),
        )
    )
    sum_cols = ("requests", "server_errors", "wasted_cost_usd")
    episodes = (
        buckets.filter(is_failing(rule))
        .groupBy(SERVICE, F.session_window("bucket", f"{bucket_seconds} seconds"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("max_latency_ms").alias("max_latency_ms"),
        )
    )
    return episodes.select(
        SERVICE,
        F.col("session_window.start").alias("episode_start"),
        F.col("session_window.end").alias("episode_end"),
        *sum_cols,
        "max_latency_ms",
    )


def find_error_spikes(
    logs: DataFrame, baseline_hours: int = 24, factor: int = 3, min_errors: int = 3
) -> DataFrame:
    """Find hours whose client or server error rate is at least ``factor`` times the service baseline."""
    error_classes = {"client": is_client_error(), "server": is_server_error()}
    hourly_counts = (
        logs.filter(all_not_null("event_time"))
        .groupBy(SERVICE, bucket_number("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in error_classes.items()
            ),
        )
    )
    baseline_window = (
        Window.partitionBy(SERVICE).orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    class_stats = [
        F.struct(
            F.lit(name).alias("error_class"),
            "requests",
            F.col(name).alias("errors"),
            F.sum("requests").over(baseline_window).alias("baseline_requests"),
            F.sum(name).over(baseline_window).alias("baseline_errors"),
        )
        for name in error_classes
    ]
    hourly_stats = hourly_counts.withColumn("classes", F.array(*class_stats)).select(
        SERVICE,
        bucket_start_time("hour", HOUR).alias("hour_start"),
        F.inline("classes"),
    )
    # Cross-multiply to compare rates exactly. Use decimals because the products can overflow 64 bits.
    errors = F.col("errors").cast("decimal(18, 0)")
    baseline_errors = F.col("baseline_errors").cast("decimal(18, 0)")
    is_spike = errors * F.col("baseline_requests") >= baseline_errors * (
        F.col("requests") * factor
    )
    return hourly_stats.filter((F.col("errors") >= min_errors) & is_spike)


def find_log_gaps(logs: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each service's log.

    A gap still open at the table's latest timestamp has a null ``resumed_at``. No qualifying gap fits
    inside one bucket of ``threshold_seconds``, so only each bucket's first and last timestamps matter.
    """
    bucket_bounds = materialize(
        logs.filter(all_not_null("event_time"))
        .groupBy(
            SERVICE, bucket_number("event_time", threshold_seconds).alias("bucket")
        )
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    gap_end = F.coalesce("resumed_at", bucket_bounds.agg(F.max("last_seen")).scalar())
    resumed_at = F.lead("first_seen").over(
        Window.partitionBy(SERVICE).orderBy("bucket")
    )
    return (
        bucket_bounds.select(SERVICE, "last_seen", resumed_at.alias("resumed_at"))
        .withColumn("silent_seconds", seconds_between("last_seen", gap_end))
        .filter(F.col("silent_seconds") > threshold_seconds)
    )


def build_partial_error_bursts(logs: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate server errors into one partial burst per service and ``gap_seconds`` bucket."""
    return (
        logs.filter(all_not_null("event_time") & is_server_error())
        .groupBy(SERVICE, bucket_number("event_time", gap_seconds).alias("bucket"))
        .agg(
            F.min("event_time").alias("first_error"),
            F.max("event_time").alias("last_error"),
            F.count("*").alias("server_errors"),
            sum_or_zero(COST).alias("wasted_cost_usd"),
        )
        .drop("bucket")
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each service's partial or complete bursts that are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(SERVICE).orderBy("first_error")
    previous_end = F.max("last_error").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "starts",
            F.col("first_error") > previous_end + interval_seconds(gap_seconds),
        )
        .withColumn("burst", F.count_if("starts").over(window))
        .groupBy(SERVICE, "burst")
        .agg(
            F.min("first_error").alias("first_error"),
            F.max("last_error").alias("last_error"),
            F.sum("server_errors").alias("server_errors"),
            F.sum("wasted_cost_usd").alias("wasted_cost_usd"),
        )
        .drop("burst")
    )


def get_critical_request_context(
    logs: DataFrame, lookback: int = 5 * MINUTE, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each critical request with metrics from the preceding ``lookback`` seconds.

    The metrics cover the request's own service, plus server errors across all other services.
    """
    critical = materialize(
        score_costs(logs, thresholds)
        .filter(
            F.col("is_cost_anomaly") & is_server_error() & all_not_null("event_time")
        )
        .select("event_time", SERVICE, "http_status", COST)
    )
    events = logs.select(
        "event_time",
        SERVICE,
        LATENCY,
        F.lit(1).alias("requests"),
        F.when(is_server_error(), 1).alias("errors"),
    )
    service_measures = {"requests": F.sum, "errors": F.sum, LATENCY: F.max}

    def build_service_lookup() -> LookupTable:
        totals = compute_lookback_totals(
            events, critical, [SERVICE], "event_time", lookback, service_measures
        )
        return LookupTable(totals, [SERVICE, "event_time"])

    def build_fleet_lookup() -> LookupTable:
        errors = events.filter(all_not_null("errors"))
        totals = compute_lookback_totals(
            errors, critical, [], "event_time", lookback, {"errors": F.sum}
        )
        return LookupTable(
            totals.withColumnRenamed("errors", "all_errors"), ["event_time"]
        )

    service_lookup, fleet_lookup = run_concurrently(
        logs.sparkSession, build_service_lookup, build_fleet_lookup
    )
    joined = fleet_lookup.join(service_lookup.join(critical)).fillna(
        0, ["requests", "errors", "all_errors"]
    )
    return joined.select(
        *critical.columns,
        F.col("requests").alias("own_requests"),
        F.col("errors").alias("own_server_errors"),
        F.col(LATENCY).alias("own_max_latency_ms"),
        (F.col("all_errors") - F.col("errors")).alias("other_server_errors"),
    )
