"""Release safety metrics: canary analysis and error budget tracking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import HOUR, bucket_number, log_day
from logtally.functions.numeric import all_not_null
from logtally.functions.requests import is_server_error
from logtally.operators.incidents import error_counts
from logtally.scale.joins import LookupTable
from logtally.schema import COST, LATENCY, SERVICE

# The capture group extracts the baseline service's name from the canary name.
CANARY_NAME_PATTERN = r"^(.+)-canary-[^-]+$"


def compare_canaries(
    logs: DataFrame,
    name_pattern: str = CANARY_NAME_PATTERN,
    min_requests: int = 30,
    max_ratio: float = 1.25,
) -> DataFrame:
    """Compare each canary's latency, cost and server errors with its baseline service.

    The baseline is measured over the same hours and weighted by the canary's hourly traffic, which
    controls for time of day and shared incidents. Hours without baseline traffic are excluded.
    ``is_worse`` is true if the latency or cost ratio exceeds ``max_ratio``, or if server errors are
    more than three standard deviations above the expected count.
    """
    hourly_metrics = LookupTable(
        logs.filter(all_not_null(SERVICE, "event_time", LATENCY, COST))
        .groupBy(SERVICE, bucket_number("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            F.struct(
                F.avg(LATENCY).alias("latency"),
                F.avg(COST).alias("cost"),
                (F.count_if(is_server_error()) / F.count("*")).alias("errors"),
            ).alias("usual"),
        ),
        [SERVICE, "hour"],
    )
    canary_metrics = hourly_metrics.table.filter(
        F.col(SERVICE).rlike(name_pattern)
    ).select(
        F.col(SERVICE).alias("canary_name"),
        F.regexp_extract(SERVICE, name_pattern, 1).alias(SERVICE),
        "hour",
        F.col("requests").alias("weight"),
        F.col("usual").alias("seen"),
    )

    def weighted_sum(column: str) -> Column:
        return F.sum(F.col(column) * F.col("weight"))

    def ratio_to_baseline(metric: str) -> Column:
        return F.try_divide(
            weighted_sum(f"seen.{metric}"), weighted_sum(f"usual.{metric}")
        )

    comparison = (
        hourly_metrics.join(canary_metrics, "inner")
        .groupBy("canary_name", SERVICE)
        .agg(
            F.sum("weight").alias("requests"),
            ratio_to_baseline("latency").alias("latency_ratio"),
            ratio_to_baseline("cost").alias("cost_ratio"),
            F.round(weighted_sum("seen.errors")).cast("long").alias("server_errors"),
            weighted_sum("usual.errors").alias("expected_errors"),
        )
    )
    # Model errors as Poisson counts. Adding 1 to the variance avoids flagging a few isolated errors.
    expected_errors = F.col("expected_errors")
    has_excess_errors = F.col("server_errors") > expected_errors + 3 * F.sqrt(
        expected_errors + 1
    )
    is_worse = has_excess_errors | (
        F.greatest("latency_ratio", "cost_ratio") > max_ratio
    )
    return comparison.withColumn(
        "is_worse", F.when(F.col("requests") >= min_requests, is_worse)
    )


def track_error_budget(
    logs: DataFrame, allowed_error_rate: float = 0.01, window_days: int = 28
) -> DataFrame:
    """Compute each service's daily burn rate and rolling error budget consumption.

    ``burn_rate`` is the daily server error rate divided by the allowed rate. ``budget_used`` is the
    same ratio over the last ``window_days`` calendar days; above 1, the availability SLO is missed.
    """
    daily_counts = (
        logs.filter(all_not_null("event_time"))
        .groupBy(SERVICE, log_day())
        .agg(*error_counts())
    )
    rolling_window = (
        Window.partitionBy(SERVICE)
        .orderBy(F.unix_date("log_day"))
        .rangeBetween(1 - window_days, 0)
    )
    errors = F.col("server_errors")
    requests = F.col("requests")
    rolling_error_rate = F.sum(errors).over(rolling_window) / F.sum(requests).over(
        rolling_window
    )
    return (
        daily_counts.withColumn("burn_rate", errors / requests / allowed_error_rate)
        .withColumn("budget_used", rolling_error_rate / allowed_error_rate)
        .withColumn("objective_missed", F.col("budget_used") > 1)
    )
