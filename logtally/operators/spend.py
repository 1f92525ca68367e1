"""Spend analysis: totals, time series and cost breakdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import (
    HOUR,
    bucket_number,
    hour_start,
    log_day,
    week_start,
)
from logtally.functions.numeric import all_not_null, correlation, rounded, sum_or_zero
from logtally.functions.requests import cost_per_1k, is_server_error, wasted_cost
from logtally.rules import CostRates
from logtally.scale.ranking import with_rank
from logtally.schema import COST, LATENCY, RESOURCE_COLUMNS, SERVICE
from logtally.sources.scratch import materialize


def compute_service_metrics(logs: DataFrame) -> DataFrame:
    """Compute request count, mean latency and spend per service. Also supports streaming input."""
    return logs.groupBy(SERVICE).agg(
        F.count("*").alias("total_requests"),
        rounded(F.avg(LATENCY), 2).alias("avg_latency_ms"),
        rounded(F.sum(COST), 6).alias("total_cost_usd"),
    )


def sort_by_cost_desc(metrics: DataFrame) -> DataFrame:
    """Order services by their spend, highest first."""
    return metrics.orderBy(
        F.desc_nulls_last("total_cost_usd"), F.asc_nulls_last(SERVICE)
    )


def with_cost_rank(metrics: DataFrame) -> DataFrame:
    """Add ``cost_rank``, 1 for the highest spend; ties share a rank."""
    return with_rank(metrics, [F.desc_nulls_last("total_cost_usd")], "cost_rank")


def summarize_fleet(logs: DataFrame) -> DataFrame:
    """Return one row with fleet-wide requests, spend, wasted spend and cost per thousand requests."""
    return logs.agg(
        F.count("*").alias("total_requests"),
        rounded(F.sum(COST), 6).alias("total_cost_usd"),
        rounded(F.sum(rounded(wasted_cost(), 6)), 6).alias("wasted_cost_usd"),
        rounded(cost_per_1k(F.sum(COST), F.count("*")), 4).alias(
            "unit_cost_per_1k_req_usd"
        ),
    )


def build_hourly_series(logs: DataFrame) -> DataFrame:
    """Aggregate requests, spend and mean latency per service and hour. Empty hours are omitted."""
    return logs.groupBy(SERVICE, hour_start()).agg(
        F.count("*").alias("requests"),
        F.sum(COST).alias("total_cost_usd"),
        F.avg(LATENCY).alias("avg_latency_ms"),
    )


def correlate_cost_with_latency(logs: DataFrame) -> DataFrame:
    """Compute each service's cost-latency correlation at request and hourly grain in one scan."""
    hour = bucket_number("event_time", HOUR).alias("hour")
    complete_pairs = logs.filter(all_not_null(LATENCY, COST)).select(
        SERVICE, hour, LATENCY, COST
    )
    hourly_rollup = complete_pairs.groupingSets(
        [[SERVICE, "hour"], [SERVICE]], SERVICE, "hour"
    ).agg(
        (F.grouping("hour") == 1).alias("is_total"),
        F.count("*").alias("requests"),
        correlation(LATENCY, COST).alias("correlation"),
        F.avg(LATENCY).alias("latency"),
        F.sum(COST).alias("cost"),
    )
    is_total = F.col("is_total")
    is_hourly = F.col("hour").isNotNull()
    hourly_correlation = correlation(
        F.when(is_hourly, F.col("latency")), F.when(is_hourly, F.col("cost"))
    )
    return hourly_rollup.groupBy(SERVICE).agg(
        F.max(F.when(is_total, F.col("requests"))).alias("paired_requests"),
        F.max(F.when(is_total, F.col("correlation"))).alias("request_correlation"),
        F.count("hour").alias("active_hours"),
        hourly_correlation.alias("hourly_correlation"),
    )


def split_cost_by_resource(
    logs: DataFrame, rates: CostRates = CostRates()
) -> DataFrame:
    """Break down spend into CPU, memory and latency costs by service, day and server error flag."""
    return (
        logs.filter(all_not_null("event_time", LATENCY, *RESOURCE_COLUMNS))
        .groupBy(SERVICE, log_day(), is_server_error().alias("is_server_error"))
        .agg(
            F.count("*").alias("requests"),
            (F.sum("cpu_utilization") * rates.cpu).alias("cpu_cost_usd"),
            (F.sum("memory_utilization") * rates.memory).alias("memory_cost_usd"),
            (F.sum(LATENCY) * rates.latency).alias("latency_cost_usd"),
            F.sum(COST).alias("stored_cost_usd"),
        )
    )


def explain_weekly_change(logs: DataFrame) -> DataFrame:
    """Compare each service's weekly spend with the previous calendar week.

    The change from ``prior_cost_usd`` to ``cost_at_prior_unit_usd`` is due to request volume. The
    remaining change to ``total_cost_usd`` is due to unit cost.
    """
    weekly_totals = (
        logs.filter(all_not_null("event_time"))
        .groupBy(SERVICE, week_start())
        .agg(F.count("*").alias("requests"), sum_or_zero(COST).alias("total_cost_usd"))
    )
    week_window = Window.partitionBy(SERVICE).orderBy("week_start")
    has_prior_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    comparison = weekly_totals.withColumns(
        {
            "unit_cost_per_1k_req_usd": cost_per_1k(
                "total_cost_usd", F.col("requests")
            ),
            "prior_requests": F.when(
                has_prior_week, F.lag("requests").over(week_window)
            ),
            "prior_cost_usd": F.when(
                has_prior_week, F.lag("total_cost_usd").over(week_window)
            ),
        }
    )
    cost_at_prior_rate = (
        F.col("requests") * F.col("prior_cost_usd") / F.col("prior_requests")
    )
    return comparison.withColumn("cost_at_prior_unit_usd", cost_at_prior_rate)


def rank_services_by_wasted_spend(logs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's ``top_n`` services by spend on server errors, with their share of daily waste."""
    wasted_spend = F.col("wasted_cost_usd")
    daily_waste = (
        logs.filter(all_not_null("event_time") & is_server_error())
        .groupBy(log_day(), SERVICE)
        .agg(
            F.count("*").alias("server_errors"),
            rounded(F.sum(COST), 6).alias("wasted_cost_usd"),
        )
        .filter(wasted_spend > 0)
    )
    daily_waste = materialize(daily_waste)
    rank_window = Window.partitionBy("log_day").orderBy(
        wasted_spend.desc(), F.asc_nulls_last(SERVICE)
    )
    ranked = daily_waste.withColumn("waste_rank", F.row_number().over(rank_window))
    daily_totals = daily_waste.groupBy("log_day").agg(
        F.sum(wasted_spend).alias("day_total")
    )
    share = (wasted_spend / F.col("day_total")).alias("share_of_day")
    return (
        ranked.filter(F.col("waste_rank") <= top_n)
        .join(daily_totals, "log_day")
        .select("log_day", "waste_rank", SERVICE, "server_errors", wasted_spend, share)
    )
