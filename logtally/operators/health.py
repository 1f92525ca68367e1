"""Service health summaries, breakdowns by health label and error triage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import log_day
from logtally.functions.numeric import rounded, sum_or_zero
from logtally.functions.requests import (
    cost_per_1k,
    is_client_error,
    is_error,
    is_server_error,
    wasted_cost,
)
from logtally.operators.enrichment import (
    TAIL_LIMIT,
    collect_latency_stats,
    score_costs,
    with_health,
)
from logtally.operators.latency import estimate_tail_thresholds
from logtally.operators.staging import stage
from logtally.rules import CRITICAL, HEALTHY, WARNING, Thresholds
from logtally.scale.parallel import run_concurrently
from logtally.schema import COST, DOUBLE, LATENCY, LONG, SERVICE, STRING, build_schema

SUMS_SCHEMA = build_schema(
    service_name=STRING,
    requests=LONG,
    timed_requests=LONG,
    total_latency_ms=DOUBLE,
    max_latency_ms=DOUBLE,
    total_cost_usd=DOUBLE,
    wasted_cost_usd=DOUBLE,
    server_errors=LONG,
    cost_anomaly_count=LONG,
    critical_count=LONG,
)


def service_summary(
    logs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Summarize latency, total and wasted spend, unit cost, error rate and anomalies per service.

    The p95 is added after aggregation because none of these metrics needs it at the request level.
    """
    latency_stats = collect_latency_stats(stage(logs), thresholds)
    totals = aggregate_request_totals(
        score_costs(logs, thresholds, latency_stats.sizes)
    )
    return summarize_from_totals(totals, latency_stats.percentiles())


def summarize_services(enriched: DataFrame) -> DataFrame:
    """Compute :func:`service_summary` from requests that are already enriched."""
    return _summarize(
        aggregate_request_totals(enriched, F.col("service_p95_ms").alias(TAIL_LIMIT))
    )


def aggregate_request_totals(scored: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate requests into the ``SUMS_SCHEMA`` totals, by service and any ``extra_keys``."""
    is_anomaly = F.col("is_cost_anomaly")
    return scored.groupBy(SERVICE, *extra_keys).agg(
        F.count("*").alias("requests"),
        F.count(LATENCY).alias("timed_requests"),
        F.sum(LATENCY).alias("total_latency_ms"),
        F.max(LATENCY).alias("max_latency_ms"),
        F.sum(COST).alias("total_cost_usd"),
        F.sum(rounded(wasted_cost(), 6)).alias("wasted_cost_usd"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.count_if(is_anomaly).alias("cost_anomaly_count"),
        F.count_if(is_anomaly & is_server_error()).alias("critical_count"),
    )


def summarize_from_totals(totals: DataFrame, latency_limits: DataFrame) -> DataFrame:
    """Build the summary from :func:`aggregate_request_totals` and each service's ``TAIL_LIMIT``."""
    return _summarize(totals.unionByName(latency_limits, allowMissingColumns=True))


def _summarize(totals: DataFrame) -> DataFrame:
    requests = F.sum("requests")
    cost = F.sum("total_cost_usd")
    mean_latency = F.try_divide(F.sum("total_latency_ms"), F.sum("timed_requests"))
    summary = totals.groupBy(SERVICE).agg(
        requests.alias("total_requests"),
        rounded(mean_latency, 2).alias("avg_latency_ms"),
        rounded(F.max(TAIL_LIMIT), 2).alias("p95_latency_ms"),
        rounded(F.max("max_latency_ms"), 2).alias("max_latency_ms"),
        rounded(cost, 6).alias("total_cost_usd"),
        rounded(F.sum("wasted_cost_usd"), 6).alias("wasted_cost_usd"),
        rounded(cost_per_1k(cost, requests), 4).alias("unit_cost_per_1k_req_usd"),
        rounded(F.sum("server_errors") * 100.0 / requests, 2).alias(
            "server_error_rate_pct"
        ),
        F.sum("cost_anomaly_count").alias("cost_anomaly_count"),
        F.sum("critical_count").alias("critical_count"),
    )
    return summary.filter(F.col("total_requests").isNotNull())


def count_health_labels(enriched: DataFrame) -> DataFrame:
    """Count requests for each observed combination of service and health label."""
    return enriched.groupBy(SERVICE, "service_health_status").agg(
        F.count("*").alias("requests")
    )


def aggregate_spend_by_label(enriched: DataFrame) -> DataFrame:
    """Aggregate request count, spend and wasted spend by service and health label."""
    return enriched.groupBy(SERVICE, "service_health_status").agg(
        F.count("*").alias("requests"),
        F.sum(COST).alias("total_cost_usd"),
        sum_or_zero(COST, is_server_error()).alias("wasted_cost_usd"),
    )


def estimate_health_label_counts(
    logs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count health labels per service using an approximate p95, which saves one latency scan."""
    scored, latency_limits = run_concurrently(
        logs.sparkSession,
        lambda: score_costs(logs, thresholds),
        lambda: estimate_tail_thresholds(logs, thresholds),
    )
    labels = (HEALTHY, WARNING, CRITICAL)
    return (
        with_health(scored, latency_limits)
        .groupBy(SERVICE)
        .agg(
            F.count("*").alias("total_requests"),
            F.max(TAIL_LIMIT).alias("p95_estimate_ms"),
            *(
                _count_with_label(label).alias(f"{label.lower()}_count")
                for label in labels
            ),
        )
    )


def summarize_errors_by_class(logs: DataFrame) -> DataFrame:
    """Summarize client errors (4xx) and server errors (500 and above) per service."""
    return logs.groupBy(SERVICE).agg(
        F.count("*").alias("total_requests"),
        F.count_if(is_client_error()).alias("client_errors"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.count_if(F.col("http_status").isNull()).alias("unknown_status"),
        _percent_matching(is_error()).alias("error_rate_pct"),
    )


def drill_down(scored: DataFrame) -> DataFrame:
    """Aggregate traffic, anomalies and spend by service and day, with subtotals and a grand total.

    ``grain`` distinguishes the nulls in total rows from a null service name or day. Only the finest
    grain scans the requests; the others are rolled up from it.
    """
    is_anomaly = F.col("is_cost_anomaly")
    measures = {
        "requests": F.count("*"),
        "server_errors": F.count_if(is_server_error()),
        "cost_anomaly_count": F.count_if(is_anomaly),
        "critical_count": F.count_if(is_anomaly & is_server_error()),
        "total_cost_usd": sum_or_zero(COST),
        "wasted_cost_usd": sum_or_zero(COST, is_server_error()),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    daily_totals = scored.groupBy(SERVICE, log_day()).agg(*agg_exprs)
    grain = F.get(
        F.lit(["service_day", "service", "day", "all"]), F.grouping_id().cast("int")
    )
    return (
        daily_totals.cube(SERVICE, "log_day")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", SERVICE, "log_day", *measures)
        .withColumn(
            "unit_cost_per_1k_req_usd", cost_per_1k("total_cost_usd", F.col("requests"))
        )
    )


def _count_with_label(label: str) -> Column:
    return F.count_if(F.col("service_health_status") == label)


def _percent_matching(condition: Column) -> Column:
    return F.count_if(condition) * 100.0 / F.count("*")
