"""Exact and approximate (sketch-based) latency profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import log_day, week_start
from logtally.functions.numeric import all_not_null, rounded
from logtally.functions.scoring import is_latency_tail
from logtally.operators.enrichment import TAIL_LIMIT, collect_latency_stats
from logtally.rules import Thresholds
from logtally.scale import sketches
from logtally.scale.joins import LookupTable
from logtally.scale.percentiles import POOL, exact_percentiles, pooled_percentiles
from logtally.scale.ranking import with_rank
from logtally.schema import LATENCY, SERVICE
from logtally.sources.scratch import materialize

# Sized to keep the rank error safely below 0.1% for estimates and 1% for stored daily sketches.
ESTIMATE_SKETCH_SIZE = 10000
DAILY_SKETCH_SIZE = 800

PROFILE_COLUMNS = (
    SERVICE,
    "total_requests",
    "avg_latency_ms",
    "p95_latency_ms",
    "max_latency_ms",
)


def profile_latency(
    logs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each service's request count and mean, p95 and maximum latency in two scans."""
    latency_stats = collect_latency_stats(logs, thresholds)
    metrics = latency_stats.totals().unionByName(
        latency_stats.percentiles(), allowMissingColumns=True
    )
    return metrics.groupBy(SERVICE).agg(
        F.max("row_count").alias("total_requests"),
        rounded(F.max("value_mean"), 2).alias("avg_latency_ms"),
        rounded(F.max(TAIL_LIMIT), 2).alias("p95_latency_ms"),
        rounded(F.max("value_max"), 2).alias("max_latency_ms"),
    )


def sort_by_p95_desc(profile: DataFrame) -> DataFrame:
    """Order services by their p95, highest first."""
    return profile.orderBy(
        F.desc_nulls_last("p95_latency_ms"), F.asc_nulls_last(SERVICE)
    )


def with_latency_rank(profile: DataFrame) -> DataFrame:
    """Add ``latency_rank``, 1 for the highest p95; ties share a rank."""
    return with_rank(profile, [F.desc_nulls_last("p95_latency_ms")], "latency_rank")


def with_service_percentiles(logs: DataFrame) -> DataFrame:
    """Add the service's unrounded p95 and p99 to every request, and flag latencies above each."""
    quantiles = {"service_p95_ms": 0.95, "service_p99_ms": 0.99}
    percentiles = exact_percentiles(logs, [SERVICE], LATENCY, quantiles).select(
        SERVICE, *quantiles
    )
    flags = {
        "is_latency_tail": is_latency_tail("service_p95_ms"),
        "is_p99_tail": is_latency_tail("service_p99_ms"),
    }
    return LookupTable(percentiles, [SERVICE]).join(logs).withColumns(flags)


def compute_tail_ratios(
    logs: DataFrame,
    latency_limits: LookupTable,
    expected_range: tuple[float, float] = (0.01, 0.10),
) -> DataFrame:
    """Compute the fraction of each service's non-null latencies that exceed its p95.

    ``plausible`` is true when that fraction is within ``expected_range``.
    """
    counts = (
        latency_limits.join(logs.select(SERVICE, LATENCY))
        .groupBy(SERVICE)
        .agg(
            F.count(LATENCY).alias("timed_requests"),
            F.count_if(is_latency_tail(TAIL_LIMIT)).alias("tail_requests"),
        )
    )
    tail_ratio = F.try_divide("tail_requests", "timed_requests")
    return counts.withColumns(
        {"tail_share": tail_ratio, "plausible": tail_ratio.between(*expected_range)}
    )


def detect_latency_degradation(
    logs: DataFrame, baseline_days: int = 7, factor: float = 1.5, min_requests: int = 20
) -> DataFrame:
    """Compare each service's daily p95 with its p95 over the preceding ``baseline_days`` combined.

    ``is_degraded`` is null if the day or its baseline has fewer than ``min_requests`` latencies.
    """
    latencies = logs.filter(all_not_null("event_time")).select(
        SERVICE, log_day(), LATENCY
    )
    pools = F.array(
        *(
            F.struct(
                F.date_add("log_day", offset).alias("log_day"),
                F.lit(offset == 0).alias("own"),
            )
            for offset in range(baseline_days + 1)
        )
    )
    pooled = pooled_percentiles(
        latencies, [SERVICE], "log_day", pools, LATENCY, {"p95": 0.95}
    )

    is_current_day = F.col(POOL)["own"]
    count = F.col("value_count")
    p95 = F.col("p95")
    daily_stats = pooled.groupBy(SERVICE, F.col(POOL)["log_day"].alias("log_day")).agg(
        F.max(F.when(is_current_day, count)).alias("requests"),
        F.max(F.when(is_current_day, p95)).alias("p95_latency_ms"),
        F.max(F.when(~is_current_day, count).otherwise(0)).alias("baseline_requests"),
        F.max(F.when(~is_current_day, p95)).alias("baseline_p95_ms"),
    )
    has_min_requests = F.least("requests", "baseline_requests") >= min_requests
    is_degraded = F.when(
        has_min_requests, F.col("p95_latency_ms") > F.col("baseline_p95_ms") * factor
    )
    return daily_stats.filter(all_not_null("requests")).withColumn(
        "is_degraded", is_degraded
    )


def estimate_percentiles(
    logs: DataFrame, sketch_size: int = ESTIMATE_SKETCH_SIZE
) -> DataFrame:
    """Estimate the median, p95 and p99 per service and across all services in a single scan."""
    service_sketches = materialize(
        sketches.sketch_groups(logs, [SERVICE], LATENCY, sketch_size)
    )
    fleet_sketch = sketches.merge_sketches(
        service_sketches.withColumn("grain", F.lit("all")), ["grain"]
    )
    return (
        service_sketches.withColumn("grain", F.lit("service"))
        .unionByName(fleet_sketch, allowMissingColumns=True)
        .select(
            "grain",
            SERVICE,
            sketches.value_count().alias("requests"),
            *(
                sketches.quantile(percent / 100).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
        )
    )


def estimate_tail_thresholds(
    logs: DataFrame,
    thresholds: Thresholds = Thresholds(),
    sketch_size: int = ESTIMATE_SKETCH_SIZE,
) -> LookupTable:
    """Approximate ``enrichment.tail_limits`` using one scan instead of two."""
    tail_limit = sketches.quantile(thresholds.tail_quantile).alias(TAIL_LIMIT)
    service_sketches = sketches.sketch_groups(logs, [SERVICE], LATENCY, sketch_size)
    return LookupTable(service_sketches.select(SERVICE, tail_limit), [SERVICE])


def build_daily_sketches(
    logs: DataFrame, sketch_size: int = DAILY_SKETCH_SIZE
) -> DataFrame:
    """Build one compact, mergeable latency sketch per service and day."""
    latencies = logs.filter(all_not_null("event_time")).select(
        SERVICE, log_day(), LATENCY
    )
    return sketches.sketch_groups(latencies, [SERVICE, "log_day"], LATENCY, sketch_size)


def estimate_weekly_percentiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each service's weekly median and p95 using only :func:`build_daily_sketches` output."""
    weekly_sketch = F.kll_merge_agg_double(sketches.SKETCH)
    return daily_sketches.groupBy(SERVICE, week_start("log_day")).agg(
        F.count("*").cast("int").alias("active_days"),
        sketches.value_count(weekly_sketch).alias("requests"),
        sketches.quantile(0.5, weekly_sketch).alias("p50_ms"),
        sketches.quantile(0.95, weekly_sketch).alias("p95_ms"),
    )
