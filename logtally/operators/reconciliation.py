"""Reconcile tables that should match and report their differences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.numeric import sum_or_zero
from logtally.schema import COST, SERVICE

# Columns produced by both the stored enriched mart and the live core view.
PARITY_COLUMNS = (
    "event_time",
    "service_name",
    "response_ms",
    "service_p95_ms",
    "is_latency_tail",
    "cost_z_score",
    "is_cost_anomaly",
)


def find_mismatched_rows(
    mart: DataFrame, view: DataFrame, columns: Sequence[str] = PARITY_COLUMNS
) -> DataFrame:
    """Return the multiset symmetric difference, with each row's ``side`` and unmatched ``copies``.

    The comparison is null-safe. A single shuffle covers both directions and aggregates duplicates.
    """
    signed_rows = mart.select(*columns, F.lit(1).alias("sign")).union(
        view.select(*columns, F.lit(-1))
    )
    count_diff = F.sum("sign")
    side = F.when(count_diff > 0, "mart").otherwise("view")
    return (
        signed_rows.groupBy(*columns)
        .agg(side.alias("side"), F.abs(count_diff).alias("copies"))
        .filter(F.col("copies") > 0)
    )


def summarize_parity_by_service(mart: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Count matched and unmatched rows per service, given the output of :func:`find_mismatched_rows`."""
    sides = ("mart", "view")
    unmatched_aggs = [
        F.sum(F.when(F.col("side") == side, F.col("copies"))).alias(side)
        for side in sides
    ]
    # Pre-aggregate each table so that it contributes only one row per service to the union.
    mart_counts = mart.groupBy(SERVICE).agg(F.count("*").alias("stored"))
    counts = mart_counts.unionByName(
        mismatches.groupBy(SERVICE).agg(*unmatched_aggs), allowMissingColumns=True
    )
    mart_total, mart_only, view_only = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("stored", *sides)
    )
    return counts.groupBy(SERVICE).agg(
        (mart_total - mart_only).alias("matched_rows"),
        mart_only.alias("mart_only_rows"),
        view_only.alias("view_only_rows"),
        (mart_only + view_only == 0).alias("passed"),
    )


def reconcile_totals(
    logs: DataFrame, summary: DataFrame, tolerance: float = 0.0001
) -> DataFrame:
    """Return one row comparing the service summary totals with the raw log totals.

    Counts must match exactly. Costs are rounded per service, so may differ by a relative ``tolerance``.
    """
    raw_rows = logs.select(F.lit(1).alias("raw_request"), COST)
    summary_rows = summary.select("total_requests", "total_cost_usd")
    combined = raw_rows.unionByName(summary_rows, allowMissingColumns=True)
    totals = combined.agg(
        F.count("raw_request").alias("raw_requests"),
        F.coalesce(F.sum("total_requests"), F.lit(0)).alias("summary_requests"),
        sum_or_zero(COST).alias("raw_cost_usd"),
        sum_or_zero("total_cost_usd").alias("summary_cost_usd"),
    )
    counts_match = F.col("raw_requests") == F.col("summary_requests")
    cost_diff = F.abs(F.col("raw_cost_usd") - F.col("summary_cost_usd"))
    costs_match = cost_diff <= F.abs("raw_cost_usd") * tolerance
    return totals.withColumns(
        {
            "counts_match": counts_match,
            "costs_match": costs_match,
            "passed": counts_match & costs_match,
        }
    )
