"""Enrich each request by comparing it with its service's cost and latency baselines.

Cost is compared with a rolling window frame: the current request and up to 49 preceding requests of
the same service in ``REQUEST_ORDER``, regardless of time gaps. Latency is compared with the
service's exact p95 over its full history, so new requests can change the labels of old ones. To
filter by time, enrich first and filter afterwards.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from logtally.functions.numeric import rounded
from logtally.functions.requests import (
    cost_per_1k,
    is_error,
    is_server_error,
    wasted_cost,
)
from logtally.functions.scoring import (
    health_status,
    is_cost_anomaly,
    is_latency_tail,
    z_score,
)
from logtally.operators.staging import stage
from logtally.rules import Thresholds
from logtally.scale.joins import LookupTable
from logtally.scale.moments import with_trailing_moments
from logtally.scale.parallel import run_concurrently
from logtally.scale.percentiles import GroupHistogram
from logtally.scale.slices import GroupSizes
from logtally.scale.windows import with_trailing_window_columns
from logtally.schema import COST, ENRICHED_SCHEMA, LATENCY, REQUEST_ORDER, SERVICE

# Unrounded values of ``service_p95_ms`` and ``cost_z_score``, used to compute the flags.
TAIL_LIMIT = "tail_limit_ms"
EXACT_Z = "exact_z"

FRAME_COLUMNS = (
    "frame_rows",
    "rolling_cost_sum",
    "rolling_cost_mean",
    "rolling_cost_std",
)

CORE_COLUMNS = (
    "event_time",
    "service_name",
    "log_level",
    "http_status",
    "response_ms",
    "service_p95_ms",
    "estimated_cost_usd",
    "is_latency_tail",
    "cost_z_score",
    "is_cost_anomaly",
)


def frame_statistics(in_order: WindowSpec, frame_rows: int) -> dict[str, Column]:
    """Return the rolling cost statistics as window expressions.

    Rows with a null cost count towards the frame size but are excluded from the cost statistics.
    """
    frame = in_order.rowsBetween(1 - frame_rows, 0)
    return {
        "frame_rows": F.least(F.row_number().over(in_order), F.lit(frame_rows)),
        "rolling_cost_sum": F.sum(COST).over(frame),
        "rolling_cost_mean": F.avg(COST).over(frame),
        "rolling_cost_std": F.stddev_samp(COST).over(frame),
    }


def bulk_frame_statistics(
    ordered: DataFrame, groups: Sequence[str], frame_rows: int
) -> DataFrame:
    """Add :func:`frame_statistics` in bulk to requests that are already grouped and sorted."""
    return with_trailing_moments(ordered, groups, COST, frame_rows, FRAME_COLUMNS)


def with_cost_baseline(
    staged: DataFrame,
    frame_rows: int = Thresholds.frame_rows,
    order_by: Sequence[str] = REQUEST_ORDER,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add :func:`frame_statistics` to every request."""
    window_fn = partial(frame_statistics, frame_rows=frame_rows)
    bulk_fn = partial(bulk_frame_statistics, frame_rows=frame_rows)
    return with_trailing_window_columns(
        staged, [SERVICE], order_by, frame_rows, window_fn, sizes, bulk_fn
    )


def with_cost_scores(
    baseline_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the z-score, the anomaly flag and the rolling unit cost to rows with a baseline.

    The unit cost always divides by the full frame size, so it is too low for a service's first rows.
    """
    unit_cost = cost_per_1k("rolling_cost_sum", thresholds.frame_rows)
    scored = baseline_df.withColumn(
        EXACT_Z, z_score(COST, "rolling_cost_mean", "rolling_cost_std")
    )
    return scored.withColumns(
        {
            "cost_z_score": rounded(EXACT_Z, 2),
            "is_cost_anomaly": is_cost_anomaly(EXACT_Z, thresholds),
            "rolling_unit_cost_per_1k_req_usd": rounded(unit_cost, 4),
        }
    )


def score_costs(
    logs: DataFrame,
    thresholds: Thresholds = Thresholds(),
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Stage the requests and add their cost baseline and scores."""
    baseline_df = with_cost_baseline(stage(logs), thresholds.frame_rows, sizes=sizes)
    return with_cost_scores(baseline_df, thresholds)


def collect_latency_stats(
    logs: DataFrame, thresholds: Thresholds = Thresholds()
) -> GroupHistogram:
    """Count each service's requests and build the histogram for its ``TAIL_LIMIT`` in one scan."""
    return GroupHistogram(
        logs, [SERVICE], LATENCY, {TAIL_LIMIT: thresholds.tail_quantile}
    )


def tail_limits(logs: DataFrame, thresholds: Thresholds = Thresholds()) -> LookupTable:
    """Return a lookup table with each service's exact p95 latency as ``TAIL_LIMIT``."""
    return LookupTable(
        collect_latency_stats(logs, thresholds).percentiles().drop("value_count"),
        [SERVICE],
    )


def compute_baselines(
    logs: DataFrame, thresholds: Thresholds = Thresholds()
) -> tuple[DataFrame, LookupTable]:
    """Compute :func:`score_costs` and :func:`tail_limits` using one shared latency histogram.

    The returned lookup table also includes ``value_count``.
    """
    staged = stage(logs)
    latency_stats = collect_latency_stats(staged, thresholds)
    scored, latency_limits = run_concurrently(
        logs.sparkSession,
        lambda: score_costs(staged, thresholds, latency_stats.sizes),
        lambda: LookupTable(latency_stats.percentiles(), [SERVICE]),
    )
    return scored, latency_limits


def health_columns() -> dict[str, Column]:
    """Return the three columns of a scored request that depend on its service's ``TAIL_LIMIT``."""
    is_tail = is_latency_tail(TAIL_LIMIT)
    return {
        "service_p95_ms": rounded(TAIL_LIMIT, 2),
        "is_latency_tail": is_tail,
        "service_health_status": health_status("is_cost_anomaly", is_tail),
    }


def with_health(scored: DataFrame, latency_limits: LookupTable) -> DataFrame:
    """Add :func:`health_columns` to scored requests."""
    return latency_limits.join(scored).withColumns(health_columns())


def with_spend(logs: DataFrame) -> DataFrame:
    """Add the columns that need no baseline: wasted spend, unit cost and the error flags."""
    return logs.withColumns(
        {
            "wasted_cost_usd": rounded(wasted_cost(), 6),
            "cost_per_1k_req_usd": rounded(cost_per_1k(COST), 4),
            "is_error": is_error(),
            "is_server_error": is_server_error(),
        }
    )


def finalize_enrichment(scored: DataFrame, latency_limits: LookupTable) -> DataFrame:
    """Add the health and spend columns to scored requests and project to ``ENRICHED_SCHEMA``."""
    return with_spend(with_health(scored, latency_limits)).select(
        *ENRICHED_SCHEMA.names
    )


def enrich(logs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add spend, error flags, a tail latency flag, a cost score and a health label to each request."""
    return finalize_enrichment(*compute_baselines(logs, thresholds))


def enrich_core(logs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Enrich requests with only the observability columns: p95, tail latency flag and cost score."""
    return enrich(logs, thresholds).select(*CORE_COLUMNS)
