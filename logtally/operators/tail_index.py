"""Maintain each service's exact p95 incrementally, without rescanning its history.

The index stores a count for each distinct latency near a service's p95. Latencies below or above
that range are collapsed into a low or high sentinel value. The index has the same p95 as the raw
latencies as long as new requests do not move it outside the retained range.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.enrichment import TAIL_LIMIT
from logtally.rules import Thresholds
from logtally.scale.joins import LookupTable
from logtally.scale.percentiles import GroupHistogram
from logtally.schema import DOUBLE, LATENCY, LONG, SERVICE, STRING, build_schema
from logtally.sources.scratch import materialize

SCHEMA = build_schema(
    service_name=STRING, tail_limit_ms=DOUBLE, response_ms=DOUBLE, requests=LONG
)

# Retain latencies within this relative margin of the p95, or all latencies for low-volume services.
_NEAR_MARGIN_RATIO = 0.05
_SMALL_SERVICE_REQUESTS = 1_000

_OUT_OF_RANGE_SENTINEL = 1e300
# Any percentile interpolated from a sentinel has at least this magnitude.
_SENTINEL_DETECTION_THRESHOLD = 1e200


class IndexUpdate(NamedTuple):
    """The updated ``index`` and, in ``crossing``, services whose p95 may have crossed an existing latency."""

    index: DataFrame
    crossing: LookupTable


def build_index(
    requests: DataFrame, percentiles: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Build the index for ``requests``, given each service's ``TAIL_LIMIT`` and ``value_count``."""
    requests_with_latency = requests.drop(TAIL_LIMIT).filter(F.col(LATENCY).isNotNull())
    return (
        LookupTable(percentiles, [SERVICE])
        .join(requests_with_latency, "inner")
        .groupBy(SERVICE, TAIL_LIMIT, _latency_or_sentinel(*_near_threshold_bounds()))
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("requests"))
    )


def is_near_threshold() -> Column:
    """Return whether the index retains a latency, given its service's ``TAIL_LIMIT`` and ``value_count``."""
    return F.coalesce(
        _latency_or_sentinel(*_near_threshold_bounds()) == F.col(LATENCY), F.lit(False)
    )


def update_index(
    index: DataFrame,
    new_requests: DataFrame,
    read_full_history: Callable[[LookupTable], DataFrame],
    thresholds: Thresholds,
) -> IndexUpdate:
    """Merge new requests into the index for their services.

    ``read_full_history`` is called only for services whose p95 moves outside the retained range.
    """
    quantiles = {TAIL_LIMIT: thresholds.tail_quantile}
    latency = F.col(LATENCY)
    retained_latency = F.when(F.abs(latency) < _OUT_OF_RANGE_SENTINEL, latency)
    # With no retained latencies to compare against, new values map to a sentinel and the service is rescanned.
    bounds = index.groupBy(SERVICE).agg(
        F.when(
            F.min(latency) <= -_OUT_OF_RANGE_SENTINEL,
            F.coalesce(F.min(retained_latency), F.lit(_OUT_OF_RANGE_SENTINEL)),
        ).alias("low"),
        F.when(
            F.max(latency) >= _OUT_OF_RANGE_SENTINEL,
            F.coalesce(F.max(retained_latency), F.lit(-_OUT_OF_RANGE_SENTINEL)),
        ).alias("high"),
    )
    new_entries = LookupTable(bounds, [SERVICE]).join(
        new_requests.filter(latency.isNotNull())
    )
    new_entries = new_entries.groupBy(
        SERVICE, _latency_or_sentinel(F.col("low"), F.col("high"))
    )
    new_entries = new_entries.agg(F.count("*").alias("requests"))
    merged = materialize(index.unionByName(new_entries, allowMissingColumns=True))

    needs_rebuild = F.abs(TAIL_LIMIT) >= _SENTINEL_DETECTION_THRESHOLD
    percentiles = GroupHistogram(
        merged, [SERVICE], LATENCY, quantiles, F.col("requests")
    ).percentiles()
    percentiles = LookupTable(percentiles, [SERVICE], lost=F.count_if(needs_rebuild))
    updated_index = build_index(
        merged, percentiles.table.filter(~needs_rebuild), F.col("requests")
    )
    if percentiles.measured["lost"]:
        history = read_full_history(
            LookupTable(
                percentiles.table.filter(needs_rebuild).select(SERVICE), [SERVICE]
            )
        )
        history = materialize(history.select(SERVICE, LATENCY))
        recomputed_percentiles = GroupHistogram(
            history, [SERVICE], LATENCY, quantiles
        ).percentiles()
        updated_index = updated_index.union(
            build_index(history, recomputed_percentiles)
        )

    old_limit = F.col("limit_before")
    new_limit = F.col(TAIL_LIMIT)
    may_cross_limit = needs_rebuild | ((latency > old_limit) != (latency > new_limit))
    comparison = percentiles.join(
        index.withColumnRenamed(TAIL_LIMIT, "limit_before"), "inner"
    )
    return IndexUpdate(
        updated_index,
        LookupTable(
            comparison.filter(may_cross_limit).select(SERVICE).distinct(), [SERVICE]
        ),
    )


def _near_threshold_bounds() -> tuple[Column, Column]:
    limit = F.col(TAIL_LIMIT)
    margin = F.when(
        F.col("value_count") > _SMALL_SERVICE_REQUESTS,
        F.abs(limit) * _NEAR_MARGIN_RATIO,
    )
    return limit - margin, limit + margin


def _latency_or_sentinel(lower_bound: Column, upper_bound: Column) -> Column:
    """Return the latency, or a sentinel if it is out of bounds. Null bounds are ignored."""
    latency = F.col(LATENCY)
    return (
        F.when(latency < lower_bound, -_OUT_OF_RANGE_SENTINEL)
        .when(latency > upper_bound, _OUT_OF_RANGE_SENTINEL)
        .otherwise(latency)
        .alias(LATENCY)
    )
