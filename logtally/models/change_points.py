"""Change point detection for sustained cost shifts, which a rolling z-score quickly adapts to."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logtally.functions.clock import log_day
from logtally.functions.numeric import all_not_null
from logtally.functions.requests import is_server_error
from logtally.scale.percentiles import exact_percentiles
from logtally.schema import COST, DOUBLE, INT, SERVICE, build_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHANGE_POINT_SCHEMA = build_schema(
    place=INT, split_depth=INT, cost_before_usd=DOUBLE, cost_after_usd=DOUBLE
)

# Splits with squared errors within this relative tolerance are tied; the earliest is chosen.
_TIE_TOLERANCE = 1e-9


def find_cost_shifts(
    logs: DataFrame, min_days: int = 3, min_change: float = 0.1
) -> DataFrame:
    """Find change points in each service's daily median cost using binary segmentation.

    Server errors are excluded. A split needs at least ``min_days`` points on each side and is
    accepted if the mean changes by more than ``min_change`` relative to the earlier segment. Each
    service's series has one point per day, regardless of traffic volume.
    """

    @F.pandas_udf(ArrayType(_CHANGE_POINT_SCHEMA))
    def find_change_points(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda series: list(_segment_series(series, min_days, min_change))
        )

    served_df = logs.where(all_not_null("event_time") & ~is_server_error()).select(
        "*", log_day()
    )
    change_day = F.get("days.log_day", "place").alias("change_day")
    return (
        exact_percentiles(served_df, [SERVICE, "log_day"], COST, {"median": 0.5})
        .groupBy(SERVICE)
        .agg(F.sort_array(F.collect_list(F.struct("log_day", "median"))).alias("days"))
        .select(SERVICE, "days", F.inline_outer(find_change_points("days.median")))
        .where(all_not_null("place"))
        .select(SERVICE, change_day, "split_depth", "cost_before_usd", "cost_after_usd")
    )


def _segment_series(
    series: np.ndarray, min_days: int, min_change: float
) -> Iterator[tuple[int, int, float, float]]:
    """Yield ``(index, depth, mean_before, mean_after)`` for each accepted split."""
    segments = [(0, len(series), 1)]
    while segments:
        start, end, depth = segments.pop()
        candidates = range(start + min_days, end - min_days + 1)
        if not candidates:
            continue
        errors = np.array(
            [_squared_error(series[start:i], series[i:end]) for i in candidates]
        )
        split = candidates[np.argmax(errors <= errors.min() * (1 + _TIE_TOLERANCE))]
        mean_before = series[start:split].mean()
        mean_after = series[split:end].mean()
        if abs(mean_after - mean_before) > min_change * abs(mean_before):
            yield split, depth, mean_before, mean_after
            segments += [(start, split, depth + 1), (split, end, depth + 1)]


def _squared_error(*segments: np.ndarray) -> float:
    return sum(len(segment) * segment.var() for segment in segments)
