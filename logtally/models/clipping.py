"""Baseline request cost per service, estimated by iterative sigma clipping.

Clipping often takes dozens of iterations, so a scan per iteration would be wasteful. Instead, one
scan aggregates the costs into narrow histogram bins, and the iterations run on each service's bins.
This is exact as long as every threshold falls between two bins. If one falls inside a bin, clipping
pauses for that service and its remaining costs are re-aggregated in another pass.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.numeric import all_not_null, log_scale_bin
from logtally.scale.joins import LookupTable
from logtally.schema import COST, DOUBLE, INT, LONG, SERVICE, build_schema
from logtally.sources.scratch import materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_UNIT = 1e-9

# Statistics stored for each bin, in this order.
_BIN_AGGREGATES = ("min", "max", "count", "sum", "var_pop")

# ``ceiling`` is set if another pass is needed; otherwise the three ``kept_*`` columns are set.
_PASS_SCHEMA = build_schema(
    rounds=INT,
    seen_requests=LONG,
    seen_cost=DOUBLE,
    ceiling=DOUBLE,
    kept_requests=LONG,
    kept_cost=DOUBLE,
    kept_max=DOUBLE,
)


def clip_costs(
    logs: DataFrame, deviations: float = 3.0, cells_per_e: int = 16384
) -> DataFrame:
    """Remove costs more than ``deviations`` standard deviations above the mean, until convergence.

    Each service has at most ``70 * cells_per_e`` bins, regardless of traffic volume.
    ``cells_per_e`` affects only the number of scans, never the result.
    """

    @F.pandas_udf(_PASS_SCHEMA)
    def sigma_clip(service_bins: pd.Series) -> pd.DataFrame:
        results = [_sigma_clip_bins(bins, deviations) for bins in service_bins]
        return pd.DataFrame(results, columns=_PASS_SCHEMA.names)

    bin_stats = F.array(
        *(F.call_function(name, COST).cast("double") for name in _BIN_AGGREGATES)
    )
    all_costs = costs = logs.where(all_not_null(COST)).select(SERVICE, COST)
    all_passes = None
    while True:
        clipped = (
            costs.groupBy(SERVICE, log_scale_bin(COST, _MIN_UNIT, cells_per_e))
            .agg(bin_stats.alias("cell"))
            .groupBy(SERVICE)
            .agg(F.flatten(F.sort_array(F.collect_list("cell"))).alias("cells"))
            .select(SERVICE, sigma_clip("cells").alias("outcome"))
            .select(SERVICE, "outcome.*")
        )
        pass_df, metrics = materialize_with_metrics(
            clipped, unfinished=F.count("ceiling")
        )
        all_passes = pass_df if all_passes is None else all_passes.union(pass_df)
        if not metrics["unfinished"]:
            break
        thresholds = LookupTable(
            pass_df.select(SERVICE, "ceiling").dropna(subset="ceiling"), [SERVICE]
        )
        costs = thresholds.join(all_costs, "semi", F.col(COST) <= F.col("ceiling"))

    kept_requests = F.max("kept_requests")
    kept_cost = F.max("kept_cost")
    return all_passes.groupBy(SERVICE).agg(
        F.sum("rounds").cast("int").alias("rounds"),
        kept_requests.alias("kept_requests"),
        (F.max("seen_requests") - kept_requests).alias("removed_requests"),
        (kept_cost / kept_requests).alias("baseline_cost_usd"),
        F.max("kept_max").alias("max_kept_cost_usd"),
        (F.max_by("seen_cost", "seen_requests") - kept_cost).alias("removed_cost_usd"),
    )


def _sigma_clip_bins(bins: np.ndarray, deviations: float) -> dict:
    """Sigma-clip one service's sorted bins, stopping early if a threshold falls inside a bin."""
    bin_min, bin_max, bin_count, bin_sum, bin_var = bins.reshape(
        -1, len(_BIN_AGGREGATES)
    ).T
    result = {"rounds": 0, "seen_requests": bin_count.sum(), "seen_cost": bin_sum.sum()}
    n_bins = len(bin_min)
    while bin_min[0] < bin_max[n_bins - 1]:
        counts = bin_count[:n_bins]
        sums = bin_sum[:n_bins]
        mean = sums.sum() / counts.sum()
        sum_sq = np.sum(counts * (bin_var[:n_bins] + (sums / counts - mean) ** 2))
        threshold = mean + deviations * np.sqrt(sum_sq / (counts.sum() - 1))
        if not bin_max[n_bins - 1] > threshold:
            break
        result["rounds"] += 1
        n_bins = np.searchsorted(bin_max, threshold, side="right")
        if bin_min[n_bins] <= threshold:
            return {**result, "ceiling": threshold}
    return {
        **result,
        "kept_requests": bin_count[:n_bins].sum(),
        "kept_cost": bin_sum[:n_bins].sum(),
        "kept_max": bin_max[n_bins - 1],
    }
