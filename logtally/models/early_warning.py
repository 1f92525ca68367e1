"""Predict the probability that a service will be failing in the next ten minutes.

Each time bucket is described by a few discrete signals, the most predictive first. Its risk is the
historical rate at which buckets with the same signals were followed by failure. Rare combinations
are smoothed toward the estimate without their last signal, recursively backing off to the overall
rate. The model needs one aggregation, is calibrated by construction, and is independent of
partitioning and row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start_time,
    log_day,
)
from logtally.functions.numeric import all_not_null, total
from logtally.functions.requests import is_failing, is_server_error
from logtally.models.holdout import materialize_with_holdout
from logtally.operators.incidents import BUCKET_SECONDS, error_counts
from logtally.rules import FailureRule
from logtally.scale.joins import LookupTable
from logtally.schema import LATENCY, SERVICE

SIGNALS = ("closing_errors", "errors", "slow", "surge", "traffic")

_CLOSING_SECONDS = 3 * MINUTE
_BASELINE_BUCKETS = 24 * HOUR // BUCKET_SECONDS
_ERROR_RATE_BIN_EDGES = (0.1, 0.25, 0.4)
_TRAFFIC_BIN_EDGES = (4, 16, 64, 256)
_SLOW_LOG_RATIO = 0.5
_SURGE_RATIO = 3.0

# Pseudocount added to denominators so that one error in one request is not an extreme error rate.
_DAMPING_REQUESTS = 2

# Weight of the prior (the coarser estimate), as an equivalent number of buckets.
_PRIOR_BUCKETS = 10.0


def backtest_warnings(
    logs: DataFrame, days: int = 7, rule: FailureRule = FailureRule()
) -> DataFrame:
    """Score the buckets of the last ``days`` days with a model trained on the earlier days."""
    buckets, holdout_start = materialize_with_holdout(
        compute_bucket_signals(logs, rule), days
    )
    # Exclude the last bucket before the holdout to avoid leakage: its label is in the holdout.
    label_day = log_day(bucket_start_time(F.col("bucket") + 1, BUCKET_SECONDS))
    risk_lookup = LookupTable(
        fit_risk_table(buckets, trains=label_day < holdout_start), SIGNALS
    )
    scored_df = risk_lookup.join(buckets.filter(F.col("log_day") >= holdout_start))
    return scored_df.select(SERVICE, "bucket_start", "fails_next", "risk")


def compute_bucket_signals(
    logs: DataFrame, rule: FailureRule = FailureRule()
) -> DataFrame:
    """Compute the ``SIGNALS`` and the ``fails_next`` label for each service's non-empty buckets.

    The label is whether the immediately following bucket fails. The signals use no data later than
    their own bucket.
    """
    is_closing = (
        bucket_number("event_time", 1) % BUCKET_SECONDS
        >= BUCKET_SECONDS - _CLOSING_SECONDS
    )
    buckets = (
        logs.filter(all_not_null("event_time"))
        .withColumns(
            {
                "bucket": bucket_number("event_time", BUCKET_SECONDS),
                "closing": is_closing,
            }
        )
        .groupBy(SERVICE, "bucket")
        .agg(
            *error_counts(),
            F.count_if("closing").alias("closing_requests"),
            F.count_if(F.col("closing") & is_server_error()).alias(
                "closing_server_errors"
            ),
            F.avg(F.when(F.col(LATENCY) >= 0, F.log1p(LATENCY))).alias("log_latency"),
        )
    )

    def bin_error_rate(errors: str, requests: str) -> Column:
        return _bin_index(
            F.col(errors) / (F.col(requests) + _DAMPING_REQUESTS), _ERROR_RATE_BIN_EDGES
        )

    window = Window.partitionBy(SERVICE).orderBy("bucket")
    past_day = window.rangeBetween(-_BASELINE_BUCKETS, -1)
    baseline_requests = (
        F.coalesce(F.sum("requests").over(past_day), F.lit(0)) / _BASELINE_BUCKETS
    )
    is_surge = F.col("requests") > baseline_requests * _SURGE_RATIO + _DAMPING_REQUESTS
    is_slow = (
        F.col("log_latency") - F.avg("log_latency").over(past_day) > _SLOW_LOG_RATIO
    )
    fails_next = F.max(is_failing(rule)).over(window.rangeBetween(1, 1))
    bucket_start = bucket_start_time("bucket", BUCKET_SECONDS)
    return buckets.select(
        SERVICE,
        "bucket",
        bucket_start.alias("bucket_start"),
        log_day(bucket_start),
        bin_error_rate("closing_server_errors", "closing_requests").alias(
            "closing_errors"
        ),
        bin_error_rate("server_errors", "requests").alias("errors"),
        F.coalesce(is_slow, F.lit(False)).alias("slow"),
        is_surge.alias("surge"),
        _bin_index(F.col("requests"), _TRAFFIC_BIN_EDGES).alias("traffic"),
        F.coalesce(fails_next, F.lit(False)).alias("fails_next"),
    )


def fit_risk_table(buckets: DataFrame, trains: Column) -> DataFrame:
    """Estimate the ``risk`` of each observed signal combination from the rows matching ``trains``.

    There are at most 320 combinations, regardless of input size.
    """
    counts = buckets.groupBy(*SIGNALS).agg(
        F.count_if(trains).alias("cases"),
        F.count_if(trains & F.col("fails_next")).alias("failures"),
    )
    base_rate = counts.agg(F.try_divide(F.sum("failures"), F.sum("cases"))).scalar()
    risk = F.coalesce(base_rate, F.lit(0.0))
    for depth in range(1, len(SIGNALS) + 1):
        prefix_window = Window.partitionBy(*SIGNALS[:depth])
        failures = F.sum("failures").over(prefix_window)
        cases = F.sum("cases").over(prefix_window)
        risk = (failures + risk * _PRIOR_BUCKETS) / (cases + _PRIOR_BUCKETS)
    return counts.select(*SIGNALS, risk.alias("risk"))


def _bin_index(value: Column, edges: Sequence[float]) -> Column:
    return total((value >= edge).cast("int") for edge in edges)
