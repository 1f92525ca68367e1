"""Estimate each service's effective cost per unit of CPU, memory and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import matrices
from logtally.functions.numeric import all_not_null
from logtally.schema import COST, LATENCY, SERVICE

_RATE_FEATURES = {
    "cpu_rate": "cpu_utilization",
    "memory_rate": "memory_utilization",
    "latency_rate": LATENCY,
}


def fit_rates(logs: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least-squares regression without intercept per service, on positive-cost requests.

    A single aggregation builds the normal equations. Rates are null if the solution is not unique.
    """
    features = [F.col(name) for name in _RATE_FEATURES.values()]
    sums = (
        logs.filter(all_not_null(*_RATE_FEATURES.values()) & (F.col(COST) > 0))
        .groupBy(SERVICE)
        .agg(
            F.count("*").alias("training_rows"),
            F.sum(COST).alias("actual_cost_usd"),
            F.array(*map(F.sum, features)).alias("usage"),
            F.array(*(F.sum(feature * F.col(COST)) for feature in features)).alias(
                "moments"
            ),
            *matrices.upper_triangle_columns(
                "gram", lambda i, j: F.sum(features[i] * features[j])
            ),
        )
        .filter(F.col("training_rows") >= min_rows)
    )
    rates = matrices.matvec(
        "inverse", [F.col("moments")[axis] for axis in matrices.AXES]
    )
    predicted_cost = matrices.dot(
        [F.col(name) for name in _RATE_FEATURES],
        [F.col("usage")[axis] for axis in matrices.AXES],
    )
    return (
        matrices.with_inverse(sums, "gram", "inverse")
        .withColumns(dict(zip(_RATE_FEATURES, rates, strict=True)))
        .withColumn("predicted_cost_usd", predicted_cost)
        .select(
            SERVICE,
            "training_rows",
            *_RATE_FEATURES,
            "predicted_cost_usd",
            "actual_cost_usd",
        )
    )
