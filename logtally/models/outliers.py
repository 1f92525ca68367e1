"""Per-service multivariate outlier detection on request latency, CPU and memory."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import matrices
from logtally.functions.numeric import varies
from logtally.functions.requests import is_server_error
from logtally.models.features import has_features, resource_features
from logtally.scale.joins import LookupTable
from logtally.schema import SERVICE

_FEATURES = ("latency", "cpu", "memory")
_PRECISION = [
    matrices.entry_name("precision", *index) for index in matrices.UPPER_TRIANGLE
]


def fit_service_gaussians(history: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit each service's feature ``means`` and inverse covariance, excluding server errors.

    Services with too few requests or a constant feature are omitted. The inverse is null if the
    covariance matrix is singular.
    """
    moments = (
        history.filter(has_features() & ~is_server_error())
        .select(SERVICE, *resource_features())
        .toDF(SERVICE, *_FEATURES)
        .groupBy(SERVICE)
        .agg(
            reduce(and_, map(varies, _FEATURES), F.count("*") >= min_rows).alias(
                "learnable"
            ),
            F.array(*map(F.avg, _FEATURES)).alias("means"),
            *matrices.upper_triangle_columns(
                "covariance", lambda i, j: F.covar_samp(_FEATURES[i], _FEATURES[j])
            ),
        )
    )
    models = matrices.with_inverse(
        moments.filter("learnable"), "covariance", "precision"
    )
    return models.select(SERVICE, "means", *_PRECISION)


def with_outlier_scores(
    logs: DataFrame, models: DataFrame, threshold: float = 16.0
) -> DataFrame:
    """Add the squared Mahalanobis distance and flag scores above ``threshold``; null if unknown."""
    offsets = {
        f"{name}_offset": F.when(has_features(), feature - F.col("means")[axis])
        for axis, (name, feature) in enumerate(
            zip(_FEATURES, resource_features(), strict=True)
        )
    }
    offset_vector = [F.col(name) for name in offsets]
    squared_distance = matrices.dot(
        offset_vector, matrices.matvec("precision", offset_vector)
    )
    return (
        LookupTable(models, [SERVICE])
        .join(logs)
        .withColumns(offsets)
        .select(*logs.columns, squared_distance.alias("outlier_score"))
        .withColumn("is_outlier", F.col("outlier_score") > threshold)
    )
