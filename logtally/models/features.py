"""Request features: log-scaled latency, CPU and memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.numeric import all_not_null
from logtally.schema import LATENCY, RESOURCE_COLUMNS


def has_features() -> Column:
    """Check that all feature inputs are non-null and latency is non-negative."""
    return all_not_null(LATENCY, *RESOURCE_COLUMNS) & (F.col(LATENCY) >= 0)


def resource_features() -> list[Column]:
    """Return the log-scaled latency, CPU and memory feature columns."""
    return [F.log1p(LATENCY), *map(F.col, RESOURCE_COLUMNS)]
