"""Discover the built-in reports and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtally.queries import (
    anomalies,
    audits,
    events,
    health,
    incidents,
    ingestion,
    latency,
    live,
    marts,
    models,
    quality,
    requests,
    spend,
    tables,
)

Report = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    health,
    spend,
    latency,
    anomalies,
    incidents,
    requests,
    audits,
    models,
    quality,
    events,
    tables,
    marts,
    ingestion,
    live,
)


def discover_reports() -> dict[str, Report]:
    """Return all ``(spark, data_dir)`` functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
