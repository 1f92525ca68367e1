"""Publish the tables used by the spend and triage dashboards."""

from functools import partial

from pyspark.sql import DataFrame

from logtally.operators.anomalies import list_anomalies
from logtally.operators.enrichment import compute_baselines, with_health
from logtally.operators.health import (
    count_health_labels,
    drill_down,
    aggregate_request_totals,
    summarize_from_totals,
    summarize_errors_by_class,
)
from logtally.operators.latency import PROFILE_COLUMNS
from logtally.operators.spend import summarize_fleet, build_hourly_series
from logtally.rules import Thresholds
from logtally.scale.parallel import run_concurrently
from logtally.schema import STAGED_COLUMNS
from logtally.sources.scratch import materialize, scratch_scope
from logtally.sources.tables import Table


@scratch_scope()
def publish_dashboards(
    logs: DataFrame, folder: str, thresholds: Thresholds = Thresholds()
) -> dict[str, Table]:
    """Overwrite the seven dashboard tables under ``folder`` and return them keyed by name.

    Requests are scored and materialized once, so all tables reflect the same input snapshot.
    """
    spark = logs.sparkSession
    scored, tail_limits = compute_baselines(logs, thresholds)
    scored = materialize(
        scored.select(*STAGED_COLUMNS, "cost_z_score", "is_cost_anomaly")
    )
    summary = summarize_from_totals(aggregate_request_totals(scored), tail_limits.table)
    datasets = {
        "drill_down": drill_down(scored),
        "spend_overview": summarize_fleet(scored),
        "health_breakdown": count_health_labels(with_health(scored, tail_limits)),
        "cost_latency_series": build_hourly_series(scored),
        "latency_profile": summary.select(*PROFILE_COLUMNS),
        "error_triage": summarize_errors_by_class(scored),
        "anomalies": list_anomalies(scored, thresholds),
    }
    tables = {
        name: Table(spark, f"{folder}/{name}", df.schema)
        for name, df in datasets.items()
    }
    run_concurrently(
        spark, *(partial(tables[name].replace, df) for name, df in datasets.items())
    )
    return tables
