"""Tests that each data quality check detects its target violation, using synthetic invalid rows."""

import json

import pytest
from pyspark.sql import functions as F

from logtally.operators import quality
from logtally.operators.enrichment import enrich, enrich_core
from logtally.operators.reconciliation import reconcile_totals
from logtally.operators.spend import compute_service_metrics
from logtally.plans.checks import check_parity, report_checks
from logtally.scale import limits
from logtally.schema import ANOMALY_SCHEMA, ENRICHED_SCHEMA, SERVICE, SUMMARY_SCHEMA
from tests.builders import index_by, column, make_dirty_requests, make_request, table


def make_enriched_row(status=200, health="HEALTHY", waste=0.0, **overrides):
    derived_columns = {
        "is_server_error": status and status >= 500,
        "service_health_status": health,
        "wasted_cost_usd": waste,
    }
    return {**make_request(status=status, **overrides), **derived_columns}


def violations_by_failed_check(report_df):
    failures = index_by(report_df.filter("NOT passed"), "check_name", "column_name")
    return {check: row.violations for check, row in failures.items()}


def test_enriched_mart_checks_detect_violations(spark):
    rows = [
        make_enriched_row(),
        make_enriched_row(500, "CRITICAL", waste=0.0004),
        make_enriched_row(500, cost=0.000001),
        make_enriched_row(health="healthy"),
        make_enriched_row(health=None),
        make_enriched_row(404, "CRITICAL"),
        make_enriched_row(None, "CRITICAL", waste=0.1),
        make_enriched_row(waste=0.1),
        make_enriched_row(503),
    ]
    checks = quality.mart_checks()["enriched"]
    assert violations_by_failed_check(
        quality.count_violations(table(spark, rows, ENRICHED_SCHEMA), checks)
    ) == {
        ("accepted_values", "service_health_status"): 1,
        ("not_null", "service_health_status"): 1,
        ("not_null", "is_server_error"): 1,
        ("critical_is_5xx", "*"): 1,
        ("wasted_cost", "*"): 2,
    }


def test_summary_checks_store_offending_rows(spark, tmp_path):
    valid_metrics = {"total_requests": 1, "p95_latency_ms": 5.0, "max_latency_ms": 5.0}
    rows = [
        {**valid_metrics, SERVICE: name} for name in ("a", "a", "a", "A", None, None)
    ]
    rows += [{**valid_metrics, SERVICE: "b", "p95_latency_ms": 5.01}, {SERVICE: "c"}]
    checks = quality.mart_checks()["summary"]
    assert violations_by_failed_check(
        report_checks(table(spark, rows, SUMMARY_SCHEMA), checks, str(tmp_path))
    ) == {
        ("unique", SERVICE): 1,
        ("not_null", SERVICE): 2,
        ("not_null", "total_requests"): 1,
        ("p95_within_max", "*"): 1,
    }
    duplicates_df = spark.read.parquet(str(tmp_path)).filter("check_name = 'unique'")
    assert list(map(json.loads, column(duplicates_df, "offending_row"))) == [
        {SERVICE: "a", "count": 3}
    ]


def test_anomaly_mart_checks_detect_violations(spark):
    severities = ("WARNING", "NORMAL", None)
    anomalies_df = table(
        spark, [{"severity": severity} for severity in severities], ANOMALY_SCHEMA
    )
    assert violations_by_failed_check(
        quality.count_violations(anomalies_df, quality.mart_checks()["anomalies"])
    ) == {
        ("accepted_values", "severity"): 1,
        ("not_null", "severity"): 1,
    }


def test_parity_check_matches_duplicates_one_to_one_and_treats_signed_zeros_as_equal(
    spark, tmp_path
):
    mart = [make_request()] * 3 + [{**make_request(None, None), "cost_z_score": 0.0}]
    view = [make_request()] * 2 + [
        {**make_request(None, None), "cost_z_score": -0.0},
        make_request(service="new"),
    ]
    mart, view = (table(spark, rows, ENRICHED_SCHEMA) for rows in (mart, view))
    assert set(check_parity(mart, view, str(tmp_path)).collect()) == {
        ("shop", 2, 1, 0, False),
        (None, 1, 0, 0, True),
        ("new", 0, 0, 1, False),
    }
    diff_df = spark.read.parquet(str(tmp_path)).select(SERVICE, "side", "copies")
    assert sorted(diff_df.collect()) == [("new", "view", 1), ("shop", "mart", 1)]


def test_large_view_matches_mart_without_sliding_window(
    spark, setting, tmp_path, capsys
):
    rows = make_dirty_requests(800, seed=41)
    mart_df = enrich(table(spark, rows))
    setting(limits.GROUP_ROWS, 100)
    view_df = enrich_core(table(spark, rows))
    view_df.explain()
    assert "stddev" not in capsys.readouterr().out
    parity_rows = check_parity(mart_df, view_df, str(tmp_path)).collect()
    assert all(row.passed for row in parity_rows)
    assert sum(row.matched_rows for row in parity_rows) == len(rows)


@pytest.mark.parametrize(
    ("extra_requests", "cost_factor", "verdict"),
    [
        (0, 1.00009, (True, True, True)),
        (0, 1.0002, (True, False, False)),
        (1, 1.0, (False, True, False)),
    ],
)
def test_reconciliation_requires_exact_count_and_cost_within_tolerance(
    spark, extra_requests, cost_factor, verdict
):
    logs_df = table(
        spark, [make_request(cost=-2.0), make_request(service=None, cost=None)]
    )
    summary_df = compute_service_metrics(logs_df).withColumns(
        {
            "total_requests": F.col("total_requests") + extra_requests,
            "total_cost_usd": F.col("total_cost_usd") * cost_factor,
        }
    )
    assert reconcile_totals(logs_df, summary_df).first()[-3:] == verdict
