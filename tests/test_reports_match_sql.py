"""Tests that each built-in report returns the same rows as its reference SQL query."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from logtally.queries.catalog import discover_reports
from logtally.sources.datasets import SCHEMAS
from tests.builders import (
    DAY,
    HOUR,
    make_dirty_requests,
    write_parquet_file,
    make_request,
)
from tests.compare import assert_same_rows, run_sql
from tests.conftest import LARGE_SCALE_CONF

REPORTS = discover_reports()
STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}

SCENARIOS = {
    "usual": list(STATEMENTS),
    "as_if_huge": [
        "anomaly_feed",
        "critical_request_context",
        "enrich_logs",
        "incremental_mart_refresh",
        "late_log_restatement",
        "latency_degradation",
    ],
    "odd_time_zone": [
        "cost_latency_series",
        "emit_log_events",
        "incident_episodes",
        "incremental_export",
        "seasonal_spend_anomalies",
        "service_silences",
        "validate_events",
        "weekly_spend_change",
    ],
    "odd_rows": [
        "cost_driver_breakdown",
        "cost_formula_audit",
        "cost_latency_correlation",
        "critical_request_context",
        "dashboard_refresh",
        "duplicate_spend",
        "enrich_logs",
        "latency_tail_share",
        "log_level_audit",
        "min_z_score",
        "rogue_services",
        "source_violations",
        "top_anomalies",
        "weekly_spend_change",
    ],
    "empty_tables": [
        "check_totals",
        "cofailure_groups",
        "latency_profile",
        "live_view_reads",
        "log_retention",
        "publish_catalog_views",
        "quality_report",
        "spend_overview",
        "stream_drain_restart",
        "threshold_sweep",
    ],
}
SCENARIO_CONF = {
    "as_if_huge": LARGE_SCALE_CONF,
    # This zone has a half-hour UTC offset, and DST starts within the logs' time range.
    "odd_time_zone": {"spark.sql.session.timeZone": "America/St_Johns"},
}


def make_edge_case_requests():
    """Build requests with many nulls, a traffic spike, and services with null or extreme metrics or timestamps."""
    return [
        *make_dirty_requests(3000, seed=20, span=20 * DAY, nulls=0.1),
        *make_dirty_requests(1000, seed=21, span=2 * HOUR, nulls=0.1),
        *[make_request(5, "valueless", None, None, None, None, None, None)] * 60,
        *[make_request(None, "untimed", status=500)] * 60,
        *[make_request(-60 * 365 * DAY + 0.5, "before 1970", status=500)] * 4,
        make_request(9, "extreme", status=2**31 - 1, ms=1e9, cost=1e4),
        make_request(9, "x" * 3000, status=-1, ms=-5.0, cost=-1.0),
    ]


@pytest.fixture(scope="module")
def folders(data_dir, small_data_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for table_name, schema in SCHEMAS.items():
        write_parquet_file(empty_dir / f"{table_name}.parquet", [], schema)
        write_parquet_file(edge_case_dir / f"{table_name}.parquet", [], schema)
    write_parquet_file(edge_case_dir / "raw_logs.parquet", make_edge_case_requests())
    overrides = {
        "as_if_huge": small_data_dir,
        "empty_tables": str(empty_dir),
        "odd_rows": str(edge_case_dir),
    }
    return dict.fromkeys(SCENARIOS, data_dir) | overrides


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected reports concurrently, since a single small job leaves most cores idle."""

    def run_report(situation, name):
        session = spark.newSession()
        for key, value in SCENARIO_CONF.get(situation, {}).items():
            session.conf.set(key, value)
        return REPORTS[name](session, folders[situation]).toArrow()

    tests = request.session.items
    cases = [test.callspec.params for test in tests if "results" in test.fixturenames]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["situation"], case["name"]): pool.submit(run_report, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("situation", "name"),
    [(situation, name) for situation, names in SCENARIOS.items() for name in names],
)
def test_report_matches_reference_sql(results, folders, situation, name):
    expected = run_sql(STATEMENTS[name], folders[situation])
    assert_same_rows(results[situation, name].result(), expected)


def test_every_report_has_docstring():
    assert all(report.__doc__ for report in REPORTS.values())
