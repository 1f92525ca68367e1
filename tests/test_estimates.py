"""Test that approximate and sampled results stay within error bounds on the full dataset."""

import numpy as np
import pandas as pd
import pytest

from logtally.operators.enrichment import score_costs
from logtally.plans.archive import archive_logs
from logtally.queries.health import approx_health_breakdown
from logtally.queries.latency import approx_latency_percentiles, latency_summary_rollup
from logtally.queries.tables import sampled_log_archive
from logtally.sources.datasets import raw_logs, table_path
from tests.builders import make_request, table
from tests.compare import assert_within_rank_error, group_by_service


@pytest.fixture(scope="module")
def logs(large_data_dir):
    return pd.read_parquet(table_path(large_data_dir, "raw_logs"))


def test_approx_percentiles_are_within_rank_error(spark, large_data_dir, logs):
    logs_with_latency = logs.dropna(subset="response_ms")
    groups = {
        ("service", name): rows
        for name, rows in group_by_service(logs_with_latency).items()
    }
    groups["all", None] = logs_with_latency
    estimates = approx_latency_percentiles(spark, large_data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        latencies = groups[row.grain, row.service_name].response_ms
        assert row.requests == len(latencies)
        for estimate, quantile in zip(row[-3:], (0.5, 0.95, 0.99)):
            assert_within_rank_error(estimate, latencies, quantile, 0.001)


def test_weekly_percentiles_from_daily_summaries(spark, large_data_dir, logs):
    weekly_groups = {
        (name, week.start_time.date()): week_rows
        for name, rows in group_by_service(
            logs.dropna(subset=["event_time", "response_ms"])
        ).items()
        for week, week_rows in rows.groupby(rows.event_time.dt.to_period("W"))
    }
    estimates = latency_summary_rollup(spark, large_data_dir).collect()
    assert len(estimates) == len(weekly_groups)
    for row in estimates:
        group = weekly_groups[row.service_name, row.week_start]
        assert (row.requests, row.active_days) == (
            len(group),
            group.event_time.dt.day.nunique(),
        )
        assert_within_rank_error(row.p50_ms, group.response_ms, 0.5, 0.02)
        assert_within_rank_error(row.p95_ms, group.response_ms, 0.95, 0.02)


def test_health_labels_are_exact_given_estimated_p95(spark, large_data_dir):
    logs_by_service = group_by_service(
        score_costs(raw_logs(spark, large_data_dir)).toArrow().to_pandas()
    )
    health_counts = approx_health_breakdown(spark, large_data_dir).collect()
    assert len(health_counts) == len(logs_by_service)
    for row in health_counts:
        rows = logs_by_service[row.service_name]
        assert_within_rank_error(
            row.p95_estimate_ms, rows.response_ms.dropna(), 0.95, 0.001
        )
        is_critical = (rows.exact_z > 3) & (rows.http_status >= 500)
        is_unhealthy = (rows.exact_z > 3) | (rows.response_ms > row.p95_estimate_ms)
        assert row[-3:] == (
            (~is_unhealthy).sum(),
            (is_unhealthy & ~is_critical).sum(),
            is_critical.sum(),
        )


def test_sampled_archive_retains_all_errors_and_estimates_totals(
    spark, large_data_dir, logs
):
    logs_by_service = group_by_service(logs)
    estimates = sampled_log_archive(spark, large_data_dir).collect()
    assert len(estimates) == len(logs_by_service)
    for row in estimates:
        rows = logs_by_service[row.service_name]
        is_server_error = rows.http_status >= 500
        costs = rows.estimated_cost_usd.fillna(0)
        assert (row.total_requests, row.server_errors) == (
            len(rows),
            is_server_error.sum(),
        )
        assert row.estimated_requests == 10 * row.kept_rows - 9 * row.server_errors
        totals = [
            (row.estimated_requests, costs * 0 + 1),
            (row.estimated_total_usd, costs),
        ]
        for estimate, values in totals:
            non_error_values = np.abs(values[~is_server_error].to_numpy())
            six_sigma_bound = 18 * np.linalg.norm(
                non_error_values
            ) + 40 * non_error_values.max(initial=0)
            assert abs(estimate - values.sum()) <= six_sigma_bound + 1e-12


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    archive = archive_logs(table(spark, [make_request()] * 10_000), str(tmp_path))
    assert 850 < archive.read().count() < 1150
