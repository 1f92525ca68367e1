"""Test mart builds, data quality checks, incremental refreshes and dashboard publishing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtally.operators.anomalies import list_anomalies
from logtally.operators.enrichment import enrich
from logtally.operators.health import summarize_services
from logtally.plans.checks import check_without_building
from logtally.plans.dashboards import publish_dashboards
from logtally.plans.mart_refresh import RefreshableMarts, refresh_marts, store_marts
from logtally.plans.marts import Marts, build_marts, build_marts_with_quarantine
from logtally.schema import STAGED_SCHEMA
from logtally.sources.scratch import materialize
from logtally.sources.tables import DayPartitionedTable
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_at,
    column,
    make_dirty_requests,
    write_parquet_file,
    make_request,
    table,
)
from tests.compare import assert_same_rows
from tests.faults import crash_at
from tests.work import measured_work

CLEAN_ROWS = [
    *(make_request(n) for n in range(20)),
    make_request(99, status=500, cost=0.1),
    make_request(0, "other"),
]


@pytest.fixture
def marts(spark, tmp_path):
    return Marts(spark, str(tmp_path))


@pytest.fixture
def refreshable(spark, tmp_path):
    return RefreshableMarts(spark, str(tmp_path))


def outcomes(steps):
    return [(step.outcome, step.row_count, step.failed_checks) for step in steps]


def assert_equal_to_rebuild(marts, rows):
    enriched_df = materialize(enrich(table(marts.spark, rows)))
    assert_same_rows(marts.enriched.read(), enriched_df)
    assert_same_rows(marts.summary.read(), summarize_services(enriched_df))
    assert_same_rows(marts.anomalies.read(), list_anomalies(enriched_df))


def test_clean_logs_pass_all_twenty_checks(spark, marts):
    steps = build_marts(table(spark, CLEAN_ROWS * 2, STAGED_SCHEMA), marts)
    assert outcomes(steps) == [
        ("passed", row_count, 0) for row_count in (44, 44, 44, 2, 2)
    ]
    assert column(marts.check_report.read(), "passed") == [True] * 20


@pytest.mark.parametrize(
    ("bad", "reached"),
    [
        (make_request(None, ms=None), [("failed", 23, 2)]),
        (make_request(ms=-1.0, cost=-1.0), [("passed", 23, 0), ("failed", 23, 1)]),
    ],
)
def test_failed_check_skips_downstream_writes(spark, marts, bad, reached):
    steps = build_marts(table(spark, [*CLEAN_ROWS, bad]), marts)
    assert outcomes(steps) == reached + [("skipped", None, None)] * (5 - len(reached))
    for mart in (marts.enriched, marts.summary, marts.anomalies):
        assert not Path(mart.path).exists()
    failed_step = steps[len(reached) - 1]
    assert (
        marts.violations(failed_step.relation).read().count()
        == failed_step.failed_checks
    )


def test_check_without_building_writes_only_violations(spark, tmp_path):
    logs_df = table(
        spark, [*CLEAN_ROWS * 50, *[make_request(status=None, ms=-1.0)] * 2]
    )
    with measured_work(spark) as metrics:
        report_df = check_without_building(logs_df, str(tmp_path))
    assert metrics.rows_written < 100
    expected = {
        ("source", "http_status", 2),
        ("staged", "*", 2),
        ("enriched", "is_server_error", 2),
    }
    failed_checks_df = report_df.filter("NOT passed").select(
        "relation", "column_name", "violations"
    )
    assert set(failed_checks_df.collect()) == expected
    violations_df = spark.read.parquet(str(tmp_path))
    assert (
        set(violations_df.groupBy("relation", "column_name").sum("copies").collect())
        == expected
    )
    assert all(
        '"response_ms":-1.0' in row for row in column(violations_df, "offending_row")
    )


def test_invalid_rows_are_quarantined_once_and_rerun_overwrites_output(spark, marts):
    build_marts_with_quarantine(
        table(spark, [make_request(9 * DAY, "gone"), make_request(ms=None)]), marts
    )
    dirty_rows = [
        *CLEAN_ROWS,
        make_request(service=None, cost=-1.0),
        make_request(level=None, cpu=None, ms=0.0),
    ]
    steps = build_marts_with_quarantine(table(spark, dirty_rows), marts)
    assert {step.outcome for step in steps} == {"passed"}
    assert column(spark.read.parquet(marts.quarantine_path), "broken_rules") == [
        [("not_null", "service_name"), ("non_negative", "estimated_cost_usd")]
    ]
    assert_equal_to_rebuild(marts, [*CLEAN_ROWS, dirty_rows[-1]])


def test_incremental_refresh_matches_rebuild_without_reading_logs(spark, refreshable):
    rows = make_dirty_requests(1_500, seed=8) + [
        make_request(n * HOUR, "untouched") for n in range(70)
    ]
    store_marts(table(spark, rows), refreshable)
    loads = {
        "mixed": [
            *make_dirty_requests(30, seed=9, span=4 * DAY, nulls=0.1),
            make_request(-DAY, "newcomer"),
        ],
        "p95-leaps": [make_request(n, "busy", ms=9_000.0 + n) for n in range(60)],
        "empty": [],
    }
    for load_id, new_rows in loads.items():
        rows += new_rows
        for _ in range(2):
            refresh_marts(
                refreshable, table(spark, []), table(spark, new_rows), load_id
            )
        assert_equal_to_rebuild(refreshable, rows)


def test_rerun_restores_partition_lost_in_interrupted_refresh(spark, refreshable):
    history = make_dirty_requests(500, seed=8)
    new_rows = make_dirty_requests(30, seed=9)
    store_marts(table(spark, history), refreshable)
    logs_df = table(spark, history + new_rows)
    with crash_at(DayPartitionedTable, "overwrite_days", after=True):
        refresh_marts(refreshable, logs_df, table(spark, new_rows), "load")
    refreshable.enriched.overwrite_days(
        refreshable.enriched.read().limit(0), {timestamp_at(DAY).date()}
    )
    refreshable.summary.replace(refreshable.summary.read().limit(0))
    for _ in range(2):
        refresh_marts(refreshable, logs_df, table(spark, new_rows), "load")
    assert_equal_to_rebuild(refreshable, history + new_rows)


def test_small_refresh_uses_far_less_io_than_rebuild(spark, refreshable, tmp_path):
    history = [
        make_request(n * 40, f"svc-{n % 5}", ms=float(n % 97)) for n in range(50_000)
    ]
    new_rows = [make_request(9 * DAY + n, "svc-1", ms=5.0) for n in range(20)]
    write_parquet_file(tmp_path / "logs", history)
    with measured_work(spark) as rebuild_metrics:
        store_marts(spark.read.parquet(str(tmp_path / "logs")), refreshable)
    write_parquet_file(tmp_path / "logs", new_rows)
    with measured_work(spark) as refresh_metrics:
        logs_df = spark.read.parquet(str(tmp_path / "logs"))
        refresh_marts(refreshable, logs_df, table(spark, new_rows), "load")
    assert refresh_metrics.rows_read < rebuild_metrics.rows_read / 10
    assert refresh_metrics.rows_written < rebuild_metrics.rows_written / 10
    assert_equal_to_rebuild(refreshable, history + new_rows)


def test_late_data_retracts_anomaly_without_rewriting_unaffected_partitions(
    spark, refreshable
):
    history = [make_request(day * DAY + n) for day in (0, 1, 3, 5) for n in range(60)]
    history.append(make_request(2 * DAY, cost=0.01))
    late_rows = [make_request(DAY + 100, cost=0.5)]
    store_marts(table(spark, history), refreshable)
    assert column(refreshable.anomalies.read(), "estimated_cost_usd") == [0.01]
    original_files = set(Path(refreshable.enriched.path).glob("*=*/*=*/*.parquet"))

    refresh_marts(
        refreshable, table(spark, history + late_rows), table(spark, late_rows), "late"
    )
    assert column(refreshable.anomalies.read(), "estimated_cost_usd") == [0.5]
    assert sorted(
        file.parents[1].name[-2:] for file in original_files if file.exists()
    ) == ["02", "07"]
    assert_equal_to_rebuild(refreshable, history + late_rows)


def test_p95_shift_relabels_existing_requests_without_rewriting_most_rows(
    spark, refreshable
):
    history = [make_request(n * MINUTE, ms=float(n * 37 % 4_000)) for n in range(4_000)]
    new_rows = [make_request(9 * DAY + n, ms=9_000.0) for n in range(40)]
    store_marts(table(spark, history), refreshable)
    original_files = set(Path(refreshable.enriched.path).glob("*=*/*=*/*.parquet"))

    refresh_marts(refreshable, table(spark, []), table(spark, new_rows), "slow")
    untouched_row_counts = [
        pq.read_metadata(file).num_rows for file in original_files if file.exists()
    ]
    assert sum(untouched_row_counts) > 0.85 * len(history)
    assert_equal_to_rebuild(refreshable, history + new_rows)


def test_rescored_requests_are_not_duplicated_after_p95_shift(spark, refreshable):
    history = [make_request(DAY + n, ms=1.0) for n in range(3)]
    late_rows = [make_request(n, ms=500.0) for n in range(1_100)]
    store_marts(table(spark, history), refreshable)
    refresh_marts(refreshable, table(spark, []), table(spark, late_rows), "late")
    assert_equal_to_rebuild(refreshable, history + late_rows)


def test_refresh_supports_marts_written_by_build_marts(spark, marts, refreshable):
    build_marts(table(spark, CLEAN_ROWS), marts)
    refresh_marts(
        refreshable, table(spark, CLEAN_ROWS * 2), table(spark, CLEAN_ROWS), "load"
    )
    assert_equal_to_rebuild(refreshable, CLEAN_ROWS * 2)


def test_dashboard_tables_reconcile_with_source_logs(spark, tmp_path):
    rows = make_dirty_requests(300, seed=10)
    publish_dashboards(table(spark, [make_request()]), str(tmp_path))
    tables = publish_dashboards(table(spark, rows), str(tmp_path))
    count_columns = {
        "spend_overview": "total_requests",
        "health_breakdown": "requests",
        "cost_latency_series": "requests",
        "latency_profile": "total_requests",
        "error_triage": "total_requests",
    }
    for table_name, count_column in count_columns.items():
        assert sum(column(tables[table_name].read(), count_column)) == len(rows)
    grain_totals_df = (
        tables["drill_down"].read().groupBy("grain").agg(F.sum("requests"))
    )
    expected = dict.fromkeys(["service_day", "service", "day", "all"], len(rows))
    assert dict(grain_totals_df.collect()) == expected
    assert_same_rows(
        tables["anomalies"].read(), list_anomalies(enrich(table(spark, rows)))
    )
