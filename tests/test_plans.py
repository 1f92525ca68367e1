"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from logtally.operators.events import valid_events
from logtally.queries.catalog import discover_reports
from logtally.scale import limits
from logtally.scale.joins import LookupTable
from logtally.sources.datasets import (
    read_log_payloads,
    read_logs_with_batches,
    raw_logs,
)
from tests.builders import DAY, write_parquet_file, make_request, table
from tests.compare import assert_same_rows
from tests.work import measured_work

REPORTS = discover_reports()


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_enrichment_uses_one_shuffle_and_no_python_udfs(spark, small_data_dir, plan):
    plan_text = plan(REPORTS["enrich_logs"](spark, small_data_dir))
    counts = {
        name: parse_plan_operators(plan_text).count(name)
        for name in ("Exchange", "Sort", "Window")
    }
    assert counts == {"Exchange": 1, "Sort": 1, "Window": 1}
    assert "Python" not in plan_text
    assert "cpu_utilization" not in plan_text


def test_slicing_skewed_services_adds_no_shuffle(spark, data_dir, setting, plan):
    setting(limits.GROUP_ROWS, 1000)
    setting("spark.sql.shuffle.partitions", 16)
    plan_text = plan(REPORTS["cost_anomalies"](spark, data_dir))
    assert re.search(r"hashpartitioning\(service_name#\d+, _slice", plan_text)
    assert parse_plan_operators(plan_text).count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "scans"), [("latency_profile", 2), ("service_health_summary", 3)]
)
def test_reports_avoid_redundant_scans(spark, data_dir, name, scans):
    with measured_work(spark) as metrics:
        REPORTS[name](spark, data_dir).collect()
    assert metrics.rows_read / raw_logs(spark, data_dir).count() == pytest.approx(
        scans, abs=0.1
    )


def test_all_frame_sizes_share_one_window_operator(spark, small_data_dir, plan):
    assert (
        parse_plan_operators(
            plan(REPORTS["threshold_sweep"](spark, small_data_dir))
        ).count("Window")
        == 1
    )


def test_export_aggregates_by_file_before_sorting(spark, tmp_path, plan):
    write_parquet_file(
        tmp_path / "raw_logs.parquet", [make_request(0), make_request(DAY)]
    )
    write_parquet_file(tmp_path / "log_batches.parquet", [make_request(DAY)])
    report_df = REPORTS["incremental_export"](spark, str(tmp_path))
    operators = parse_plan_operators(plan(report_df))
    assert "HashAggregate" in operators[: operators.index("Sort")]
    daily_counts = report_df.select("row_count", "added_rows", "rewritten").collect()
    assert sorted(daily_counts) == [(1, 0, False), (2, 1, True)]


def test_parity_check_aggregates_before_union_and_preserves_session_conf(
    spark, setting, tmp_path, plan
):
    setting(limits.GROUP_ROWS, 20)
    write_parquet_file(
        tmp_path / "raw_logs.parquet", [make_request(n) for n in range(120)]
    )
    write_parquet_file(
        tmp_path / "log_batches.parquet", [make_request(DAY), make_request(DAY, None)]
    )
    original_conf = spark.conf.getAll
    report_df = REPORTS["check_parity"](spark, str(tmp_path))
    operators = parse_plan_operators(plan(report_df))
    assert "HashAggregate" in operators[: operators.index("Union")]
    assert set(report_df.collect()) == {
        ("fresh", "shop", 120, 0, 0, True),
        ("stale", "shop", 120, 0, 1, False),
        ("stale", None, 0, 0, 1, False),
    }
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("partitions", "scans"), [([], 1), (["service_name"], 2)])
def test_unpartitioned_logs_and_batches_share_one_scan(
    spark, tmp_path, plan, partitions, scans
):
    stored_rows = [make_request(0), make_request(0), make_request(None, None)]
    pending_rows = [make_request(0), make_request(DAY)]
    table(spark, stored_rows).write.parquet(
        str(tmp_path / "raw_logs.parquet"), partitionBy=partitions
    )
    write_parquet_file(tmp_path / "log_batches.parquet", pending_rows)
    logs_df = read_logs_with_batches(spark, str(tmp_path))
    assert parse_plan_operators(plan(logs_df)).count("Scan") == scans
    assert_same_rows(logs_df, table(spark, stored_rows + pending_rows))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data_dir, plan):
    plan_text = plan(REPORTS["saved_query"](spark, small_data_dir))
    assert "GreaterThanOrEqual(http_status,500)" in plan_text
    assert (
        "struct<service_name:string,http_status:int,estimated_cost_usd:double>"
        in plan_text
    )


def test_event_filters_do_not_reparse_payload(spark, small_data_dir, plan):
    events_df = valid_events(read_log_payloads(spark, small_data_dir)).filter(
        "http_status >= 500"
    )
    assert not re.search(r"^Condition.*from_json", plan(events_df), re.MULTILINE)


@pytest.mark.parametrize("name", ["anomaly_feed", "latency_profile", "rogue_services"])
def test_rankings_avoid_single_partition_shuffle(spark, small_data_dir, plan, name):
    assert "SinglePartition" not in plan(REPORTS[name](spark, small_data_dir))


def test_lookup_above_broadcast_limit_uses_salted_join(
    spark, setting, as_if_huge, plan
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = LookupTable(
        spark.range(9).selectExpr("id", "-id AS other"), ["id"]
    ).join(spark.range(99))
    assert re.search(r"hashpartitioning\(.*_salt", plan(joined_df))
