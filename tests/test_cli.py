"""Test the CLI from raw readings through to validated marts."""

from logtally.cli import main
from logtally.queries.anomalies import cost_anomalies
from logtally.sources.datasets import read_logs, table_path
from tests.compare import assert_same_rows


def test_list_command_prints_reports(capsys):
    assert main(["list"]) == 0
    assert "service_health_summary" in capsys.readouterr().out


def test_report_command_writes_parquet(spark, small_data_dir, tmp_path):
    output_path = str(tmp_path / "overview")
    assert (
        main(["report", small_data_dir, "spend_overview", "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 1


def test_analytics_command_writes_untruncated_reports(spark, small_data_dir, tmp_path):
    logs_path = table_path(small_data_dir, "raw_logs")
    assert main(["analytics", logs_path, str(tmp_path / "export")]) == 0
    report_df = spark.read.parquet(str(tmp_path / "export-reports" / "anomalies"))
    assert report_df.count() > 50
    assert_same_rows(report_df, cost_anomalies(spark, small_data_dir))


def test_end_to_end_from_readings_to_marts(spark, small_data_dir, tmp_path):
    events_path, site_path, marts_path = (
        str(tmp_path / name) for name in ("events", "site", "marts")
    )
    history_path = table_path(small_data_dir, "raw_logs")
    logs_path = f"{site_path}/logs"
    readings_path = table_path(small_data_dir, "request_readings")
    assert main(["reload", history_path, logs_path]) == 0
    assert main(["emit", readings_path, events_path, str(tmp_path / "rejects")]) == 0
    assert main(["ingest", events_path, site_path, "--format", "text"]) == 0
    assert main(["compact", logs_path]) == 0
    expected_count = (
        read_logs(spark, history_path).count() + spark.read.text(events_path).count()
    )
    assert read_logs(spark, logs_path).count() == expected_count
    assert main(["marts", logs_path, marts_path]) == 1
    assert main(["marts", logs_path, marts_path, "--quarantine"]) == 0
    assert main(["expire", logs_path, str(tmp_path / "totals"), "2025-03-05"]) == 0
    assert 0 < read_logs(spark, logs_path).count() < expected_count
