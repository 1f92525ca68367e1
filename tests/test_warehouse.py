"""Tests for views, saved SQL queries, the analytics job and warehouse loads."""

import pytest
from pyspark.sql.types import StructField

from logtally.plans import warehouse
from logtally.plans.analytics import run_analytics
from logtally.plans.views import CORE_VIEW, run_saved_query
from logtally.schema import (
    ENRICHED_SCHEMA,
    MESSAGE_SCHEMA,
    STAGED_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from logtally.sources.sql_files import register_view_folder
from logtally.sources.tables import log_table
from tests.builders import (
    DAY,
    timestamp_at,
    column,
    make_dirty_requests,
    write_parquet_file,
    event,
    make_messages,
    make_request,
    table,
)
from tests.compare import assert_same_rows
from tests.faults import crash_at


def test_sync_recursively_loads_only_parquet_files_across_schemas(spark, tmp_path):
    export_dir = tmp_path / "exports"
    target = log_table(spark, str(tmp_path / "table"))
    target.replace(table(spark, [make_request(9 * DAY, "stale")]))
    write_parquet_file(export_dir, [make_request(0)])
    write_parquet_file(export_dir / "old" / "deep", [make_request(DAY)], STAGED_SCHEMA)
    renamed_schema = build_schema(
        StructField("timestamp", TIMESTAMP_NTZ), *STAGED_SCHEMA[1:]
    )
    write_parquet_file(
        export_dir / "older",
        [{**make_request(), "timestamp": timestamp_at(5)}],
        renamed_schema,
    )
    (export_dir / "notes.txt").write_text("not a table")

    assert warehouse.sync_warehouse(
        spark, str(export_dir), target.path, str(tmp_path / "missing.sql")
    )
    null_padded_rows = [
        make_request(seconds, cpu=None, memory=None) for seconds in (5, DAY)
    ]
    assert_same_rows(target.read(), table(spark, [make_request(0), *null_padded_rows]))
    view_df = spark.newSession().table(f"{warehouse.WAREHOUSE_VIEW}_enriched")
    assert (view_df.columns, view_df.count()) == (ENRICHED_SCHEMA.names, 3)


def test_sync_leaves_table_unchanged_on_missing_files_or_failed_load(spark, tmp_path):
    export_dir = tmp_path / "exports"
    target = log_table(spark, str(tmp_path / "table"))
    target.replace(table(spark, [make_request()]))
    assert not warehouse.sync_warehouse(spark, str(export_dir), target.path)
    export_dir.mkdir()
    assert not warehouse.sync_warehouse(spark, str(export_dir), target.path)

    write_parquet_file(export_dir, [make_request(service="new")])
    # Write a deliberately corrupt file to make the load fail.
    (export_dir / "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        warehouse.sync_warehouse(spark, str(export_dir), target.path)
    assert_same_rows(target.read(), table(spark, [make_request()]))


def test_loading_empty_export_truncates_table(spark, tmp_path):
    target = log_table(spark, str(tmp_path / "table"))
    target.replace(table(spark, [make_request()]))
    write_parquet_file(tmp_path / "exports", [])
    assert warehouse.load_exports(spark, str(tmp_path / "exports"), target.path)
    assert target.read().isEmpty()


def test_warehouse_pipeline_can_be_rerun_after_crash(spark, tmp_path):
    rows = [make_request(n, cost=n / 1e4) for n in range(5)]
    feed_path = write_parquet_file(
        tmp_path / "feed", make_messages([*map(event, rows), None]), MESSAGE_SCHEMA
    )
    with crash_at(warehouse, "load_exports"):
        warehouse.run_warehouse_pipeline(spark, str(feed_path), str(tmp_path / "site"))
    enriched_df = warehouse.run_warehouse_pipeline(
        spark, str(feed_path), str(tmp_path / "site")
    )
    assert_same_rows(
        enriched_df.select(*STAGED_SCHEMA.names), table(spark, rows, STAGED_SCHEMA)
    )


def test_view_files_run_in_filename_order_and_are_idempotent(spark, tmp_path):
    (tmp_path / "b.sql").write_text(
        "CREATE OR REPLACE TEMP VIEW tally AS SELECT count(*) FROM slow;"
    )
    (tmp_path / "a.sql").write_text(
        "CREATE OR REPLACE TEMP VIEW slow AS SELECT * FROM raw_logs WHERE response_ms > 100"
    )
    (tmp_path / "query.txt").write_text("SELECT * FROM tally")
    df = table(spark, [make_request(ms=50.0), make_request(ms=150.0)])
    for _ in range(2):
        assert run_saved_query(
            df, str(tmp_path), str(tmp_path / "query.txt")
        ).collect() == [(1,)]
    assert register_view_folder(spark, str(tmp_path / "missing")) == []


def test_analytics_rerun_replaces_views_and_export(spark, tmp_path):
    rows = make_dirty_requests(400, seed=7, nulls=0)
    export_dir = str(tmp_path / "export")
    run_analytics(
        spark, str(write_parquet_file(tmp_path / "first", [make_request()])), export_dir
    )
    reports = run_analytics(
        spark, str(write_parquet_file(tmp_path / "second", rows)), export_dir
    )
    assert (
        spark.table(CORE_VIEW).count()
        == spark.read.parquet(export_dir).count()
        == len(rows)
    )
    p95_latencies = column(reports.latency, "p95_latency_ms")
    anomaly_times = column(reports.anomalies, "event_time")
    for values in (p95_latencies, anomaly_times):
        assert len(values) > 3
        assert values == sorted(values, reverse=True)
