"""Tests for stored tables and their maintenance jobs, including crash recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logtally.plans.exports import export_logs, export_logs_by_day
from logtally.plans.log_table import compact, describe_days, merge_logs, reload_history
from logtally.scale.parallel import run_concurrently
from logtally.schema import LOG_COLUMNS, LOG_SCHEMA, STAGED_SCHEMA
from logtally.sources import scratch
from logtally.sources.datasets import read_logs
from logtally.sources.files import Location
from logtally.sources.tables import DayPartitionedTable, Table, log_table
from tests.builders import (
    DAY,
    timestamp_at,
    index_by,
    make_dirty_requests,
    write_parquet_file,
    make_request,
    table,
)
from tests.compare import assert_same_rows
from tests.faults import crash_at
from tests.work import measured_work

ROWS = make_dirty_requests(80, seed=6)
FIRST_DAY = timestamp_at(0).date()
SECOND_DAY = timestamp_at(DAY).date()


@pytest.fixture
def logs(spark, tmp_path):
    return log_table(spark, str(tmp_path / "logs"))


def data_files(table_path):
    return set(Path(table_path).glob("*=*/**/*.parquet"))


def assert_table_rows(stored_table, expected_rows):
    assert_same_rows(stored_table.read(), table(stored_table.spark, expected_rows))


def test_new_table_is_empty_and_readable_as_plain_parquet(spark, logs):
    assert_table_rows(logs, [])
    logs.create()
    assert read_logs(spark, logs.path).columns == [*LOG_COLUMNS, "utc_day"]
    logs.append(table(spark, ROWS))
    logs.create()
    assert_same_rows(
        spark.read.parquet(logs.path).select(*LOG_COLUMNS), table(spark, ROWS)
    )


def test_append_resolves_columns_by_name_and_is_idempotent_per_change_id(spark, logs):
    df = table(spark, ROWS).select(F.lit(1).alias("extra"), *reversed(LOG_COLUMNS))
    for change_id in ("monday", "monday", "tuesday"):
        days = logs.append(df, change_id)
        assert days == {row["event_time"] and row["event_time"].date() for row in ROWS}
    assert_table_rows(logs, ROWS * 2)
    with pytest.raises(ValueError, match="plain file name"):
        logs.append(df, "../elsewhere")


def test_retry_completes_partially_published_append(spark, logs):
    with crash_at(Location, "move_to", when=lambda *_: bool(data_files(logs.path))):
        logs.append(table(spark, ROWS), "load")
    assert 0 < logs.read().count() < len(ROWS)
    logs.append(table(spark, ROWS), "load")
    assert_table_rows(logs, ROWS)


def test_append_moves_one_directory_per_day_for_any_input_partitioning(
    spark, logs, monkeypatch
):
    moved, move_to = [], Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda src, dst: moved.append(src.name) or move_to(src, dst),
    )
    days = logs.append(table(spark, ROWS).repartition(20))
    assert (
        sum(name.startswith("utc_day=") for name in moved)
        == len(days)
        == len(moved) - 2
    )
    assert len(data_files(logs.path)) == len(days)


@pytest.mark.parametrize(
    ("stored_as", "replaced_as"),
    [
        (DayPartitionedTable, DayPartitionedTable),
        (Table, DayPartitionedTable),
        (Table, Table),
    ],
)
def test_failed_replace_preserves_existing_rows(
    spark, tmp_path, stored_as, replaced_as
):
    stored_as(spark, str(tmp_path), LOG_SCHEMA).replace(table(spark, ROWS))
    target = replaced_as(spark, str(tmp_path), LOG_SCHEMA)
    uncastable_df = (
        table(spark, ROWS).repartition(2).withColumn("http_status", F.col("log_level"))
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        target.replace(uncastable_df)
    assert_table_rows(target, ROWS)


def test_rewrite_can_empty_partitions_without_affecting_others(spark, logs):
    logs.replace(table(spark, [make_request(0), make_request(DAY), make_request(None)]))
    files_before = data_files(logs.path)
    logs.rewrite_days({FIRST_DAY, None}, lambda df: df.filter("http_status > 200"))
    assert_table_rows(logs, [make_request(DAY)])
    assert len(files_before & data_files(logs.path)) == 1
    assert not list(Path(logs.path, "_pending").iterdir())


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_rewrite_is_applied_exactly_once(spark, logs, after_publishing):
    logs.replace(table(spark, [make_request(0)]))

    def duplicate_rows():
        logs.rewrite_days({FIRST_DAY}, lambda df: df.union(df), "double")

    with crash_at(DayPartitionedTable, "_publish", after=after_publishing):
        duplicate_rows()
    duplicate_rows()
    duplicate_rows()
    assert_table_rows(logs, [make_request(0)] * 2)


def test_compaction_preserves_rows_and_allows_later_appends(spark, logs):
    for _ in range(3):
        logs.append(table(spark, ROWS))
    stats_before = index_by(describe_days(logs), "log_day")
    assert compact(logs) == set(stats_before)
    assert compact(logs) == set()
    for day, row in index_by(describe_days(logs), "log_day").items():
        assert stats_before[day].file_count >= 3
        assert row.file_count == 1
        assert row.distinct_rows == stats_before[day].distinct_rows < row.row_count
    logs.append(table(spark, ROWS))
    assert_table_rows(logs, ROWS * 4)


@pytest.mark.parametrize("stop", [None, "before publishing", "after publishing"])
def test_compaction_merges_small_files_and_skips_large_file(spark, logs, stop):
    history = make_dirty_requests(5_000, seed=7, span=DAY, nulls=0)
    logs.replace(table(spark, history))
    (large_file,) = data_files(logs.path)
    for _ in range(3):
        logs.append(table(spark, history[:20]))
    file_bytes = large_file.stat().st_size
    if stop:
        with crash_at(
            DayPartitionedTable, "_publish", after=stop == "after publishing"
        ):
            compact(logs, file_bytes)
    with measured_work(spark) as metrics:
        compact(logs, file_bytes)
    assert metrics.rows_read <= 2 * 60
    assert len(data_files(logs.path) - {large_file}) == 1
    assert large_file.exists()
    assert_table_rows(logs, history + history[:20] * 3)


def test_interrupted_compaction_recovers_truncated_partition(spark, logs):
    for _ in range(2):
        logs.append(table(spark, ROWS))
    with crash_at(DayPartitionedTable, "_publish"):
        compact(logs)
    partition_dir = next(Path(logs.path).glob("*=*"))
    table(spark, []).write.mode("overwrite").parquet(str(partition_dir))

    logs.append(table(spark, ROWS))
    compact(logs)
    assert_table_rows(logs, ROWS * 3)


def test_merge_deduplicates_input_and_inserts_only_new_requests(
    spark, logs, at_any_size
):
    null_row = dict.fromkeys(LOG_COLUMNS)
    existing_rows = [
        make_request(0),
        make_request(0),
        null_row,
        make_request(5, cpu=None),
    ]
    new_rows = [
        make_request(0, "Shop"),
        make_request(5, memory=None, cpu=50.0),
        make_request(DAY),
        make_request(None),
    ]
    logs.replace(table(spark, existing_rows))
    incoming_df = table(spark, existing_rows + new_rows + new_rows)
    assert merge_logs(logs, incoming_df) == {FIRST_DAY, SECOND_DAY, None}
    assert merge_logs(logs, incoming_df) == set()
    assert_table_rows(logs, existing_rows + new_rows)


def test_reload_replaces_rows_schema_and_partitioning(spark, logs, tmp_path):
    write_parquet_file(Path(logs.path), [make_request(service="old")], STAGED_SCHEMA)
    with pytest.raises(ValueError, match="not partitioned"):
        logs.create()
    with pytest.raises(ValueError, match="not partitioned"):
        logs.overwrite_days(table(spark, ROWS), {FIRST_DAY})
    source = str(write_parquet_file(tmp_path / "history", ROWS))
    assert [reload_history(spark, source, logs.path) for _ in range(2)] == [
        len(ROWS)
    ] * 2
    logs.append(table(spark, [make_request()]))
    assert_table_rows(logs, [*ROWS, make_request()])


def test_reload_rejects_overlapping_source_and_target(spark, logs, tmp_path):
    file = write_parquet_file(Path(logs.path), ROWS)
    for source in (logs.path, f"file:{file}", str(tmp_path)):
        with pytest.raises(ValueError, match="overlaps"):
            reload_history(spark, source, logs.path)
    assert reload_history(spark, logs.path, f"{logs.path}-copy") == len(ROWS)


def test_reload_from_empty_source_preserves_schema(spark, logs, tmp_path):
    assert (
        reload_history(
            spark, str(write_parquet_file(tmp_path / "history", [])), logs.path
        )
        == 0
    )
    assert read_logs(spark, logs.path).columns == [*LOG_COLUMNS, "utc_day"]


def test_export_creates_directories_and_overwrites_previous_output(spark, tmp_path):
    export_dir = str(tmp_path / "not" / "yet" / "there")
    export_logs(table(spark, [make_request(service="stale")]), export_dir)
    export_logs(table(spark, ROWS), export_dir)
    assert_same_rows(spark.read.parquet(export_dir), table(spark, ROWS))


def test_incremental_export_preserves_files_in_other_partitions(spark, logs):
    history = [make_request(0), make_request(DAY), make_request(2 * DAY)]
    late_rows = [make_request(9), make_request(None)]
    export_logs_by_day(table(spark, history), logs.path)
    files_before = data_files(logs.path)
    for _ in range(2):
        export_logs_by_day(
            table(spark, history + late_rows), logs.path, {FIRST_DAY, None}
        )
    assert [file.parent.name for file in files_before - data_files(logs.path)] == [
        f"utc_day={FIRST_DAY}"
    ]
    assert_table_rows(logs, history + late_rows)


def test_incremental_export_reads_only_the_requested_partition(spark, logs, tmp_path):
    export_table = log_table(spark, str(tmp_path / "export"))
    logs.replace(
        table(
            spark, [make_request(day * DAY + n) for day in range(9) for n in range(10)]
        )
    )
    export_logs_by_day(logs.read(), export_table.path)
    days = logs.append(table(spark, [make_request(DAY)]))
    with measured_work(spark) as metrics:
        export_logs_by_day(read_logs(spark, logs.path), export_table.path, days)
    assert (metrics.rows_read, metrics.rows_written) == (11, 11)
    assert_same_rows(export_table.read(), logs.read())


@pytest.mark.parametrize("narrow_first", [False, True])
def test_read_logs_merges_staged_and_full_schemas(spark, tmp_path, narrow_first):
    write_parquet_file(tmp_path / "b", [make_request()])
    write_parquet_file(
        tmp_path / ("a" if narrow_first else "c"), [make_request()], STAGED_SCHEMA
    )
    expected_df = table(spark, [make_request(), make_request(cpu=None, memory=None)])
    assert_same_rows(read_logs(spark, str(tmp_path)).select(*LOG_COLUMNS), expected_df)


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    def create_scratch_dir():
        return Location(spark, scratch.create_scratch_folder(spark, "test"))

    unscoped_dir = create_scratch_dir()
    with scratch.scratch_scope():
        scoped_dirs = [
            create_scratch_dir(),
            *run_concurrently(spark, create_scratch_dir),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert [path.exists() for path in (unscoped_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_materialize_writes_to_session_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
