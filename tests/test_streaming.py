"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import numpy as np
import pytest

from logtally.operators.anomalies import list_anomalies
from logtally.operators.enrichment import score_costs, tail_limits
from logtally.plans.quarantine import replay_quarantine
from logtally.queries.live import stream_latency_p95
from logtally.schema import LOG_SCHEMA, MESSAGE_SCHEMA, SERVICE
from logtally.sources.datasets import read_log_batches
from logtally.sources.streams import (
    batched_stream,
    split_backlog,
    message_stream,
    parquet_stream,
)
from logtally.sources.tables import DayPartitionedTable
from logtally.streaming.errors import ErrorAlerts, ErrorBursts
from logtally.streaming.ingest import Ingestion, ingest, ingest_and_report
from logtally.streaming.metrics import DailyLatency, HourlySeries, LiveMetrics
from logtally.streaming.scores import ArrivalScores, CostAnomalies, TailLatencyFlags
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_at,
    index_by,
    column,
    make_dirty_requests,
    write_parquet_file,
    event,
    make_messages,
    make_request,
    table,
)
from tests.compare import assert_same_rows, assert_within_rank_error
from tests.faults import crash_at
from tests.work import measured_work


class FileFeed:
    """A streaming source directory that tests populate one file at a time."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.inbox = tmp_path / "inbox"
        self.job_folder = str(tmp_path / "job")
        self.sent = 0

    def send(self, *payloads):
        """Write payloads or requests to the source directory as messages and return the stream."""
        serialized_payloads = [
            event(payload) if isinstance(payload, dict) else payload
            for payload in payloads
        ]
        write_parquet_file(
            self.inbox, make_messages(serialized_payloads, self.sent), MESSAGE_SCHEMA
        )
        self.sent += len(serialized_payloads)
        return message_stream(self.spark, str(self.inbox), files_per_batch=1)

    def send_rows(self, *rows):
        """Write decoded log rows to the source directory and return the stream."""
        write_parquet_file(self.inbox, rows)
        return parquet_stream(self.spark, str(self.inbox), LOG_SCHEMA)


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, tmp_path)


def run_with_batch_retry(job, stream):
    """Crash after a batch is written but before it is checkpointed, then restart to reprocess it."""
    with crash_at(type(job), "commit", after=True):
        job.run(stream)
    job.run(stream)


def test_job_stops_at_max_batches_and_processes_remainder_on_restart(spark, feed):
    job = Ingestion(spark, feed.job_folder)
    for batch_size in (5, 5, 2):
        stream = feed.send(*[make_request(n) for n in range(batch_size)])
    job.run(stream, max_batches=2)
    assert job.logs.read().count() in (7, 10)
    for _ in range(2):
        job.run(stream)
        assert job.logs.read().count() == 12


def test_polling_job_processes_new_files(spark, feed):
    class SelfFeedingIngestion(Ingestion):
        def commit(self, batch):
            super().commit(batch)
            feed.send(make_request(batch.number + 1))

    job = SelfFeedingIngestion(spark, feed.job_folder)
    job.run(feed.send(make_request(0)), interval="100 milliseconds", max_batches=2)
    assert_same_rows(job.logs.read(), table(spark, [make_request(0), make_request(1)]))


def test_crash_between_log_and_quarantine_writes_creates_no_duplicates(spark, feed):
    job = Ingestion(spark, feed.job_folder)
    # The malformed payloads are synthetic test data.
    stream = feed.send(make_request(), make_request(), "{broken", None)
    with crash_at(
        DayPartitionedTable, "append", when=lambda target, *_: target == job.quarantine
    ):
        job.run(stream)
    assert job.logs.read().count() == 2
    run_with_batch_retry(job, stream)
    assert_same_rows(job.logs.read(), table(spark, [make_request()] * 2))
    quarantined_df = job.quarantine.read().select("message_id", "payload", "reason")
    assert sorted(quarantined_df.collect()) == [
        (2, "{broken", "not_object"),
        (3, None, "not_object"),
    ]


def test_streamed_json_lines_are_appended_to_existing_logs(spark, feed):
    Ingestion(spark, feed.job_folder).logs.replace(
        table(spark, [make_request(service="old")] * 10)
    )
    feed.inbox.mkdir()
    lines = [event(make_request(cost=1.0)), event(without=["timestamp"]), "not JSON"]
    (feed.inbox / "events.jsonl").write_text("\n".join(lines))
    snapshot_df = ingest_and_report(
        spark, str(feed.inbox), feed.job_folder, file_format="text"
    )
    assert snapshot_df.collect() == [
        ("shop", 2, 100.0, 1.0004, 1),
        ("old", 10, 100.0, 0.004, 2),
    ]


def test_batched_stream_splits_two_messages_into_two_batches(spark, feed):
    job = Ingestion(spark, feed.job_folder)
    backlog_df = table(spark, make_messages([event()] * 2), MESSAGE_SCHEMA)
    job.run(batched_stream(backlog_df, "message_id"), max_batches=1)
    assert job.logs.read().count() == 1


def test_split_backlog_returns_all_rows_in_ordered_batches(spark):
    backlog_df = table(spark, make_messages([None] * 10), MESSAGE_SCHEMA)
    ids_by_batch = [
        sorted(column(batch_df, "message_id"))
        for batch_df in split_backlog(backlog_df, "received_at")
    ]
    assert ids_by_batch == [[0, 1, 2], [3, 4, 5], [6, 7, 8, 9]]


def test_deduplicates_across_payload_formats_and_restarts(spark, feed):
    job = Ingestion(spark, feed.job_folder, deduplicate=True)
    job.run(feed.send(make_request(), make_request(), make_request(5 * DAY)))
    reformatted_duplicate = event(
        timestamp="2025-06-02T02:00:00+02:00", http_status="200", note="again"
    )
    run_with_batch_retry(job, feed.send(reformatted_duplicate, make_request(-9 * DAY)))
    distinct_rows = [make_request(-9 * DAY), make_request(), make_request(5 * DAY)]
    assert_same_rows(job.logs.read(), table(spark, distinct_rows))


def test_deduplication_uses_hourly_index_and_covers_externally_loaded_rows(spark, feed):
    job = Ingestion(spark, feed.job_folder, deduplicate=True)
    history = [make_request(n * 10) for n in range(8_000)]
    job.logs.replace(table(spark, history))
    with crash_at(DayPartitionedTable, "append", after=True):
        job.run(feed.send(make_request(10), make_request(11, ms=0.0)))
    job.logs.append(table(spark, [make_request(12)]))
    job.run(feed.send(make_request(12)))
    with measured_work(spark) as metrics:
        job.run(
            feed.send(make_request(11, ms=-0.0), make_request(13), make_request(20))
        )
    assert metrics.rows_read < len(history) / 10
    new_rows = [make_request(11, ms=0.0), make_request(12), make_request(13)]
    assert_same_rows(job.logs.read(), table(spark, history + new_rows))


@pytest.mark.parametrize("kind", [CostAnomalies, DailyLatency])
def test_rows_read_by_small_batch_do_not_grow_with_history(spark, tmp_path, kind):
    def measure_rows_read(history_days):
        feed = FileFeed(spark, tmp_path / str(history_days))
        job = kind(spark, feed.job_folder)
        send = feed.send if kind is CostAnomalies else feed.send_rows
        job.run(
            send(
                *(
                    make_request(n - day * DAY)
                    for day in range(history_days)
                    for n in range(60)
                )
            )
        )
        with measured_work(spark) as metrics:
            job.run(send(make_request(100)))
        return metrics.rows_read

    assert measure_rows_read(90) <= 1.1 * measure_rows_read(3)


def test_interrupted_quarantine_replay_writes_repaired_rows_exactly_once(spark, feed):
    feed.send(
        make_request(0),
        event(make_request(1), log_level=None),
        event(http_status="timeout"),
    )
    job = ingest(spark, str(feed.inbox), feed.job_folder)
    with crash_at(DayPartitionedTable, "rewrite_days"):
        replay_quarantine(job)
    job.run(feed.send(event(make_request(2), without=["estimated_cost_usd"])))
    assert [replay_quarantine(job).count() for _ in range(3)] == [1, 1, 0]
    assert_same_rows(
        job.logs.read(),
        table(spark, [make_request(0), make_request(1), make_request(2)]),
    )
    assert column(job.quarantine.read(), "bad_key") == ["http_status"]


def test_live_metrics_are_published_after_every_batch(spark, feed):
    job = LiveMetrics(spark, feed.job_folder)
    job.run(feed.send(make_request(ms=10.0), None))
    assert job.current().collect() == [("shop", 1, 10.0, 0.0004, 1)]
    run_with_batch_retry(
        job,
        feed.send(
            make_request(-DAY, ms=20.0), make_request(service="tied", cost=0.0008)
        ),
    )
    assert sorted(job.current().collect()) == [
        ("shop", 2, 15.0, 0.0008, 1),
        ("tied", 1, 100.0, 0.0008, 1),
    ]


def test_high_shuffle_partition_count_does_not_increase_state_partitions(
    spark, feed, setting
):
    setting("spark.sql.shuffle.partitions", 5000)
    LiveMetrics(spark, feed.job_folder).run(feed.send(make_request()))
    state_partitions = list(Path(feed.job_folder, "checkpoint/state/0").glob("[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_late_events_update_and_retract_anomalies(spark, feed):
    job = CostAnomalies(spark, feed.job_folder)
    initial_rows = [
        *(make_request(n) for n in range(20)),
        make_request(9 * DAY, cost=0.01),
    ]
    initial_rows += make_dirty_requests(400, seed=11, nulls=0)
    late_rows = [make_request(30, cost=0.5), *make_dirty_requests(20, seed=12, nulls=0)]

    def get_shop_anomaly_costs():
        return column(
            job.table.read().where("service_name = 'shop'"), "estimated_cost_usd"
        )

    job.run(feed.send(*initial_rows))
    assert get_shop_anomaly_costs() == [0.01]
    with crash_at(DayPartitionedTable, "rewrite_days"):
        job.run(feed.send(*late_rows))
    job.run(feed.send(None))
    assert get_shop_anomaly_costs() == [0.5]
    assert_same_rows(
        job.table.read(),
        list_anomalies(score_costs(table(spark, initial_rows + late_rows))),
    )


def test_arrival_scores_preserve_window_state_and_skip_late_events(
    spark, feed, at_any_size
):
    job = ArrivalScores(spark, feed.job_folder)
    job.run(
        feed.send(make_request(0, cost=9.0), *(make_request(n) for n in range(1, 50)))
    )
    run_with_batch_retry(
        job,
        feed.send(
            make_request(48, cost=5.0),
            make_request(49, cost=0.01),
            make_request(0, "new"),
        ),
    )
    scores = {
        message_id: row[4:]
        for message_id, row in index_by(job.table.read(), "message_id").items()
    }
    assert len(scores) == 53
    assert scores[49] == (False, -0.14, False, "NORMAL", 180.392)
    assert scores[50] == (True, None, None, None, None)
    assert scores[51] == (False, 6.93, True, "CRITICAL", 0.592)
    assert scores[52] == (False, None, False, "NORMAL", 0.008)


def test_tail_latency_flags_use_only_historical_baseline(spark, feed):
    history_df = table(spark, [make_request(ms=float(n)) for n in range(101)])
    job = TailLatencyFlags(spark, feed.job_folder, tail_limits(history_df))
    run_with_batch_retry(
        job,
        feed.send(
            make_request(ms=95.0), make_request(ms=95.5), make_request(service="new")
        ),
    )
    flags_df = (
        job.table.read()
        .orderBy("message_id")
        .select("baseline_p95_ms", "is_latency_tail")
    )
    assert flags_df.collect() == [(95.0, False), (95.0, True), (None, None)]


def test_hourly_series_counts_retried_batch_once(spark, feed):
    job = HourlySeries(spark, feed.job_folder)
    row_with_nulls = make_request(None, None, ms=None, cost=None)
    job.load_history(
        table(spark, [make_request(10, ms=10.0, cost=1.0), row_with_nulls])
    )
    late_rows = [
        make_request(20, status=500, ms=30.0, cost=2.0),
        make_request(30, ms=None, cost=None),
    ]
    run_with_batch_retry(
        job, feed.send_rows(*late_rows, make_request(HOUR), row_with_nulls)
    )
    assert set(job.current().collect()) == {
        ("shop", timestamp_at(0), 3, 3.0, 2.0, 20.0),
        ("shop", timestamp_at(HOUR), 1, 0.0004, 0.0, 100.0),
        (None, None, 2, 0.0, 0.0, None),
    }


def test_late_successful_requests_retract_alert(spark, feed):
    job = ErrorAlerts(spark, feed.job_folder)
    job.run(feed.send(*[make_request(0, status=500, cost=1.0)] * 3))
    assert sorted(column(job.table.read(), "window_start")) == [
        timestamp_at(-5 * MINUTE),
        timestamp_at(0),
    ]
    run_with_batch_retry(
        job, feed.send(*[make_request(-1)] * 10, *[make_request(5 * MINUTE)] * 9)
    )
    assert job.table.read().collect() == [
        ("shop", timestamp_at(0), timestamp_at(10 * MINUTE), 12, 3, 3.0)
    ]


def test_min_and_max_timestamps_do_not_fail_job(spark, feed):
    job = ErrorAlerts(spark, feed.job_folder)
    timestamps = ("0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z")
    job.run(
        feed.send(
            *[event(timestamp=timestamp, http_status=500) for timestamp in timestamps]
            * 3
        )
    )
    assert job.table.read().count() == 4


def test_late_error_merges_two_bursts_across_midnight(spark, feed):
    def make_error_request(seconds):
        return make_request(seconds, None, status=500, cost=1.0)

    job = ErrorBursts(spark, feed.job_folder)
    job.run(
        feed.send_rows(
            *map(make_error_request, (-100, 140, 260.000001, None)),
            make_request(20, None),
        )
    )
    assert job.table.read().count() == 3
    run_with_batch_retry(job, feed.send_rows(make_error_request(20)))
    job.run(feed.send_rows(make_request()))
    assert job.table.read().orderBy("first_error").collect() == [
        (None, timestamp_at(-100), timestamp_at(140), 3, 3.0),
        (None, timestamp_at(260.000001), timestamp_at(260.000001), 1, 1.0),
    ]


def test_latency_estimates_stay_accurate_for_sorted_input_and_across_restarts(
    spark, feed
):
    job = DailyLatency(spark, feed.job_folder)
    latencies = np.sort(np.random.default_rng(13).lognormal(4, 1, 30_000)).tolist()
    job.run(
        feed.send_rows(
            make_request(0, None), *(make_request(ms=ms) for ms in latencies[:28_000])
        )
    )
    run_with_batch_retry(
        job, feed.send_rows(*(make_request(ms=ms) for ms in latencies[28_000:]))
    )
    job.run(feed.send_rows(make_request(ms=latencies[0])))
    estimates = index_by(job.current(), SERVICE)
    assert (estimates["shop"].requests, estimates[None].requests) == (30_001, 1)
    assert_within_rank_error(estimates["shop"].p95_estimate_ms, latencies, 0.95, 0.01)


def test_latency_estimates_for_log_batches_are_within_rank_error(spark, data_dir):
    logs_pdf = (
        read_log_batches(spark, data_dir)
        .toPandas()
        .dropna(subset=["event_time", "response_ms"])
    )
    latency_groups = logs_pdf.groupby(
        [logs_pdf.service_name.map(repr), logs_pdf.event_time.dt.date]
    ).response_ms
    estimates = stream_latency_p95(spark, data_dir).collect()
    assert len(estimates) == len(latency_groups)
    for row in estimates:
        latencies = latency_groups.get_group((repr(row.service_name), row.log_day))
        assert (row.requests, row.max_latency_ms) == (len(latencies), latencies.max())
        assert_within_rank_error(row.p95_estimate_ms, latencies, 0.95, 0.01)
