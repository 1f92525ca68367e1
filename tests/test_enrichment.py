"""Test request scoring and labelling rules against hand-computed results."""

import random

import pytest
from pyspark.sql import functions as F

from logtally.operators import anomalies, health, latency
from logtally.operators.enrichment import enrich, score_costs
from logtally.operators.restatement import (
    compare_labels,
    count_hourly_requests,
    find_restatement_scope,
)
from logtally.operators.spend import sort_by_cost_desc, compute_service_metrics
from logtally.operators.staging import stage, conform_to_log_schema
from logtally.rules import Thresholds
from logtally.schema import ENRICHED_SCHEMA, SERVICE, STAGED_SCHEMA, SUMMARY_SCHEMA
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_at,
    index_by,
    column,
    make_dirty_requests,
    make_request,
    table,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def one_spike(spark):
    """Return an hour of steady traffic for two services, then one slow, expensive failure."""
    baseline = [
        make_request(
            n * MINUTE,
            service,
            ms=float(base_ms + n),
            cost=0.00041 if n % 2 else 0.0004,
        )
        for n in range(60)
        for service, base_ms in (("checkout", 100), ("login", 50))
    ]
    spike = make_request(HOUR, "checkout", status=503, ms=4000.0, cost=0.009)
    return table(spark, [*baseline, spike], STAGED_SCHEMA)


def enrich_and_sort_by_service(spark, rows):
    """Return enriched rows grouped by service and sorted by event time."""
    rows_by_service = {}
    for row in enrich(table(spark, rows)).orderBy("event_time").collect():
        rows_by_service.setdefault(row.service_name, []).append(row)
    return rows_by_service


def test_service_summary_with_injected_spike(one_spike):
    summary_df = health.service_summary(one_spike)
    assert summary_df.columns == SUMMARY_SCHEMA.names
    actual = index_by(summary_df, SERVICE)
    assert actual["login"][1:] == (
        60,
        79.5,
        106.05,
        109.0,
        0.0243,
        0.0,
        0.405,
        0.0,
        0,
        0,
    )
    assert actual["checkout"][1:] == (
        61,
        192.95,
        157.0,
        4000.0,
        0.0333,
        0.009,
        0.5459,
        1.64,
        1,
        1,
    )


def test_only_spike_is_flagged_as_anomaly(one_spike):
    actual = anomalies.list_anomalies(score_costs(one_spike)).collect()
    assert actual == [(timestamp_at(HOUR), "checkout", 503, 0.009, 6.93, "CRITICAL")]


def test_reports_sort_by_latency_and_cost_descending(one_spike):
    profile_df = latency.profile_latency(one_spike)
    assert column(latency.sort_by_p95_desc(profile_df), SERVICE) == [
        "checkout",
        "login",
    ]
    assert column(sort_by_cost_desc(compute_service_metrics(one_spike)), SERVICE) == [
        "checkout",
        "login",
    ]


def test_anomaly_feed_sorts_newest_first_with_null_timestamps_last(spark):
    rows = [make_request(n, service) for service in "abcd" for n in range(20)]
    rows += [
        make_request(time, name, cost=0.1)
        for name, time in zip("abcd", (50, 90, None, 90))
    ]
    feed = anomalies.build_anomaly_feed(
        anomalies.list_anomalies(score_costs(table(spark, rows)))
    ).collect()
    assert [(row.service_name, row.feed_position) for row in feed] == [
        ("b", 1),
        ("d", 1),
        ("a", 3),
        ("c", 4),
    ]


def test_window_frame_includes_current_row(spark):
    rows = []
    for length in (5, 6, 10, 11):
        rows += [make_request(n, f"row {length}") for n in range(length - 1)]
        rows.append(make_request(length, f"row {length}", cost=0.05))
    rows_by_service = enrich_and_sort_by_service(spark, rows)
    spikes = {
        name: (rows[-1].cost_z_score, rows[-1].is_cost_anomaly)
        for name, rows in rows_by_service.items()
    }
    assert spikes == {
        "row 5": (1.79, False),
        "row 6": (2.04, False),
        "row 10": (2.85, False),
        "row 11": (3.02, True),
    }


def test_window_frame_spans_fifty_rows_regardless_of_elapsed_time(spark):
    rows = [
        make_request(0, cost=0.5),
        *(make_request(n * DAY, cost=0.0007) for n in range(1, 200)),
    ]
    shop_rows = enrich_and_sort_by_service(spark, rows)["shop"]
    assert shop_rows[49].cost_z_score == -0.14
    assert {(row.cost_z_score, row.is_cost_anomaly) for row in shop_rows[50:]} == {
        (None, False)
    }
    assert [
        row.rolling_unit_cost_per_1k_req_usd for row in (shop_rows[0], shop_rows[50])
    ] == [10.0, 0.7]


def test_severity_uses_rounded_z_score_and_anomaly_flag_uses_exact(spark):
    costs = [0.0] * 9 + [0.112, 1.0]
    scored_df = score_costs(
        table(spark, [make_request(n, cost=cost) for n, cost in enumerate(costs)])
    )
    scored_df = scored_df.filter(F.col("estimated_cost_usd") == 1.0)
    assert 2.995 < scored_df.first().exact_z < 3
    assert not scored_df.first().is_cost_anomaly
    assert anomalies.list_anomalies(scored_df).first().severity == "CRITICAL"


def test_critical_health_requires_anomaly_and_server_error(spark):
    cases = {
        "cheap failure": {"status": 503},
        "dear success": {"cost": 0.1},
        "dear failure": {"cost": 0.1, "status": 999},
        "dear unknown": {"cost": 0.1, "status": None},
        "slow failure": {"ms": 900.0, "status": 500},
        "bargain": {"cost": -0.1},
    }
    rows = [make_request(n, name) for name in cases for n in range(20)]
    rows += [make_request(99, name, **overrides) for name, overrides in cases.items()]
    rows_by_service = enrich_and_sort_by_service(spark, rows)
    assert {
        name: rows[-1].service_health_status for name, rows in rows_by_service.items()
    } == {
        "cheap failure": "HEALTHY",
        "dear success": "WARNING",
        "dear failure": "CRITICAL",
        "dear unknown": "WARNING",
        "slow failure": "WARNING",
        "bargain": "HEALTHY",
    }


def test_tail_latency_flag_uses_unrounded_p95(spark):
    rows = [
        make_request(0, ms=100.0),
        make_request(1, ms=100.01),
        make_request(0, "single"),
    ]
    rows_by_service = enrich_and_sort_by_service(spark, rows)
    rows = rows_by_service["shop"] + rows_by_service["single"]
    actual = [(row.service_p95_ms, row.is_latency_tail) for row in rows]
    assert actual == [(100.01, False), (100.01, True), (100.0, False)]


def test_all_null_row_is_preserved_and_labelled_healthy(spark):
    row = enrich(table(spark, [dict.fromkeys(make_request())])).first().asDict()
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    assert non_null_fields == {
        "wasted_cost_usd": 0.0,
        "service_health_status": "HEALTHY",
    }
    assert list(row) == ENRICHED_SCHEMA.names


def test_enrichment_is_independent_of_input_order_and_partitioning(spark):
    rows = make_dirty_requests(600, seed=5)
    shuffled_df = table(spark, random.Random(0).sample(rows, len(rows))).repartition(7)
    assert_same_rows(enrich(shuffled_df), enrich(table(spark, rows)))


def test_thresholds_are_configurable(one_spike):
    lenient_thresholds = Thresholds(frame_rows=10, tail_quantile=1.0)
    assert set(
        column(enrich(one_spike, lenient_thresholds), "service_health_status")
    ) == {"HEALTHY"}
    with pytest.raises(ValueError, match="two rows"):
        Thresholds(frame_rows=1)


def test_staging_handles_column_aliases_type_mismatches_and_missing_columns(
    spark, setting
):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    raw_df = spark.sql(
        """SELECT 0.0004 AS estimated_cost_usd, 100 AS response_ms, 200L AS http_status,
        'INFO' AS log_level, 'shop' AS service_name,
        TIMESTAMP '2025-06-02 02:00:00+02:00' AS timestamp"""
    )
    assert_same_rows(stage(raw_df), table(spark, [make_request()], STAGED_SCHEMA))
    assert_same_rows(
        conform_to_log_schema(raw_df),
        table(spark, [make_request(cpu=None, memory=None)]),
    )


def test_late_arriving_row_restates_only_affected_hours(spark):
    history = [
        make_request(n * HOUR / 20, service)
        for service in ("shop", "other")
        for n in range(400)
    ]
    late_rows = [make_request(10.5 * HOUR)]
    logs = table(spark, history + late_rows)
    scope = find_restatement_scope(
        count_hourly_requests(logs), count_hourly_requests(table(spark, late_rows))
    )
    scope_rows = scope.hours.table.collect()
    hours = {(row.service_name, row.hour_start.hour): row.stale for row in scope_rows}
    assert sorted(hours) == [("shop", hour) for hour in range(7, 14)]
    assert sorted(hour for (_, hour), stale in hours.items() if stale) == [
        10,
        11,
        12,
        13,
    ]
    unaffected_df = scope.undisturbed(score_costs(table(spark, history)))
    assert_same_rows(unaffected_df.union(scope.rescore(logs)), score_costs(logs))


def test_late_duplicates_do_not_change_published_labels(spark):
    spike = make_request(100, status=500, cost=0.1)
    published_df = table(spark, [*(make_request(n) for n in range(60)), *[spike] * 70])
    comparison_df = compare_labels(published_df, table(spark, [spike] * 5))
    transitions = index_by(comparison_df, "health_before", "health_after")
    assert {transition: row.requests for transition, row in transitions.items()} == {
        ("HEALTHY", "HEALTHY"): 126,
        ("CRITICAL", "CRITICAL"): 4,
    }
