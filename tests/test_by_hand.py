"""Test spend, anomaly and audit reports against hand-computed results for small inputs."""

from datetime import date

import pytest

from logtally.operators import anomalies, audits, latency, spend
from logtally.operators.enrichment import score_costs, tail_limits
from logtally.operators.health import service_summary
from logtally.schema import MESSAGE_SCHEMA
from tests.builders import DAY, HOUR, timestamp_at, event, make_request, table

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


def assert_contains_rows(actual, *expected):
    actual = actual.collect()
    assert len(actual) == len(expected)
    for row in expected:
        assert (
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            in actual
        )


def make_baseline_with_outlier(service, count, cost, status=200):
    """Build ``count - 1`` requests of cost 1, then an outlier with z-score ±(count - 1) / √count."""
    baseline = [make_request(n, service, cost=1.0) for n in range(count - 1)]
    return [*baseline, make_request(count, service, status, cost=cost)]


@pytest.fixture(scope="module")
def spiky(spark):
    """Return logs with final z-scores of 8/3, 15/4, 24/5 and -15/4, plus an error at flat cost."""
    rows = make_baseline_with_outlier(
        "nine", 9, 10.0, 500
    ) + make_baseline_with_outlier("sixteen", 16, 17.0)
    rows += make_baseline_with_outlier(
        None, 25, 26.0, 503
    ) + make_baseline_with_outlier("cheap", 16, 0.0)
    return table(spark, rows + make_baseline_with_outlier("flat", 4, 1.0, 500))


def test_sweep_of_frame_sizes_and_thresholds(spiky):
    # With a 9-row window frame, every spike has a z-score of 8/3.
    assert_contains_rows(
        anomalies.sweep_thresholds(spiky, frame_sizes=(9, 50), z_thresholds=(2, 4)),
        (9, 2, 3, 2, 1, 36.0),
        (9, 4, 0, 0, 3, 0.0),
        (50, 2, 3, 2, 1, 36.0),
        (50, 4, 1, 1, 2, 26.0),
    )


def test_worst_anomaly_per_service(spiky):
    assert_contains_rows(
        anomalies.worst_per_service(anomalies.list_anomalies(score_costs(spiky))),
        (timestamp_at(25), None, 503, 26.0, 4.8, "CRITICAL", 1),
        (timestamp_at(16), "sixteen", 200, 17.0, 3.75, "CRITICAL", 2),
        (timestamp_at(9), "nine", 500, 10.0, 2.67, "WARNING", 3),
    )


def test_lowest_z_score_per_service(spiky):
    assert_contains_rows(
        anomalies.lowest_scores(score_costs(spiky)),
        ("nine", 1, 2.67, 0),
        ("sixteen", 1, 3.75, 0),
        (None, 1, 4.8, 0),
        ("cheap", 1, -3.75, 1),
        ("flat", 0, None, 0),
    )


def test_excess_spend_uses_rolling_mean_including_current_row(spiky):
    # Both window frames have a mean of 2, and the z-score of 8/3 is below the threshold of 3.
    assert_contains_rows(
        anomalies.excess_spend(score_costs(spiky)),
        ("sixteen", MONDAY, 1, 17.0, 15.0, 0.0),
        (None, MONDAY, 1, 26.0, 24.0, 24.0),
    )


def test_tail_ratio_counts_only_latencies_strictly_above_threshold(spark):
    rows = [make_request(ms=float(n)) for n in range(21)] + [make_request(ms=None)]
    rows += [make_request(0, "ten", ms=float(n)) for n in range(10)] + [
        make_request(0, "flat")
    ] * 5
    logs = table(spark, [*rows, make_request(0, "untimed", ms=None)])
    assert_contains_rows(
        latency.compute_tail_ratios(logs, tail_limits(logs)),
        ("shop", 21, 1, 1 / 21, True),
        ("ten", 10, 1, 0.1, True),
        ("flat", 5, 0, 0.0, False),
        ("untimed", 0, 0, None, None),
    )


def test_latency_degradation_baseline_pools_previous_seven_days(spark):
    latencies_by_day = {0: [10.0] * 20, 1: [15.0] * 20, 7: [23.0] * 20, 8: [0.0, 100.0]}
    logs = table(
        spark,
        [
            make_request(day * DAY, ms=ms)
            for day, latencies in latencies_by_day.items()
            for ms in latencies
        ],
    )
    assert_contains_rows(
        latency.detect_latency_degradation(logs),
        ("shop", MONDAY, 20, 10.0, 0, None, None),
        ("shop", TUESDAY, 20, 15.0, 20, 10.0, False),
        ("shop", date(2025, 6, 9), 20, 23.0, 40, 15.0, True),
        ("shop", date(2025, 6, 10), 2, 95.0, 40, 23.0, None),
    )


def test_correlation_by_request_and_by_hour(spark):
    # The mean-centred hourly points are (-1, -1), (0, 1) and (1, 0); the null timestamp adds (0, 0).
    points = [(0, 1.0, 1.0), (HOUR, 2.0, 3.0), (2 * HOUR, 3.0, 2.0)]
    points += [(None, 2.0, 2.0), (0, None, 9.0)]
    rows = [make_request(time, ms=ms, cost=cost) for time, ms, cost in points]
    rows += [make_request(n * HOUR, "flat", ms=-1.0 * n) for n in (1, 2, 2, 3, 3, 3)]
    assert_contains_rows(
        spend.correlate_cost_with_latency(table(spark, rows)),
        ("shop", 4, 0.5, 3, 0.5),
        ("flat", 6, None, 3, -1.0),
    )


def test_spend_split_by_resource(spark):
    rows = [
        make_request(),
        make_request(cpu=-10.0),
        make_request(status=500, cost=None),
        make_request(status=None),
    ]
    assert_contains_rows(
        spend.split_cost_by_resource(
            table(spark, [*rows, make_request(cpu=None), make_request(None)])
        ),
        ("shop", MONDAY, False, 2, 0.00015, 0.0002, 0.0002, 0.0008),
        ("shop", MONDAY, True, 1, 0.0002, 0.0001, 0.0001, None),
        ("shop", MONDAY, None, 1, 0.0002, 0.0001, 0.0001, 0.0004),
    )


def test_weekly_change_compares_only_consecutive_weeks(spark):
    rows = [
        make_request(0, cost=4.0),
        make_request(7 * DAY - 1, cost=None),
        make_request(21 * DAY, cost=1.0),
    ]
    assert_contains_rows(
        spend.explain_weekly_change(
            table(spark, rows + [make_request(7 * DAY, cost=3.0)] * 3)
        ),
        ("shop", MONDAY, 2, 4.0, 2000.0, None, None, None),
        ("shop", date(2025, 6, 9), 3, 9.0, 3000.0, 2, 4.0, 6.0),
        ("shop", date(2025, 6, 23), 1, 1.0, 1000.0, None, None, None),
    )


def test_top_three_waste_shares_are_relative_to_all_services_with_waste(spark):
    costs = [
        ("b", 2.0),
        ("a", 2.0),
        (None, 2.0),
        ("c", 3.0),
        ("c", 1.0),
        ("refund", -5.0),
    ]
    rows = [make_request(0, service, 500, cost=cost) for service, cost in costs]
    assert_contains_rows(
        spend.rank_services_by_wasted_spend(
            table(spark, [*rows, make_request(0, "served", 499, cost=9.0)])
        ),
        (MONDAY, 1, "c", 2, 4.0, 0.4),
        (MONDAY, 2, "a", 1, 2.0, 0.2),
        (MONDAY, 3, "b", 1, 2.0, 0.2),
    )


def test_price_audit_allows_one_percent_tolerance(spark):
    # The formula prices each of these at 0.0004.
    rows = [
        make_request(cost=cost) for cost in (0.000403, 0.000405, 0.000395, 0.0001, None)
    ]
    assert_contains_rows(
        audits.audit_prices(table(spark, [*rows, make_request(cpu=None, cost=9.0)])),
        ("shop", 4, 2, 1, 2, 0.001303, 0.0016),
    )


def test_level_audit_reports_log_level_and_status_mismatches(spark):
    levels = [
        (500, " error "),
        (404, "Warning"),
        (404, "WARNING"),
        (502, "ERROR"),
        (None, None),
    ]
    assert_contains_rows(
        audits.audit_levels(
            table(spark, [make_request(status=s, level=level) for s, level in levels])
        ),
        ("shop", 404, "WARNING", "WARN", 2),
        ("shop", 502, "ERROR", "INFO", 1),
        ("shop", None, None, "INFO", 1),
    )


def test_duplicate_count_excludes_first_occurrence(spark):
    rows = [make_request(status=500, cost=2.0)] * 3 + [
        make_request(cost=1.0, cpu=None)
    ] * 2
    assert_contains_rows(
        audits.audit_duplicates(
            table(spark, [*rows, make_request(cost=1.0), make_request(0, None)])
        ),
        ("shop", 6, 3, 3, 5.0, 4.0),
        (None, 1, 0, 1, 0.0, 0.0),
    )


def test_feed_health_by_arrival_hour(spark):
    payloads = [event(make_request(100 - lag)) for lag in (-2, 60, 80)] + [
        event(without=["timestamp"])
    ]
    arrivals = [
        *((timestamp_at(100), payload) for payload in [*payloads, "[]"]),
        (timestamp_at(HOUR), None),
    ]
    rows = [
        dict(zip(MESSAGE_SCHEMA.names, (n, *arrival)))
        for n, arrival in enumerate(arrivals)
    ]
    # The p95 is interpolated 90% of the way from 60 to 80.
    assert_contains_rows(
        audits.audit_feed(table(spark, rows, MESSAGE_SCHEMA)),
        (timestamp_at(0), 5, 1, 1, 1, 78.0, 80.0),
        (timestamp_at(HOUR), 1, 1, 0, 0, None, None),
    )


def test_wasted_cost_is_rounded_per_request_before_aggregation(spark):
    summary = service_summary(
        table(spark, [make_request(status=500, cost=0.0000014)] * 10)
    ).first()
    assert (summary.total_cost_usd, summary.wasted_cost_usd) == (0.000014, 0.00001)
