"""Tests for canary analysis and error budgets, using synthetic traffic."""

import pytest

from logtally.operators.releases import compare_canaries, track_error_budget
from tests.builders import DAY, HOUR, index_by, make_request, table


def test_canary_is_compared_with_baseline_service_over_same_hours(spark):
    outage = {"status": 500, "ms": 900.0, "cost": 0.004}
    rows = [make_request(0, "shop")] * 500 + [make_request(HOUR, "shop", **outage)] * 5
    canaries = {
        "same": [make_request(0)] * 38 + [make_request(0, status=500)] * 2,
        "slow": [make_request(0, ms=150.0)] * 40,
        "dear": [make_request(0, cost=0.0008)] * 40,
        "buggy": [make_request(0)] * 35 + [make_request(0, status=500)] * 5,
        "unlucky": [make_request(HOUR, **outage)] * 40,
        "brief": [make_request(0, ms=900.0)] * 29 + [make_request(DAY)] * 40,
    }
    for name, requests in canaries.items():
        rows += [{**row, "service_name": f"shop-canary-{name}"} for row in requests]
    rows.append(make_request(0, "orphan-canary-1"))

    results_by_canary = index_by(compare_canaries(table(spark, rows)), "canary_name")
    assert {
        name.removeprefix("shop-canary-"): row.is_worse
        for name, row in results_by_canary.items()
    } == {
        "same": False,
        "slow": True,
        "dear": True,
        "buggy": True,
        "unlucky": False,
        "brief": None,
    }
    assert results_by_canary["shop-canary-slow"].latency_ratio == pytest.approx(1.5)


def test_outage_exhausts_error_budget_until_it_leaves_rolling_window(spark):
    rows = [make_request(0, None, status=500)] * 3 + [make_request(0, None)] * 97
    rows += [make_request(day * DAY, None) for day in (27, 28)] * 100
    budget_df = track_error_budget(table(spark, rows)).orderBy("log_day")
    assert [row[-3:] for row in budget_df.collect()] == [
        (3, 3, True),
        (0, 1.5, True),
        (0, 0, False),
    ]
