"""Test failure episodes, error spikes, log gaps, co-failures and root causes on synthetic outages."""

import random
from itertools import combinations

import pytest

from logtally.operators.cofailure import group_by_shared_failures
from logtally.operators.incidents import (
    find_failure_episodes,
    find_error_spikes,
    find_log_gaps,
)
from logtally.operators.root_cause import rank_root_cause_candidates
from logtally.queries.incidents import incident_root_cause
from logtally.schema import SERVICE
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_at,
    index_by,
    make_request,
    table,
)
from tests.compare import connected_components
from tests.work import measured_work


def make_traffic(seconds, service="shop", errors=0, served=0, status=500):
    error = make_request(seconds, service, status, cost=1.0)
    success = make_request(seconds, service)
    return [error] * errors + [success] * served


def test_episode_spans_midnight_but_ends_at_healthy_or_empty_bucket(spark):
    rows = [
        *make_traffic(-1, errors=3, served=9),
        *make_traffic(0, errors=4),
        *make_traffic(10 * MINUTE, errors=3, served=10),
        *make_traffic(20 * MINUTE, errors=3),
        *make_traffic(40 * MINUTE, errors=3),
        *make_traffic(50 * MINUTE, errors=2),
        *make_traffic(None, errors=9),
    ]
    episodes_df = find_failure_episodes(table(spark, rows)).orderBy("episode_start")
    assert [row[1:6] for row in episodes_df.collect()] == [
        (timestamp_at(-10 * MINUTE), timestamp_at(10 * MINUTE), 16, 7, 7.0),
        (timestamp_at(20 * MINUTE), timestamp_at(30 * MINUTE), 3, 3, 3.0),
        (timestamp_at(40 * MINUTE), timestamp_at(50 * MINUTE), 3, 3, 3.0),
    ]


def test_error_spike_requires_triple_the_trailing_24_hour_rate(spark):
    rows = [
        *make_traffic(0, "tripled", errors=1, served=9, status=404),
        *make_traffic(DAY, "tripled", errors=3, served=7, status=404),
        *make_traffic(0, "not quite", errors=1, served=9),
        *make_traffic(DAY, "not quite", errors=3, served=8),
        *make_traffic(0, "no baseline", served=9),
        *make_traffic(DAY + HOUR, "no baseline", errors=9),
    ]
    spikes_df = find_error_spikes(table(spark, rows))
    assert spikes_df.collect() == [
        ("tripled", timestamp_at(DAY), "client", 10, 3, 10, 1)
    ]


def test_log_gap_must_exceed_one_hour(spark):
    rows = [
        make_request(seconds)
        for seconds in (0, HOUR, 2 * HOUR + 0.000001, 3 * HOUR, None)
    ]
    rows += [make_request(30, None), make_request(2 * HOUR, "recent")]
    assert set(find_log_gaps(table(spark, rows)).collect()) == {
        ("shop", timestamp_at(HOUR), timestamp_at(2 * HOUR + 0.000001), 3600.000001),
        (None, timestamp_at(30), None, 3 * HOUR - 30),
    }


@pytest.mark.parametrize(
    "outages", [[{0}], [{0, -1}, {0, -1, -2}, {0}, {-2}, {-1, -2}, {-3}]]
)
def test_shared_failure_groups_match_pairwise_comparison(spark, outages):
    rng = random.Random(14)
    failure_hours = {
        f"svc-{n:03}": {
            *rng.choice(outages),
            *rng.sample(range(1, 400), rng.randrange(4)),
        }
        for n in range(250)
    }
    failure_hours |= {f"twin-{n}": {500, 501} for n in range(3)} | {"alone": {600, 601}}
    failures = [
        (hour * HOUR, name) for name, hours in failure_hours.items() for hour in hours
    ]
    rows = [row for failure in failures for row in make_traffic(*failure, errors=3)]
    edges = [
        (a, b)
        for a, b in combinations(failure_hours, 2)
        if len(failure_hours[a] & failure_hours[b]) >= 2
    ]
    components = connected_components(failure_hours, edges)

    actual = index_by(
        group_by_shared_failures(table(spark, rows + make_traffic(0, None, 3))), SERVICE
    )
    assert {name: row[1:] for name, row in actual.items()} == {
        name: (
            len(failure_hours[name]),
            sum(name in edge for edge in edges),
            min(component),
            len(component),
        )
        for name, component in components.items()
    }


def test_shared_failure_grouping_scales_linearly_with_service_count(spark):
    def measure_rows_written(num_services):
        failure_hours = {
            f"svc-{n}": (-1, -2, n % 60, 60 + n % 59) for n in range(num_services)
        }
        failures = [
            (hour * HOUR, name)
            for name, hours in failure_hours.items()
            for hour in hours
        ]
        logs_df = table(
            spark,
            [row for failure in failures for row in make_traffic(*failure, errors=3)],
        )
        with measured_work(spark) as metrics:
            groups_df = group_by_shared_failures(logs_df).select(
                "linked_services", "group_size"
            )
            assert groups_df.distinct().collect() == [(num_services - 1, num_services)]
        return metrics.rows_written

    assert measure_rows_written(2_000) <= 2.05 * measure_rows_written(1_000)


@pytest.mark.parametrize("background", ["always failing", "flapping", "large fleet"])
def test_background_failures_do_not_merge_separate_outages(spark, background):
    def get_failing_services(bucket):
        if background == "large fleet":
            return [f"stray-{bucket}-{n}" for n in range(2)]
        return ["broken"] if background == "always failing" or bucket % 2 else []

    failures = [
        (n * 600 + 300, name) for n in range(144) for name in get_failing_services(n)
    ]
    rows = [row for failure in failures for row in make_traffic(*failure, errors=3)]
    for hour in (5, 15):
        for position in range(8):
            rows += make_traffic(
                hour * HOUR + 20 * position, f"outage-{hour}-{position}", errors=50
            )
    root_causes_df = rank_root_cause_candidates(table(spark, rows)).where(
        "cause_rank = 1"
    )
    assert sorted(root_causes_df.select("incident_start", SERVICE).collect()) == [
        (timestamp_at(5 * HOUR), "outage-5-0"),
        (timestamp_at(15 * HOUR), "outage-15-0"),
    ]


def make_large_fleet_traffic(errors=3):
    """Build one day of logs where two new services fail midway through each 10-minute bucket."""
    failures = [(n * 600 + 300, f"stray-{n}-{i}") for n in range(144) for i in range(2)]
    return [
        row for failure in failures for row in make_traffic(*failure, errors=errors)
    ]


def make_cascading_failure(prefix, start, delays, errors=50):
    failures = [
        (start + delay, f"{prefix}-{position}") for position, delay in enumerate(delays)
    ]
    return [
        row for failure in failures for row in make_traffic(*failure, errors=errors)
    ]


def suspects_by_root_cause(spark, rows):
    ranked = (
        rank_root_cause_candidates(table(spark, rows)).orderBy("cause_rank").toPandas()
    )
    incidents = [
        list(candidates.service_name)
        for _, candidates in ranked.groupby("incident_start")
    ]
    return {names[0]: names for names in incidents}


def test_detects_small_cascades_across_bucket_boundary_in_large_fleet(
    spark, at_any_size
):
    rows = [
        *make_large_fleet_traffic(),
        *make_cascading_failure("three", 5 * HOUR, [-30, 30, 50]),
        *make_cascading_failure("two", 9 * HOUR, [0, 40]),
        *make_cascading_failure("after-strays", 12 * HOUR, [-200, 10], errors=12),
        *make_cascading_failure("slow", 15 * HOUR, range(0, HOUR, 200)),
    ]
    actual = suspects_by_root_cause(spark, rows)
    assert set(actual) == {"three-0", "two-0", "after-strays-0", "slow-0"}
    assert actual["three-0"] == ["three-0", "three-1", "three-2"]
    assert actual["two-0"] == ["two-0", "two-1"]
    assert set(actual["slow-0"]) >= {f"slow-{position}" for position in range(18)}


@pytest.mark.parametrize("errors", [3, 50])
def test_service_failing_just_before_surge_is_root_cause(spark, errors):
    rows = make_large_fleet_traffic() + make_cascading_failure(
        "outage", 5 * HOUR, [-40, *range(0, 160, 20)], errors
    )
    actual = suspects_by_root_cause(spark, rows)
    assert set(actual) == {"outage-0"}
    assert set(actual["outage-0"]) >= {f"outage-{position}" for position in range(9)}


def test_failure_onset_is_compared_to_service_baseline_error_rate(spark):
    rows = make_large_fleet_traffic()
    for prefix, start, baseline_errors in (
        ("flaky", 5 * HOUR, 200),
        ("sound", 9 * HOUR, 0),
    ):
        for position in range(2):
            rows += make_traffic(0, f"{prefix}-{position}", baseline_errors, served=800)
            rows += make_traffic(
                start + 30 * position, f"{prefix}-{position}", errors=26, served=74
            )
    assert suspects_by_root_cause(spark, rows) == {"sound-0": ["sound-0", "sound-1"]}


def test_consecutive_severe_failures_are_neither_dropped_nor_merged(spark):
    rows = make_large_fleet_traffic(errors=10)
    for hour in (5, 15):
        rows += make_cascading_failure(
            f"outage-{hour}", hour * HOUR, [-30, 30, 90], errors=200
        )
    actual = suspects_by_root_cause(spark, rows)
    for hour in (5, 15):
        assert actual[f"outage-{hour}-0"][:3] == [
            f"outage-{hour}-{position}" for position in range(3)
        ]
    assert {name for names in actual.values() for name in names} == {
        row[SERVICE] for row in rows
    }
    assert max(map(len, actual.values())) == 7


def test_first_service_to_fail_is_root_cause(spark):
    rng = random.Random(15)
    rows, cascades = [], []
    for incident in range(6):
        start = incident * 5 * HOUR + rng.uniform(0, 10 * MINUTE)
        cascade = rng.sample(["db", "api", "web", None], 3)
        cascades.append(cascade)
        for position, service in enumerate(cascade):
            onset = start + 90 * position
            interval = 6 / (position + 1)
            for tick in range(int(-HOUR / interval), int(HOUR / interval)):
                failure_rate = 0.7 if 0 <= tick * interval < 25 * MINUTE else 0.01
                status = 500 if rng.random() < failure_rate else 200
                rows.append(make_request(onset + tick * interval, service, status))
        rows += make_traffic(start - 6 * MINUTE, "bystander", errors=3)
    rows += make_traffic(3 * DAY, "loner", errors=50)

    ranked = (
        rank_root_cause_candidates(table(spark, rows))
        .orderBy("incident_start", "cause_rank")
        .toPandas()
    )
    incidents = [candidates for _, candidates in ranked.groupby("incident_start")]
    assert [list(candidates.service_name) for candidates in incidents] == [
        [*cascade, "bystander"] for cascade in cascades
    ]


def test_every_incident_ranks_multiple_services(spark, data_dir):
    ranked = incident_root_cause(spark, data_dir).orderBy("cause_rank").toPandas()
    assert len(ranked)
    for _, candidates in ranked.groupby("incident_start"):
        assert list(candidates.cause_rank) == list(
            range(1, candidates.services.max() + 1)
        )
        assert candidates.services.min() > 1
        assert candidates.cause_score.is_monotonic_decreasing
        assert candidates.cause_score.sum() == pytest.approx(1)
