"""Tests that rolling up expired partitions never loses or double-counts rows, even after a crash."""

import pytest

from logtally.plans import retention
from logtally.plans.retention import compute_all_time_totals, expire_logs
from logtally.sources.tables import DayPartitionedTable, log_table
from tests.builders import DAY, timestamp_at, make_request, table
from tests.compare import assert_same_rows
from tests.faults import crash_at

EXPIRED_ROWS = [
    make_request(0, status=500, ms=10.0, cost=1.0),
    make_request(DAY - 1, ms=None, cost=None),
]
RETAINED_ROWS = [make_request(DAY, cost=2.0), make_request(None, None, cost=4.0)]
LATE_ROWS = [make_request(5, ms=30.0, cost=8.0)]
CUTOFF = timestamp_at(DAY).date()


# NOTE: The "add_totals" patch target must match the name under which retention imports add_totals.
@pytest.mark.parametrize(
    "stop",
    [
        None,
        {"owner": DayPartitionedTable, "method": "rewrite_days"},
        {"owner": DayPartitionedTable, "method": "_publish"},
        {"owner": retention, "method": "add_totals"},
        {
            "owner": DayPartitionedTable,
            "method": "_publish",
            "when": lambda target, *_: target.folder.name == "totals",
        },
        {"owner": retention, "method": "add_totals", "after": True},
    ],
)
def test_late_rows_merge_into_expired_day_totals_even_after_crash(
    spark, tmp_path, stop
):
    logs = log_table(spark, str(tmp_path / "logs"))
    totals_path = str(tmp_path / "totals")
    logs.replace(table(spark, EXPIRED_ROWS + RETAINED_ROWS))
    if stop:
        with crash_at(**stop):
            expire_logs(logs, totals_path, CUTOFF)
    else:
        assert expire_logs(logs, totals_path, CUTOFF) == {timestamp_at(0).date()}
    logs.append(table(spark, LATE_ROWS))
    expire_logs(logs, totals_path, CUTOFF)
    assert expire_logs(logs, totals_path, CUTOFF) == set()

    assert_same_rows(logs.read(), table(spark, RETAINED_ROWS))
    assert set(compute_all_time_totals(logs, totals_path).collect()) == {
        ("shop", timestamp_at(0).date(), 0, 3, 1, 9.0, 1.0, 20.0),
        ("shop", CUTOFF, 1, 0, 0, 2.0, 0.0, 100.0),
        (None, None, 1, 0, 0, 4.0, 0.0, 100.0),
    }
