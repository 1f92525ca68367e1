"""Test that batched rolling cost statistics for large tables exactly match a sliding window."""

import pytest

from logtally.operators.anomalies import sweep_thresholds
from logtally.operators.restatement import compare_labels
from logtally.queries.requests import rolling_cost_stats
from logtally.scale import limits
from tests.builders import make_dirty_requests, write_parquet_file, make_request, table
from tests.compare import assert_same_rows

ROWS = [
    *make_dirty_requests(900, seed=40, nulls=0.1),
    *[make_request(7, "busy", status=500, cost=0.1)] * 130,
    *(make_request(n, "unpriced", cost=None) for n in range(60)),
    *(make_request(n, "dear", cost=1e9 + n % 3 * 1e-6) for n in range(60)),
]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_batched_rolling_stats_match_window_results_exactly(
    spark, setting, tmp_path, capsys, batch_rows
):
    write_parquet_file(tmp_path / "raw_logs.parquet", ROWS)
    window_result = rolling_cost_stats(spark, str(tmp_path)).collect()
    setting(limits.GROUP_ROWS, 100)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    batched_df = rolling_cost_stats(spark, str(tmp_path))
    assert sorted(map(repr, batched_df.collect())) == sorted(map(repr, window_result))
    batched_df.explain()
    assert "MapInArrow" in capsys.readouterr().out


def test_batched_threshold_sweep_matches_window_results(spark, setting, capsys):
    window_result = sweep_thresholds(table(spark, ROWS)).toArrow()
    setting(limits.GROUP_ROWS, 250)
    batched_df = sweep_thresholds(table(spark, ROWS))
    assert_same_rows(batched_df, window_result)
    batched_df.explain()
    assert "stddev" not in capsys.readouterr().out


def test_batched_label_comparison_matches_window_results(spark, setting):
    published_df = table(spark, ROWS)
    added_df = table(spark, ROWS[::9])
    window_result = compare_labels(published_df, added_df).toArrow()
    setting(limits.GROUP_ROWS, 250)
    assert_same_rows(compare_labels(published_df, added_df), window_result)
