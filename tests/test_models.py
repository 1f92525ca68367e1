"""Test models against brute-force results on the full dataset, or by accuracy on held-out days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtally.functions.clock import time_literal
from logtally.models.change_points import find_cost_shifts
from logtally.models.clipping import clip_costs
from logtally.models.clusters import cluster_requests
from logtally.models.early_warning import backtest_warnings
from logtally.models.forecast import backtest_spend
from logtally.models.outliers import fit_service_gaussians, with_outlier_scores
from logtally.models.rates import fit_rates
from logtally.models.seasonality import find_seasonal_anomalies
from logtally.queries import models
from logtally.schema import COST, SERVICE
from logtally.sources.datasets import read_log_batches, raw_logs, table_path
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    index_by,
    make_dirty_requests,
    make_request,
    table,
)
from tests.compare import assert_same_rows, group_by_service

USAGE_COLUMNS = ["cpu_utilization", "memory_utilization", "response_ms"]


@pytest.fixture(scope="module")
def logs(data_dir):
    return pd.read_parquet(table_path(data_dir, "raw_logs"))


def feature_matrix(rows):
    log_latency = np.log1p(rows.response_ms.where(rows.response_ms >= 0))
    return np.column_stack([log_latency, rows.cpu_utilization, rows.memory_utilization])


def drop_nan_rows(points):
    return points[~np.isnan(points).any(axis=1)]


def assert_clipped_like_brute_force(clipped_df, rows):
    logs_by_service = group_by_service(rows.dropna(subset=COST))
    actual = index_by(clipped_df, SERVICE)
    assert actual.keys() == logs_by_service.keys()
    for name, group in logs_by_service.items():
        costs = inliers = group[COST].to_numpy()
        iterations = 0
        while (
            np.ptp(inliers)
            and (is_outlier := inliers > inliers.mean() + 3 * inliers.std(ddof=1)).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        outliers = costs[costs > inliers.max()]
        expected = (
            iterations,
            len(inliers),
            len(outliers),
            inliers.mean(),
            inliers.max(),
            outliers.sum(),
        )
        assert actual[name][1:] == pytest.approx(expected, rel=1e-9)


def test_sigma_clipping_matches_brute_force(spark, data_dir, logs):
    assert_clipped_like_brute_force(models.clipped_cost_baseline(spark, data_dir), logs)


def test_sigma_clipping_is_exact_when_thresholds_fall_inside_bins(spark):
    costs = np.random.default_rng(16).lognormal(-7, 0.4, 2000).tolist()
    rows = [make_request(service=None, cost=cost) for cost in [*costs, -0.001]]
    rows += [make_request(cost=0.0007)] * 99 + [
        make_request(0, "one"),
        make_request(0, "none", cost=None),
    ]
    clipped_df = clip_costs(table(spark, rows), cells_per_e=4)
    assert_clipped_like_brute_force(clipped_df, pd.DataFrame(rows))


def brute_force_change_points(series, depth=1):
    def sum_squared_errors(split):
        return sum(
            ((segment - segment.mean()) ** 2).sum()
            for segment in (series[:split], series[split:])
        )

    if len(series) < 6:
        return []
    errors = {split: sum_squared_errors(split) for split in range(3, len(series) - 2)}
    split = min(
        split
        for split, error in errors.items()
        if error <= min(errors.values()) * (1 + 1e-9)
    )
    before, after = series[:split], series[split:]
    if abs(after.mean() - before.mean()) <= 0.1 * abs(before.mean()):
        return []
    change_point = (
        after.index[0],
        depth,
        pytest.approx(before.mean()),
        pytest.approx(after.mean()),
    )
    return [
        *brute_force_change_points(before, depth + 1),
        change_point,
        *brute_force_change_points(after, depth + 1),
    ]


def test_change_points_match_brute_force(spark, data_dir, logs):
    eligible_logs = logs[logs.http_status < 500].dropna(subset=["event_time", COST])
    expected = {
        (name, change_point[0]): change_point
        for name, rows in group_by_service(eligible_logs).items()
        for change_point in brute_force_change_points(
            rows.groupby(rows.event_time.dt.date)[COST].median()
        )
    }
    actual = index_by(models.cost_change_points(spark, data_dir), SERVICE, "change_day")
    assert expected
    assert {key: row[1:] for key, row in actual.items()} == expected


def test_change_point_ties_resolve_to_earliest_split(spark):
    costs = [1.0] * 3 + [2.0] * 3 + [1.0] * 3
    rows = [make_request(day * DAY, None, cost=cost) for day, cost in enumerate(costs)]
    rows += [
        make_request(0, None, status=500, cost=99.0),
        make_request(0, None, status=None, cost=99.0),
    ]
    assert find_cost_shifts(table(spark, rows)).orderBy("change_day").collect() == [
        (None, timestamp_at(3 * DAY).date(), 1, 1.0, 1.5),
        (None, timestamp_at(6 * DAY).date(), 2, 2.0, 1.0),
    ]


def test_fitted_rates_match_least_squares(spark, data_dir, logs):
    training_sets = group_by_service(logs[logs[COST] > 0].dropna(subset=USAGE_COLUMNS))
    training_sets = {
        name: rows for name, rows in training_sets.items() if len(rows) >= 30
    }
    actual = index_by(models.cost_rate_fit(spark, data_dir), SERVICE)
    assert actual.keys() == training_sets.keys()
    for name, rows in training_sets.items():
        rates = np.linalg.lstsq(rows[USAGE_COLUMNS], rows[COST])[0]
        expected = (
            len(rows),
            *rates,
            (rows[USAGE_COLUMNS] @ rates).sum(),
            rows[COST].sum(),
        )
        assert actual[name][1:] == pytest.approx(expected, rel=1e-8, abs=1e-16)


def test_collinear_or_constant_features_yield_no_model(spark):
    rows = [
        make_request(0, "tied", ms=float(n % 7), cpu=n * 0.3, memory=n * 0.7)
        for n in range(99)
    ]
    rows += [
        make_request(0, "idle", ms=float(n % 7), cpu=0.0, memory=n * 0.7)
        for n in range(99)
    ]
    constant_memory_rows = [
        make_request(0, "steady", ms=float(n % 7), cpu=n * 0.3, memory=50.1)
        for n in range(99)
    ]
    assert {row[2:6] for row in fit_rates(table(spark, rows)).collect()} == {
        (None,) * 4
    }
    history_df = table(spark, rows + constant_memory_rows).repartition(7)
    scores_df = with_outlier_scores(history_df, fit_service_gaussians(history_df))
    assert scores_df.select("outlier_score", "is_outlier").distinct().collect() == [
        (None, None)
    ]


def test_outlier_scores_are_mahalanobis_distances(spark, data_dir, logs):
    history = group_by_service(logs[logs.http_status < 500])
    scored = models.resource_outlier_scores(spark, data_dir).toPandas()
    assert len(scored) == read_log_batches(spark, data_dir).count()
    for name, rows in group_by_service(scored).items():
        training_features = drop_nan_rows(feature_matrix(history.get(name, logs[:0])))
        expected = np.full(len(rows), np.nan)
        if len(training_features) >= 30:
            deviations = feature_matrix(rows) - training_features.mean(axis=0)
            expected = np.einsum(
                "ij,jk,ik->i",
                deviations,
                np.linalg.inv(np.cov(training_features.T)),
                deviations,
            )
        np.testing.assert_allclose(rows.outlier_score, expected, rtol=1e-8)
        expected_flags = [None if np.isnan(score) else score > 16 for score in expected]
        assert list(rows.is_outlier) == expected_flags


def test_clusters_converge_and_outperform_latency_quartiles(spark, data_dir, logs):
    points = drop_nan_rows(feature_matrix(logs))
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    profiles = (
        models.request_profile_clusters(spark, data_dir)
        .orderBy("cluster_id")
        .toPandas()
    )
    centroids = profiles[["centre_latency", "centre_cpu", "centre_memory"]].to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)

    assert list(profiles.cluster_id) == [1, 2, 3, 4]
    assert profiles.centre_latency.is_monotonic_increasing
    assert list(profiles.requests) == list(np.bincount(assignments))
    for cluster_index, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[assignments == cluster_index].mean(axis=0) - centroid)
            <= 0.05
        )
    quartiles = np.array_split(points[points[:, 0].argsort()], 4)
    assert squared_distances.min(axis=1).sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in quartiles
    )


@pytest.mark.parametrize(
    ("latencies", "sizes"),
    [
        ([], []),
        ([5.0] * 3, [3]),
        ([5.0, 5.0, 900.0], [2, 1]),
        ([5.0, 5.001, 5.002, 900.0, -1.0], [1, 1, 1, 1]),
    ],
)
def test_cluster_count_drops_only_with_too_few_distinct_points(spark, latencies, sizes):
    profiles_df = cluster_requests(
        table(spark, [make_request(ms=ms) for ms in latencies])
    )
    assert sorted(profiles_df.select("cluster_id", "requests").collect()) == list(
        enumerate(sizes, 1)
    )


def test_forecast_outperforms_historical_mean(spark, data_dir, logs):
    dated_logs = logs.dropna(subset="event_time").assign(
        day=lambda rows: rows.event_time.dt.normalize()
    )
    holdout_start = dated_logs.day.max() - pd.Timedelta(days=6)
    logs_by_service = {
        name: rows
        for name, rows in group_by_service(dated_logs).items()
        if rows.day.min() < holdout_start
    }
    forecast = models.spend_forecast(spark, data_dir).toPandas()
    assert len(forecast) == 7 * len(logs_by_service)
    for row in forecast.itertuples():
        rows = logs_by_service[row.service_name]
        baseline = (
            rows[COST][rows.day < holdout_start].sum()
            / (holdout_start - rows.day.min()).days
        )
        daily_cost = rows[COST][rows.day == pd.Timestamp(row.log_day)].sum()
        assert (row.actual_cost_usd, row.baseline_cost_usd) == pytest.approx(
            (daily_cost, baseline)
        )
    predictions = forecast[["forecast_cost_usd", "baseline_cost_usd"]]
    errors = predictions.sub(forecast.actual_cost_usd, axis=0)
    assert (
        errors.forecast_cost_usd.abs().sum()
        <= 0.9 * errors.baseline_cost_usd.abs().sum()
    )


def test_forecast_trains_on_full_history(spark):
    def run_backtest(early_weekend_cost):
        def get_daily_cost(day):
            return 10.0 if day % 7 < 5 else early_weekend_cost if day < 28 else 4.0

        logs_df = table(
            spark,
            [make_request(day * DAY, cost=get_daily_cost(day)) for day in range(98)],
        )
        return backtest_spend(logs_df).orderBy("log_day").toPandas()

    stable = run_backtest(4.0)
    shifted = run_backtest(10.0)
    assert stable.forecast_cost_usd.tolist() == pytest.approx(
        stable.actual_cost_usd.tolist()
    )
    assert shifted.forecast_cost_usd[6] > 1.2 * stable.forecast_cost_usd[6]
    predictions = shifted[["forecast_cost_usd", "baseline_cost_usd"]]
    errors = predictions.sub(shifted.actual_cost_usd, axis=0)
    assert (
        errors.forecast_cost_usd.abs().sum()
        <= 0.9 * errors.baseline_cost_usd.abs().sum()
    )


def test_forecast_ignores_held_out_rows_and_is_non_negative(spark):
    training_rows = make_dirty_requests(300, seed=17) + [
        make_request(2 * DAY, "refunds", cost=-5.0)
    ]
    low_spend = [make_request(9 * DAY)]
    high_spend = [make_request(day * DAY, "busy", cost=9.0) for day in (3, 9)]
    forecasts = [
        backtest_spend(table(spark, training_rows + holdout))
        for holdout in (low_spend, high_spend)
    ]
    assert_same_rows(
        *(forecast_df.drop("actual_cost_usd") for forecast_df in forecasts)
    )
    assert all(0 <= row.forecast_cost_usd < 1 for row in forecasts[0].collect())


def ten_minute_buckets(rows):
    """Map each non-empty (service, start time) bucket to whether the next bucket is failing."""
    rows = rows.dropna(subset="event_time")
    group_keys = [rows.service_name.map(repr), rows.event_time.dt.floor("10min")]
    counts = (rows.http_status >= 500).groupby(group_keys).agg(["sum", "size"])
    failing_buckets = set(
        counts.index[(counts["sum"] >= 3) & (4 * counts["sum"] >= counts["size"])]
    )
    bucket_width = pd.Timedelta(minutes=10)
    return {
        (name, start): (name, start + bucket_width) in failing_buckets
        for name, start in counts.index
    }


def test_early_warnings_outperform_base_rate(spark, large_data_dir):
    rows = pd.read_parquet(table_path(large_data_dir, "raw_logs"))
    buckets = ten_minute_buckets(rows)
    holdout_start = rows.event_time.max().normalize() - pd.Timedelta(days=6)
    base_rate = np.mean(
        [
            fails_next
            for (_, start), fails_next in buckets.items()
            if start < holdout_start
        ]
    )

    scored = models.failure_early_warning(spark, large_data_dir).toPandas()
    labels = dict(
        zip(zip(scored.service_name.map(repr), scored.bucket_start), scored.fails_next)
    )
    assert labels == {
        key: fails_next
        for key, fails_next in buckets.items()
        if key[1] >= holdout_start
    }
    assert scored.risk.between(0, 1).all()
    model_brier, baseline_brier = (
        ((risk - scored.fails_next) ** 2).mean() for risk in (scored.risk, base_rate)
    )
    assert model_brier <= 0.7 * baseline_brier


def test_early_warnings_do_not_leak_future_data(spark, data_dir, logs):
    cutoff = logs.event_time.max().normalize() - pd.Timedelta(days=3)
    is_future_event = F.col("event_time") >= time_literal(cutoff)
    original_df = raw_logs(spark, data_dir)
    outage_df = original_df.withColumn(
        "http_status", F.when(is_future_event, 500).otherwise(F.col("http_status"))
    )
    is_past_bucket = F.col("bucket_start") < time_literal(cutoff)
    risks = [
        backtest_warnings(df).where(is_past_bucket).drop("fails_next")
        for df in (original_df, outage_df)
    ]
    assert_same_rows(*risks)


def test_seasonal_baseline_counts_empty_hours_as_zero_spend(spark):
    rows = [
        make_request(day * DAY + 9 * HOUR, "patchy", cost=1.0) for day in (0, 2, 4, 6)
    ]
    rows += [
        make_request(day * DAY + 9 * HOUR, "constant", cost=0.1) for day in range(8)
    ]
    rows += [make_request(2 * DAY, "young")]
    services = ("patchy", "constant", "young")
    rows += [make_request(14 * DAY + 9 * HOUR, name, cost=5.0) for name in services]
    stddev = np.std([1, 0] * 4, ddof=1)
    assert find_seasonal_anomalies(table(spark, rows)).collect() == [
        (
            "patchy",
            timestamp_at(14 * DAY + 9 * HOUR),
            5.0,
            0.5,
            pytest.approx(4.5 / stddev),
        )
    ]


@pytest.mark.parametrize(
    "model",
    [
        backtest_spend,
        backtest_warnings,
        clip_costs,
        find_cost_shifts,
        find_seasonal_anomalies,
        fit_rates,
    ],
)
def test_all_null_input_returns_empty_result(spark, model):
    assert model(table(spark, [dict.fromkeys(make_request())])).isEmpty()
