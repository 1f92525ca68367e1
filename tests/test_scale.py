"""Tests that the utilities for large groups return the same results as the standard operations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtally.scale import limits, sketches
from logtally.scale.components import connected_components
from logtally.scale.joins import LookupTable, null_safe_join
from logtally.scale.lookback import compute_lookback_totals
from logtally.scale.parallel import run_concurrently
from logtally.scale.percentiles import POOL, exact_percentiles, pooled_percentiles
from logtally.scale.ranking import with_descending_rank, with_rank
from logtally.scale.slices import (
    IS_OVERLAP,
    SLICE,
    asc_nulls_last,
    compute_slice_boundaries,
    compute_group_sizes,
)
from logtally.scale.windows import with_trailing_window_columns, with_preceding_max
from logtally.schema import (
    DOUBLE,
    LONG,
    REQUEST_ORDER,
    SERVICE,
    STAGED_SCHEMA,
    STRING,
    build_schema,
)
from tests.builders import index_by, column, make_dirty_requests, make_request, table
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=DOUBLE)


def make_key_value_df(spark, values_by_key):
    rows = [
        {"key": key, "value": value}
        for key, values in values_by_key.items()
        for value in values
    ]
    return table(spark, rows, KEY_VALUE_SCHEMA)


def frame_columns(in_order):
    frame = in_order.rowsBetween(-19, 0)
    return {
        "rows": F.count("*").over(frame),
        "total": F.sum("estimated_cost_usd").over(frame),
        "oldest": F.first("response_ms").over(frame),
    }


SKEW_CASES = {
    "busy service": [],
    "one instant": [
        make_request(5000, "busy", ms=float(n), cost=n / 1e6) for n in range(700)
    ],
    "no time": [
        make_request(None, None, ms=float(n), cost=n / 1e6) for n in range(700)
    ],
    "copies": [make_request(5000, "busy")] * 700
    + [make_request(None, "only copies", cost=None)] * 300,
}


@pytest.mark.parametrize("hot_spot", SKEW_CASES)
def test_sliced_window_matches_standard_window(spark, setting, hot_spot):
    setting(limits.GROUP_ROWS, 30)
    df = table(
        spark, make_dirty_requests(1500, seed=1) + SKEW_CASES[hot_spot], STAGED_SCHEMA
    )
    standard_window = Window.partitionBy(SERVICE).orderBy(
        *asc_nulls_last(REQUEST_ORDER)
    )
    assert_same_rows(
        with_trailing_window_columns(df, [SERVICE], REQUEST_ORDER, 20, frame_columns),
        df.withColumns(frame_columns(standard_window)),
    )


def test_sampled_boundaries_split_skewed_group_evenly_and_preserve_results(
    spark, setting
):
    setting(limits.GROUP_ROWS, 1000)
    df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS key", "hash(id) AS value"
    )
    slices = compute_slice_boundaries(
        df, ["key"], ["value"], compute_group_sizes(df, ["key"]), reach=4
    )
    slice_sizes = column(slices.assign(df).groupBy("key", SLICE).count(), "count")
    assert max(slice_sizes) < 1.5 * limits.slice_rows(spark, 120_000)
    assert not slices.has_hot_copies

    def build_lag_columns(in_order):
        return {"earlier": F.lag("value", 4).over(in_order)}

    expected_df = df.withColumns(
        build_lag_columns(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        with_trailing_window_columns(df, ["key"], ["value"], 5, build_lag_columns),
        expected_df,
    )


@pytest.mark.parametrize(
    ("time", "most_tied_cuts"),
    [("id", 1), ("greatest(id, 650)", 6), ("if(id < 498, id, NULL)", 5), ("0", 9)],
)
def test_only_tied_boundaries_are_searched_by_full_sort_key(
    spark, setting, time, most_tied_cuts
):
    setting(limits.GROUP_ROWS, 100)
    df = spark.range(1000).selectExpr("'busy' AS key", f"{time} AS time", "id")
    slices = compute_slice_boundaries(
        df, ["key"], ["time", "id"], compute_group_sizes(df, ["key"]), reach=4
    )
    assert (slices.most_cuts, slices.most_tied_cuts) == (9, most_tied_cuts)
    assignments = slices.assign(df).select("id", SLICE, IS_OVERLAP).collect()
    assert sorted(assignments) == [
        (n, n // 100, n % 100 >= 96 and n < 900) for n in range(1000)
    ]


def test_small_groups_are_not_sliced(spark):
    for df in (
        make_key_value_df(spark, {"a": [1.0, 2.0]}),
        make_key_value_df(spark, {}),
    ):
        assert (
            compute_slice_boundaries(
                df, ["key"], ["value"], compute_group_sizes(df, ["key"])
            )
            is None
        )


def test_preceding_max_matches_standard_window(spark, at_any_size):
    df = spark.range(2000).selectExpr(
        "id",
        "nullif(least(id % 7, 2), 1) AS key",
        "nullif(id + hash(id) % 300, 700) AS value",
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_preceding_max(df, ["key"], ["id"], "value", "most"),
        df.withColumn("most", F.max("value").over(preceding_window)),
    )


def test_percentiles_are_exact_for_any_distribution(spark, at_any_size):
    rng = np.random.default_rng(2)
    values_by_key = {
        "skewed": rng.lognormal(4, 1, 3000).tolist(),
        "narrow": [*(100 + rng.random(3000) * 1e-7).tolist(), 100.01],
        "signed": [*rng.normal(0, 1e-7, 500).tolist(), 0.0, -0.0, -1e200, 1e200],
        "flat": [7.5] * 900,
        "two": [100.0, 100.01],
        None: [3.0],
    }
    quantiles = {"lowest": 0.0, "median": 0.5, "p95": 0.95, "highest": 1.0}
    df = make_key_value_df(
        spark,
        {**values_by_key, "flat": [*values_by_key["flat"], None], "empty": [None]},
    )
    actual = index_by(exact_percentiles(df, ["key"], "value", quantiles), "key")
    assert actual.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        expected = np.quantile(values, list(quantiles.values()))
        assert actual[key].value_count == len(values)
        assert [actual[key][name] for name in quantiles] == pytest.approx(
            expected, rel=1e-14, abs=0
        )


def test_pooled_percentiles_support_overlapping_groups(spark, at_any_size):
    df = spark.range(3000).selectExpr(
        "'a' AS key", "id % 5 AS part", "50 + hash(id) / 1e9 AS value"
    )
    pools = F.array("part", F.col("part") + 1)
    actual = index_by(
        pooled_percentiles(df, ["key"], "part", pools, "value", {"p90": 0.9}), POOL
    )
    values_pdf = df.toPandas()
    assert set(actual) == set(range(6))
    for pool, row in actual.items():
        pool_values = values_pdf.value[values_pdf.part.between(pool - 1, pool)]
        assert row.p90 == pytest.approx(pool_values.quantile(0.9), rel=1e-14)


def test_merged_sketches_stay_within_size_and_error_bounds(spark):
    df = spark.range(300_000).selectExpr(
        "id % 2 AS key", "double(id) AS value", "0 AS whole"
    )
    partial_sketches_df = sketches.sketch_groups(
        df, ["whole", "key"], "value", size=800
    )
    merged_df = sketches.merge_sketches(partial_sketches_df, ["whole"])
    count, p95, size_bytes = merged_df.select(
        sketches.value_count(), sketches.quantile(0.95), F.length(sketches.SKETCH)
    ).first()
    assert count == 300_000
    assert p95 == pytest.approx(285_000, abs=3000)
    assert size_bytes < 25_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    df = make_key_value_df(
        spark,
        {"hot": [1.0] * 300, None: [2.0] * 200, "cold": [3.0], "alone": [4.0] * 50},
    )
    lookup_df = make_key_value_df(
        spark, {"hot": [1.0, 2.0], None: [3.0], "cold": [4.0], "unused": [5.0]}
    )
    lookup_df = lookup_df.withColumnRenamed("value", "other")
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).join(df, how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


def test_ranks_are_global_across_partitions_and_equal_for_ties(
    spark, setting, at_any_size
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).selectExpr(
        "id", "nullif(greatest(hash(id) % 40, 0), 7) AS value"
    )
    sort_order = F.desc_nulls_last("value")
    expected_df = df.withColumn(
        "place", F.rank().over(Window.orderBy(sort_order)).cast("long")
    )
    assert_same_rows(with_rank(df, [sort_order], "place"), expected_df)
    assert_same_rows(with_descending_rank(df, "value", "place"), expected_df)


def test_lookback_totals_include_window_start_and_exclude_end(spark):
    rng = random.Random(3)
    times = [rng.randrange(400) / 4 + rng.choice([0, 0, 0.000001]) for _ in range(400)]
    events = [
        make_request(time, rng.choice(["a", None]), ms=rng.random(), status=1)
        for time in times
    ]
    query_points = [*events[:120], make_request(5000, "a"), make_request(50, "silent")]
    aggregations = {"http_status": F.sum, "response_ms": F.max}
    totals_df = compute_lookback_totals(
        table(spark, [*events, make_request(None, "a")]),
        table(spark, query_points),
        [SERVICE],
        "event_time",
        7,
        aggregations,
    )
    actual = index_by(totals_df, SERVICE, "event_time")
    assert actual.keys() == {(row[SERVICE], row["event_time"]) for row in query_points}
    for (service, time), row in actual.items():
        window_latencies = [
            event["response_ms"]
            for event in events
            if event[SERVICE] == service
            and 0 < (time - event["event_time"]).total_seconds() <= 7
        ]
        assert (row.http_status or 0, row.response_ms) == (
            len(window_latencies),
            max(window_latencies, default=None),
        )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    edges_df = table(
        spark, [{"a": a, "b": b} for a, b in edges * 2], build_schema(a=LONG, b=LONG)
    )
    actual = index_by(connected_components(edges_df), "node")
    assert Counter(row.component for row in actual.values()) == {0: 60, 100: 100}


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
