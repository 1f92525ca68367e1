"""Tests for data mixing: per-source targets, block packing and even interleaving."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import corpus, queries
from logtally.llm.mixing import (
    cycled_weights,
    golden_ratio_stride,
    mixed_documents,
    plan_mix,
    document_word_counts,
)
from logtally.sources.datasets import table_path
from tests.builders import index_by, column
from tests.compare import assert_same_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, rows, split_words

SIZE_SCHEMA = "doc_id long, source string, size long"
BLOCK_SIZE = 50


def weights(spark, *pairs):
    return rows(spark, pairs, "source string, weight double")


def targets_by_source(mix):
    return dict(mix.sources.select("source", "target").collect())


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["tiny"] * 10 + ["mid"] * 150 + [None] * 100
    values = [
        (n, source, rng.choice([0, 1, 30, 70, 200])) for n, source in enumerate(sources)
    ]
    return rows(spark, [*values, (-1, "mid", 5_000)], SIZE_SCHEMA)


@pytest.fixture(scope="module")
def mix(sizes):
    return plan_mix(sizes, cycled_weights(sizes), block_size=BLOCK_SIZE)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = rows(
        spark, [(s,) for s in (None, "😀", "\uffff", "a", "Z", "Z")], "source string"
    )
    assert dict(cycled_weights(sources).collect()) == {
        "Z": 5,
        "a": 2,
        "\uffff": 1,
        "😀": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    values = [(0, "a", 10), (1, "b", 100), (2, "c", 880), (3, "unweighted", 10)]
    sizes_df = rows(spark, values, SIZE_SCHEMA)
    weights_df = weights(spark, ("a", 5.0), ("b", 2.0), ("c", 1.0), ("gone", 9.0))
    actual = targets_by_source(plan_mix(sizes_df, weights_df))
    assert actual == pytest.approx({"a": 30, "b": 300, "c": 670, "unweighted": 0})
    assert (
        targets_by_source(plan_mix(sizes_df, weights(spark, ("a", 1.0), ("b", -1.0))))[
            "a"
        ]
        == 30
    )


def test_blocks_are_full_and_use_each_token_once_per_epoch(mix):
    pieces = mix.pieces.fillna({"source": "none"}).orderBy("slot", "place").toPandas()
    blocks = pieces.groupby("slot").agg(
        source=("source", "max"), length=("length", "sum")
    )
    assert blocks.index.tolist() == list(range(len(blocks)))
    assert (pieces.groupby("slot").source.nunique() == 1).all()
    assert (
        pieces.place == pieces.groupby("slot").length.cumsum() - pieces.length
    ).all()
    cumulative_length = pieces.groupby(["doc_id", "epoch"]).length.cumsum()
    assert (pieces.start == cumulative_length - pieces.length).all()
    assert (pieces.start + pieces.length <= pieces["size"]).all()
    assert pieces.epoch.max() == 2
    for source, target in targets_by_source(mix).items():
        lengths = blocks.length[blocks.source == (source or "none")]
        assert lengths.sum() == pytest.approx(target, abs=0.5)
        assert set(lengths.iloc[:-1]) == {BLOCK_SIZE}
        assert pieces.epoch[pieces.source == (source or "none")].is_monotonic_increasing


def test_every_schedule_prefix_approximates_source_weights(mix):
    slots = mix.pieces.select("slot", "source").distinct()
    schedule = np.array(column(slots.orderBy("slot"), "source"))
    for source in targets_by_source(mix):
        source_mask = schedule == source
        # Sampling sources at random would deviate by about 15 blocks.
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_plan_depends_on_seed_but_not_partitioning(sizes, mix, setting, as_if_huge):
    setting("spark.sql.shuffle.partitions", 3)
    weights_df = cycled_weights(sizes)
    assert_same_rows(
        plan_mix(sizes.repartition(5), weights_df, block_size=BLOCK_SIZE).pieces,
        mix.pieces,
    )
    reseeded = plan_mix(sizes, weights_df, block_size=BLOCK_SIZE, seed=1)
    assert not reseeded.pieces.exceptAll(mix.pieces).isEmpty()


@pytest.mark.parametrize("slots", [1, 2, 6, 1_000, 30_030, 7 * 10**9])
def test_stride_visits_every_slot(slots):
    assert math.gcd(golden_ratio_stride(slots), slots) == 1
    assert abs(golden_ratio_stride(slots) - 0.6180339887 * slots) < 66


def test_returns_whole_documents_in_plan_order(spark):
    values = [(n, "big", "w " * 10) for n in range(37)] + [
        (None, None, "a b c d e")
    ] * 2
    values += [(50, None, "w " * 20), (51, None, None)]
    docs = rows(spark, values, "doc_id long, source string, text string")
    docs = docs.withColumns({"size": F.lit("x"), "_position": F.lit("x")})
    plan = plan_mix(
        document_word_counts(docs),
        weights(spark, ("big", 1.0), (None, 1.0)),
        block_size=10,
    )
    mixed_df = mixed_documents(docs, plan)
    assert mixed_df.columns == docs.columns
    ids = column(mixed_df, "doc_id")
    planned_ids = column(
        plan.pieces.where("start = 0").orderBy("slot", "place"), "doc_id"
    )
    assert ids == [n for n in planned_ids for _ in range(2 if n is None else 1)]
    assert (ids.count(None), ids.count(50), ids.count(51), len(ids)) == (
        6,
        3,
        0,
        6 + 3 + 31,
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None, ""], []])
def test_single_source_is_sampled_for_one_epoch(spark, texts):
    docs = documents(spark, texts)
    sizes_df = document_word_counts(docs)
    assert column(sizes_df.orderBy("doc_id"), "size") == [
        len(split_words(text)) for text in texts
    ]
    mixed_df = mixed_documents(docs, plan_mix(sizes_df, cycled_weights(docs)))
    assert sorted(column(mixed_df, "doc_id")) == [
        n for n, text in enumerate(texts) if split_words(text)
    ]


def test_sampled_tokens_are_prorated_across_rows_with_duplicate_ids(spark, tmp_path):
    small_source = [(0, "a", "w " * 10)] * 3 + [
        (None, "a", "w " * n) for n in (0, 7, 13)
    ]
    large_source = [(n // 2, "b", "w " * 50) for n in range(40)]
    docs = rows(
        spark, small_source + large_source, "doc_id long, source string, text string"
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    report = queries.source_mix(spark, str(tmp_path)).toPandas()
    capped = report[report.source == "a"]
    uncapped = report[report.source == "b"]
    assert sorted(zip(capped["size"], capped.taken)) == [
        (0, 0),
        (7, 21),
        *[(10, 30)] * 3,
        (13, 39),
    ]
    assert (len(uncapped), uncapped.taken.max()) == (40, 50)
    assert uncapped.taken.sum() == pytest.approx(2_050 - 150, abs=1)
    assert (report.first_slot.isna() == (report.taken == 0)).all()


def test_report_meets_every_source_target(spark, data_dir):
    docs = index_by(corpus.documents(spark, data_dir), "doc_id")
    report = queries.source_mix(spark, data_dir).toPandas()
    word_counts = {doc_id: len(split_words(doc.text)) for doc_id, doc in docs.items()}
    assert dict(zip(report.doc_id, report["size"])) == word_counts
    assert (report.taken <= 3 * report["size"]).all()
    aggregations = {
        "size": "sum",
        "taken": "sum",
        "source_size": "max",
        "target": "max",
    }
    sources = report.groupby("source").agg(aggregations)
    assert (sources["size"] == sources.source_size).all()
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(report["size"].sum())
    is_uncapped = sources.target < 3 * sources["size"]
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        is_uncapped
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())
