"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import corpus, queries
from logtally.llm.cross_polytope import CrossPolytopeHash, hadamard
from logtally.llm.neighbours import SearchSettings, fit_probes, nearest_neighbours
from tests.llm.builders import rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_embeddings_df(spark, vectors):
    return rows(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = results.orderBy("query_id", "rank").toPandas().groupby("query_id")
    assert sorted(results.groups) == list(query_ids)
    hits = 0
    for query_id, neighbours in results:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        assert neighbours["rank"].tolist() == list(range(1, k + 1))
        assert neighbours.score.is_monotonic_decreasing
        assert neighbours.score.to_numpy() == pytest.approx(
            cosines[neighbours.vec_id], abs=1e-14
        )
        hits += len(set(neighbours.vec_id) & set(np.argsort(-cosines)[:k]))
    return hits / (k * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert hadamard(np.eye(16)) == pytest.approx(matrix)


def test_probes_start_at_query_bucket_and_have_stable_order():
    vectors = np.random.default_rng(0).normal(size=(20, 11))
    hasher = CrossPolytopeHash(11, tables=1, depth=2)
    all_probes = hasher.probes(vectors, 0, hasher.buckets)
    assert (np.sort(all_probes) == np.arange(hasher.buckets)).all()
    assert (hasher.probes(vectors, 0, 30) == all_probes[:, :30]).all()
    assert (all_probes[:, 0] == hasher.bucket(vectors, 0)).all()


def test_out_of_sample_queries_meet_target_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(3_000, 24))
    embeddings_df = make_embeddings_df(spark, vectors)
    settings = SearchSettings(sample_queries=30)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 10 = 0"), 5, settings
    )
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 3_000, 10), 5) >= 0.9
    )


def test_clustered_vectors_use_long_hash_keys_and_few_probes(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(500, 16))
    vectors = np.repeat(centres, 8, axis=0) + rng.normal(0, 0.02, (4_000, 16))
    # The last vector is an outlier, so its initial probes return too few candidates.
    vectors = np.vstack([vectors, rng.normal(size=16)])
    embeddings_df = make_embeddings_df(spark, vectors)
    query_df = embeddings_df.where("vec_id % 20 = 0")
    plan = fit_probes(embeddings_df, query_df, 5, 16, SearchSettings())
    assert plan.hashing.depth > 1
    assert plan.probes <= 2
    result_df = nearest_neighbours(embeddings_df, query_df, 5)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 4_001, 20), 5) >= 0.9
    )


def test_ties_in_skewed_bucket_are_broken_by_lowest_id(spark, at_any_size):
    vectors = np.random.default_rng(3).normal(size=(300, 7))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    query_df = embeddings_df.where("vec_id % 6 = 0")
    result_df = nearest_neighbours(
        embeddings_df, query_df, 3, SearchSettings(block_rows=16)
    )
    for query_id, neighbours in (
        result_df.orderBy("rank").toPandas().groupby("query_id")
    ):
        assert (
            neighbours.vec_id.tolist() == [n for n in (0, 3, 6, 9) if n != query_id][:3]
        )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e300]),
        (12, [-1e-310]),
    ]
    embeddings_df = rows(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
        EMBEDDING_SCHEMA,
    )
    embeddings_df = embeddings_df.withColumns({"score": F.lit("x"), "key": F.lit("x")})
    actual = (
        nearest_neighbours(embeddings_df, embeddings_df.where("vec_id <= 10"), 5)
        .orderBy("rank")
        .collect()
    )
    assert actual == [(10, 1, 11, pytest.approx(math.sqrt(0.5))), (10, 2, 12, -1.0)]


@pytest.mark.parametrize("values", [[], [(0, [1.0])]])
def test_returns_empty_result_without_other_vectors(spark, values):
    result_df = nearest_neighbours(*[rows(spark, values, EMBEDDING_SCHEMA)] * 2, 5)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_report_meets_target_recall(spark, large_data_dir):
    embeddings_pdf = (
        corpus.embeddings(spark, large_data_dir).orderBy("vec_id").toPandas()
    )
    vectors = np.stack(embeddings_pdf.embedding).astype(np.float64)
    result_df = queries.embedding_neighbours(spark, large_data_dir)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(vectors), 50), 5)
        >= 0.9
    )
