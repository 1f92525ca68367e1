"""Near-duplicate clusters match a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import near_duplicates, queries
from logtally.llm.minhash import MinHash, posterior_tail_probabilities
from logtally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.builders import index_by
from tests.compare import assert_same_rows, connected_components
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    rows,
    run_sql,
    split_words,
)


def shingles(text):
    words = split_words(text, lowered=True)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    clusters = connected_components(range(len(texts)), edges)
    return {
        n: (n, len(shingle_sets[n]), min(cluster), n == min(cluster))
        for n, cluster in clusters.items()
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_words(rng, 1)[0]
    return words


def make_near_duplicate_corpus(rng):
    """Build near duplicates around the threshold, a chain, a shared passage and exact copies."""
    base, passage, chain_words = (random_words(rng, size) for size in (150, 90, 400))
    texts = [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    texts += [passage + random_words(rng, rng.randint(5, 70)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 60)] + [
        texts[7]
    ] * 150
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("tile_documents", [512, 12])
def test_clusters_match_brute_force_with_skewed_buckets(spark, tile_documents):
    texts = make_near_duplicate_corpus(random.Random(tile_documents))
    result_df = find_near_duplicates(
        documents(spark, texts), tile_documents=tile_documents
    )
    assert index_by(result_df, "doc_id") == brute_force_clusters(texts)


def test_clusters_match_brute_force_without_broadcast(spark, as_if_huge):
    texts = make_near_duplicate_corpus(random.Random(1))[:150]
    result_df = find_near_duplicates(documents(spark, texts), tile_documents=12)
    assert index_by(result_df, "doc_id") == brute_force_clusters(texts)


def test_shared_passage_does_not_trigger_blockwise_comparison(spark, monkeypatch):
    rng = random.Random(2)
    passage = random_words(rng, 100)
    texts = [
        " ".join(passage + random_words(rng, rng.randint(35, 60))) for _ in range(300)
    ]
    monkeypatch.delattr(near_duplicates, "_outsiders_against_all")
    result_df = find_near_duplicates(documents(spark, texts), tile_documents=16)
    assert result_df.filter("kept").count() == 300


def test_large_overlapping_clusters_do_not_trigger_blockwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(7)
    shared_words = random_words(rng, 160)
    bases = [shared_words + random_words(rng, 40) for _ in range(2)]
    texts = [
        " ".join(apply_random_edits(rng, base, 1)) for base in bases for _ in range(150)
    ]
    monkeypatch.delattr(near_duplicates, "_outsiders_against_all")
    result_df = find_near_duplicates(documents(spark, texts), tile_documents=16)
    assert dict(result_df.groupBy("component_id").count().collect()) == {
        0: 150,
        150: 150,
    }


def test_threshold_boundary_and_edge_case_texts_match_brute_force(spark):
    words = random_words(random.Random(3), 210)
    at_threshold = [words[:104], words[:79]]
    below_threshold = [words[105:210], words[105:184]]
    texts = [
        *map(" ".join, at_threshold + below_threshold),
        "One  TWO",
        "one\ttwo",
        "one two one",
        "É",
        "é",
    ]
    texts += (
        EDGE_CASE_TEXTS * 2 + [" ".join(random_words(random.Random(4), 60_000))] * 2
    )
    conflicting_columns = {
        name: F.lit("x") for name in ("signature", "component", "kept", "n_shingles")
    }
    actual = index_by(
        find_near_duplicates(documents(spark, texts).withColumns(conflicting_columns)),
        "doc_id",
    )
    assert [actual[n].component_id for n in range(9)] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert actual == brute_force_clusters(texts)


def test_deduplicates_repeated_ids_and_keeps_all_null_ids(spark):
    values = [(1, "a b"), (1, "a b"), (2, "a b"), (3, "y"), (3, "x"), (4, "y")]
    values += [(None, "a b")] * 2
    docs = rows(spark, values, "doc_id long, text string").withColumn("count", F.lit(0))
    deduplicated = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert deduplicated == [
        (None, "a b", 0),
        (None, "a b", 0),
        (1, "a b", 0),
        (3, "x", 0),
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_heavily_duplicated_row_is_compared_once(spark):
    text = " ".join(random_words(random.Random(6), 200))
    docs = rows(
        spark, [(1, f"{text} more"), *[(2, text)] * 20_000], "doc_id long, text string"
    )
    counts_df = find_near_duplicates(docs).groupBy("doc_id", "component_id").count()
    assert sorted(counts_df.collect()) == [(1, 1, 1), (2, 1, 20_000)]


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (10, 24, 31):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.75].sum() / density.sum()
        assert posterior_tail_probabilities(0.75, 32)[matches] == pytest.approx(
            expected, rel=1e-4
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng, minhash = random.Random(5), MinHash()
    match_rates = []
    for _ in range(300):
        words = random_words(rng, 104)
        sketch = minhash.sketch(
            pa.array([" ".join(words[:size]) for size in (104, 79, 44)])
        )
        signatures = np.frombuffer(b"".join(sketch["signature"]), "<u2").reshape(3, -1)
        assert minhash.survivors(signatures, 0, np.array([1, 2])).tolist() == [1]
        match_rates.append((signatures[0] == signatures[1]).mean())
    # The false-negative probabilities hold only if hash matches behave like independent trials.
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.006)
    assert np.std(match_rates) == pytest.approx(np.sqrt(0.75 * 0.25 / 256), rel=0.15)


def test_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
