"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its most promising buckets.
Each bucket reranks its vectors exactly and returns only the top k per query, so candidate pairs
are never materialized as rows. Skewed buckets are split into blocks on both sides of the join.

The probes needed for a given recall depend on the data: few when neighbours are well separated,
many when distances are nearly uniform. The probe count is therefore tuned on a bounded query sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import ragged
from logtally.llm.cross_polytope import CrossPolytopeHash
from logtally.llm.vectors import MATCH_SCHEMA, Vectors, top_k_by_cosine
from logtally.scale.joins import LookupTable
from logtally.sources.scratch import materialize, materialize_with_metrics

# Maximum probes per table to consider when the hash depth is greater than 1.
_MAX_DEEP_PROBES = 2_048
# Sending a query to a bucket costs about as much as scoring this many of its vectors.
_PROBE_COST = 200
_KEYS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SearchSettings:
    tables: int = 6
    target_recall: float = 0.97
    # Maximum number of queries searched by brute force as ground truth for tuning the probes.
    sample_queries: int = 200
    # Soft limit on the number of vectors or queries in one block of a bucket.
    block_rows: int = 2_048
    seed: int = 0


DEFAULT_SETTINGS = SearchSettings()


@dataclass(frozen=True)
class ProbePlan:
    hashing: CrossPolytopeHash
    dimensions: int
    probes: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact
    double-precision cosine similarities. Ranks start at 1, with ties broken by the smaller id. A
    query never matches its own id, and gets fewer than ``k`` rows only if there are too few vectors.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite value. Shorter vectors are zero-padded to the longest. Rows sharing an id are
    deduplicated to the one whose vector sorts first.
    """
    metrics = {"count": F.count("*"), "dimensions": F.max(F.size("embedding"))}
    vectors, vector_stats = materialize_with_metrics(
        _limit_duplicate_vectors(_clean_vectors(vectors), k), **metrics
    )
    queries, query_stats = materialize_with_metrics(_clean_vectors(queries), **metrics)
    matches = vectors.sparkSession.createDataFrame([], MATCH_SCHEMA)
    if not (vector_stats["count"] and query_stats["count"]):
        return _top_k_matches(matches, k)

    dimensions = max(vector_stats["dimensions"], query_stats["dimensions"])
    plan = fit_probes(vectors, queries, k, dimensions, settings)
    while True:
        matches = materialize(
            _top_k_matches(
                matches.union(_probe(vectors, queries, k, plan, settings)), k
            )
        )
        # Queries in sparse regions may have fewer than k matches; retry them with a wider search.
        completed = matches.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        queries = queries.join(completed, "vec_id", "anti")
        if plan.probes >= plan.hashing.buckets or queries.isEmpty():
            return matches
        matches = matches.drop("rank")
        plan = _widen_probe_plan(plan, settings)


def fit_probes(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    dimensions: int,
    settings: SearchSettings,
) -> ProbePlan:
    """Choose the cheapest hash depth and probe count that reach the target recall on a sample."""
    sample_df = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        settings.sample_queries
    )
    sample = Vectors.of(sample_df.toArrow().sort_by("vec_id"), dimensions)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_k_by_cosine(
                sample, Vectors.of(batch, dimensions), k
            ).to_batches()

    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = F.broadcast(
        _top_k_matches(vectors.mapInArrow(brute_force_search, MATCH_SCHEMA), k)
    )
    ground_truth = vectors.join(ground_truth, "vec_id").toArrow()
    neighbours = Vectors.of(ground_truth, dimensions).units
    query_indices = np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy())

    def build_plan(depth: int) -> ProbePlan:
        hasher = CrossPolytopeHash(dimensions, settings.tables, depth, settings.seed)
        max_probes = hasher.buckets if depth == 1 else _MAX_DEEP_PROBES
        probes_needed = np.full(len(query_indices), hasher.buckets)
        for table in range(settings.tables):
            probes = hasher.probes(sample.units, table, max_probes)[query_indices]
            pairs, probe_indices = np.nonzero(
                probes == hasher.bucket(neighbours, table)[:, None]
            )
            probes_needed[pairs] = np.minimum(probes_needed[pairs], probe_indices + 1)
        probes_for_recall = np.sort(probes_needed)[
            : math.ceil(settings.target_recall * len(probes_needed))
        ]
        return ProbePlan(hasher, dimensions, int(probes_for_recall.max(initial=1)))

    n_vectors = vectors.count()
    plans = [build_plan(1)]
    while (
        plans[-1].hashing.buckets < n_vectors and plans[-1].probes <= _MAX_DEEP_PROBES
    ):
        plans.append(build_plan(len(plans) + 1))
    return min(
        plans,
        key=lambda plan: plan.probes * (_PROBE_COST + n_vectors / plan.hashing.buckets),
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector, as larger ids always lose the tie-break."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _widen_probe_plan(plan: ProbePlan, settings: SearchSettings) -> ProbePlan:
    """Reduce the hash depth by one or, at depth 1, probe every bucket of a single table."""
    if plan.hashing.depth == 1:
        hasher = CrossPolytopeHash(plan.dimensions, 1, 1, settings.seed)
        return ProbePlan(hasher, plan.dimensions, hasher.buckets)
    depth = plan.hashing.depth - 1
    hasher = CrossPolytopeHash(plan.dimensions, settings.tables, depth, settings.seed)
    return ProbePlan(hasher, plan.dimensions, 1)


def _probe(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    plan: ProbePlan,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's top ``k`` matches from every block of every bucket it probes."""
    sides = {
        "indexed": _with_bucket_keys(vectors, plan, probes=1),
        "asking": _with_bucket_keys(queries, plan, plan.probes),
    }
    tagged = [df.select("key", F.lit(side).alias("side")) for side, df in sides.items()]
    block_counts = [
        F.ceil(F.count_if(F.col("side") == s) / settings.block_rows).alias(s)
        for s in sides
    ]
    bucket_blocks = tagged[0].union(tagged[1]).groupBy("key").agg(*block_counts)
    bucket_blocks = LookupTable(bucket_blocks.filter(F.least(*sides) > 0), ["key"])

    def group_by_block_pair(side: str, other_side: str):
        """Salt each row into one block and replicate it across every block of the other side."""
        own_block = F.pmod(F.xxhash64("vec_id"), side)
        other_blocks = F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        salted = bucket_blocks.join(sides[side], "inner").withColumn(side, own_block)
        return salted.withColumn(other_side, other_blocks).groupBy("key", *sides)

    def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return top_k_by_cosine(
            Vectors.of(query_block, plan.dimensions),
            Vectors.of(vector_block, plan.dimensions),
            k,
        )

    cogrouped = group_by_block_pair("asking", "indexed").cogroup(
        group_by_block_pair("indexed", "asking")
    )
    return cogrouped.applyInArrow(rerank, MATCH_SCHEMA)


def _with_bucket_keys(df: DataFrame, plan: ProbePlan, probes: int) -> DataFrame:
    """Explode each row over its top ``probes`` buckets per table; ``key`` encodes table and bucket."""
    hasher = plan.hashing
    keys_per_row = hasher.tables * probes

    def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 1 + _KEYS_PER_BATCH // (keys_per_row + plan.dimensions)
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            unit_vectors = Vectors.of(chunk, plan.dimensions).units
            keys = [
                hasher.probes(unit_vectors, table, probes) * hasher.tables + table
                for table in range(hasher.tables)
            ]
            offsets = np.arange(len(chunk) + 1) * keys_per_row
            yield chunk.append_column(
                "keys", ragged.to_lists(np.hstack(keys).ravel(), offsets)
            )

    keyed = materialize(
        df.mapInArrow(assign_keys, f"{df.schema.toDDL()}, keys array<long>")
    )
    return keyed.select("vec_id", "embedding", F.explode("keys").alias("key"))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct matches per query. Spark also applies the limit pre-shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.dense_rank().over(window))
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )
