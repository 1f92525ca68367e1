"""Per-document sums of values that are computed once per distinct term in a corpus.

Term frequencies are heavily skewed, so the document-term join is split in two. A size-limited table
of the most frequent terms is broadcast and joined map-side. Only the remaining terms are shuffled,
and none of them is frequent enough to cause partition skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import ragged
from logtally.llm.batches import (
    limit_arrow_batches,
    chunk_slices,
    text_column,
    with_computed_columns,
)
from logtally.llm.words import Terms
from logtally.scale import limits
from logtally.schema import make_unique_column_name
from logtally.sources.scratch import materialize

Splitter = Callable[[pa.Array], Terms]

_CHUNK_BYTES = 4 << 20

# Each Python worker holds the frequent terms plus a hash table several times their size.
_WORKER_OVERHEAD = 4


def count_terms(docs: DataFrame, splitter: Splitter, **subsets: Column) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term``, overall and per named subset of rows."""
    limit_arrow_batches(docs.sparkSession)
    subsets = {"occurrences": F.lit(True), **subsets}
    subset_names = list(subsets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                terms = splitter(batch["text"][chunk])
                counts = {}
                for name in subset_names:
                    mask = np.repeat(np.asarray(batch[name][chunk]), terms.lengths)
                    counts[name] = np.bincount(
                        terms.codes[mask], minlength=len(terms.distinct)
                    )
                yield pa.record_batch({"term": terms.distinct, **counts})

    flags = [
        F.coalesce(flag, F.lit(False)).alias(name) for name, flag in subsets.items()
    ]
    schema = ", ".join(["term string", *(f"{name} long" for name in subset_names)])
    partial_counts = docs.select(text_column().alias("text"), *flags).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in subset_names)
    )


def sum_term_values(
    docs: DataFrame, splitter: Splitter, term_values: DataFrame
) -> DataFrame:
    """Replace each row's ``text`` with the sums of ``term_values`` over the text's terms.

    ``term_values`` is scanned several times, so it should be materialized. It has ``term``,
    ``occurrences`` and numeric value columns; each sum is named after its value column. The result
    has one row per row of ``docs``.
    """
    value_types = {
        name: dtype
        for name, dtype in term_values.dtypes
        if name not in ("term", "occurrences")
    }
    is_frequent = _frequent_term_filter(term_values, len(value_types))
    frequent_terms = docs.sparkSession.sparkContext.broadcast(
        term_values.filter(is_frequent).drop("occurrences").toArrow().combine_chunks()
    )
    row_id_col = make_unique_column_name("_row", docs)
    rare_col = make_unique_column_name("_rare", docs)

    def join_frequent_terms(texts: pa.Array) -> dict:
        terms = splitter(texts)
        indices = pc.index_in(terms.distinct, frequent_terms.value["term"])
        values = frequent_terms.value.drop_columns("term").take(indices)
        totals = {
            name: terms.total(values[name].fill_null(0).to_numpy())
            for name in value_types
        }
        return {
            **totals,
            rare_col: _term_frequencies(terms, np.asarray(indices.is_null())),
        }

    fields = [f"{name} {dtype}" for name, dtype in value_types.items()]
    schema = ", ".join([*fields, f"{rare_col} array<struct<term string, times int>>"])
    partial_sums = with_computed_columns(
        docs, text_column(), join_frequent_terms, schema, _CHUNK_BYTES
    ).drop("text")
    partial_sums = materialize(
        partial_sums.withColumn(row_id_col, F.monotonically_increasing_id())
    )

    totals = F.struct(
        *(F.sum(F.col(name) * F.col("times")).alias(name) for name in value_types)
    )
    rare_sums = (
        partial_sums.select(row_id_col, F.inline(rare_col))
        .join(term_values.filter(~is_frequent), "term")
        .groupBy(row_id_col)
        .agg(totals.alias(rare_col))
    )
    final_sums = {
        name: F.col(name) + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in value_types
    }
    return (
        partial_sums.drop(rare_col)
        .join(rare_sums, row_id_col, "left")
        .withColumns(final_sums)
        .drop(row_id_col, rare_col)
    )


def _frequent_term_filter(term_values: DataFrame, n_value_columns: int) -> Column:
    """Build a filter for the terms with the most occurrences per byte, up to the broadcast limit."""
    row_bytes = F.octet_length("term") + 4 + 8 * n_value_columns
    # Four buckets per power of two, so at most a few hundred rows are collected.
    bucket = F.floor(4 * F.log2(F.col("occurrences") / row_bytes))
    bucket_sizes = term_values.groupBy(bucket).agg(F.sum(row_bytes)).collect()
    remaining_bytes = (
        limits.broadcast_bytes(term_values.sparkSession) // _WORKER_OVERHEAD
    )
    for bucket_id, bucket_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return bucket > bucket_id
    return F.lit(True)


def _term_frequencies(terms: Terms, term_mask: np.ndarray) -> pa.Array:
    """Return each text's (term, frequency) pairs for the terms selected by ``term_mask``."""
    positions = np.flatnonzero(term_mask[terms.codes])
    text_ids = np.searchsorted(terms.bounds, positions, side="right") - 1
    keys, counts = np.unique(
        text_ids << 32 | terms.codes[positions], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [terms.distinct.take(keys & 0xFFFFFFFF), counts.astype(np.int32)],
        ["term", "times"],
    )
    return ragged.to_lists(
        entries, np.searchsorted(keys >> 32, np.arange(len(terms.bounds)))
    )
