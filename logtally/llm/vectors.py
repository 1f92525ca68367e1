"""Vector blocks and exact nearest-neighbour search between two blocks."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from logtally.llm import ragged

MATCH_SCHEMA = "query_id long, vec_id long, score double"

_QUERIES_PER_BATCH = 256
_PAIR_VALUES_PER_BATCH = 1 << 20
# Well above the rounding error of a matrix product of unit vectors.
_DOT_PRODUCT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> Self:
        """Build a block from ``vec_id`` and ``embedding`` columns, zero-padding short vectors."""
        flat, offsets = ragged.from_lists(
            pa.chunked_array(batch["embedding"]).combine_chunks()
        )
        values = np.zeros((len(batch), dimensions))
        values[np.arange(dimensions) < np.diff(offsets)[:, None]] = flat
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        return cls(batch["vec_id"].to_numpy(), np.ldexp(values, -exponents))

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt((self.values**2).sum(axis=1))

    @cached_property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def top_k_by_cosine(queries: Vectors, block: Vectors, k: int) -> pa.Table:
    """Return each query's top ``k`` matches by cosine similarity, excluding its own id.

    Ties go to the smaller id. Candidates come from a matrix product, whose rounding depends on a
    vector's position, so they are rescored pairwise to give equal vectors equal scores in any block.
    """
    tables = [
        pa.table(
            {"query_id": queries.ids[:0], "vec_id": block.ids[:0], "score": np.zeros(0)}
        )
    ]
    effective_k = min(k, len(block.ids))
    for start in range(0, len(queries.ids) if effective_k else 0, _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        similarities = queries.units[batch] @ block.units.T
        similarities[queries.ids[batch, None] == block.ids] = -np.inf
        kth_score = np.partition(similarities, -effective_k, axis=1)[
            :, -effective_k, None
        ]
        query_idx, candidate_idx = np.nonzero(
            similarities > kth_score - _DOT_PRODUCT_TOLERANCE
        )
        query_idx += start

        scores = _cosine_similarities(queries, query_idx, block, candidate_idx)
        order = np.lexsort([block.ids[candidate_idx], -scores, query_idx])
        offsets = ragged.run_offsets(query_idx)
        top_k = order[
            ragged.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
        ]
        columns = [
            queries.ids[query_idx[top_k]],
            block.ids[candidate_idx[top_k]],
            scores[top_k],
        ]
        tables.append(pa.table(columns, tables[0].column_names))
    return pa.concat_tables(tables)


def _cosine_similarities(
    left: Vectors, left_idx: np.ndarray, right: Vectors, right_idx: np.ndarray
) -> np.ndarray:
    n_batches = 1 + len(left_idx) * left.values.shape[1] // _PAIR_VALUES_PER_BATCH
    batches = zip(
        np.array_split(left_idx, n_batches), np.array_split(right_idx, n_batches)
    )
    products = np.concatenate(
        [(left.values[a] * right.values[b]).sum(axis=1) for a, b in batches]
    )
    return products / (left.norms[left_idx] * right.norms[right_idx])
