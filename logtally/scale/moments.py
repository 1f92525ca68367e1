"""Rolling sum, mean and standard deviation, vectorized over Arrow batches.

Spark's sliding window recomputes each frame value by value, at several times the cost of the
preceding shuffle and sort. This module runs the same operations in the same order, so results are
bit-identical, but vectorizes each operation across thousands of frames.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logtally.schema import DOUBLE, INT, build_schema


def with_trailing_moments(
    sorted_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frame_rows: int,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add the rolling row count, sum, mean and sample stddev of ``value_col`` as ``output_cols``.

    Each partition of ``sorted_df`` must hold complete groups of ``keys``, contiguous and sorted. A
    task keeps only one batch in memory, plus the preceding rows that its frames need.
    """
    max_preceding = frame_rows - 1

    def get_group_row_indices(batch: pa.RecordBatch) -> np.ndarray:
        row_indices = np.arange(len(batch))
        is_group_start = np.zeros(len(batch), bool)
        for key in keys:
            codes = pc.dictionary_encode(batch[key], "encode").indices.to_numpy()
            is_group_start[1:] |= codes[1:] != codes[:-1]
        return row_indices - np.maximum.accumulate(row_indices * is_group_start)

    def aggregate_frames(
        values: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each frame's sum and sum of squared deviations, given its start and length."""
        total, mean, m2, delta, increment = np.zeros((5, len(values)))
        padded = np.pad(values, (0, max_preceding))
        results = np.zeros((2, len(starts)))
        frames_by_count = np.split(
            np.argsort(counts, kind="stable"), np.cumsum(np.bincount(counts))
        )
        # Run Welford's update from all offsets at once, recording frames of length n at step n.
        for n, completed in enumerate(frames_by_count[1:-1], 1):
            next_values = padded[n - 1 : n - 1 + len(values)]
            total += next_values
            np.subtract(next_values, mean, out=delta)
            mean += np.divide(delta, n, out=increment)
            m2 += np.multiply(
                delta, np.subtract(delta, increment, out=increment), out=increment
            )
            results[:, completed] = total[starts[completed]], m2[starts[completed]]
        return results

    def compute_moments(batch: pa.RecordBatch) -> list[pa.Array]:
        num_preceding = np.minimum(get_group_row_indices(batch), max_preceding)
        # After dropping nulls, each frame is a contiguous slice of values and needs no mask.
        non_null_offsets = np.pad(
            np.cumsum(batch[value_col].is_valid().to_numpy(zero_copy_only=False)),
            (1, 0),
        )
        starts = non_null_offsets[np.arange(len(batch)) - num_preceding]
        counts = non_null_offsets[1:] - starts
        total, m2 = aggregate_frames(
            batch[value_col].drop_null().to_numpy(), starts, counts
        )
        return [
            pa.array(num_preceding + 1, pa.int32()),
            pa.array(total, mask=counts < 1),
            pa.array(total / counts, mask=counts < 1),
            pa.array(np.sqrt(m2 / (counts - 1)), mask=counts < 2),
        ]

    def append_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            combined = pa.concat_batches([*overlap, batch])
            with np.errstate(all="ignore"):
                moment_arrays = [
                    column[len(combined) - len(batch) :]
                    for column in compute_moments(combined)
                ]
            yield pa.record_batch(
                [*batch.columns, *moment_arrays], [*batch.schema.names, *output_cols]
            )
            overlap = [combined.slice(max(len(combined) - max_preceding, 0))]

    output_types = dict(zip(output_cols, (INT, DOUBLE, DOUBLE, DOUBLE), strict=True))
    return sorted_df.mapInArrow(
        append_moments, build_schema(*sorted_df.schema, **output_types)
    )
