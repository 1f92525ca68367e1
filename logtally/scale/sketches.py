"""Mergeable quantile sketches (KLL) per group.

A sketch retains about ``3 * size`` values. Its normalized rank error is below ``3 / size`` with 99%
confidence, and it is exact for groups of at most ``size`` values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH = "sketch"

# A hot key produces one sketch per input partition, so sketches are merged in two stages.
_PARTITIONS_PER_MERGE = 256


def sketch_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, size: int
) -> DataFrame:
    """Build one ``SKETCH`` of non-null values per group, omitting all-null groups."""
    non_null_df = df.filter(F.col(value_col).isNotNull()).select(*keys, value_col)
    return _aggregate_in_two_stages(
        non_null_df, keys, F.kll_sketch_agg_double(value_col, size)
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group at the coarser granularity of ``keys``."""
    return _aggregate_in_two_stages(sketches_df, keys, F.kll_merge_agg_double(SKETCH))


def value_count(sketch: Column | str = SKETCH) -> Column:
    """Return the exact number of values added to a sketch."""
    return F.kll_sketch_get_n_double(sketch)


def quantile(rank: float, sketch: Column | str = SKETCH) -> Column:
    """Return the approximate quantile at ``rank``, which is always one of the input values."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))


def _aggregate_in_two_stages(
    df: DataFrame, keys: Sequence[str], partial_agg: Column
) -> DataFrame:
    return (
        df.withColumn("_part", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE))
        .groupBy(*keys, "_part")
        .agg(partial_agg.alias(SKETCH))
        .groupBy(*keys)
        .agg(F.kll_merge_agg_double(SKETCH).alias(SKETCH))
    )
