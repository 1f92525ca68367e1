"""Null-safe joins and a skew-resistant lookup join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.scale import limits
from logtally.schema import make_unique_column_name
from logtally.sources.scratch import materialize, materialize_with_metrics

# Per-row memory overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared keys using null-safe equality."""
    aliases = {
        key: make_unique_column_name(f"_right_{key}", left_df, right_df) for key in keys
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


class LookupTable:
    """A table with few rows per key, materialized once for joins with large, skewed DataFrames.

    The table's size is estimated on write. A small table is broadcast, which avoids shuffling the
    large side. Otherwise a shuffle join is used, with each hot key salted across a number of tasks
    proportional to its row count.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], **metrics: Column
    ) -> None:
        """Materialize ``table``, collecting the extra aggregate ``metrics`` in :attr:`measured`."""
        row_json = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
        size_bytes = F.sum(F.octet_length(row_json) + _ROW_OVERHEAD_BYTES)
        self.keys = list(keys)
        self.table, self.measured = materialize_with_metrics(
            table, size=size_bytes, **metrics
        )
        self._fits = (self.measured["size"] or 0) <= limits.broadcast_bytes(
            table.sparkSession
        )

    def join(
        self, df: DataFrame, how: str = "left", condition: Column | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table, with ``df`` as the left side."""
        if self._fits:
            return null_safe_join(
                df, F.broadcast(self.table), self.keys, how, condition
            )

        salt_col, salt_count_col = (
            make_unique_column_name(name, df, self.table)
            for name in ("_salt", "_salts")
        )
        hot_keys_df = F.broadcast(_compute_hot_key_salts(df, self.keys, salt_count_col))
        salt_count = F.coalesce(salt_count_col, F.lit(1))
        # Hashing the partition ID distributes even duplicate rows and is stable across retries.
        row_hash = F.xxhash64(F.spark_partition_id(), *_hashable_columns(df))
        salted_df = null_safe_join(df, hot_keys_df, self.keys, "left").withColumn(
            salt_col, F.pmod(row_hash, salt_count)
        )
        replicated_df = null_safe_join(
            self.table, hot_keys_df, self.keys, "left"
        ).withColumn(salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1)))
        join_keys = [*self.keys, salt_col]
        return null_safe_join(
            salted_df.drop(salt_count_col),
            replicated_df.drop(salt_count_col),
            join_keys,
            how,
            condition,
        ).drop(salt_col)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` with a semi join if the table is broadcastable, else return it as is."""
        return self.join(df, "semi") if self._fits else df


def _compute_hot_key_salts(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return salt counts per hot key. Safe to broadcast: there are fewer hot keys than slices."""
    key_counts_df, metrics = materialize_with_metrics(
        df.groupBy(*keys).count(), total=F.sum("count")
    )
    rows_per_slice = limits.slice_rows(df.sparkSession, metrics["total"] or 0)
    hot_keys_df = key_counts_df.filter(F.col("count") > rows_per_slice)
    return materialize(
        hot_keys_df.select(
            *keys, F.ceil(F.col("count") / rows_per_slice).alias(output_col)
        )
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing maps or variants, which Spark cannot hash."""
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]
