"""Apply vectorized functions to a column in chunks to limit memory usage per task."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.llm import ragged
from logtally.schema import make_unique_column_name

CHUNK_BYTES = 2 << 20

# Per-row overhead, which bounds the number of rows in a chunk even when all texts are empty.
_ROW_BYTES = 128

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless the session already configures one.

    Each batch is copied several times off-heap, and Spark's default limit is 64 MiB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``chunk_bytes`` each. Values are never split."""
    if pa.types.is_list(values.type):
        sizes = (
            values.value_lengths().fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes + _ROW_BYTES)
    total_bytes = end_offsets.max(initial=0)
    chunk_ids = end_offsets * round(total_bytes / chunk_bytes) // (total_bytes + 1)
    return (
        slice(start, end)
        for start, end in pairwise(ragged.run_offsets(chunk_ids).tolist())
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each chunk of ``input_col``.

    Existing columns with the same names are replaced. Other columns never leave the JVM.
    """
    limit_arrow_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_bytes):
                yield pa.record_batch(
                    compute_fn(batch[chunk]), arrow_schema
                ).to_struct_array()

    # Prevent the optimizer from re-evaluating the UDF for every filter on an output column.
    compute_udf = process_chunks.asNondeterministic()
    result_col = make_unique_column_name("_computed", df)
    columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(columns)
        .drop(result_col)
    )


def text_column() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def language_column(docs: DataFrame) -> Column:
    """Return the ``lang`` column, or null if the DataFrame does not have one."""
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
