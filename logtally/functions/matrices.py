"""Closed-form solutions of symmetric 3 x 3 systems, for per-service models without Python UDFs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.numeric import total

AXES = range(3)
UPPER_TRIANGLE = [(row, column) for row in AXES for column in AXES if row <= column]

# With a unit diagonal, a determinant this small is rounding error: the matrix is singular.
_SINGULARITY_THRESHOLD = 1e-10


def entry_name(prefix: str, row: int, column: int) -> str:
    """Return the column name of a matrix entry. Only the upper triangle is stored."""
    return f"{prefix}_{min(row, column)}{max(row, column)}"


def upper_triangle_columns(
    prefix: str, entry_fn: Callable[[int, int], Column]
) -> list[Column]:
    """Return ``entry_fn(row, column)`` as an aliased column for each upper-triangle entry."""
    return [
        entry_fn(*index).alias(entry_name(prefix, *index)) for index in UPPER_TRIANGLE
    ]


def with_inverse(df: DataFrame, prefix: str, inverse_prefix: str) -> DataFrame:
    """Add the inverse of each row's positive semi-definite matrix; null if it is singular.

    The matrix is normalized to a unit diagonal first, so the singularity check is scale-invariant.
    """

    def scale(row: int, column: int) -> Column:
        return F.sqrt(entry_name(prefix, row, row)) * F.sqrt(
            entry_name(prefix, column, column)
        )

    def scaled(row: int, column: int) -> Column:
        return F.col(entry_name("_unit", row % 3, column % 3))

    def cofactor(i: int, j: int) -> Column:
        return scaled(i + 1, j + 1) * scaled(i + 2, j + 2) - scaled(
            i + 1, j + 2
        ) * scaled(i + 2, j + 1)

    scaled_cols = upper_triangle_columns(
        "_unit", lambda i, j: F.try_divide(entry_name(prefix, i, j), scale(i, j))
    )
    determinant = total(scaled(0, column) * cofactor(0, column) for column in AXES)
    inverse_cols = upper_triangle_columns(
        inverse_prefix,
        lambda i, j: F.try_divide(cofactor(i, j), F.col("_determinant") * scale(i, j)),
    )
    return (
        df.select("*", *scaled_cols)
        .withColumn(
            "_determinant", F.when(determinant > _SINGULARITY_THRESHOLD, determinant)
        )
        .select(*df.columns, *inverse_cols)
    )


def matvec(prefix: str, vector: Sequence[Column]) -> list[Column]:
    """Multiply the matrix stored under a column prefix by a vector."""
    return [dot([F.col(entry_name(prefix, i, j)) for j in AXES], vector) for i in AXES]


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the dot product of two vectors."""
    return total(a * b for a, b in zip(left, right, strict=True))
