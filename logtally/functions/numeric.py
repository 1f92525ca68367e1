"""Small numeric helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of this magnitude or larger have no fractional part to round.
_DOUBLE_INTEGER_THRESHOLD = float(2**52)

# Relative tolerance for floating-point error in sums and means of equal values.
_EPSILON = 1e-13


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def rounded(value: Column | str, decimals: int) -> Column:
    """Round a double half away from zero, never returning negative zero.

    Spark's ``round`` converts each value through a decimal string, which dominates the cost of a
    wide per-request projection. This uses only floating-point arithmetic.
    """
    value = as_column(value)
    scale = float(10**decimals)
    scaled_abs = F.abs(value) * scale
    rounded_value = F.signum(value) * F.floor(scaled_abs + 0.5) / scale + 0.0
    return F.when(scaled_abs < _DOUBLE_INTEGER_THRESHOLD, rounded_value).otherwise(
        value
    )


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum a double column over rows matching ``condition``, returning 0 instead of null."""
    value = as_column(value)
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0.0)
    )


def log_scale_bin(col_name: str, unit: float, bins_per_e: int) -> Column:
    """Return a value's bin index on a signed log scale; the index is monotonically non-decreasing.

    Bins have a relative width of about ``1 / bins_per_e``, and are linear below ``unit``.
    Magnitudes are capped at 1e15 units, which bounds the number of bins for any input.
    """
    magnitude = f"log1p(least(abs({col_name}) / {unit:e}, 1e15))"
    return F.expr(f"floor(signum({col_name}) * {magnitude} * {bins_per_e})")


def all_not_null(*col_names: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)


def varies(value: Column | str) -> Column:
    """Return whether a group's values differ by more than floating-point error.

    Variance is unreliable here: when merged across tasks, it is not exactly 0 for equal values.
    """
    return F.max(value) - F.min(value) > F.abs(F.max(value)) * _EPSILON


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return Pearson's correlation; null for fewer than three pairs or a constant input, never NaN.

    In each row, the inputs must be both non-null or both null.
    """
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    is_defined = (F.count(left) >= 3) & varies(left) & varies(right)
    return F.when(
        is_defined,
        F.nanvl(F.try_divide(F.covar_pop(left, right), stddev_product), F.lit(None)),
    )
