"""Exact percentiles for groups of any size, without a full sort or shuffle.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module first
builds a coarse histogram to locate the bins that contain the target ranks. A second scan reads only
the values in those bins. Oversized bins are subdivided, using only those candidate values, until
they are small enough to sort.

Each bin is a row with the group keys, its minimum (``_low``) and maximum (``_high``), its value
count (``_inside``), the count of preceding values (``_before``) and the group's count (``_total``).
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.numeric import as_column, log_scale_bin
from logtally.scale import limits
from logtally.scale.joins import LookupTable
from logtally.scale.slices import GroupSizes
from logtally.sources.scratch import materialize

POOL = "pool"

_BINS_PER_LOG_UNIT = 16
_SMALLEST_UNIT = 1e-6
_SUB_BINS = 1024


class GroupHistogram:
    """First-pass histogram for exact percentiles that also collects group sizes and totals.

    Each row is counted ``weight`` times. Values must be finite or null.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: Column | str,
        quantiles: Mapping[str, float],
        weight: Column | None = None,
    ) -> None:
        self._keys, self._quantiles = keys, quantiles
        self._values = _values(rows, keys, value, weight)
        group_window = Window.partitionBy(*keys)
        non_null_count = F.expr("if(_cell IS NULL, 0, _inside)")
        bins_df = _build_histogram(self._values, keys).withColumns(
            {
                "row_count": F.sum("_inside").over(group_window),
                "value_sum": F.sum("_sum").over(group_window),
                "value_max": F.max("_high").over(group_window),
                "_inside": non_null_count,
            }
        )
        # This predicate matches exactly one selected bin per group.
        self._once = F.expr(
            f"_total = 0 OR {_bin_contains_quantile_sql('floor', next(iter(quantiles.values())))}"
        )
        self._cells = _build_bin_lookup(
            _select_initial_bins(bins_df.drop("_sum"), keys, quantiles.values()),
            keys,
            total=F.sum(F.when(self._once, F.col("row_count"))),
            largest=F.max("row_count"),
        )

    @property
    def sizes(self) -> GroupSizes:
        return GroupSizes(
            *(self._cells.measured[name] or 0 for name in GroupSizes._fields)
        )

    def totals(self) -> DataFrame:
        """Return ``row_count``, ``value_mean`` and ``value_max`` for each group."""
        mean = F.try_divide("value_sum", "_total").alias("value_mean")
        groups_df = self._cells.table.filter(self._once)
        return groups_df.select(*self._keys, "row_count", mean, "value_max")

    def percentiles(self) -> DataFrame:
        """Compute the percentiles with one additional scan. See :func:`exact_percentiles`."""
        return _refine_percentiles(
            self._values, self._cells, self._keys, self._quantiles
        )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and the named ``quantiles`` for each group with a non-null value.

    For ``n`` sorted values, quantile ``q`` is linearly interpolated at the zero-based position
    ``q * (n - 1)``. Values must be finite.
    """
    return GroupHistogram(rows, keys, value, quantiles).percentiles()


def pooled_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    subgroup_col: str,
    pools: Column,
    value: Column | str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute :func:`exact_percentiles` for overlapping groups, such as rolling weeks.

    ``pools`` is an expression that maps ``subgroup_col`` to the array of pools it belongs to.
    The result has one row per ``keys`` and ``POOL``. Only bin counts are replicated to each pool.
    """
    values_df = _values(rows, [*keys, subgroup_col], value).filter(
        F.col("_value").isNotNull()
    )
    pool_keys = [*keys, POOL]
    histogram_df = (
        _build_histogram(values_df, [*keys, subgroup_col])
        .withColumn(POOL, F.explode(pools))
        .groupBy(*pool_keys, "_cell")
        .agg(
            *_build_bin_aggregates("_low", "_high", "_inside"),
            F.collect_list(subgroup_col).alias(subgroup_col),
        )
    )
    bins_df = _select_initial_bins(
        histogram_df, pool_keys, quantiles.values()
    ).withColumn(subgroup_col, F.explode(subgroup_col))
    return _refine_percentiles(
        values_df,
        _build_bin_lookup(bins_df, [*keys, subgroup_col]),
        pool_keys,
        quantiles,
    )


def _build_bin_lookup(
    bins_df: DataFrame, keys: Sequence[str], **metrics: Column
) -> LookupTable:
    return LookupTable(
        bins_df, keys, fullest=F.expr("max(if(_low < _high, _inside, 0))"), **metrics
    )


def _refine_percentiles(
    values_df: DataFrame,
    bin_lookup: LookupTable,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    parent_keys = [*keys, "_total", "_before"]
    in_bin = F.expr("_low <= _value AND _value <= _high")
    while True:
        candidates_df = bin_lookup.join(values_df, "inner", in_bin)
        if (bin_lookup.measured["fullest"] or 0) <= limits.get_group_split_threshold(
            values_df.sparkSession
        ):
            break
        by_value = candidates_df.groupBy(*parent_keys, "_low", "_high", "_value")
        candidates_df = materialize(by_value.agg(F.sum("_weight").alias("_weight")))
        values_df = candidates_df.select(*keys, "_value", "_weight")
        bins_df = _select_quantile_bins(
            _aggregate_bins(candidates_df, parent_keys, _sub_bin_index()),
            keys,
            quantiles.values(),
        )
        bin_lookup = _build_bin_lookup(bins_df, keys)

    single_value_bins_df = _aggregate_bins(
        candidates_df, parent_keys, F.col("_value")
    ).repartition(*keys)
    quantile_exprs = [
        _interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        _select_quantile_bins(single_value_bins_df, keys, quantiles.values())
        .groupBy(*keys)
        .agg(F.max("_total").alias("value_count"), *quantile_exprs)
    )


def _values(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    weight: Column | None = None,
) -> DataFrame:
    weight = F.lit(1) if weight is None else weight
    return rows.select(*keys, as_column(value).alias("_value"), weight.alias("_weight"))


def _build_histogram(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bin_expr = log_scale_bin("_value", _SMALLEST_UNIT, _BINS_PER_LOG_UNIT)
    return _aggregate_bins(
        values_df, keys, bin_expr, F.expr("sum(_value * _weight) AS _sum")
    )


def _aggregate_bins(
    values_df: DataFrame,
    parent_keys: Sequence[str],
    bin_expr: Column,
    *extra_aggs: Column,
) -> DataFrame:
    agg_exprs = _build_bin_aggregates("_value", "_value", "_weight")
    return values_df.groupBy(*parent_keys, bin_expr.alias("_cell")).agg(
        *agg_exprs, *extra_aggs
    )


def _build_bin_aggregates(low_col: str, high_col: str, count_col: str) -> list[Column]:
    agg_exprs = (
        f"min({low_col}) AS _low",
        f"max({high_col}) AS _high",
        f"sum({count_col}) AS _inside",
    )
    return [F.expr(agg_expr) for agg_expr in agg_exprs]


def _select_initial_bins(
    histogram_df: DataFrame, keys: Sequence[str], quantiles: Iterable[float]
) -> DataFrame:
    group_total = F.sum("_inside").over(Window.partitionBy(*keys))
    bins_df = histogram_df.withColumns({"_total": group_total, "_before": F.lit(0)})
    return _select_quantile_bins(bins_df, keys, quantiles)


def _select_quantile_bins(
    bins_df: DataFrame, keys: Sequence[str], quantiles: Iterable[float]
) -> DataFrame:
    """Derive each bin's ``_before`` offset from its parent's and keep bins with a target rank.

    A group with no values keeps its single empty bin.
    """
    cumulative_count = F.sum("_inside").over(
        Window.partitionBy(*keys, "_before").orderBy("_low")
    )
    offset_bins_df = bins_df.withColumn(
        "_before", F.expr("_before - _inside") + cumulative_count
    )
    predicates = [
        _bin_contains_quantile_sql(rounding, quantile)
        for quantile in quantiles
        for rounding in ("floor", "ceil")
    ]
    return offset_bins_df.filter(" OR ".join([*predicates, "_total = 0"])).drop("_cell")


def _sub_bin_index() -> Column:
    """Return the sub-bin index. A bin's min and max always separate, so refinement terminates."""
    return F.expr(f"floor(try_divide(_value - _low, _high - _low) * {_SUB_BINS})")


def _position(quantile: float) -> str:
    return f"((_total - 1) * {float(quantile)!r}D)"


def _bin_contains_quantile_sql(rounding: str, quantile: float) -> str:
    """Build a SQL predicate for whether a bin holds the floor or ceil of a quantile's position."""
    return f"({rounding}({_position(quantile)}) - _before BETWEEN 0 AND _inside - 1)"


def _interpolate(quantile: float) -> Column:
    lower, upper = (
        f"max(if({_bin_contains_quantile_sql(rounding, quantile)}, _low, NULL))"
        for rounding in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({_position(quantile)} % 1)")
