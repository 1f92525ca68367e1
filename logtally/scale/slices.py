"""Range-partition large groups into contiguous slices of their sort order to mitigate skew.

Slice boundaries are sampled rows, so they adapt to skew such as a high-traffic service, a spike
within one second, or null timestamps. The sample only affects how evenly work is distributed.
Results are the same for any set of boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.scale import limits
from logtally.scale.joins import LookupTable

SLICE = "_slice"
IS_OVERLAP = "_leads_in"

_MIN_SAMPLES_PER_SLICE = 200
# With this many samples per lookback row, about 5% of each slice overlaps with the next.
_SAMPLES_PER_LOOKBACK_ROW = 20


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for each large group. Identical rows always fall in the same slice.

    At most ``most_tied_cuts`` boundaries per group share a value in the first ``order`` column.
    ``has_hot_copies`` is true if a single row has enough duplicates to fill a slice.
    """

    cuts: LookupTable
    order: Sequence[str]
    most_cuts: int
    most_tied_cuts: int
    has_hot_copies: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a zero-based ``SLICE`` and an ``IS_OVERLAP`` flag for rows the next slice needs."""
        first_sort_col = F.col(self.order[0])
        sort_key = F.col("_place")
        slice_index = F.col(SLICE)

        def is_after_boundary(index: Column) -> Column:
            boundary_value = F.get("_firsts", index)
            return F.coalesce(
                first_sort_col > boundary_value, boundary_value.isNotNull()
            )

        def is_at_or_after_boundary(index: Column) -> Column:
            return sort_key >= F.get("_cuts", index)["first"]

        # The first sort column resolves most rows, so compare the full sort key only on ties.
        sliced_df = _binary_search_slice(
            self.cuts.join(df).withColumn(SLICE, F.lit(0)),
            self.most_cuts,
            is_after_boundary,
        )
        overlap_start = F.get("_lead_ins", slice_index)
        is_tied = first_sort_col.eqNullSafe(
            F.get("_firsts", slice_index)
        ) | first_sort_col.eqNullSafe(overlap_start)
        sliced_df = sliced_df.withColumn(
            "_place", F.when(is_tied, _build_sort_key(self.order))
        )
        sliced_df = _binary_search_slice(
            sliced_df, self.most_tied_cuts, is_at_or_after_boundary
        )
        is_overlap_by_key = sort_key >= F.get("_cuts", slice_index)["lead_in"]
        is_overlap = F.coalesce(
            is_overlap_by_key, first_sort_col > overlap_start, F.lit(False)
        )
        return sliced_df.select(*df.columns, SLICE, is_overlap.alias(IS_OVERLAP))


class GroupSizes(NamedTuple):
    """Row counts for a whole table and for its largest group."""

    total: int
    largest: int


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute the total and largest group row counts, scanning only the key columns."""
    sizes = df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    return GroupSizes(*(size or 0 for size in sizes))


def compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes: GroupSizes,
    reach: int = 0,
) -> SliceBoundaries | None:
    """Compute boundaries on ``order`` (ascending, nulls last), or ``None`` if no group needs any.

    Each boundary also stores the row ``reach`` positions before it in the sample. The sample is a
    subset of the input, so the range between the two always contains the last ``reach`` rows before
    the boundary. Sample size and boundary count scale with shuffle partitions, not with row count.
    """
    if sizes.largest <= limits.get_rows_per_task(df.sparkSession, sizes.total):
        return None

    rows_per_slice = limits.slice_rows(df.sparkSession, sizes.total)
    target_samples = max(_MIN_SAMPLES_PER_SLICE, reach * _SAMPLES_PER_LOOKBACK_ROW)
    samples_per_slice = max(min(target_samples, rows_per_slice), reach)
    sample_df = (
        df.sample(min(1.0, samples_per_slice / rows_per_slice), seed=0)
        .groupBy(*keys, *order)
        .count()
    )

    window = Window.partitionBy(*keys).orderBy(*asc_nulls_last(order))
    row_index = F.row_number().over(window) - 1
    boundary = F.struct(
        _build_sort_key(order).alias("first"),
        F.lag(_build_sort_key(order), reach).over(window).alias("lead_in"),
    )
    flagged_df = sample_df.select(
        *keys,
        F.when((row_index > 0) & (row_index % samples_per_slice == 0), boundary).alias(
            "_cut"
        ),
        (F.col("count") > samples_per_slice).alias("_hot"),
    )
    boundaries_df = (
        flagged_df.filter(F.col("_cut").isNotNull() | F.col("_hot"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_cut")).alias("_cuts"),
            F.max("_hot").alias("_hot"),
        )
        .withColumn("_firsts", F.col("_cuts")["first"][order[0]])
        .withColumn("_lead_ins", F.col("_cuts")["lead_in"][order[0]])
    )
    boundary_count = F.size("_cuts")
    tie_count = boundary_count - F.size(F.array_distinct("_firsts")) + 1
    lookup = LookupTable(
        boundaries_df,
        keys,
        most=F.max(boundary_count),
        tied=F.max(tie_count),
        hot=F.max("_hot"),
    )
    max_boundaries, max_ties = (lookup.measured[name] or 0 for name in ("most", "tied"))
    return SliceBoundaries(
        lookup, order, max_boundaries, max_ties, bool(lookup.measured["hot"])
    )


def asc_nulls_last(order: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [F.col(name).asc_nulls_last() for name in order]


def _binary_search_slice(
    df: DataFrame, max_boundaries: int, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Advance ``SLICE`` by up to ``max_boundaries`` via binary search, one projection per step."""
    slice_index = F.col(SLICE)
    for bit in reversed(range(max_boundaries.bit_length())):
        df = df.withColumn(
            SLICE,
            F.when(
                predicate(slice_index + (2**bit - 1)), slice_index + 2**bit
            ).otherwise(slice_index),
        )
    return df


def _build_sort_key(order: Sequence[str]) -> Column:
    """Build a struct sort key with the same ordering as :func:`asc_nulls_last`."""
    fields = []
    for name in order:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)
