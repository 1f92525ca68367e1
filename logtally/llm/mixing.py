"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are shuffled once per epoch, concatenated, and split into fixed-size
blocks. The mix is a sequence of slots: slot i maps to the point (i / golden ratio) mod 1 and is
assigned to the source whose cumulative weight interval contains that point. A source's n-th slot
gets its n-th block, so every contiguous range of the mix stays close to the target weights.

Only ids and sizes are shuffled, and no step moves an entire source into a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.batches import text_column
from logtally.llm.words import WORD_PATTERN
from logtally.scale import limits
from logtally.scale.joins import LookupTable, null_safe_join
from logtally.scale.ranking import with_rank
from logtally.schema import make_unique_column_name
from logtally.sources.scratch import materialize, materialize_with_metrics

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


@dataclass(frozen=True)
class MixPlan:
    """Per-source token targets and block assignments for a data mix.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target``. Each ``pieces`` row
    maps ``length`` tokens of a document (``source``, ``doc_id``, ``size``) in a given ``epoch``,
    beginning at token offset ``start``, to offset ``place`` of the block in ``slot``.
    """

    sources: DataFrame
    pieces: DataFrame


def document_word_counts(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    word_count = F.regexp_count(text_column(), F.lit(WORD_PATTERN)).cast("long")
    return materialize(docs.select("doc_id", "source", word_count.alias("size")))


def cycled_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` (code point order, nulls last)."""
    ranked = with_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight = F.lit(list(map(float, cycle)))[
        ((F.col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2_048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that samples ``fraction`` of all tokens in proportion to source ``weights``.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in any token unit, and ``weights`` has
    ``source`` and ``weight``; other columns are ignored. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the others by weight. Each source contributes
    its target, rounded to a whole token, so only its last block may be partial. The plan is
    deterministic for the given rows and ``seed``, regardless of row order or partitioning.

    Null is a valid source. Sources without a positive weight contribute nothing, and duplicate
    weight rows are summed. Null or negative sizes count as 0, and empty documents are skipped. Rows
    sharing an id (including null) within a source form one document with their summed size.
    """
    size = F.sum(F.greatest(F.col("size").cast("long"), F.lit(0))).alias("size")
    docs = materialize(sizes.groupBy("source", "doc_id").agg(size))
    sources = _with_targets(docs, weights, fraction, max_epochs)

    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        F.col("quota") > 0
    )
    quotas, metrics = materialize_with_metrics(
        quotas.withColumn("blocks", F.ceil(F.col("quota") / block_size)),
        sources=F.count("*"),
        slots=F.sum("blocks"),
    )
    slots = _schedule_blocks(quotas, metrics["slots"] or 0, metrics["sources"])
    segments = null_safe_join(
        _split_into_blocks(docs, quotas, block_size, seed), slots, ["source", "block"]
    )
    columns = ["slot", "place", "source", "doc_id", "size", "epoch", "start", "length"]
    return MixPlan(sources, segments.select(*columns))


def mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the full rows of ``docs`` in mix order, once per epoch in which they are sampled.

    A source's last epoch may end mid-document. That document is kept if at least half is sampled.
    """
    position_col = make_unique_column_name("_position", docs)
    doc_epochs = plan.pieces.groupBy("source", "doc_id", "epoch", "size").agg(
        F.min(F.struct("slot", "place")).alias(position_col),
        F.sum("length").alias("taken"),
    )
    doc_epochs = doc_epochs.filter(2 * F.col("taken") >= F.col("size")).select(
        "source", "doc_id", position_col
    )
    mixed = LookupTable(doc_epochs, ["source", "doc_id"]).join(docs, "inner")
    return mixed.orderBy(position_col).drop(position_col)


def with_sampled_token_counts(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, sampled tokens (``taken``) and ``first_slot``.

    A document's sampled tokens are allocated to its rows by size and rounded to whole tokens.
    Unsampled rows have a ``taken`` of 0 and a null ``first_slot``.
    """
    doc_stats = plan.pieces.groupBy("source", "doc_id").agg(
        (F.sum("length") / F.max("size")).alias("passes"),
        F.min("slot").alias("first_slot"),
    )
    joined = LookupTable(doc_stats, ["source", "doc_id"]).join(
        sizes.select("doc_id", "source", "size")
    )
    sampled_tokens = F.greatest(
        F.round(F.col("passes") * F.col("size")).cast("long"), F.lit(0)
    )
    first_slot = F.when(sampled_tokens > 0, F.col("first_slot"))
    return joined.withColumns({"taken": sampled_tokens, "first_slot": first_slot}).drop(
        "passes"
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride near ``n_slots`` / golden ratio, coprime with ``n_slots``.

    Picks the candidate that minimizes the sum of the continued fraction terms of stride / n_slots.
    For the golden ratio itself, all terms are 1.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots / _GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 64), ideal + 65), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_partial_quotients,
    )


def _with_targets(
    docs: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget across sources by weighted water-filling, up to their caps."""
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        null_safe_join(totals, weights, ["source"], "left"), total=F.sum("source_size")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = max_epochs * F.col("source_size")

    budget = fraction * (metrics["total"] or 0)
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * weight
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            target = F.least(cap.cast("double"), tokens_per_weight * weight)
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _schedule_blocks(quotas: DataFrame, n_slots: int, n_sources: int) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block`` index (its rank within that source).

    Slots map one-to-one onto a grid of ``n_slots`` points, so each source gets exactly as many
    slots as it has blocks.
    """
    spark = quotas.sparkSession
    grid_size = max(n_slots, 1)
    intervals = quotas.select("source", "blocks", _uniform_hash("source").alias("draw"))
    intervals = _with_exclusive_prefix_sum(
        intervals, "blocks", [], "draw", ["source"], "low"
    )
    high = F.col("low") + F.col("blocks") - 1

    # Range-join points to intervals using the grid cell as join key, about one cell per source.
    cell_width = -(-grid_size // max(n_sources, 1))
    cells = F.sequence(F.floor(F.col("low") / cell_width), F.floor(high / cell_width))
    intervals = LookupTable(intervals.withColumn("cell", F.explode(cells)), ["cell"])
    point = (
        F.col("id").cast("decimal(19, 0)") * golden_ratio_stride(grid_size) % grid_size
    )
    points = spark.range(n_slots).select(
        F.col("id").alias("slot"), point.cast("long").alias("point")
    )
    points = points.withColumn("cell", F.floor(F.col("point") / cell_width))
    assigned = intervals.join(
        points, "inner", F.col("point").between(F.col("low"), high)
    )

    progress = (F.col("slot") / grid_size).alias("progress")
    assigned = assigned.select("slot", "source", progress, F.lit(1).alias("one"))
    ranked = _with_exclusive_prefix_sum(
        assigned, "one", ["source"], "progress", ["slot"], "block"
    )
    return ranked.select("slot", "source", "block")


def _split_into_blocks(
    docs: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into segments at ``block`` boundaries."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1
    )
    source_epochs = LookupTable(
        quotas.select("source", "quota", F.explode(epochs).alias("epoch")), ["source"]
    )
    stream = source_epochs.join(docs.filter(F.col("size") > 0), "inner")
    stream = stream.withColumn(
        "draw", F.col("epoch") + _uniform_hash("doc_id", "epoch", F.lit(seed))
    )
    stream = _with_exclusive_prefix_sum(
        stream, "size", ["source"], "draw", ["epoch", "doc_id"], "offset"
    )

    offset = F.col("offset")
    end = F.least(F.col("offset") + F.col("size"), "quota")
    blocks = F.sequence(F.floor(offset / block_size), F.floor((end - 1) / block_size))
    block_start = F.col("block") * block_size
    segment_start = F.greatest(offset, block_start)
    segments = stream.filter(offset < end).withColumn("block", F.explode(blocks))
    return segments.withColumns(
        {
            "place": segment_start - block_start,
            "start": segment_start - offset,
            "length": F.least(end, block_start + block_size) - segment_start,
        }
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_cols: list[str],
    order_col: str,
    tiebreakers: list[str],
    output_col: str,
) -> DataFrame:
    """Add a per-group exclusive prefix sum of ``value_col``, in ``order_col`` order.

    Ties are resolved by ``tiebreakers``. ``order_col`` should be uniform over a few unit intervals,
    so groups split into balanced range buckets, each summed separately and offset by prior totals.
    """
    buckets_per_unit = 4 * limits.get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("stripe", F.floor(F.col(order_col) * buckets_per_unit))
    keys = [*group_cols, "stripe"]

    def sum_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    offsets = LookupTable(
        totals.select(*keys, sum_preceding(group_cols, ["stripe"]).alias(output_col)),
        keys,
    )
    summed = offsets.join(df).withColumn(
        output_col, F.col(output_col) + sum_preceding(keys, [order_col, *tiebreakers])
    )
    return summed.drop("stripe")


def _uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 24) / 2.0**40
