"""Group services that repeatedly fail in the same hours.

A single fleet-wide outage produces a quadratic number of service pairs, so links are counted
without enumerating the pairs.

- Services with identical failing hours are deduplicated into one *pattern*.
- Patterns with the same *wide* hours (hours in which much of the fleet fails) form an equivalence
  *class*. Links from wide hours are computed between classes, regardless of class size.
- The remaining hours only matter between classes that are not already linked. Each hour stores its
  patterns as 64-bit bitmasks (the ``word`` column), and a pattern's neighbours are found by
  aggregating the bitmasks of its hours. This is still quadratic in the patterns per such hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import HOUR, bucket_number
from logtally.functions.numeric import all_not_null
from logtally.functions.requests import is_failing
from logtally.operators.incidents import error_counts
from logtally.rules import FailureRule
from logtally.scale import limits
from logtally.scale.components import connected_components
from logtally.scale.joins import LookupTable
from logtally.schema import SERVICE
from logtally.sources.scratch import materialize

_WORD_BITS = 64

# Minimum fraction of all patterns that must fail in an hour for it to count as wide.
_WIDESPREAD_FAILURE_SHARE = 1 / 16


def group_by_shared_failures(
    logs: DataFrame, rule: FailureRule = FailureRule(), min_shared_hours: int = 2
) -> DataFrame:
    """Return the direct link count and group of each service with at least one failing hour.

    Two services are linked when both fail in at least ``min_shared_hours`` of the same clock hours.
    A group is a connected component, named after the member whose name sorts first.
    """
    services = materialize(
        logs.filter(all_not_null(SERVICE, "event_time"))
        .groupBy(SERVICE, bucket_number("event_time", HOUR).alias("hour"))
        .agg(*error_counts())
        .filter(is_failing(rule))
        .groupBy(SERVICE)
        .agg(F.sort_array(F.collect_list("hour")).alias("hours"))
    )
    patterns = LookupTable(
        services.filter(F.size("hours") >= min_shared_hours)
        .groupBy("hours")
        .agg(F.min(SERVICE).alias("pattern"), F.count("*").alias("services")),
        ["hours"],
        patterns=F.count("*"),
    )
    classified = _with_classes(patterns)
    nodes = _build_graph_nodes(classified, min_shared_hours)
    neighbours = materialize(_neighbour_bitmasks(nodes, min_shared_hours))
    mask_lookup = LookupTable(_decode_bitmasks(neighbours, nodes), ["block", "word"])
    links = mask_lookup.join(neighbours).select(
        "pattern", "is_class", "anchor", "services"
    )

    def count_linked_services(is_class: bool, key_col: str) -> DataFrame:
        node_links = links.filter(F.col("is_class") == is_class).withColumnRenamed(
            "pattern", key_col
        )
        return node_links.groupBy(key_col).agg(F.sum("services").alias(f"by_{key_col}"))

    degrees = LookupTable(count_linked_services(True, "class"), ["class"]).join(
        classified
    )
    degrees = degrees.join(
        count_linked_services(False, "pattern"), "pattern", "left"
    ).fillna(0)
    # Subtract the self-link: every pattern links to itself, directly or through its class.
    degree = (F.col("by_class") + F.col("by_pattern") - 1).alias("linked_services")
    class_edges = classified.filter(F.size("wide") >= min_shared_hours).select(
        "pattern", "class"
    )
    components = connected_components(
        _spanning_edges(links, mask_lookup.table).union(class_edges)
    )
    components = components.withColumnRenamed("node", "pattern")

    degrees = degrees.select("pattern", degree)
    component_lookup = LookupTable(
        degrees.join(components, "pattern", "left"), ["pattern"]
    )
    service_groups = component_lookup.join(patterns.join(services)).select(
        SERVICE,
        F.size("hours").cast("long").alias("failing_hours"),
        F.coalesce("linked_services", F.lit(0)).alias("linked_services"),
        F.coalesce("component", "pattern", SERVICE).alias("group_name"),
    )
    group_sizes = service_groups.groupBy("group_name").agg(
        F.count("*").alias("group_size")
    )
    return LookupTable(group_sizes, ["group_name"]).join(service_groups)


def _with_classes(patterns: LookupTable) -> DataFrame:
    """Add each pattern's ``wide`` hours and ``class``, the minimum pattern with the same wide hours."""
    hour_counts = (
        patterns.table.select(F.explode("hours").alias("hour")).groupBy("hour").count()
    )
    min_patterns = max(
        _WORD_BITS, patterns.measured["patterns"] * _WIDESPREAD_FAILURE_SHARE
    )
    # Safe to collect: the number of distinct hours is bounded by the date range.
    wide_hours = sorted(
        hour for hour, _ in hour_counts.filter(F.col("count") >= min_patterns).collect()
    )
    table = patterns.table.withColumn(
        "wide", F.filter("hours", lambda hour: hour.isin(wide_hours))
    )
    return LookupTable(
        table.groupBy("wide").agg(F.min("pattern").alias("class")), ["wide"]
    ).join(table)


def _build_graph_nodes(classified: DataFrame, min_shared_hours: int) -> DataFrame:
    """Union classes and patterns into one node table with unique IDs.

    ``hours`` holds the wide hours for a class and the remaining hours for a pattern.
    """
    classes = classified.filter(F.size("wide") >= min_shared_hours).groupBy(
        "class", "wide"
    )
    classes = classes.agg(F.sum("services"), F.slice("wide", 1, 0), F.lit(True))
    other_hours = F.array_except("hours", "wide").alias("hours")
    patterns = classified.select(
        "pattern", other_hours, "services", "wide", F.lit(False).alias("is_class")
    )
    sorted_nodes = patterns.union(classes).sortWithinPartitions("wide", "hours")
    return materialize(
        sorted_nodes.withColumn("number", F.monotonically_increasing_id())
    )


def _neighbour_bitmasks(nodes: DataFrame, min_shared_hours: int) -> DataFrame:
    """Return each node's neighbours as bitmasks over blocks of 64 nodes.

    A bit is set when the node's ``hours`` bring the pair's shared hours up to ``min_shared_hours``.
    """
    failures = nodes.withColumn("hour", F.explode("hours")).drop("hours", "services")
    block = F.expr(f"number div {_WORD_BITS}").alias("block")
    hour_classes = failures.select("hour", "wide").distinct()
    hours_needed = min_shared_hours - F.size(F.array_intersect("wide", "theirs"))
    others = LookupTable(hour_classes.withColumnRenamed("wide", "theirs"), ["hour"])
    unlinked_classes = LookupTable(
        others.join(hour_classes, "inner", hours_needed > 0), ["hour", "theirs"]
    )
    by_block = failures.groupBy("hour", F.col("wide").alias("theirs"), block)
    candidate_masks = (
        unlinked_classes.join(
            by_block.agg(F.bit_or(_bit_mask(F.col("number"))).alias("word")), "inner"
        )
        .groupBy("hour", "wide", "block", hours_needed.alias("lacking"))
        .agg(F.bit_or("word").alias("word"))
    )

    def accumulate_bit_counts(acc: Column, mask: Column) -> Column:
        """Add ``mask`` to ``acc``, where ``acc[n]`` holds the bits set in more than ``n`` masks."""
        carries = [
            mask,
            *(acc[n].bitwiseAND(mask) for n in range(min_shared_hours - 1)),
        ]
        return F.array(*(acc[n].bitwiseOR(carry) for n, carry in enumerate(carries)))

    zeros = F.array_repeat(F.lit(0).cast("long"), min_shared_hours)
    neighbour_mask = F.aggregate(F.collect_list("word"), zeros, accumulate_bit_counts)[
        F.col("lacking") - 1
    ]
    # The join fans out rows. Repartitioning by pattern first distributes that work and avoids
    # shuffling the join output.
    num_partitions = limits.get_shuffle_partitions(nodes.sparkSession)
    return (
        LookupTable(candidate_masks, ["hour", "wide"])
        .join(failures.drop("number").repartition(num_partitions, "pattern"), "inner")
        .groupBy("pattern", "is_class", "block", "lacking")
        .agg(neighbour_mask.alias("word"))
        .filter(F.col("word") != 0)
    )


def _decode_bitmasks(neighbours: DataFrame, nodes: DataFrame) -> DataFrame:
    """Decode each distinct bitmask into its patterns (at most 64) and their total service count."""
    first_id = F.col("block") * _WORD_BITS
    node_ids = F.sequence(first_id, first_id + (_WORD_BITS - 1))
    member_ids = F.filter(
        node_ids, lambda node_id: F.col("word").bitwiseAND(_bit_mask(node_id)) != 0
    )
    return (
        neighbours.select("block", "word")
        .distinct()
        .withColumn("number", F.explode(member_ids))
        .join(nodes, "number")
        .groupBy("block", "word")
        .agg(
            F.collect_list("pattern").alias("members"),
            F.min("pattern").alias("anchor"),
            F.sum("services").alias("services"),
        )
    )


def _spanning_edges(links: DataFrame, decoded_masks: DataFrame) -> DataFrame:
    """Build a reduced edge list with the same connected components as ``links``.

    Each bitmask's members connect to its ``anchor`` (its minimum member). A pattern and the anchors
    of all its bitmasks connect to the smallest of those anchors, so patterns in a densely connected
    group mostly produce the same edges.
    """
    hubs = links.withColumn("hub", F.min("anchor").over(Window.partitionBy("pattern")))
    hub_edges = hubs.select(F.explode(F.array("pattern", "anchor")), "hub")
    return hub_edges.union(decoded_masks.select(F.explode("members"), "anchor"))


def _bit_mask(node_id: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), (node_id % _WORD_BITS).cast("int")
    )
