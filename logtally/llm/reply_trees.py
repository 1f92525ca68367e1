"""Extract root-to-leaf paths from reply trees using pointer-doubling self-joins.

A tree of depth d takes about 2 log d joins on narrow rows that exclude the text. Only the selected
paths are expanded into nodes. A message with many replies is a skewed join key, which adaptive
query execution (AQE) handles by splitting the partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.scale.ranking import with_rank
from logtally.sources.scratch import materialize, materialize_with_metrics

_PATH_COLUMNS = ("tree", "branch", "leaf", "path_score")


def best_paths(nodes: DataFrame, max_branches: int | None) -> DataFrame:
    """Return one row per node on each tree's top ``max_branches`` paths (all paths if ``None``).

    ``nodes`` has ``tree``, ``node`` (unique within its tree), ``parent`` and ``score``; only
    ``parent`` is nullable. A node whose parent is null or missing is a root. Nodes in or below a
    cycle have no root and are excluded. Paths are ranked by mean node score descending, then by
    length descending, then by leaf.

    The result has ``tree``, ``branch`` (the 1-based rank), ``leaf``, ``path_score``, ``node`` and
    ``depth`` (1 at the root).
    """
    parents = nodes.select(
        "tree", F.col("node").alias("parent"), F.col("node").alias("above")
    )
    # Decimal sums are exact, so paths with the same scores tie regardless of summation order.
    score = F.col("score").try_cast("decimal(28, 9)").alias("total")
    edges = nodes.join(parents, ["tree", "parent"], "left")
    edges = edges.select(
        "tree", "node", "above", F.lit(1).cast("long").alias("depth"), score
    )
    levels = _build_ancestor_levels(edges)

    rooted_nodes = levels[-1].filter(F.col("above").isNull())
    internal_nodes = levels[0].select("tree", F.col("above").alias("node")).distinct()
    leaves = rooted_nodes.join(internal_nodes, ["tree", "node"], "anti").withColumns(
        {
            "leaf": F.col("node"),
            "path_score": (F.col("total") / F.col("depth")).cast("double"),
        }
    )
    paths = _rank_leaves(leaves.drop("above", "total"), max_branches)

    # Apply the longest jumps first. Each join doubles the rows per path, so only the last is large.
    for level_index, level in reversed(list(enumerate(levels[:-1]))):
        paths = _with_ancestors(paths, level, 2**level_index)
    return paths


def _build_ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where level i maps each node to its ancestor 2 ** i hops up.

    ``above`` is that ancestor, or null past the root. ``depth`` and ``total`` are the count and
    score sum of the nodes traversed to reach it.
    """
    levels, prev_unresolved_count = [], None
    while True:
        level, metrics = materialize_with_metrics(edges, climbing=F.count("above"))
        levels.append(level)
        # If no new node reached a root at this level, the remaining nodes are in or below a cycle.
        if metrics["climbing"] in (0, prev_unresolved_count):
            return levels
        prev_unresolved_count = metrics["climbing"]

        next_hops = level.toDF(
            "tree", "above", "next_above", "next_depth", "next_total"
        )
        doubled_edges = level.join(next_hops, ["tree", "above"]).select(
            "tree",
            "node",
            "next_above",
            F.col("depth") + F.col("next_depth"),
            (F.col("total") + F.col("next_total")).try_cast(
                level.schema["total"].dataType
            ),
        )
        edges = level.filter(F.col("above").isNull()).union(doubled_edges)


def _rank_leaves(leaves: DataFrame, max_branches: int | None) -> DataFrame:
    """Rank each tree's top leaves as ``branch`` without shuffling all its leaves to one task."""
    sort_order = [F.desc("path_score"), F.desc("depth"), F.asc("leaf")]
    if max_branches is not None:
        # Spark applies this limit within each input partition before the shuffle.
        branch = F.row_number().over(Window.partitionBy("tree").orderBy(*sort_order))
        return leaves.withColumn("branch", branch).filter(
            F.col("branch") <= max_branches
        )
    ranked = with_rank(materialize(leaves), [F.asc("tree"), *sort_order], "branch")
    min_ranks = ranked.groupBy("tree").agg(F.min("branch").alias("first"))
    branch = (F.col("branch") - F.col("first") + 1).cast("int")
    return ranked.join(min_ranks, "tree").withColumn("branch", branch).drop("first")


def _with_ancestors(paths: DataFrame, level: DataFrame, distance: int) -> DataFrame:
    """Extend each path with the ancestors ``distance`` hops above its current nodes."""
    current_node = F.struct("node", "depth")
    ancestor = F.struct(
        F.col("above").alias("node"), (F.col("depth") - distance).alias("depth")
    )
    joined = paths.join(
        level.select("tree", "node", "above").dropna(), ["tree", "node"], "left"
    )
    exploded = joined.select(*_PATH_COLUMNS, F.inline(F.array(current_node, ancestor)))
    return materialize(exploded.filter(F.col("node").isNotNull()))
