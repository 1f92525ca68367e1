"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, even for long chains, and the number of
edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.scale.joins import LookupTable
from logtally.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, the smallest reachable node.

    ``edges_df`` must have two non-null columns of the same type. Edge direction and duplicates are
    ignored. Nodes with only self-loops are excluded.
    """
    edges_df = materialize(_canonicalize_edges(edges_df.toDF("node", "other")))
    while True:
        bidirectional_df = edges_df.union(edges_df.select("other", "node"))
        node, neighbour = F.col("node"), F.col("other")
        neighbourhoods_df = bidirectional_df.groupBy("node").agg(
            F.least(node, F.min(neighbour)).alias("component"),
            F.count("*").alias("degree"),
        )
        # At convergence, each node is either the minimum of its neighbourhood or has degree 1.
        unconverged_count = F.count_if(
            (F.col("component") < node) & (F.col("degree") > 1)
        )
        min_node_lookup = LookupTable(
            neighbourhoods_df, ["node"], unsettled=unconverged_count
        )
        if not min_node_lookup.measured["unsettled"]:
            return min_node_lookup.table.select("node", "component")

        large_star_df = min_node_lookup.join(
            bidirectional_df.filter(neighbour > node)
        ).select("other", "component")
        edges_df = materialize(_small_star(large_star_df.toDF("node", "other")))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_node_lookup = LookupTable(
        edges_df.groupBy("node").agg(F.min("other").alias("smallest")), ["node"]
    )
    star_edges_df = min_node_lookup.join(edges_df).select(
        F.explode(F.array("node", "other")), "smallest"
    )
    return _canonicalize_edges(star_edges_df.toDF("node", "other"))


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    return (
        edges_df.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        .distinct()
    )
