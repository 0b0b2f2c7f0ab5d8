"""Large-star/small-star connected components (Kiveris et al., 2014), using only joins and aggregations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize, materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node in that component.

    Each iteration rewires edges towards smaller nodes until every component is a star centred on its minimum. Each
    iteration is materialized, and their number is uncapped but only logarithmic in the longest chain. Neighbourhoods
    are aggregated to their minimum and never collected, so a high-degree node costs no more than its edges. Converged
    stars are excluded from later iterations, so one long chain does not cause the whole graph to be reprocessed.
    Self-loops and nulls are ignored.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_node = F.col("least")
    edges = edges.toDF("node", "neighbour").where(node != neighbour)
    edges = edges.select(F.greatest(node, neighbour), F.least(node, neighbour))
    is_unconverged = (min_node < node) & (F.col("degree") > 1)
    converged = []
    while True:
        edges = materialize(edges.toDF("node", "neighbour").distinct())
        symmetric_edges = edges.union(edges.select(neighbour, node))
        node_stats = symmetric_edges.groupBy(node).agg(
            F.min(neighbour).alias("least"), F.count("*").alias("degree")
        )
        node_stats = node_stats.withColumn("least", F.least(node, min_node))
        node_stats, metrics = materialize_with_metrics(
            node_stats, unsettled=F.count_if(is_unconverged)
        )
        if not metrics["unsettled"]:
            return reduce(
                DataFrame.union,
                converged,
                node_stats.select(node, min_node.alias("component")),
            )
        node_stats, stars = _split_converged_stars(
            node_stats, edges, node_stats.where(is_unconverged).select(node)
        )
        converged.append(stars)
        # Large-star step: connect each node's larger neighbours to the minimum of the node and its neighbours.
        rewired_edges = lookup_join(
            symmetric_edges.where(neighbour > node), node_stats, "node", "inner"
        ).select(neighbour, min_node)
        edges = _apply_small_star(materialize(rewired_edges.toDF("node", "neighbour")))


def _split_converged_stars(
    node_stats: DataFrame, edges: DataFrame, unconverged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split nodes into active nodes and those in converged stars, each with its neighbourhood minimum (``least``).

    A star has converged unless its centre is an unconverged node or a smaller neighbour of one.
    """
    active_nodes = unconverged.union(
        lookup_join(edges, unconverged, "node", "inner").select("neighbour")
    ).distinct()
    flags = active_nodes.toDF("least").withColumn("is_busy", F.lit(True))
    flagged = materialize(
        lookup_join(node_stats.select("node", "least"), flags, "least")
    )
    return flagged.where("is_busy").drop("is_busy"), flagged.where(
        F.col("is_busy").isNull()
    ).drop("is_busy")


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges must point from larger to smaller nodes."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return lookup_join(edges, min_neighbours, "node", "inner").select(
        source_node, "least"
    )
