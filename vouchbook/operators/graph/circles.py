"""Strongly connected components of a directed graph with edges ``(source, target)``."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows
from vouchbook.operators.graph.components import assign_component_ids
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize, materialize_with_metrics

# Keep trimming while an iteration retains less than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.7


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the nodes in components of two or more, with the minimum node ID as ``component`` and the ``size``.

    Each iteration trims edges that cannot be on a cycle, then labels every node with its minimum upstream and
    downstream hashes. If the two are equal, the node is in the same component as the node with that hash. Other nodes
    can only share a cycle with identically labelled nodes, so edges between different labels are removed, and the next
    iteration rehashes with a new salt.
    """
    assignments = [edges.limit(0)]
    for salt in itertools.count():
        edges, n_edges = _trim_edges(edges)
        if not n_edges:
            return assign_component_ids(
                reduce(DataFrame.union, assignments).toDF("node", "label")
            ).where(F.col("size") > 1)
        labels = materialize(_propagate_min_labels(edges, salt))
        is_resolved = F.col("upstream") == F.col("downstream")
        assignments.append(labels.where(is_resolved).select("node", "upstream"))
        subgraphs = labels.where(~is_resolved).select(
            "node", F.xxhash64("upstream", "downstream")
        )
        edges = lookup_join(edges, subgraphs.toDF("source", "piece"), "source", "inner")
        edges = lookup_join(
            edges, subgraphs.toDF("target", "piece"), ["target", "piece"], "left_semi"
        ).drop("piece")


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges whose source has in-degree 0 or whose target has out-degree 0; return the rest and their count."""
    prev_n_edges = float("inf")
    while True:
        trimmed = lookup_join(
            edges,
            edges.select("target").distinct().toDF("source"),
            "source",
            "left_semi",
        )
        trimmed = lookup_join(
            trimmed,
            edges.select("source").distinct().toDF("target"),
            "target",
            "left_semi",
        )
        edges, metrics = materialize_with_metrics(trimmed, size=F.count("*"))
        if not 0 < metrics["size"] < _TRIM_RATIO_THRESHOLD * prev_n_edges:
            return edges, metrics["size"]
        prev_n_edges = metrics["size"]


def _propagate_min_labels(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with the minimum ``upstream`` and ``downstream`` node hashes, including its own in both.

    Besides its neighbours' labels, each node reads a label through a shortcut that doubles in length (pointer jumping),
    so long chains and cycles converge in a logarithmic number of iterations.
    """
    source, target = F.col("source"), F.col("target")
    adjacency = edges.select(
        explode_rows(
            [
                {"is_upstream": True, "node": target, "asked": source},
                {"is_upstream": False, "node": source, "asked": target},
            ]
        )
    )
    state = adjacency.groupBy("is_upstream", "node").agg(
        F.least(
            F.xxhash64("node", F.lit(salt)), F.min(F.xxhash64("asked", F.lit(salt)))
        ).alias("lowest"),
        F.min("asked").alias("shortcut"),
    )
    n_updated = None
    while n_updated != 0:
        shortcuts = state.select(
            "is_upstream",
            "node",
            F.col("shortcut").alias("asked"),
            F.col("lowest").alias("own"),
        )
        labels = state.select(
            "is_upstream", F.col("node").alias("asked"), "lowest", "shortcut"
        )
        min_label = F.least(F.min("own"), F.min("lowest"))
        state, metrics = materialize_with_metrics(
            lookup_join(
                shortcuts.unionByName(adjacency, allowMissingColumns=True),
                labels,
                ["is_upstream", "asked"],
            )
            .groupBy("is_upstream", "node")
            .agg(
                min_label.alias("lowest"),
                F.min(
                    F.when(F.col("own").isNotNull(), F.coalesce("shortcut", "asked"))
                ).alias("shortcut"),
                (min_label < F.min("own")).alias("improved"),
            ),
            improved=F.count_if("improved"),
        )
        n_updated = metrics["improved"]
    node_hash = F.xxhash64("node", F.lit(salt))
    return state.groupBy("node").agg(
        F.coalesce(
            F.min(F.when(F.col("is_upstream"), F.col("lowest"))), node_hash
        ).alias("upstream"),
        F.coalesce(
            F.min(F.when(~F.col("is_upstream"), F.col("lowest"))), node_hash
        ).alias("downstream"),
    )
