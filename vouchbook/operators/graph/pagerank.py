"""PageRank for a fixed number of iterations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize_with_metrics


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from distinct edges ``(source, target)``. Scores sum to 1.

    Every iteration gives each node the same base score: its share of the teleport mass and of dangling nodes' scores.
    A final score is therefore the sum of each base score's contribution after propagation along the edges. This allows
    propagating one unit per node just once and deriving the base scores from the per-step totals. Edges are dropped
    once they can no longer carry flow, which in a tree-like graph removes most of them within a few steps.
    """
    endpoints = edges.select(
        explode_rows(
            [{"node": F.col("source"), "out": 1}, {"node": F.col("target"), "out": 0}]
        )
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("out").alias("fan_out")), nodes=F.count("*")
    )
    n_nodes = max(metrics["nodes"], 1)

    steps, totals = [], []
    active_edges = lookup_join(
        edges, nodes.toDF("source", "fan_out"), "source", "inner"
    ).withColumn("arrived", F.lit(1.0))
    for _ in range(iterations):
        step, metrics = materialize_with_metrics(
            active_edges.withColumn(
                "flow", damping * F.col("arrived") / F.col("fan_out")
            ).drop("arrived"),
            total=F.sum("flow"),
        )
        if metrics["total"] is None:
            break
        steps.append(step)
        totals.append(metrics["total"])
        inflows = step.groupBy(F.col("target").alias("source")).agg(
            F.sum("flow").alias("arrived")
        )
        active_edges = lookup_join(step, inflows, "source", "inner")

    # Latest iteration first. Each base score is chosen so that the scores sum to 1.
    base_scores = [1 / n_nodes]
    for _ in range(iterations):
        base_scores.insert(
            0,
            (1 - sum(base * total for base, total in zip(base_scores, totals)))
            / n_nodes,
        )
    contributions = [
        step.select("target", F.col("flow") * base)
        for step, base in zip(steps, base_scores[1:])
    ]
    base_contribution = nodes.select("node", F.lit(base_scores[0]).alias("share"))
    return (
        reduce(DataFrame.union, contributions, base_contribution)
        .groupBy("node")
        .agg(F.sum("share").alias("score"))
    )
