"""Algorithms for graphs where each ``node`` has at most one ``parent``: trees attached to a root or to a cycle.

Both algorithms use pointer jumping, doubling the ancestor distance in every iteration. A chain of a million edges takes
about twenty iterations, and no iteration holds more than one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.operators.skew import lookup_join
from vouchbook.operators.timelines import Timelines, max_before
from vouchbook.workspace import materialize, materialize_with_metrics


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth``; both are null for nodes on or below a cycle. Roots have a null parent."""
    is_root = F.col("parent").isNull()
    is_resolved = F.col("is_traced")
    paths = parents.withColumns(
        {
            "ancestor": F.coalesce("parent", "node"),
            "steps": (~is_root).cast("bigint"),
            "is_traced": is_root,
        }
    )
    # Each iteration writes only the paths it extends. Previously resolved nodes are not rewritten.
    resolved = paths.limit(0)
    prev_n_unresolved = None
    n_unresolved = -1
    # If any unresolved node has a root, the next iteration resolves the nearest one, so stop when progress stalls.
    while n_unresolved not in (0, prev_n_unresolved):
        all_paths = resolved.union(paths)
        ancestor_paths = all_paths.select(
            "node", F.struct("ancestor", "steps", "is_traced")
        ).toDF("ancestor", "onward")
        steps = F.col("steps") + F.col("onward.steps")
        extended = lookup_join(
            paths.where(~is_resolved), ancestor_paths, "ancestor", "inner"
        ).select(
            "node",
            "parent",
            "onward.ancestor",
            steps.alias("steps"),
            "onward.is_traced",
        )
        resolved = resolved.union(paths.where(is_resolved))
        paths, metrics = materialize_with_metrics(
            extended, untraced=F.count_if(~is_resolved)
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = metrics["untraced"]
    return resolved.union(paths).select(
        "node",
        "parent",
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("steps")).alias("depth"),
    )


def compute_descendant_stats(parents: DataFrame) -> DataFrame:
    """Count the ``children``, ``descendants`` and descendant ``levels`` of each ``node`` that is a parent."""
    stats = _count_descendants_by_doubling(parents)
    on_cycle = F.col("on_circle")
    columns = ("node", "children", "descendants", "levels")
    return (
        stats.where(~on_cycle)
        .select(*columns)
        .union(_compute_cycle_stats(stats).select(*columns))
    )


def _count_descendants_by_doubling(parents: DataFrame) -> DataFrame:
    """Count descendants within a doubling ``span`` and detect cycles, where the counts would never converge.

    A node's count within twice the span is its current count plus those of the nodes exactly one span below it. Each
    node also tracks the minimum node ID on its ancestor path and the distance to it in ``lowest``. On a cycle, these
    serve as the cycle ID and the node's position.
    """
    child_counts = (
        parents.where(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("node"))
        .count()
    )
    state, metrics = materialize_with_metrics(
        child_counts.join(parents, "node").select(
            "node",
            "parent",
            F.col("count").alias("children"),
            F.col("count").alias("descendants"),
            F.lit(1).cast("bigint").alias("levels"),
            F.col("parent").alias("ancestor"),
            F.struct("node", F.lit(0).cast("bigint").alias("steps")).alias("lowest"),
        ),
        reached=F.count("*"),
    )
    span = 1
    while True:
        descendant_stats = state.groupBy(F.col("ancestor").alias("node")).agg(
            F.sum("descendants").alias("more_descendants"),
            F.max("levels").alias("more_levels"),
        )
        ancestor_state = state.select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "lowest").alias("onward"),
        )
        ancestor_min = F.struct(
            "onward.lowest.node", (F.col("onward.lowest.steps") + span).alias("steps")
        )
        next_state = lookup_join(
            state.join(descendant_stats, "node", "left"), ancestor_state, "ancestor"
        ).select(
            "node",
            "parent",
            "children",
            (F.col("descendants") + F.zeroifnull("more_descendants")).alias(
                "descendants"
            ),
            F.greatest("levels", F.col("more_levels") + span).alias("levels"),
            "onward.ancestor",
            F.least("lowest", F.when(F.col("onward").isNotNull(), ancestor_min)).alias(
                "lowest"
            ),
            F.col("more_levels").isNotNull().alias("on_circle"),
            (F.col("lowest.node") != F.col("onward.lowest.node")).alias("disagrees"),
        )
        prev_n_reached = metrics["reached"]
        state, metrics = materialize_with_metrics(
            next_state,
            reached=F.count_if("on_circle"),
            unnamed=F.count_if(F.col("on_circle") & F.col("disagrees")),
        )
        # The set of nodes with a descendant a full span below shrinks until only cycle members remain.
        if metrics["reached"] in (0, prev_n_reached) and not metrics["unnamed"]:
            return state
        span *= 2


def _compute_cycle_stats(stats: DataFrame) -> DataFrame:
    """Compute descendant statistics for cycle members.

    Every other node on or below a cycle descends from each member. The path to the farthest may span the whole cycle.
    """
    subtree_stats = (
        stats.where(~F.col("on_circle"))
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.sum("descendants").alias("deeper"), (F.max("levels") + 1).alias("height")
        )
    )
    # Each member has one child on the cycle, so "size" counts every node on or below the cycle exactly once.
    height = F.coalesce("height", (F.col("children") > 1).cast("int"))
    members = materialize(
        stats.where("on_circle")
        .join(subtree_stats, "node", "left")
        .select(
            "node",
            "children",
            F.col("lowest.node").alias("circle"),
            F.col("lowest.steps").alias("position"),
            (F.col("children") + F.zeroifnull("deeper")).alias("size"),
            (F.col("lowest.steps") + height).alias("reach"),
        )
    )
    cycle_totals = members.groupBy("circle").agg(
        (F.sum("size") - 1).alias("descendants"),
        F.count("*").alias("length"),
        F.max("reach").alias("farthest"),
    )
    ordered = (
        Timelines.of(members, "circle", ["position"])
        .look(farthest_ahead=max_before(F.col("reach")))
        .events()
    )
    levels = F.greatest("farthest", F.col("farthest_ahead") + F.col("length")) - F.col(
        "position"
    )
    return lookup_join(ordered, cycle_totals, "circle", "inner").withColumn(
        "levels", levels
    )
