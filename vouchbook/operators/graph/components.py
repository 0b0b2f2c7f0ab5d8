"""Connected components of a graph, treating edges ``(source, target)`` as undirected."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize, materialize_with_metrics

# Number of Arrow batches (10,000 edges each by default) that a task clusters at a time.
_BATCHES_PER_CLUSTERING = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node ID) and that component's ``size``.

    Each iteration contracts the graph: tasks cluster their local edges, and clusters that share a node are linked in
    the next, smaller graph. A freshly salted bijective hash picks the cluster representatives, so the graph shrinks
    geometrically regardless of node numbering.
    """
    levels = []
    n_edges = None
    while n_edges != 0:
        memberships = materialize(_cluster_within_partitions(edges, salt=len(levels)))
        labels = memberships.groupBy("member").agg(F.min("cluster").alias("label"))
        cluster_edges = lookup_join(memberships, labels, "member", "inner").where(
            F.col("cluster") != F.col("label")
        )
        edges, metrics = materialize_with_metrics(
            cluster_edges.select("cluster", "label")
            .distinct()
            .toDF("source", "target"),
            edges=F.count("*"),
        )
        levels.append(labels)
        n_edges = metrics["edges"]
    return assign_component_ids(
        reduce(_compose_labels, reversed(levels)).toDF("node", "label")
    )


def assign_component_ids(node_labels: DataFrame) -> DataFrame:
    """Replace ``label`` with ``component`` (the minimum node ID with that label) and the component's ``size``."""
    node_labels = materialize(node_labels)
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(node_labels, components, "label", "inner").drop("label")


def _cluster_within_partitions(edges: DataFrame, salt: int) -> DataFrame:
    """Assign each ``member`` to a partition-local ``cluster``. A very high-degree node spans several tasks."""

    def cluster_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_CLUSTERING):
            source, target, *hashes = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            _, first_seen, endpoints = np.unique(
                np.concatenate(hashes), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([source, target])[first_seen]
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"member": nodes, "cluster": nodes[parent]})

    source, target = F.col("source"), F.col("target")
    return (
        edges.select(
            explode_rows(
                [
                    {"source": source, "target": target},
                    {"source": target, "target": source},
                ]
            )
        )
        .hint("rebalance", "source")
        .sortWithinPartitions("source")
        .select("*", F.xxhash64(source, F.lit(salt)), F.xxhash64(target, F.lit(salt)))
        .mapInArrow(cluster_batches, "member bigint, cluster bigint")
    )


def _compose_labels(coarser: DataFrame, finer: DataFrame) -> DataFrame:
    relabelled = lookup_join(finer, coarser.toDF("label", "final"), "label")
    return relabelled.select("member", F.coalesce("final", "label").alias("label"))
