"""The customer referral graph. Nodes are referral codes, and edges are referrals that led to a subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows
from vouchbook.operators.graph.circles import strongly_connected_components
from vouchbook.operators.graph.components import connected_components
from vouchbook.operators.graph.forests import compute_descendant_stats, find_roots
from vouchbook.operators.graph.pagerank import pagerank
from vouchbook.operators.skew import lookup_join
from vouchbook.schema import CODE, REFERRAL_ID, SUBSCRIPTION_ID
from vouchbook.workspace import materialize


def build_referral_edges(referrals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build edges from ``referrer`` to ``referred`` code with their referral ID, excluding self-loops."""
    subscriber_codes = subscriptions.select(
        SUBSCRIPTION_ID, F.col(CODE).alias("referred")
    )
    converted = referrals.where(F.col(SUBSCRIPTION_ID).isNotNull()).withColumnRenamed(
        CODE, "referrer"
    )
    edges = lookup_join(converted, subscriber_codes, SUBSCRIPTION_ID, "inner").where(
        F.col("referrer") != F.col("referred")
    )
    return edges.select("referrer", "referred", REFERRAL_ID)


def chain_roots(links: DataFrame) -> DataFrame:
    """Return each customer's sponsor (first referrer) and the root and depth of their sponsor chain.

    Root and depth are null if the chain reaches a cycle.
    """
    return find_roots(_get_first_referrers(links)).select(
        F.col("node").alias(CODE),
        F.col("parent").alias("sponsor_code"),
        F.col("root").alias("root_code"),
        F.col("depth").cast("int").alias("chain_depth"),
    )


def downlines(links: DataFrame) -> DataFrame:
    """Return each sponsor's number of direct children, total descendants and descendant levels."""
    return compute_descendant_stats(_get_first_referrers(links)).select(
        F.col("node").alias(CODE),
        F.col("children").alias("n_direct"),
        F.col("descendants").alias("n_downline"),
        F.col("levels").cast("int").alias("n_levels"),
    )


def networks(links: DataFrame) -> DataFrame:
    """Return each customer's weakly connected component, identified by its smallest code."""
    return connected_components(_edges(links, "referrer", "referred")).toDF(
        CODE, "network_id", "network_size"
    )


def rings(links: DataFrame) -> DataFrame:
    """Find referral rings as strongly connected components. Cycles that share a customer form one ring."""
    return strongly_connected_components(
        materialize(_edges(links, "referrer", "referred"))
    ).toDF(CODE, "ring_id", "ring_size")


def influence(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each customer's PageRank on reversed edges, so rank flows from referred customers to referrers."""
    return pagerank(
        materialize(_edges(links, "referred", "referrer")), iterations, damping
    ).toDF(CODE, "influence")


def _edges(links: DataFrame, source: str, target: str) -> DataFrame:
    return links.select(source, target).distinct().toDF("source", "target")


def _get_first_referrers(links: DataFrame) -> DataFrame:
    endpoints = explode_rows(
        [
            {
                "node": F.col("referred"),
                "parent": F.col("referrer"),
                "order": F.col(REFERRAL_ID),
            },
            {"node": F.col("referrer"), "parent": None, "order": None},
        ]
    )
    return materialize(
        links.select(endpoints)
        .groupBy("node")
        .agg(F.min_by("parent", "order").alias("parent"))
    )
