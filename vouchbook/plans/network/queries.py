"""Predefined referral graph queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchbook.plans.network import customers
from vouchbook.sources.tables import read_tables


def referral_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of each customer's referral chain."""
    return customers.chain_roots(_links(spark, data_dir))


def referrer_downline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each referrer's directly and indirectly referred customers."""
    return customers.downlines(_links(spark, data_dir))


def referral_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components of the referral graph."""
    return customers.networks(_links(spark, data_dir))


def referral_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customers whose referrals form cycles."""
    return customers.rings(_links(spark, data_dir))


def referrer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers with PageRank, which rewards referring people who go on to refer others."""
    return customers.influence(_links(spark, data_dir))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.build_referral_edges(
        *read_tables(spark, data_dir, "referrals", "subscriptions")
    )
