"""Predefined audit queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchbook.plans.audit import abuse, credit, identity, names
from vouchbook.sources.tables import read_table, read_tables
from vouchbook.workspace import materialize, new_scratch_path


def who_referred_whom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referred person's first referrer, with their referral and referrer counts."""
    return credit.get_first_referrals(read_table(spark, data_dir, "referrals"))


def subscription_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each subscription to the latest referral of its phone number in the 30 days before it started."""
    subscriptions, referrals = read_tables(
        spark, data_dir, "subscriptions", "referrals"
    )
    return credit.attribute_subscriptions(subscriptions, referrals, window_days=30)


def deduplicate_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per referrer and referred person to shared scratch storage and return the duplicate groups."""
    referrals = read_table(spark, data_dir, "referrals")
    output_path = new_scratch_path(spark, "deduplicated")
    duplicate_groups = materialize(
        credit.duplicate_groups(referrals), f"{output_path}/groups"
    )
    credit.get_surviving_records(referrals, duplicate_groups).write.parquet(
        f"{output_path}/referrals"
    )
    return duplicate_groups


def ineligible_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return self-referrals and referrals of existing customers."""
    return abuse.ineligible_referrals(
        *read_tables(spark, data_dir, "referrals", "subscriptions")
    )


def referral_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of five or more referrals from one code with gaps of at most ten minutes."""
    return abuse.detect_bursts(
        read_table(spark, data_dir, "referrals"), max_gap_seconds=600, min_referrals=5
    )


def referrer_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of referrers who referred the same people."""
    return abuse.find_overlapping_referrers(read_table(spark, data_dir, "referrals"))


def referrer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals per referrer, merging spellings that differ only in case, whitespace or accents."""
    return names.summarize_name_variants(read_table(spark, data_dir, "referrals"))


def referrer_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of referrer names that are one edit apart."""
    return names.find_near_matches(read_table(spark, data_dir, "referrals"))


def name_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that map to multiple codes and codes that map to multiple names."""
    return names.find_name_code_conflicts(read_table(spark, data_dir, "referrals"))


def referrer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (name, code) pair with its resolved referrer and the rule that matched it."""
    return identity.resolve_referrers(
        *read_tables(spark, data_dir, "referrals", "subscriptions")
    )


def top_referrers_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank resolved referrers, separating people who share a name and merging misspelt variants."""
    return identity.rank_resolved_referrers(
        referrer_identity_resolution(spark, data_dir)
    )
