"""Find cases where grouping by exact name splits one referrer or merges several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import prevent_inlining, most_frequent
from vouchbook.functions.names import fold_name
from vouchbook.operators.ranking import count_by
from vouchbook.operators.similarity import find_one_edit_pairs
from vouchbook.operators.skew import lookup_join
from vouchbook.schema import CODE, COUNT, REFERRER
from vouchbook.workspace import materialize

NAME_KEY = "name_key"


def summarize_name_variants(
    referrals: DataFrame, *, caseless: bool = True
) -> DataFrame:
    """Return the row count, number of spellings and most frequent spelling for each non-empty normalized name."""
    return (
        count_by(referrals)
        .withColumn(
            NAME_KEY, prevent_inlining(fold_name(F.col(REFERRER), caseless=caseless))
        )
        .where(F.col(NAME_KEY) != "")
        .groupBy(NAME_KEY)
        .agg(
            most_frequent(REFERRER, COUNT).alias("display_name"),
            F.count("*").alias("n_spellings"),
            F.sum(COUNT).alias(COUNT),
        )
    )


def find_near_matches(referrals: DataFrame) -> DataFrame:
    """Return each unordered pair of normalized names that are one edit apart, with the row count of each name.

    The German sharp s stays a single character rather than being case-folded to "ss".
    """
    name_counts = materialize(
        summarize_name_variants(referrals, caseless=False).select(NAME_KEY, COUNT)
    )
    return (
        find_one_edit_pairs(name_counts, name_counts, NAME_KEY)
        .toDF("name_a", "name_b")
        .where(F.col("name_a") < F.col("name_b"))
        .join(name_counts.toDF("name_a", "cuenta_a"), "name_a")
        .join(name_counts.toDF("name_b", "cuenta_b"), "name_b")
        .select("name_a", "name_b", "cuenta_a", "cuenta_b")
    )


def find_name_code_conflicts(referrals: DataFrame) -> DataFrame:
    """Return (name, code) pairs where the name maps to multiple codes or the code maps to multiple names."""
    pairs = materialize(
        count_by(referrals.where(F.col(CODE).isNotNull()), within=[CODE])
    )
    with_counts = lookup_join(
        pairs, count_by(pairs, REFERRER, name="n_codes_of_name"), REFERRER, "inner"
    )
    with_counts = lookup_join(
        with_counts, count_by(pairs, CODE, name="n_names_of_code"), CODE, "inner"
    )
    conflicts = with_counts.where(F.greatest("n_codes_of_name", "n_names_of_code") > 1)
    return conflicts.select(REFERRER, CODE, COUNT, "n_codes_of_name", "n_names_of_code")
