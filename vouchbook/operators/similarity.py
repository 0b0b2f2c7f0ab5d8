"""Exact similarity joins that use selective blocking keys to avoid all-pairs comparisons within large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import sum_or_zero
from vouchbook.operators.skew import lookup_join, tiled_join
from vouchbook.workspace import materialize

# Deletion variants are built per block of this many characters and the rest is hashed, which keeps long strings cheap.
_BLOCK_SIZE = 128
_MAX_BROADCAST_DELETIONS = 500_000


def find_one_edit_pairs(
    left_df: DataFrame, right_df: DataFrame, text_col: str
) -> DataFrame:
    """Return all ``(left_text, right_text)`` pairs at edit distance 1 (one insertion, deletion or substitution).

    Each input must contain distinct strings. Two strings are one edit apart if and only if deleting the same position
    from both makes them equal, or deleting a character from one gives the other. The join key is therefore the hash of
    each deletion variant. The only false positives are hash collisions, which the final comparison removes.
    """
    left_variants_df = _hash_deletion_variants(left_df, text_col).alias("l")
    right_variants_df = _hash_deletion_variants(right_df, text_col).alias("r")
    is_one_edit = (F.col("l.deleted") == F.col("r.deleted")) | (
        F.least("l.deleted", "r.deleted") == 0
    )
    # Spark's size estimate ignores that each string explodes into many variants, so count them explicitly.
    n_variants = left_df.select(sum_or_zero(F.length(text_col) + 1)).first()[0]
    candidates_df = (
        left_variants_df.hint(
            "broadcast" if n_variants <= _MAX_BROADCAST_DELETIONS else "merge"
        )
        .join(right_variants_df, "remainder")
        .where(is_one_edit & (F.col("l.id") != F.col("r.id")))
        .groupBy(F.col("l.id").alias("left_id"), F.col("r.id").alias("right_id"))
        .agg(F.max(F.greatest("l.deleted", "r.deleted")).alias("position"))
    )

    def remove_edited_char(source_col: str, other_col: str) -> Column:
        return F.overlay(
            source_col,
            F.lit(""),
            "position",
            (F.length(source_col) >= F.length(other_col)).cast("int"),
        )

    return (
        candidates_df.join(
            left_df.select(
                F.xxhash64(text_col).alias("left_id"),
                F.col(text_col).alias("left_text"),
            ),
            "left_id",
        )
        .join(
            right_df.select(
                F.xxhash64(text_col).alias("right_id"),
                F.col(text_col).alias("right_text"),
            ),
            "right_id",
        )
        .where(
            remove_edited_char("left_text", "right_text")
            == remove_edited_char("right_text", "left_text")
        )
        .select("left_text", "right_text")
    )


def find_overlapping_sets(
    memberships_df: DataFrame, owner_col: str, item_col: str
) -> DataFrame:
    """Return ``(owner_a, owner_b, n_shared)`` for all sets sharing at least two items. Memberships must be distinct.

    Uses prefix filtering: of any two shared items, at least one is not the most frequent item of either set. Each set's
    most frequent item is therefore excluded from the self-join and counted afterwards, so a single hot item generates
    no candidate pairs. If many sets also share a second item, their pairs belong in the result and are generated
    across many tasks.
    """
    item_counts_df = (
        memberships_df.groupBy(item_col)
        .agg(F.count("*").alias("popularity"))
        .where(F.col("popularity") > 1)
    )
    shared_df = materialize(
        lookup_join(memberships_df, item_counts_df, item_col, "inner")
    )
    top_items_df = shared_df.groupBy(owner_col).agg(
        F.max(F.struct("popularity", item_col)).alias("top")
    )
    with_top_item_df = lookup_join(shared_df, top_items_df, owner_col, "inner")
    prefix_df = materialize(
        with_top_item_df.where(F.col(item_col) != F.col("top")[item_col]).select(
            item_col, owner_col, "top"
        )
    )

    top_a, top_b = F.col("top_a"), F.col("top_b")
    pairs_df = (
        tiled_join(
            prefix_df.toDF(item_col, "owner_a", "top_a"),
            prefix_df.toDF(item_col, "owner_b", "top_b"),
            [item_col],
        )
        .where(F.col("owner_a") < F.col("owner_b"))
        .groupBy("owner_a", "owner_b", top_a, top_b)
        .count()
        # Of the two excluded items, only the less frequent one can be in the other set.
        .withColumn(item_col, F.least(top_a, top_b)[item_col])
        .withColumn(
            owner_col,
            F.when(top_a < top_b, F.col("owner_b")).otherwise(F.col("owner_a")),
        )
    )
    n_shared = F.col("count") + F.col("popularity").isNotNull().cast("int")
    overlaps_df = lookup_join(pairs_df, shared_df, [owner_col, item_col]).select(
        "owner_a", "owner_b", n_shared.alias("n_shared")
    )
    return overlaps_df.where(F.col("n_shared") > 1)


def _hash_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Hash each string's single-character deletion variants, plus the full string once per block (``deleted`` = 0)."""
    text = F.col(text_col)
    start = F.col("start")
    offset = F.col("offset")
    blocks_df = df.select(
        text,
        F.explode(F.sequence(F.lit(0), F.length(text), F.lit(_BLOCK_SIZE))).alias(
            "start"
        ),
    ).select(
        F.xxhash64(text).alias("id"),
        start,
        F.xxhash64(F.left(text, start)).alias("before"),
        F.substr(text, start + 1, F.lit(_BLOCK_SIZE + 1)).alias("block"),
        F.xxhash64(F.substr(text, start + _BLOCK_SIZE + 1)).alias("after"),
        F.xxhash64(F.substr(text, start + _BLOCK_SIZE + 2)).alias("after_deletion"),
    )
    original_hash = F.xxhash64("before", F.left("block", F.lit(_BLOCK_SIZE)), "after")
    variant_hash = F.xxhash64(
        "before", F.overlay("block", F.lit(""), offset, 1), "after_deletion"
    )
    offsets = F.explode(
        F.sequence(F.lit(0), F.least(F.length("block"), F.lit(_BLOCK_SIZE)))
    )
    return blocks_df.withColumn("offset", offsets).select(
        "id",
        F.when(offset == 0, 0).otherwise(start + offset).alias("deleted"),
        F.when(offset == 0, original_hash).otherwise(variant_hash).alias("remainder"),
    )
