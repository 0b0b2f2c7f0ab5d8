"""Merkle inclusion proofs for dataset rows, built by a recursive CTE that traverses the manifest from leaf to root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.llm.merkle_tree import LEAF_COLUMNS, Manifest, as_hex, leaf_hash, node_id
from vouchbook.llm.selection import broadcast_if_small
from vouchbook.operators.skew import lookup_join

_ROW_LIMIT_SETTING = "spark.sql.cteRecursionRowLimit"
_NODE_BYTES, _LEVEL_BYTES = 256, 64

# Every path passes through the few nodes near the root, which skews the join. Each node is therefore replicated into
# salt buckets, about one per thousand descendant leaves, and a leaf's salt (``ticket``) selects its bucket (``lane``).
_SALT_BUCKETS_SQL = "least({} div 1024 + 1, 65536)"
# Each iteration shuffles the partial proofs, so pack them as raw bytes.
_SIBLINGS_SQL = "aggregate(path, X'', (packed, sibling) -> packed || coalesce(sibling.left, sibling.right, X''))"
_SIDES_SQL = "array_join(transform(path, sibling -> nvl2(sibling.left, 'L', nvl2(sibling.right, 'R', '-'))), '')"
_FOLD_PATH_SQL = """aggregate(path, {}, (below, sibling) ->
    unhex(sha2(lower(concat_ws('', hex(sibling.left), hex(below), hex(sibling.right))), 256)))"""
_RECURSIVE_PROOF_SQL = f"""
WITH RECURSIVE climb (doc_id, ticket, leaf, subroot, proof, sides, folded, next_node, next_leaves) AS (
    SELECT doc_id, ticket, hash, if(is_subroot, hash, NULL), {_SIBLINGS_SQL}, {_SIDES_SQL},
        {_FOLD_PATH_SQL.format("claimed")}, onward, parent_leaves
    FROM {{starts}}
    UNION ALL
    SELECT doc_id, ticket, leaf, if(is_subroot, hash, subroot), proof || {_SIBLINGS_SQL}, sides || {_SIDES_SQL},
        {_FOLD_PATH_SQL.format("folded")}, onward, parent_leaves
    FROM climb JOIN {{lanes}} ON node = next_node AND lane = pmod(ticket, {_SALT_BUCKETS_SQL.format("next_leaves")})
    WHERE next_node IS NOT NULL
)
SELECT * FROM climb WHERE next_node IS NULL
"""


def verify_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against the manifest and return its ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The proof lists sibling hashes from leaf to root. ``sides`` has one character per level: ``L`` or ``R`` for the
    sibling's position, or ``-`` if there is none. ``folded_root`` is the root recomputed from the row's current
    contents and those siblings, and ``verified`` is true if it matches the manifest's root.

    Each row is matched to the first leaf with the same hash, falling back to the first with the same id, so duplicate
    rows and rows with duplicate or null ids all verify. Unmatched rows, including all rows if the manifest is empty,
    have no leaf, proof or recomputed root and fail verification. Only the manifest's columns are read. Empty input
    returns no rows.

    A proof only shows that a row belongs to the dataset. Use ``reconcile`` to check a copy for missing or extra rows.
    """
    spark = df.sparkSession
    if spark.conf.get(_ROW_LIMIT_SETTING, None) is None:
        # Spark caps recursive CTEs at a million rows to stop infinite recursion. This one is bounded by tree height.
        spark.conf.set(_ROW_LIMIT_SETTING, -1)

    root_node = node_id(*map(F.lit, manifest.root_node or (None, None, None)))
    nodes = manifest.nodes.withColumn(
        "onward", F.when(F.col("parent") != root_node, F.col("parent"))
    )
    is_leaf = F.col("node.level") == 0
    salted_nodes = nodes.where(~is_leaf).withColumn(
        "lane",
        F.explode(F.expr(f"sequence(0, {_SALT_BUCKETS_SQL.format('n_leaves')} - 1)")),
    )
    salted_nodes = broadcast_if_small(
        salted_nodes.drop("doc_id"), _NODE_BYTES + _LEVEL_BYTES * F.size("path")
    )
    proofs = spark.sql(
        _RECURSIVE_PROOF_SQL,
        starts=_starts(df, nodes.where(is_leaf), manifest),
        lanes=salted_nodes,
    )

    root = F.lit(manifest.root).cast("string")
    return proofs.select(
        "doc_id",
        as_hex("leaf").alias("leaf"),
        as_hex("subroot").alias("subroot"),
        root.alias("root"),
        F.regexp_extract_all(as_hex("proof"), F.lit(".{64}"), 0).alias("proof"),
        "sides",
        as_hex("folded").alias("folded_root"),
        F.coalesce(as_hex("folded") == root, F.lit(False)).alias("verified"),
    )


def check_proofs(
    df: DataFrame, root: str | None, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Add ``folded_root`` and ``verified`` to rows that already have ``proof`` and ``sides`` from ``verify_rows``.

    This lets consumers verify part of a dataset with only the published root, without the manifest or a shuffle.

    A null proof or sibling, or a proof inconsistent with ``sides``, gives a null ``folded_root`` and fails
    verification. All rows fail against a null root. Duplicate rows are preserved, and other columns pass through unless
    overwritten by an output column. Empty input returns no rows.
    """
    proof, sides = F.col("proof"), F.col("sides")

    def hash_with_sibling(acc: Column, side: Column) -> Column:
        sibling = F.get(proof, acc["used"])
        child_hashes = F.concat_ws(
            "", F.when(side == "L", sibling), acc["hash"], F.when(side == "R", sibling)
        )
        return F.struct(
            F.sha2(child_hashes, 256).alias("hash"),
            (acc["used"] + (side != "-").cast("int")).alias("used"),
        )

    leaf = F.struct(as_hex(leaf_hash(columns)).alias("hash"), F.lit(0).alias("used"))
    is_well_formed = (
        sides.rlike(r"\A[LR-]*\z")
        & (F.size(proof) == F.regexp_count(sides, F.lit("[LR]")))
        & F.forall(proof, lambda sibling: sibling.rlike(r"\A[0-9a-f]{64}\z"))
    )
    computed_root = F.aggregate(
        F.regexp_extract_all(sides, F.lit("."), 0), leaf, hash_with_sibling
    )["hash"]
    matches_root = F.col("folded_root") == F.lit(root).cast("string")
    with_root = df.withColumn("folded_root", F.when(is_well_formed, computed_root))
    return with_root.withColumn("verified", F.coalesce(matches_root, F.lit(False)))


def reconcile(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ from the manifest. An empty result means an exact match.

    ``n_missing`` counts leaves with no matching row, and ``n_unexpected`` rows with no matching leaf. ``difference`` is
    ``missing``, ``unexpected``, or ``changed`` if both occur. Duplicate rows count every time, and rows with null ids
    are reported as one group. If the manifest is empty all rows are unexpected, and if the input is empty all leaves
    are missing. Only the manifest's columns are read, and only ids and hashes are shuffled.
    """
    expected = manifest.nodes.where(F.col("node.level") == 0).select(
        "doc_id", "hash", F.lit(-1).alias("surplus")
    )
    actual = df.select(
        F.col("doc_id").cast("bigint"), leaf_hash(manifest.columns), F.lit(1)
    )
    count_diff = F.col("surplus")
    mismatches = (
        expected.union(actual)
        .groupBy("doc_id", "hash")
        .agg(F.sum(count_diff).alias("surplus"))
        .where(count_diff != 0)
    )
    mismatch_counts = mismatches.groupBy("doc_id").agg(
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("n_unexpected"),
    )
    difference_type = F.when(F.col("n_unexpected") == 0, "missing").when(
        F.col("n_missing") == 0, "unexpected"
    )
    return mismatch_counts.withColumn(
        "difference", difference_type.otherwise("changed")
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's hex-encoded sibling hashes, concatenated in leaf-to-root order."""
    return F.sha2(F.array_join(proof, ""), 256)


def _starts(df: DataFrame, leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Build the CTE's anchor rows by joining each row's current hash (``claimed``) to its matching leaf."""
    row_hashes = df.select(
        F.col("doc_id").cast("bigint"), leaf_hash(manifest.columns).alias("claimed")
    )
    leaf_by_hash = leaves.groupBy(F.col("hash").alias("claimed")).agg(
        F.min("node").alias("equal")
    )
    leaf_by_doc_id = leaves.groupBy("doc_id").agg(F.min("node").alias("namesake"))
    # Include the partition id to spread even duplicate rows across salt buckets. The salt does not affect the results.
    salted = row_hashes.withColumn("ticket", F.hash("claimed", F.spark_partition_id()))
    joined = lookup_join(
        lookup_join(salted, leaf_by_hash, "claimed"), leaf_by_doc_id, "doc_id"
    )
    joined = joined.select(
        "doc_id",
        "claimed",
        "ticket",
        F.coalesce("equal", "namesake", _salted_missing_node_id()).alias("node"),
    )
    return lookup_join(joined, leaves.drop("doc_id"), "node")


def _salted_missing_node_id() -> Column:
    """Return a sentinel id that matches no node, salted per row so that unmatched rows do not skew the join."""
    return node_id("ticket", F.lit(-1), F.lit(0))
