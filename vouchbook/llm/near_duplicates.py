"""Group near-duplicate documents using circulant MinHash LSH, verifying matches on the full shingle sets.

Two matching documents that share a bucket always end up in the same group, regardless of bucket size. A bucket's pairs
are never materialized, because each stage reduces the candidates for the next:

1. Documents with identical shingle sets are deduplicated into one *node*, identified by their smallest id.
2. Each node is compared with one leader from its buckets. This resolves most groups, of any size, in linear time.
3. In buckets that still hold several groups, nodes that share too few shingles with other groups are pruned. This
   eliminates buckets of unrelated documents that only share boilerplate.
4. The remaining nodes are compared exhaustively, in tiles of bounded size that emit only the edges they find.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchbook.functions.columns import unique_column_name
from vouchbook.llm.columns import text_or_empty
from vouchbook.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from vouchbook.llm.ragged import to_list_array
from vouchbook.llm.selection import filter_by_ids
from vouchbook.llm.tasks import Columns, add_text_features, map_batches
from vouchbook.operators.graph.components import connected_components
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize

# Text batch size whose shingles stay in the CPU cache while all signature coordinates are computed.
_SKETCH_BYTES = 2**18
# Fixed overhead added to each node's shingle count, so the number of nodes per tile is also bounded.
_NODE_LOAD = 500
_LINKS_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` (input row count).

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id. The
    similarity threshold is inclusive, and texts are compared in full. Texts without words, including nulls, have no
    shingles and match nothing. Rows that share an id form one document, which can match on any of its texts and reports
    the largest shingle count. Rows with a null id are dropped, only ``doc_id`` and ``text`` are read, and an empty
    table returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).where(F.col("doc_id").isNotNull())
    sketches = materialize(
        add_text_features(texts, resemblance.sketch, SKETCH_SCHEMA, _SKETCH_BYTES).drop(
            "text"
        )
    )
    nodes = materialize(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    doc_nodes = materialize(
        lookup_join(
            sketches.drop("buckets"), nodes.select("fingerprint", "node"), "fingerprint"
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.collect_set("node").alias("nodes"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("node", F.coalesce(F.array_min("nodes"), "doc_id"))
    )
    same_id_edges = doc_nodes.where(F.size("nodes") > 1).select(
        "node", F.explode("nodes")
    )
    components = connected_components(
        _links(nodes, texts, resemblance, tile_shingles).union(same_id_edges)
    )
    component = F.coalesce("component", "node")
    return lookup_join(
        doc_nodes.drop("nodes"), components.select("node", "component"), "node"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, plus all rows with a null id.

    Ties between rows with the same id are broken by longest text, then by the row's JSON string in ascending order.
    """
    groups = materialize(near_duplicate_groups(docs, resemblance))
    has_duplicate_id = F.col("n_rows") > 1
    unique_id_docs = filter_by_ids(
        docs, groups.where(~F.col("kept") | has_duplicate_id).select("doc_id"), "anti"
    )
    duplicate_id_docs = filter_by_ids(
        docs, groups.where(F.col("kept") & has_duplicate_id).select("doc_id"), "semi"
    )
    order_by = (F.octet_length("text").desc(), F.to_json(F.struct("*")))
    rank_col = unique_column_name(docs, "place")
    ranked = duplicate_id_docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy(*order_by))
    )
    return unique_id_docs.union(ranked.where(F.col(rank_col) == 1).drop(rank_col))


def _links(
    nodes: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return enough ``(source, target)`` edges to connect all matching nodes that share a bucket."""
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    members = materialize(lookup_join(node_buckets, bucket_sizes, "bucket", "inner"))
    texts = materialize(
        filter_by_ids(texts, members.select("node").distinct(), "semi")
        .distinct()
        .toDF("node", "text")
    )

    matches = _compare(_build_leader_pairs(members), texts, resemblance)
    leader = F.when(F.col("source") == F.col("tile"), F.col("target")).otherwise(
        F.col("source")
    )
    leaders = materialize(
        matches.select(F.col("tile").alias("node"), leader.alias("leader"))
    )
    labels = lookup_join(leaders, leaders.toDF("leader", "chief"), "leader").select(
        "node", F.coalesce("chief", "leader").alias("label")
    )
    labelled = materialize(
        members.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )

    unresolved = materialize(_filter_multi_label_keys(labelled, "bucket"))
    candidates = materialize(
        unresolved.join(
            _filter_by_shingle_overlap(unresolved, texts, resemblance), "node", "semi"
        )
    )
    return (
        _compare(_assign_tiles(candidates, tile_shingles), texts, resemblance)
        .drop("tile")
        .union(labels)
    )


def _build_leader_pairs(members: DataFrame) -> DataFrame:
    """Build one tile per node, keyed by its id, pairing it with the other node that leads most of its buckets.

    A bucket's leader is the member with the largest total bucket size across all bands, since the other members are
    variants of it.
    """
    collisions = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    leaders = (
        members.join(collisions, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node")).alias("leader"))
    )
    return (
        lookup_join(members, leaders, "bucket", "inner")
        .where(F.col("node") != F.col("leader.node"))
        .groupBy(F.col("node").alias("tile"), "leader")
        .count()
        .groupBy("tile")
        .agg(F.max(F.struct("count", "leader"))["leader"]["node"].alias("leader"))
        .select("tile", F.explode(F.array("tile", "leader")).alias("node"))
        .withColumn("label", F.col("node"))
    )


def _filter_multi_label_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key has more than one distinct ``label``. Nodes with the same label are already connected."""
    multi_label_keys = (
        df.groupBy(key)
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .where("mixed")
    )
    return lookup_join(df, multi_label_keys.select(key), key, "inner")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other labels for a cross-label match to be possible."""

    def compute_shingles(batch: pa.Array) -> Columns:
        hashes, offsets = resemblance.shingles(batch)
        return [to_list_array(hashes.view(np.int64), offsets)]

    member_texts = texts.join(members.select("node", "label").distinct(), "node")
    shingle_sets = materialize(
        add_text_features(
            member_texts, compute_shingles, "shingles array<bigint>"
        ).drop("text")
    )
    exploded = shingle_sets.select(
        "node",
        "label",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    overlap = (
        _filter_multi_label_keys(exploded, "shingle").groupBy("node", "size").count()
    )
    return overlap.where(
        100 * F.col("count") >= resemblance.min_percent * F.col("size").cast("bigint")
    ).select("node")


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each bucket's members to tiles so that every pair with different labels shares a tile.

    Members are hash-partitioned into blocks of half a tile. The label with the highest load (the majority) goes into
    the last blocks, and all other labels (the minority) into the first. A tile pairs two blocks, at least one of them
    a minority block. Buckets with identical members are deduplicated.
    """
    load = F.col("n_shingles") + _NODE_LOAD
    block_load = tile_shingles / 2
    majority = F.max(F.struct("load", "label"))
    bucket_plans = (
        members.groupBy("bucket", "label")
        .agg(F.sum(load).alias("load"), F.bit_xor(F.xxhash64("node")).alias("roll"))
        .groupBy("bucket")
        .agg(
            majority["label"].alias("majority"),
            F.ceil((F.sum("load") - majority["load"]) / block_load).alias(
                "minority_blocks"
            ),
            F.ceil(majority["load"] / block_load).alias("majority_blocks"),
            F.bit_xor("roll").alias("roll"),
        )
        .where(F.col("minority_blocks") > 0)
        .groupBy("roll")
        .agg(
            F.min(
                F.struct("bucket", "majority", "minority_blocks", "majority_blocks")
            ).alias("plan")
        )
        .select("plan.*")
    )
    minority_blocks = F.col("minority_blocks")
    majority_blocks = F.col("majority_blocks")
    node_hash = F.xxhash64("node")
    in_majority = F.col("label") == F.col("majority")
    block = F.when(
        in_majority, minority_blocks + F.pmod(node_hash, majority_blocks)
    ).otherwise(F.pmod(node_hash, minority_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_majority, minority_blocks).otherwise(
            minority_blocks + majority_blocks
        )
        - 1,
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        lookup_join(members, bucket_plans, "bucket", "inner")
        .select(
            "bucket",
            "node",
            "label",
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .where(F.col("block") != F.col("partner"))
        .select(tile.alias("tile"), "node", "label")
    )


def _compare(
    tiles: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each ``tile`` and return edges between matching labels as ``source`` and ``target``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        edges = (
            (tile, *edge)
            for tile, members in itertools.groupby(rows, itemgetter(0))
            for edge in resemblance.links(member[1:] for member in members)
        )
        return (
            np.transpose(edge_batch)
            for edge_batch in itertools.batched(edges, _LINKS_PER_BATCH)
        )

    tile_texts = lookup_join(tiles, texts, "node", "inner").select(
        "tile", "label", F.col("text").cast("binary")
    )
    partitioned = tile_texts.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        partitioned, find_edges, "tile bigint, source bigint, target bigint"
    )
