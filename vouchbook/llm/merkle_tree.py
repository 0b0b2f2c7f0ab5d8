"""Merkle manifest of a dataset: a root hash covering all rows, stored as a table of parent-linked nodes.

Each group of rows, such as a language, has its own tree, and the groups' roots (*subroots*) are the leaves of a top
tree. Each level is built by hashing the hex strings of adjacent pairs below it. An unpaired last node is hashed alone.

As with transparency log tiles, only every Nth level is stored. A node's ``parent`` is its ancestor on the next stored
level, and its ``path`` holds the sibling hashes up to that ancestor. Building the tree and traversing it to the root
therefore take one shuffle per stored level instead of one per level.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchbook.functions.columns import column_named, prevent_inlining
from vouchbook.operators.skew import SLICE, range_partition_and_sort
from vouchbook.sources.files import Location
from vouchbook.sources.publishing import publishing
from vouchbook.workspace import materialize, materialize_with_metrics, new_scratch_path

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Each path entry holds either the left or the right sibling hash. Both are null for an unpaired last node.
PATH_TYPE = "array<struct<left: binary, right: binary>>"

_NODE_ID_TYPE = "struct<tree: bigint, level: int, position: bigint>"
_NODE_SCHEMA = (
    f"node {_NODE_ID_TYPE}, doc_id bigint, hash binary, n_leaves bigint, is_subroot boolean, "
    f"parent {_NODE_ID_TYPE}, parent_leaves bigint, path {PATH_TYPE}"
)
_BASE_NODE_COLUMNS = ("node", "doc_id", "hash", "n_leaves", "is_subroot")
_TOP_TREE_ID = -1
_METADATA_FILE = "_manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The node table, the columns hashed into each leaf, and the root's hash and id (None for an empty dataset)."""

    nodes: DataFrame
    columns: Sequence[str]
    root: str | None
    root_node: Sequence[int] | None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        """Read a manifest published by ``build_manifest``."""
        location = Location(spark, folder)
        nodes = spark.read.schema(_NODE_SCHEMA).parquet(
            str(location), recursiveFileLookup=True
        )
        return cls(nodes, **json.loads((location / _METADATA_FILE).read_text()))


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    *,
    columns: Sequence[str] = LEAF_COLUMNS,
    group_by: str = "lang",
    levels_per_link: int = 6,
) -> Manifest:
    """Build a manifest of all rows and publish it to ``folder``, which defaults to a new shared scratch path.

    Only hashes are shuffled, not row contents. Groups are sorted in ascending byte order, nulls first. Within a group,
    leaves are sorted by ``doc_id``, nulls first, then by hash; duplicate rows each get a leaf. Null and empty values
    hash differently, and long texts are hashed in full. Unlisted columns are not read, and an empty table produces a
    manifest with no nodes or root. ``levels_per_link`` does not affect hashes; set it to 1 to store every level.
    """
    if not 1 <= levels_per_link <= 12:
        raise ValueError(f"A link spans 1 to 12 levels, not {levels_per_link}.")
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "manifest")
    leaves = docs.select(
        column_named(group_by), F.col("doc_id").cast("bigint"), leaf_hash(columns)
    )
    with publishing() as publication:
        staging_dir = publication.stage(Location(spark, folder))
        part_paths = (str(staging_dir / f"nodes-{number}") for number in count())

        positioned, max_width = _assign_tree_positions(
            materialize(leaves.toDF("group", "doc_id", "hash")), "doc_id", "hash"
        )
        leaf_fields = {
            "node": node_id("tree", F.lit(0), "position"),
            "n_leaves": F.lit(1).cast("bigint"),
        }
        subroots = _build_tree_levels(
            positioned.withColumns(leaf_fields | {"is_subroot": F.lit(False)}),
            max_width,
            levels_per_link,
            part_paths,
        )

        positioned, n_groups = _assign_tree_positions(
            subroots.withColumns({"group": F.lit(0), "is_subroot": F.lit(True)}), "node"
        )
        root_df = _build_tree_levels(
            positioned.withColumn("tree", F.lit(_TOP_TREE_ID)),
            n_groups,
            levels_per_link,
            part_paths,
        )
        root = materialize(
            root_df.withColumn("path", F.array().cast(PATH_TYPE)), next(part_paths)
        ).first()
        metadata = {
            "columns": list(columns),
            "root": root and root.hash.hex(),
            "root_node": root and root.node,
        }
        (staging_dir / _METADATA_FILE).write_text(json.dumps(metadata))
    return Manifest.read(spark, folder)


def leaf_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of a row, encoding each value as ``<byte length>:<text>``, or ``-`` if it is null."""
    values = (column_named(name).cast("string") for name in columns)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.unhex(F.sha2(F.concat(*encoded), 256))


def combine_hashes(*hashes: Column) -> Column:
    """Return the SHA-256 of the concatenated hex-encoded hashes, skipping nulls."""
    return F.unhex(F.sha2(F.concat_ws("", *map(as_hex, hashes)), 256))


def as_hex(value: Column | str) -> Column:
    """Encode a hash as lowercase hex for display or further hashing. Tables store raw bytes, at half the size."""
    return F.lower(F.hex(value))


def node_id(tree: Column | str, level: Column, position: Column | str) -> Column:
    return F.struct(tree, level, position).cast(_NODE_ID_TYPE)


def _assign_tree_positions(df: DataFrame, *order_by: str) -> tuple[DataFrame, int]:
    """Add a ``tree`` id and ``width`` per ``group`` and a ``position`` per row. Also return the maximum width.

    Rows are evenly range-partitioned, so a skewed group spans many tasks and only per-partition counts are summed.
    """
    sorted_df = range_partition_and_sort(df, "group", *order_by).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    group_window = Window.partitionBy("group")
    preceding_rows = F.sum("size").over(group_window.orderBy(SLICE)) - F.col("size")
    runs = sorted_df.groupBy(SLICE, "group").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    runs, metrics = materialize_with_metrics(
        runs.select(
            F.struct(SLICE, "group").alias("run"),
            F.min("first").over(group_window).alias("tree"),
            F.sum("size").over(group_window).alias("width"),
            (preceding_rows - F.col("first")).alias("shift"),
        ),
        widest=F.max("width"),
    )
    joined = sorted_df.withColumn("run", F.struct(SLICE, "group")).join(runs, "run")
    return (
        joined.withColumn("position", F.col("serial") + F.col("shift")),
        metrics["widest"] or 0,
    )


def _build_tree_levels(
    nodes: DataFrame, max_width: int, levels_per_link: int, part_paths: Iterator[str]
) -> DataFrame:
    """Write successive levels until every tree is reduced to its root, and return the roots."""
    is_root, root_dfs = F.col("width") == 1, []
    for level in range(0, max(max_width - 1, 0).bit_length(), levels_per_link):
        root_dfs.append(nodes.where(is_root))
        linked = _link_to_parents(
            nodes.where(~is_root), level + levels_per_link, levels_per_link
        )
        nodes = (
            materialize(linked, next(part_paths))
            .where(F.col("above").isNotNull())
            .select("above.*")
        )
    return reduce(
        DataFrame.union, (df.select(*_BASE_NODE_COLUMNS) for df in (*root_dfs, nodes))
    )


def _link_to_parents(
    nodes: DataFrame, parent_level: int, levels_per_link: int
) -> DataFrame:
    """Add each node's parent and sibling path. The first child also carries the parent's row in ``above``."""
    tiles = nodes.groupBy(
        "tree", "width", F.shiftright("position", levels_per_link).alias("position")
    ).agg(
        F.sort_array(F.collect_list(F.struct("position", *_BASE_NODE_COLUMNS))).alias(
            "children"
        ),
        F.sum("n_leaves").alias("parent_leaves"),
    )
    height = F.least(F.length(F.bin(F.col("width") - 1)), F.lit(levels_per_link))
    levels = F.aggregate(
        F.sequence(F.lit(1), height),
        F.array(F.col("children.hash")).cast("array<array<binary>>"),
        lambda acc, _: F.array_append(acc, _hash_pairs(F.element_at(acc, -1))),
    )

    def get_siblings(step: Column) -> Column:
        level = F.col("levels")[step]
        index = F.call_function("shiftright", F.col("index"), step)
        left = F.when(index % 2 == 1, F.get(level, index - 1))
        right = F.when(index % 2 == 0, F.get(level, index + 1))
        return F.struct(left.alias("left"), right.alias("right"))

    parent_id = node_id("tree", F.lit(parent_level), "position")
    parent_row = F.struct(
        parent_id.alias("node"),
        F.lit(None).cast("bigint").alias("doc_id"),
        F.element_at("levels", -1)[0].alias("hash"),
        F.col("parent_leaves").alias("n_leaves"),
        F.lit(False).alias("is_subroot"),
        "tree",
        "position",
        (F.shiftright(F.col("width") - 1, levels_per_link) + 1).alias("width"),
    )
    tiles = tiles.withColumn("levels", prevent_inlining(levels))
    return tiles.select("*", F.posexplode("children").alias("index", "child")).select(
        *(F.col("child")[name].alias(name) for name in _BASE_NODE_COLUMNS),
        parent_id.alias("parent"),
        "parent_leaves",
        F.transform(F.sequence(F.lit(0), height - 1), get_siblings).alias("path"),
        F.when(F.col("index") == 0, parent_row).alias("above"),
    )


def _hash_pairs(level: Column) -> Column:
    left_indices = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
    return F.transform(
        left_indices, lambda i: combine_hashes(level[i], F.get(level, i + 1))
    )
