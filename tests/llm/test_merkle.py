"""Test Merkle manifests and proofs against a pure Python reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows
from tests.support.sheets import make_dataframe
from vouchbook.llm import queries
from vouchbook.llm.merkle_proofs import (
    check_proofs,
    proof_digest,
    reconcile,
    verify_rows,
)
from vouchbook.llm.merkle_tree import LEAF_COLUMNS, Manifest, build_manifest
from vouchbook.llm.selection import BROADCAST_IDS_SETTING

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
NO_BROADCAST_CONF = {
    BROADCAST_IDS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
MINIMAL_MANIFEST_OPTIONS = {"columns": ("doc_id", "text"), "group_by": "source"}


def sha256_hex(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(level):
    """Return the Merkle root and each leaf's proof path as (left, right) sibling lists per level."""
    paths, height = [[] for _ in level], 0
    while len(level) > 1:
        for leaf_index, path in enumerate(paths):
            index = leaf_index >> height
            path.append(
                (
                    level[index - index % 2 : index],
                    level[index + 1 : index - index % 2 + 2],
                )
            )
        level, height = [
            sha256_hex(*level[k : k + 2]) for k in range(0, len(level), 2)
        ], height + 1
    return level[0], paths


def expected_proofs(rows, transform=lambda row: row):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[2] is not None, (row[2] or "").encode(), row[0])
    ):
        groups[row[2]].append(row)
    trees = [
        build_reference_tree([reference_leaf_hash(row) for row in members])
        for members in groups.values()
    ]
    root, subroot_paths = build_reference_tree([subroot for subroot, _ in trees])
    for members, (subroot, paths), subroot_path in zip(
        groups.values(), trees, subroot_paths
    ):
        for row, path in zip(members, paths):
            node_hash = reference_leaf_hash(transform(row))
            for left, right in path + subroot_path:
                node_hash = sha256_hex(*left, node_hash, *right)
            proof = sha256_hex(
                *(
                    sibling
                    for left, right in path + subroot_path
                    for sibling in left + right
                )
            )
            yield row[0], reference_leaf_hash(
                row
            ), subroot, root, proof, node_hash, node_hash == root


def with_proof_digest(proofs_df):
    return proofs_df.withColumn("proof", proof_digest("proof")).drop("sides")


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("levels_per_link", "may_broadcast"), [(1, True), (2, False), (6, True)]
)
def test_proofs_match_reference_and_detect_tampered_rows(
    spark, configure, levels_per_link, may_broadcast
):
    configure({} if may_broadcast else NO_BROADCAST_CONF)
    sizes = {
        None: 3,
        "": 1,
        "en": 17,
        "Z": 2,
        "\N{FULLWIDTH TILDE}": 8,
        "\N{GLOWING STAR}": 5,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        ((7 * n) % 41 - 9, [None, "", "é"][n % 3], lang, n or None, f"tëxt {n}")
        for n, lang in enumerate(langs)
    ]

    def tamper(row):
        return (*row[:4], "made-up forgery") if row[0] % 4 == 0 else row

    manifest = build_manifest(
        make_dataframe(spark, rows, SCHEMA), levels_per_link=levels_per_link
    )
    proofs_df = verify_rows(
        make_dataframe(spark, list(map(tamper, rows)), SCHEMA), manifest
    )
    assert_same_rows(with_proof_digest(proofs_df), expected_proofs(rows, tamper))
    assert "UnionLoop" in proofs_df._jdf.queryExecution().executedPlan().toString()


def test_query_matches_reference_on_full_corpus_with_skewed_nodes(
    spark, configure, test_data
):
    configure(NO_BROADCAST_CONF)
    rows = (
        spark.read.parquet(str(test_data / "sf0.1/documents.parquet"))
        .select(*LEAF_COLUMNS)
        .collect()
    )
    assert_same_rows(
        queries.manifest_proofs(spark, str(test_data / "sf0.1")), expected_proofs(rows)
    )


def test_proof_is_verifiable_without_manifest(spark):
    docs = documents(spark, "abcdefg", sites=3)
    for row in verify_rows(
        docs, build_manifest(docs, **MINIMAL_MANIFEST_OPTIONS)
    ).collect():
        node_hash, siblings = row.leaf, iter(row.proof)
        for side in row.sides:
            node_hash = sha256_hex(
                next(siblings) if side == "L" else "",
                node_hash,
                next(siblings) if side == "R" else "",
            )
        assert node_hash == row.root


def test_exported_proofs_verify_against_root_and_forgeries_fail(spark):
    """The forgeries are synthetic test data."""
    docs = documents(spark, [None, "", "x" * 100_000, *"abcd"], sites=3)
    manifest = build_manifest(docs, **MINIMAL_MANIFEST_OPTIONS)
    exported_df = spark.createDataFrame(
        docs.join(verify_rows(docs, manifest), "doc_id").toArrow()
    )
    forgeries = [
        {"text": F.lit("forged")},
        {"sides": F.translate("sides", "LR", "RL")},
        {"sides": F.concat("sides", F.lit("\n"))},
        {"proof": F.array_append("proof", "0" * 64)},
        {"proof": F.transform("proof", lambda _: F.lit(None).cast("string"))},
        {"proof": F.lit(None).cast("array<string>")},
    ]

    def get_verified_flags(df, root=manifest.root):
        return [
            row.verified for row in check_proofs(df, root, manifest.columns).collect()
        ]

    assert_same_rows(
        check_proofs(exported_df.union(exported_df), manifest.root, manifest.columns),
        exported_df.collect() * 2,
    )
    assert (
        get_verified_flags(exported_df) == [True] * 7
        and get_verified_flags(exported_df, None) == [False] * 7
        and not get_verified_flags(exported_df.limit(0))
    )
    assert [
        get_verified_flags(exported_df.withColumns(forgery)) for forgery in forgeries
    ] == [[False] * 7] * len(forgeries)


def test_reconcile_detects_missing_added_duplicated_and_changed_rows(spark):
    def make_df(*rows):
        return make_dataframe(
            spark,
            [(doc_id, None, lang, None, text) for doc_id, lang, text in rows],
            SCHEMA,
        )

    unchanged = (1, "en", "a")
    source_duplicate = (2, "en", None)
    target_duplicate = (3, None, "c")
    manifest = build_manifest(
        make_df(
            unchanged,
            source_duplicate,
            source_duplicate,
            target_duplicate,
            (4, "alone", "d"),
            (5, "en", ""),
            (None, "en", "f"),
        )
    )
    target_df = make_df(
        unchanged,
        source_duplicate,
        target_duplicate,
        target_duplicate,
        (5, "en", None),
        (6, "en", "g"),
    )
    missing = (1, 0, "missing")
    unexpected = (0, 1, "unexpected")
    expected = {
        2: missing,
        3: unexpected,
        4: missing,
        5: (1, 1, "changed"),
        6: unexpected,
        None: missing,
    }
    assert_same_rows(
        reconcile(target_df, manifest),
        [(doc_id, *outcome) for doc_id, outcome in expected.items()],
    )
    assert sum(row.n_missing for row in reconcile(make_df(), manifest).collect()) == 7


def test_single_row_root_equals_leaf_hash(spark):
    rows = [(1, "a", "en", 0, "")]
    docs = make_dataframe(spark, rows, SCHEMA)
    assert_same_rows(
        with_proof_digest(verify_rows(docs, build_manifest(docs))),
        expected_proofs(rows),
    )


def test_stored_manifest_verifies_edge_case_rows_and_rejects_unknown_rows(
    spark, odd_docs, tmp_path
):
    built_manifest = build_manifest(
        odd_docs, str(tmp_path / "manifest"), **MINIMAL_MANIFEST_OPTIONS
    )
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    assert (
        manifest.root
        == built_manifest.root
        == build_manifest(odd_docs.repartition(5), **MINIMAL_MANIFEST_OPTIONS).root
    )
    assert manifest.nodes.where("parent IS NULL").first().n_leaves == len(
        EDGE_CASE_ROWS
    )
    assert reconcile(odd_docs, manifest).collect() == []

    unknown_df = make_dataframe(
        spark, [(500, "new"), (None, "new")], "doc_id bigint, text string"
    )
    proofs_df = verify_rows(
        odd_docs.unionByName(unknown_df, allowMissingColumns=True), manifest
    )
    expected = [(row[0], True, True) for row in EDGE_CASE_ROWS] + [
        (500, False, False),
        (None, False, False),
    ]
    assert_same_rows(
        proofs_df.select("doc_id", F.col("folded_root").isNotNull(), "verified"),
        expected,
    )


def test_empty_input(spark, no_docs):
    manifest = build_manifest(no_docs, **MINIMAL_MANIFEST_OPTIONS)
    assert manifest.root is None and verify_rows(no_docs, manifest).collect() == []
    assert_same_rows(
        verify_rows(documents(spark, ["x"]), manifest), [(0, *[None] * 6, False)]
    )
    assert_same_rows(
        reconcile(documents(spark, ["x"]), manifest), [(0, 0, 1, "unexpected")]
    )
