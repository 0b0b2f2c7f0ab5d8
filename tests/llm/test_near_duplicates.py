from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_query_matches_its_sql,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tests.support.sheets import make_dataframe
from vouchbook.llm import near_duplicates
from vouchbook.llm.minhash import SimilarityConfig, circulant_signatures
from vouchbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def run(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def find_reference_groups(texts):
    words_per_doc = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in words_per_doc
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if groups[a] != groups[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return groups


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of every tile in each comparison round."""
    sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(tiles, *args):
        sizes.append([size for _, size in tiles.groupBy("tile").count().collect()])
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return sizes


def test_query_matches_its_sql(spark, corpus_dir):
    assert_query_matches_its_sql(spark, "duplicate_groups", corpus_dir)


def test_signature_and_band_collision_rates_match_theory():
    config = SimilarityConfig()
    texts = pa.array(
        [run(1_000 * pair + shift, 74) for pair in range(400) for shift in (0, 10)]
    )
    hashes, offsets = config.shingles(texts)
    signatures = circulant_signatures(hashes, offsets[:-1], 240)
    assert (signatures[:, ::2] == signatures[:, 1::2]).mean() == pytest.approx(
        0.75, abs=0.005
    )
    buckets = np.array(config.sketch(texts)[2].to_pylist())
    shared_bands = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert shared_bands.mean() == pytest.approx(48 * 0.75**5, rel=0.05)
    assert shared_bands.var() == pytest.approx(48 * 0.75**5 * (1 - 0.75**5), rel=0.25)


def test_finds_all_matches_in_large_buckets_without_a_cluster_centre(spark, tile_sizes):
    rng = Random(3)

    def make_variant(number):
        words = run(0, 90).split()
        for i in rng.sample(range(0, 90, 6), rng.randint(2, 5)):
            words[i] = f"x{number % 2}"
        return " ".join(words)

    chain = [run(1_000 + 8 * step, 74) for step in range(12)]
    threshold_cases = [run(2_000, 74), run(2_010, 74), run(3_000, 74), run(3_010, 75)]
    texts = [
        *map(make_variant, range(150)),
        *chain,
        *threshold_cases,
        "a b",
        "A\tB",
        "b a",
    ]
    rng.shuffle(texts)
    expected = find_reference_groups(texts)
    assert 10 < len(set(expected)) < 130
    assert (
        collect_by_doc_id(
            near_duplicate_groups(documents(spark, texts), tile_shingles=8_000),
            "component_id",
        )
        == expected
    )
    assert 0 < max(tile_sizes[1]) < 35


def test_large_groups_and_common_passages_avoid_pairwise_comparison(spark, tile_sizes):
    exact_copies = [generate_text(0, 60)] * 500
    near_copies = [f"{generate_text(1, 60)} {number}" for number in range(500)]
    shared_passage_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, 30)}" for seed in range(10, 510)
    ]
    groups = near_duplicate_groups(
        documents(spark, exact_copies + near_copies + shared_passage_texts)
    )
    assert collect_by_doc_id(groups, "component_id") == [0] * 500 + [500] * 500 + list(
        range(1_000, 1_500)
    )
    assert len(tile_sizes[0]) <= 1_000 and sum(tile_sizes[1]) == 0


def test_blank_texts_are_singletons_and_rows_sharing_an_id_are_merged(spark):
    rows = [(1, None), (2, None), (3, " "), (4, "É"), (5, "é"), (None, "one")]
    rows += [(6, "one"), (9, "one"), (9, run(0, 7)), (8, run(0, 7))]
    groups = near_duplicate_groups(
        make_dataframe(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    )
    singletons = [
        (doc_id, size, doc_id, True, 1)
        for doc_id, size in [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1)]
    ]
    assert_same_rows(groups, [*singletons, (8, 3, 6, False, 1), (9, 3, 6, False, 2)])


def test_keeps_one_edge_case_row_per_group(odd_docs):
    reordered_df = odd_docs.select(
        *(F.col(f"`{name}`") for name in reversed(odd_docs.columns))
    )
    expected = [
        (*["mine"] * len(CONFLICTING_COLUMNS), *row[::-1])
        for row in set(EDGE_CASE_ROWS)
        if row[0] != 2**63 - 1
    ]
    assert_same_rows(drop_near_duplicates(reordered_df), expected)


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
