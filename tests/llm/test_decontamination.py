"""Tests for benchmark decontamination. The benchmark items and answers defined here are synthetic."""

import re
from dataclasses import replace
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    check_and_collect_by_text,
)
from tests.support.sheets import make_dataframe
from vouchbook.llm import queries
from vouchbook.llm.decontamination import common_subsequence_weights, find_leaks
from vouchbook.llm.latent_space import (
    fit_latent_space,
    hashes_to_term_ids,
    normalize_rows,
)
from vouchbook.llm.passage_search import IvfIndex
from vouchbook.llm.ragged import counts_to_group_ids
from vouchbook.llm.words import split_normalized_words


def make_benchmark(spark, texts):
    return make_dataframe(
        spark, enumerate(texts), "item_id bigint, text string"
    ).coalesce(1)


def collect_leaked_item_ids(leaks_df):
    return [
        [leak.item_id for leak in leaks]
        for leaks in collect_by_doc_id(leaks_df, "leaks")
    ]


def find_reference_leaks(texts, items, space):
    """Return all (doc_id, item_id) pairs that meet the default rule, by brute-force word comparison without vectors."""

    def get_ngrams(words, length):
        return {
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        }

    def compute_overlap(item, weights, text):
        current_row = [0.0] * (len(text) + 1)
        for item_word, weight in zip(item, weights):
            previous_row, current_row = current_row, [0.0]
            for i, text_word in enumerate(text):
                current_row.append(
                    max(
                        current_row[-1],
                        previous_row[i + 1],
                        previous_row[i] + weight * (item_word == text_word),
                    )
                )
        return current_row[-1] / sum(weights)

    leaks = set()
    for item_id, item in enumerate(items):
        weights, item = (
            space.idf[
                hashes_to_term_ids(split_normalized_words(pa.array([item])).hashes())
            ].tolist(),
            item.split(),
        )
        for doc_id, text in enumerate(map(str.split, texts)):
            text_words = set(text)
            is_candidate = sum(
                weight for word, weight in zip(item, weights) if word in text_words
            ) >= 0.4 * sum(weights)
            min_overlap = (
                0.4 if is_candidate and tuple(item[-5:]) in get_ngrams(text, 5) else 0.6
            )
            if (
                get_ngrams(item, 10) & get_ngrams(text, 10)
                or is_candidate
                and compute_overlap(item, weights, text) >= min_overlap
            ):
                leaks.add((doc_id, item_id))
    return leaks


def find_actual_and_expected_leaks(spark, texts, items):
    docs = documents(spark, texts)
    benchmark_df = make_benchmark(spark, items)
    space = fit_latent_space([docs, benchmark_df])
    leaked_ids = collect_leaked_item_ids(find_leaks(docs, benchmark_df, space=space))
    return {
        (doc_id, item_id)
        for doc_id, item_ids in enumerate(leaked_ids)
        for item_id in item_ids
    }, find_reference_leaks(texts, items, space)


def test_query_flags_exactly_the_documents_that_quote_an_item(
    spark, corpus_dir, corpus_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        row["item_id"]: normalize(row["text"])
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    }
    expected = [
        [item_id for item_id in sorted(items) if items[item_id] in text]
        for text in map(normalize, corpus_texts.values())
    ]
    assert sum(map(bool, expected)) > 20
    assert (
        collect_leaked_item_ids(queries.benchmark_leaks(spark, corpus_dir)) == expected
    )


def test_paraphrase_retrieval_has_high_recall_against_brute_force(spark):
    rng = Random(1)
    items = [generate_text(seed, rng.randint(15, 90)) for seed in range(200)]

    def paraphrase(item):
        return " ".join(
            rng.choice([word] * 10 + ["", f"{word} indeed", "thing"])
            for word in item.split()
        )

    texts = [
        f"{generate_text(1_000 + n, n % 40)} {paraphrase(items[n])} {generate_text(2_000 + n, 20)}"
        for n in range(100)
    ]
    actual, expected = find_actual_and_expected_leaks(
        spark, texts + [generate_text(3_000 + n, 100) for n in range(30)], items
    )
    assert len(expected) >= 95 and actual <= expected <= {(n, n) for n in range(100)}
    assert len(actual) >= 0.97 * len(expected)


def test_cosine_filter_retains_all_excerpts_and_paraphrases(spark):
    items = [generate_text(seed, 30 + seed % 35).split() for seed in range(120)]
    excerpts = [item[n % 15 :][: 10 + n % 4] for n, item in enumerate(items[:60])]
    without_middle = [item[:9] + item[-9:] for item in items[60:90]]
    paraphrases = [
        [word if i % 4 else "thing" for i, word in enumerate(item)]
        for item in items[90:]
    ]
    quotes = map(" ".join, excerpts + without_middle + paraphrases)
    texts = [
        f"{generate_text(1_000 + n, n)} {quote} {generate_text(2_000 + n, 40)}"
        for n, quote in enumerate(quotes)
    ]
    actual, expected = find_actual_and_expected_leaks(
        spark, texts, list(map(" ".join, items))
    )
    assert {(n, n) for n in range(60)} < actual == expected and len(expected) > 95


def test_zeroed_singular_vectors_yield_no_leaks(spark):
    docs = documents(spark, [generate_text(1, 30), generate_text(1, 10)])
    benchmark_df = make_benchmark(spark, [generate_text(1, 30)])
    space = fit_latent_space([docs, benchmark_df])
    assert collect_leaked_item_ids(find_leaks(docs, benchmark_df, space=space)) == [
        [0],
        [0],
    ]
    assert collect_leaked_item_ids(
        find_leaks(
            docs,
            benchmark_df,
            space=replace(space, term_vectors=0 * space.term_vectors),
        )
    ) == [[], []]


def test_probing_one_cluster_finds_all_identical_vectors():
    vectors = normalize_rows(
        np.random.default_rng(0).normal(size=(3_000, 8)).astype(np.float32)
    )
    matches = IvfIndex(vectors, np.arange(3_000)).close_pairs(3 * vectors, 0.9995)
    pairs = {
        pair for rows, labels in matches for pair in zip(rows.tolist(), labels.tolist())
    }
    assert pairs == set(map(tuple, np.argwhere(vectors @ vectors.T > 0.9995).tolist()))


def test_multi_block_benchmark_gives_same_leaks_without_materializing_text(
    spark, monkeypatch
):
    items = [generate_text(seed, 30) for seed in range(12)]
    docs = documents(
        spark, [*items[:4], " ".join(items), generate_text(99, 50), None] * 2
    )
    benchmark_df = make_benchmark(spark, items)
    expected = collect_by_doc_id(find_leaks(docs, benchmark_df), "leaks")
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (written_dfs.append(self._df), original_write(self, path)),
    )
    assert (
        collect_by_doc_id(find_leaks(docs, benchmark_df, block_bytes=800), "leaks")
        == expected
        and len(expected[4]) == 12
    )
    assert len(written_dfs) > 3 and not any(
        "text" in df.columns for df in written_dfs[1:]
    )


def test_loose_paraphrase_is_flagged_only_with_its_answer(spark):
    question = [f"q{i}" for i in range(20)]
    paraphrase = " ".join(question[:6] + question[7:12])
    reversed_question = " ".join(reversed(question))
    texts = [
        f"{paraphrase}: Forty-Two",
        f"{paraphrase} seven",
        f"{reversed_question} forty two",
        " ".join(question[11:]) + " x",
    ]
    rows = [
        (7, " ".join(question), "forty two"),
        (8, "q10 q11 seven", None),
        (9, generate_text(5, 30), None),
    ]
    benchmark_df = make_dataframe(
        spark, rows * 2, "item_id bigint, text string, answer string"
    )
    docs = documents(
        spark,
        [
            *texts,
            texts[3],
            generate_text(5, 30).upper(),
            *(generate_text(seed, 80) for seed in range(10, 40)),
        ],
    )
    leaks_by_doc = collect_by_doc_id(
        find_leaks(docs, benchmark_df, block_bytes=150), "leaks"
    )
    assert [
        [(leak.item_id, leak.answer_found) for leak in leaks]
        for leaks in leaks_by_doc[:6]
    ] == [
        [(7, True)],
        [],
        [],
        [],
        [],
        [(9, True)],
    ]
    assert 0.4 < leaks_by_doc[0][0].overlap < 0.6 and not any(leaks_by_doc[6:])


def test_ten_word_excerpt_is_flagged_despite_low_overlap(spark):
    item = [f"q{i}" for i in range(40)]
    docs = documents(
        spark, [f"{generate_text(n, 30)} {' '.join(item[5 : 5 + n])}" for n in (9, 10)]
    )
    nine_word_leaks, (ten_word_leak,) = collect_by_doc_id(
        find_leaks(docs, make_benchmark(spark, [" ".join(item)])), "leaks"
    )
    assert nine_word_leaks == [] and ten_word_leak.overlap < 0.4


def test_excerpt_is_flagged_from_any_offset_in_long_item(spark):
    item = [f"q{i}" for i in range(150)]
    docs = documents(
        spark,
        [
            f"{generate_text(n, 30)} {' '.join(item[n : n + 10])} {generate_text(-n, 30)}"
            for n in range(142)
        ],
    )
    assert collect_leaked_item_ids(
        find_leaks(docs, make_benchmark(spark, [" ".join(item)]))
    ) == [[0]] * 141 + [[]]


def test_answer_and_cjk_characters_count_toward_item_length(spark):
    answer = generate_text(1, 12)
    cjk_text = "北の港にある古い灯台を建てたのは誰ですか"
    rows = [
        (0, "Who built it?", answer),
        (1, f"{cjk_text}。", None),
        (2, "灯台", None),
        (3, "Who built", "it"),
    ]
    texts = [
        f"{generate_text(2, 30)} Who built it? {answer}",
        f"Who built it? {generate_text(3, 30)}",
        f"a b さて{cjk_text}と聞く",
    ]
    benchmark_df = make_dataframe(
        spark, rows, "item_id bigint, text string, answer string"
    )
    leaks_df = find_leaks(documents(spark, [*texts, cjk_text, None]), benchmark_df)
    assert collect_leaked_item_ids(leaks_df) == [[0], [], [1], [1], []]


@pytest.mark.parametrize("sizes", [range(6, 13), range(3, 6)])
def test_short_items_are_found_at_any_window_offset(spark, sizes):
    items = [
        " ".join(f"item{n}word{i}" for i in range(sizes[n % len(sizes)]))
        for n in range(20)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(n, n)} {item} {generate_text(-n, 40)}"
            for n, item in enumerate(items, 10)
        ],
    )
    assert collect_leaked_item_ids(find_leaks(docs, make_benchmark(spark, items))) == [
        [item_id] for item_id in range(20)
    ]


def test_chance_matches_are_filtered_by_term_rarity_not_length(spark, caplog):
    items = [
        "canary26b5c67b86e9a1f04d3c8e7a5",
        "the bakeli of monura seti",
        "the of and to the of",
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(n, 3_000)} {item} {generate_text(-n, 40)}"
            for n, item in enumerate(items, 1)
        ],
    )
    assert collect_leaked_item_ids(find_leaks(docs, make_benchmark(spark, items))) == [
        [0],
        [1],
        [],
    ]
    assert "too common to be told from chance: [2]" in caplog.text


def test_randomized_svd_approximates_exact_svd(spark):
    rng = Random(2)
    texts = [
        " ".join(f"t{topic % 6}w{rng.randrange(12)}" for _ in range(32))
        for topic in range(120)
    ]
    space = fit_latent_space([documents(spark, texts)], rank=6)
    words = split_normalized_words(pa.array(texts))
    counts = np.zeros((len(texts), len(space.idf)))
    np.add.at(
        counts,
        (counts_to_group_ids(words.counts), hashes_to_term_ids(words.hashes())),
        1,
    )
    np.testing.assert_allclose(
        space.idf, np.log(122 / (np.count_nonzero(counts, axis=0) + 1)) ** 2, rtol=1e-5
    )
    tfidf = normalize_rows(counts * space.idf)
    components = space.term_vectors / space.idf[:, None]
    np.testing.assert_allclose(components.T @ components, np.eye(6), atol=1e-4)
    assert ((tfidf @ components) ** 2).sum() > 0.85 * np.linalg.eigvalsh(
        tfidf @ tfidf.T
    )[-6:].sum()


def test_subsequence_weights_match_the_recursive_definition():
    @cache
    def compute_lcs_weight(query, span):
        if not query or not span:
            return 0
        aligned_weight = (query[0] == span[0]) * query[0] + compute_lcs_weight(
            query[1:], span[1:]
        )
        return max(
            compute_lcs_weight(query[1:], span),
            compute_lcs_weight(query, span[1:]),
            aligned_weight,
        )

    words, spans = (
        np.random.default_rng(n_rows).integers(1, 6, (n_rows, 50)) for n_rows in (7, 12)
    )
    expected = [
        compute_lcs_weight(tuple(query), tuple(span))
        for query, span in zip(words.T, spans.T, strict=True)
    ]
    assert (
        common_subsequence_weights(words, words.astype(float), spans).tolist()
        == expected
    )


def test_handles_edge_cases_and_finds_item_at_end_of_long_text(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-20:])
    results = check_and_collect_by_text(
        find_leaks(odd_docs, make_benchmark(spark, [None, "", "x", suffix])),
        "contaminated",
        "leaks",
    )
    contaminated, (leak,) = results.pop(EDGE_CASE_TEXTS[-1])
    assert contaminated and leak[:3] == (3, 1.0, True) and leak.near_word > 24_900
    assert all(result == (False, []) for result in results.values())


def test_empty_inputs_yield_no_leaks(spark, no_docs):
    assert collect_by_doc_id(
        find_leaks(
            documents(spark, [generate_text(0, 50), None]), make_benchmark(spark, [])
        ),
        "leaks",
    ) == [[], []]
    assert find_leaks(no_docs, make_benchmark(spark, [])).collect() == []
