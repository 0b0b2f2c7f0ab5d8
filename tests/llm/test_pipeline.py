"""Test the five stages end to end on a corpus with injected cases, and individually on edge-case rows."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tests.support.sheets import make_dataframe
from vouchbook.llm import queries

EXTRA_COLUMNS = dict.fromkeys(set(CONFLICTING_COLUMNS) - {"piece_ids"}, "mine")
BENCHMARK_ITEM = generate_text(900, 25)
STAGES = dict(corpus_pipeline.STAGES)


def generate_article(seed):
    return "\n".join(generate_text(1_000 * seed + line, 50) for line in range(8))


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        docs = make_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
        docs = docs.withColumns(
            {name: F.lit(value) for name, value in EXTRA_COLUMNS.items()}
        )
        benchmark_df = make_dataframe(
            spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
        )
        result = corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=docs, benchmark=benchmark_df)
        )
        assert result.dtypes == [
            *docs.dtypes,
            ("piece_ids", "array<int>"),
            ("n_pieces", "bigint"),
        ]
        return result.collect()

    return run_pipeline


def test_pipeline_applies_every_stage_and_retains_clean_documents(run):
    clean_rows = [
        (100 + n, generate_text(n, 100), "shop" if n < 6 else f"blog {n}")
        for n in range(16)
    ]
    rows_with_boilerplate = [
        (n, f"{'Home | Cart' if site == 'shop' else 'Share this'}\n{text}", site)
        for n, text, site in clean_rows
    ]
    rows_to_drop = [
        (200, "too short", "shop"),
        (201, "buy now " * 50, "shop"),
        (202, generate_text(7, 100).replace("the ", "The  "), "mirror"),
        (203, generate_text(8, 100) + " with a postscript", "mirror"),
        (
            204,
            f"{generate_text(50, 70)} {BENCHMARK_ITEM} {generate_text(51, 70)}",
            "forum",
        ),
    ]
    retained_rows = clean_rows + [
        row for row in set(EDGE_CASE_ROWS) if row[0] in (10, 77, -(2**63), None)
    ]
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (
            *row,
            len(row[1]),
            *EXTRA_COLUMNS.values(),
            ids := tokenizer.encode(row[1]),
            len(ids),
        )
        for row in retained_rows
    ]
    assert_same_rows(
        run(rows_with_boilerplate + rows_to_drop + EDGE_CASE_ROWS), expected
    )


def test_keeps_one_intact_article_per_near_duplicate_group(run):
    """Five copies share a host, and ten are spread across ten sites. Each has a unique footer."""
    same_host_article = generate_article(1)
    mirrored_article = generate_article(2)
    rows = [(n, f"{same_host_article}\nvisitor {n}", "host") for n in range(5)] + [
        (5, f"{same_host_article}\n{same_host_article}", "host")
    ]
    rows += [
        (n, f"{mirrored_article}\nvisitor {n}", f"site {n}") for n in range(10, 20)
    ]
    rows += [
        (n, f"{generate_text(n, 15)}\nsix words of the shop template", "shop")
        for n in range(20, 26)
    ]
    assert sorted(row.text.rpartition("\nvisitor")[0] for row in run(rows)) == sorted(
        [same_host_article, mirrored_article]
    )


@pytest.mark.parametrize(("stage", "sites"), [("quality_rules", 1), ("line_dedup", 12)])
def test_keeps_one_copy_of_each_article_sharing_a_large_template(spark, stage, sites):
    articles = [generate_text(1, 30), generate_text(2, 30)]
    texts = [
        f"{generate_article(3)}\n{article}\nvisitor {n}"
        for article in articles
        for n in range(12)
    ]
    retained_rows = STAGES[stage](spark, documents(spark, texts, sites), "").collect()
    assert sorted(row.text.split("\n")[-2] for row in retained_rows) == sorted(articles)


@pytest.mark.parametrize("stage", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, tmp_path, stage
):
    data_dir = write_tables(
        tmp_path,
        benchmark=make_dataframe(
            spark, [(0, generate_text(-3, 40))], "item_id bigint, text string"
        ),
    )
    docs = odd_docs.withColumns(
        dict.fromkeys(["n_pieces", "contaminated", "n_lines_removed"], F.lit("mine"))
    )
    expected = {
        "quality_rules": [
            row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 20
        ],
        "near_dedup": set(EDGE_CASE_ROWS)
        - {(2**63 - 1, generate_text(-2, 40), "site 1")},
        "decontamination": [row for row in EDGE_CASE_ROWS if row[0] != 77],
    }
    result = STAGES[stage](spark, docs, data_dir)
    added_columns = ("piece_ids", "n_pieces") * (stage == "sentencepiece")
    assert (
        sorted(result.columns) == sorted(docs.columns)
        and result.drop(*added_columns).dtypes == docs.drop(*added_columns).dtypes
    )
    rows = result.collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.source) for row in rows],
        expected.get(stage, EDGE_CASE_ROWS),
    )
    assert {
        row[name]
        for row in rows
        for name in docs.columns[3:]
        if name not in added_columns
    } == {"mine"}
    assert not added_columns or all(
        row.n_pieces == len(row.piece_ids) and bool(row.n_pieces) == bool(row.text)
        for row in rows
    )
    assert STAGES[stage](spark, docs.limit(0), data_dir).collect() == []


def test_near_dedup_keeps_longest_row_per_id(spark):
    rows = [
        (1, generate_text(1, 30), "a"),
        (1, generate_text(1, 31), "c"),
        (1, generate_text(1, 31), "b"),
        (1, None, "a"),
    ]
    assert STAGES["near_dedup"](
        spark, make_dataframe(spark, rows, DOCUMENT_SCHEMA), ""
    ).collect() == [rows[2]]


def test_empty_input(run):
    assert run([]) == []
