"""Small test corpora. All texts are synthetic, including the edge cases and those that look malformed."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.sheets import make_dataframe
from vouchbook.llm import queries

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Statistics",
    "label",
    "page",
    "line",
    "site",
    "node",
    "count",
    "kept",
    "N_WORDS",
    "n_tokens",
    "secrets",
    "leaks",
    "chunk",
    "piece_ids",
    "row",
    "_fields0",
    "_page0",
    "_loss0",
    "_leaks0",
    "_lookup__page1_0",
    "a.b",
)

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zu",
    "ño",
    "dé",
    "gar",
    "pel",
    "wis",
]
_WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate one line of synthetic text in which about a third of the words are stop words."""
    rng = Random(seed)
    return " ".join(
        rng.choice(rng.choice([["the", "of", "and", "to"], _WORDS, _WORDS]))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00 nul\x00",
    "ΟΔΟΣ İstanbul ſ \N{KELVIN SIGN} ß e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE}n \N{GLOWING STAR}",
    "no\N{NO-BREAK SPACE}break\x85next line\x1funit 日本語の文章。",
    "  two  spaces\r\nand a return\n\n",
    "It's <|endoftext|> ~ 12345 <s> </s> <0x41> ~",
    "z" * 3_000,
    generate_text(-1, 25_000),
]
# Covers nulls in every column, the same text under two ids, and a duplicate row.
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, f"site {doc_id % 3}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (-(2**63), generate_text(-2, 40), None),
    (2**63 - 1, generate_text(-2, 40), "site 1"),
    *[(77, generate_text(-3, 40), "site 2")] * 2,
    (None, generate_text(-4, 40), "site 0"),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], sites: int = 1
) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0, assigning texts round-robin to ``sites`` sources."""
    return make_dataframe(
        spark,
        [(n, text, f"site {n % sites}") for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    ).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return (
        make_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def check_and_collect_by_text(
    result_df: DataFrame, *added_columns: str
) -> dict[str | None, tuple]:
    """Return the values that an operator added to ``make_edge_case_documents``, keyed by text.

    Also assert that all input rows and columns are preserved and that duplicate texts get identical values.
    """
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", "source", *passthrough_columns, *added_columns]
    )
    rows = result_df.collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.source) for row in rows], EDGE_CASE_ROWS
    )
    assert {row[name] for row in rows for name in passthrough_columns} == {"mine"}
    values_by_text = {
        row.text: tuple(row[name] for name in added_columns) for row in rows
    }
    assert_same_rows(
        [tuple(row[name] for name in added_columns) for row in rows],
        [values_by_text[row.text] for row in rows],
    )
    return values_by_text


def write_tables(folder: Path, **tables: DataFrame | pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(
            table if isinstance(table, pa.Table) else table.toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def assert_query_matches_its_sql(
    spark: SparkSession, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            Path(queries.__file__).with_name(f"{query_name}.sql").read_text()
        )
        actual = getattr(queries, query_name)(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
