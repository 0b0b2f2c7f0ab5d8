import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    write_tables,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(test_data, tmp_path_factory) -> str:
    """Return a directory with 1,000 test documents, their labels and benchmark, and edge-case texts with null sources."""
    names = ("documents", "labels", "benchmark")
    tables = {
        name: pq.read_table(test_data / f"sf0.01/{name}.parquet") for name in names
    }
    edge_case_rows = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    tables["documents"] = pa.concat_tables(
        [
            tables["documents"],
            pa.Table.from_pylist(edge_case_rows, tables["documents"].schema),
        ]
    )
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    """Return the texts in ``corpus_dir``, keyed and ordered by ``doc_id``, with nulls replaced by empty strings."""
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}
