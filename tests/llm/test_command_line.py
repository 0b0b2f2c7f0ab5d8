import pyarrow.parquet as pq

from tests.llm.corpus import documents, generate_text, write_tables
from vouchbook.llm.__main__ import main


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=documents(spark, [generate_text(0, 30), "too short"])
    )
    main(["quality_verdicts", data_dir, str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out").sort_by("doc_id")["kept"].to_pylist() == [
        True,
        False,
    ]
