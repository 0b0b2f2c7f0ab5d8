"""End-to-end tests for the CLI."""

import pyarrow.parquet as pq
import pytest

from tests.support.sheets import MALFORMED_ROWS, SHEET_ROWS, make_sheet_df
from tests.support.workbooks import (
    REQUIRED_HEADERS,
    read_reference_sheet,
    make_workbook,
)
from vouchbook.catalog import QUERIES
from vouchbook.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def values(path, column):
    return pq.read_table(path)[column].to_pylist()


def write_workbook_file(path, rows, headers=("referral_id", *REQUIRED_HEADERS)):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(make_workbook([headers, *rows]))


@pytest.fixture
def table(spark, tmp_path):
    pq.write_table(
        make_sheet_df(spark, SHEET_ROWS + MALFORMED_ROWS).toArrow(),
        tmp_path / "referrals.parquet",
    )
    return tmp_path / "referrals.parquet"


def test_report_writes_all_outputs(tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "report"
    write_workbook_file(input_dir / "a.xlsx", SHEET_ROWS[:6] + MALFORMED_ROWS)
    write_workbook_file(
        input_dir / "b.xlsx",
        [row[::-1] for row in SHEET_ROWS[6:]],
        [*REQUIRED_HEADERS[::-1], "referral_id"],
    )
    write_workbook_file(
        input_dir / "c.xlsx",
        SHEET_ROWS,
        ["referral_id", "nombre", *REQUIRED_HEADERS[1:]],
    )

    assert (
        run(
            "report",
            input_dir,
            output_dir,
            "--status",
            "activa",
            "--status",
            "<missing>",
            "--count",
            1,
        )
        == 0
    )
    assert values(output_dir / "ranking", REQUIRED_HEADERS[0]) == [
        "Beto",
        "Eli",
        "ana",
        "Íñigo",
    ]
    assert sorted(values(output_dir / "referral_counts", "cuenta")) == [1, 3]
    assert values(output_dir / "unusable_files", "missing_headers") == [
        REQUIRED_HEADERS[:1]
    ]
    quarantined_rows = zip(
        *(
            values(output_dir / "quarantine", column)
            for column in ("file_name", "sheet_row", "quarantine_reason")
        )
    )
    assert sorted(quarantined_rows) == [
        ("a.xlsx", 8, "malformed date in created_referido"),
        ("a.xlsx", 9, "malformed date in instalaciones_tiempo_kustomer"),
    ]
    assert "prueba" in values(output_dir / "facet_values", "facet_value")
    assert [
        str(timestamp) for timestamp in values(output_dir / "date_bounds", "max_date")
    ] == ["2023-03-01 18:00:00"]
    assert (
        sum(
            len(read_reference_sheet(path.read_bytes()).rows)
            for path in output_dir.glob("detail/*.xlsx")
        )
        == 8
    )


def test_report_fails_when_all_dates_are_missing(tmp_path, capsys):
    write_workbook_file(tmp_path / "inbox" / "a.xlsx", SHEET_ROWS[9:10])
    assert run("report", tmp_path / "inbox", tmp_path / "report") == 1
    assert "dates are not valid" in capsys.readouterr().err


def test_rank(table, tmp_path, capsys):
    assert (
        run(
            "rank",
            table,
            tmp_path / "out",
            "--start",
            "2023-01-01",
            "--end",
            "2023-01-31",
            "--whole-end-day",
        )
        == 0
    )
    assert values(tmp_path / "out" / "ranking", "cuenta") == [3, 2]
    assert run("rank", table, tmp_path / "strict", "--strict") == 1
    assert "malformed date" in capsys.readouterr().err


def test_export_can_be_ingested(table, tmp_path):
    assert run("export", table, tmp_path / "export", "--install", "si") == 0
    assert run("ledger", tmp_path / "export") == 0
    assert run("ingest", tmp_path / "export", tmp_path / "store") == 0
    (load_log_path,) = tmp_path.glob("store/*/*=load_log")
    assert values(load_log_path, "n_stored") == [4]
    assert run("compact", tmp_path / "store", "--rows-per-file", 1) == 0
    assert len(list(tmp_path.glob("store/*compaction*/*=referrals/*/*.parquet"))) == 4
    assert (
        run("downloads", tmp_path / "export", tmp_path / "out", "--end", "2023-01-31")
        == 0
    )
    assert [
        len(read_reference_sheet(path.read_bytes()).rows)
        for path in tmp_path.glob("out/downloads/*/*.xlsx")
    ] == [2]


def test_query_and_list(table, tmp_path, capsys):
    assert (
        run("query", "validate_dates", table.parent, "--output", tmp_path / "out") == 0
    )
    assert values(tmp_path / "out", "n_malformed") == [2]
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
