"""Tests for reading hand-built XLSX workbooks, including intentionally corrupt files."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows, collect_sorted_column
from tests.support.sheets import make_dataframe
from tests.support.upload_results import load_uploads, workbook_referral_report
from tests.support.workbooks import UPLOAD_SCHEMA, RawCell, make_workbook
from vouchbook import Selection, export_referrals, referral_detail, top_referrers
from vouchbook.sources.xlsx import Workbooks, read_uploads, read_workbooks, unpack
from vouchbook.sources.xlsx.reader import SOURCE_COLUMNS

SHARED_STRINGS = [
    "<t>plain</t>",
    "<r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>guide</t></rPh>",
]
CELL_CASES = {
    "shared": (RawCell('t="s"', "<v>0</v>"), ("string", "plain")),
    "rich": (RawCell('t="s"', "<v>1</v>"), ("string", "rich")),
    "padded": (" 007 ", ("string", " 007 ")),
    "escaped": ("a_x000D_b_x005F_x0041_", ("string", "a\rb_x0041_")),
    "boolean": (False, ("boolean", "false")),
    "text formula": (RawCell('t="str"', "<f>A1</f><v>kept</v>"), ("string", "kept")),
    "number formula": (RawCell("", "<f>1+1</f><v>2</v>"), ("bigint", "2")),
    "exponent": (RawCell("", "<v>9.99008184081E+11</v>"), ("bigint", "999008184081")),
    "long": (2**63 - 1, ("bigint", "9223372036854775807")),
    "huge": (1e22, ("double", "1" + "0" * 22)),
    "tiny": (RawCell("", "<v>1.4999999999999999E-7</v>"), ("double", "0.00000015")),
    "date": (
        RawCell('s="2"', "<v>44927</v>"),
        ("timestamp_ntz", "2023-01-01 00:00:00"),
    ),
    "time": (
        RawCell('s="1"', "<v>44957.4374999</v>"),
        ("timestamp_ntz", "2023-01-31 10:30:00"),
    ),
    "early date": (
        RawCell('s="1"', "<v>1</v>"),
        ("timestamp_ntz", "1900-01-01 00:00:00"),
    ),
    "iso date": (
        RawCell('t="d"', "<v>2023-01-31T10:30:00Z</v>"),
        ("timestamp_ntz", "2023-01-31 10:30:00"),
    ),
    "no date": (RawCell('s="3"', "<v>44927</v>"), ("bigint", "44927")),
    "impossible date": (RawCell('s="1"', "<v>1e12</v>"), None),
    "error": (RawCell('t="e"', "<v>#DIV/0!</v>"), None),
    "marker": ("N/A", None),
    "padded marker": ("N/A ", ("string", "N/A ")),
    "time alone": (
        RawCell('t="d"', "<v>10:30:00</v>"),
        ("timestamp_ntz", "1899-12-31 10:30:00"),
    ),
    "blank value": (RawCell("", "<v> </v>"), None),
    "no number": (RawCell("", "<v>1,5</v>"), None),
    "no such string": (RawCell('t="s"', "<v>99</v>"), None),
    "styled blank": (RawCell('s="1"'), None),
}
WORKBOOKS = {
    "cells": make_workbook(
        [list(CELL_CASES), [cell for cell, _ in CELL_CASES.values()]],
        shared=SHARED_STRINGS,
    ),
    "1904": make_workbook(
        [["day"], [RawCell('s="1"', "<v>43465</v>")]], from_1904=True
    ),
    "sparse": make_workbook(
        [["a", "b"], [None, 1], [], ["N/A"], ["", RawCell('s="1"'), ""]]
    ),
    "headers": make_workbook([["x", "x", None, "x.1", 7, "NA"], [None] * 6 + [1]]),
    "unaddressed": make_workbook(
        "<row><c><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>3</v></c></row>"
    ),
    "long": make_workbook([["n"], *([i] for i in range(9_000))]),
    "breaks late": make_workbook("<row><c><v>1</v></c></row>" * 9_000 + "<row><c"),
    "cut off": make_workbook([["a"], [1]])[:-40],
}


@pytest.fixture(scope="module")
def books(spark):
    uploads = [
        (i, name, datetime(2024, 1, 1), content)
        for i, (name, content) in enumerate(WORKBOOKS.items())
    ]
    return make_dataframe(spark, uploads, UPLOAD_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def sheets(books):
    rows = Workbooks.of(books).sheet_rows.collect()
    return {
        name: {row.sheet_row: row for row in rows if row.file_name == name}
        for name in WORKBOOKS
    }


@pytest.mark.parametrize("header", CELL_CASES)
def test_parses_cell_type_and_value(sheets, header):
    assert sheets["cells"][2].cells.get(header) == CELL_CASES[header][1]


def test_supports_1904_date_system(sheets):
    assert sheets["1904"][2].cells["day"].value == "2023-01-01 00:00:00"


def test_drops_only_trailing_empty_rows(sheets):
    cells = {row_number: row.cells for row_number, row in sheets["sparse"].items()}
    assert cells == {1: {}, 2: {"b": ("bigint", "1")}, 3: {}, 4: {}}
    assert sheets["sparse"][1].headers == ["a", "b"]


def test_blank_and_duplicate_headers_get_unique_names(sheets):
    assert sheets["headers"][1].headers == [
        "x",
        "x.2",
        "Unnamed: 2",
        "x.1",
        "7",
        "NA",
        "Unnamed: 6",
    ]


def test_reads_cells_without_references(sheets):
    assert sheets["unaddressed"][2].cells == {"2": ("bigint", "3")}


def test_reads_all_rows_of_long_sheet(sheets):
    assert [int(sheets["long"][i + 2].cells["n"].value) for i in range(9_000)] == list(
        range(9_000)
    )


@pytest.mark.parametrize("name", ["breaks late", "cut off"])
def test_corrupt_file_yields_error_and_no_data_rows(sheets, name):
    assert list(sheets[name]) == [1] and sheets[name][1].error


@pytest.mark.parametrize("wanted", [None, {"b", "n", "x.2", "Unnamed: 6"}, ()])
def test_exceeding_buffer_limit_does_not_change_results(books, monkeypatch, wanted):
    buffered_rows = Workbooks.of(books, wanted).sheet_rows.collect()
    monkeypatch.setattr(unpack, "_HELD_BYTES", 0)
    assert Workbooks.of(books, wanted).sheet_rows.collect() == buffered_rows


def test_task_memory_is_bounded_for_large_sheet(books, monkeypatch):
    """Every row references the same long shared string, so a small file expands to 40 MB of cell data."""
    monkeypatch.setattr(unpack, "_HELD_BYTES", 2**21)
    content = make_workbook(
        '<row><c t="s"><v>0</v></c></row>' * 40_000, shared=[f"<t>{'x' * 1_000}</t>"]
    )
    row_schema = to_arrow_schema(
        Workbooks.of(books).sheet_rows.drop(*SOURCE_COLUMNS).schema
    )
    uploads = [pa.record_batch({"id": [1], "file_bytes": [content]})]
    baseline_bytes = pa.total_allocated_bytes()
    samples = [
        (len(batch), pa.total_allocated_bytes())
        for batch in unpack.unpack_uploads(uploads, row_schema, (), None)
    ]
    row_counts, allocated_bytes = zip(*samples)
    assert (
        sum(row_counts) == 40_000 and max(allocated_bytes) - baseline_bytes < 10 * 2**20
    )


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "from offices"
    (root / "móvil+sur").mkdir(parents=True)
    (root / "a.xlsx").write_bytes(
        make_workbook([["id", "x.1", "code", "unused"], [1, 2, 3]])
    )
    date_cell = RawCell('s="1"', "<v>44927</v>")
    (root / "móvil+sur" / "b 100%.XLSX").write_bytes(
        make_workbook([["x.1", "id", "code", "day"], [2.5, 4, "007", date_cell]])
    )
    (root / "notes.txt").write_text("not a workbook")
    return root


def test_columns_are_matched_by_header_and_types_widened(spark, folder):
    df = read_workbooks(spark, str(folder), lineage=True)
    expected_dtypes = [
        ("id", "bigint"),
        ("x.1", "double"),
        ("code", "string"),
        ("day", "timestamp_ntz"),
        ("unused", "string"),
    ]
    assert df.dtypes[:5] == expected_dtypes
    first_row = (1, 2.0, "3", None, None, "a.xlsx", 2)
    assert_same_rows(
        df,
        [
            first_row,
            (4, 2.5, "007", datetime(2023, 1, 1), None, "móvil+sur/b 100%.XLSX", 2),
        ],
    )


def test_unreadable_files_are_reported_or_skipped(spark, folder):
    (folder / "empty.xlsx").touch()
    with pytest.raises(PySparkException, match="empty.xlsx"):
        read_workbooks(spark, str(folder))

    (folder / "text.xlsx").write_text("not a workbook")
    files_df = Workbooks.of(read_uploads(spark, str(folder))).files()
    assert collect_sorted_column(files_df.where("not is_readable"), "file_name") == [
        "empty.xlsx",
        "text.xlsx",
    ]
    schema = StructType.fromDDL("id int, absent date")
    assert_same_rows(
        read_workbooks(spark, str(folder), schema, skip_unreadable=True),
        [(1, None), (4, None)],
    )


def test_schema_mismatch_error_includes_file_and_row(spark, folder):
    df = read_workbooks(
        spark, str(folder), StructType.fromDDL("`x.1` bigint"), skip_unreadable=True
    )
    with pytest.raises(PySparkException, match="b 100%.XLSX, row 2"):
        df.collect()


def test_skips_only_internal_directories(spark, tmp_path):
    expected_files = [".oculto.xlsx", "_marzo.xlsx", "_norte/_hondo/b.xlsx", "a.xlsx"]
    for path in (
        tmp_path / name
        for name in [*expected_files, "_staging-1/c.xlsx", "sur/_replaced/old/d.xlsx"]
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(make_workbook([["id"], [1]]))
    assert (
        collect_sorted_column(
            read_workbooks(spark, str(tmp_path), lineage=True), "_source_file"
        )
        == expected_files
    )


def test_prunes_unselected_columns_during_parsing(spark):
    content = make_workbook([["a", "b", "c"], [1, 2, 3], [4, None, 6, 7], [8]])
    uploads_df = make_dataframe(
        spark, [(1, "a.xlsx", datetime(2024, 1, 1), content)], UPLOAD_SCHEMA
    )
    rows = Workbooks.of(uploads_df, {"b", "Unnamed: 3"}).sheet_rows.collect()
    assert [row.cells for row in rows] == [
        {},
        {"b": ("bigint", "2")},
        {"Unnamed: 3": ("bigint", "7")},
        {},
    ]
    assert [
        row.headers for row in Workbooks.of(uploads_df, ()).sheet_rows.collect()
    ] == [["a", "b", "c", "Unnamed: 3"]]


def test_headers_ambiguous_in_spark_get_unique_names(spark, tmp_path):
    headers = ["CODIGO_REFERIDOS", "codigo_referidos", "x", "X", "instal_valid", "x.1"]
    (tmp_path / "a.xlsx").write_bytes(make_workbook([headers, headers]))
    expected_columns = [
        "CODIGO_REFERIDOS.1",
        "codigo_referidos",
        "x",
        "X.1",
        "instal_valid.1",
        "x.1.1",
    ]
    assert read_workbooks(spark, str(tmp_path)).first().asDict() == dict(
        zip(expected_columns, headers)
    )


def test_stores_ranks_and_exports_uploads_end_to_end(spark, test_data, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    uploads = load_uploads(str(test_data / "sf0.1"))
    for row in pq.read_table(test_data / "sf0.1/workbooks.parquet").to_pylist():
        (input_dir / f"{row['workbook_id']}.xlsx").write_bytes(row["file_bytes"])

    sheet_df = read_workbooks(spark, str(input_dir), lineage=True, skip_unreadable=True)
    sheet_df.write.parquet(str(tmp_path / "table"))
    assert len(pq.read_table(tmp_path / "table")) == sum(
        len(upload.sheet.rows) for upload in uploads if upload.sheet
    )
    usable_df = sheet_df.where(
        sheet_df["_source_file"].isin(
            [f"{upload.id}.xlsx" for upload in uploads if upload.is_usable]
        )
    )
    ranking_df = top_referrers(usable_df, quarantine=str(tmp_path / "quarantine"))
    assert ranking_df.collect() == list(workbook_referral_report(uploads))
    selection = Selection(
        date(2023, 1, 1), date(2023, 6, 30), statuses=["activa", None], installs=["si"]
    )
    exported_df = export_referrals(sheet_df, selection, str(tmp_path / "download"))
    assert exported_df.count() == referral_detail(sheet_df, selection).count() > 0
