"""Tests for jobs that process uploaded workbooks. All uploads, including the corrupt ones, are synthetic."""

import os
from datetime import date, datetime

import pytest

from tests.support.compare import assert_same_rows, collect_sorted_column
from tests.support.sheets import MALFORMED_ROWS, SHEET_ROWS, make_dataframe
from tests.support.upload_results import EXPECTED, load_uploads
from tests.support.workbooks import (
    REQUIRED_HEADERS,
    UPLOAD_SCHEMA,
    RawCell,
    read_reference_sheet,
    make_workbook,
)
from vouchbook import MalformedDateError, Selection, run_report, top_referrers
from vouchbook.catalog import QUERIES
from vouchbook.plans.uploads import stores
from vouchbook.plans.uploads.downloads import write_downloads
from vouchbook.plans.uploads.report import export_detail
from vouchbook.sources.xlsx import reader


def make_referral_workbook(rows):
    return make_workbook([["referral_id", *REQUIRED_HEADERS], *map(list, rows)])


def make_uploads_df(spark, *uploads):
    rows = [
        (workbook_id, name, datetime(2024, 1, day), content)
        for workbook_id, name, day, content in uploads
    ]
    return make_dataframe(spark, rows, UPLOAD_SCHEMA).coalesce(1)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_python_reference(spark, awkward_dir, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), EXPECTED[name](load_uploads(awkward_dir))
    )


def test_strict_report_fails_before_export(spark, tmp_path):
    uploads_df = make_uploads_df(
        spark, (1, "a.xlsx", 1, make_referral_workbook(SHEET_ROWS + MALFORMED_ROWS))
    )
    with pytest.raises(MalformedDateError):
        run_report(uploads_df, Selection(), str(tmp_path), strict=True)
    assert not (tmp_path / "detail").exists()


def test_export_preserves_extra_columns_and_cell_types(spark, tmp_path):
    row = list(SHEET_ROWS[0][1:])
    workbook_a = make_workbook(
        [
            [*REQUIRED_HEADERS, "paid", "Paid", "seen"],
            [*row, 12.5, True, RawCell('s="1"', "<v>44927</v>")],
        ]
    )
    workbook_b = make_workbook(
        [["paid", *REQUIRED_HEADERS, "never filled"], ["007", *row]]
    )
    uploads_df = make_uploads_df(
        spark, (1, "a.xlsx", 1, workbook_a), (2, "b.xlsx", 1, workbook_b)
    )
    export_detail(uploads_df, Selection(), str(tmp_path))

    (sheet,) = (
        read_reference_sheet(path.read_bytes())
        for path in tmp_path.glob("detail/*.xlsx")
    )
    assert sheet.headers == [*REQUIRED_HEADERS, "paid", "Paid", "never filled", "seen"]
    assert [list(cells.values())[8:] for cells in sheet.rows.values()] == [
        [
            ("double", "12.5"),
            ("boolean", "true"),
            ("timestamp_ntz", "2023-01-01 00:00:00"),
        ],
        [("string", "007")],
    ]


def test_cell_in_last_excel_column_does_not_break_ranking_or_export(spark, tmp_path):
    def make_cells_xml(values):
        return "".join(f'<c t="str"><v>{value}</v></c>' for value in values)

    sparse_workbook = make_workbook(
        f'<row>{make_cells_xml(REQUIRED_HEADERS)}</row><row>{make_cells_xml(SHEET_ROWS[0][1:])}<c r="XFD2"><v>1</v></c></row>'
    )
    uploads_df = make_uploads_df(
        spark,
        (1, "a.xlsx", 1, sparse_workbook),
        (2, "b.xlsx", 1, make_referral_workbook(SHEET_ROWS[:1])),
    )
    report = run_report(uploads_df, Selection(), str(tmp_path / "out"))
    assert (report.ranking.collect(), report.export_problem) == ([("Ana", 2, 1)], None)
    (sheet,) = (
        read_reference_sheet(path.read_bytes())
        for path in tmp_path.glob("out/detail/*.xlsx")
    )
    assert sheet.headers == [*REQUIRED_HEADERS, "referral_id", "Unnamed: 16383"]


def test_exceeding_column_limit_fails_only_export_and_reports_file_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reader, "MAX_COLUMNS", 10)
    wide_workbook = make_workbook(
        [[*REQUIRED_HEADERS, "x", "y"], [*SHEET_ROWS[0][1:], 1, 2]]
    )
    uploads_df = make_uploads_df(
        spark,
        (1, "wide.xlsx", 1, wide_workbook),
        (2, "b.xlsx", 1, make_referral_workbook(SHEET_ROWS[:1])),
    )
    assert (
        "wide.xlsx"
        in run_report(uploads_df, Selection(), str(tmp_path / "out")).export_problem
    )
    assert spark.read.parquet(str(tmp_path / "out/ranking")).collect() == [
        ("Ana", 2, 1)
    ]


def test_downloads_preserve_source_order_and_cell_types(spark, tmp_path):
    headers = ["flag", *REQUIRED_HEADERS[::-1]]
    rows = [
        [flag, *SHEET_ROWS[i][:0:-1]]
        for flag, i in [(True, 5), (2, 3), (10**16, 0), ("=1+1", 7), (5, 11)]
    ]
    rows[2][6] = "1899-05-06"
    uploads = [
        (-1, "a.xlsx", 1, make_workbook([headers, *rows])),
        (2, "b.xlsx", 1, make_referral_workbook(SHEET_ROWS[3:4])),
    ]
    write_downloads(
        make_uploads_df(spark, *uploads, (3, "c.xlsx", 1, b"")),
        Selection(statuses=["activa"]),
        str(tmp_path),
    )

    sheet_a, sheet_b = (
        read_reference_sheet(path.read_bytes())
        for path in sorted(tmp_path.glob("downloads/*/*.xlsx"))
    )
    assert (sheet_a.headers, sheet_b.headers, sheet_b.rows) == (
        headers,
        ["referral_id", *REQUIRED_HEADERS],
        {},
    )
    expected_flags = [("boolean", "true"), ("bigint", str(10**16)), ("string", "=1+1")]
    assert [cells["flag"] for cells in sheet_a.rows.values()] == expected_flags
    assert [sheet_a.rows[3][header] for header in REQUIRED_HEADERS[1:4]] == [
        ("timestamp_ntz", "2023-01-01 00:00:00"),
        ("string", "1899-05-06 00:00:00"),
        ("string", "3000000001"),
    ]


def test_ingest_ignores_mtime_only_changes_and_reads_prune_month_partitions(
    spark, tmp_path
):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "a.xlsx").write_bytes(make_referral_workbook(SHEET_ROWS))
    store = stores.WorkbookStore(spark, str(tmp_path / "store"))
    for mtime in (1_000, 2_000):
        os.utime(inbox / "a.xlsx", (mtime, mtime))
        store.ingest_folder(str(inbox))
    assert collect_sorted_column(store.load_log(), "n_stored") == [12]

    for file in tmp_path.glob("**/created_month=2023-0[23]-01/*.parquet"):
        file.write_text("corrupted on purpose, so that reading it would fail")
    january = Selection(date(2023, 1, 1), date(2023, 1, 31))
    assert top_referrers(store.referrals(), january).collect() == [
        ("Ana", 3, 1),
        ("Beto", 1, 2),
    ]


def test_reverted_file_is_reloaded_exactly_once(spark, tmp_path, monkeypatch):
    def write_and_ingest(n_rows):
        (inbox / "a.xlsx").write_bytes(workbooks[n_rows])
        os.utime(inbox / "a.xlsx", (n_rows, n_rows))
        store.ingest_folder(str(inbox))

    (inbox := tmp_path / "inbox").mkdir()
    workbooks = {
        n_rows: make_referral_workbook(SHEET_ROWS[:n_rows]) for n_rows in (1, 2)
    }
    store = stores.WorkbookStore(spark, str(tmp_path / "store"))
    original_ingest = stores.WorkbookStore.ingest
    write_and_ingest(1)
    write_and_ingest(2)
    store.compact()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            stores.WorkbookStore,
            "ingest",
            lambda *args: original_ingest(*args) or 1 / 0,
        )
        write_and_ingest(1)
    write_and_ingest(1)
    assert collect_sorted_column(store.load_log(), "n_stored") == [1, 1, 2]


def test_ingest_resumes_after_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    first_upload = (
        1,
        "a.xlsx",
        1,
        make_referral_workbook(SHEET_ROWS[:2] + MALFORMED_ROWS),
    )
    later_uploads = [
        (2, "b.xlsx", 2, make_referral_workbook(SHEET_ROWS[2:3])),
        (3, "c.xlsx", 3, b"not a workbook"),
    ]
    store = stores.WorkbookStore(spark, str(tmp_path))
    store.ingest(make_uploads_df(spark, first_upload))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stores, "_load_log", lambda *_: 1 / 0)
        store.ingest(make_uploads_df(spark, first_upload, *later_uploads))
    assert store.referrals().count() == 2

    for _ in range(2):
        store.ingest(make_uploads_df(spark, first_upload, *later_uploads))
    assert_same_rows(
        store.referrals().select("workbook_id", "sheet_row"), [(1, 2), (1, 3), (2, 2)]
    )
    assert collect_sorted_column(store.quarantine(), "sheet_row") == [4, 5]
    assert collect_sorted_column(store.load_log(), "outcome") == [
        "loaded",
        "loaded",
        "unreadable",
    ]


def test_refresh_keeps_latest_usable_version(spark, tmp_path):
    store = stores.LatestWorkbookStore(spark, str(tmp_path))
    initial_uploads = [
        (i, f"{name}.xlsx", 5, make_referral_workbook(SHEET_ROWS[:3]))
        for i, name in enumerate("abcd")
    ]
    store.refresh("first", make_uploads_df(spark, *initial_uploads))
    second_batch_df = make_uploads_df(
        spark,
        (10, "a.xlsx", 4, make_referral_workbook(SHEET_ROWS)),
        (11, "b.xlsx", 5, make_referral_workbook(SHEET_ROWS[:1] + MALFORMED_ROWS)),
        (12, "c.xlsx", 6, make_referral_workbook([])),
        (13, "d.xlsx", 6, b""),
    )
    for _ in range(2):
        store.refresh("second", second_batch_df)

    for _ in ("as refreshed", "compacted"):
        counts_df = store.referrals().groupBy("file_name", "workbook_id").count()
        assert_same_rows(
            counts_df, [("a.xlsx", 0, 3), ("b.xlsx", 11, 1), ("d.xlsx", 3, 3)]
        )
        store.compact()
    assert collect_sorted_column(store.unusable_files(), "workbook_id") == [13]
    assert collect_sorted_column(store.quarantine(), "workbook_id") == [11, 11]
