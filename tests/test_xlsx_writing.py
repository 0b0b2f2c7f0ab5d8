"""Tests for writing XLSX workbooks, verified with a reference reader that shares no code with the writer."""

import math
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.sheets import REQUEST_SCHEMA, make_dataframe, make_sheet_df
from tests.support.workbooks import REQUIRED_HEADERS, read_reference_sheet
from vouchbook import Selection, export_referrals, read_workbooks, write_workbooks
from vouchbook.plans.report.saved import write_saved_exports


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "my exports"


def read_output_sheets(output_dir):
    return [
        read_reference_sheet(path.read_bytes())
        for path in sorted([*output_dir.glob("*.xlsx"), *output_dir.glob("*/*.xlsx")])
    ]


def read_output_ids(output_dir):
    return sorted(
        int(cells["id"][1])
        for sheet in read_output_sheets(output_dir)
        for cells in sheet.rows.values()
    )


def test_all_types_round_trip(spark, folder):
    strings = ["=1+1", "007", "<&>]]>", " Íñigo \N{GLOWING STAR} ", "a\r\nb\tc"]
    strings += ["\x00\x1f", "_x0041_", "_x0041\x01", "x" * 40_000]
    schema = "`<a.b>` string, n bigint, x double, d decimal(30, 2), flag boolean, day date, at timestamp_ntz"
    rows = [
        (
            None,
            2**63 - 1,
            1e-300,
            Decimal("12345678901234567890.12"),
            True,
            date(1850, 1, 1),
            datetime(1900, 2, 28, 1),
        ),
        (None, None, None, None, None, None, None),
        (
            None,
            0,
            -math.inf,
            Decimal("0.00"),
            None,
            date(1900, 3, 1),
            datetime(9999, 12, 30, 23, 59, 59),
        ),
        *(
            (
                text,
                -5,
                0.1,
                Decimal("1.50"),
                False,
                date(2023, 1, 31),
                datetime(2023, 3, 12, 2, 30),
            )
            for text in strings
        ),
    ]
    df = make_dataframe(spark, rows, schema).coalesce(1)
    write_workbooks(df, str(folder))
    assert_same_rows(
        read_workbooks(spark, str(folder), df.schema, skip_unreadable=True), rows
    )
    assert b"<f>" not in zipfile.ZipFile(next(folder.rglob("*.xlsx"))).read(
        "xl/worksheets/sheet1.xml"
    )


def test_export_has_workbook_headers_date_cells_and_string_identifiers(spark, folder):
    export_referrals(
        make_sheet_df(spark), Selection(statuses=[None], installs=[None]), str(folder)
    )
    (sheet,) = read_output_sheets(folder)
    assert sheet.headers == ["referral_id", *REQUIRED_HEADERS]
    assert list(sheet.rows[2].values()) == [
        ("bigint", "5"),
        ("string", "Beto"),
        ("timestamp_ntz", "2023-01-31 10:30:00"),
        ("string", "3000000005"),
        ("string", "102"),
        ("string", "agendado"),
    ]


def test_splits_output_files_at_max_rows(spark, folder):
    write_workbooks(spark.range(0, 12, numPartitions=1), str(folder), max_rows=5)
    assert [
        (sheet.headers, len(sheet.rows)) for sheet in read_output_sheets(folder)
    ] == [(["id"], 5), (["id"], 5), (["id"], 2)]
    assert read_output_ids(folder) == list(range(12))


def test_empty_input_writes_one_header_only_file(spark, folder):
    write_workbooks(spark.range(0, 9, numPartitions=3).where("id < 0"), str(folder))
    assert [(sheet.headers, sheet.rows) for sheet in read_output_sheets(folder)] == [
        (["id"], {})
    ]


def test_append_is_idempotent_and_overwrite_archives_existing_files(spark, folder):
    write_workbooks(spark.range(0, 2, numPartitions=1), str(folder))
    for _ in range(2):
        write_workbooks(
            spark.range(2, 4, numPartitions=2), str(folder), export_id="second"
        )
    assert read_output_ids(folder) == [0, 1, 2, 3]

    (folder / "notes.txt").write_text("not written by an export")
    write_workbooks(spark.range(4, 5, numPartitions=1), str(folder), "overwrite")
    assert read_workbooks(spark, str(folder)).collect() == [(4,)]
    (archive_dir,) = folder.parent.glob("_replaced/*")
    assert (archive_dir / "notes.txt").exists()
    assert len(list(archive_dir.rglob("*.xlsx"))) == 5


def test_deduplicates_exports_regardless_of_row_order(spark, folder):
    for df in (
        spark.range(0, 4, numPartitions=1),
        spark.range(3, -1, -1, numPartitions=2),
        spark.range(3, 5),
    ):
        write_workbooks(df, str(folder))
    assert read_output_ids(folder) == [0, 1, 2, 3, 3, 4]


def test_saved_exports_overwrite_per_request_directories_on_rerun(spark, folder):
    request_specs = [(1, "cancelada", True), (2, "unknown", True), (3, "activa", False)]
    rows = [
        (request_id, None, None, [status], [], None, [9], should_export)
        for request_id, status, should_export in request_specs
    ]
    requests_df = make_dataframe(spark, rows, REQUEST_SCHEMA)
    for _ in range(2):
        write_saved_exports(make_sheet_df(spark), requests_df, str(folder))
    downloads = {
        path.name: read_output_sheets(path) for path in folder.glob("request_*")
    }
    row_counts = {
        name: [len(sheet.rows) for sheet in sheets]
        for name, sheets in downloads.items()
    }
    assert row_counts == {"request_1": [1], "request_2": [0]}
    assert downloads["request_2"][0].headers == ["referral_id", *REQUIRED_HEADERS]


def test_failed_job_publishes_no_output(spark, folder):
    df = spark.range(0, 4, numPartitions=2).withColumn(
        "check", F.assert_true(F.col("id") < 3, "made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_workbooks(df, str(folder))
    assert not folder.exists()


def test_task_retry_does_not_duplicate_rows(spark, folder, configure):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    configure({"spark.sql.execution.arrow.maxBytesPerBatch": 1_000})
    df = spark.range(0, 3_000, numPartitions=1).mapInArrow(
        fail_first_attempt_after_last_batch, "id bigint"
    )
    write_workbooks(df, str(folder), max_rows=1_000)
    assert read_output_ids(folder) == list(range(3_000))
    assert [path.name for path in folder.parent.iterdir()] == [folder.name]


@pytest.mark.parametrize(
    "options", [{"mode": "ignore"}, {"max_rows": 1_048_576}, {"export_id": "../up"}]
)
def test_rejects_invalid_options(spark, folder, options):
    with pytest.raises(ValueError):
        write_workbooks(spark.range(1), str(folder), **options)
