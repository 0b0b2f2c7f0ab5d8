"""Test atomicity and idempotency of every export job by simulating a failure at each step and retrying."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_sorted_column
from tests.support.sheets import (
    MALFORMED_ROWS,
    REQUEST_SCHEMA,
    SHEET_ROWS,
    make_dataframe,
    make_sheet_df,
)
from tests.support.workbooks import (
    REQUIRED_HEADERS,
    UPLOAD_SCHEMA,
    read_reference_sheet,
    make_workbook,
)
from vouchbook import Selection, export_referrals, run_report, write_workbooks
from vouchbook.plans.report.exports import ExportFolder
from vouchbook.plans.report.saved import write_saved_exports
from vouchbook.plans.uploads.downloads import write_downloads
from vouchbook.plans.uploads.report import export_detail
from vouchbook.sources.files import Location

ROWS = SHEET_ROWS + MALFORMED_ROWS
VALID_SELECTION = Selection(installs=["si"])


def make_uploads_df(spark):
    content = make_workbook([["referral_id", *REQUIRED_HEADERS], *ROWS])
    return make_dataframe(
        spark, [(1, "a.xlsx", datetime(2024, 1, 1), content)], UPLOAD_SCHEMA
    ).coalesce(1)


def make_requests_df(spark):
    return make_dataframe(
        spark, [(1, None, None, None, ["si"], None, None, True)], REQUEST_SCHEMA
    )


JOBS = {
    "append": lambda spark, output_dir: export_referrals(
        make_sheet_df(spark, ROWS),
        VALID_SELECTION,
        output_dir,
        quarantine=f"{output_dir}-quarantine",
    ),
    "overwrite": lambda spark, output_dir: export_referrals(
        make_sheet_df(spark, ROWS), VALID_SELECTION, output_dir, "overwrite"
    ),
    "saved": lambda spark, output_dir: write_saved_exports(
        make_sheet_df(spark, ROWS), make_requests_df(spark), output_dir
    ),
    "workbooks": lambda spark, output_dir: export_detail(
        make_uploads_df(spark), VALID_SELECTION, output_dir
    ),
    "report": lambda spark, output_dir: run_report(
        make_uploads_df(spark), VALID_SELECTION, output_dir
    ),
    "downloads": lambda spark, output_dir: write_downloads(
        make_uploads_df(spark), VALID_SELECTION, output_dir
    ),
}


def make_input_batch(spark, valid_rows, malformed_ids):
    return make_sheet_df(
        spark,
        [
            *valid_rows,
            *(
                (referral_id, *MALFORMED_ROWS[referral_id % 2][1:])
                for referral_id in malformed_ids
            ),
        ],
    )


def list_visible_files(root: Path) -> list[Path]:
    files = []
    for directory, subdirs, filenames in root.walk():
        subdirs[:] = [name for name in subdirs if not name.startswith("_")]
        files += [directory / name for name in filenames if name[0] not in "_."]
    return sorted(files)


@pytest.mark.parametrize("job", JOBS)
def test_export_is_atomic_and_idempotent(spark, tmp_path, monkeypatch, job):
    """Snapshot the visible files after each table write to capture what a crash at that step would leave behind."""
    original_write = DataFrameWriter.parquet
    original_move_to = Location.move_to
    snapshots = []

    def write_and_snapshot(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        snapshots.append(list_visible_files(tmp_path))

    def fail_on_final_rename(source, target):
        if (
            "_staging-" in str(source)
            and "_staging-" not in str(target)
            and "quarantine" not in str(target)
        ):
            raise OSError("made-up failure")
        original_move_to(source, target)

    def run_job():
        JOBS[job](spark, str(tmp_path / "out"))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_snapshot)
    run_job()
    assert len(snapshots) >= 2 and not any(snapshots)
    published_files = list_visible_files(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Location, "move_to", fail_on_final_rename)
        run_job()
    assert snapshots[-1] == list_visible_files(tmp_path) == published_files

    run_job()
    files = list_visible_files(tmp_path)
    sheets = [
        read_reference_sheet(path.read_bytes())
        for path in files
        if path.suffix == ".xlsx"
    ]
    assert sorted(
        cells["referral_id"][1] for sheet in sheets for cells in sheet.rows.values()
    ) == ["1", "4", "6", "9"]
    assert sum(
        len(pq.read_table(path)) for path in files if "quarantine" in str(path)
    ) == len(MALFORMED_ROWS)
    assert not list(tmp_path.rglob("_staging-*"))


def test_quarantine_can_be_nested_in_export_directory(spark, tmp_path):
    for mode in ("append", "append", "overwrite"):
        export_referrals(
            make_sheet_df(spark, ROWS),
            VALID_SELECTION,
            f"{tmp_path}/out",
            mode,
            quarantine=f"{tmp_path}/out/held",
        )
        assert (
            len(pq.read_table(tmp_path / "out/held")) == 2
            and len(list(tmp_path.glob("out/*/*.xlsx"))) == 1
        )


@pytest.mark.parametrize("place", [None, "held", "out/held"])
def test_appends_retain_quarantined_rows_and_are_idempotent(spark, tmp_path, place):
    """The two batches differ only in their malformed rows."""
    output_dir = str(tmp_path / "out")
    quarantine_dir = place and str(tmp_path / place)
    for malformed_ids in (
        range(20, 25),
        range(30, 33),
        range(30, 33),
        range(24, 19, -1),
    ):
        exported_df = export_referrals(
            make_input_batch(spark, SHEET_ROWS, malformed_ids),
            VALID_SELECTION,
            output_dir,
            quarantine=quarantine_dir,
        )
    exports = ExportFolder(spark, output_dir, quarantine_dir)
    assert collect_sorted_column(exported_df, "referral_id") == [1, 1, 4, 4, 6, 6, 9, 9]
    assert collect_sorted_column(exports.quarantine(), "referral_id") == [
        *range(20, 25),
        *range(30, 33),
    ]
    assert not place or spark.read.parquet(quarantine_dir).count() == 8

    exports.write(
        make_input_batch(spark, SHEET_ROWS, [40]),
        VALID_SELECTION,
        "overwrite",
        export_id="007",
    )
    assert_same_rows(
        exports.quarantine().select("export_id", "referral_id"), [("007", 40)]
    )


def test_corrected_export_overwrites_only_its_own_quarantine(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path / "out"), str(tmp_path / "held"))
    for export_id, malformed_ids in [
        ("año-1", [20]),
        ("año-2", [30, 31]),
        ("año-2", []),
    ]:
        exports.write(
            make_input_batch(spark, SHEET_ROWS[:1], malformed_ids),
            VALID_SELECTION,
            export_id=export_id,
        )
    created_at = datetime(2023, 1, 1)
    assert_same_rows(
        exports.ledger(),
        [
            ("año-1", 1, 1, 1, created_at, created_at, True),
            ("año-2", 1, 1, 0, created_at, created_at, True),
        ],
    )


@pytest.mark.parametrize("place", [None, "held"])
def test_appends_support_schema_evolution(spark, tmp_path, place):
    output_dir = str(tmp_path / "out")
    quarantine_dir = place and str(tmp_path / place)
    first_columns = {"canal": F.lit("web"), "zona": F.lit("norte"), "visits": F.lit(2)}
    second_columns = {
        "zona": F.lit(7),
        "visits": F.lit(2**60 + 1),
        "CANAL": F.lit("app"),
        "phone_referido": F.lit("+57 300"),
    }
    for export_id, malformed_id, columns in [
        ("a", 20, first_columns),
        ("b", 31, second_columns),
    ]:
        batch_df = make_input_batch(spark, SHEET_ROWS[:1], [malformed_id]).withColumns(
            columns
        )
        exported_df = export_referrals(
            batch_df,
            VALID_SELECTION,
            output_dir,
            export_id=export_id,
            quarantine=quarantine_dir,
        )

    exports = ExportFolder(spark, output_dir, quarantine_dir)
    evolved_columns = ["phone_referido", "canal", "zona", "visits", "`CANAL.1`"]
    expected_a = ("web", "norte", 2, None)
    expected_b = ("+57 300", None, "7", 2**60 + 1, "app")
    assert_same_rows(
        exported_df.select(evolved_columns), [("3000000001", *expected_a), expected_b]
    )
    assert_same_rows(
        exports.quarantine().select("export_id", *evolved_columns),
        [("a", "3000000013", *expected_a), ("b", *expected_b)],
    )
    assert_same_rows(
        exports.ledger().select("n_exported", "n_quarantined", "is_intact"),
        [(1, 1, True)] * 2,
    )

    exports.write(
        make_input_batch(spark, SHEET_ROWS[:1], []), VALID_SELECTION, export_id="b"
    )
    assert exports.referrals().dtypes[-3:] == [
        ("canal", "string"),
        ("zona", "string"),
        ("visits", "int"),
    ]


def test_unsupported_cell_type_is_exported_as_string(spark, tmp_path):
    batch_df = make_input_batch(spark, SHEET_ROWS[:1], [20]).withColumn(
        "tags", F.lit(["a", "b"])
    )
    assert collect_sorted_column(
        export_referrals(batch_df, VALID_SELECTION, str(tmp_path / "out")), "tags"
    ) == ["[a, b]"]
    assert collect_sorted_column(
        ExportFolder(spark, str(tmp_path / "out")).quarantine(), "tags"
    ) == [["a", "b"]]


def test_ledger_flags_corrupted_and_partially_published_exports(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path / "out"), str(tmp_path / "held"))
    export_ids = ["damaged", "edited", "killed", "stripped", "whole"]
    for export_id in export_ids:
        exports.write(
            make_input_batch(spark, SHEET_ROWS, [20]),
            VALID_SELECTION,
            export_id=export_id,
        )
    next(tmp_path.glob("out/damaged/*.xlsx")).write_text("corrupted on purpose")
    edited_workbook = make_workbook(
        [["referral_id", *REQUIRED_HEADERS], *SHEET_ROWS[:4]]
    )
    next(tmp_path.glob("out/edited/*.xlsx")).write_bytes(edited_workbook)
    (tmp_path / "out/killed").rename(tmp_path / "never published")
    next(tmp_path.glob("held/export_id=stripped/*.parquet")).unlink()
    expected = zip(export_ids, [0, 4, 0, 4, 4], [1, 1, 1, 0, 1], [False] * 4 + [True])
    assert_same_rows(
        exports.ledger().select(
            "export_id", "n_exported", "n_quarantined", "is_intact"
        ),
        expected,
    )


def test_rename_count_is_independent_of_file_count(spark, tmp_path, monkeypatch):
    original_move_to, renames = Location.move_to, []
    write_workbooks(
        spark.range(0, 40, numPartitions=2), str(tmp_path / "out"), max_rows=1
    )
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda source, target: renames.append(original_move_to(source, target)),
    )
    write_workbooks(
        spark.range(0, 50, numPartitions=2),
        str(tmp_path / "out"),
        "overwrite",
        max_rows=1,
    )
    assert (len(renames), len(list_visible_files(tmp_path))) == (3, 50)


def test_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not written by an export")
    with pytest.raises(FileExistsError):
        write_workbooks(spark.range(1), str(tmp_path), "overwrite")
    with pytest.raises(FileExistsError):
        export_detail(make_uploads_df(spark), VALID_SELECTION, str(tmp_path))
    assert list_visible_files(tmp_path) == [tmp_path / "notes.txt"]
