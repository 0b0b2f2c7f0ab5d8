"""Tests that streaming results stay correct across multiple micro-batches and a failure before the checkpoint commit."""

import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import upload_results
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.sheets import SHEET_ROWS, make_dataframe, make_sheet_df
from tests.support.workbooks import REQUIRED_HEADERS, make_workbook
from vouchbook.catalog import QUERIES
from vouchbook.plans.sql import load_equivalent_sql
from vouchbook.schema import SHEET_COLUMNS
from vouchbook.sources.files import Location
from vouchbook.sources.tables import read_table, stream_table
from vouchbook.streaming.counts import (
    DailyStatusCounts,
    LiveRecordCounts,
    ReferrerCounts,
)
from vouchbook.streaming.feeds import SignupFeed, ValidInstallFeed, WorkbookFeed


@pytest.fixture
def run_in_two_parts(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream each randomly ordered table in two halves, backdating the second by a year to simulate a restored file.

    The first run fails after publishing its output but before Spark commits the batch. The tables are then compacted.
    """
    original_move_to = Location.move_to

    def publish_and_fail(source, target):
        original_move_to(source, target)
        raise RuntimeError("made-up stop")

    def stage_input_streams(table_names, part_index):
        for name in table_names:
            table = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
            folder = tmp_path / "in" / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            midpoint = len(table) // 2
            pq.write_table(
                table[midpoint:] if part_index else table[:midpoint],
                folder / f"{part_index}.parquet",
            )
            os.utime(
                folder / f"{part_index}.parquet",
                (time.time(), time.time() - part_index * 365 * 86_400),
            )
        return [stream_table(spark, str(tmp_path / "in"), name) for name in table_names]

    def run(job, *table_names):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(Location, "move_to", publish_and_fail)
            job.catch_up(*stage_input_streams(table_names, 0))
        job.compact()
        job.catch_up(*stage_input_streams(table_names, 1))

    return run


@pytest.fixture
def check(awkward_dir):
    return lambda df, query_name: assert_matches_sql(
        df, load_equivalent_sql(QUERIES[query_name]), awkward_dir
    )


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


def test_referrer_counts(spark, awkward_dir, home, run_in_two_parts, check):
    job = ReferrerCounts(spark, home)
    run_in_two_parts(job, "referrals")
    check(job.counts(), "stream_referrer_counts")
    assert (
        job.quarantine().count()
        == QUERIES["validate_dates"](spark, awkward_dir).first().n_malformed
    )


def test_daily_status_counts(spark, home, run_in_two_parts, check):
    job = DailyStatusCounts(spark, home)
    run_in_two_parts(job, "referrals")
    check(job.counts(), "stream_daily_status_counts")


def test_counts_from_changes(spark, awkward_dir, home, run_in_two_parts, check):
    job = LiveRecordCounts(spark, home)
    job.initialize(read_table(spark, awkward_dir, "referrals"))
    run_in_two_parts(job, "referral_changes")
    job.initialize(read_table(spark, awkward_dir, "referrals"))
    check(job.counts(), "stream_counts_from_changes")


def test_valid_install_feed(spark, awkward_dir, home, run_in_two_parts, check):
    job = ValidInstallFeed(spark, home)
    run_in_two_parts(job, "referrals")
    check(job.installs(), "stream_valid_install_feed")
    assert (
        job.quarantine().count()
        == QUERIES["validate_dates"](spark, awkward_dir).first().n_malformed
        > 0
    )


def test_signups(spark, home, run_in_two_parts, check):
    job = SignupFeed(spark, home)
    run_in_two_parts(job, "referrals", "subscriptions")
    check(job.signups(), "stream_referral_signups")


def test_workbook_feed(spark, awkward_dir, home, run_in_two_parts):
    job = WorkbookFeed(spark, home)
    run_in_two_parts(job, "workbooks")
    expected = upload_results.stream_workbook_ingest(
        upload_results.load_uploads(awkward_dir)
    )
    assert_same_rows(
        job.store.referrals().select("workbook_id", "sheet_row", *SHEET_COLUMNS),
        expected,
    )


def test_watch_records_every_file_in_load_log(spark, tmp_path, home):
    def write_to_inbox(name, content, age_seconds=0):
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (time.time(), time.time() - age_seconds))
        (tmp_path / name).rename(inbox / name)

    def wait_for_full_micro_batch():
        current_batch_id = (
            query.lastProgress["batchId"] + 1 if query.lastProgress else 0
        )
        while (
            not query.lastProgress or query.lastProgress["batchId"] <= current_batch_id
        ):
            assert not query.awaitTermination(0.1)

    (inbox := tmp_path / "inbox").mkdir()
    write_to_inbox("good.xlsx", make_workbook([REQUIRED_HEADERS, SHEET_ROWS[0][1:]]))
    write_to_inbox("bad.xlsx", b"not a workbook")
    job = WorkbookFeed(spark, home)
    query = job.watch(str(inbox), interval="100 milliseconds")
    try:
        wait_for_full_micro_batch()
        write_to_inbox(
            "good.xlsx",
            make_workbook([REQUIRED_HEADERS, SHEET_ROWS[0][1:], SHEET_ROWS[1][1:]]),
        )
        write_to_inbox(
            "_restored.xlsx",
            make_workbook([REQUIRED_HEADERS]),
            age_seconds=365 * 86_400,
        )
        write_to_inbox("empty.xlsx", b"")
        wait_for_full_micro_batch()
    finally:
        query.stop()
    expected_loaded = [
        ("good.xlsx", "loaded", 1),
        ("good.xlsx", "loaded", 2),
        ("_restored.xlsx", "loaded", 0),
    ]
    log_df = job.store.load_log().select("file_name", "outcome", "n_stored")
    assert_same_rows(
        log_df,
        [
            *expected_loaded,
            ("bad.xlsx", "unreadable", 0),
            ("empty.xlsx", "unreadable", 0),
        ],
    )


def test_signup_join_distributes_hot_key_across_tasks(spark, tmp_path, home, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    sheet_df = make_sheet_df(spark, [(i, *SHEET_ROWS[0][1:]) for i in range(1_000)])
    subscriptions = [(i, "300 000 0001", datetime(2023, 1, 2)) for i in range(1_000)]
    schema = "suscripcion_id bigint, phone string, started_at timestamp_ntz"
    pq.write_table(sheet_df.toArrow(), tmp_path / "referrals.parquet")
    pq.write_table(
        make_dataframe(spark, subscriptions, schema).toArrow(),
        tmp_path / "subscriptions.parquet",
    )
    job = SignupFeed(spark, home)
    job.catch_up(
        *(
            stream_table(spark, str(tmp_path), name)
            for name in ("referrals", "subscriptions")
        )
    )
    rows_per_task = [
        size for _, size in job.signups().groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_task) == job.signups().distinct().count() == 1_000_000
        and max(rows_per_task) < 400_000
    )
