"""Tests that Arrow batches sent to Python workers stay within a few MB at any partition size. All data is synthetic."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.sheets import make_dataframe
from tests.support.workbooks import UPLOAD_SCHEMA, make_workbook
from vouchbook import write_workbooks
from vouchbook.sources.xlsx import Workbooks, read_export

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 2**20


@pytest.fixture
def batch_sizes(spark, configure, monkeypatch, tmp_path):
    """Unset the session's Arrow batch size and return a function listing the byte sizes of batches tasks received."""
    # Call configure before unsetting so that the original session value is restored after the test.
    configure({BATCH_BYTES_SETTING: MB})
    spark.conf.unset(BATCH_BYTES_SETTING)
    dataframe_cls = type(spark.range(0))
    log_path = tmp_path / "sizes"
    original_map_in_arrow = dataframe_cls.mapInArrow

    def log_batch_sizes(batches):
        for batch in batches:
            with log_path.open("a") as file:
                file.write(f"{batch.nbytes}\n")
            yield batch

    def map_in_arrow_with_logging(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(log_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_logging)
    return lambda: [int(size) for size in log_path.read_text().split()]


def test_reader_receives_workbooks_in_bounded_batches(spark, batch_sizes):
    content = make_workbook(
        [["n"], [7]], shared=[f"<t>{Random(0).randbytes(MB).hex()}</t>"]
    )
    uploads = [(i, f"{i}.xlsx", datetime(2024, 1, 1), content) for i in range(20)]
    df = Workbooks.of(
        make_dataframe(spark, uploads, UPLOAD_SCHEMA).coalesce(1)
    ).sheet_rows.where("sheet_row > 1")
    assert_same_rows(
        df.select("workbook_id", "cells.n.value"), [(i, "7") for i in range(20)]
    )
    assert sum(batch_sizes()) > 20 * MB and max(batch_sizes()) < 6 * MB


def test_writer_receives_large_rows_in_bounded_batches(spark, tmp_path, batch_sizes):
    df = spark.range(0, 2_000, numPartitions=1).withColumn(
        "note", F.repeat(F.lit("x"), 11_000)
    )
    write_workbooks(df, str(tmp_path / "export"))
    assert sum(batch_sizes()) > 20 * MB and max(batch_sizes()) < 6 * MB
    assert_same_rows(
        read_export(spark, str(tmp_path / "export")).table(df.schema), df.collect()
    )


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure({BATCH_BYTES_SETTING: "32m"})
    Workbooks.of(make_dataframe(spark, [], UPLOAD_SCHEMA))
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
