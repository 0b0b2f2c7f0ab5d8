"""Assertions on compaction reports that hold regardless of the initial file layout."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import DataFrame

from tests.support.compare import assert_matches_sql
from vouchbook.plans import store
from vouchbook.plans.sql import with_shared_ctes


def assert_compacted(
    report_df: DataFrame, data_dir: str, max_rows_per_file: int = 1_000_000
) -> None:
    sql = with_shared_ctes(
        Path(store.__file__).with_name("stored_rows_per_month.sql").read_text()
    )
    assert_matches_sql(report_df.select(report_df.columns[:3]), sql, data_dir)
    assert report_df.dtypes[3:] == [
        (name, "bigint")
        for name in ("n_files_before", "n_files_after", "max_file_rows")
    ]
    for partition in report_df.collect():
        assert (
            partition.n_files_before >= 1
            and 1
            <= partition.n_files_after
            <= math.ceil(2 * partition.n_rows_after / max_rows_per_file)
        )
        assert (
            partition.n_rows_after / partition.n_files_after
            <= partition.max_file_rows
            <= max_rows_per_file
        )
