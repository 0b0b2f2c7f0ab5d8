"""Tests for how table stores handle duplicate, late-arriving and interrupted batches."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_sorted_column
from tests.support.layouts import assert_compacted
from tests.support.sheets import (
    CHANGE_SCHEMA,
    MALFORMED_ROWS,
    SHEET_ROWS,
    make_change_row,
    make_dataframe,
    make_sheet_df,
)
from vouchbook import MissingColumnsError, Selection, referral_detail
from vouchbook.operators.normalize import get_malformed_rows, normalize
from vouchbook.plans.audit.credit import duplicate_groups, get_surviving_records
from vouchbook.plans.store.changes import RecordStore
from vouchbook.plans.store.deliveries import MONTH, DeliveryStore
from vouchbook.plans.store.lookups import refresh_lookups
from vouchbook.plans.store.queries import referral_store_compact
from vouchbook.schema import CREATED, CATEGORICAL_COLUMNS, PHONE, REFERRER
from vouchbook.sources import batches
from vouchbook.sources.files import Location
from vouchbook.sources.tables import read_tables


def test_batches_write_partitioned_parquet_and_reject_conflicting_commits(
    spark, tmp_path
):
    table = batches.Table("log", "key div 10")
    folder = batches.BatchFolder(spark, str(tmp_path))
    for name, keys in {"first": [1, 11, None], "nothing": [], "2023-07": [1]}.items():
        with folder.new_batch(name) as batch:
            batch.write(
                table, make_dataframe(spark, [(key,) for key in keys], "key int")
            )
    with pytest.raises(OSError, match="Another job"), folder.new_batch(
        "slow"
    ) as slow_batch, folder.new_batch("fast"):
        slow_batch.replace(table, make_dataframe(spark, [], "key int"))

    assert folder.batch_names() == ["first", "nothing", "2023-07", "fast"]
    assert_same_rows(folder.read(table), [(1, 0), (1, 0), (11, 1), (None, None)])
    assert collect_sorted_column(spark.read.parquet(str(tmp_path)), "key") == [
        None,
        1,
        1,
        11,
    ]


def test_compaction_preserves_rows_and_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    extra_january_rows = [(100 + i % 5, *SHEET_ROWS[0][1:]) for i in range(20)]
    store = DeliveryStore(spark, str(tmp_path))
    for name in "abc":
        store.load(
            name, make_sheet_df(spark, SHEET_ROWS + MALFORMED_ROWS + extra_january_rows)
        )
    stored_rows = store.referrals().collect()
    quarantined_rows = store.quarantine().collect()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        store.compact(20)
    assert_same_rows(store.referrals(), stored_rows)

    stats_by_month = {row.created_month: row for row in store.compact(20).collect()}
    january_stats = stats_by_month.pop(date(2023, 1, 1))
    assert (
        january_stats[1:4] == (75, 75, 3)
        and 4 <= january_stats.n_files_after <= 7
        and january_stats.max_file_rows <= 20
    )
    assert sorted(row[1:] for row in stats_by_month.values()) == [
        (3, 3, 3, 1, 3),
        (6, 6, 3, 1, 6),
        (12, 12, 3, 1, 12),
    ]

    compacted_files = store.referrals().inputFiles()
    store.load("b", make_sheet_df(spark))
    store.compact(20)
    assert (
        sorted(store.referrals().inputFiles()) == sorted(compacted_files)
        and len(store.quarantine().inputFiles()) == 1
    )
    assert_same_rows(store.referrals(), stored_rows)
    assert_same_rows(store.quarantine(), quarantined_rows)

    store.load("d", make_sheet_df(spark))
    for file in tmp_path.glob("**/created_month=2023-0[12]-01/*.parquet"):
        file.write_text("corrupted on purpose, so that reading it would fail")
    march_df = referral_detail(
        store.referrals(), Selection(date(2023, 3, 1), date(2023, 3, 31))
    )
    assert collect_sorted_column(march_df, "referral_id") == [11] * 4 + [12] * 4


def test_delivery_store_supports_schema_evolution(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    sheet_df = make_sheet_df(spark, [SHEET_ROWS[5], MALFORMED_ROWS[0]])
    store.load(
        "a", sheet_df.withColumns({"canal": F.lit("web"), "zona": F.lit("norte")})
    )
    store.load(
        "b",
        sheet_df.withColumns(
            {"zona": F.lit(7), "visits": F.lit(2), PHONE: F.lit("+57 300")}
        ),
    )
    evolved_columns = [PHONE, "canal", "zona", "visits"]
    delivery_b_row = ("+57 300", None, "7", 2)
    february_rows = [("3000000006", "web", "norte", None), delivery_b_row]
    assert_same_rows(store.referrals().select(evolved_columns), february_rows)

    store.replay_quarantine()
    assert_same_rows(
        store.compact().select("n_rows_before", "n_rows_after", "n_files_before"),
        [(2, 2, 1), (2, 2, 2)],
    )
    assert_same_rows(
        store.referrals().select(evolved_columns),
        [*february_rows, ("3000000013", "web", "norte", None), delivery_b_row],
    )

    store.load("c", make_sheet_df(spark, SHEET_ROWS[:1]))
    for file in tmp_path.glob("**/created_month=2023-01-01/*.parquet"):
        file.write_text("corrupted on purpose, so that reading it would fail")
    february_df = referral_detail(
        store.referrals(), Selection(date(2023, 2, 1), date(2023, 2, 28))
    )
    assert_same_rows(february_df.select(evolved_columns), february_rows)


def test_compaction_query_reports_every_month(spark, awkward_dir):
    assert_compacted(referral_store_compact(spark, awkward_dir), awkward_dir)


def test_load_scans_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    sheet_df = make_sheet_df(spark, SHEET_ROWS + MALFORMED_ROWS)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(len(batch))
            yield batch

    DeliveryStore(spark, str(tmp_path)).load(
        "only", sheet_df.mapInArrow(count_rows, sheet_df.schema)
    )
    assert rows_read.value == len(SHEET_ROWS + MALFORMED_ROWS)


@pytest.mark.parametrize(
    "rows", [[], MALFORMED_ROWS, [*SHEET_ROWS, *MALFORMED_ROWS, (None,) * 9] * 2]
)
def test_load_stores_or_quarantines_every_row_without_data_loss(spark, tmp_path, rows):
    store = DeliveryStore(spark, str(tmp_path))
    sheet_df = make_sheet_df(spark, rows).withColumn("_malformed0", F.lit(1))
    store.load("only", sheet_df := sheet_df.withColumn("no. de visitas", F.lit(2)))
    stored_df = store.referrals().drop(MONTH)
    quarantined_df = store.quarantine()
    for actual_df, expected_df in [
        (stored_df, normalize(sheet_df)),
        (quarantined_df, get_malformed_rows(sheet_df)),
    ]:
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df.collect())
    monthly_counts = (
        store.referrals().groupBy(MONTH).agg(F.count("*"), F.count("*")).collect()
    )
    assert_same_rows(
        store.compact().select(MONTH, "n_rows_before", "n_rows_after"), monthly_counts
    )


def test_compaction_report_does_not_rescan_deliveries(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    store.load("only", make_sheet_df(spark))
    report_df = store.compact()
    for file in tmp_path.glob("*delivery*/**/*.parquet"):
        file.write_text("corrupted on purpose, so that reading it would fail")
    assert collect_sorted_column(report_df, "n_rows_before") == [1, 2, 4, 5]


def test_load_is_idempotent_and_reads_prune_month_partitions(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    store.load("nothing", make_sheet_df(spark, []))
    assert store.referrals().count() == 0
    store.load("first", make_sheet_df(spark, SHEET_ROWS[1:]))
    for _ in range(2):
        store.load("late", make_sheet_df(spark, SHEET_ROWS[:1] + MALFORMED_ROWS))
    assert collect_sorted_column(store.referrals(), "referral_id") == list(range(1, 13))
    assert collect_sorted_column(store.quarantine(), "referral_id") == [13, 14]

    for file in tmp_path.glob("**/created_month=2023-0[23]-01/*.parquet"):
        file.write_text("corrupted on purpose, so that reading it would fail")
    january_df = referral_detail(
        store.referrals(), Selection(date(2023, 1, 1), date(2023, 1, 31))
    )
    assert collect_sorted_column(january_df, "referral_id") == [1, 2, 3, 4]


def test_quarantine_replay_restores_only_repairable_rows_exactly_once(
    spark, tmp_path, monkeypatch
):
    repairable = {
        " 5/1/2023 ": datetime(2023, 1, 5),
        "2023/01/5": datetime(2023, 1, 5),
        "44931": datetime(2023, 1, 5),
    }
    repairable |= {
        f"2023-1-5T10:30{suffix}": datetime(2023, 1, 5, 10, 30)
        for suffix in ("Z", ":00.0-05:00", "+01:00")
    }
    unrepairable = [
        "1/13/2023",
        "2023/2/30",
        "4493",
        "449310",
        "2023-01-05Z",
        "2023-01-05 10:30 +01:00",
        "5/1/2023 10:30",
    ]
    rows = [
        (i, "Ana", raw_date, *SHEET_ROWS[0][3:])
        for i, raw_date in enumerate([*repairable, *unrepairable])
    ]
    store = DeliveryStore(spark, str(tmp_path))
    store.load(
        "only",
        make_sheet_df(
            spark, [*rows, (99, "Ana", "5/1/2023", "pendiente", *SHEET_ROWS[0][4:])]
        ),
    )
    quarantined_rows = store.quarantine().collect()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(batches.Batch, "replace", lambda *_: 1 / 0)
        store.replay_quarantine()
    for _ in range(2):
        store.replay_quarantine()
    assert_same_rows(
        store.referrals().select("referral_id", CREATED), enumerate(repairable.values())
    )
    assert_same_rows(
        store.quarantine(),
        [row for row in quarantined_rows if row.referral_id >= len(repairable)],
    )


def test_load_rejects_delivery_missing_required_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match=f"{REFERRER}, {PHONE}"):
        DeliveryStore(spark, str(tmp_path)).load(
            "first", make_sheet_df(spark).drop(REFERRER, PHONE)
        )


def test_stale_duplicate_and_failed_merges_leave_records_unchanged(spark, tmp_path):
    def get_current_records():
        return store.referrals().select("referral_id", REFERRER, "last_change_id")

    store = RecordStore(spark, str(tmp_path))
    store.initialize(make_sheet_df(spark, SHEET_ROWS[:4] * 2))
    newer_changes = [
        make_change_row(1, 1, 5, "Eva"),
        make_change_row(2, 2, 5, deleted=True),
    ]
    newer_changes += [
        make_change_row(3, 9, 5, deleted=True),
        make_change_row(4, 3, 1, deleted=True),
    ]
    older_changes = [
        make_change_row(5, 1, 4, "Old"),
        make_change_row(6, 2, 4, "Old"),
        make_change_row(7, 9, 4, "Old"),
        make_change_row(8, 3, 1, "Revived"),
    ]
    for batch in (newer_changes, older_changes, newer_changes):
        store.merge(make_dataframe(spark, batch, CHANGE_SCHEMA))
    expected = [(1, "Eva", 1), (3, "Revived", 8), (4, "Beto", None)]
    assert_same_rows(get_current_records(), expected)

    error_expr = F.raise_error("made-up failure").cast("string")
    failing_df = make_dataframe(
        spark, [make_change_row(9, 4, 9, "New")], CHANGE_SCHEMA
    ).withColumn(REFERRER, error_expr)
    with pytest.raises(Exception, match="made-up failure"):
        store.merge(failing_df)
    assert_same_rows(get_current_records(), expected)

    store.compact()
    assert (
        sum(
            len(pq.read_table(file))
            for file in tmp_path.glob("*compaction*/**/*.parquet")
        )
        == 5
    )
    store.merge(make_dataframe(spark, older_changes, CHANGE_SCHEMA))
    assert_same_rows(get_current_records(), expected)


def test_merge_reads_only_affected_partitions(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path), ids_per_range=4)
    store.initialize(make_sheet_df(spark))
    unaffected_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("**/stored_bucket=[023]/*.parquet")
    }
    for file in unaffected_files:
        file.write_text("corrupted on purpose, so that reading it would fail")
    store.merge(make_dataframe(spark, [make_change_row(1, 5, 1, "Eva")], CHANGE_SCHEMA))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert len(unaffected_files) == 3 and collect_sorted_column(
        store.referrals(), "last_change_id"
    ) == [None] * 11 + [1]
    with pytest.raises(ValueError, match="not partitioned by"):
        RecordStore(spark, str(tmp_path)).referrals()


def test_refresh_lookups_preserves_all_columns(spark, awkward_dir):
    sheet_df, subscriptions_df, sites_df = read_tables(
        spark, awkward_dir, "referrals", "subscriptions", "sites"
    )
    assert refresh_lookups(sheet_df, subscriptions_df, sites_df).columns == [
        *sheet_df.columns,
        "is_stale",
        "has_broken_link",
    ]


def run_refresh(spark, key_rows):
    """Refresh lookups for ``(referral_id, suscripcion_id, site_id)`` rows whose denormalized columns are all "a"."""
    sheet_df = make_dataframe(
        spark, key_rows, "referral_id bigint, suscripcion_id bigint, site_id bigint"
    )
    subscriptions = [
        (0, "a", "a"),
        (1, "b", None),
        (2, None, None),
        (None, "c", "c"),
        (3, "d", "d"),
        (3, "e", "e"),
    ]
    return refresh_lookups(
        sheet_df.withColumns(
            dict.fromkeys([*CATEGORICAL_COLUMNS, "notas"], F.lit("a"))
        ),
        make_dataframe(
            spark,
            subscriptions,
            "suscripcion_id bigint, suscripcion_status string, instal_valid string",
        ),
        make_dataframe(
            spark, [(0, "a"), (None, "c")], "site_id bigint, state_stepper string"
        ).hint("broadcast"),
    )


def test_refresh_lookups_shuffles_wide_rows_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = run_refresh(spark, [(i, i % 3, 0) for i in range(9)])
    result_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("notas" in columns for columns in exchange_inputs) == 1


@pytest.mark.parametrize("threshold", [-1, "10m"])
def test_refresh_lookups_handles_null_duplicate_and_orphaned_keys(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    expected = [
        (0, 0, 0, "a", "a", "a", False, False),
        (None, 1, 0, "b", None, "a", True, False),
        (1, None, None, None, None, None, True, False),
        (2, 2, 0, None, None, "a", True, False),
        (3, 9, 0, None, None, "a", True, True),
        (4, 0, 9, "a", "a", None, True, True),
        (5, 3, 0, "d", "d", "a", True, False),
        (5, 3, 0, "e", "e", "a", True, False),
    ]
    assert_same_rows(
        run_refresh(spark, [row[:3] for row in expected] * 2).drop("notas"), expected
    )
    assert run_refresh(spark, []).isEmpty()

    [deduplicated_row] = run_refresh(
        spark, [(7, 1, 0), (7, 0, 0), (7, None, 0)]
    ).collect()
    assert (
        deduplicated_row.suscripcion_status
        == {0: "a", 1: "b", None: None}[deduplicated_row.suscripcion_id]
    )


def test_deduplication_preserves_all_columns_and_is_idempotent(spark):
    sheet_df = make_sheet_df(spark, SHEET_ROWS + SHEET_ROWS[3:4])
    deduplicated_rows = get_surviving_records(
        sheet_df, duplicate_groups(sheet_df)
    ).collect()
    assert_same_rows(deduplicated_rows, SHEET_ROWS[:2] + SHEET_ROWS[3:])
    assert (
        collect_sorted_column(
            duplicate_groups(make_sheet_df(spark, deduplicated_rows)), "n_rows"
        )
        == [1] * 11
    )
