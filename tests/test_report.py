"""Tests for the referral report, using a dataset small enough to verify by hand."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_sorted_column
from tests.support.sheets import (
    MALFORMED_ROWS,
    SHEET_ROWS,
    make_dataframe,
    make_sheet_df,
)
from vouchbook import (
    MalformedDateError,
    MissingColumnsError,
    Selection,
    referral_detail,
    top_referrers,
)
from vouchbook.operators import profiling
from vouchbook.operators.normalize import ids_to_string, normalize, parse_dates
from vouchbook.operators.ranking import count_by
from vouchbook.plans.report.facets import facet_counts, filter_funnel
from vouchbook.schema import (
    CREATED,
    CATEGORICAL_COLUMNS,
    INSTALL_VALID,
    PHONE,
    STATUS,
    with_workbook_headers,
)

JANUARY = (date(2023, 1, 1), date(2023, 1, 31))
DEFAULT_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]


@pytest.fixture(scope="module")
def sheet(spark):
    return make_sheet_df(spark, SHEET_ROWS + MALFORMED_ROWS)


@pytest.mark.parametrize(
    ("selection", "ids"),
    [
        (Selection(), DEFAULT_IDS),
        (Selection(whole_end_day=True), [*DEFAULT_IDS, 12]),
        (Selection(*JANUARY), [1, 2, 3, 4]),
        (Selection(*JANUARY, whole_end_day=True), [1, 2, 3, 4, 5]),
        (Selection(end=datetime(2023, 1, 31, 23, 0)), [1, 2, 3, 4]),
        (Selection(date(2023, 2, 1), date(2023, 1, 1)), []),
        (Selection(statuses=["activa"]), [1, 2, 3, 6, 8, 9]),
        (Selection(statuses=["cancelada", None]), [4, 5, 11]),
        (Selection(statuses=[None]), [5, 11]),
        (Selection(statuses=["prueba"]), []),
        (Selection(installs=["si"]), [1, 4, 6, 9]),
        (Selection(site_states=["agendado"]), [2, 3, 5, 8, 11]),
        (
            Selection(statuses=["activa"], installs=["si"], site_states=["instalado"]),
            [1, 6, 9],
        ),
        (Selection(counts=[1, 3]), DEFAULT_IDS),
    ],
)
def test_detail_rows_match_selection(sheet, selection, ids):
    assert (
        collect_sorted_column(referral_detail(sheet, selection), "referral_id") == ids
    )


@pytest.mark.parametrize(
    ("selection", "limit", "ranking"),
    [
        (
            Selection(),
            None,
            [
                ("Ana", 3, 1),
                ("Beto", 2, 2),
                ("Íñigo", 2, 3),
                ("Eli", 1, 4),
                ("ana", 1, 5),
            ],
        ),
        (Selection(), 2, [("Ana", 3, 1), ("Beto", 2, 2)]),
        (Selection(counts=[1, 3]), None, [("Ana", 3, 1), ("Eli", 1, 2), ("ana", 1, 3)]),
        (Selection(statuses=["prueba"]), None, []),
    ],
)
def test_top_referrers_are_sorted_by_rank(sheet, selection, limit, ranking):
    assert top_referrers(sheet, selection, limit=limit).collect() == ranking


def test_malformed_rows_are_quarantined_with_raw_values(spark, sheet, tmp_path):
    referral_detail(sheet, quarantine=str(tmp_path / "quarantine"))
    reasons = [
        "malformed date in created_referido",
        "malformed date in instalaciones_tiempo_kustomer",
    ]
    expected = [(*row, reason) for row, reason in zip(MALFORMED_ROWS, reasons)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_malformed_rows_are_quarantined_unless_disabled(spark, sheet, caplog):
    referral_detail(sheet, quarantine=False)
    referral_detail(sheet)
    ((count, path),) = (
        record.args for record in caplog.records if record.levelname == "WARNING"
    )
    assert count == 2 and collect_sorted_column(
        spark.read.parquet(path), "referral_id"
    ) == [13, 14]


def test_strict_mode_raises_on_malformed_date_even_if_unused(spark):
    referrals_df = make_sheet_df(spark, SHEET_ROWS + MALFORMED_ROWS[1:])
    with pytest.raises(MalformedDateError, match="pendiente"):
        top_referrers(referrals_df, Selection(*JANUARY), strict=True)
    with pytest.raises(MalformedDateError):
        parse_dates(referrals_df, strict=True)
    assert parse_dates(make_sheet_df(spark), strict=True).count() == len(SHEET_ROWS)


def test_error_lists_all_missing_columns(sheet):
    with pytest.raises(MissingColumnsError, match=f"{PHONE}, {STATUS}"):
        referral_detail(sheet.drop(STATUS, PHONE))


def test_rejects_string_passed_as_filter_list(sheet):
    with pytest.raises(TypeError):
        referral_detail(sheet, Selection(statuses="activa"))


def test_typed_tables_with_workbook_headers_are_accepted(sheet):
    typed_df = with_workbook_headers(
        normalize(sheet).withColumn(INSTALL_VALID, F.col(INSTALL_VALID) == "si")
    )
    detail_df = referral_detail(
        typed_df.withColumn("x.1", F.lit(0)), Selection(installs=[True])
    )
    assert collect_sorted_column(detail_df, "referral_id") == [1, 4, 6, 9]
    assert detail_df.columns == [*sheet.columns, "x.1"]


def test_converts_identifiers_to_strings(spark):
    df = make_dataframe(
        spark,
        [(3000000001.0, 101, "007"), (12.5, None, None)],
        "a double, b bigint, c string",
    )
    assert ids_to_string(df, df.columns).collect() == [
        ("3000000001", "101", "007"),
        ("12.5", None, None),
    ]
    legacy_df = ids_to_string(df, df.columns, legacy=True)
    assert legacy_df.collect() == [
        ("3000000001.0", "101", "007"),
        ("12.5", "nan", "nan"),
    ]


def test_distinct_values_include_rows_with_missing_dates(sheet):
    statuses = collect_sorted_column(profiling.distinct_values(sheet, STATUS), STATUS)
    assert statuses == [None, "activa", "cancelada", "pausada", "prueba"]


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        (SHEET_ROWS, (12, 11, 0, True)),
        (SHEET_ROWS + MALFORMED_ROWS, (14, 12, 2, False)),
        (SHEET_ROWS[9:10], (1, 0, 0, False)),
        ([], (0, 0, 0, False)),
    ],
)
def test_date_validation(spark, rows, verdict):
    assert profiling.validate_dates(make_sheet_df(spark, rows)).collect() == [verdict]


def test_summaries_return_zero_counts_for_empty_input(spark):
    empty_df = make_sheet_df(spark, [])
    assert profiling.date_bounds(empty_df).collect() == [(None, None, None, None, 0)]
    assert (
        collect_sorted_column(profiling.column_profile(empty_df), "n_null") == [0] * 8
    )
    assert (
        collect_sorted_column(filter_funnel(empty_df, Selection()), "n_rows") == [0] * 7
    )


def test_funnel_and_facet_counts_use_default_date_range(sheet):
    assert [row.n_rows for row in filter_funnel(sheet, Selection()).collect()] == [
        14,
        12,
        10,
        10,
        10,
        10,
        9,
    ]
    install_counts_df = (
        facet_counts(sheet, Selection())
        .where(F.col("facet") == INSTALL_VALID)
        .drop("facet")
    )
    assert_same_rows(
        install_counts_df, [("si", 4, False), ("no", 4, False), (None, 2, False)]
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*map(st.sampled_from, zip(*SHEET_ROWS, *MALFORMED_ROWS))),
        min_size=20,
        max_size=40,
    )
)
def test_selecting_all_facet_values_matches_default_and_counts_reconcile(spark, rows):
    referrals_df = make_sheet_df(spark, rows)
    facet_rows = profiling.facet_values(referrals_df).collect()
    full_selection = Selection(
        None,
        None,
        *(
            [value for name, value in facet_rows if name == facet]
            for facet in CATEGORICAL_COLUMNS
        ),
    )
    detail_rows = referral_detail(referrals_df).collect()
    assert_same_rows(
        referral_detail(referrals_df.repartition(3), full_selection), detail_rows
    )
    assert all(row[CREATED] for row in detail_rows)
    assert sum(
        collect_sorted_column(count_by(referral_detail(referrals_df)), "cuenta")
    ) == sum(row[1] is not None for row in detail_rows)
