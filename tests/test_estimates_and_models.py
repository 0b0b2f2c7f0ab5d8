"""Test that sketches stay within their error bounds and models outperform simple baselines on held-out referrals."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_column
from tests.support.quality import CHECKS
from tests.support.sheets import SHEET_ROWS, make_dataframe, make_sheet_df
from vouchbook.catalog import QUERIES
from vouchbook.functions.dates import parse_date_text
from vouchbook.plans.analytics.estimates import estimate_top_referrers
from vouchbook.plans.models.forecast import forecast_volume
from vouchbook.plans.models.installs import (
    predict_install_delay,
    predict_install_propensity,
)
from vouchbook.plans.models.segments import segment_referrers
from vouchbook.schema import CHANNEL, CREATED, INSTALL_VALID, REFERRER, SITE_ID
from vouchbook.sources.tables import read_tables


def make_small_sheet_df(spark, rows=SHEET_ROWS):
    return make_sheet_df(spark, rows).withColumns(
        {CHANNEL: F.lit("app"), SITE_ID: F.lit(None).cast("bigint")}
    )


@pytest.mark.parametrize("name", CHECKS)
def test_query_passes_quality_check(spark, test_data, name):
    data_dir = str(test_data / "sf0.1")
    CHECKS[name](QUERIES[name](spark, data_dir).toArrow().to_pandas(), data_dir)


@pytest.mark.parametrize("name", [name for name in CHECKS if name.startswith("approx")])
def test_sketches_handle_edge_case_rows(spark, awkward_dir, name):
    CHECKS[name](QUERIES[name](spark, awkward_dir).toArrow().to_pandas(), awkward_dir)


@pytest.mark.usefixtures("many_partitions")
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    frequent_name = F.when(row_id % 100 == 0, "on the threshold").when(
        row_id % 210 == 1, "below half"
    )
    referrals_df = spark.range(200_000).select(
        frequent_name.otherwise(row_id.cast("string")).alias(REFERRER)
    )
    ((referrer, estimate, total),) = estimate_top_referrers(referrals_df, 100).collect()
    assert (referrer, total) == (
        "on the threshold",
        200_000,
    ) and 2_000 <= estimate <= 2_600


def test_post_cutoff_labels_do_not_leak_into_predictions(spark, awkward_dir):
    referrals_df, sites_df = read_tables(spark, awkward_dir, "referrals", "sites")
    cut_off = date(2023, 4, 1)
    is_holdout = parse_date_text(F.col(CREATED)).cast("date") >= cut_off
    relabeled_df = referrals_df.withColumn(
        INSTALL_VALID, F.when(is_holdout, "si").otherwise(F.col(INSTALL_VALID))
    )
    before, after = (
        predict_install_propensity(df, sites_df, cut_off).drop("is_valid").collect()
        for df in (referrals_df, relabeled_df)
    )
    assert before and sorted(after) == sorted(before)


def test_future_referrals_do_not_leak_into_forecast(spark):
    start = date(2023, 2, 11)
    forecasts = [
        forecast_volume(make_small_sheet_df(spark, rows), start, 7)
        for rows in (SHEET_ROWS, SHEET_ROWS[:7])
    ]
    assert collect_sorted_column(forecasts[0], "n_forecast") == collect_sorted_column(
        forecasts[1], "n_forecast"
    )
    assert collect_sorted_column(forecasts[0], "n_actual") == [0, 0, 0, 0, 0, 1, 1]


def test_forecast_trains_on_full_history(spark):
    start = date(2023, 2, 11)
    old_rows = [(100 + n, "Ana", "2019-02-09", *SHEET_ROWS[0][3:]) for n in range(30)]
    forecast_df = forecast_volume(
        make_small_sheet_df(spark, SHEET_ROWS + old_rows), start, 7
    )
    assert (
        max(
            forecast_df.collect(), key=lambda row: row.n_forecast
        ).forecast_day.weekday()
        == date(2019, 2, 9).weekday()
    )


def test_forecast_zero_fills_empty_weeks_across_full_history(spark):
    """One active week, months of inactivity, then eight equally active weeks should produce an upward trend."""
    start = date(2023, 10, 1)
    active_days = [
        start - timedelta(days=days_ago)
        for days_ago in (*range(1, 57), *range(204, 211))
    ]
    rows = [
        (referral_id, "Ana", str(day), *SHEET_ROWS[0][3:])
        for referral_id, day in enumerate(active_days)
    ]
    assert (
        sum(
            collect_sorted_column(
                forecast_volume(make_small_sheet_df(spark, rows), start, 7),
                "n_forecast",
            )
        )
        > 8
    )


@pytest.mark.parametrize(
    ("cut_off", "probability", "days"),
    [(date(2020, 1, 1), 0.5, 0), (date(2023, 1, 2), 1, 9)],
)
def test_models_handle_insufficient_training_data(spark, cut_off, probability, days):
    sites_df = make_dataframe(
        spark, [], "site_id bigint, city string, state_stepper string"
    )
    assert set(
        collect_sorted_column(
            predict_install_propensity(make_small_sheet_df(spark), sites_df, cut_off),
            "probability",
        )
    ) == {probability}
    assert predict_install_delay(
        make_small_sheet_df(spark), sites_df, cut_off
    ).first().predicted_days == pytest.approx(days)


@pytest.mark.parametrize("size", [0, 1, 4])
def test_segmentation_handles_fewer_referrers_than_segments(spark, size):
    segments = collect_sorted_column(
        segment_referrers(make_small_sheet_df(spark, SHEET_ROWS[:size]), 5), "segment"
    )
    assert segments == list(range(len({row[5] for row in SHEET_ROWS[:size]})))
