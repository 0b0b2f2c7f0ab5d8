"""Test that each query with a SQL equivalent returns the same column names, types and rows as that SQL."""

import pytest

from tests.support.compare import assert_matches_sql
from vouchbook.catalog import QUERIES
from vouchbook.operators.skew import HOT_KEY_ROWS_SETTING
from vouchbook.plans.sql import load_equivalent_sql


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_equivalent_sql(query)]
)
def test_query_matches_equivalent_sql(spark, awkward_dir, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, awkward_dir), load_equivalent_sql(query), awkward_dir
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "referral_status_history",
        "subscription_attribution",
        "ineligible_referrals",
        "saved_report_rankings",
    ],
)
def test_splitting_hot_keys_preserves_results(spark, awkward_dir, configure, name):
    configure({HOT_KEY_ROWS_SETTING: 40, "spark.sql.autoBroadcastJoinThreshold": -1})
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, awkward_dir), load_equivalent_sql(query), awkward_dir
    )
