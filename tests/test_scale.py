"""Scalability tests: scan pruning, skew handling and avoiding work that is quadratic in group size."""

import re
from datetime import datetime
from itertools import combinations
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.sheets import make_dataframe, make_sheet_df
from vouchbook.catalog import QUERIES
from vouchbook.operators.ranking import top_n_per_group, with_global_position
from vouchbook.operators.similarity import find_one_edit_pairs, find_overlapping_sets
from vouchbook.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    SLICE,
    find_hot_keys,
    lookup_join,
    tiled_join,
)
from vouchbook.operators.timelines import (
    Timelines,
    lead_value,
    max_before,
    lag_value,
    sum_before,
)
from vouchbook.operators.versions import deduplicate_by_key
from vouchbook.plans.audit.abuse import ineligible_referrals
from vouchbook.plans.audit.credit import attribute_subscriptions
from vouchbook.plans.report.facets import facet_cube
from vouchbook.schema import COUNT, CATEGORICAL_COLUMNS, REFERRER
from vouchbook.workspace import new_scratch_path, get_checkpoint_dir


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_count_prunes_columns_and_parses_each_date_once(spark, awkward_dir, plan_of):
    plan = plan_of(
        QUERIES["filter_install_valid"](spark, awkward_dir).groupBy(REFERRER).count()
    )
    assert "EqualTo(instal_valid,si)" in re.search(r"PushedFilters: .*", plan)[0]
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 4
    assert plan.count("RLIKE") == 2
    assert "Python" not in plan


def test_default_date_range_requires_no_join(spark, awkward_dir, plan_of):
    assert "Join" not in plan_of(QUERIES["referrer_counts"](spark, awkward_dir))


@pytest.mark.parametrize(
    "name", ["referral_bursts", "monthly_top_referrers", "referrer_period_comparison"]
)
def test_queries_that_reuse_an_aggregate_scan_once(spark, awkward_dir, plan_of, name):
    result_df = QUERIES[name](spark, awkward_dir)
    result_df.collect()
    assert plan_of(result_df).split("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_facet_cube_excludes_referrer_from_expand(spark, plan_of):
    [expand_node] = re.findall(
        r"\) Expand.*\nInput.*", plan_of(facet_cube(make_sheet_df(spark)))
    )
    assert REFERRER not in expand_node


@pytest.mark.parametrize("n_rows", [0, 1, 600])
def test_facet_cube_counts_distinct_referrers_in_every_subtotal(spark, n_rows):
    rng, values = Random(4), [None, "", "a", "A"]
    referrers = [None, "", *["busy"] * 20, *map(str, range(60))]
    rows = [(*rng.choices(values, k=3), rng.choice(referrers)) for _ in range(n_rows)]
    sheet_df = make_dataframe(
        spark,
        rows + rows[:99],
        ", ".join(f"{name} string" for name in (*CATEGORICAL_COLUMNS, REFERRER)),
    )
    grouping_flags = [F.grouping(facet) == 1 for facet in CATEGORICAL_COLUMNS]
    expected = (
        sheet_df.cube(*CATEGORICAL_COLUMNS)
        .agg(*grouping_flags, F.count("*"), F.count_distinct(REFERRER))
        .collect()
    )
    assert_same_rows(
        facet_cube(sheet_df), [(*row[3:6], *row[:3], *row[6:]) for row in expected]
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    counts_df = (
        spark.range(100)
        .select("id", F.hash("id"), F.sign("id"))
        .toDF(REFERRER, COUNT, "group")
    )
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(top_n_per_group(counts_df, "group", 10))
    )


@pytest.mark.usefixtures("many_partitions")
def test_global_positions_are_consecutive_across_partitions_with_ties(spark):
    rng = Random(1)
    counts = [(f"name {i}", rng.choice([1, 1, 1, 1, 2, 9])) for i in range(2_000)]
    ranking_df = with_global_position(
        make_dataframe(spark, counts, f"{REFERRER} string, {COUNT} bigint")
    )
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0]))
    assert ranking_df.collect() == [
        (*row, position) for position, row in enumerate(sorted_counts, 1)
    ]
    assert (
        max(
            size
            for _, size in ranking_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1_000))
    )
    totals_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert max(totals_df.collect()) == (1_000, 49_999, 49_000)
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.usefixtures("many_partitions")
def test_lookup_join_distributes_null_keys_without_matching_them(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(800).withColumn("key", F.when(F.col("id") < 8, F.col("id")))
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("id"), F.count("count"))
        .collect()
    )
    assert (
        max(size for _, size, _ in partitions) < 200
        and sum(n_matched for _, _, n_matched in partitions) == 8
    )


@pytest.mark.usefixtures("many_partitions")
def test_timelines_split_hot_keys_and_match_native_window_functions(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 200})
    rng = Random(2)
    rows = [
        (rng.choice([0, 1, rng.randrange(50)]), event_time, rng.randrange(1_000))
        for event_time in range(1_500)
    ]
    events_df = make_dataframe(spark, rows + rows[:99], "key int, at int, value int")
    value = F.col("value")
    timelines = Timelines.of(events_df, "key", ["at"])
    assert (
        max(size for _, size in timelines.sliced.groupBy(SLICE).count().collect()) < 250
    )

    predicate = ~F.col("at").between(300, 1_100)
    windowed = timelines.where(predicate).look(
        a=lag_value(value),
        b=lead_value(value),
        c=sum_before(value),
        d=max_before(value),
    )
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offset_exprs = F.lag(value).over(window), F.lead(value).over(window)
    running_aggs = F.zeroifnull(F.sum(value).over(preceding_window)), F.max(value).over(
        preceding_window
    )
    assert_same_rows(
        windowed.events(),
        events_df.distinct()
        .where(predicate)
        .select("*", *offset_exprs, *running_aggs)
        .collect(),
    )


@pytest.mark.parametrize("n_events", [2_000, 8_000])
def test_timeline_partition_size_stays_bounded_as_input_grows(
    spark, configure, n_events
):
    configure({HOT_KEY_ROWS_SETTING: 100})
    events_df = spark.range(n_events).withColumn("key", F.floor(F.col("id") / 2))
    lagged_df = (
        Timelines.of(events_df, "key", ["id"])
        .look(before=lag_value(F.col("id")))
        .events()
    )
    partitions = (
        lagged_df.groupBy(F.spark_partition_id())
        .agg(F.count("id"), F.count("before"))
        .collect()
    )
    _, sizes, lag_counts = zip(*partitions)
    assert max(sizes) < 600 and (sum(sizes), sum(lag_counts)) == (
        n_events,
        n_events / 2,
    )


def make_referred_subscribers(spark, n_people, started_at):
    """Build synthetic referral and subscription DataFrames with one row per person, referred on 2023-01-01."""
    phones = list(enumerate(range(3_000_000_000, 3_000_000_000 + n_people)))
    referrals = [
        (i, "Ana", "2023-01-01", None, float(phone), 1, None, None, None)
        for i, phone in phones
    ]
    subscriptions = [(i, str(phone), 2, started_at, None) for i, phone in phones]
    timestamp_fields = "started_at timestamp_ntz, cancelled_at timestamp_ntz"
    schema = f"suscripcion_id bigint, phone string, codigo_referidos bigint, {timestamp_fields}"
    return make_sheet_df(spark, referrals), make_dataframe(spark, subscriptions, schema)


def get_person_partition_count(plan: str) -> int:
    return int(
        re.search(r"hashpartitioning\(person#\w+, (\d+)\), REPARTITION", plan)[1]
    )


def test_eligibility_check_scales_partitions_with_event_count(
    spark, configure, plan_of
):
    configure({HOT_KEY_ROWS_SETTING: 25})
    ineligible_df = ineligible_referrals(
        *make_referred_subscribers(spark, 1_000, datetime(2022, 1, 1))
    )
    assert get_person_partition_count(plan_of(ineligible_df)) >= 20
    assert_same_rows(ineligible_df, [(i, 1, False, True) for i in range(1_000)])


def test_attribution_scales_partitions_with_referrals_and_both_window_bounds(
    spark, configure, plan_of
):
    configure({HOT_KEY_ROWS_SETTING: 25})
    sheet_df, subscriptions_df = make_referred_subscribers(
        spark, 1_000, datetime(2023, 1, 31)
    )
    attributed_df = attribute_subscriptions(
        subscriptions_df,
        sheet_df.withColumn("suscripcion_id", F.col("referral_id")),
        30,
    )
    assert get_person_partition_count(plan_of(attributed_df)) >= 30
    assert_same_rows(attributed_df, [(i, i, 1, 1, True) for i in range(1_000)])


def test_deduplication_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(0, 20_000, numPartitions=2).select(
        F.least("id", F.lit(3)).alias("key")
    )
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(deduplicate_by_key(df, "key"))
    )
    assert_same_rows(deduplicate_by_key(df, "key"), [(0,), (1,), (2,), (3,)])


def test_item_shared_by_all_sets_does_not_cause_join_explosion(spark):
    common_item_df = spark.range(200_000).select("id", F.lit(0)).toDF("owner", "item")
    rare_items_df = make_dataframe(
        spark, [(1, 5), (2, 5), (2, 6), (3, 6), (3, 5)], "owner bigint, item bigint"
    )
    assert_same_rows(
        find_overlapping_sets(common_item_df.union(rare_items_df), "owner", "item"),
        [(1, 2, 2), (1, 3, 2), (2, 3, 3)],
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(1_200).select(
        "id", F.when(F.col("id") > 0, F.least("id", F.lit(100))).alias("key")
    )
    left_df = df.toDF("a", "key")
    right_df = df.toDF("b", "key")
    pairs_df = tiled_join(left_df, right_df, ["key"])
    checksum_aggs = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    assert (
        pairs_df.agg(*checksum_aggs).first()
        == left_df.join(right_df, "key").agg(*checksum_aggs).first()
    )
    assert (
        max(
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1_100**2 / 3
    )


def test_overlapping_sets_returns_all_pairs_sharing_two_items(spark):
    memberships_df = (
        spark.range(600).select("id", F.explode(F.lit([7, 8]))).toDF("owner", "item")
    )
    pair_counts_df = (
        find_overlapping_sets(memberships_df, "owner", "item")
        .groupBy("n_shared")
        .count()
    )
    assert pair_counts_df.collect() == [(2, 600 * 599 // 2)]


def test_hot_key_count_is_not_capped(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 2})
    assert (
        find_hot_keys(spark.range(24_001), F.floor(F.col("id") / 2)).count() == 12_000
    )


def test_one_edit_pairs_match_brute_force_at_any_length(spark):
    def is_one_edit_apart(a, b):
        prefix_len = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        return (
            a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
            or a[prefix_len:] == b[prefix_len + 1 :]
        )

    rng = Random(3)
    texts = {
        "".join(rng.choices("añ\N{GLOWING STAR}", k=rng.randrange(5)))
        for _ in range(80)
    }
    for length in (127, 128, 129, 256, 20_000):
        text = "".join(rng.choices("abc", k=length))
        for i in (0, 126, 127, 128, length - 1):
            texts |= {
                text,
                text[:i] + text[i + 1 :],
                text[:i] + "x" + text[i + 1 :],
                text[:i] + "x" + text[i:],
            }
    df = make_dataframe(spark, [(text,) for text in texts], "text string")
    pairs_df = find_one_edit_pairs(df, df, "text").where(
        F.col("left_text") < F.col("right_text")
    )
    assert_same_rows(
        pairs_df,
        [pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)],
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "table").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
