"""Compare graph jobs with brute-force implementations on a graph with edge cases such as chains, cycles and stars."""

from itertools import pairwise
from random import Random

import pytest

from tests.support import graph_results
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.sheets import make_dataframe
from vouchbook.catalog import QUERIES
from vouchbook.plans.network import customers

LINK_SCHEMA = "referrer bigint, referred bigint, referral_id bigint"


@pytest.fixture(scope="module")
def links():
    rng = Random(5)
    long_chain = pairwise(range(300))
    cycles = [
        *pairwise([*range(300, 370), 300]),
        (370, 371),
        (371, 370),
        *pairwise([372, 373, 374, 375, 372]),
    ]
    cycle_branches = [(rng.randrange(300, node), node) for node in range(376, 500)]
    star = [(500, node) for node in range(501, 800)]
    cycle_connectors = [(371, 800), (800, 801), (801, 372), (375, 802), (802, 375)]
    random_edges = [rng.sample(range(803, 850), 2) for _ in range(65)]
    node_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1_000, 1_000), 848)]
    edges = [
        *long_chain,
        *cycles,
        *cycle_branches,
        *star,
        *cycle_connectors,
        *random_edges,
        *cycles,
    ]
    return [
        (node_ids[src], node_ids[dst], referral_id)
        for referral_id, (src, dst) in enumerate(edges)
    ]


@pytest.mark.parametrize("job", ["chain_roots", "downlines", "networks", "rings"])
def test_job_matches_brute_force(spark, links, job):
    result_df = getattr(customers, job)(
        make_dataframe(spark, links, LINK_SCHEMA).coalesce(2)
    )
    assert_same_rows(result_df, getattr(graph_results, job)(links))


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_merge_across_partitions(spark, links, configure):
    configure({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(
        customers.networks(make_dataframe(spark, links, LINK_SCHEMA)),
        graph_results.networks(links),
    )


def test_catalog_queries_match_brute_force(spark, awkward_dir):
    edges = run_reference_sql("SELECT * FROM links", awkward_dir).to_numpy().tolist()
    assert_same_rows(
        QUERIES["referral_networks"](spark, awkward_dir), graph_results.networks(edges)
    )
    scores = dict(QUERIES["referrer_influence"](spark, awkward_dir).collect())
    assert scores == pytest.approx(graph_results.influence(edges), rel=1e-10)


def test_influence_matches_iterative_reference(spark, links):
    scores = dict(
        customers.influence(
            make_dataframe(spark, links, LINK_SCHEMA).coalesce(2)
        ).collect()
    )
    assert scores == pytest.approx(graph_results.influence(links), rel=1e-12)


def test_influence_on_shallow_tree(spark):
    edges = [(1, 2, 1), (1, 3, 2), (4, 3, 3)]
    scores = dict(
        customers.influence(make_dataframe(spark, edges, LINK_SCHEMA)).collect()
    )
    assert scores == pytest.approx(graph_results.influence(edges), rel=1e-12)
