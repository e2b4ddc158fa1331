import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import make_df, collect_sorted
from waxledger.operators.graph.communities import detect_communities
from waxledger.operators.graph.components import flatten_to_stars, connected_components
from waxledger.operators.graph.disjoint_sets import MAX_EDGES_PER_TASK
from waxledger.operators.graph.hops import shortest_path_lengths
from waxledger.operators.graph.pagerank import pagerank
from waxledger.operators.graph.spanning_forest import (
    EDGE_SCHEMA,
    minimum_spanning_forest,
)

WEIGHTED_EDGE_SCHEMA = "a bigint, b bigint, weight bigint"


def random_edges(
    node_id_limit: int, count: int, seed: int
) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    return [
        (a, b, rng.randint(1, 4))
        for a, b in rng.sample(list(combinations(range(-5, node_id_limit), 2)), count)
    ]


def planted_partition_edges(
    num_groups: int, size: int, inside: float, outside: float
) -> list[tuple[int, int, int]]:
    rng = random.Random(3)
    pairs = combinations(range(num_groups * size), 2)
    return [
        (a, b, 1)
        for a, b in pairs
        if rng.random() < (inside if a // size == b // size else outside)
    ]


def test_connected_components_of_chains_hubs_and_random_edges(spark):
    chain = [(node, node + 1, 1) for node in range(1000, 1400)]
    hub = [(2**62, node, 1) for node in range(2000, 2300)]
    edges = [*chain, *hub, *random_edges(300, 200, seed=1) * 2]
    components_df = connected_components(
        make_df(spark, [*edges, (5000, 5000, 1)], WEIGHTED_EDGE_SCHEMA)
    )
    assert collect_sorted(components_df) == sorted(
        brute_force.components(edges).items()
    )


def test_flatten_to_stars_preserves_components_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    edges = [
        *((node, node + 1, 1) for node in range(1000, 1100)),
        *random_edges(300, 200, seed=1) * 2,
    ]
    stars = collect_sorted(
        flatten_to_stars(
            make_df(spark, [*edges, *[(5000, 5000, 1)] * 50], WEIGHTED_EDGE_SCHEMA)
        )
    )
    assert len(stars) <= len(edges)
    assert brute_force.components(stars) == brute_force.components(edges)


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 20])
def test_spanning_forest_breaks_weight_ties_deterministically(
    spark, side_by_side, task_edges
):
    edges = [
        (a, b, float(weight)) for a, b, weight in random_edges(200, 500, seed=2)
    ] + [(900, 901, 0.0)] * 3
    forest_df = side_by_side(
        lambda task_edges: minimum_spanning_forest(
            make_df(spark, edges, EDGE_SCHEMA), task_edges
        )
    )
    assert collect_sorted(forest_df) == sorted(brute_force.spanning_forest(edges))


def test_pagerank_solves_linear_system_within_tolerance(spark):
    star = [(500, leaf, 1 + leaf % 50) for leaf in range(501, 800)]
    chain = [(node, node + 1, 1) for node in range(900, 950)]
    edges = [*random_edges(100, 150, seed=4), *star, *chain]
    groups = [(a, b) for a, b, weight in edges for _ in range(weight)] + [
        (5000,),
        range(90, 130),
    ]
    members = [
        (owner, element) for element, group in enumerate(groups) for owner in group
    ]
    weights = Counter(pair for group in groups for pair in combinations(group, 2))
    expected = brute_force.pagerank(
        [(*pair, weight) for pair, weight in weights.items()]
    )
    scores_df = pagerank(
        make_df(spark, members, "owner bigint, element bigint"), tolerance=1e-9
    )
    assert dict(collect_sorted(scores_df)) == pytest.approx(expected, rel=1e-9, abs=0)


def test_shortest_paths_traverse_long_chain_and_cross_large_group_in_one_hop(spark):
    chain = [(group, node) for group in range(20) for node in (group, group + 1)]
    large_group = [(100, node) for node in (3, *range(1000, 3000))]
    members_df = make_df(
        spark,
        [*chain, *large_group, (200, 5000), (200, 5001)],
        "grouping_key bigint, node bigint",
    )
    expected = [(node, node) for node in range(21)] + [
        (node, 4) for node in range(1000, 3000)
    ]
    assert collect_sorted(shortest_path_lengths(0, members_df)) == expected


@pytest.mark.parametrize(
    "edges",
    [
        planted_partition_edges(8, 12, inside=0.6, outside=0.02),
        planted_partition_edges(10, 30, inside=0.25, outside=0.015),
        random_edges(400, 700, seed=5),
        [
            *random_edges(400, 400, seed=6),
            *((node, 999, 1 + node % 3) for node in range(0, 400, 2)),
        ],
        [(node, node + 1, node + 1) for node in range(60)],
    ],
    ids=["tight circles", "loose circles", "random", "hub", "rising chain"],
)
def test_communities_are_connected_with_modularity_close_to_louvain(
    spark, side_by_side, edges
):
    community = side_by_side(
        lambda edges: dict(
            collect_sorted(
                detect_communities(make_df(spark, edges, WEIGHTED_EDGE_SCHEMA))
            )
        )
    )
    intra_community_edges = [
        (a, b) for a, b, _ in edges if community[a] == community[b]
    ]
    components = brute_force.components(
        [*intra_community_edges, *((node, node) for node in community)]
    )
    assert len(set(components.values())) == len(set(community.values()))
    assert brute_force.modularity(
        edges, community
    ) >= 0.85 * brute_force.louvain_modularity(edges)
