"""Test connected components, set overlap and greedy coverage against pure Python reference implementations."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from forkline.operators.components import with_component_aggregates
from forkline.operators.sets import find_top_k_overlapping_sets, greedy_max_coverage
from forkline.plans.coverage.pairs import coverage
from forkline.plans.coverage.reach import delivery_markets, greedy_restaurant_cover
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def covered(spark, rough_dir) -> list[tuple]:
    return collect_sorted_tuples(coverage(spark, rough_dir))


@pytest.mark.parametrize(("name", "node_type"), [(int, "bigint"), (str, "string")])
def test_chain_and_star_components_merge_across_partitions(
    frame, configured, name, node_type
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(400)),
        *((500, leaf) for leaf in range(501, 900)),
        (950, 950),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ] * 2
    edges, nodes = [(name(a), name(b)) for a, b in edges], list(map(name, range(1400)))
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    actual_df = with_component_aggregates(
        frame(f"node {node_type}", [(node,) for node in nodes]),
        "node",
        frame(f"a {node_type}, b {node_type}", edges),
        smallest=F.min("node"),
        size=F.count("*"),
    )

    components = brute_force.connected_components(nodes, edges)
    assert_same_rows(
        collect_sorted_tuples(actual_df),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


@pytest.mark.parametrize("max_list", [0, 4, 256])
def test_top_k_overlap_counts_high_frequency_members_exactly(frame, max_list):
    rng = random.Random(2)
    rows = {(rng.randrange(60), rng.randrange(150)) for _ in range(400)}
    rows |= {(key, -1) for key in range(20, 100)} | {(500, 500)}
    rows |= {(key, member) for key in range(0, 100, 3) for member in (-2, -3, -4)}
    sets = brute_force.group_by_key(rows)

    actual_df = find_top_k_overlapping_sets(
        frame("key int, member int", sorted(rows)), "key", "member", 5, max_list
    )

    expected = []
    for key, members in sets.items():
        neighbors = sorted(
            (-len(members & other_members), other_key)
            for other_key, other_members in sets.items()
            if other_key != key and members & other_members
        )
        for rank, (neg_overlap, other_key) in enumerate(neighbors[:5], start=1):
            expected.append(
                (
                    key,
                    rank,
                    other_key,
                    -neg_overlap,
                    -neg_overlap / len(members | sets[other_key]),
                )
            )
    assert_same_rows(collect_sorted_tuples(actual_df), expected)


@pytest.mark.parametrize("max_list", [42, 256])
def test_greedy_cover_breaks_ties_and_stops_at_full_coverage(frame, max_list):
    rng = random.Random(3)
    groups = {
        "wide": {
            key: set(rng.sample(range(120), rng.randint(5, 30))) for key in range(300)
        },
        "copies": {key: set(range(20)) for key in range(200)}
        | {key: {key} for key in range(300, 303)},
        "single": {7: {1}},
    }
    rows = [
        (group, key, member)
        for group, sets in groups.items()
        for key in sets
        for member in sets[key]
    ]
    actual_df = greedy_max_coverage(
        frame("metro string, key int, member int", rows),
        "metro",
        "key",
        "member",
        6,
        max_list,
    )
    expected = [
        (group, *pick)
        for group, sets in groups.items()
        for pick in brute_force.greedy_picks(sets, 6)
    ]
    assert_same_rows(collect_sorted_tuples(actual_df), expected)


def test_markets_match_connected_components_of_coverage(spark, rough_dir, covered):
    diners_by_restaurant = brute_force.group_by_key(
        (restaurant, diner) for diner, restaurant, _ in covered
    )
    restaurants_by_diner = brute_force.group_by_key(
        (diner, restaurant) for diner, restaurant, _ in covered
    )
    markets = brute_force.connected_components(
        diners_by_restaurant,
        [
            edge
            for restaurants in restaurants_by_diner.values()
            for edge in pairwise(restaurants)
        ],
    )
    expected = [
        (
            restaurant,
            min(market),
            len(market),
            len(set().union(*map(diners_by_restaurant.get, market))),
        )
        for restaurant, market in markets.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(delivery_markets(spark, rough_dir)), expected
    )


def test_greedy_restaurant_cover_matches_reference_per_metro(spark, rough_dir, covered):
    pairs_by_metro = brute_force.group_by_key(
        (metro, (restaurant, diner)) for diner, restaurant, metro in covered
    )
    expected = [
        (metro, *pick)
        for metro, pairs in pairs_by_metro.items()
        for pick in brute_force.greedy_picks(brute_force.group_by_key(pairs), 10)
    ]
    assert_same_rows(
        collect_sorted_tuples(greedy_restaurant_cover(spark, rough_dir)), expected
    )
