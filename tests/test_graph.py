"""Test graph operators against brute-force results on chains, cycles, hubs and random graphs."""

from collections import defaultdict
from random import Random

import pytest

from tablesync.operators.graph import (
    connected_components,
    count_distinct_members,
    shortest_paths,
)
from tests.support import row_multiset, table

EDGE_SCHEMA = "source int, target int"


def shuffled_chain(length):
    nodes = Random(1).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


def random_edges(seed, nodes, count):
    rng = Random(seed)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)]


GRAPHS = {
    "empty": [],
    "chain, cycle and loop": shuffled_chain(40)
    + [(50, 51), (51, 52), (52, 50), (60, 60)] * 2,
    "hub with a tail": [(n, 99) for n in range(20, 40)]
    + [(99, n) for n in range(30, 50)]
    + [(49, 0), *zip(range(5), range(1, 6))],
    "random": random_edges(2, range(60), 70),
}


def shortest_path_lengths(start, edges):
    hops, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - hops.keys()
        hops |= dict.fromkeys(frontier, depth)
    return hops


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_shortest_paths(spark, edges):
    sources = {source for source, _ in edges}
    expected = [
        (node, *target_hops)
        for node in sources
        for target_hops in shortest_path_lengths(node, edges).items()
    ]
    assert row_multiset(
        shortest_paths(table(spark, EDGE_SCHEMA, edges))
    ) == row_multiset(expected)


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_ids = {
        node: min(shortest_path_lengths(node, undirected_edges))
        for node, _ in undirected_edges
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert row_multiset(
        connected_components(table(spark, EDGE_SCHEMA, edges))
    ) == row_multiset(expected)


@pytest.mark.parametrize("small_group", [3, 64])
def test_count_distinct_members_deduplicates_across_overlapping_groups(
    spark, small_group
):
    memberships = set(random_edges(3, range(12), 50)) | {
        (0, member) for member in range(3, 200)
    }
    key_groups = set(random_edges(4, range(12), 40))
    members_by_key = defaultdict(set)
    for key, group_id in key_groups:
        members_by_key[key] |= {
            member for group, member in memberships if group == group_id
        }
    counts = count_distinct_members(
        table(spark, "key int, club int", key_groups),
        table(spark, "club int, member int", memberships),
        keys=["key"],
        group=["club"],
        name="reached",
        small_group=small_group,
    )
    assert row_multiset(counts) == row_multiset(
        [(key, len(members)) for key, members in members_by_key.items() if members]
    )


def test_count_distinct_members_avoids_pair_explosion_with_shared_and_singleton_groups(
    spark,
):
    groups_df = spark.range(100_000).selectExpr(
        "id", "explode(array(-1, -2, id)) AS club"
    )
    counts = count_distinct_members(
        groups_df, groups_df.toDF("member", "club"), ["id"], ["club"], "reached"
    )
    assert counts.groupBy("reached").count().collect() == [(100_000, 100_000)]
