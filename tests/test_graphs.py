"""Tests for hierarchy and connected-component operators, checked against pure-Python implementations."""

import random

import pytest

from clinicmart.operators.graphs import (
    connected_components,
    find_roots,
    build_star_edges,
    aggregate_subtrees,
)
from tests.helpers import to_multiset, create_df


def _make_mixed_graph():
    """Build a parent map with shuffled IDs: a long chain, a wide star, cycles of varying length with tails, and random edges."""
    rng = random.Random(11)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 300)},
        **dict.fromkeys(range(300, 500), 7),
    }
    for cycle_length, tail_length in ((1, 0), (2, 70), (3, 1), (16, 0), (101, 5)):
        cycle_start = len(parents)
        parents |= {
            cycle_start + i: cycle_start + (i + 1) % cycle_length
            for i in range(cycle_length)
        }
        parents |= {
            node: node - 1 for node in range(len(parents), len(parents) + tail_length)
        }
    parents |= {node: rng.randrange(900) for node in range(len(parents), 900)}
    ids = rng.sample(range(-450, 450), 900)
    return {
        ids[node]: None if parent is None else ids[parent]
        for node, parent in parents.items()
    }


HIERARCHIES = {
    "tangle": _make_mixed_graph(),
    "one loop": {node: (node + 1) % 37 for node in range(37)},
    "no links": {1: None, 2: None},
}


def get_ancestor_path(node, parents):
    visited = {}
    while node is not None and node not in visited:
        visited[node] = node = parents[node]
    return list(visited)


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_find_roots(spark, parents):
    expected = []
    for node, parent in parents.items():
        path = get_ancestor_path(node, parents)
        expected.append(
            (
                node,
                parent,
                *(
                    (path[-1], len(path) - 1)
                    if parents[path[-1]] is None
                    else (None, None)
                ),
            )
        )
    assert to_multiset(
        find_roots(create_df(spark, "node int, parent int", parents.items()))
    ) == to_multiset(expected)


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_aggregate_subtrees(spark, parents):
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_path(node, parents):
            expected[ancestor] += node % 7
    nodes_df = create_df(
        spark,
        "node int, parent int, w int",
        [(node, parent, node % 7) for node, parent in parents.items()],
    )
    assert to_multiset(aggregate_subtrees(nodes_df, ["w"])) == to_multiset(
        expected.items()
    )


def test_connected_components(spark):
    rng = random.Random(2)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (7, None),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]

    components = {}
    for src, dst in edges:
        if dst not in (None, src):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    result_df = connected_components(create_df(spark, "a int, b int", edges), "a", "b")
    assert to_multiset(result_df) == to_multiset(
        (node, min(component)) for node, component in components.items()
    )


def test_build_star_edges_links_members_to_lowest_id_per_key(spark):
    members_df = create_df(
        spark,
        "k string, n int",
        [("x", n) for n in range(50)] + [("y", 1), (None, 60), (None, 61)],
    )
    assert to_multiset(
        build_star_edges(members_df, ["k"], "n", "hub").drop("k")
    ) == to_multiset((n, 0) for n in range(1, 50))
