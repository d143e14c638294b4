import random

import pytest

from crewledger.operators.graphs import (
    find_roots,
    connected_components,
    find_nearest_source,
    roll_up,
)
from tests.builders import create_df, collect_tuples


@pytest.fixture(scope="module")
def parents():
    """Parent map: a 300-deep chain, a random tree, an isolated node, a self-loop, a cycle with a long tail."""
    rng = random.Random(3)
    chain = {0: None} | {node: node - 1 for node in range(1, 301)}
    tree = {400: None} | {node: rng.randrange(400, node) for node in range(401, 500)}
    cycles = {600: 600, 601: 603} | {node: node - 1 for node in range(602, 640)}
    return chain | tree | cycles | {700: None}


def find_ancestors(node, parents):
    """Return a node's ancestors, nearest first, or None if the path reaches a cycle."""
    ancestors = []
    while (node := parents[node]) is not None:
        if node in ancestors:
            return None
        ancestors.append(node)
    return ancestors


def test_find_roots_returns_root_and_depth_and_detects_cycles(spark, parents):
    ancestor_paths = {node: find_ancestors(node, parents) for node in sorted(parents)}
    assert collect_tuples(
        find_roots(create_df(spark, "node int, parent int", parents.items()))
    ) == [
        (
            node,
            parents[node],
            *((None, None) if path is None else ([node, *path][-1], len(path))),
        )
        for node, path in ancestor_paths.items()
    ]


def test_roll_up_sums_each_subtree_once(spark, parents):
    expected = {}
    for node in parents:
        ancestors = find_ancestors(node, parents)
        for distance, ancestor in enumerate(
            [] if ancestors is None else [node, *ancestors]
        ):
            height, total = expected.get(ancestor, (0, 0))
            expected[ancestor] = (max(height, distance), total + node)

    weighted_edges = [(node, parent, node) for node, parent in parents.items()]
    edges_df = create_df(spark, "node int, parent int, weight bigint", weighted_edges)
    assert collect_tuples(roll_up(edges_df, ["weight"])) == sorted(
        (k, *v) for k, v in expected.items()
    )


def test_connected_components_handles_long_shuffled_chains_and_stars(spark):
    nodes = random.Random(5).sample(range(1000), 460)
    chain = nodes[:400]
    star = nodes[400:457]
    pair = nodes[457:459]
    isolated = nodes[459]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    result_df = connected_components(
        create_df(spark, "a int, b int", [*edges, (isolated, isolated)])
    )
    assert collect_tuples(result_df) == sorted(
        (n, min(group)) for group in (chain, star, pair) for n in group
    )


def test_find_nearest_source_breaks_ties_by_smallest_source(spark):
    edges = ["ac", "bc", "cd", "dc", "de", "ze", "ef", "ff", "ga"]
    sources = [("a", 1), ("a", 1), ("b", 1), ("z", 1), ("q", 1), ("d", 2)]
    result_df = find_nearest_source(
        create_df(spark, "node string, topic int", sources),
        create_df(spark, "tail string, head string", edges),
        "topic",
    )
    assert [
        "".join(map(str, row))
        for row in collect_tuples(result_df, "topic", "node", "hops", "source")
    ] == [
        *("1a0a", "1b0b", "1c1a", "1d2a", "1e1z", "1f2z", "1q0q", "1z0z"),
        *("2c1d", "2d0d", "2e1d", "2f2d"),
    ]
