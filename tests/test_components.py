"""Tests for connected components against a set-union reference implementation."""

from collections import Counter
from random import Random

from rosterflow.operators.components import connected_components
from tests.support import make_df, collect_row_counts


def test_components_match_reference_for_chains_stars_and_random_edges(
    spark, either_size
):
    rng = Random(1)
    chain_nodes = rng.sample(range(1000), 400)
    star_edges = [(5000, leaf) for leaf in range(4800, 5200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges[:20],
        (9000, 9000),
    ]

    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)

    actual_df = connected_components(
        make_df(spark, ({"a": a, "b": b} for a, b in edges), "a int, b int")
    )
    assert collect_row_counts(actual_df) == Counter(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, [], "a string, b string")).count() == 0
