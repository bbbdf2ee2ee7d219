import random

import numpy as np

from mirqam.llm.components import DisjointSets, find_component_roots, with_components
from tests.llm.corpus import components
from tests.support import assert_rows_equal

NODES_SCHEMA = "node long, first_id long, copies long"
EDGES_SCHEMA = "node long, other long"


def test_disjoint_sets_find_the_minimum_of_a_long_chain():
    sets = DisjointSets(100_000)
    sets.union(np.arange(1, 99_999), np.arange(2, 100_000))
    assert sets.find(np.array([0, 1, 99_999])).tolist() == [0, 1, 1]


def test_finds_component_roots_with_few_edges_per_task(table):
    rng = random.Random(1)
    nodes = rng.sample(range(300), 300)
    chain = list(zip(nodes[:60], nodes[1:61]))
    star = [(nodes[100], leaf) for leaf in nodes[101:200]]
    sparse = [tuple(rng.choices(nodes[200:], k=2)) for _ in range(50)]
    edges = [*chain, *star, *sparse, *chain[:5], (nodes[70], nodes[70])]

    shifted_edges_df = table(
        [(a - 150, b - 150) for a, b in edges], "node long, other long"
    )
    roots = [min(component) for component in components(300, edges)]
    expected = [
        (node - 150, root - 150) for node, root in enumerate(roots) if node != root
    ]
    assert_rows_equal(
        find_component_roots(shifted_edges_df, links_in_memory=3), expected
    )


def test_only_connected_nodes_are_aggregated_and_joined(table, skewed_joins):
    join_row_counts = skewed_joins("mirqam.llm.components")
    nodes_df = table([(node, 100 - node, 1) for node in range(50)], NODES_SCHEMA)
    result_df = with_components(nodes_df, table([(0, 1), (2, 1)], EDGES_SCHEMA))
    connected = [(node, 100 - node, 1, 98, 2, 3) for node in range(3)]
    isolated = [(node, 100 - node, 1, 100 - node, node, 1) for node in range(3, 50)]
    assert_rows_equal(result_df, connected + isolated)
    assert join_row_counts == [(3, 1)]


def test_handles_null_and_duplicate_ids_consistently_with_and_without_edges(table):
    nodes = [(1, None, 2), (2, 7, 1), (3, 7, 3), (4, None, 1), (5, None, 1)]
    nodes += [(6, None, 4), (7, 7, 2)]
    result_df = with_components(
        table(nodes, NODES_SCHEMA),
        table([(1, 3), (3, 2), (5, 4), (7, 7)], EDGES_SCHEMA),
    )
    expected_components = (
        [(7, 2, 6)] * 3 + [(None, 4, 2)] * 2 + [(None, 6, 4), (7, 7, 2)]
    )
    assert result_df.columns[3:] == ["component_id", "first_node", "component_size"]
    assert_rows_equal(
        result_df,
        [node + component for node, component in zip(nodes, expected_components)],
    )
    isolated = [
        (node, first_id, copies, first_id, node, copies)
        for node, first_id, copies in nodes
    ]
    assert_rows_equal(
        with_components(table(nodes, NODES_SCHEMA), table([], EDGES_SCHEMA)), isolated
    )
