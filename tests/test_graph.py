import random
from collections import defaultdict

import pytest

from cohortsmith.operators import graph
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def passes(monkeypatch):
    """Record the intermediate DataFrames materialized during a graph traversal."""
    materialized_dfs = []
    materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    return materialized_dfs


def test_connected_components_match_reference_in_logarithmic_passes(frame, passes):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges += [(node, node + 1) for node in range(1000, 1300)]
    edges += [(2000, node) for node in range(2000, 2300)] + [(None, 1), (5000, 5000)]
    expected = {}
    for src, dst in edges:
        if src is not None and src != dst:
            merged = expected.get(src, frozenset([src])) | expected.get(
                dst, frozenset([dst])
            )
            expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, component in collect_rows(
        graph.connected_components(frame("a int, b int", *edges))
    ):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert len(passes) < 40


def test_nearest_roots_match_breadth_first_search_in_logarithmic_passes(frame, passes):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(420)]
    edges += [(node + 1, node) for node in range(1000, 1500)]
    edges += [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (3000, 3000),
        (0, 0),
        (4000, None),
    ]
    roots = {*range(0, 300, 25), 1000}
    adjacency = defaultdict(set)
    for node, target in edges:
        adjacency[node].add(target)

    def find_nearest_root(node):
        hops, frontier, visited = 1, adjacency[node], set()
        while frontier and not frontier & roots:
            visited |= frontier
            frontier = {
                dst for src in frontier for dst in adjacency.get(src, ())
            } - visited
            hops += 1
        return [(node, min(frontier & roots), hops)] if frontier else []

    actual_df = graph.nearest_roots(
        frame("node int, target int", *edges),
        frame("root int", *((root,) for root in roots)),
    )
    assert_rows_equal(
        actual_df, [row for node in adjacency for row in find_nearest_root(node)]
    )
    assert len(passes) < 20


def test_empty_graphs(frame):
    assert graph.connected_components(frame("a int, b int")).isEmpty()
    assert graph.nearest_roots(
        frame("node int, target int"), frame("root int")
    ).isEmpty()
