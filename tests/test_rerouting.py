"""Test join-based betweenness updates against brute-force scores from before and after an edge removal."""

import pytest

from affinity.operators import rerouting
from affinity.operators.paths import remove_top_edge
from affinity.plans import limits
from tests import naive
from tests.comparison import assert_rows
from tests.test_blocks import make_graph

# A four-rung ladder graph with one diagonal (a single biconnected block), plus two leaves attached to vertex 7.
LADDER_EDGES = [
    (0, 1),
    (1, 2),
    (2, 3),
    (4, 5),
    (5, 6),
    (6, 7),
    (0, 4),
    (1, 5),
    (2, 6),
    (3, 7),
    (0, 5),
]
LEAF_EDGES = [(7, 8), (7, 9)]


def assert_changes(spark, edges, removed_edge, get_weight):
    rows = [(*edge, *map(get_weight, edge)) for edge in edges if edge != removed_edge]
    remaining = spark.createDataFrame(
        rows, "src int, dst int, src_weight long, dst_weight long"
    )
    changes = rerouting.betweenness_changes(
        remaining, spark.createDataFrame([removed_edge], "src int, dst int")
    )
    before = naive.betweenness(LADDER_EDGES + LEAF_EDGES)
    after = naive.betweenness(set(LADDER_EDGES + LEAF_EDGES) - {removed_edge})
    expected = [
        (*edge, float(after[edge] - before[edge]))
        for edge in after
        if after[edge] != before[edge]
    ]
    assert_rows(changes.df.where("abs(change) > 1e-9"), expected)


def test_weighted_block_is_searched_from_subset_of_vertices(spark, watch):
    batches = watch(rerouting, "_move")
    assert_changes(spark, LADDER_EDGES, (1, 2), lambda vertex: 3 if vertex == 7 else 1)
    assert sum(roots.rows for _, roots, *_ in batches) < 8


def test_betweenness_changes_with_batched_roots_and_no_broadcast(
    spark, tight, configure
):
    configure(limits.SEARCH_STEPS.key, 1)
    assert_changes(spark, LADDER_EDGES, (5, 6), lambda vertex: 3 if vertex == 7 else 1)


def test_bridge_removal_subtracts_paths_that_crossed_it(spark):
    assert_changes(spark, LADDER_EDGES + LEAF_EDGES, (7, 9), lambda vertex: 1)


@pytest.mark.parametrize(
    "edges",
    [[(0, 1), (0, 2), (1, 2), (1, 3), (2, 3)], [(0, 1)]],
    ids=["a block", "a lone edge"],
)
def test_remove_top_edge_handles_oversized_component(spark, configure, edges):
    configure(limits.SEARCH_EDGES.key, 0)
    before = naive.betweenness(edges)
    top_edge = min(edges, key=lambda edge: (-before[edge], edge))
    after = naive.betweenness(set(edges) - {top_edge})
    expected = [
        (
            *e,
            float(before[e]),
            e == top_edge,
            None if e == top_edge else float(after[e]),
        )
        for e in edges
    ]
    assert_rows(remove_top_edge(make_graph(spark, edges)), expected)
