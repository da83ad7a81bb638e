"""Test biconnected components (blocks) and reduced-graph betweenness, in-task and join-based, against brute force."""

import re
from itertools import combinations, product

import pytest

from affinity.operators import betweenness
from affinity.operators.betweenness import edge_betweenness
from affinity.operators.blocks import cut_vertices, weighted_blocks
from affinity.operators.frontier import Adjacency
from affinity.operators.graph import Graph
from affinity.plans import limits
from affinity.plans.stored import store
from tests import naive
from tests.comparison import assert_rows, track_shuffle_rows

# In the main block, non-adjacent twins 3, 4 and 5 connect adjacent twins 0 and 1 to vertex 2. Vertex 6 would be a
# fourth twin without its attached tree, and a triangle is attached to vertex 2.
TWIN_VERTEX_EDGES = sorted(
    [
        (0, 1),
        *product((0, 1, 2), (3, 4, 5, 6)),
        (6, 7),
        (7, 8),
        (7, 9),
        *combinations((2, 10, 11), 2),
    ]
)


def make_graph(spark, edges):
    return Graph.of(spark.createDataFrame(edges, "src int, dst int"))


def assert_betweenness(actual_df, edges):
    assert_rows(
        actual_df.drop("component"),
        [(*edge, float(score)) for edge, score in naive.betweenness(edges).items()],
    )


@pytest.mark.parametrize("search_edges", [1_000, 5], ids=["in tasks", "by joins"])
def test_weighted_blocks_match_brute_force(spark, configure, search_edges):
    configure(limits.SEARCH_EDGES.key, search_edges)
    edges = [
        (a + 50 * n, b + 50 * n)
        for n in range(12)
        for a, b in naive.clustered_edges(n, 1 + n % 4, 4, n % 3 / 4)
    ]
    edges += [
        tuple(sorted((100 * size + n, 100 * size + (n + 1) % size)))
        for size in (7, 8)
        for n in range(size)
    ]
    actual = sorted(
        weighted_blocks(make_graph(spark, edges)).drop("component").collect(),
        reverse=True,
    )
    first_edge_by_block = {row.block: row[:2] for row in actual}
    assert_rows(
        [(*row[:2], first_edge_by_block[row.block], *row[3:]) for row in actual],
        naive.blocks(edges),
    )


def test_cut_vertices(spark):
    assert_rows(
        cut_vertices(make_graph(spark, TWIN_VERTEX_EDGES)),
        [(2, 0, 2, 2, 18), (6, 0, 2, 3, 24), (7, 0, 3, 2, 19)],
    )


def test_large_component_with_small_blocks_skips_distributed_bfs(
    spark, configure, watch
):
    edges = naive.clustered_edges(seed=1, clusters=5) + [(100, 101)]
    configure(limits.SEARCH_EDGES.key, len(edges) - 10)
    bfs_calls = watch(betweenness, "credits_by_levels")
    assert_betweenness(edge_betweenness(make_graph(spark, edges)), edges)
    assert not bfs_calls


def test_large_block_bfs_deduplicates_twin_roots_and_resumes_from_checkpoint(
    spark, configure, watch, tmp_path
):
    configure(limits.SEARCH_EDGES.key, 3)
    configure(limits.SEARCH_STEPS.key, 1)
    graph = make_graph(spark, TWIN_VERTEX_EDGES)
    bfs_calls = watch(betweenness, "credits_by_levels", stop_at=3)
    with pytest.raises(InterruptedError):
        edge_betweenness(graph, str(tmp_path))
    assert [batch_dir.name for batch_dir in tmp_path.glob("flows-*/*")] == ["batch=2"]
    assert_betweenness(edge_betweenness(graph, str(tmp_path)), TWIN_VERTEX_EDGES)
    # Four of the twelve vertices are BFS roots, and only the interrupted search is rerun.
    assert len(bfs_calls) == 4 + 1


def test_bfs_level_shuffles_frontier_but_not_edges(spark, tight, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    star_df = spark.range(1, 3_000).selectExpr(
        "IF(id % 3 = 0, 0, id - 1) AS src", "id AS dst"
    )
    adjacency = Adjacency.of(star_df)
    frontier = store(spark.range(2).selectExpr("id AS src"))
    with track_shuffle_rows(spark) as shuffle_rows:
        out_edges_df = adjacency.leaving(frontier).selectExpr(
            "src", "dst", "spark_partition_id() AS task"
        )
        rows = out_edges_df.collect()
    assert_rows(
        [row[:2] for row in rows],
        [(0, 1), (1, 0), (1, 2), *((0, n) for n in range(3, 3_000, 3))],
    )
    assert sum(shuffle_rows) < 100
    assert len({row.task for row in rows if row.src == 0}) == 8
    plan = out_edges_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange"
        not in re.search("SortMergeJoin.*?Bucketed: true", plan, re.DOTALL)[0]
    )
