"""Compare reduced-graph edge credits for selected roots, both in-task and join-based, against brute force."""

from itertools import combinations, product

import pytest

from affinity.operators import betweenness, credits, paths
from affinity.operators.graph import Graph
from affinity.plans import limits
from tests import naive
from tests.comparison import assert_rows

# One block (biconnected component) with true twins 0-1, vertex 2, false twins 3-5 and vertex 6.
# A tree is attached at vertex 6 and a triangle at vertex 2.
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


@pytest.fixture(autouse=True)
def always_reduced(configure):
    configure(limits.UNREDUCED_ROOTS.key, 0)


def make_graph(spark, edges):
    return Graph.of(spark.createDataFrame(edges, "src int, dst int"))


def compute_edge_loads(spark, edges, roots, checkpoint_dir=None):
    graph = make_graph(spark, edges)
    roots_df = graph.vertices.df.where(graph.vertices.df.vertex.isin(*roots))
    edges_with_root_count = graph.edges.select("*", f"{len(roots)} AS component_roots")
    return credits.reduced_loads(edges_with_root_count, roots_df, checkpoint_dir).drop(
        "component"
    )


def test_component_searches_split_across_tasks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(betweenness, "WORK_PER_TASK", (1, 10**9))
    edges = TWIN_VERTEX_EDGES + [
        (a + 20, b + 20) for a, b in naive.clustered_edges(seed=3, clusters=6)
    ]
    roots = [0, 3, 4, 8, 9, *range(20, 56, 2)]
    assert_rows(compute_edge_loads(spark, edges, roots), naive.loads(edges, roots))


def test_large_block_is_searched_once_per_root_class_and_resumes(
    spark, configure, watch, tmp_path
):
    configure(limits.SEARCH_EDGES.key, 3)
    configure(limits.SEARCH_STEPS.key, 1)
    edges = [*TWIN_VERTEX_EDGES, (20, 21)]
    roots = [0, 3, 4, 7, 8, 9, 21]
    search_calls = watch(credits, "credits_by_levels", stop_at=3)
    with pytest.raises(InterruptedError):
        compute_edge_loads(spark, edges, roots, str(tmp_path))
    assert [batch_dir.name for batch_dir in tmp_path.glob("loads-*/*")] == ["batch=2"]
    configure(limits.BROADCAST_ROWS.key, 0)
    assert_rows(
        compute_edge_loads(spark, edges, roots, str(tmp_path)),
        naive.loads(edges, roots),
    )
    # The block's six roots map to three twin classes, and only the interrupted search is retried.
    assert len(search_calls) == 3 + 1


def test_large_clique_with_small_attached_blocks_skips_distributed_bfs(
    spark, configure, watch
):
    configure(limits.SEARCH_EDGES.key, 5)
    square_edges = [
        edge for n in range(4) for edge in product((n, 10 + n), (20 + n, 30 + n))
    ]
    edges = [*combinations(range(4), 2), *square_edges]
    roots = [1, 10, 20, 33]
    search_calls = watch(credits, "credits_by_levels")
    assert_rows(compute_edge_loads(spark, edges, roots), naive.loads(edges, roots))
    assert not search_calls


@pytest.mark.parametrize(
    "roots", [[20, 20, 22, 99, None], []], ids=["odd roots", "no roots"]
)
def test_components_without_roots_are_excluded(spark, configure, roots):
    configure(limits.SEARCH_EDGES.key, 3)
    edges = [*TWIN_VERTEX_EDGES, (20, 21), (21, 22)]
    roots_df = spark.createDataFrame([(root,) for root in roots], "vertex int")
    expected = [
        (*edge, float(credit)) for edge, credit in naive.credits(edges, roots).items()
    ]
    assert_rows(
        paths.edge_credits(make_graph(spark, edges), roots_df).drop("component"),
        expected,
    )


def test_graph_reduction_does_not_change_estimated_betweenness(spark, configure):
    graph = make_graph(spark, naive.clustered_edges(seed=5, clusters=30))
    reduced_estimates = paths.estimated_edge_betweenness(
        graph, error=0.2, first_sample=16
    ).collect()
    configure(limits.UNREDUCED_ROOTS.key, 10**6)
    assert_rows(
        paths.estimated_edge_betweenness(graph, error=0.2, first_sample=16),
        reduced_estimates,
    )
