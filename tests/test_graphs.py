"""Tests for connected components, shortest paths and betweenness, using both in-task and distributed BFS."""

from collections import Counter
from pathlib import Path

import pytest

from affinity.operators import graph, paths
from affinity.operators.betweenness import edge_betweenness
from affinity.operators.components import connected_components
from affinity.operators.frontier import breadth_first
from affinity.operators.graph import Graph
from affinity.plans import limits
from affinity.plans.stored import store
from affinity.queries import inputs
from tests import naive
from tests.comparison import assert_rows

# Three components: nine edges including the bridge BD (above the lowered per-task limit), a 4-cycle and a single edge.
EDGES = [tuple(edge) for edge in "AB AC BC BD DE DF DG EF FG pq qr rs ps yz".split()]


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def test_long_path_and_star_each_form_one_component(spark, any_scale):
    order = [n * 37 % 101 for n in range(101)]
    edges = [tuple(sorted(edge)) for edge in zip(order, order[1:])] + [
        (200, leaf) for leaf in range(201, 240)
    ]
    actual = connected_components(
        store(spark.createDataFrame(edges, "src int, dst int"))
    )
    degrees = Counter(vertex for edge in edges for vertex in edge)
    labels = naive.components(edges)
    sizes = Counter(labels.values())
    expected = [
        (v, degrees[v], labels[v], sizes[labels[v]], sizes[labels[v]] - 1)
        for v in labels
    ]
    assert_rows(
        actual.df.select(
            "vertex", "degree", "component", "component_size", "component_edges"
        ),
        expected,
    )


def test_paths_credits_and_betweenness(spark, any_scale):
    input_graph = Graph.of(
        make_edges_df(spark, [*EDGES, ("B", "A"), ("A", "A"), ("A", None)])
    )
    expected = [
        (
            root,
            vertex,
            len(shortest[0]) - 1,
            float(len(shortest)),
            sorted({path[-2] for path in shortest if path[1:]}),
        )
        for (root, vertex), shortest in naive.all_shortest_paths(EDGES).items()
    ]
    assert_rows(paths.shortest_paths(input_graph), expected)

    roots_df = spark.createDataFrame(
        [("E",), ("A",), ("p",), ("nowhere",)], "vertex string"
    )
    expected = [
        (*edge, float(credit))
        for edge, credit in naive.credits(EDGES, roots="EAp").items()
    ]
    assert_rows(paths.edge_credits(input_graph, roots_df).drop("component"), expected)

    scores = {
        "BD": 12,
        "AB": 5,
        "BC": 5,
        "DE": 4.5,
        "DG": 4.5,
        "DF": 4,
        "EF": 1.5,
        "FG": 1.5,
        "AC": 1,
        "yz": 1,
    }
    expected = [(a, b, float(scores.get(a + b, 2))) for a, b in EDGES]
    assert_rows(edge_betweenness(input_graph).drop("component"), expected)


def test_isolated_vertices_form_singleton_components(spark):
    vertices_df = spark.createDataFrame(
        [("a",), ("c",), ("c",), (None,)], "vertex string"
    )
    actual = connected_components(
        store(make_edges_df(spark, [("a", "b")])), vertices_df
    )
    expected = [("a", 1, "a", 2), ("b", 1, "a", 2), ("c", 0, "c", 1)]
    assert_rows(
        actual.df.select("vertex", "degree", "component", "component_size"), expected
    )


def test_roots_are_batched_with_only_one_batch_on_disk(spark, configure, monkeypatch):
    edges = [tuple(edge) for edge in "DE DF DG EF FG".split()]
    table_counts = []
    original_search = paths.credits_by_levels

    def search_spy(adjacency, roots):
        table_counts.append(
            len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*")))
        )
        return original_search(adjacency, roots)

    configure(limits.SEARCH_EDGES.key, 2)
    configure(limits.SEARCH_STEPS.key, len(edges))
    monkeypatch.setattr(paths, "credits_by_levels", search_spy)
    credits_df = paths.edge_credits(Graph.of(make_edges_df(spark, edges))).drop(
        "component"
    )
    assert_rows(
        credits_df,
        [(*edge, float(credit)) for edge, credit in naive.credits(edges).items()],
    )
    assert table_counts[1:] == [table_counts[0] + 1] * 3


def test_breadth_first_counts_parents(spark):
    visited_df = breadth_first(
        make_edges_df(spark, EDGES), spark.sql("SELECT 'p' AS vertex")
    ).drop("root")
    assert_rows(
        visited_df,
        [("p", 0, 1.0, 0), ("q", 1, 1.0, 1), ("s", 1, 1.0, 1), ("r", 2, 2.0, 2)],
    )


@pytest.mark.parametrize(
    "edges",
    [EDGES, [("a", "b")], [("a", "b"), ("b", "c")]],
    ids=["bridge", "single", "tie"],
)
def test_remove_top_edge_recomputes_betweenness(spark, edges):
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
    assert_rows(paths.remove_top_edge(Graph.of(make_edges_df(spark, edges))), expected)


def test_modularity(spark, any_scale):
    labels = {
        vertex: "first" if vertex in "ABCpq" else "second"
        for vertex in naive.components(EDGES)
    }
    assignment = store(
        spark.createDataFrame(labels.items(), "vertex string, community string")
    )
    modularity_df = graph.modularity(make_edges_df(spark, EDGES), assignment).drop(
        "contribution"
    )
    total = float(naive.modularity(EDGES, labels))
    assert_rows(
        modularity_df, [("first", 5, 4, 11, total), ("second", 8, 7, 17, total)]
    )


def test_estimated_betweenness_is_within_error_bound(spark, data_root):
    business_graph = Graph.of(
        graph.cooccurrence_graph(inputs.visitors(spark, f"{data_root}/sf0.1"), 5)
    )
    exact_df = edge_betweenness(business_graph).withColumnRenamed(
        "betweenness", "exact"
    )
    joined_df = paths.estimated_edge_betweenness(business_graph).join(
        exact_df, ["src", "dst"]
    )
    errors_df = joined_df.selectExpr(
        "count(*)", "max(abs(betweenness - exact))", "sum(betweenness) / sum(exact)"
    )
    num_edges, max_error, ratio = errors_df.first()
    num_vertices = business_graph.vertices.rows
    assert num_edges == business_graph.edges.rows
    assert 0 < max_error <= 0.02 * num_vertices * (num_vertices - 1) / 2
    assert ratio == pytest.approx(1, abs=0.1)


def test_small_initial_sample_grows_to_meet_error_bound(spark):
    path_graph = Graph.of(spark.range(60).selectExpr("id AS src", "id + 1 AS dst"))
    estimates = paths.estimated_edge_betweenness(path_graph, first_sample=8).collect()
    assert all(
        abs(row.betweenness - row.dst * (61 - row.dst)) <= 0.02 * 61 * 60 / 2
        for row in estimates
    )
