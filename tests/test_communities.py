"""Test Girvan-Newman against sequential brute-force edge removal, and Louvain against planted communities."""

import random
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from affinity.operators import communities
from affinity.operators.components import connected_components
from affinity.operators.graph import Graph
from affinity.operators.louvain import louvain
from affinity.plans import limits
from affinity.plans.concurrency import run_concurrently
from affinity.plans.stored import store
from affinity.queries import graphs as queries
from affinity.queries.graphs_sql import BUSINESS_GRAPH, SHARED_BUSINESS_EDGES
from affinity.queries.inputs_sql import VISITS
from tests import naive
from tests.comparison import assert_rows, connect_duckdb


def make_graph(spark, edges):
    return Graph.of(spark.createDataFrame(edges, "src string, dst string"))


def random_disconnected_edges(seed):
    rng = random.Random(seed)
    return [
        (f"{a}{subgraph}", f"{b}{subgraph}")
        for subgraph in range(5)
        for a, b in combinations("abcdefghij"[: 4 + subgraph], 2)
        if rng.random() < 0.4
    ]


@pytest.mark.parametrize(
    "edges, expected",
    [
        ("AB AC BC BD DE DF DG EF FG", "ABC DEFG"),
        ("AB BC CD AD", "AD BC"),
        ("AB AC BC DE DF EF", "ABC DEF"),
        ("AB", "AB"),
    ],
    ids=["bridge", "later division wins a tie", "uncut graph is best", "single edge"],
)
def test_girvan_newman_finds_known_communities(spark, edges, expected):
    actual = communities.girvan_newman(
        make_graph(spark, [tuple(edge) for edge in edges.split()])
    )
    expected_rows = [
        (members[0], list(members), len(members), index + 1)
        for index, members in enumerate(expected.split())
    ]
    assert_rows(communities.list_communities(actual), expected_rows)


def test_components_share_global_removal_order_and_dendrogram_cut(spark):
    edges = random_disconnected_edges(seed=6)
    trace, best_labels = naive.girvan_newman(edges)
    graph = make_graph(spark, edges)
    assert_rows(communities.removal_trace(graph), trace)
    assert_rows(communities.girvan_newman(graph), best_labels.items())


@pytest.mark.parametrize(
    "lone_edges", [1, 2], ids=["a split still gains", "no split can gain"]
)
def test_modularity_resolution_limit(spark, lone_edges):
    edges = [("a", "b"), ("b", "c"), ("c", "d")] + [
        (f"x{n}", f"y{n}") for n in range(lone_edges)
    ]
    best_labels = naive.girvan_newman(edges)[1]
    assert (best_labels["a"] == best_labels["d"]) == (lone_edges == 2)
    assert_rows(
        communities.girvan_newman(make_graph(spark, edges)), best_labels.items()
    )


def test_girvan_newman_per_component_matches_brute_force(spark):
    edges = random_disconnected_edges(seed=7) + [("x", "y")]
    labels, expected = naive.components(edges), []
    for component in set(labels.values()):
        component_edges = [edge for edge in edges if labels[edge[0]] == component]
        best_labels = naive.girvan_newman(component_edges)[1]
        expected += [
            (
                vertex,
                component,
                best_labels[vertex],
                float(naive.modularity(component_edges, best_labels)),
            )
            for vertex in best_labels
        ]
    actual_df = communities.girvan_newman_per_component(make_graph(spark, edges))
    assert_rows(
        actual_df.select("vertex", "component", "community", "modularity"), expected
    )


def test_oversized_components_preserve_removal_order(spark, configure):
    # The first component needs two removals to split, and the second has higher betweenness than the first.
    edges = [
        tuple(edge)
        for edge in "AB AC BC DE DF EF AD BE mn no op pq qr rs st wx xy yz".split()
    ]
    configure(limits.REMOVAL_EDGES.key, 5)
    assert_rows(
        communities.removal_trace(make_graph(spark, edges)),
        naive.girvan_newman(edges)[0],
    )


def test_girvan_newman_stops_at_max_removals(spark, configure):
    edges = [tuple(edge) for edge in "AB AC BC CD DE DF EF FG GH GI HI xy".split()]
    configure(limits.REMOVAL_EDGES.key, 2)
    graph = make_graph(spark, edges)
    assert_rows(
        communities.removal_trace(graph, max_removals=1),
        naive.girvan_newman(edges)[0][:1],
    )
    assert_rows(
        communities.girvan_newman(graph, max_removals=1),
        zip("ABCDEFGHIxy", "AAADDDDDDxx"),
    )


def test_component_exceeding_all_size_limits(spark, tight, configure):
    edges = [tuple(edge) for edge in "AB AC BC BD DE DF DG EF FG".split()]
    configure(limits.REMOVAL_EDGES.key, 8)
    assert_rows(
        communities.girvan_newman(make_graph(spark, edges)),
        naive.girvan_newman(edges)[1].items(),
    )


def test_user_graph_removal_trace_matches_brute_force(spark, data_root):
    edges = [
        row[:2]
        for row in connect_duckdb(f"{data_root}/sf0.001")
        .execute(SHARED_BUSINESS_EDGES)
        .fetchall()
    ]
    assert_rows(
        queries.edge_removal_trace(spark, f"{data_root}/sf0.001"),
        naive.girvan_newman(edges)[0],
    )


@pytest.mark.parametrize(
    "contracted_edges", [1_000, 0], ids=["finished in a task", "by joins alone"]
)
def test_louvain_finds_planted_cliques(spark, configure, contracted_edges):
    configure(limits.CONTRACTED_EDGES.key, contracted_edges)
    clique_edges = [
        edge
        for start in range(0, 36, 6)
        for edge in combinations(range(start, start + 6), 2)
    ]
    edges = clique_edges + [(start - 1, start) for start in range(6, 36, 6)]
    actual = louvain(store(spark.createDataFrame(edges, "src int, dst int")))
    assert_rows(actual.df, [(vertex, vertex // 6 * 6) for vertex in range(36)])


def test_louvain_is_consistent_across_size_limits_on_random_graph(spark):
    rng = random.Random(3)
    edges = [
        (a, b) for a, b in combinations(range(70), 2) if rng.random() < 0.5 / (b - a)
    ]

    def run_louvain(contracted_edges):
        session = spark.newSession()
        session.conf.set(limits.CONTRACTED_EDGES.key, contracted_edges)
        return dict(
            louvain(
                store(session.createDataFrame(edges, "src int, dst int"))
            ).df.collect()
        )

    task_labels, hybrid_labels, join_labels = run_concurrently(
        spark, *(partial(run_louvain, limit) for limit in (100_000, 90, 0))
    )
    assert task_labels == hybrid_labels == join_labels
    for a, b in edges:
        merged_labels = {
            vertex: join_labels[a] if label == join_labels[b] else label
            for vertex, label in join_labels.items()
        }
        assert naive.modularity(edges, merged_labels) <= naive.modularity(
            edges, join_labels
        )


def test_giant_component_communities_have_high_modularity(spark, data_root):
    query = f"WITH RECURSIVE {VISITS}, {BUSINESS_GRAPH} SELECT src, dst FROM edges"
    edges = connect_duckdb(f"{data_root}/sf0.01").execute(query).fetchall()
    giant_component = max(
        naive.group_into_sets(
            (label, vertex) for vertex, label in naive.components(edges).items()
        ).values(),
        key=len,
    )
    rows = queries.giant_component_communities(spark, f"{data_root}/sf0.01").collect()
    assert sorted(row.business_id for row in rows) == sorted(giant_component)
    score = naive.modularity(
        [e for e in edges if e[0] in giant_component],
        {row.business_id: row.community_id for row in rows},
    )
    assert rows[0].modularity == pytest.approx(float(score))
    assert score > 0.8


def test_iterative_algorithms_do_not_broadcast_tables_near_limit(
    spark, configure, watch
):
    configure(limits.BROADCAST_ROWS.key, 30)
    clique_edges = [
        edge for start in (0, 4, 8) for edge in combinations(range(start, start + 4), 2)
    ]
    edges = store(spark.createDataFrame([*clique_edges, (3, 4)], "src int, dst int"))
    broadcast_calls = watch(F, "broadcast")
    assert_rows(
        connected_components(edges).df.select("vertex", "component"),
        [(v, v // 8 * 8) for v in range(12)],
    )
    assert_rows(louvain(edges).df, [(vertex, vertex // 4 * 4) for vertex in range(12)])
    assert not broadcast_calls
    assert edges.is_small
