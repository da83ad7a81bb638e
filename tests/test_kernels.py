"""Property-based tests for the in-task kernels. These do not require a Spark session."""

from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.kernels import (
    blocks,
    brandes,
    eclat,
    merging,
    reduction,
    removal,
    rerouting,
    subgraph,
)
from tests import naive
from tests.comparison import assert_rows

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@st.composite
def graphs(draw):
    """Generate up to three disjoint subgraphs of up to eight vertices each, with interleaved vertex IDs."""
    endpoints = st.lists(st.integers(0, 7), min_size=2, max_size=2, unique=True).map(
        sorted
    )
    edges = draw(
        st.lists(st.tuples(st.integers(0, 2), endpoints), min_size=1, max_size=30)
    )
    return sorted(
        {(3 * a + subgraph_id, 3 * b + subgraph_id) for subgraph_id, (a, b) in edges}
    )


def run(kernel, rows, *columns):
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    return pa.Table.from_batches(kernel(iter(table.to_batches()))).to_pylist()


def with_all_roots(edges):
    return edges + [(vertex, None) for vertex in naive.components(edges)]


@deterministic_settings
@given(graphs())
def test_connected_components(edges):
    actual = run(subgraph.pieces_in_task, edges, "src", "dst")
    assert {row["vertex"]: row["label"] for row in actual} == naive.components(edges)


@deterministic_settings
@given(graphs())
def test_shortest_paths(edges):
    actual = run(brandes.paths_in_task, with_all_roots(edges), "src", "dst")
    expected = [
        (
            root,
            vertex,
            len(paths[0]) - 1,
            float(len(paths)),
            sorted({path[-2] for path in paths}),
        )
        for (root, vertex), paths in naive.all_shortest_paths(edges).items()
        if root != vertex
    ]
    assert_rows([tuple(row.values()) for row in actual], expected)


@deterministic_settings
@given(graphs())
def test_edge_credits(edges):
    actual = run(brandes.credits_in_task, with_all_roots(edges), "src", "dst")
    expected = [
        (*edge, float(score), float(score))
        for edge, score in naive.betweenness(edges).items()
    ]
    assert_rows(
        [(row["src"], row["dst"], row["forward"], row["backward"]) for row in actual],
        expected,
    )


@deterministic_settings
@given(
    graphs() | st.integers().map(lambda seed: naive.clustered_edges(seed, 6, 4, 0.3))
)
def test_biconnected_components(edges):
    actual = run(blocks.blocks_in_task, edges, "src", "dst")
    first_edges = {row["block"]: (row["src"], row["dst"]) for row in reversed(actual)}
    assert_rows(
        [tuple({**row, "block": first_edges[row["block"]]}.values()) for row in actual],
        naive.blocks(edges),
    )


@st.composite
def graphs_with_twins(draw):
    """Generate a small graph with each vertex expanded into up to three twins forming a clique or independent set."""
    edges = draw(graphs())[:9]
    copies = {
        vertex: range(3 * vertex, 3 * vertex + draw(st.integers(1, 3)))
        for vertex in naive.components(edges)
    }
    twin_edges = [
        edge
        for twins in copies.values()
        if draw(st.booleans())
        for edge in combinations(twins, 2)
    ]
    return sorted(
        [
            *twin_edges,
            *(edge for a, b in edges for edge in product(copies[a], copies[b])),
        ]
    )


@deterministic_settings
@given(graphs() | graphs_with_twins(), st.integers(1, 3))
def test_reduced_graph_shards_sum_to_betweenness(edges, num_shards):
    columns = "src dst component block src_weight dst_weight share shares".split()
    totals = np.zeros(len(edges))
    for shard in range(num_shards):
        shard_scores = run(
            reduction.scores_in_task,
            [(*edge, 0, 0, 1, 1, shard, num_shards) for edge in edges],
            *columns,
        )
        totals += [row["betweenness"] for row in shard_scores]
    assert dict(zip(edges, totals)) == pytest.approx(naive.betweenness(edges))


@pytest.mark.parametrize(
    "edges, roots",
    [
        ([(n // 3, n) for n in range(1, 500)], 0),
        (list(combinations(range(30), 2)), 0),
        (list(product(range(20), range(20, 60))), 2),
        ([(n, (n + 1) % 7) for n in range(7)] + [(n - 7, n) for n in range(7, 200)], 7),
    ],
    ids=["tree", "clique", "two classes of twins", "ring with tails"],
)
def test_roots_exclude_pruned_vertices_and_redundant_twins(edges, roots):
    endpoints = np.array(edges).T
    assert (
        len(
            reduction.Reduced(
                endpoints,
                *blocks.find_biconnected_components(
                    endpoints, np.ones(endpoints.shape)
                ),
            ).roots
        )
        == roots
    )


@settings(deterministic_settings, max_examples=300)
@given(graphs() | graphs_with_twins(), st.integers(1, 3), st.data())
def test_reduced_graph_shards_sum_to_edge_loads_for_any_roots(edges, num_shards, data):
    roots = {
        vertex for vertex in sorted(naive.components(edges)) if data.draw(st.booleans())
    }
    columns = "src dst component block src_weight dst_weight src_roots dst_roots share shares".split()
    totals = np.zeros((len(edges), 3))
    for shard in range(num_shards):
        rows = [
            (a, b, 0, 0, 1, 1, int(a in roots), int(b in roots), shard, num_shards)
            for a, b in edges
        ]
        # Vary the other data in each shard's task by adding a cycle whose root count equals the shard index.
        cycle_rows = [
            (~a, ~b, 1, 1, 1, 1, int(a < shard), int(b < shard), 0, 1)
            for a, b in enumerate([1, 2, 3, 4, 0])
        ]
        shard_loads = run(reduction.loads_in_task, cycle_rows + rows, *columns)[
            len(cycle_rows) :
        ]
        totals += [
            (row["forward"], row["backward"], row["squares"]) for row in shard_loads
        ]
    assert_rows(
        [(*edge, *loads) for edge, loads in zip(edges, totals.tolist())],
        naive.loads(edges, roots),
    )


def test_roots_attached_to_same_vertex_or_twin_class_share_one_search():
    cycle_with_tails = [(n, (n + 1) % 7) for n in range(7)] + [
        (n - 7, n) for n in range(7, 200)
    ]
    endpoints = np.array(
        cycle_with_tails + list(product(range(200, 220), range(220, 260)))
    ).T
    is_root = np.where(endpoints < 200, endpoints % 7 < 2, endpoints >= 230)
    reduced = reduction.Reduced(
        endpoints,
        *blocks.find_biconnected_components(endpoints, np.ones(endpoints.shape)),
    )
    assert len(np.unique(endpoints[is_root])) == 88
    assert (
        len(reduced.origins(blocks.find_biconnected_components(endpoints, is_root)[1]))
        == 3
    )


def test_edge_removal_recomputes_only_affected_block(monkeypatch):
    # Four cycles of different lengths share vertex 0. The first edge removed belongs to the longest cycle.
    cycles = [
        [0, *range(100 * length, 101 * length - 1), 0] for length in (5, 6, 7, 20)
    ]
    rows = [
        (min(edge), max(edge), 2, 2, True)
        for cycle in cycles
        for edge in zip(cycle, cycle[1:])
    ]
    searched_edge_counts = []

    def reduction_spy(endpoints, *args):
        searched_edge_counts.append(endpoints.shape[1])
        return reduction.Reduced(endpoints, *args)

    monkeypatch.setattr(removal, "Reduced", reduction_spy)
    run(
        removal.removals_in_task,
        rows,
        "src",
        "dst",
        "src_degree",
        "dst_degree",
        "alive",
    )
    assert searched_edge_counts[:2] == [38, 19]


@deterministic_settings
@given(graphs())
def test_removals_from_separate_tasks_merge_in_sequential_order(edges):
    degrees = {
        vertex: sum(vertex in edge for edge in edges)
        for vertex in naive.components(edges)
    }
    removals = []
    for subgraph_id in {a % 3 for a, _ in edges}:
        rows = [
            (a, b, degrees[a], degrees[b], True)
            for a, b in edges
            if a % 3 == subgraph_id
        ]
        removals += run(
            removal.removals_in_task,
            rows,
            "src",
            "dst",
            "src_degree",
            "dst_degree",
            "alive",
        )
    removals.sort(
        key=lambda row: (row["gate_key"], row["gate_src"], row["gate_dst"], row["turn"])
    )
    merged = [
        (step + 1, row["src"], row["dst"], row["betweenness"])
        for step, row in enumerate(removals[:-1])
    ]
    assert_rows(merged, [row[:4] for row in naive.girvan_newman(edges)[0]])


def compute_edge_removals(edges, large_block_threshold):
    """Return the edge removals in order, updating scores incrementally for blocks that reach the given edge count."""
    degrees = np.bincount(np.ravel(edges))
    rows = [(a, b, degrees[a], degrees[b], True) for a, b in edges]
    with patch.object(removal, "_LARGE_BLOCK", large_block_threshold):
        removals = run(
            removal.removals_in_task,
            rows,
            "src",
            "dst",
            "src_degree",
            "dst_degree",
            "alive",
        )
    return [
        (row["turn"] + 1, row["src"], row["dst"], row["betweenness"])
        for row in removals
    ]


@deterministic_settings
@given(
    graphs()
    | st.builds(
        naive.clustered_edges, st.integers(0, 99), st.integers(2, 4), st.just(4)
    )
)
def test_incremental_updates_match_brute_force_removals(edges):
    assert_rows(
        compute_edge_removals(edges, 1)[:-1],
        [row[:4] for row in naive.girvan_newman(edges)[0]],
    )


def random_edges(num_vertices, num_edges):
    chords = np.sort(
        np.random.default_rng(0).integers(
            num_vertices, size=(num_edges - num_vertices, 2)
        )
    ).tolist()
    return sorted(
        {(n, n + 1) for n in range(num_vertices - 1)}
        | {(a, b) for a, b in chords if a != b}
    )


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(150, 700),
        [(n, n + 1) for n in range(256) if n % 16 < 15]
        + [(n, n + 16) for n in range(240)],
    ],
    ids=["short paths", "a grid, full of ties"],
)
def test_repeated_incremental_updates_preserve_ties(edges):
    assert_rows(
        compute_edge_removals(edges, 1), compute_edge_removals(edges, len(edges) + 1)
    )


def test_incremental_update_searches_few_roots_when_paths_are_short():
    endpoints = np.array(random_edges(2_000, 10_000)).T
    scores = (
        brandes.BrandesGraph(2_000, *endpoints).credits(np.arange(2_000)).sum(axis=0)
        / 2
    )
    keep_mask = np.arange(len(scores)) != scores.argmax()
    update_args = (
        endpoints[:, keep_mask],
        np.ones_like(endpoints[:, keep_mask]),
        endpoints[:, scores.argmax()],
    )
    updated_graph = brandes.BrandesGraph(2_000, *endpoints[:, keep_mask])

    deltas, work = rerouting.edge_removal_deltas(*update_args, most_work=np.inf)
    assert np.allclose(
        scores[keep_mask] + deltas,
        updated_graph.credits(np.arange(2_000)).sum(axis=0) / 2,
        rtol=1e-12,
    )
    assert work < updated_graph.work(np.arange(2_000)) / 8
    assert np.isnan(
        rerouting.edge_removal_deltas(*update_args, most_work=work - 1)[0]
    ).all()


@deterministic_settings
@given(graphs())
def test_further_community_merges_do_not_improve_modularity(edges):
    arcs = [(a, b, 1) for edge in edges for a, b in (edge, edge[::-1])]
    labels = {
        row["node"]: row["community"]
        for row in run(merging.merge_in_task, arcs, "src", "dst", "weight")
    }
    for a, b in edges:
        merged = {
            vertex: labels[a] if community == labels[b] else community
            for vertex, community in labels.items()
        }
        assert naive.modularity(edges, merged) <= naive.modularity(edges, labels)


@deterministic_settings
@given(st.lists(st.sets(st.integers(0, 6)), max_size=15), st.integers(1, 4))
def test_eclat_search_matches_brute_force(baskets, min_support):
    tidsets = naive.group_into_sets(
        (item, tid) for tid, basket in enumerate(baskets) for item in basket
    )
    bitsets = [
        (item, sum(1 << tid for tid in tids))
        for item, tids in tidsets.items()
        if len(tids) >= min_support
    ]
    candidates = eclat.search(bitsets, min_support)
    expected = [
        entry
        for entry in naive.itemsets(baskets, min_support).items()
        if len(entry[0]) > 1
    ]
    assert_rows(
        [(sorted(items), count) for items, count in candidates if count >= min_support],
        expected,
    )
