"""Test that edge removal strategies for large components match sequential brute force and avoid redundant work."""

import random
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest

from affinity.kernels import removal
from affinity.operators import removals
from affinity.operators.communities import girvan_newman, removal_trace
from affinity.plans import limits
from tests import naive
from tests.comparison import assert_rows
from tests.test_blocks import make_graph

# Two components made of clusters that share vertices or are connected by one or two edges, plus one small component.
CLUSTERED_EDGES = [
    (a + 50 * n, b + 50 * n)
    for n, size in enumerate((6, 4, 1))
    for a, b in naive.clustered_edges(n, size, 5)
]

# Two wheel graphs with a shared hub. Several edges are removed from one of them before the component splits.
WHEEL_EDGES = [(0, n) for n in range(1, 9)] + [
    (1, 2),
    (2, 3),
    (3, 4),
    (1, 4),
    (5, 6),
    (6, 7),
    (7, 8),
    (5, 8),
]

# Initial task state for a block of a component with no edges removed yet.
EMPTY_KEYS = pa.array(
    [[]],
    pa.list_(pa.struct({"key": pa.float64(), "src": pa.int64(), "dst": pa.int64()})),
)
INITIAL_STATE = pa.table(
    dict.fromkeys(("piece", "block", "src", "dst", "cut"), [0])
    | {
        "kind": [removal.OPEN],
        "betweenness": [0.0],
        "wear": [0.0],
        "priority": EMPTY_KEYS,
    }
)


@pytest.mark.parametrize(
    "round_arcs", [10**9, 250_000], ids=["one round", "three passes a round"]
)
@pytest.mark.parametrize(
    "large_block", [1_000, 5], ids=["blocks searched again", "blocks updated"]
)
def test_large_component_trace_matches_brute_force(
    spark, configure, watch, monkeypatch, round_arcs, large_block
):
    monkeypatch.setattr(removal, "_LARGE_BLOCK", large_block)
    configure(limits.REMOVAL_EDGES.key, 10)
    configure(limits.ROUND_ARCS.key, round_arcs)
    rounds = watch(removals._RemovalLog, "append")
    assert_rows(
        removal_trace(make_graph(spark, CLUSTERED_EDGES)),
        naive.girvan_newman(CLUSTERED_EDGES)[0],
    )
    assert (len(rounds) == 1) == (round_arcs == 10**9)


def test_components_over_edge_limit_are_redistributed_after_splits(spark, configure):
    configure(limits.REMOVAL_EDGES.key, 0)
    configure(limits.ROUND_ARCS.key, 450_000)
    assert_rows(
        removal_trace(make_graph(spark, CLUSTERED_EDGES)),
        naive.girvan_newman(CLUSTERED_EDGES)[0],
    )


def test_expensive_search_is_distributed_and_covers_only_affected_block(
    spark, configure, monkeypatch
):
    searched_sizes = []
    original_shared_scores = removals._shared_scores

    def spy_shared_scores(*args):
        scores = original_shared_scores(*args)
        searched_sizes.append(len(scores.collect()))
        plan = (
            scores._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Initial Plan")[0]
        )
        assert plan.count("Exchange shufflepartitionidpassthrough") == 2
        assert plan.count("Exchange hashpartitioning") == 1
        return scores

    configure(limits.REMOVAL_EDGES.key, len(WHEEL_EDGES) - 3)
    configure(limits.REMOVAL_ARCS.key, 0)
    monkeypatch.setattr(removals, "_shared_scores", spy_shared_scores)
    assert_rows(
        removal_trace(make_graph(spark, WHEEL_EDGES)),
        naive.girvan_newman(WHEEL_EDGES)[0],
    )
    assert searched_sizes == [16, 7, 6]


def test_interrupted_run_resumes_from_log(spark, configure, watch, tmp_path):
    configure(limits.REMOVAL_EDGES.key, 6)
    configure(limits.ROUND_ARCS.key, 0)
    graph = make_graph(spark, WHEEL_EDGES)
    rounds = watch(removals._RemovalLog, "append", stop_at=3)
    with pytest.raises(InterruptedError):
        removal_trace(graph, progress=str(tmp_path))
    log_mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}
    trace = naive.girvan_newman(WHEEL_EDGES)[0]
    assert_rows(
        spark.read.parquet(*map(str, log_mtimes)).select("turn", "src", "dst"),
        [row[:3] for row in trace[:2]],
    )

    configure(limits.ROUND_ARCS.key, 10**9)
    assert_rows(removal_trace(graph, progress=str(tmp_path)), trace)
    assert len(rounds) == 4 and log_mtimes == {
        file: file.stat().st_mtime_ns for file in log_mtimes
    }
    assert_rows(
        removal_trace(make_graph(spark, WHEEL_EDGES[1:]), progress=str(tmp_path)),
        naive.girvan_newman(WHEEL_EDGES[1:])[0],
    )


@pytest.mark.parametrize(
    "blocks, most_wear, sizes",
    [(0, 500, [16, 7, 6, 5]), (0, 1.2, [16, 7, 6, 14, 5]), (64, 500, [16])],
    ids=["by joins", "by joins and worn", "in tasks"],
)
def test_oversized_component_recomputes_only_affected_block(
    spark, configure, monkeypatch, blocks, most_wear, sizes
):
    monkeypatch.setattr(removals, "MOST_WEAR", most_wear)
    searched_sizes = []
    original_betweenness = removals.block_betweenness
    monkeypatch.setattr(
        removals,
        "block_betweenness",
        lambda *args: searched_sizes.append(args[0].count())
        or original_betweenness(*args),
    )
    configure(limits.REMOVAL_EDGES.key, 6)
    configure(limits.SEARCH_EDGES.key, 12)
    configure(limits.REMOVAL_BLOCKS.key, blocks)
    assert_rows(
        removal_trace(make_graph(spark, WHEEL_EDGES)),
        naive.girvan_newman(WHEEL_EDGES)[0],
    )
    assert searched_sizes == sizes


def make_shared_hub_wheels(hub, spoke_counts):
    """Return the edges of wheel graphs that share a hub.

    With wheels of nearly equal size, edge removals alternate between them long before any of them splits off.
    """
    rims = [
        range(start, end)
        for start, end in pairwise(accumulate(spoke_counts, initial=hub + 1))
    ]
    return [
        edge
        for rim in rims
        for edge in (*((hub, n) for n in rim), *pairwise(rim), (rim[0], rim[-1]))
    ]


@pytest.mark.parametrize(
    "limit, value",
    [
        (limits.REMOVAL_BLOCKS, 64),
        (limits.REMOVAL_BLOCKS, 1),
        (limits.ROUND_ARCS, 150_000),
        (limits.REMOVAL_ARCS, 0),
    ],
    ids=["all blocks", "one block", "two removals a round", "no search in a task"],
)
def test_blocks_of_oversized_components_are_processed_in_parallel(
    spark, configure, watch, limit, value
):
    edges = make_shared_hub_wheels(0, (5, 5, 4)) + make_shared_hub_wheels(50, (4, 4, 6))
    configure(limits.REMOVAL_EDGES.key, 20)
    configure(limits.SEARCH_EDGES.key, 20)
    configure(limit.key, value)
    join_update_calls = watch(removals, "_with_effects")
    assert_rows(removal_trace(make_graph(spark, edges)), naive.girvan_newman(edges)[0])
    assert len(join_update_calls) <= 2


@pytest.mark.parametrize(
    "large_block", [1_000, 5], ids=["blocks searched again", "blocks updated"]
)
@pytest.mark.parametrize("seed", range(25))
def test_merged_block_removals_match_trace_until_first_split(
    monkeypatch, seed, large_block
):
    monkeypatch.setattr(removal, "_LARGE_BLOCK", large_block)
    rng, edges = random.Random(seed), set()
    for start in range(0, 24, 6):
        cycle = [rng.randrange(start + 1), *range(start + 1, start + 7)]
        chords = rng.sample(list(combinations(cycle, 2)), 10)
        edges |= {*pairwise(cycle), (cycle[0], cycle[-1]), *chords}
    edges, records = sorted(edges), []
    scores = naive.betweenness(edges)
    weighted_edges = naive.blocks(edges)
    for block in {row[2] for row in weighted_edges}:
        block_edges = [
            (*row[:2], *row[3:], float(scores[row[:2]]))
            for row in weighted_edges
            if row[2] == block
        ]
        rows = [
            dict(zip(("src", "dst", "src_weight", "dst_weight", "betweenness"), row))
            for row in block_edges
        ]
        block_table = pa.Table.from_pylist(
            [dict(row, piece=0, src_degree=0, dst_degree=0, alive=True) for row in rows]
        )
        records += removal.remove_block_edges_in_task(
            block_table, INITIAL_STATE, removal.TaskBudget(0, 0, 10**9, 10**9)
        ).to_pylist()

    cutoff = min(
        removal._parse_priority(record)
        for record in records
        if record["kind"] == removal.BARRED
    )
    speculative = sorted(
        (record for record in records if record["kind"] == removal.REMOVED),
        key=removal._parse_priority,
    )
    confirmed = [
        record for record in speculative if removal._parse_priority(record) <= cutoff
    ]
    actual = [
        (step, record["src"], record["dst"], record["betweenness"])
        for step, record in enumerate(confirmed, 1)
    ]
    assert_rows(
        actual, [row[:4] for row in naive.girvan_newman(edges)[0] if row[4] == 1]
    )
    assert 0 < len(confirmed) < len(speculative)


def test_oversized_block_is_updated_incrementally_across_split(spark, configure, watch):
    # The bridge to vertex 4 is removed first, then one edge of the diamond. The next removal splits the diamond.
    edges = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (3, 4)]
    configure(limits.REMOVAL_EDGES.key, 4)
    configure(limits.SEARCH_EDGES.key, 4)
    full_searches = watch(removals, "block_betweenness")
    updates = watch(removals, "betweenness_changes")
    assert_rows(removal_trace(make_graph(spark, edges)), naive.girvan_newman(edges)[0])
    assert (len(full_searches), len(updates)) == (1, 2)


def test_clique_chain_with_ten_thousand_edges_takes_one_round(spark, watch):
    edges = [
        edge
        for start in range(0, 2_200, 10)
        for edge in combinations(range(start, start + 10), 2)
    ]
    edges += [(n - 1, n) for n in range(10, 2_200, 10)]
    graph = make_graph(spark, edges)
    rounds = watch(removals._RemovalLog, "append")
    actual = dict(girvan_newman(graph).collect())
    assert graph.edges.rows > 10_000 and len(rounds) == 1

    # A bridge's betweenness is the product of the vertex counts on its two sides.
    # All bridges are removed before any clique edge.
    boundaries = [[0, 2_200]]
    while bridges := [
        (-(n - a) * (b - n), n)
        for a, b in pairwise(boundaries[-1])
        for n in range(a + 10, b, 10)
    ]:
        boundaries.append(sorted([*boundaries[-1], min(bridges)[1]]))
    assignments = [
        {vertex: a for a, b in pairwise(starts) for vertex in range(a, b)}
        for starts in reversed(boundaries)
    ]
    assert actual == max(
        assignments, key=lambda assignment: naive.modularity(edges, assignment)
    )
