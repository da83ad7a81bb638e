"""Incremental betweenness update after removing one edge, using only searches near that edge, for blocks of any size.

Only vertex pairs with a shortest path through the removed edge are affected. The contribution of those paths is
subtracted from the edges leading to and from the removed edge, and reassigned to the remaining shortest paths. A search
from either vertex of a pair is enough to compute both.

The two vertices lie on opposite sides, each closer to its own endpoint of the edge, and a pair remains affected when
either moves one step towards that endpoint. The sides therefore take turns as search roots, nearest level first. A
vertex with no affected pair at one level of the other side has none at any deeper level, so it is pruned. When paths
are short, one side is exhausted after a few levels, and only a small fraction of the vertices are used as roots.
"""

from collections import Counter
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from affinity.functions.expressions import named
from affinity.operators.frontier import Adjacency, compute_demand_credits, levels
from affinity.plans.limits import SEARCH_STEPS
from affinity.plans.ordering import with_position
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store
from affinity.plans.workspace import discard, tidy


@tidy
def betweenness_changes(edges: DataFrame, gap: DataFrame) -> Table:
    """Return ``(src, dst, change)`` for edges whose betweenness may change when the single edge in ``gap`` is removed.

    ``edges`` holds the remaining ``(src, dst, src_weight, dst_weight)`` rows of the removed edge's weighted block. If
    that edge was a bridge, it holds the remaining edges of the whole component, with weights of 1.
    """
    edges = store(edges)
    endpoints = gap.selectExpr("explode(array(src, dst)) AS vertex")
    batch_size = max(1, SEARCH_STEPS.of(edges.spark) // max(1, edges.rows))
    adjacency = Adjacency.of(edges.df, min(batch_size, edges.rows))
    endpoint_levels = levels(adjacency, endpoints)
    sides = _assign_nearest_endpoint(endpoint_levels, edges)

    if sides.stats["is_connected"]:
        totals = _reroute(adjacency, sides, batch_size)
        demand = store(
            sides.df.join(
                totals.where("dst IS NULL").selectExpr(
                    "src AS vertex", "amount AS mass"
                ),
                "vertex",
            )
        )
        deltas = [totals.where("dst IS NOT NULL")]
    else:
        opposite_counts = sides.aggregate(
            "root", mass=f"double({sides.rows} - count(*))"
        )
        demand = sides.like(skew_join(sides.df, opposite_counts, ["root"]))
        deltas = []
    deltas.append(
        _to_undirected_edges(
            compute_demand_credits(adjacency, endpoint_levels, demand), "-credit"
        )
    )
    return store(
        reduce(DataFrame.union, deltas)
        .groupBy("src", "dst")
        .agg(*named(change="sum(amount)"))
    )


def _assign_nearest_endpoint(endpoint_levels: list[Table], edges: Table) -> Table:
    """Return each ``vertex`` strictly closer to one endpoint, with its search row for that ``root`` and ``weight``."""
    aggs = named(
        found="min(struct(distance, root, path_count))",
        far="max(distance)",
        ends="count(*)",
    )
    reached = (
        reduce(Table.union, endpoint_levels)
        .df.groupBy("vertex")
        .agg(*aggs)
        .where("ends = 1 OR found.distance < far")
    )
    weights = edges.df.selectExpr(
        "stack(2, src, src_weight, dst, dst_weight) AS (vertex, weight)"
    ).distinct()
    weighted = reached.join(weights, "vertex", "left").selectExpr(
        "vertex", "found.*", "nvl(weight, 1D) weight", "ends"
    )
    return store(weighted, is_connected="max(ends) = 2")


@tidy
def _reroute(adjacency: Adjacency, sides: Table, batch: int) -> DataFrame:
    """Return ``(src, dst, amount)``: credit gained per edge or, where ``dst`` is null, demand rerouted per vertex."""
    pending = sides
    totals = None
    searched_counts = Counter()
    while len(widths := _level_widths(pending)) == 2:
        num_roots, depth, end = min(
            (*_next_levels(sizes, searched_counts[end]), end)
            for end, sizes in widths.items()
        )
        is_root_side = pending.df["root"] == end
        roots = with_position(
            pending.df.where(is_root_side).where(f"distance <= {depth}"), ["vertex"]
        )
        targets = pending.like(pending.df.where(~is_root_side))
        reached = None
        for offset in range(0, num_roots, batch):
            root_batch = Table(
                roots.df.where(f"position > {offset} AND position <= {offset + batch}"),
                min(num_roots, batch),
            )
            previous_state = totals, reached
            totals, reached = _move(
                adjacency, root_batch, targets, depth, *previous_state
            )
            discard(previous_state)
        remaining_roots = pending.df.where(is_root_side).where(f"distance > {depth}")
        pending = store(
            remaining_roots.union(targets.df.join(reached, "vertex", "left_semi"))
        )
        searched_counts[end] += num_roots
    return totals


def _level_widths(pending: Table) -> dict[object, list[tuple[int, int]]]:
    """Count the pending vertices at each distance from each endpoint."""
    widths = {}
    for endpoint, distance, count in sorted(
        pending.df.groupBy("root", "distance").count().collect()
    ):
        widths.setdefault(endpoint, []).append((distance, count))
    return widths


def _next_levels(widths: list[tuple[int, int]], num_searched: int) -> tuple[int, int]:
    """Return the count and maximum distance of a side's next roots, taking ever more whole levels if they are small."""
    totals = list(
        zip(
            accumulate(count for _, count in widths),
            (distance for distance, _ in widths),
        )
    )
    return next((total for total in totals if total[0] > num_searched // 2), totals[-1])


@tidy
def _move(
    adjacency: Adjacency,
    roots: Table,
    targets: Table,
    deepest: int,
    tally: DataFrame | None,
    reached: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Add one root batch's amounts to ``tally``, and targets with an affected pair at ``deepest`` to ``reached``."""
    bfs_levels = levels(adjacency, roots.df)
    attrs_sql = "struct(distance, path_count, weight)"
    pairs = skew_join(
        reduce(Table.union, bfs_levels).df,
        targets.select("vertex", f"{attrs_sql} AS far"),
        ["vertex"],
    )
    pairs = pairs.join(
        roots.select("vertex AS root", f"{attrs_sql} AS near").joinable, "root"
    )
    detour = "distance - (near.distance + 1 + far.distance)"
    lost_paths = "near.path_count * far.path_count"
    mass_sql = f"near.weight * far.weight * {lost_paths} / ({lost_paths} + IF({detour} = 0, path_count, 0)) AS mass"
    affected = pairs.where(f"{detour} >= 0").selectExpr(
        "* EXCEPT (near, far)", mass_sql, "near.distance AS level"
    )
    demand = store(affected, farthest="coalesce(max(distance), 0)")

    gains = _to_undirected_edges(
        compute_demand_credits(
            adjacency, bfs_levels[: demand.stats["farthest"] + 1], demand
        ),
        "credit",
    )
    deltas = gains.union(
        demand.df.selectExpr("explode(array(root, vertex))", "NULL", "mass")
    )
    active_targets = demand.df.where(f"level = {deepest}").select("vertex")
    totals = (
        (deltas if tally is None else tally.union(deltas))
        .groupBy("src", "dst")
        .agg(*named(amount="sum(amount)"))
    )
    return (
        store(totals).df,
        store(
            (
                active_targets if reached is None else reached.union(active_targets)
            ).distinct()
        ).df,
    )


def _to_undirected_edges(credits: DataFrame, amount: str) -> DataFrame:
    return credits.selectExpr(
        "least(parent, child) AS src",
        "greatest(parent, child) AS dst",
        f"{amount} AS amount",
    )
