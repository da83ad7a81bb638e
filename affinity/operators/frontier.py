"""Distributed breadth-first search (BFS) using iterative joins, for components of any size.

Each level takes one Spark job and one materialized table, and all roots are searched together. The search runs until
no unvisited vertex is reached, with no depth limit. Edges are partitioned once, so only the frontier is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from affinity.functions.expressions import named
from affinity.operators.components import arcs
from affinity.plans.limits import SLICE_PAIRS, SLICE_ROWS
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store, store_in_buckets
from affinity.plans.workspace import tidy

_NO_PARENTS = "slice(array(vertex), 1, 0)"


@dataclass(frozen=True)
class Adjacency:
    """A graph's edges in both directions, reusable across BFS levels and batches of roots.

    Arc tables too large to broadcast are bucketed by source vertex. Arcs from high-degree vertices (``hubs``) are
    salted to spread them across buckets.
    """

    arcs: Table
    hubs: Table | None = None

    @classmethod
    @tidy
    def of(
        cls, edges: DataFrame, root_batch_size: int = 1, vertices: Table | None = None
    ) -> Adjacency:
        """Build from edges ``(src, dst)``. ``vertices`` may give each vertex's ``copies`` and their total ``mass``."""
        if vertices is None:
            all_arcs = store(arcs(edges, "1L AS copies", "1D AS mass"))
        else:
            all_arcs = store(
                skew_join(
                    arcs(edges),
                    vertices.select("vertex AS dst", "copies", "mass"),
                    ["dst"],
                )
            )
        if all_arcs.is_small:
            return cls(all_arcs)
        rows_per_slice = max(
            1,
            min(
                SLICE_ROWS.of(all_arcs.spark),
                SLICE_PAIRS.of(all_arcs.spark) // max(1, root_batch_size),
            ),
        )
        hubs = store(
            all_arcs.df.groupBy("src")
            .agg(*named(slices=f"ceil(count(*) / {rows_per_slice})"))
            .where("slices > 1")
        )
        salted = skew_join(all_arcs.df, hubs, ["src"], "left")
        salted = salted.selectExpr(
            "* EXCEPT (slices)", "pmod(xxhash64(dst), nvl(slices, 1)) AS slice"
        )
        return cls(all_arcs.like(store_in_buckets(salted, ["src", "slice"])), hubs)

    def leaving(self, frontier: Table) -> DataFrame:
        """Join each frontier row to the outgoing arcs of its ``src`` without shuffling the arcs."""
        if self.hubs is None or frontier.is_small:
            return skew_join(self.arcs.df, frontier, ["src"]).drop("slice")
        with_slices = frontier.df.join(self.hubs.joinable, "src", "left")
        replicated = with_slices.selectExpr(
            "* EXCEPT (slices)", "explode(sequence(0L, nvl(slices, 1) - 1)) AS slice"
        )
        return self.arcs.df.join(replicated.hint("merge"), ["src", "slice"]).drop(
            "slice"
        )


def root_rows(roots: DataFrame) -> DataFrame:
    """Return the initial BFS row, at distance 0, for each root ``vertex``."""
    return roots.selectExpr(
        "vertex AS root",
        "vertex",
        "0 AS distance",
        "1D AS path_count",
        f"{_NO_PARENTS} parents",
    )


def breadth_first(
    graph: DataFrame | Adjacency, roots: DataFrame, list_parents: bool = False
) -> DataFrame:
    """Run BFS from each root and return ``(root, vertex, distance, path_count)`` plus ``parents`` or ``parent_count``."""
    adjacency = graph if isinstance(graph, Adjacency) else Adjacency.of(graph)
    if list_parents:
        bfs_levels = levels(
            adjacency, roots, parents=(_NO_PARENTS, "sort_array(collect_list(src))")
        )
    else:
        bfs_levels = levels(adjacency, roots, parent_count=("0L", "count(*)"))
    return reduce(DataFrame.union, (level.df for level in bfs_levels))


def credits_by_levels(adjacency: Adjacency, roots: DataFrame) -> DataFrame:
    """Return ``(root, parent, child, credit)``, where ``credit`` is the arc's share of the root's shortest paths.

    From the deepest level up, each vertex splits its mass and accumulated credit among its parents in proportion to
    their path counts.
    """
    bfs_levels = levels(
        adjacency, roots, mass=("0D", "max(mass)"), arriving=("0D", "sum(path_count)")
    )
    return _backpropagate_credits(adjacency, bfs_levels, bfs_levels)


def compute_demand_credits(
    adjacency: Adjacency, bfs_levels: list[Table], demands: Table
) -> DataFrame:
    """Like ``credits_by_levels``, but for precomputed ``levels``. ``demands`` holds the BFS rows with a ``mass``."""
    demands, *bfs_levels = (
        table.select("*", "path_count AS arriving") for table in (demands, *bfs_levels)
    )
    return _backpropagate_credits(
        adjacency,
        bfs_levels,
        [
            demands.where(f"distance = {distance}")
            for distance in range(len(bfs_levels))
        ],
    )


def _backpropagate_credits(
    adjacency: Adjacency, bfs_levels: list[Table], demands: list[Table]
) -> DataFrame:
    level_credits = [
        bfs_levels[0]
        .df.selectExpr("root", "vertex parent", "vertex child", "0D credit", "arriving")
        .limit(0)
    ]
    for level, parent_level, level_demands in zip(
        bfs_levels[:0:-1], bfs_levels[-2::-1], demands[::-1]
    ):
        own_credits = level_demands.df.selectExpr(
            "root", "vertex AS src", "mass AS credit", "arriving"
        )
        child_credits = level_credits[-1].drop("child")
        path_credits = (
            own_credits.union(child_credits)
            .groupBy("root", "src")
            .agg(*named(per_path="sum(credit) / max(arriving)"))
        )
        parents = parent_level.select("root", "vertex AS dst", "path_count", "arriving")
        parent_arcs = adjacency.leaving(level.derive(path_credits)).join(
            parents.joinable, ["dst", "root"]
        )
        credits = parent_arcs.selectExpr(
            "root",
            "dst parent",
            "src child",
            "per_path * path_count AS credit",
            "arriving",
        )
        level_credits.append(store(credits).df)
    return reduce(DataFrame.union, level_credits).drop("arriving")


def levels(
    adjacency: Adjacency, roots: DataFrame, **extra_cols: tuple[str, str]
) -> list[Table]:
    """Return one table per BFS level, from 0, with ``(root, vertex, distance, path_count)`` and any ``extra_cols``.

    Each extra column is a pair of SQL expressions: its value at a root, and an aggregate over the arcs from a vertex's
    parents (``src``).
    """
    root_exprs, agg_exprs = (
        {name: exprs[i] for name, exprs in extra_cols.items()} for i in (0, 1)
    )
    bfs_levels = [
        store(root_rows(roots).drop("parents").select("*", *named(**root_exprs)))
    ]
    while True:
        # In an undirected graph, any visited neighbour must be in one of the last two levels.
        visited = reduce(Table.union, bfs_levels[-2:])
        neighbours = (
            adjacency.leaving(
                bfs_levels[-1].select("root", "vertex AS src", "path_count")
            )
            .groupBy("root", *named(vertex="dst"))
            .agg(
                *named(
                    distance=str(len(bfs_levels)),
                    path_count="sum(path_count * copies)",
                    **agg_exprs,
                )
            )
        )
        level = store(
            neighbours.join(visited.joinable, ["root", "vertex"], "left_anti")
        )
        if not level.rows:
            return bfs_levels
        bfs_levels.append(level)
