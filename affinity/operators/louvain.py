"""Modularity-based community detection for graphs of any size, using the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Moves are synchronous, with half of
the nodes active per sweep to prevent oscillation (Hamann et al., 2018), and repeat until modularity stops improving.
Each community is then contracted to one node and the process repeats until no merge improves modularity.
Once the graph fits in one task the remaining levels run there, with the same rules and the same result.

A level is a table of weighted arcs ``(src, dst, weight)`` between integer node ids, in both directions with self-loops.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from affinity.functions.expressions import named
from affinity.kernels.merging import optimize_modularity, merge_in_task
from affinity.operators.components import arcs, join_endpoint_values
from affinity.operators.dictionary import id_dictionary
from affinity.plans.limits import CONTRACTED_EDGES
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, repeated_joins, store
from affinity.plans.workspace import tidy


@tidy
@repeated_joins()
def louvain(edges: Table) -> Table:
    """Return ``(vertex, community)`` assignments, labelling each community with its smallest vertex id."""
    assignments = id_dictionary(arcs(edges.df), "src").select(
        "id AS vertex", "idx AS community"
    )
    encoded = join_endpoint_values(edges.df, assignments, "tail", "head").selectExpr(
        "tail AS src", "head AS dst"
    )
    level = store(arcs(encoded, "1L AS weight"))
    total = level.rows
    for depth in count():
        if depth and level.rows <= CONTRACTED_EDGES.of(edges.spark):
            merge_locally = partial(merge_in_task, first_depth=depth)
            merged = level.derive(
                level.df.coalesce(1).mapInArrow(
                    merge_locally, "node long, community long"
                )
            )
            assignments = _propagate_assignments(assignments, merged)
            break
        nodes = _detect_communities(level, total, depth)
        if nodes is None:
            break
        assignments = _propagate_assignments(assignments, nodes)
        level = _contract(level, nodes)

    labels = assignments.aggregate("community", name="min(vertex)")
    return store(
        skew_join(assignments.df, labels, ["community"]).selectExpr(
            "vertex", "name AS community"
        )
    )


class _DistributedClustering:
    """A ``merging.CommunityPartition`` of ``(node, degree, community)`` rows. The level's arcs need ``src_degree``."""

    def __init__(self, level: Table, total: int, nodes: Table):
        self._level, self._total = level, total
        volumes = nodes.aggregate("community", volume="sum(degree)")
        current = nodes.derive(skew_join(nodes.df, volumes, ["community"]))
        candidates = skew_join(
            level.df, current.select("node AS dst", "community", "volume"), ["dst"]
        )
        non_loop_weight = "IF(src = dst, 0, weight)"
        move_score = f"double(sum(ties)) * {total} - double(degree) * (volume - IF(bool_or(own), degree, 0))"
        best_moves = (
            current.df.selectExpr(
                "node",
                "degree",
                "community",
                "volume",
                "0L AS weight",
                "0L AS ties",
                "true AS own",
            )
            .union(
                candidates.selectExpr(
                    "src",
                    "src_degree",
                    "community",
                    "volume",
                    "weight",
                    non_loop_weight,
                    "false",
                )
            )
            .groupBy("node", "degree", col("community").alias("option"), "volume")
            .agg(*named(weight="sum(weight)", own="bool_or(own)", worth=move_score))
            .groupBy("node", "degree")
            .agg(
                *named(
                    community="max_by(option, own)",
                    target="max_by(option, (worth, own, -option))",
                    gain="max(worth) - max_by(worth, own)",
                    score=f"max_by(weight::decimal(18) * {total}L - degree::decimal(18) * volume, own)",
                )
            )
        )
        self.nodes = store(
            best_moves,
            score="sum(score)",
            keenest="max_by(IF(gain > 0, node, NULL), (gain, -node))",
        )
        self.score, self.keenest = (
            int(self.nodes.stats["score"] or 0),
            self.nodes.stats["keenest"],
        )

    def after(self, can_move: Callable[[Column], Column]) -> _DistributedClustering:
        community = (
            when(can_move(col("node")), col("target"))
            .otherwise(col("community"))
            .alias("community")
        )
        updated = self.nodes.like(self.nodes.df.select("node", "degree", community))
        return _DistributedClustering(self._level, self._total, updated)


@tidy
def _detect_communities(level: Table, total: int, depth: int) -> Table | None:
    """Return ``(node, community)`` assignments for one level, or ``None`` if no move improves modularity."""
    singletons = level.aggregate("src", degree="sum(weight)").select(
        "src AS node", "degree", "src AS community"
    )
    with_degrees = store(
        skew_join(
            level.df, singletons.select("node AS src", "degree AS src_degree"), ["src"]
        )
    )
    initial = _DistributedClustering(with_degrees, total, singletons)
    return (
        None
        if initial.keenest is None
        else optimize_modularity(initial, depth).nodes.select("node", "community")
    )


def _contract(level: Table, nodes: Table) -> Table:
    labelled_arcs = join_endpoint_values(level.df, nodes, "tail", "head")
    return store(
        labelled_arcs.groupBy("tail", "head").sum("weight").toDF("src", "dst", "weight")
    )


def _propagate_assignments(assignments: Table, coarse_nodes: Table) -> Table:
    """Reassign each vertex to the community of the node that represents it in the coarser graph."""
    joined = skew_join(
        assignments.df,
        coarse_nodes.select("node AS community", "community AS target"),
        ["community"],
    )
    return store(joined.selectExpr("vertex", "target AS community"))
