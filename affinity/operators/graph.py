"""Undirected, unweighted graphs. Edges are distinct rows ``(src, dst)`` with ``src < dst``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from affinity.functions.expressions import named, ordered_pair
from affinity.operators.components import (
    arcs,
    join_endpoint_values,
    connected_components,
)
from affinity.operators.setjoins import overlap_join
from affinity.plans.ordering import top_k_per_group
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store


def cooccurrence_graph(sets: Table, min_shared: int) -> DataFrame:
    """Return edges ``(src, dst, shared)`` between ids of ``sets.build_sets`` sharing ``min_shared`` or more members."""
    return overlap_join(sets, min_shared).selectExpr(
        *ordered_pair("src", "dst"), "shared"
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return every ``vertex`` that has an edge, with its ``degree``."""
    return (
        edges.selectExpr("explode(array(src, dst)) AS vertex")
        .groupBy("vertex")
        .agg(*named(degree="count(*)"))
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Return every ``vertex`` with its ``neighbours`` in ascending order and its ``degree``."""
    grouped = (
        arcs(edges)
        .groupBy("src")
        .agg(*named(neighbours="sort_array(collect_list(dst))", degree="count(*)"))
    )
    return grouped.withColumnRenamed("src", "vertex")


@dataclass(frozen=True)
class Graph:
    """A graph labelled by connected component, so that paths and communities can be computed per component.

    ``vertices`` is the output of ``connected_components``. ``edges`` has the same three component columns.
    """

    vertices: Table
    edges: Table

    @classmethod
    def of(cls, edges: DataFrame) -> "Graph":
        """Materialize ``(src, dst)`` edges and find their components, ignoring direction, duplicates and self-loops."""
        normalized = edges.where("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        deduped = store(normalized.distinct())
        components = connected_components(deduped)
        src_components = components.select(
            "vertex AS src", "component", "component_size", "component_edges"
        )
        return cls(
            components, deduped.derive(skew_join(deduped.df, src_components, ["src"]))
        )

    def hubs(self) -> DataFrame:
        """Return ``(component, vertex)`` for each component's highest-degree vertex, breaking ties by smallest id."""
        return self.vertices.df.groupBy("component").agg(
            *named(vertex="min_by(vertex, (-degree, vertex))")
        )

    def giant_component(self) -> DataFrame:
        """Return the edges of the component with the most vertices, breaking ties by smallest id."""
        largest = self.vertices.df.selectExpr(
            "min_by(component, (-component_size, component))"
        ).scalar()
        return self.edges.df.where(col("component") == largest).select("src", "dst")


def modularity(edges: DataFrame, assignment: Table) -> DataFrame:
    """Compute the modularity of a ``(vertex, community)`` assignment of all vertices (Newman and Girvan, 2004).

    Returns one row per ``community`` with its ``size``, ``inner_edges``, ``degree_total`` and ``contribution``, plus
    the overall ``modularity``, which is the sum of all contributions.
    """
    labelled_arcs = join_endpoint_values(
        arcs(edges), assignment.select("vertex", "community"), "community", "other"
    )
    per_community = labelled_arcs.groupBy("community").agg(
        *named(
            size="count(DISTINCT src)",
            inner_edges="count_if(community = other) DIV 2",
            degree_total="count(*)",
        )
    )
    totals = store(
        per_community,
        edges="sum(degree_total) DIV 2",
        inner="sum(inner_edges)",
        squares="sum(pow(degree_total, 2))",
    )
    m = totals.stats["edges"] or 1
    inner = totals.stats["inner"] or 0
    squares = totals.stats["squares"] or 0
    return totals.df.selectExpr(
        "*",
        f"inner_edges / {m} - pow(degree_total / {2 * m}, 2) AS contribution",
        f"{inner / m - squares / (2 * m) ** 2}D AS modularity",
    )


def top_members_per_component(sets: Table, components: Table, k: int = 5) -> DataFrame:
    """Return each component's ``k`` most common members, with their vertex count (``holders``) and ``share``."""
    joined = skew_join(
        sets.df,
        components.select("vertex AS id", "component", "component_size"),
        ["id"],
    )
    member_counts = joined.groupBy("component", "member").agg(
        *named(holders="count(*)", share="count(*) / max(component_size)")
    )
    return top_k_per_group(member_counts, ["component"], "holders DESC, member", k)
