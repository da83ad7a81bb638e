"""Girvan-Newman community detection (Newman and Girvan, 2004).

The algorithm repeatedly removes the edge with the highest betweenness and returns the clustering with the highest
modularity. A removal only affects its own connected component, so components are processed in parallel. Each removal
gets a sort key that reproduces the sequential order, and modularity is computed as a running total over that order.

``removals`` computes that order. It needs one betweenness pass over a biconnected block per edge, which is infeasible
if a single block has millions of edges; use ``louvain`` for such a giant component.

``progress`` is a durable checkpoint directory. An interrupted run resumes from the removals saved there.

Scores are compared to six decimal places, with ties broken by the smallest ``(src, dst)``. Modularity is always
computed on the original graph using integer arithmetic, and modularity ties go to the latest clustering.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from affinity.functions.expressions import named
from affinity.operators.components import connected_components, label_within_partitions
from affinity.operators.graph import Graph
from affinity.operators.removals import ORDER, edge_removals
from affinity.plans.limits import SEARCH_EDGES
from affinity.plans.ordering import with_position, with_running_totals
from affinity.plans.skew import skew_join, task_count
from affinity.plans.stored import store

# Target minimum and maximum number of edges per task when labelling connected components.
_LABELS_PER_TASK = (50_000, 1_000_000)


def removal_trace(
    graph: Graph, max_removals: int | None = None, progress: str | None = None
) -> DataFrame:
    """Return ``(step, src, dst, betweenness, communities, modularity)`` per removal; by default, all edges but one."""
    m = max(graph.edges.rows, 1)
    stats = graph.vertices.stats
    steps = _count_removal_steps(graph, max_removals)
    initial_modularity = 1 - stats["squared_edges"] / m**2
    return (
        _order_removals_globally(graph, steps, progress)
        .where(f"position <= {steps}")
        .selectExpr(
            "position AS step",
            "src",
            "dst",
            "betweenness",
            f"{stats['components']} + splits AS communities",
            f"{initial_modularity}D + total_gain / {4 * m * m}D AS modularity",
        )
    )


def girvan_newman(
    graph: Graph, max_removals: int | None = None, progress: str | None = None
) -> DataFrame:
    """Return ``(vertex, community)`` for the best clustering in ``removal_trace``, labelled by smallest vertex id."""
    # Splitting a component with e edges gains at most 2 e^2 - 4 m. In a large graph of small components this is always
    # negative (the resolution limit; Fortunato and Barthélemy, 2007), so no edges need to be removed.
    if graph.vertices.stats["most_edges"] ** 2 < 2 * graph.edges.rows:
        return graph.vertices.df.selectExpr("vertex", "component AS community")

    steps = _count_removal_steps(graph, max_removals)
    ordered = _order_removals_globally(graph, steps, progress)
    candidates = ordered.where(f"total_gain >= 0 AND position <= {steps}")
    best_step = candidates.selectExpr(
        "coalesce(max_by(position, (total_gain, position)), 0)"
    ).scalar()
    return _assign_communities(
        graph, ordered.withColumn("alive", col("position") > best_step)
    )


def girvan_newman_per_component(graph: Graph, progress: str | None = None) -> DataFrame:
    """Return ``(vertex, component, community, modularity)``, clustering each component as an independent graph.

    Per-component modularity can detect communities that fall below the resolution limit of the full graph.
    """
    gains = edge_removals(graph, graph.edges.rows, progress).select(
        "*", f"{_modularity_gain_sql('component_edges')} AS gain"
    )
    ordered = gains.derive(
        with_running_totals(gains.df, ["component", *ORDER], total_gain="gain")
    )
    # Running totals do not reset between components, so each one's baseline is the total before its first removal.
    baseline = "min_by(struct(total_gain - gain AS total_gain, position - 1 AS position), position)"
    cutoffs = ordered.aggregate(
        "component",
        "component_edges",
        start=baseline,
        best="max(struct(total_gain, position))",
    )
    cutoffs = store(
        cutoffs.df.selectExpr(
            "component",
            "IF(best.total_gain >= start.total_gain, best.position, start.position) AS last_removed",
            "greatest(best.total_gain - start.total_gain, 0) / pow(2 * component_edges, 2) AS modularity",
        )
    )
    flagged_edges = skew_join(ordered.df, cutoffs, ["component"]).selectExpr(
        "*", "position > last_removed AS alive"
    )
    scored = skew_join(graph.vertices.df, cutoffs, ["component"]).select(
        "vertex", "component", "modularity"
    )
    return _assign_communities(graph, flagged_edges).join(
        graph.vertices.like(scored).joinable, "vertex"
    )


def list_communities(assignment: DataFrame) -> DataFrame:
    """Return ``(community_id, members, size, position)`` with sorted members, by ascending size then first member."""
    communities = assignment.groupBy("community").agg(
        *named(members="sort_array(collect_list(vertex))", size="count(*)")
    )
    return with_position(
        communities.selectExpr("members[0] AS community_id", "members", "size"),
        ["size", "community_id"],
    ).df


def _modularity_gain_sql(edge_count: int | str) -> str:
    """Build SQL for a removal's modularity change, scaled by ``4 * edge_count ** 2`` to make it an integer."""
    split_gain = f"2 * CAST(src_volume AS DECIMAL(15)) * dst_volume - 4 * CAST({edge_count} AS DECIMAL(15)) * cut"
    return f"IF(cut > 0, {split_gain}, 0)"


def _count_removal_steps(graph: Graph, max_removals: int | None) -> int:
    max_steps = max(graph.edges.rows - 1, 0)
    return max_steps if max_removals is None else min(max_removals, max_steps)


def _order_removals_globally(
    graph: Graph, steps: int, progress: str | None
) -> DataFrame:
    """Return the removals with their ``position`` and the inclusive running totals ``splits`` and ``total_gain``."""
    removals = edge_removals(graph, steps, progress)
    deltas = removals.select(
        "*",
        "int(cut > 0) AS split",
        f"{_modularity_gain_sql(graph.edges.rows)} AS gain",
    )
    return with_running_totals(deltas.df, ORDER, splits="split", total_gain="gain")


def _assign_communities(graph: Graph, edges: DataFrame) -> DataFrame:
    """Return ``(vertex, community)`` from the connected components of the ``alive`` edges."""
    spark = edges.sparkSession
    if graph.vertices.stats["most_edges"] > SEARCH_EDGES.of(spark):
        components = connected_components(
            store(edges.where("alive").select("src", "dst")), graph.vertices.df
        )
        return components.df.selectExpr("vertex", "component AS community")
    # Replace each removed edge with a self-loop on both endpoints to preserve isolated vertices.
    links_sql = (
        "stack(2, src, IF(alive, dst, src), dst, IF(alive, NULL, dst)) AS (src, dst)"
    )
    links = edges.selectExpr(links_sql, "component").where("dst IS NOT NULL")
    by_component = links.repartition(
        task_count(spark, graph.edges.rows, *_LABELS_PER_TASK), "component"
    )
    return label_within_partitions(by_component).withColumnRenamed("label", "community")
