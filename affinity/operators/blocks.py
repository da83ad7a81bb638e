"""Biconnected components (blocks): subgraphs that remain connected after removing any single vertex.

Blocks meet at cut vertices and form a tree, so a path that leaves a block never re-enters it. A vertex's weight in a
block is the number of vertices that reach the block through it, including itself. A single-edge block is a bridge.

A component that fits in one task is decomposed locally. Larger components are decomposed with joins over a BFS tree,
and the number of Spark jobs grows with the tree's depth.
"""

from functools import reduce

from pyspark.sql import DataFrame

from affinity.functions.expressions import named
from affinity.kernels.blocks import blocks_in_task
from affinity.operators.components import join_endpoint_values, connected_components
from affinity.operators.frontier import Adjacency, levels
from affinity.operators.graph import Graph
from affinity.plans.limits import SEARCH_EDGES
from affinity.plans.skew import skew_join, task_count
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

BLOCK_EDGE_COLUMNS = ("src", "dst", "component", "block", "src_weight", "dst_weight")

# Target minimum and maximum number of edges per task.
_EDGES_PER_TASK = (50_000, 1_000_000)


def weighted_blocks(graph: Graph) -> DataFrame:
    """Return ``BLOCK_EDGE_COLUMNS`` per edge: its block, identified by a member vertex, and its endpoint weights."""
    spark = graph.edges.spark
    limit = SEARCH_EDGES.of(graph.edges.spark)
    local_edges = graph.edges.df.where(f"component_edges <= {limit}").select(
        "src", "dst", "component"
    )
    schema = local_edges.select(
        "*", *named(block="src", src_weight="0L", dst_weight="0L")
    ).schema.toNullable()
    partitioned = local_edges.repartition(
        task_count(spark, graph.edges.rows, *_EDGES_PER_TASK), "component"
    )
    blocks = partitioned.mapInArrow(blocks_in_task, schema)
    if graph.vertices.stats["most_edges"] <= limit:
        return blocks
    return blocks.union(
        blocks_by_joins(graph.edges.df.where(f"component_edges > {limit}")).select(
            *BLOCK_EDGE_COLUMNS
        )
    )


def cut_vertices(graph: Graph) -> DataFrame:
    """Return ``(vertex, component, parts, stranded, separated_pairs)`` for each cut vertex (articulation point).

    ``parts`` counts the components left by removing the vertex, ``stranded`` the vertices outside the largest of them,
    and ``separated_pairs`` the pairs of other vertices that would become disconnected.
    """
    endpoints_sql = "stack(2, src, src_weight, dst, dst_weight) AS (vertex, weight)"
    block_weights = weighted_blocks(graph).selectExpr("block", endpoints_sql).distinct()
    per_vertex = block_weights.groupBy("vertex").agg(
        *named(
            parts="count(*)",
            lightest="min(weight)",
            weights="sum(weight)",
            squares="sum(decimal(weight) * weight)",
        )
    )
    # Removing the vertex leaves each of its blocks in a component of component_size - weight vertices.
    size = "decimal(component_size)"
    sum_squared_sizes = f"parts * {size} * {size} - 2 * {size} * weights + squares"
    return (
        per_vertex.where("parts > 1")
        .join(graph.vertices.joinable, "vertex")
        .selectExpr(
            "vertex",
            "component",
            "parts",
            "lightest - 1 AS stranded",
            f"(({size} - 1) * ({size} - 1) - ({sum_squared_sizes})) DIV 2 AS separated_pairs",
        )
    )


@tidy
def blocks_by_joins(edges: DataFrame, chosen: Table | None = None) -> DataFrame:
    """Compute ``BLOCK_EDGE_COLUMNS``, ``block_size`` and ``block_edges`` for each edge using distributed joins.

    Each component id must be one of its vertices. If ``chosen``, a table of distinct ``vertex`` values, is given,
    ``src_roots`` and ``dst_roots`` count the chosen vertices that reach the block through each endpoint.

    Each non-root vertex represents the tree edge to its parent; an edge belongs to the block of its deeper endpoint.
    """
    roots = edges.selectExpr("component AS vertex").distinct()
    tree = levels(Adjacency.of(edges), roots, parent=("vertex", "min(src)"))
    tree_nodes = reduce(Table.union, tree).select(
        "vertex", "struct(distance, vertex, parent)"
    )
    oriented = join_endpoint_values(
        edges.select("src", "dst", "component"), store(tree_nodes.df), "one", "other"
    )
    endpoint_exprs = ("least(one, other) AS upper", "greatest(one, other) AS lower")
    oriented = store(oriented.selectExpr("* EXCEPT (one, other)", *endpoint_exprs)).df

    count_cols = ["weight"] if chosen is None else ["weight", "roots"]
    all_subtrees = _subtree_sizes(tree, chosen)
    subtrees = all_subtrees.where("vertex != root")
    block_ids = connected_components(
        _link_tree_edges_by_cycle(oriented, tree), subtrees
    ).select("vertex", "component AS block")
    # Each tree edge adds its subtree size to the child and subtracts it from the parent. A block's top vertex ends up
    # with the negated size of its subtrees in that block, so adding the component size gives its weight.
    signs = "stack(2, vertex, 1, parent, -1) AS (vertex, sign)"
    signed = skew_join(subtrees, block_ids, ["vertex"]).selectExpr(
        "root", "block", signs, *count_cols
    )
    sums = named(**{name: f"sum(sign * {name})" for name in count_cols})
    net_counts = store(signed.groupBy("root", "block", "vertex").agg(*sums))
    totals = store(
        all_subtrees.where("vertex = root").selectExpr(
            "root", f"struct({', '.join(count_cols)}) AS total"
        )
    )
    weight_exprs = (
        f"{name} + IF(weight < 0, total.{name}, 0) AS {name}" for name in count_cols
    )
    weights = net_counts.derive(
        skew_join(net_counts.df, totals, ["root"]).selectExpr(
            "block", "vertex", *weight_exprs
        )
    )

    blocks = store(
        skew_join(
            oriented.selectExpr(*BLOCK_EDGE_COLUMNS[:3], "lower.vertex"),
            block_ids,
            ["vertex"],
        )
    )
    block_sizes = blocks.df.groupBy("block").agg(
        *named(block_size="count(DISTINCT vertex) + 1", block_edges="count(*)")
    )
    enriched = skew_join(blocks.df, store(block_sizes), ["block"])
    for end in ("src", "dst"):
        endpoint_weights = weights.select(
            "block",
            f"vertex AS {end}",
            *(f"{name} AS {end}_{name}" for name in count_cols),
        )
        enriched = skew_join(
            enriched, endpoint_weights, ["block", end], keys_from=blocks.df
        )
    endpoint_cols = (f"{end}_{name}" for name in count_cols for end in ("src", "dst"))
    return store(
        enriched.select(
            *BLOCK_EDGE_COLUMNS[:4], *endpoint_cols, "block_size", "block_edges"
        )
    ).df


@tidy
def _subtree_sizes(tree: list[Table], chosen: Table | None) -> DataFrame:
    """Return ``(root, vertex, parent)`` with the subtree size as ``weight`` and any ``chosen`` count as ``roots``."""
    level_counts = []
    for level in reversed(tree):
        counts = level.df.selectExpr("root", "vertex", "parent", "1L AS weight")
        if chosen is not None:
            flagged = counts.join(
                chosen.select("vertex", "1L AS roots").joinable, "vertex", "left"
            )
            counts = flagged.selectExpr(*counts.columns, "nvl(roots, 0) AS roots")
        if level_counts:
            count_cols = counts.columns[3:]
            sums = named(
                parent="max(parent)", **{name: f"sum({name})" for name in count_cols}
            )
            counts = counts.union(
                level_counts[-1].selectExpr("root", "parent", "NULL", *count_cols)
            )
            counts = store(counts.groupBy("root", "vertex").agg(*sums)).df
        level_counts.append(counts)
    return store(reduce(DataFrame.union, level_counts)).df


@tidy
def _link_tree_edges_by_cycle(sloped: DataFrame, tree: list[Table]) -> Table:
    """Return enough vertex pairs ``(src, dst)`` whose tree edges share a cycle to connect each block.

    ``sloped`` holds the edges oriented by BFS depth. Each non-tree edge closes a cycle, so its endpoints are traced up
    one level at a time to their lowest common ancestor. Pairs are deduplicated at each level.
    """

    def canonicalize_pairs(
        df: DataFrame, first: str, second: str, *extra_cols: str
    ) -> DataFrame:
        ordered = df.selectExpr(
            f"least({first}, {second}) AS src",
            f"greatest({first}, {second}) AS dst",
            *extra_cols,
        )
        return ordered.where("src != dst")

    non_tree_edges = sloped.where("lower.parent != upper.vertex")
    same_depth_vertex = (
        "IF(lower.distance = upper.distance, lower.vertex, lower.parent)"
    )
    start_pairs = store(
        canonicalize_pairs(
            non_tree_edges, same_depth_vertex, "upper.vertex", "upper.distance"
        ),
        deepest="coalesce(max(distance), 0)",
    )
    links = [canonicalize_pairs(non_tree_edges, "lower.vertex", "upper.vertex")]
    parent_pairs = links[0].limit(0)
    for distance in range(start_pairs.stats["deepest"], 0, -1):
        pairs = parent_pairs.union(
            start_pairs.df.where(f"distance = {distance}").drop("distance")
        ).distinct()
        pairs = store(
            join_endpoint_values(
                pairs,
                tree[distance].select("vertex", "parent"),
                "src_parent",
                "dst_parent",
            )
        ).df
        parent_pairs = canonicalize_pairs(pairs, "src_parent", "dst_parent")
        links += [
            pairs.select("src", "dst"),
            canonicalize_pairs(
                pairs.where("src_parent != dst_parent"), "src", "src_parent"
            ),
        ]
    return store(reduce(DataFrame.union, links).distinct())
