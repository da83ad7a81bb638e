"""Exact edge betweenness on a reduced graph (Puzis et al., 2012; Sarıyüce et al., 2013).

The graph is decomposed into weighted biconnected blocks that are searched independently, so trees and bridges need no
search. Within a block, twins (vertices with the same weight and neighbours) are merged into one vertex.

Components that fit in a task are reduced and searched locally: small ones share a task, while expensive ones are
replicated across tasks that each handle a subset of the roots. Larger components are decomposed into blocks using
joins. Only blocks that are still too large use a distributed breadth-first search, in bounded batches of roots.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from affinity.functions.expressions import named
from affinity.functions.hashing import table_fingerprint
from affinity.kernels.reduction import scores_in_task
from affinity.operators.blocks import BLOCK_EDGE_COLUMNS, blocks_by_joins
from affinity.operators.components import join_endpoint_values
from affinity.operators.frontier import Adjacency, credits_by_levels
from affinity.operators.graph import Graph
from affinity.plans.limits import SEARCH_EDGES, SEARCH_STEPS
from affinity.plans.ordering import with_position
from affinity.plans.skew import skew_join, task_count
from affinity.plans.stored import Table, measure_table, store
from affinity.plans.workspace import new_table_path, scratch, tidy
from affinity.sources.versioned import BatchFolders

# Target minimum and maximum work per task, measured in roots times edges.
WORK_PER_TASK = (200_000, 500_000_000)

# Target maximum number of edges from small components per task.
EDGES_PER_TASK = 1_000_000


def edge_betweenness(graph: Graph, progress: str | None = None) -> DataFrame:
    """Return ``(src, dst, component, betweenness)`` for each edge.

    Betweenness is the fraction of shortest paths through the edge, summed over all unordered vertex pairs.

    ``progress`` is a durable checkpoint directory. The distributed search checkpoints after each batch of roots and
    resumes from the latest checkpoint when rerun on the same edges.
    """
    stats = graph.vertices.stats
    max_edges = SEARCH_EDGES.of(graph.edges.spark)
    block_exprs = (
        "component block",
        "1L src_weight",
        "1L dst_weight",
        "component_size block_size",
    )
    components = graph.edges.select(
        *BLOCK_EDGE_COLUMNS[:3], *block_exprs, "component_edges AS block_edges"
    )
    if stats["most_edges"] <= max_edges:
        return _score_blocks_in_tasks(components, stats["size_times_edges"])
    blocks = blocks_by_joins(components.df.where(f"block_edges > {max_edges}"))
    return block_betweenness(
        components.df.where(f"block_edges <= {max_edges}").unionByName(blocks), progress
    )


def block_betweenness(blocks: DataFrame, progress: str | None = None) -> DataFrame:
    """Compute ``edge_betweenness`` per block from materialized rows in the ``blocks_by_joins`` schema.

    Edges may have been removed from a block since decomposition, as long as it is still connected.
    """
    fits_in_task = f"block_edges <= {SEARCH_EDGES.of(blocks.sparkSession)}"
    table = measure_table(
        blocks, work=f"nvl(sum(IF({fits_in_task}, double(block_size), 0)), 0)"
    )
    scores_df = _score_blocks_in_tasks(table.where(fits_in_task), table.stats["work"])
    for (block,) in (
        blocks.where(f"NOT {fits_in_task}").select("block").distinct().collect()
    ):
        scores_df = scores_df.union(
            _score_block_distributed(blocks.where(col("block") == block), progress)
        )
    return scores_df


def partition_blocks(
    blocks: Table, work: float, search_count_expr: str, columns: Sequence[str]
) -> DataFrame:
    """Repartition blocks by cost (``search_count_expr`` times edges), replicating expensive ones ``shares`` times."""
    num_tasks = max(
        task_count(blocks.spark, work, *WORK_PER_TASK),
        math.ceil(blocks.rows / EDGES_PER_TASK),
    )
    replicas_expr = f"least(ceil(double({search_count_expr}) * block_edges / {max(work, 1) / num_tasks}D), {num_tasks})"
    replicated_df = blocks.df.selectExpr(
        *columns,
        f"{replicas_expr} AS shares",
        f"explode(sequence(0, {replicas_expr} - 1)) AS share",
    )
    return replicated_df.repartitionById(
        num_tasks, expr(f"int(pmod(hash(block) + share, {num_tasks}))")
    )


def _score_blocks_in_tasks(blocks: Table, work: float) -> DataFrame:
    partitioned_df = partition_blocks(blocks, work, "block_size", BLOCK_EDGE_COLUMNS)
    schema = blocks.df.selectExpr(
        *BLOCK_EDGE_COLUMNS[:3], "0D AS betweenness"
    ).schema.toNullable()
    return (
        partitioned_df.mapInArrow(scores_in_task, schema)
        .groupBy(*BLOCK_EDGE_COLUMNS[:3])
        .agg(*named(betweenness="sum(betweenness)"))
    )


@tidy
def _score_block_distributed(block: DataFrame, progress: str | None) -> DataFrame:
    """Compute edge betweenness for one block of any size from the flows between its twin classes."""
    twins = twin_classes(block)
    edges = join_endpoint_values(
        block, twins.select("vertex", "struct(twin, copies, detour)"), "one", "other"
    )
    edges = edges.selectExpr(
        "*",
        "least(one.twin, other.twin) AS low",
        "greatest(one.twin, other.twin) AS high",
    )
    edges = store(
        edges, name=table_fingerprint("src", "dst", "src_weight", "dst_weight")
    )

    class_edges_df = (
        edges.df.where("low != high").selectExpr("low AS src", "high AS dst").distinct()
    )
    classes = twins.where("vertex = twin").select(
        "vertex", "copies", "double(copies * weight) AS mass"
    )
    path = (
        f"{progress}/flows-{edges.stats['name']}"
        if progress
        else new_table_path(twins.spark)
    )
    flows = _compute_class_flows(store(class_edges_df), classes, path).select(
        "src AS low", "dst AS high", "flow"
    )

    inter_class_expr = "flow / one.copies / other.copies + one.detour + other.detour"
    score_expr = f"IF(low = high, double(src_weight) * dst_weight, {inter_class_expr}) AS betweenness"
    return store(
        skew_join(edges.df, flows, ["low", "high"], "left").selectExpr(
            *BLOCK_EDGE_COLUMNS[:3], score_expr
        )
    ).df


def twin_classes(block: DataFrame) -> Table:
    """Return each ``vertex`` with its ``weight`` and its twin class's smallest vertex (``twin``) and size (``copies``).

    Twins in a class are either all adjacent (``linked``) or all non-adjacent. Shortest paths between non-adjacent twins
    are split evenly across their neighbours, which adds ``detour`` to each of their edges. Neighbour sets are compared
    by 128-bit fingerprints.
    """
    endpoints_df = block.selectExpr(
        "stack(2, src, src_weight, dst, dst, dst_weight, src) AS (vertex, weight, neighbour)"
    )
    hash_aggs = {
        f"half_{seed}": f"bit_xor(xxhash64({seed}, neighbour))" for seed in (1, 2)
    }
    vertices_df = store(
        endpoints_df.groupBy("vertex", "weight").agg(
            *named(degree="count(*)", **hash_aggs)
        )
    ).df
    key_expr = ", ".join(
        f"half_{seed} ^ IF(linked, xxhash64({seed}, vertex), 0)" for seed in (1, 2)
    )
    keyed_df = vertices_df.selectExpr(
        "*", "explode(array(true, false)) linked"
    ).selectExpr("*", f"(weight, {key_expr}) AS key")
    classes_df = (
        keyed_df.groupBy("linked", "key")
        .agg(*named(twin="min(vertex)", copies="count(*)"))
        .where("copies > 1")
    )
    by_vertex = skew_join(
        keyed_df, store(classes_df), ["linked", "key"], "left"
    ).groupBy("vertex", "weight")
    detour_expr = (
        "nvl(max(IF(linked, NULL, (copies - 1) * pow(weight, 2) / degree)), 0)"
    )
    return store(
        by_vertex.agg(
            *named(
                twin="nvl(min(twin), vertex)",
                copies="nvl(max(copies), 1)",
                detour=detour_expr,
            )
        )
    )


def _compute_class_flows(edges: Table, classes: Table, path: str) -> Table:
    """Return ``(src, dst, flow)`` for each edge, with flow summed over all pairs of twin classes."""

    def accumulate_flows(
        flows_df: DataFrame, adjacency: Adjacency, batch: Table
    ) -> DataFrame:
        credits_df = credits_by_levels(adjacency, batch.df).join(
            batch.select("vertex root", "mass").joinable, "root"
        )
        batch_flows_df = credits_df.selectExpr(
            "least(parent, child)", "greatest(parent, child)", "mass * credit / 2"
        )
        return (
            flows_df.union(batch_flows_df)
            .groupBy("src", "dst")
            .agg(*named(flow="sum(flow)"))
        )

    schema = edges.df.selectExpr("*", "0D AS flow").schema
    return edges.like(
        search_in_batches(edges, classes, classes, path, schema, accumulate_flows)
    )


def search_in_batches(
    edges: Table,
    classes: Table,
    roots: Table,
    path: str,
    schema: StructType,
    accumulate_fn: Callable[[DataFrame, Adjacency, Table], DataFrame],
) -> DataFrame:
    """Accumulate results over bounded batches of roots, starting from an empty DataFrame with the given schema.

    Totals for the first ``n`` roots are checkpointed to ``<path>/batch=n``. A rerun resumes from the latest checkpoint.
    """
    roots = with_position(roots.df, ["vertex"])
    checkpoints = BatchFolders(edges.spark, path, schema.toNullable().toDDL())
    latest = checkpoints.batches()[-1:]
    batch_size = max(1, SEARCH_STEPS.of(edges.spark) // max(1, edges.rows))
    batch_starts = range(sum(latest), roots.rows if edges.rows else 0, batch_size)
    adjacency = (
        Adjacency.of(edges.df, min(batch_size, roots.rows), classes)
        if batch_starts
        else None
    )
    for start in batch_starts:
        end = min(start + batch_size, roots.rows)
        batch = Table(
            roots.df.where(f"position > {start} AND position <= {end}"), end - start
        )
        with scratch():
            checkpoints.write(
                accumulate_fn(checkpoints.scan(latest).drop("batch"), adjacency, batch),
                end,
            )
        checkpoints.expire(latest := [end])
    return checkpoints.scan(latest).drop("batch")
