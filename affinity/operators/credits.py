"""Edge credits from many selected roots, computed on the reduced graph from ``betweenness``.

Roots that reach a block through the same vertex contribute identical loads to it, as do twin vertices except on their
own edges. Each block is therefore searched once per twin class through which a root reaches it, and trees and bridges
need no search. The same searches yield the squared per-root contributions, which are used to estimate sampling error.

Components that fit in one task are reduced locally. Larger ones are decomposed into blocks with joins, and only blocks
that are still too large use distributed BFS, in bounded batches of roots.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from affinity.functions.expressions import named
from affinity.functions.hashing import table_fingerprint
from affinity.kernels.reduction import loads_in_task
from affinity.operators.betweenness import (
    partition_blocks,
    search_in_batches,
    twin_classes,
)
from affinity.operators.blocks import BLOCK_EDGE_COLUMNS, blocks_by_joins
from affinity.operators.components import join_endpoint_values
from affinity.operators.frontier import Adjacency, credits_by_levels
from affinity.plans.limits import SEARCH_EDGES
from affinity.plans.skew import skew_join, skew_lookups
from affinity.plans.stored import Table, measure_table, store
from affinity.plans.workspace import new_table_path, tidy

_EDGE_COLUMNS = BLOCK_EDGE_COLUMNS[:3]
_ROOTED_EDGE_COLUMNS = (*BLOCK_EDGE_COLUMNS, "src_roots", "dst_roots")
_LOAD_COLUMNS = ("forward", "backward", "squares")

# Flow on an arc between classes: total from other roots, its per-root sum of squares, and from one root at its tail.
_FLOW_COLUMNS = ("onward", "onward_squares", "outset")


@tidy
def reduced_loads(
    edges: Table, roots: DataFrame, progress: str | None = None
) -> DataFrame:
    """Return ``(src, dst, component, forward, backward, squares)`` for the edges of whole components.

    ``roots`` holds distinct rows of ``Graph.vertices``. ``edges`` holds the rows of ``Graph.edges`` whose component
    contains a root, with the root count as ``component_roots``. See ``edge_betweenness`` for ``progress``.
    """
    limit = SEARCH_EDGES.of(edges.spark)
    fits_in_task = f"component_edges <= {limit}"
    stat_exprs = {
        "work": f"nvl(sum(IF({fits_in_task}, double(component_edges), 0)), 0)",
        "beyond": f"count_if(NOT {fits_in_task})",
    }
    root_table = store(roots.select("vertex", "component_edges"), **stat_exprs)

    root_lookups = {
        end: root_table.select(f"vertex AS {end}", f"1L AS {end}_roots")
        for end in ("src", "dst")
    }
    single_block_cols = (
        "component block",
        "1L src_weight",
        "1L dst_weight",
        "component_edges block_edges",
    )
    local_edges = skew_lookups(
        edges.df.where(fits_in_task), root_lookups, "left"
    ).fillna(0, ["src_roots", "dst_roots"])
    loads = _compute_loads_in_tasks(
        edges.like(local_edges.selectExpr("*", *single_block_cols)),
        root_table.stats["work"],
        "component_roots",
    )
    if not root_table.stats["beyond"]:
        return loads

    blocks = blocks_by_joins(edges.df.where(f"NOT {fits_in_task}"), root_table)
    fits_in_task = f"block_edges <= {limit}"
    search_count_sql = f"least(block_size, {root_table.stats['beyond']})"
    small_blocks = measure_table(
        blocks.where(fits_in_task), work=f"nvl(sum(double({search_count_sql})), 0)"
    )
    loads = loads.union(
        _compute_loads_in_tasks(
            small_blocks, small_blocks.stats["work"], search_count_sql
        )
    )
    for (block,) in (
        blocks.where(f"NOT {fits_in_task}").select("block").distinct().collect()
    ):
        loads = loads.union(
            _compute_loads_distributed(blocks.where(col("block") == block), progress)
        )
    return loads


def _compute_loads_in_tasks(
    blocks: Table, work: float, search_count_sql: str
) -> DataFrame:
    schema = blocks.df.select(
        *_EDGE_COLUMNS, *named(**dict.fromkeys(_LOAD_COLUMNS, "0D"))
    ).schema.toNullable()
    partial_loads = partition_blocks(
        blocks, work, search_count_sql, _ROOTED_EDGE_COLUMNS
    ).mapInArrow(loads_in_task, schema)
    return partial_loads.groupBy(*_EDGE_COLUMNS).agg(
        *named(**{name: f"sum({name})" for name in _LOAD_COLUMNS})
    )


@tidy
def _compute_loads_distributed(block: DataFrame, progress: str | None) -> DataFrame:
    """Compute the edge loads of one block of any size from the flows between its twin classes."""
    twins = twin_classes(block)
    root_counts = block.selectExpr(
        "stack(2, src, src_roots, dst, dst_roots) AS (vertex, roots)"
    ).where("roots > 0")
    sources = store(
        root_counts.distinct()
        .join(twins.joinable, "vertex")
        .groupBy("twin")
        .agg(*named(roots="sum(roots)"))
    )
    attrs_sql = "struct(twin, copies, detour / weight AS to_twins, nvl(roots, 0) AS roots) AS facts"
    vertex_attrs = twins.derive(
        skew_join(twins.df, sources, ["twin"], "left").selectExpr("vertex", attrs_sql)
    )
    fingerprint = table_fingerprint(
        "src", "dst", "src_weight", "dst_weight", "src_roots", "dst_roots"
    )
    enriched = store(
        join_endpoint_values(block, vertex_attrs, "one", "other"), name=fingerprint
    )

    class_edges = enriched.df.selectExpr(
        "least(one.twin, other.twin) AS src", "greatest(one.twin, other.twin) AS dst"
    )
    classes = twins.where("vertex = twin").select(
        "vertex", "copies", "double(copies * weight) AS mass"
    )
    path = (
        f"{progress}/loads-{enriched.stats['name']}"
        if progress
        else new_table_path(twins.spark)
    )
    flows = _compute_class_flows(
        store(class_edges.where("src != dst").distinct()),
        classes,
        sources.select("twin vertex", "roots"),
        path,
    )

    arcs_sql = (
        "stack(2, true, one, src_roots, other, dst_roots, dst_weight, false, other, dst_roots, one, src_roots,"
        " src_weight) AS (is_forward, tail, tail_roots, head, head_roots, head_weight)"
    )
    arcs = enriched.df.selectExpr(*_EDGE_COLUMNS, arcs_sql).selectExpr(
        "*", "tail.twin AS parent", "head.twin AS child"
    )
    # An arc's credit has three terms: its share of the flow between the two classes, the flow originating at its tail,
    # and the last hop of the flow from the head's twins to the head.
    credit_terms = named(
        parallel="double(tail.copies) * head.copies",
        direct="IF(parent = child, head_weight, outset / head.copies + tail.to_twins)",
        at_twins="head.roots - head_roots",
        last_step="head.to_twins / greatest(head.copies - 1, 1)",
    )
    arc_flows = (
        skew_join(arcs, flows, ["parent", "child"], "left")
        .fillna(0, _FLOW_COLUMNS)
        .select("*", *credit_terms)
    )
    credit = "onward / parallel + tail_roots * direct + at_twins * last_step"
    sums = named(
        forward=f"sum(IF(is_forward, {credit}, 0))",
        backward=f"sum(IF(is_forward, 0, {credit}))",
        squares="sum(onward_squares / pow(parallel, 2) + tail_roots * pow(direct, 2) + at_twins * pow(last_step, 2))",
    )
    return store(arc_flows.groupBy(*_EDGE_COLUMNS).agg(*sums)).df


def _compute_class_flows(
    class_edges: Table, classes: Table, sources: Table, path: str
) -> Table:
    """Compute ``_FLOW_COLUMNS`` for each arc ``(parent, child)`` between twin classes."""

    def add_batch(flows: DataFrame, adjacency: Adjacency, batch: Table) -> DataFrame:
        credits = credits_by_levels(adjacency, batch.df).join(
            batch.select("vertex root", "roots").joinable, "root"
        )
        onward = "IF(parent = root, 0, roots * credit)"
        batch_flows = credits.selectExpr(
            "parent",
            "child",
            onward,
            f"{onward} * credit",
            "IF(parent = root, credit, 0)",
        )
        return (
            flows.union(batch_flows)
            .groupBy("parent", "child")
            .agg(*named(**{name: f"sum({name})" for name in _FLOW_COLUMNS}))
        )

    template_df = class_edges.df.select(
        *named(parent="src", child="dst", **dict.fromkeys(_FLOW_COLUMNS, "0D"))
    )
    return measure_table(
        search_in_batches(
            class_edges, classes, sources, path, template_df.schema, add_batch
        )
    )
