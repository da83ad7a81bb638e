"""Shortest paths, edge credits and estimated edge betweenness from a given set of roots.

Searches are independent per root and stay within one component. Components that fit in a task are partitioned across
tasks: small ones share a task, and an expensive one is replicated to several tasks that each process a subset of its
roots. Larger components are searched level by level with joins (``frontier``), in bounded batches of roots. With many
roots, credits are computed on a reduced graph (``credits``).

``roots`` is a DataFrame with a ``vertex`` column; ``None`` means every vertex.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from affinity.functions.expressions import named, score_sort_key
from affinity.functions.hashing import uniform_hash
from affinity.kernels.brandes import credits_in_task, paths_in_task
from affinity.operators.betweenness import (
    EDGES_PER_TASK,
    WORK_PER_TASK,
    edge_betweenness,
)
from affinity.operators.credits import reduced_loads
from affinity.operators.frontier import (
    Adjacency,
    breadth_first,
    credits_by_levels,
    root_rows,
)
from affinity.operators.graph import Graph
from affinity.operators.rerouting import betweenness_changes
from affinity.plans.limits import SEARCH_EDGES, SEARCH_STEPS, UNREDUCED_ROOTS
from affinity.plans.ordering import with_position
from affinity.plans.skew import skew_join, task_count
from affinity.plans.stored import store
from affinity.plans.workspace import discard, tidy

# Estimated search cost for a set of roots: each search traverses every edge in its root's component.
_WORK_ESTIMATE_SQL = "coalesce(sum(double(component_edges)), 0)"

# The extra Spark jobs for a graph reduction take about as long as reducing this many edges.
_REDUCTION_OVERHEAD = 1_000_000

# An estimate is assumed to be within this many standard errors of the true value.
_STANDARD_ERRORS = 5

_EDGE_COLUMNS = ("src", "dst", "component", "component_size", "component_roots")
_ZERO_LOAD_COLUMNS = (
    *_EDGE_COLUMNS,
    "0D AS forward",
    "0D AS backward",
    "0D AS squares",
)

# When every vertex is a root, each pair is counted twice, once from each endpoint.
_BETWEENNESS_SQL = "(forward + backward) / 2"


@dataclass(frozen=True)
class _Search:
    """Search inputs: the roots and their components' edges, both with ``component_roots``, and the estimated cost."""

    graph: Graph
    roots: DataFrame
    edges: DataFrame
    work: float

    @classmethod
    def of(cls, graph: Graph, roots: DataFrame | None) -> "_Search":
        if roots is None:
            inputs = (
                t.df.selectExpr("*", "component_size AS component_roots")
                for t in (graph.vertices, graph.edges)
            )
            return cls(graph, *inputs, graph.vertices.stats["size_times_edges"])
        selected = store(
            graph.vertices.df.join(roots.select("vertex"), "vertex", "left_semi"),
            work=_WORK_ESTIMATE_SQL,
        )
        root_counts = selected.aggregate("component", component_roots="count(*)")
        inputs = (
            skew_join(table.df, root_counts, ["component"])
            for table in (selected, graph.edges)
        )
        return cls(graph, *inputs, selected.stats["work"])

    @property
    def _limit(self) -> int:
        return SEARCH_EDGES.of(self.roots.sparkSession)

    @property
    def _all_fit(self) -> bool:
        return self.graph.vertices.stats["most_edges"] <= self._limit

    def dealt_to_tasks(self) -> DataFrame:
        """Partition the edges and roots of the components that fit in a task. Root rows have a null ``dst``."""
        spark = self.roots.sparkSession
        fits = f"component_edges <= {self._limit}"
        work = (
            self.work
            if self._all_fit
            else self.roots.where(fits).selectExpr(_WORK_ESTIMATE_SQL).first()[0]
        )
        num_tasks = max(
            task_count(spark, work, *WORK_PER_TASK),
            math.ceil(self.graph.edges.rows / EDGES_PER_TASK),
        )
        splits = f"least(ceil(double(component_roots) * component_edges / {max(work, 1) / num_tasks}D), {num_tasks})"
        edges = self.edges.where(fits).selectExpr(
            *_EDGE_COLUMNS, f"explode(sequence(0, {splits} - 1)) AS share"
        )
        roots = self.roots.where(fits).selectExpr(
            "vertex", "NULL", *_EDGE_COLUMNS[2:], f"pmod(hash(vertex), {splits})"
        )
        partition_id = expr(f"int(pmod(hash(component) + share, {num_tasks}))")
        return edges.union(roots).repartitionById(num_tasks, partition_id).drop("share")

    def oversized(self) -> Iterator[tuple[Adjacency, DataFrame]]:
        """Yield the adjacency of the components too large for one task, with each bounded batch of their roots."""
        if self._all_fit:
            return
        too_large = f"component_edges > {self._limit}"
        roots = with_position(self.roots.where(too_large), ["component", "vertex"])
        batch_size = max(
            1, SEARCH_STEPS.of(roots.spark) // self.graph.vertices.stats["most_edges"]
        )
        adjacency = Adjacency.of(
            self.edges.where(too_large), min(batch_size, roots.rows)
        )
        for offset in range(0, roots.rows, batch_size):
            yield adjacency, roots.df.where(
                f"position > {offset} AND position <= {offset + batch_size}"
            )

    @tidy
    def loads(self, progress: str | None) -> DataFrame:
        """Return each edge's ``forward`` and ``backward`` credits and the sum of ``squares`` of per-root credits."""
        reduction_work = UNREDUCED_ROOTS.of(self.roots.sparkSession) * (
            self.graph.edges.rows + _REDUCTION_OVERHEAD
        )
        if not progress and self.work <= reduction_work:
            return self.unreduced_loads()
        component_stats = self.graph.vertices.derive(
            self.roots.select(*_EDGE_COLUMNS[2:]).distinct()
        )
        loads = reduced_loads(self.graph.edges.like(self.edges), self.roots, progress)
        joined = skew_join(
            loads, component_stats, ["component"], keys_from=self.graph.edges.df
        )
        return joined.select(*_EDGE_COLUMNS, "forward", "backward", "squares")

    @tidy
    def unreduced_loads(self) -> DataFrame:
        """Compute ``loads`` without graph reduction, running one search per root."""
        inputs = self.dealt_to_tasks()
        local = _summed(
            inputs.mapInArrow(
                credits_in_task,
                inputs.selectExpr(*_ZERO_LOAD_COLUMNS).schema.toNullable(),
            )
        )
        totals = None
        zero_loads = self.edges.where(f"component_edges > {self._limit}").selectExpr(
            *_ZERO_LOAD_COLUMNS
        )
        for adjacency, root_batch in self.oversized():
            new_totals = _add_credits(
                zero_loads if totals is None else totals, adjacency, root_batch
            )
            discard(totals)
            totals = new_totals
        return local if totals is None else local.union(totals)


@tidy
def _add_credits(
    totals: DataFrame, adjacency: Adjacency, roots: DataFrame
) -> DataFrame:
    """Add the credits from one batch of roots to the edge totals. The batch's BFS levels are released on return."""
    credits = credits_by_levels(adjacency, roots).selectExpr(
        "least(parent, child) AS src",
        "greatest(parent, child) AS dst",
        "IF(parent < child, credit, 0) AS forward",
        "IF(parent > child, credit, 0) AS backward",
        "credit * credit AS squares",
    )
    return store(_summed(totals.unionByName(credits, allowMissingColumns=True))).df


def _summed(loads: DataFrame) -> DataFrame:
    component_aggs = {name: f"max({name})" for name in _EDGE_COLUMNS[2:]}
    load_aggs = {name: f"sum({name})" for name in ("forward", "backward", "squares")}
    return loads.groupBy("src", "dst").agg(*named(**component_aggs, **load_aggs))


@tidy
def shortest_paths(graph: Graph, roots: DataFrame | None = None) -> DataFrame:
    """Return ``(root, vertex, distance, path_count, parents)`` for each root and every vertex in its component."""
    search = _Search.of(graph, roots)
    base = root_rows(search.roots)
    paths = base.union(
        search.dealt_to_tasks()
        .select("src", "dst")
        .mapInArrow(paths_in_task, base.schema.toNullable())
    )
    for adjacency, root_batch in search.oversized():
        paths = paths.union(
            breadth_first(adjacency, root_batch, list_parents=True).where(
                "distance > 0"
            )
        )
    return paths


def edge_credits(
    graph: Graph, roots: DataFrame | None = None, progress: str | None = None
) -> DataFrame:
    """Return ``(component, parent, child, credit)``, counting shortest paths from the roots along each directed edge.

    Multiple shortest paths between a pair count fractionally. Edges on no such path are omitted. A join-based search
    checkpoints each batch of roots in the ``progress`` directory and resumes from it for the same edges and roots.
    """
    unpivot_sql = (
        "stack(2, src, dst, forward, dst, src, backward) AS (parent, child, credit)"
    )
    return (
        _Search.of(graph, roots)
        .loads(progress)
        .selectExpr("component", unpivot_sql)
        .where("credit > 0")
    )


@tidy
def estimated_edge_betweenness(
    graph: Graph,
    error: float = 0.02,
    first_sample: int = 512,
    seed: int = 0,
    progress: str | None = None,
) -> DataFrame:
    """Return unbiased ``(src, dst, betweenness)`` estimates from a sample of roots (Brandes and Pich, 2007).

    About ``first_sample`` roots are sampled per component, so smaller components are exact. The sample grows until,
    based on the variance across roots, every estimate is within ``error`` times the graph's number of vertex pairs.
    See ``edge_credits`` for ``progress``.
    """
    n = graph.vertices.rows
    allowed_variance = (error * n * (n - 1) / 2 / _STANDARD_ERRORS) ** 2
    sample_key = f"{uniform_hash('vertex', seed)} * component_size"
    lower, upper, samples = 0, first_sample, []
    while True:
        roots = graph.vertices.df.where(
            f"{sample_key} >= {lower} AND {sample_key} < {upper}"
        )
        samples.append(store(_Search.of(graph, roots).loads(progress)).df)
        estimates = store(
            _estimate_betweenness(reduce(DataFrame.union, samples)),
            worst="coalesce(max(variance), 0)",
        )
        if (
            upper >= n
            or estimates.rows == graph.edges.rows
            and estimates.stats["worst"] <= allowed_variance
        ):
            return estimates.df.select("src", "dst", "betweenness")
        lower = upper
        upper = math.ceil(upper * max(2, estimates.stats["worst"] / allowed_variance))


def _estimate_betweenness(loads: DataFrame) -> DataFrame:
    """Estimate ``betweenness`` and its ``variance`` from the loads of roots sampled without replacement."""
    totals = named(
        size="max(component_size)",
        roots="sum(component_roots)",
        total="sum(forward + backward)",
        squares="sum(squares)",
    )
    sample_var = "(squares - total * total / roots) / greatest(roots - 1, 1)"
    cols = named(
        betweenness="total / 2 * (size / roots)",
        variance=f"{sample_var} / roots * size * (size - roots) / 4",
    )
    return loads.groupBy("src", "dst").agg(*totals).select("src", "dst", *cols)


def remove_top_edge(graph: Graph) -> DataFrame:
    """Return every edge's betweenness before and after removing the graph's highest-betweenness edge.

    Ties are broken by smallest ``(src, dst)``. Only the removed edge's component is recomputed. If it is too large
    for one task, it is searched only from roots near that edge.
    """
    top_edge = f"min_by(struct(src, dst, component), (-{score_sort_key('betweenness')}, src, dst))"
    before = store(
        edge_betweenness(graph),
        **{name: f"{top_edge}.{name}" for name in ("src", "dst", "component")},
    )
    is_removed = (col("src") == before.stats["src"]) & (
        col("dst") == before.stats["dst"]
    )

    affected = col("component") == before.stats["component"]
    remaining = graph.edges.df.where(affected & ~is_removed)
    limit = SEARCH_EDGES.of(before.spark)
    if graph.vertices.stats["most_edges"] > limit and remaining.count() >= limit:
        unweighted = remaining.selectExpr(
            "src", "dst", "1L AS src_weight", "1L AS dst_weight"
        )
        after = betweenness_changes(unweighted, before.df.where(is_removed)).df
        after_sql = "betweenness + change"
    else:
        search = _Search.of(graph, None)
        pruned = replace(
            search,
            roots=search.roots.where(affected),
            edges=search.edges.where(affected & ~is_removed),
        )
        after = pruned.unreduced_loads().selectExpr(
            "src", "dst", f"{_BETWEENNESS_SQL} AS changed"
        )
        after_sql = "changed"
    return (
        before.df.join(after, ["src", "dst"], "left")
        .withColumn("is_removed", is_removed)
        .selectExpr(
            "src",
            "dst",
            "betweenness AS betweenness_before",
            "is_removed",
            f"IF(is_removed, NULL, coalesce({after_sql}, betweenness)) AS betweenness_after",
        )
    )
