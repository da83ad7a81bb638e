"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each iteration, every vertex picks the member of its closed neighbourhood with the lowest hash as its leader, and
vertices with the same leader are merged. This removes a constant fraction of the vertices, so the iteration count is
logarithmic regardless of graph diameter. Leaders are found by aggregation and joins on high-degree vertices are
salted, so a giant component costs no more than many small ones.
"""

from pyspark.sql import DataFrame

from affinity.functions.expressions import named, ordered_pair
from affinity.kernels.subgraph import pieces_in_task
from affinity.plans.limits import CONTRACTED_EDGES
from affinity.plans.skew import skew_join, skew_lookups
from affinity.plans.stored import Table, repeated_joins, store
from affinity.plans.workspace import tidy


def arcs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each undirected edge ``(src, dst)`` into two directed edges."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *extra_cols)


def join_endpoint_values(
    edges: DataFrame, values: Table, src_name: str, dst_name: str
) -> DataFrame:
    """Join both endpoints of each edge to a two-column lookup table of vertices and their values."""
    output_cols = {"src": src_name, "dst": dst_name}
    return skew_lookups(
        edges,
        {
            end: values.like(values.df.toDF(end, name))
            for end, name in output_cols.items()
        },
    )


@tidy
@repeated_joins()
def connected_components(edges: Table, vertices: DataFrame | None = None) -> Table:
    """Return ``(vertex, degree, component, component_size, component_edges)``, labelled by smallest vertex id.

    Each isolated ``vertex`` in ``vertices`` becomes a singleton component with degree 0.

    ``stats`` holds the number of ``components``, the maximum edge count per component (``most_edges``), and the sums
    of ``size_times_edges`` and ``squared_edges`` over all components.
    """
    limit = CONTRACTED_EDGES.of(edges.spark)
    leader_history: list[Table] = []
    while not leader_history or edges.rows > limit:
        leaders = store(_choose_leaders(edges.df, seed=len(leader_history)))
        leader_history.append(leaders)
        merged = join_endpoint_values(
            edges.df, leaders.select("vertex", "leader"), "id_1", "id_2"
        )
        contracted = (
            merged.where("id_1 != id_2")
            .selectExpr(*ordered_pair("src", "dst"))
            .distinct()
        )
        edges = edges.like(contracted) if edges.rows <= limit else store(contracted)

    labels = edges.like(label_within_partitions(edges.df.coalesce(1)), times=2)
    labels = labels.derive(labels.df)
    for leaders in reversed(leader_history):
        propagated = skew_join(
            leaders.df, labels.select("vertex AS leader", "label"), ["leader"], "left"
        )
        labels = leaders.derive(
            propagated.selectExpr(
                "vertex", "degree", "coalesce(label, leader) AS label"
            )
        )

    if vertices is not None:
        isolated = (
            vertices.select("vertex")
            .dropna()
            .distinct()
            .join(labels.joinable, "vertex", "left_anti")
        )
        labels = store(labels.df.union(isolated.selectExpr("vertex", "0L", "vertex")))

    totals = labels.aggregate(
        "label",
        component="min(vertex)",
        component_size="count(*)",
        component_edges="sum(degree) DIV 2",
    )
    return store(
        skew_join(labels.df, totals, ["label"]).drop("label"),
        components="count_if(vertex = component)",
        most_edges="coalesce(max(component_edges), 0)",
        size_times_edges="coalesce(sum(double(component_edges)), 0)",
        squared_edges="coalesce(sum(IF(vertex = component, pow(component_edges, 2), 0)), 0)",
    )


def label_within_partitions(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, label)`` with the smallest connected id as label. Components must not span partitions."""
    schema = edges.selectExpr("src AS vertex", "src AS label").schema.toNullable()
    return edges.select("src", "dst").mapInArrow(pieces_in_task, schema)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_neighbour = f"min_by(dst, xxhash64(dst, {seed}))"
    leader = f"IF(xxhash64({min_hash_neighbour}, {seed}) < xxhash64(src, {seed}), {min_hash_neighbour}, src)"
    return (
        arcs(edges)
        .groupBy("src")
        .agg(*named(degree="count(*)", leader=leader))
        .withColumnRenamed("src", "vertex")
    )
