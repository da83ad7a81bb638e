"""Queries on the user graph (many small components) and the business graph (hubs and one giant component)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from affinity.operators import communities, graph, paths
from affinity.operators.blocks import cut_vertices
from affinity.operators.components import connected_components
from affinity.operators.frontier import breadth_first
from affinity.operators.graph import Graph
from affinity.operators.louvain import louvain
from affinity.operators.reviews import home_states
from affinity.plans.skew import skew_join
from affinity.plans.stored import store
from affinity.queries import inputs
from affinity.sources.tables import read_table


def _user_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.cooccurrence_graph(
        inputs.visited_businesses(spark, data_dir), inputs.LINK_THRESHOLD
    )


def _business_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.cooccurrence_graph(
        inputs.visitors(spark, data_dir), inputs.LINK_THRESHOLD
    )


def shared_business_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user graph's edges: pairs of users who visited at least five of the same businesses."""
    return _user_edges(spark, data_dir).withColumnRenamed("shared", "shared_businesses")


def user_graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list and degree of each user in the graph."""
    return graph.adjacency(_user_edges(spark, data_dir)).withColumnRenamed(
        "vertex", "user_id"
    )


def user_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each user in the graph."""
    components = connected_components(store(_user_edges(spark, data_dir)))
    return components.df.selectExpr(
        "vertex AS user_id", "component AS component_id", "component_size"
    )


def user_graph_cut_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cut vertex of the user graph and how much of its component its removal would disconnect."""
    cut_vertices_df = cut_vertices(Graph.of(_user_edges(spark, data_dir)))
    return cut_vertices_df.withColumnsRenamed(
        {"vertex": "user_id", "component": "component_id"}
    )


def business_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree and connected component of each business that shares at least five visitors with another."""
    components = connected_components(store(_business_edges(spark, data_dir)))
    return components.df.selectExpr(
        "vertex AS business_id", "degree", "component AS component_id", "component_size"
    )


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, shortest-path count and predecessors for every pair of connected users."""
    paths_df = paths.shortest_paths(Graph.of(_user_edges(spark, data_dir)))
    return paths_df.withColumnsRenamed({"root": "root_id", "vertex": "user_id"})


def edge_credits_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness credits for the shortest paths from each component's highest-degree user."""
    user_graph = Graph.of(_user_edges(spark, data_dir))
    hubs = store(user_graph.hubs())
    credits_df = skew_join(
        paths.edge_credits(user_graph, hubs.df),
        hubs,
        ["component"],
        keys_from=user_graph.edges.df,
    )
    return credits_df.selectExpr(
        "vertex AS root_id", "parent AS parent_id", "child AS child_id", "credit"
    )


def betweenness_after_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each edge's betweenness after removing the user graph's highest-betweenness edge."""
    return paths.remove_top_edge(Graph.of(_user_edges(spark, data_dir)))


def business_graph_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and shortest-path count from the highest-degree business to each reachable business."""
    edges_df = store(_business_edges(spark, data_dir)).df
    hub_df = graph.vertices(edges_df).orderBy(desc("degree"), "vertex").limit(1)
    return breadth_first(edges_df, hub_df).selectExpr(
        "vertex AS business_id", "distance", "path_count", "parent_count"
    )


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edge betweenness in the business graph from a sample of root vertices."""
    return paths.estimated_edge_betweenness(Graph.of(_business_edges(spark, data_dir)))


def home_state_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user graph's modularity with users grouped by the state where they visited the most businesses."""
    visits = inputs.visited_businesses(spark, data_dir)
    edges = store(graph.cooccurrence_graph(visits, inputs.LINK_THRESHOLD))
    home_states_df = home_states(
        visits.df.toDF("user_id", "business_id"),
        read_table(spark, data_dir, "businesses"),
    )
    vertex_states_df = graph.vertices(edges.df).join(
        home_states_df.toDF("vertex", "state"), "vertex", "left"
    )
    assignments = store(
        vertex_states_df.selectExpr("vertex", "coalesce(state, 'unknown') AS community")
    )
    return graph.modularity(edges.df, assignments).withColumnsRenamed(
        {"community": "state", "size": "users"}
    )


def edge_removal_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user graph's full Girvan-Newman edge removal order, with the modularity after each step."""
    return communities.removal_trace(Graph.of(_user_edges(spark, data_dir)))


def communities_per_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities by running Girvan-Newman on each connected component independently."""
    communities_df = communities.girvan_newman_per_component(
        Graph.of(_user_edges(spark, data_dir))
    )
    return communities_df.selectExpr(
        "vertex AS user_id",
        "component AS component_id",
        "community AS community_id",
        "modularity",
    )


def component_favourite_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five businesses by visitor count for each connected component of the user graph."""
    visits = inputs.visited_businesses(spark, data_dir)
    components = connected_components(
        store(graph.cooccurrence_graph(visits, inputs.LINK_THRESHOLD))
    )
    return graph.top_members_per_component(visits, components).selectExpr(
        "component AS component_id",
        "position",
        "member AS business_id",
        "holders AS visitors",
        "share",
    )


def giant_component_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Louvain communities in the business graph's largest component, with their sizes and overall modularity."""
    edges = store(Graph.of(_business_edges(spark, data_dir)).giant_component())
    assignments = louvain(edges)
    modularity_scores = assignments.like(graph.modularity(edges.df, assignments))
    return skew_join(assignments.df, modularity_scores, ["community"]).selectExpr(
        "vertex AS business_id",
        "community AS community_id",
        "size AS community_size",
        "modularity",
    )
