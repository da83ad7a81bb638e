"""Edge betweenness and community detection on the user graph built from visit CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from affinity.functions.expressions import score_sort_key
from affinity.operators.betweenness import edge_betweenness
from affinity.operators.communities import girvan_newman, list_communities
from affinity.operators.graph import Graph, cooccurrence_graph
from affinity.operators.relational import rank_by
from affinity.operators.sets import build_sets
from affinity.plans.workspace import tidy
from affinity.sources import lines
from affinity.sources.reports import write_communities, write_edge_scores


@dataclass(frozen=True)
class GraphJobResult:
    """The DataFrame for each requested report, and the number of rejected lines."""

    betweenness: DataFrame | None
    communities: DataFrame | None
    rejected_lines: int


@tidy
def analyse_user_graph(
    spark: SparkSession,
    threshold: int,
    input_path: str,
    betweenness_path: str | None = None,
    community_path: str | None = None,
    progress: str | None = None,
) -> GraphJobResult:
    """Build a graph of users who share ``threshold`` businesses and write edge betweenness, communities, or both.

    Invalid lines are written alongside the first report. If ``progress`` is set, long-running searches and edge
    removals are checkpointed to that directory so the job can resume after an interruption.
    """
    if not betweenness_path and not community_path:
        raise ValueError("Give a betweenness path, a community path, or both")
    if betweenness_path == community_path:
        raise ValueError("The two reports need different paths")
    parsed = lines.parse_csv_files(spark, input_path, lines.VISIT_SCHEMA)
    with lines.sifted(betweenness_path or community_path, parsed) as (visits, rejected):
        graph = Graph.of(
            cooccurrence_graph(build_sets(visits, "user_id", "business_id"), threshold)
        )

    scores = communities = None
    if betweenness_path:
        scores = edge_betweenness(graph, progress).drop("component")
        scores = rank_by(scores, score_sort_key("betweenness"), ["src", "dst"])
        write_edge_scores(scores, betweenness_path)
    if community_path:
        communities = list_communities(girvan_newman(graph, progress=progress))
        write_communities(communities, community_path)
    return GraphJobResult(scores, communities, rejected.result())
