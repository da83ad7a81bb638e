"""CLI for the file-based jobs: ``python -m affinity JOB ...`` or ``spark-submit affinity/__main__.py JOB ...``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from affinity.jobs import (
    export,
    graph,
    itemsets,
    loading,
    ratings,
    recommendations,
    reviews,
)
from affinity.jobs.result import JobResult
from affinity.operators.evaluation import PREDICTORS
from affinity.session import session_builder
from affinity.sources.lines import read_lines

_LOADERS = {"reviews": loading.load_reviews, "ratings": loading.load_ratings}

# argparse options for each argument. Unlisted arguments are parsed as plain strings.
_ARGUMENT_SPECS = {
    "side": {"choices": itemsets.BASKET_SIDES},
    "support": {"type": int},
    "more_than": {"type": int},
    "threshold": {"type": int},
    "length": {"type": int},
    "confidence": {"type": float},
    "similarity": {"type": float},
    "method": {"choices": PREDICTORS},
    "kind": {"choices": _LOADERS},
    "--chunks": {"type": int},
    "--threshold": {"type": float},
    "--method": {"choices": ratings.SIMILARITY_METHODS},
    "--strict": {"action": "store_true"},
}


def _run_load(
    spark: SparkSession,
    kind: str,
    input_path: str,
    output_path: str,
    strict: bool = False,
) -> JobResult:
    """Load review or rating files into a typed Parquet table."""
    return _LOADERS[kind](read_lines(spark, input_path), output_path, strict)


def _run_merge(spark: SparkSession, input_path: str, store_path: str) -> JobResult:
    """Upsert rating CSV files into a rating store."""
    return loading.RatingStore(spark, store_path).apply(read_lines(spark, input_path))


def _run_trends(
    spark: SparkSession, support: int, input_path: str, output_path: str
) -> JobResult:
    """Compute yearly trends of frequent business itemsets from a Parquet table of reviews."""
    return itemsets.follow_itemsets(
        spark.read.parquet(input_path), support, output_path
    )


def _evaluate_recommenders(
    spark: SparkSession, length: int, train_path: str, test_path: str, output_path: str
) -> JobResult:
    """Evaluate three recommenders on Parquet tables of training ratings and later test ratings."""
    return recommendations.judge_recommenders(
        *map(spark.read.parquet, (train_path, test_path)), length, output_path
    )


_JOBS: dict[str, tuple[Callable, str]] = {
    "summary": (reviews.summarize_reviews, "input_path output_path"),
    "states": (reviews.rank_states, "review_path business_path output_path"),
    "export": (export.export_reviews, "review_path business_path output_path"),
    "itemsets": (itemsets.mine_baskets, "side support input_path output_path --chunks"),
    "large-itemsets": (
        itemsets.mine_large_baskets,
        "more_than support input_path output_path --chunks",
    ),
    "rules": (
        recommendations.recommend_by_rules,
        "support confidence length input_path output_path",
    ),
    "trends": (_run_trends, "support input_path output_path"),
    "similar": (
        ratings.find_similar_businesses,
        "input_path output_path --threshold --method",
    ),
    "lookalikes": (ratings.merge_lookalikes, "similarity input_path output_path"),
    "predict": (ratings.predict_ratings, "train_path test_path method output_path"),
    "blend": (ratings.blend_predictions, "train_path test_path output_path"),
    "update-model": (ratings.update_factor_model, "model_path input_path output_path"),
    "judge": (_evaluate_recommenders, "length train_path test_path output_path"),
    "communities": (
        graph.analyse_user_graph,
        "threshold input_path betweenness_path community_path --progress",
    ),
    "load": (_run_load, "kind input_path output_path --strict"),
    "merge": (_run_merge, "input_path store_path"),
}


def parse_job(
    argv: Sequence[str] | None = None,
) -> Callable[[SparkSession], JobResult | graph.GraphJobResult]:
    """Parse command-line arguments and return a callable that runs the selected job on a SparkSession."""
    parser = argparse.ArgumentParser(prog="affinity")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, arg_names) in _JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS.get(arg_name, {}))
    job_kwargs = vars(parser.parse_args(argv))
    job = job_kwargs.pop("job")
    return lambda spark: job(spark, **job_kwargs)


def main() -> None:
    """Run the selected job and print the number of rejected lines."""
    job = parse_job()
    with session_builder().getOrCreate() as spark:
        print(f"Done. Invalid lines set aside: {job(spark).rejected_lines}")
