"""Reports on review JSON lines."""

from functools import partial

from pyspark.sql import SparkSession

from affinity.jobs.result import JobResult
from affinity.operators.relational import rank_by
from affinity.operators.reviews import (
    average_stars_by_state,
    review_summary,
    with_text_length,
)
from affinity.plans.concurrency import run_concurrently
from affinity.plans.stored import store
from affinity.plans.workspace import tidy
from affinity.sources import lines
from affinity.sources.reports import write_csv, write_json_report


@tidy
def summarize_reviews(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write one JSON object with review totals and the top 20 users and businesses by review count."""
    parsed = lines.parse_json_lines(
        lines.read_lines(spark, input_path), lines.REVIEW_SCHEMA
    )
    with lines.sifted(output_path, with_text_length(parsed)) as (reviews, rejected):
        summary = store(review_summary(reviews)).df
    write_json_report(summary, output_path)
    return JobResult(summary, rejected.result())


@tidy
def rank_states(
    spark: SparkSession, review_path: str, business_path: str, output_path: str
) -> JobResult:
    """Write ``state,stars`` for all states by descending mean rating, and the top 5 to ``<output_path>/top_five``."""
    review_lines = lines.parse_json_lines(
        lines.read_lines(spark, review_path), lines.REVIEW_STARS_SCHEMA
    )
    business_lines = lines.parse_json_lines(
        lines.read_lines(spark, business_path), lines.BUSINESS_SCHEMA
    )
    with lines.sifted(output_path, review_lines, business_lines) as (
        reviews,
        businesses,
        rejected,
    ):
        ranked = rank_by(
            average_stars_by_state(reviews, businesses), "stars", ["state"]
        )
    write = partial(
        write_csv, output_path=output_path, columns=["state", "stars"], quoted=True
    )
    top_five = ranked.orderBy("position").limit(5)
    run_concurrently(
        spark,
        partial(write, ranked, order_by=["position"]),
        partial(write, top_five, folder="top_five"),
    )
    return JobResult(ranked, rejected.result())
