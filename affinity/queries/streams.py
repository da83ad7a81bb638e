"""Streaming queries. Each runs a job over all available data in a table and returns the job's result."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators.neighbours import item_based
from affinity.operators.ratings import with_valid_stars
from affinity.plans.workspace import new_path
from affinity.queries import inputs
from affinity.sources.tables import read_table, stream_table
from affinity.streaming.reviews import (
    DailyCountsStream,
    ReviewSummaryStream,
    StateStarsStream,
)
from affinity.streaming.scoring import ScoringStream
from affinity.streaming.visits import (
    BundleSupportStream,
    LargeBasketsStream,
    UserGraphStream,
)


def stream_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review totals and the top 20 users and businesses by review count."""
    return ReviewSummaryStream(spark, new_path(spark, "summary")).catch_up(
        stream_table(spark, data_dir, "reviews")
    )


def stream_state_average_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average star rating per state."""
    job = StateStarsStream(
        spark, new_path(spark, "states"), read_table(spark, data_dir, "businesses")
    )
    return job.catch_up(with_valid_stars(stream_table(spark, data_dir, "reviews")))


def stream_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts per posting date, including late-arriving reviews."""
    return DailyCountsStream(spark, new_path(spark, "days")).catch_up(
        stream_table(spark, data_dir, "reviews")
    )


def stream_large_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baskets of users with more than ten visits."""
    job = LargeBasketsStream(
        spark, new_path(spark, "baskets"), inputs.ACTIVE_VISITS_THRESHOLD
    )
    return job.catch_up(stream_table(spark, data_dir, "interactions"))


def stream_bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's support: the number of users who visited all of its businesses."""
    job = BundleSupportStream(
        spark, new_path(spark, "supports"), read_table(spark, data_dir, "bundles")
    )
    return job.catch_up(stream_table(spark, data_dir, "interactions"))


def stream_shared_business_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the user graph."""
    job = UserGraphStream(spark, new_path(spark, "edges"), inputs.LINK_THRESHOLD)
    return job.catch_up(stream_table(spark, data_dir, "interactions"))


def stream_item_based_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an item-based prediction for every test pair, using the static training ratings."""
    job = ScoringStream(
        spark,
        new_path(spark, "scores"),
        item_based(inputs.training_matrix(spark, data_dir)),
    )
    return job.catch_up(stream_table(spark, data_dir, "test_pairs"))
