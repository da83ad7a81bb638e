"""Review statistics and rankings by user, business and state."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import reviews as ops
from affinity.operators.ratings import with_valid_stars
from affinity.operators.relational import conform_to_schema, top_by_count, drop_null_ids
from affinity.sources.tables import read_table


def useful_five_star_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-star reviews that have at least one useful vote, with their text length."""
    useful_reviews = ops.filter_reviews(
        drop_null_ids(read_table(spark, data_dir, "reviews")), useful_above=0, stars=5
    )
    return ops.with_text_length(useful_reviews).select(
        "review_id", "user_id", "business_id", "useful", "characters"
    )


def reviews_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to their business's state, returning one row per review and matching business record."""
    review_schema = "review_id bigint, user_id string, business_id string, stars double"
    reviews = conform_to_schema(read_table(spark, data_dir, "reviews"), review_schema)
    return conform_to_schema(
        ops.join_business_state(reviews, read_table(spark, data_dir, "businesses")),
        f"{review_schema}, state string",
    )


def reviewer_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by review count."""
    return ops.rank_users(read_table(spark, data_dir, "reviews"))


def business_star_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reviewed businesses by average star rating."""
    return ops.rank_businesses(with_valid_stars(read_table(spark, data_dir, "reviews")))


def most_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most reviewed businesses overall."""
    top_businesses = top_by_count(
        drop_null_ids(read_table(spark, data_dir, "reviews")), "business_id"
    )
    return top_businesses.withColumnRenamed("count", "review_count")


def best_rated_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by average review rating."""
    reviews = with_valid_stars(read_table(spark, data_dir, "reviews"))
    return ops.top_states(reviews, read_table(spark, data_dir, "businesses"))


def state_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact review totals and distinct user and business counts per state."""
    return ops.summary_by_state(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
    )


def most_reviewed_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most reviewed businesses in each state."""
    return ops.most_reviewed_by_state(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
    )


def approx_distinct_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and business counts per state, using sketches to avoid shuffling every ID."""
    reviews = read_table(spark, data_dir, "reviews")
    return ops.estimated_distinct_by_state(
        reviews, read_table(spark, data_dir, "businesses")
    )


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users and businesses with at least 0.1% of all reviews) in fixed memory."""
    return ops.heavy_hitters(read_table(spark, data_dir, "reviews"), share=0.001)
