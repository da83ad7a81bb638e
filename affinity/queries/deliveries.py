"""Queries that run the file-based jobs on archived deliveries.

Each function restores the input files from a ``*_lines`` table (unless the job reads tables directly), runs the job
end to end with its output in the run's workspace, and returns the report's underlying DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from affinity.jobs import (
    export,
    graph,
    itemsets,
    loading,
    ratings,
    recommendations,
    reviews,
)
from affinity.operators.factors import factor_model
from affinity.plans.concurrency import run_concurrently
from affinity.plans.workspace import new_path
from affinity.queries import inputs
from affinity.sources.tables import read_table, restore_delivery

# There are few active users, so their baskets are mined with a lower minimum support.
ACTIVE_SUPPORT = 5

# Minimum association rule confidence, and the number of recommendations per user.
CONFIDENCE, LIST_LENGTH = 0.5, 5


def _restore_deliveries(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[str]:
    return run_concurrently(
        spark,
        *(partial(restore_delivery, spark, data_dir, name) for name in table_names)
    )


def review_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with review totals and the top 20 users and businesses by review count."""
    input_path = restore_delivery(spark, data_dir, "review_lines")
    return reviews.summarize_reviews(spark, input_path, new_path(spark, "summary")).rows


def state_average_stars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by the average star rating of their reviews."""
    review_path, business_path = _restore_deliveries(
        spark, data_dir, "review_lines", "business_lines"
    )
    return reviews.rank_states(
        spark, review_path, business_path, new_path(spark, "states")
    ).rows


def review_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews, aggregated by state, user and business, to the CSV files that downstream jobs read."""
    review_path, business_path = _restore_deliveries(
        spark, data_dir, "review_lines", "business_lines"
    )
    return export.export_reviews(
        spark, review_path, business_path, new_path(spark, "export")
    ).rows


def user_basket_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of businesses with at least six visitors in common."""
    input_path = restore_delivery(spark, data_dir, "interaction_lines")
    return itemsets.mine_baskets(
        spark, "user", inputs.MIN_SUPPORT, input_path, new_path(spark, "itemsets")
    ).rows


def business_basket_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of users with at least six businesses in common."""
    input_path = restore_delivery(spark, data_dir, "interaction_lines")
    return itemsets.mine_baskets(
        spark, "business", inputs.MIN_SUPPORT, input_path, new_path(spark, "itemsets")
    ).rows


def large_basket_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of businesses with at least five active users in common."""
    input_path = restore_delivery(spark, data_dir, "interaction_lines")
    output_path = new_path(spark, "itemsets")
    return itemsets.mine_large_baskets(
        spark, inputs.ACTIVE_VISITS_THRESHOLD, ACTIVE_SUPPORT, input_path, output_path
    ).rows


def rule_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five businesses per user from the association rules that match their basket."""
    input_path = restore_delivery(spark, data_dir, "interaction_lines")
    output_path = new_path(spark, "rules")
    return recommendations.recommend_by_rules(
        spark, inputs.MIN_SUPPORT, CONFIDENCE, LIST_LENGTH, input_path, output_path
    ).rows


def itemset_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trends for business itemsets with at least ten reviewers in common in any one year."""
    return itemsets.follow_itemsets(
        read_table(spark, data_dir, "reviews"), 10, new_path(spark, "trends")
    ).rows


def lookalike_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings after merging businesses whose raters largely overlap."""
    input_path = restore_delivery(spark, data_dir, "rating_lines")
    return ratings.merge_lookalikes(
        spark, inputs.SIMILARITY_THRESHOLD, input_path, new_path(spark, "merged")
    ).rows


def similar_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs whose rater sets have a Jaccard similarity of at least 0.5."""
    input_path = restore_delivery(spark, data_dir, "rating_lines")
    return ratings.find_similar_businesses(
        spark, input_path, new_path(spark, "pairs"), inputs.SIMILARITY_THRESHOLD
    ).rows


def _run_predictions(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    train_path, test_path = _restore_deliveries(
        spark, data_dir, "rating_lines", "test_lines"
    )
    return ratings.predict_ratings(
        spark, train_path, test_path, method, new_path(spark, "predictions")
    ).rows


def factor_model_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each test record using matrix factorization."""
    return _run_predictions(spark, data_dir, "factors")


def factor_model_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factor model on the stored ratings, then extend it with the delivery's new users and businesses."""
    model_path = new_path(spark, "model")
    restore_ratings = partial(restore_delivery, spark, data_dir, "rating_lines")
    input_path, _ = run_concurrently(
        spark,
        restore_ratings,
        lambda: factor_model(inputs.training_matrix(spark, data_dir)).save(model_path),
    )
    return ratings.update_factor_model(
        spark, model_path, input_path, new_path(spark, "extended-model")
    ).rows


def user_based_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each test record using user-based collaborative filtering."""
    return _run_predictions(spark, data_dir, "user_based").drop("is_fallback")


def item_based_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each test record using item-based collaborative filtering."""
    return _run_predictions(spark, data_dir, "item_based").drop("is_fallback")


def blended_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each test record by blending the three predictors with weights fit on held-out ratings."""
    train_path, test_path = _restore_deliveries(
        spark, data_dir, "rating_lines", "test_lines"
    )
    return ratings.blend_predictions(
        spark, train_path, test_path, new_path(spark, "blend")
    ).rows


def recommendation_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-5 precision, recall, ranking quality and coverage of the popularity, item-based and factor models."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("ratings", "test_pairs")
    )
    return recommendations.judge_recommenders(
        train_df, test_df, LIST_LENGTH, new_path(spark, "quality")
    ).rows


def edge_betweenness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edges of the user graph by betweenness."""
    input_path = restore_delivery(spark, data_dir, "interaction_lines")
    output_path = new_path(spark, "betweenness")
    return graph.analyse_user_graph(
        spark, inputs.LINK_THRESHOLD, input_path, betweenness_path=output_path
    ).betweenness


def community_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Girvan-Newman communities of the user graph, smallest first."""
    input_path = restore_delivery(spark, data_dir, "interaction_lines")
    output_path = new_path(spark, "communities")
    return graph.analyse_user_graph(
        spark, inputs.LINK_THRESHOLD, input_path, community_path=output_path
    ).communities


def load_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review lines into a typed table, and return each line's status and fields."""
    return loading.load_reviews(
        read_table(spark, data_dir, "review_lines"), new_path(spark, "reviews")
    ).rows


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating lines into a typed table, and return each line's status and fields."""
    return loading.load_ratings(
        read_table(spark, data_dir, "rating_lines"), new_path(spark, "ratings")
    ).rows


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered ratings into the rating store, and return the outcome for each user-business pair."""
    rating_store = loading.RatingStore(spark, new_path(spark, "rating-store"))
    rating_store.seed(read_table(spark, data_dir, "ratings"))
    return rating_store.apply(read_table(spark, data_dir, "rating_lines")).rows
