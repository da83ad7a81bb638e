"""Input loaders and thresholds shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators.baskets import normalize_itemsets, basket_items
from affinity.operators.ratings import rating_matrix, with_valid_stars
from affinity.operators.sets import build_sets
from affinity.plans.stored import Table
from affinity.sources.tables import read_table

# An itemset is frequent if it appears in at least this many baskets.
MIN_SUPPORT = 6

# A user is active if their visit count exceeds this threshold.
ACTIVE_VISITS_THRESHOLD = 10

# Minimum shared businesses for an edge between users, or shared users for an edge between businesses.
LINK_THRESHOLD = 5

# Minimum Jaccard similarity for two sets to count as similar.
SIMILARITY_THRESHOLD = 0.5


def visited_businesses(spark: SparkSession, data_dir: str) -> Table:
    """Return the set of businesses each user visited."""
    return build_sets(
        read_table(spark, data_dir, "interactions"), "user_id", "business_id"
    )


def visitors(spark: SparkSession, data_dir: str) -> Table:
    """Return each business's set of visitors, which is also the vertical format used to mine user baskets."""
    return basket_items(
        read_table(spark, data_dir, "interactions"), "user_id", "business_id"
    )


def raters(spark: SparkSession, data_dir: str) -> Table:
    """Return the set of users who rated each business, regardless of the rating value."""
    return build_sets(read_table(spark, data_dir, "ratings"), "business_id", "user_id")


def bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(bundle_id, itemset)`` for each non-empty bundle."""
    return normalize_itemsets(read_table(spark, data_dir, "bundles"), "business_ids")


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings with stars in the valid range."""
    return with_valid_stars(read_table(spark, data_dir, "ratings"))


def training_matrix(spark: SparkSession, data_dir: str) -> Table:
    """Return valid training ratings, deduplicated to the highest rating per user-business pair."""
    return rating_matrix(valid_ratings(spark, data_dir))
