"""Frequent itemset, co-occurrence and association rule queries over user-business interactions."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import baskets, itemsets
from affinity.operators.cooccurrence import cooccurrence_pairs
from affinity.operators.dictionary import NumberedSets
from affinity.operators.relational import distinct_interactions, filter_groups
from affinity.operators.reviews import expand_by_state
from affinity.plans.skew import skew_join
from affinity.plans.stored import store
from affinity.queries import inputs
from affinity.sources.tables import read_table

# SON splits the support threshold across chunks, so it needs a higher one than unpartitioned mining.
SON_SUPPORT, SON_CHUNKS = 16, 4

# Itemsets visited by at least 4% of users should be included and those below 3% excluded; use the midpoint.
COMMON_SHARE = 0.035

_IS_FREQUENT = f"support >= {inputs.MIN_SUPPORT} AS is_frequent"


def active_user_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct interactions for users with more than ten visits before deduplication."""
    pairs = store(distinct_interactions(read_table(spark, data_dir, "interactions"))).df
    return filter_groups(
        pairs,
        ["user_id"],
        inputs.ACTIVE_VISITS_THRESHOLD + 1,
        "user_rows",
        weight="pair_rows",
    )


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's basket of distinct businesses."""
    baskets_df = baskets.baskets(
        read_table(spark, data_dir, "interactions"), "user_id", "business_id"
    )
    return baskets_df.selectExpr(
        "user_id", "items AS business_ids", "size(items) AS size"
    )


def business_support_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visited business's absolute and relative support, to help choose a support threshold."""
    item_support = baskets.item_universe(inputs.visitors(spark, data_dir))
    return item_support.selectExpr(
        "item AS business_id", "support", "share", _IS_FREQUENT
    )


def business_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared visitors for each pair of businesses with at least one in common."""
    return cooccurrence_pairs(inputs.visitors(spark, data_dir)).toDF(
        "business_id_1", "business_id_2", "shared_users"
    )


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one Apriori level over business baskets: extend frequent user pairs to triples and count support."""
    user_sets = inputs.visited_businesses(spark, data_dir)
    triples = itemsets.extend_itemsets(
        itemsets.frequent_pairs(user_sets, inputs.MIN_SUPPORT), user_sets
    )
    return triples.selectExpr("itemset", "support", _IS_FREQUENT)


def son_candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both SON passes over user baskets, partitioned into four chunks by the user ID's first character."""
    candidates = itemsets.son_candidates(
        inputs.visitors(spark, data_dir), SON_SUPPORT, f"ascii(member) % {SON_CHUNKS}"
    )
    return candidates.selectExpr(
        "itemset",
        "size",
        "chunks",
        "support",
        f"support >= {SON_SUPPORT} AS is_frequent",
    )


def levelwise_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets with plain Apriori at the SON support threshold, to cross-check faster algorithms."""
    return itemsets.apriori(inputs.visitors(spark, data_dir), SON_SUPPORT)


def frequent_itemsets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent business itemsets within each state."""
    visits = expand_by_state(
        read_table(spark, data_dir, "interactions"),
        read_table(spark, data_dir, "businesses"),
    )
    items = baskets.basket_items(visits, "user_id", "business_id", by=["state"])
    return itemsets.frequent_itemsets(items, inputs.MIN_SUPPORT, by=["state"])


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who visited every business in each bundle, including bundles with zero support."""
    support_counts = baskets.itemset_support(
        inputs.bundles(spark, data_dir), inputs.visitors(spark, data_dir)
    )
    return support_counts.selectExpr(
        "bundle_id", "size(itemset) AS size", "support", _IS_FREQUENT
    )


def bundle_matching_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who visited every business in each bundle, with a count of other businesses visited."""
    items = inputs.visitors(spark, data_dir)
    basket_sizes = items.select("member AS basket").aggregate(
        "basket", basket_size="count(*)"
    )
    matches = baskets.containing_baskets(inputs.bundles(spark, data_dir), items)
    matches = skew_join(
        matches if basket_sizes.is_small else store(matches).df,
        basket_sizes,
        ["basket"],
    )
    return matches.selectExpr(
        "bundle_id",
        "basket AS user_id",
        "basket_size - size(itemset) AS other_businesses",
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-consequent association rules over visited businesses with confidence of at least 0.5."""
    items = inputs.visitors(spark, data_dir)
    return itemsets.association_rules(
        itemsets.frequent_itemsets(items, inputs.MIN_SUPPORT), items, min_confidence=0.5
    )


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequent business itemsets by returning only those with no frequent superset."""
    encoded_sets = NumberedSets.of(inputs.visitors(spark, data_dir))
    maximal = itemsets.maximal_itemsets(
        itemsets.frequent_itemsets(encoded_sets.sets, inputs.MIN_SUPPORT)
    )
    return encoded_sets.decode(maximal, itemset="id")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickly approximate the frequent business itemsets at ``COMMON_SHARE``, with estimated relative support."""
    return itemsets.common_itemsets(
        read_table(spark, data_dir, "interactions"),
        "user_id",
        "business_id",
        COMMON_SHARE,
    )
