"""Jaccard similarity queries for businesses and users, including MinHash LSH and its evaluation."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import minhash, similarity
from affinity.queries import inputs

# Users with fewer businesses than this produce spurious matches.
MIN_BUSINESSES_PER_USER = 5

_BUSINESS_PAIR_COLUMNS = ("id_1 AS business_id_1", "id_2 AS business_id_2")


def business_member_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse business-by-user matrix, with each business's raters encoded as dense user indices."""
    return minhash.member_sets(inputs.raters(spark, data_dir)).withColumnRenamed(
        "id", "business_id"
    )


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a MinHash signature of each business's rater set using 102 affine hash functions."""
    return minhash.minhash(
        inputs.raters(spark, data_dir), family="affine"
    ).withColumnRenamed("id", "business_id")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each LSH bucket with at least two businesses, using 51 bands of two rows."""
    buckets = minhash.Signatures.of(
        inputs.raters(spark, data_dir), family="affine"
    ).buckets()
    return buckets.selectExpr(
        "id AS business_id", "band", "value_1", "value_2", "bucket_size"
    )


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business pairs that share an LSH bucket, with similarity estimated from their signatures."""
    signatures = minhash.Signatures.of(inputs.raters(spark, data_dir), family="affine")
    return signatures.candidates().selectExpr(
        *_BUSINESS_PAIR_COLUMNS, "int(shared_bands)", "signature_agreement"
    )


def lsh_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar businesses with MinHash LSH and exact candidate verification; rare false negatives may occur."""
    pairs = similarity.lsh_similar_pairs(
        inputs.raters(spark, data_dir), inputs.SIMILARITY_THRESHOLD
    )
    return pairs.selectExpr(
        *_BUSINESS_PAIR_COLUMNS, "shared AS shared_users", "similarity"
    )


def exact_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all business pairs whose rater sets have a Jaccard similarity of at least 0.5."""
    pairs = similarity.similar_pairs(
        inputs.raters(spark, data_dir), inputs.SIMILARITY_THRESHOLD
    )
    return pairs.selectExpr(
        *_BUSINESS_PAIR_COLUMNS, "shared AS shared_users", "similarity"
    )


def bundle_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of the rater sets for each bundle of exactly two businesses."""
    pairs = inputs.bundles(spark, data_dir).where("size(itemset) = 2")
    pairs = pairs.selectExpr("bundle_id", "itemset[0] AS id_1", "itemset[1] AS id_2")
    return similarity.jaccard(pairs, inputs.raters(spark, data_dir)).selectExpr(
        "bundle_id",
        *_BUSINESS_PAIR_COLUMNS,
        "shared AS shared_users",
        "size_1 + size_2 - shared AS all_users",
        "similarity"
    )


def lsh_banding_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report LSH precision and recall for 2, 3 and 6 rows per band, to help choose a band size."""
    return similarity.banding_quality(
        inputs.raters(spark, data_dir),
        (2, 3, 6),
        inputs.SIMILARITY_THRESHOLD,
        family="affine",
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs with Jaccard similarity of at least 0.5 and five or more visited businesses each."""
    pairs = similarity.similar_pairs(
        inputs.visited_businesses(spark, data_dir),
        inputs.SIMILARITY_THRESHOLD,
        MIN_BUSINESSES_PER_USER,
    )
    return pairs.selectExpr("id_1 AS user_id_1", "id_2 AS user_id_2", "similarity")


def lookalike_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into connected components of the rater-set similarity graph."""
    groups = similarity.lookalike_groups(
        inputs.raters(spark, data_dir), inputs.SIMILARITY_THRESHOLD
    )
    return groups.withColumnRenamed("id", "business_id")
