"""Generate recommendations from association rules, and evaluate recommenders against users' later likes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from affinity.jobs.result import JobResult
from affinity.operators import recommending
from affinity.operators.baskets import basket_items
from affinity.operators.dictionary import NumberedMatrix, NumberedSets
from affinity.operators.evaluation import later_likes, list_quality
from affinity.operators.factors import factor_model
from affinity.operators.itemsets import association_rules, frequent_itemsets
from affinity.operators.ratings import (
    nearest_neighbours,
    deduplicate_ratings,
    rating_matrix,
    with_valid_stars,
)
from affinity.operators.relational import count_by, lookup_or_default
from affinity.plans.concurrency import run_concurrently
from affinity.plans.stored import store
from affinity.plans.workspace import tidy
from affinity.sources import lines
from affinity.sources.reports import write_csv, write_table


@tidy
def recommend_by_rules(
    spark: SparkSession,
    support: int,
    confidence: float,
    length: int,
    input_path: str,
    output_path: str,
) -> JobResult:
    """Mine association rules from visit CSVs into ``<output_path>/rules`` and write each user's top recommendations."""
    with lines.sifted(
        output_path, lines.parse_csv_files(spark, input_path, lines.VISIT_SCHEMA)
    ) as (visits, rejected):
        encoded = NumberedSets.of(basket_items(visits, "user_id", "business_id"))
    items = encoded.sets
    rules = store(
        association_rules(frequent_itemsets(items, support), items, confidence)
    ).df
    write_table(
        encoded.decode(rules, antecedent="id", consequent="id"), output_path, "rules"
    )
    top_n = recommending.recommend_from_rules(rules, items, length)
    recommendations = write_table(
        encoded.decode(top_n, user_id="member", business_id="id"), output_path
    )
    return JobResult(recommendations, rejected.result())


@tidy
def judge_recommenders(
    ratings: DataFrame, test_pairs: DataFrame, length: int, output_path: str
) -> JobResult:
    """Evaluate popularity, item-based and factor-model recommenders, trained only on ``ratings``, against later likes.

    The report is written as CSV. Recommendations for all evaluated users are written to ``<output_path>/lists`` with
    an ``is_hit`` flag. A large matrix is dictionary-encoded once for all three recommenders, and only these lists are
    decoded back to the original ids.
    """
    matrix = NumberedMatrix.of(rating_matrix(with_valid_stars(ratings)))
    # Deduplicate first, because duplicates for an unknown business cannot be identified after encoding.
    likes = later_likes(
        matrix, matrix.encode(deduplicate_ratings(with_valid_stars(test_pairs)))
    )
    test_users = store(count_by(likes.df, ["user_id"], "likes"))
    recommenders = {
        "popular": lambda: recommending.recommend_popular(matrix, test_users, length),
        "item_based": lambda: recommending.recommend_from_neighbours(
            matrix, nearest_neighbours(matrix, "business"), length
        ),
        "factor_model": lambda: recommending.recommend_from_factors(
            matrix, factor_model(matrix), length
        ),
    }

    def recommend_and_flag_hits(name: str) -> DataFrame:
        recs = recommenders[name]().selectExpr(
            f"'{name}' AS recommender", "user_id", "position", "business_id"
        )
        hits = likes.select("*", "true AS is_hit")
        recs = recs.join(test_users.joinable, "user_id")
        return store(
            lookup_or_default(recs, hits, ["user_id", "business_id"], {"is_hit": False})
        ).df

    rec_dfs = run_concurrently(
        matrix.spark, *(partial(recommend_and_flag_hits, name) for name in recommenders)
    )
    all_recs = reduce(DataFrame.union, rec_dfs)
    write_table(
        matrix.decode(all_recs, user_id="user", business_id="business"),
        output_path,
        "lists",
    )
    report = store(
        list_quality(all_recs, list(recommenders), test_users.rows, matrix, length)
    ).df
    write_csv(report, output_path, report.columns, order_by=["recommender"])
    return JobResult(report, 0)
