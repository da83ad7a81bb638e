"""Frequent-itemset reports from visit CSV files, and itemset trends from a reviews table.

The report lists candidates, then frequent itemsets. When ``chunks`` is greater than 1, candidates come from the SON
algorithm over that many basket chunks. When it is 1, they are the itemsets counted during a single search.
"""

from pyspark.sql import DataFrame, SparkSession

from affinity.jobs.result import JobResult
from affinity.operators.baskets import basket_items, large_basket_items
from affinity.operators.itemsets import (
    frequent_itemsets,
    itemset_trends,
    son_candidates,
)
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy
from affinity.sources import lines
from affinity.sources.reports import write_itemset_report, write_table

# Maps each side to its (basket key column, item column).
BASKET_SIDES = {
    "user": ("user_id", "business_id"),
    "business": ("business_id", "user_id"),
}


@tidy
def mine_baskets(
    spark: SparkSession,
    side: str,
    support: int,
    input_path: str,
    output_path: str,
    chunks: int = 1,
) -> JobResult:
    """Report frequent itemsets of businesses (side ``user``) or users (side ``business``)."""
    key_col, item_col = BASKET_SIDES[side]
    with lines.sifted(
        output_path, lines.parse_csv_files(spark, input_path, lines.VISIT_SCHEMA)
    ) as (visits, rejected):
        items = basket_items(visits, key_col, item_col)
    return JobResult(
        _write_itemset_report(items, support, chunks, output_path), rejected.result()
    )


@tidy
def mine_large_baskets(
    spark: SparkSession,
    more_than: int,
    support: int,
    input_path: str,
    output_path: str,
    chunks: int = 1,
) -> JobResult:
    """Report frequent business itemsets for users with more than ``more_than`` visits."""
    with lines.sifted(
        output_path, lines.parse_csv_files(spark, input_path, lines.VISIT_SCHEMA)
    ) as (visits, rejected):
        items = large_basket_items(visits, *BASKET_SIDES["user"], more_than)
    return JobResult(
        _write_itemset_report(items, support, chunks, output_path), rejected.result()
    )


@tidy
def follow_itemsets(reviews: DataFrame, support: int, output_path: str) -> JobResult:
    """Write a table of yearly trends for every business itemset that is frequent in at least one year."""
    yearly_visits = reviews.selectExpr(
        "user_id", "business_id", "year(posted_at) AS review_year"
    )
    items = basket_items(yearly_visits, "user_id", "business_id", by=["review_year"])
    return JobResult(
        write_table(itemset_trends(items, "review_year", support), output_path), 0
    )


def _write_itemset_report(
    items: Table, support: int, chunks: int, output_path: str
) -> DataFrame:
    if chunks > 1:
        itemset_counts = son_candidates(
            items, support, f"pmod(xxhash64(member), {chunks})"
        ).drop("chunks")
    else:
        itemset_counts = frequent_itemsets(items, support, with_candidates=True)
    candidates = store(itemset_counts).df
    frequent = candidates.where(f"support >= {support}")
    write_itemset_report(candidates, frequent, output_path)
    return frequent
