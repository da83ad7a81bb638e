"""Frequent itemset mining and derived results such as trends and association rules.

All miners take the output of ``baskets.basket_items``. Support is an absolute basket count, and the threshold
is inclusive. Results have a sorted ``itemset``, its ``size`` and its exact ``support``.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from affinity.functions.aggregates import estimated_distinct_count
from affinity.functions.expressions import named
from affinity.kernels.eclat import mine_branches
from affinity.operators.baskets import (
    basket_count,
    basket_items,
    containing_baskets,
    itemset_support,
)
from affinity.operators.cooccurrence import matches
from affinity.operators.dictionary import NumberedSets
from affinity.operators.relational import count_by, filter_groups
from affinity.operators.setjoins import overlap_join
from affinity.operators.sets import shared_members
from affinity.plans.limits import SLICE_ROWS
from affinity.plans.skew import skew_join, task_count
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

# Branch rows per mining task: the minimum that justifies a separate task, and the target maximum.
_BRANCH_ROWS_PER_TASK = (20_000, 1_000_000)

# Filter out infrequent items in a separate pass if less than this fraction of the rows would remain.
_FILTER_THRESHOLD = 0.5

# Baskets are counted in this many disjoint shards, so sketches merge in parallel and their errors average out.
_SKETCH_SHARDS = 64


@tidy
def frequent_itemsets(
    items: Table,
    support: int | str,
    by: Sequence[str] = (),
    with_candidates: bool = False,
) -> DataFrame:
    """Return all itemsets that meet the minimum support, mined separately for each ``by`` group.

    ``support`` is a number, or a column that is constant within a group. ``with_candidates`` also returns the
    larger candidate itemsets that were generated and counted but fell below the threshold.

    A prefix-filtered join finds the frequent pairs, so long baskets are never exploded into pairs. The search
    is then split into one branch per item, covering the itemsets in which that item is the rarest. A branch needs
    only the baskets of its frequent pairs. If those fit in one task it is mined there; otherwise it is a smaller
    instance of the same problem and is split again.
    """
    if isinstance(support, int) and support < 1:
        raise ValueError(f"The support must be at least 1, not {support}")
    items = items.select(*by, f"bigint({support}) AS min_support", "id", "member")
    prefix_cols: list[str] = []

    def format_result(df: DataFrame, suffix_sql: str, support_col: str) -> DataFrame:
        itemset = f"sort_array(concat(array({', '.join(prefix_cols)}), {suffix_sql}))"
        return df.selectExpr(
            *by,
            f"{itemset} AS itemset",
            f"size({itemset}) AS size",
            f"{support_col} AS support",
        )

    counts = items.df.groupBy(*by, "min_support", "id").count()
    frequent_items = store(
        counts.where("count >= min_support"), held="coalesce(sum(count), 0)"
    )
    if frequent_items.stats["held"] < _FILTER_THRESHOLD * items.rows:
        items = store(skew_join(items.df, frequent_items, [*by, "id"], "left_semi"))

    singletons = format_result(frequent_items.df, "array(id)", "count")
    encoded = NumberedSets.of(items)
    results, items = [], encoded.sets
    while items is not None:
        scope = [*by, "min_support", *prefix_cols]
        pairs = store(
            overlap_join(items, "min_support", scope),
            occurrences="coalesce(sum(shared), 0)",
        )
        results.append(format_result(pairs.df, "array(id_1, id_2)", "shared"))
        prefix_cols.append(f"stem_{len(prefix_cols) + 1}")
        branches, items = _split_into_branches(pairs, items, scope, prefix_cols[-1])
        results.append(
            format_result(_mine_in_tasks(branches, with_candidates), "tail", "support")
        )
    return singletons.union(
        encoded.decode(reduce(DataFrame.union, results), itemset="id")
    )


def _split_into_branches(
    pairs: Table, items: Table, scope: list[str], prefix: str
) -> tuple[DataFrame, Table | None]:
    """Assign each frequent pair to the branch of its rarer item, stored in a new column named by ``prefix``.

    Returns one row per branch that fits in a task, and the item rows of the oversized branches, if any.
    """
    limit = SLICE_ROWS.of(pairs.spark)
    occurrences = pairs.stats["occurrences"]
    branch_keys = [*scope, prefix]
    first_is_rarer = "size_1 < size_2 OR size_1 = size_2 AND id_1 < id_2"
    pairs = pairs.select(
        "*",
        f"IF({first_is_rarer}, id_1, id_2) AS {prefix}",
        f"IF({first_is_rarer}, id_2, id_1) AS extension",
    )

    def get_branch_rows(pairs_df: DataFrame) -> DataFrame:
        return shared_members(pairs_df, items, scope).selectExpr(
            *branch_keys, "extension AS id", "member"
        )

    local_pairs, oversized_items = pairs.df, None
    if occurrences > limit:
        oversized = store(
            pairs.df.groupBy(*branch_keys)
            .agg(*named(load="sum(shared)"))
            .where(f"load > {limit}")
        )
        if oversized.rows:
            local_pairs = skew_join(pairs.df, oversized, branch_keys, "left_anti")
            oversized_items = store(
                get_branch_rows(
                    skew_join(pairs.df, oversized, branch_keys, "left_semi")
                )
            )

    branches = (
        get_branch_rows(local_pairs)
        .repartition(
            task_count(pairs.spark, occurrences, *_BRANCH_ROWS_PER_TASK), *branch_keys
        )
        .groupBy(*branch_keys, "id")
        .agg(*named(baskets="collect_list(member)"))
        .groupBy(*branch_keys)
        .agg(*named(extensions="collect_list(struct(id, baskets))"))
    )
    return branches.where("size(extensions) > 1"), oversized_items


def _mine_in_tasks(branches: DataFrame, keep_infrequent: bool) -> DataFrame:
    schema = branches.selectExpr(
        "* EXCEPT (extensions)", "extensions.id AS tail", "0L AS support"
    ).schema
    return branches.mapInArrow(
        partial(mine_branches, keep_infrequent=keep_infrequent), schema.toNullable()
    )


def frequent_pairs(items: Table, support: int) -> DataFrame:
    """Return the frequent itemsets of size 2 as ``(itemset, support)``."""
    return overlap_join(items, support).selectExpr(
        "sort_array(array(id_1, id_2)) AS itemset", "shared AS support"
    )


def extend_itemsets(itemsets: DataFrame, items: Table) -> DataFrame:
    """Run one Apriori level: merge each pair of itemsets differing only in the last item and count its ``support``.

    A basket contains a candidate if and only if it contains both parents, so support is their co-occurrence count.
    Every itemset is also added to a sentinel basket, so that candidates with zero support are still generated.
    """
    parents = store(itemsets.select("itemset")).df
    occurrences = containing_baskets(parents, items).selectExpr(
        "itemset", "array(basket) AS member"
    )
    with_sentinel = occurrences.union(
        parents.selectExpr("itemset", "array()")
    ).selectExpr(
        "slice(itemset, 1, size(itemset) - 1) AS stem",
        "element_at(itemset, -1) AS id",
        "member",
    )
    candidates = count_by(
        matches(store(with_sentinel), ["member", "stem"]),
        ["stem", "id_1", "id_2"],
        "shared",
    )
    return candidates.selectExpr(
        "concat(stem, array(id_1, id_2)) AS itemset", "shared - 1 AS support"
    )


@tidy
def apriori(
    items: Table, support: int, max_size: float = math.inf, by: Sequence[str] = ()
) -> DataFrame:
    """Mine frequent itemsets up to ``max_size``, level by level (Agrawal and Srikant, 1994).

    Scans the baskets once per itemset size, so it is faster than ``frequent_itemsets`` only for a small ``max_size``.
    Each ``by`` group is mined separately.
    """
    if by:
        # Include the group key in item and basket ids so that they never match across groups.
        keyed = items.select(
            *(
                f"struct({', '.join(by)}, {column}) AS {column}"
                for column in ("id", "member")
            )
        )
        group_cols = (f"itemset[0].{column} AS {column}" for column in by)
        return apriori(keyed, support, max_size).selectExpr(
            *group_cols, "itemset.id AS itemset", "size", "support"
        )
    frequent_items = items.df.groupBy("id").count().where(f"count >= {support}")
    levels = [
        store(frequent_items.selectExpr("array(id) AS itemset", "count AS support"))
    ]
    while levels[-1].rows > 1 and len(levels) < max_size:
        if len(levels) == 1:
            levels.append(store(frequent_pairs(items, support)))
        else:
            levels.append(
                store(
                    extend_itemsets(levels[-1].df, items).where(f"support >= {support}")
                )
            )
    result = reduce(DataFrame.unionByName, (level.df for level in levels))
    return result.selectExpr("itemset", "size(itemset) AS size", "support")


def son_candidates(items: Table, support: int, chunk: str) -> DataFrame:
    """Run both passes of SON (Savasere, Omiecinski and Navathe, 1995) and return candidates with their global support.

    ``chunk`` is a SQL expression mapping a basket (``member``) to a chunk. A candidate meets the proportionally
    scaled support threshold in at least one chunk; ``chunks`` counts how many. Chunks are logical: each is mined by
    the whole cluster. Use few, because a chunk whose threshold drops to 1 yields every subset of a basket.
    """
    chunked = items.select(f"{chunk} AS chunk", "id", "member")
    sizes = store(
        chunked.df.groupBy("chunk").agg(*named(baskets="count(DISTINCT member)")),
        total="sum(baskets)",
    )
    total = sizes.stats["total"] or 1
    thresholds = sizes.select(
        "chunk", f"({support} * baskets + {total - 1}) DIV {total} AS part"
    )
    candidates = frequent_itemsets(
        items.derive(skew_join(chunked.df, thresholds, ["chunk"])), "part", by=["chunk"]
    )
    return itemset_support(
        candidates.groupBy("itemset", "size").agg(*named(chunks="int(count(*))")), items
    )


def common_itemsets(df: DataFrame, key: str, item: str, min_share: float) -> DataFrame:
    """Return itemsets that occur in approximately ``min_share`` or more of all baskets, with their estimated ``share``.

    The basket count is estimated from sketches with a standard error of 0.1%, and items with too few rows are
    dropped before deduplication, so only the rows of the few frequent items are shuffled.
    """
    rows = df.select(key, item).dropna()
    shards = rows.groupBy(expr(f"pmod(hash({key}), {_SKETCH_SHARDS})")).agg(
        estimated_distinct_count(key, "baskets")
    )
    total = shards.selectExpr("sum(baskets)").first()[0] or 1
    support = max(math.ceil(min_share * total), 1)
    items = basket_items(filter_groups(rows, [item], support), key, item)
    return frequent_itemsets(items, support).selectExpr(
        "itemset", "size", f"least(support / {total}, 1) AS share"
    )


@tidy
def itemset_trends(items: Table, period: str, support: int) -> DataFrame:
    """Compute per-period metrics for every itemset that is frequent in at least one period.

    ``period`` is a low-cardinality integer column. Returns, per itemset and non-empty period, the exact ``support``,
    its ``share`` of the period's baskets, and its ``growth`` over the previous period (null if it had no share there).
    """
    encoded = NumberedSets.of(items)
    items = encoded.sets
    itemsets = store(
        frequent_itemsets(items, support, by=[period]).select("itemset").distinct()
    ).df
    occurrences = containing_baskets(
        itemsets, items.select("id", f"struct({period}, member) AS member")
    )
    supports = occurrences.groupBy("itemset", f"basket.{period}").count()
    sizes = items.df.groupBy(period).agg(*named(baskets="count(DISTINCT member)"))
    periods = sizes.selectExpr("collect_list(struct(*))").scalar()
    prev_share = f"max(share) OVER (PARTITION BY itemset ORDER BY {period} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    trends = (
        itemsets.select("itemset", periods.alias("periods"))
        .selectExpr("itemset", "inline(periods)")
        .join(supports, ["itemset", period], "left")
        .selectExpr(
            "itemset",
            period,
            "coalesce(count, 0) AS support",
            "coalesce(count, 0) / baskets AS share",
        )
    )
    return store(
        encoded.decode(
            trends.selectExpr("*", f"try_divide(share, {prev_share}) AS growth"),
            itemset="id",
        )
    ).df


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Return the frequent itemsets with no frequent superset. Only supersets with one more item need checking."""
    frequent = store(frequent).df
    non_maximal = (
        _leave_one_out_subsets(frequent).selectExpr("rest AS itemset").distinct()
    )
    return frequent.join(non_maximal, "itemset", "left_anti")


def association_rules(
    frequent: DataFrame, items: Table, min_confidence: float
) -> DataFrame:
    """Return rules from an ``antecedent`` to one ``consequent``, with ``support``, ``confidence`` and ``lift``."""
    itemsets = store(frequent)
    antecedents = itemsets.select("itemset AS rest", "support AS rest_support")
    consequents = itemsets.where("size = 1").select(
        "itemset[0] AS item", "support AS item_support"
    )
    rules = (
        skew_join(_leave_one_out_subsets(itemsets.df), antecedents, ["rest"])
        .selectExpr("*", "support / rest_support AS confidence")
        .where(f"confidence >= {min_confidence}D")
    )
    return (
        skew_join(rules, consequents, ["item"])
        .withColumn(
            "lift", expr("confidence / item_support") * basket_count(items).scalar()
        )
        .selectExpr(
            "rest AS antecedent", "item AS consequent", "support", "confidence", "lift"
        )
    )


def _leave_one_out_subsets(frequent: DataFrame) -> DataFrame:
    """Explode itemsets of size 2 or more into each ``item``, the ``rest`` of the set and the full set's ``support``."""
    exploded = frequent.where("size > 1").selectExpr(
        "itemset", "support", "explode(itemset) AS item"
    )
    return exploded.selectExpr("array_remove(itemset, item) AS rest", "item", "support")
