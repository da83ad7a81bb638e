"""Build baskets and join them with itemsets.

For mining, baskets stay in long format: ``basket_items`` represents each item as the set of baskets containing it.
Only ``baskets`` and ``large_baskets`` collect items into arrays, because their output requires it.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from affinity.functions.expressions import named
from affinity.operators.bitmaps import Intersections
from affinity.operators.relational import lookup_or_default
from affinity.operators.sets import set_sizes, build_sets
from affinity.plans.limits import BITMAP_BASKETS
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

# Use a 128-bit fingerprint as the join and grouping key to avoid copying a long itemset once per item.
_FINGERPRINT = {"_hash_1": "xxhash64(1, itemset)", "_hash_2": "xxhash64(2, itemset)"}

# An item that accounts for one in this many basket rows sets at least 64 bits per bitmap on average.
_DENSE_ITEM_ROW_RATIO = 512


def basket_items(
    df: DataFrame, key_col: str, item_col: str, by: Sequence[str] = ()
) -> Table:
    """The miners' input: distinct rows with the item as ``id`` and the basket as ``member``, within groups ``by``."""
    return build_sets(df, item_col, key_col, by)


def baskets(df: DataFrame, key_col: str, item_col: str) -> DataFrame:
    """Return one row per key with its sorted distinct ``items`` and a ``row_count`` that includes duplicates."""
    valid_df = df.where(f"{key_col} IS NOT NULL AND {item_col} IS NOT NULL")
    return valid_df.groupBy(key_col).agg(
        *named(row_count="count(*)", items=f"sort_array(collect_set({item_col}))")
    )


def large_baskets(
    df: DataFrame, key_col: str, item_col: str, more_than: int
) -> DataFrame:
    """Return ``baskets`` for keys with strictly more than ``more_than`` rows, including duplicates."""
    return baskets(df, key_col, item_col).where(f"row_count > {more_than}")


def large_basket_items(
    df: DataFrame, key_col: str, item_col: str, more_than: int
) -> Table:
    """Return ``basket_items`` for keys with strictly more than ``more_than`` rows, including duplicates."""
    valid_df = df.select(item_col, key_col).toDF("id", "member").dropna()
    pair_counts = store(valid_df.groupBy("id", "member").count())
    large_basket_keys = pair_counts.aggregate("member", row_count="sum(count)").where(
        f"row_count > {more_than}"
    )
    return store(
        skew_join(pair_counts.df, large_basket_keys, ["member"], "left_semi").select(
            "id", "member"
        )
    )


def basket_count(items: Table) -> DataFrame:
    """Return the number of baskets as a single row, for use as a scalar subquery."""
    return items.df.selectExpr("count(DISTINCT member)")


def item_universe(items: Table) -> DataFrame:
    """Return each distinct ``item`` with its ``support`` and the ``share`` of baskets that contain it."""
    support_df = set_sizes(items).df.toDF("item", "support")
    return support_df.withColumn("share", col("support") / basket_count(items).scalar())


def normalize_itemsets(df: DataFrame, column: str) -> DataFrame:
    """Replace an array column with a sorted, deduplicated, null-free ``itemset``. Drop rows with no items left."""
    itemset_expr = f"sort_array(array_distinct(array_compact({column}))) AS itemset"
    return df.selectExpr(f"* EXCEPT ({column})", itemset_expr).where(
        "size(itemset) > 0"
    )


def containing_baskets(itemsets: DataFrame, items: Table) -> DataFrame:
    """Join each row of ``itemsets`` to every ``basket`` that contains its entire ``itemset``."""
    stored = _store_itemsets(itemsets)
    sparse, dense = _split_by_counting_strategy(stored, items)
    matches_df = _probe_baskets(sparse, items)
    if dense:
        matches_df = matches_df.union(Intersections.of(dense, items).members())
    matches_df = matches_df.withColumnRenamed("member", "basket")
    return skew_join(
        matches_df if stored.is_small else store(matches_df).df,
        stored,
        list(_FINGERPRINT),
    ).drop(*_FINGERPRINT)


def itemset_support(itemsets: DataFrame, items: Table) -> DataFrame:
    """Add ``support``, the exact number of baskets containing each row's ``itemset``, or zero if there are none."""
    stored = _store_itemsets(itemsets)
    sparse, dense = _split_by_counting_strategy(stored, items)
    support_df = (
        _probe_baskets(sparse, items)
        .groupBy(*_FINGERPRINT)
        .agg(*named(support="count(*)"))
    )
    if dense:
        support_df = support_df.union(Intersections.of(dense, items).sizes())
    return lookup_or_default(
        stored.df, stored.derive(support_df), list(_FINGERPRINT), {"support": 0}
    ).drop(*_FINGERPRINT)


def filter_by_support(itemsets: DataFrame, items: Table, min_support: int) -> DataFrame:
    """Return the rows of ``itemset_support`` whose support is at least ``min_support``."""
    return itemset_support(itemsets, items).where(f"support >= {min_support}")


def _store_itemsets(itemsets: DataFrame) -> Table:
    """Materialize fingerprinted itemsets. ``rows`` is the total item count, which drives broadcast and explode cost."""
    stored = store(
        itemsets.select("*", *named(**_FINGERPRINT)),
        items="coalesce(sum(size(itemset)), 0)",
    )
    return replace(stored, rows=stored.stats["items"])


def _split_by_counting_strategy(
    itemsets: Table, items: Table
) -> tuple[Table, Table | None]:
    """Split distinct itemsets into sparse ones to probe by their rarest item (``id``) and dense ones, if any.

    Dense itemsets are counted with bitmaps. A bitmap takes 4 KB per 32,768 baskets however few bits are set, so it
    suits itemsets whose rarest item is still frequent. Building bitmaps requires a scan of the items, which only pays
    off if it saves more rows than it reads.
    """
    exploded_df = itemsets.df.selectExpr(
        *_FINGERPRINT, "itemset", "posexplode(itemset) AS (place, id)"
    )
    exploded_df = exploded_df.withColumn(
        "itemset", expr("IF(place = 0, itemset, NULL)")
    )
    rarest_df = (
        lookup_or_default(exploded_df, set_sizes(items), ["id"], {"size": 0})
        .groupBy(*_FINGERPRINT)
        .agg(
            *named(
                id="min_by(id, (size, id))", itemset="max(itemset)", holders="min(size)"
            )
        )
    )
    dense_threshold = max(
        BITMAP_BASKETS.of(items.spark), items.rows // _DENSE_ITEM_ROW_RATIO
    )
    is_dense = f"(holders >= {dense_threshold} AND size(itemset) > 1)"
    candidates = store(
        rarest_df,
        spared=f"nvl(sum(IF({is_dense}, double(holders) * size(itemset), 0)), 0)",
    )
    candidates = replace(candidates, rows=itemsets.rows)
    if candidates.stats["spared"] <= 2 * items.rows:
        return candidates, None
    return candidates.where(f"NOT {is_dense}"), candidates.where(is_dense).select(
        *_FINGERPRINT, "itemset"
    )


def _probe_baskets(itemsets: Table, items: Table) -> DataFrame:
    """Pair each itemset's fingerprint with every basket (``member``) that contains the itemset.

    Only baskets containing the rarest item are probed, which avoids join fan-out on frequent items.
    """
    return (
        skew_join(items.df, itemsets, ["id"])
        .selectExpr(
            *_FINGERPRINT,
            "member",
            "size(itemset) - 1 AS needed",
            "array_remove(itemset, id) AS others",
        )
        .selectExpr("* EXCEPT (others)", "explode_outer(others) AS id")
        .join(
            items.select("id", "member", "true AS found").joinable,
            ["id", "member"],
            "left",
        )
        .where("found OR needed = 0")
        .groupBy(*_FINGERPRINT, "member", "needed")
        .agg(*named(found="count(found)"))
        .where("found = needed")
        .drop("needed", "found")
    )
