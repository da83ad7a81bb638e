"""Test that bitmap support counting for itemsets of frequent items matches probing and shuffles less data."""

import math
from itertools import combinations

import pytest

from affinity.operators import baskets
from affinity.plans import limits
from affinity.plans.stored import store
from tests.comparison import assert_rows, stage_figures

NUM_BASKETS = 70_000


@pytest.fixture(scope="module")
def items(spark):
    """Basket n contains its divisors among 1, 2, 3, 4, 5, 7 and 9001. Only the first 2,000 baskets contain item 0."""
    divisors_expr = "explode(filter(array(0, 1, 2, 3, 4, 5, 7, 9001), n -> IF(n = 0, id < 2000, id % n = 0))) AS item"
    return store(
        spark.range(NUM_BASKETS)
        .selectExpr(divisors_expr, "string(id)")
        .toDF("id", "member")
    )


def holders(itemset):
    return (
        []
        if 6 in itemset
        else range(
            0, 2_000 if 0 in itemset else NUM_BASKETS, math.lcm(*filter(None, itemset))
        )
    )


def make_itemsets_df(spark, itemsets):
    return spark.createDataFrame(zip(itemsets), "itemset array<int>")


def test_bitmap_support_matches_probing_with_fewer_shuffle_bytes(
    spark, configure, items
):
    itemsets = [
        list(subset)
        for size in (1, 2, 3, 4)
        for subset in combinations((0, 1, 2, 3, 4, 5, 6, 7, 9001), size)
    ]
    configure(limits.BROADCAST_ROWS.key, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_bytes = []
    for min_baskets in (limits.BITMAP_BASKETS.default, NUM_BASKETS + 1):
        configure(limits.BITMAP_BASKETS.key, min_baskets)
        with stage_figures(spark, "shuffleWriteBytes") as stage_bytes:
            supports = baskets.itemset_support(
                make_itemsets_df(spark, itemsets * 2), items
            ).collect()
        assert_rows(
            supports, [(itemset, len(holders(itemset))) for itemset in itemsets * 2]
        )
        shuffle_bytes.append(sum(stage_bytes))
    assert shuffle_bytes[0] < shuffle_bytes[1] / 3


@pytest.mark.parametrize(
    "broadcast_bytes", [2**27, 0], ids=["bitmaps broadcast", "bitmaps joined"]
)
def test_decodes_basket_ids_from_bitmaps(
    spark, configure, watch, items, broadcast_bytes
):
    itemsets = [list(subset) for subset in combinations((0, 1, 2, 3, 4, 5, 7), 4)] + [
        [2, 9001],
        [0],
    ]
    configure(limits.BROADCAST_BYTES.key, broadcast_bytes)
    decode_calls = watch(baskets.Intersections, "members")
    actual_df = baskets.containing_baskets(
        make_itemsets_df(spark, itemsets), items
    ).selectExpr("string(itemset)", "int(basket)")
    expected = [
        (str(itemset), basket) for itemset in itemsets for basket in holders(itemset)
    ]
    assert decode_calls and sorted(
        zip(*actual_df.toArrow().to_pydict().values())
    ) == sorted(expected)
