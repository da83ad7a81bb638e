"""Compare basket operations, containment and the three frequent itemset algorithms against brute force."""

from collections import Counter

import pytest

from affinity.operators import baskets, itemsets
from affinity.plans import limits
from affinity.queries.inputs_sql import VISITS
from affinity.queries.itemsets import approx_frequent_itemsets, maximal_itemsets
from affinity.queries.itemsets_sql import frequent_itemsets_cte
from tests import naive
from tests.comparison import assert_rows, connect_duckdb

ROWS = naive.skewed_rows(seed=2, ids=30, members=9, density=0.35)
BASKETS = naive.group_into_sets(ROWS)


def make_baskets_df(spark, rows):
    return spark.createDataFrame(rows, "basket string, item string")


def expected_itemsets(transactions, min_support):
    return [
        (itemset, len(itemset), count)
        for itemset, count in naive.itemsets(transactions, min_support).items()
    ]


@pytest.fixture
def items(spark):
    return baskets.basket_items(
        make_baskets_df(spark, [*ROWS, *ROWS[::2], (None, "m0"), ("i0", None)]),
        "basket",
        "item",
    )


def test_duplicate_rows_count_towards_large_basket_threshold(spark):
    df = make_baskets_df(
        spark,
        [("u3", "a"), ("u3", "b"), ("u3", None), ("u4", "d"), ("u4", "a"), ("u4", "d")],
    )
    assert_rows(
        baskets.large_baskets(df, "basket", "item", more_than=2),
        [("u4", 3, ["a", "d"])],
    )
    assert_rows(
        baskets.large_basket_items(df, "basket", "item", more_than=2).df,
        [("a", "u4"), ("d", "u4")],
    )


@pytest.mark.parametrize("support", [1, 4, 20, 31])
def test_frequent_itemsets(items, support):
    assert_rows(
        itemsets.frequent_itemsets(items, support),
        expected_itemsets(BASKETS.values(), support),
    )


def test_oversized_branches_are_split_again(items, configure):
    configure(limits.SLICE_ROWS.key, 20)
    assert_rows(
        itemsets.frequent_itemsets(items, 4), expected_itemsets(BASKETS.values(), 4)
    )


def test_groups_are_mined_separately_with_integer_ids(spark, any_scale):
    rows = [
        (int(basket[1:]) % 2, int(basket[1:]) // 2, int(item[1:]) * 5)
        for basket, item in ROWS
    ]
    df = spark.createDataFrame(rows, "part int, basket int, item int")
    items = baskets.basket_items(df, "basket", "item", ["part"])
    expected = [
        (part, *itemset_row)
        for part in (0, 1)
        for itemset_row in expected_itemsets(
            naive.group_into_sets(row[1:] for row in rows if row[0] == part).values(), 5
        )
    ]
    assert_rows(itemsets.frequent_itemsets(items, 5, by=["part"]), expected)


def test_candidates_have_exact_support_and_include_all_frequent_itemsets(items):
    candidates_df = itemsets.frequent_itemsets(items, 4, with_candidates=True)
    candidate_supports = {
        tuple(row.itemset): row.support for row in candidates_df.collect()
    }
    expected_supports = naive.itemsets(BASKETS.values(), 1)
    assert all(
        support == expected_supports.get(itemset, 0)
        for itemset, support in candidate_supports.items()
    )
    assert naive.itemsets(BASKETS.values(), 4).keys() < candidate_supports.keys()


def test_apriori_matches_brute_force_and_respects_max_size(items):
    expected = expected_itemsets(BASKETS.values(), 5)
    assert_rows(itemsets.apriori(items, 5), expected)
    assert_rows(
        itemsets.apriori(items, 5, max_size=2), [row for row in expected if row[1] <= 2]
    )


def test_apriori_mines_groups_separately(items):
    grouped = items.select("abs(hash(member)) % 2 AS half", "id", "member")
    expected = itemsets.frequent_itemsets(grouped, 3, by=["half"]).collect()
    assert max(row.size for row in expected) > 2
    assert_rows(itemsets.apriori(grouped, 3, by=["half"]), expected)


def test_son_returns_itemsets_frequent_in_at_least_one_chunk(items):
    chunk_counts = Counter()
    for chunk in range(3):
        chunk_baskets = [
            basket
            for key, basket in BASKETS.items()
            if int(key[1:]) ** 2 % 5 % 3 == chunk
        ]
        chunk_counts.update(
            naive.itemsets(chunk_baskets, 9 * len(chunk_baskets) / len(BASKETS)).keys()
        )
    supports = naive.itemsets(BASKETS.values(), 1)
    assert naive.itemsets(BASKETS.values(), 9).keys() < chunk_counts.keys()
    actual = itemsets.son_candidates(
        items, 9, "int(pow(substring(member, 2), 2)) % 5 % 3"
    )
    assert_rows(
        actual,
        [
            (itemset, len(itemset), count, supports[itemset])
            for itemset, count in chunk_counts.items()
        ],
    )


def test_containment(spark, items, any_scale):
    id_lists = [
        ["m0"],
        ["m1", "m0"],
        ["m0", "m1", "m1", None],
        ["m2", "m5", "m0"],
        ["m0", "unknown"],
        [None],
        [],
        None,
    ]
    candidates = baskets.normalize_itemsets(
        spark.createDataFrame(enumerate(id_lists), "n int, ids array<string>"), "ids"
    )
    id_sets = [set(ids) - {None} for ids in id_lists[:5]]
    matching_baskets = {
        n: [key for key, basket in BASKETS.items() if ids <= basket]
        for n, ids in enumerate(id_sets)
    }
    matches = [(n, key) for n, keys in matching_baskets.items() for key in keys]
    assert_rows(
        baskets.containing_baskets(candidates, items).select("n", "basket"), matches
    )
    supports = [(n, len(keys)) for n, keys in matching_baskets.items()]
    assert_rows(
        baskets.itemset_support(candidates, items).select("n", "support"), supports
    )
    assert_rows(
        baskets.filter_by_support(candidates, items, len(matching_baskets[1])).select(
            "n"
        ),
        [(0,), (1,), (2,)],
    )


def test_containment_handles_very_large_itemset(spark):
    df = spark.range(1, 60_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    itemset_df = spark.sql("SELECT sequence(0L, 29999L) AS itemset")
    matches_df = baskets.containing_baskets(
        itemset_df, baskets.basket_items(df, "basket", "item")
    )
    assert_rows(matches_df.select("basket"), [(1,)])


def test_approx_frequent_itemsets_are_within_error_bound(spark, data_root):
    connection = connect_duckdb(f"{data_root}/sf0.1")
    (num_users,) = connection.execute(
        f"WITH {VISITS} SELECT count(DISTINCT user_id) FROM visits"
    ).fetchone()
    frequent_cte = frequent_itemsets_cte(
        f"SELECT 0, {0.03 * num_users}, user_id, business_id FROM visits"
    )
    rows = connection.execute(
        f"WITH RECURSIVE {VISITS}, {frequent_cte} SELECT itemset, support FROM frequent"
    ).fetchall()
    exact_shares = {tuple(itemset): support / num_users for itemset, support in rows}
    estimates = {
        tuple(row.itemset): row.share
        for row in approx_frequent_itemsets(spark, f"{data_root}/sf0.1").collect()
    }
    assert (
        {itemset for itemset, share in exact_shares.items() if share >= 0.04}
        <= estimates.keys()
        <= exact_shares.keys()
    )
    assert any(len(itemset) > 1 for itemset in estimates)
    assert all(
        abs(share - exact_shares[itemset]) <= 0.005
        for itemset, share in estimates.items()
    )


def test_frequent_itemsets_use_integer_encoding_for_large_inputs(
    items, configure, watch
):
    configure(limits.BROADCAST_ROWS.key, items.rows - 1)
    join_calls = watch(itemsets, "overlap_join")
    assert_rows(
        itemsets.frequent_itemsets(items, 4), expected_itemsets(BASKETS.values(), 4)
    )
    assert {dtype for _, dtype in join_calls[0][0].df.dtypes} == {"bigint"}


def test_itemset_trends_use_integer_encoding_for_large_inputs(items, configure, watch):
    configure(limits.BROADCAST_ROWS.key, items.rows - 1)
    join_calls = watch(itemsets, "containing_baskets")
    trends = itemsets.itemset_trends(items.select("2020 AS year", "*"), "year", 4)
    supports = naive.itemsets(BASKETS.values(), 4)
    assert_rows(
        trends,
        [
            (itemset, 2020, count, count / len(BASKETS), None)
            for itemset, count in supports.items()
        ],
    )
    assert join_calls[0][0].dtypes == [("itemset", "array<bigint>")]


def test_maximal_itemsets_use_integer_encoding_for_large_inputs(
    spark, tmp_path, configure, watch
):
    visits = [
        (f"{basket} {n}", item)
        for basket in ("cab", "dc", "e")
        for item in basket
        for n in range(6)
    ]
    visits += [("x", "f"), ("x", None), visits[0]]
    visits_df = spark.createDataFrame(visits, "user_id string, business_id string")
    visits_df.write.parquet(f"{tmp_path}/interactions.parquet")
    configure(limits.BROADCAST_ROWS.key, 30)
    maximal_calls = watch(itemsets, "maximal_itemsets")
    assert_rows(
        maximal_itemsets(spark, str(tmp_path)),
        [(list(items), len(items), 6) for items in ("abc", "cd", "e")],
    )
    assert ("itemset", "array<bigint>") in maximal_calls[0][0].dtypes
