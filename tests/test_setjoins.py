"""Test set similarity joins against all-pairs brute force on input with skewed set sizes and member frequencies."""

import random

import pytest

from affinity.functions.expressions import ordered_pair
from affinity.operators.cooccurrence import cooccurrence_pairs
from affinity.operators.setjoins import jaccard_join, overlap_join
from affinity.operators.sets import build_sets
from affinity.plans import limits
from affinity.plans.stored import store
from tests import naive
from tests.comparison import assert_rows, track_shuffle_rows

ROWS = naive.skewed_rows(seed=1)
ORDERED_PAIR_COLUMNS = ordered_pair("id_1", "id_2")


@pytest.fixture
def sets(spark):
    dirty_rows = [*ROWS, *ROWS[::3], (None, "m0"), ("i0", None)]
    return build_sets(spark.createDataFrame(dirty_rows, "a string, b string"), "a", "b")


def test_cooccurrence_pairs(sets, any_scale):
    assert_rows(
        cooccurrence_pairs(sets), [pair[:3] for pair in naive.pairwise_overlaps(ROWS)]
    )


@pytest.mark.parametrize(
    "slice_pairs", [1, 20], ids=["most members are crowded", "two members are crowded"]
)
def test_hot_members_do_not_produce_duplicate_pairs(spark, configure, slice_pairs):
    configure(limits.SLICE_PAIRS.key, slice_pairs)
    sets = store(spark.createDataFrame(ROWS, "id string, member string")).select(
        "*", "int(substr(member, 2)) AS value"
    )
    members = naive.group_into_sets(ROWS)
    expected = [
        (a, b, shared, sum(int(member[1:]) for member in members[a] & members[b]))
        for a, b, shared, _ in naive.pairwise_overlaps(ROWS)
    ]
    assert_rows(cooccurrence_pairs(sets, {"total": "value_1"}), expected)


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_overlap_join(sets, any_scale, min_shared):
    actual = overlap_join(sets, min_shared).selectExpr(*ORDERED_PAIR_COLUMNS, "shared")
    assert_rows(
        actual,
        [pair[:3] for pair in naive.pairwise_overlaps(ROWS) if pair[2] >= min_shared],
    )


def test_overlap_join_sums_terms_over_shared_members_only(spark, any_scale):
    values = {row: float(index % 5) for index, row in enumerate(ROWS)}
    df = spark.createDataFrame(
        [(*row, values[row]) for row in ROWS], "id string, member string, value double"
    )
    joined = overlap_join(store(df), 3, terms={"first": "value_1", "second": "value_2"})
    members = naive.group_into_sets(ROWS)
    expected = [
        (
            a,
            b,
            *(
                sum(values[id_, member] for member in members[a] & members[b])
                for id_ in (a, b)
            ),
        )
        for a, b, shared, _ in naive.pairwise_overlaps(ROWS)
        if shared >= 3
    ]
    ordered_pairs = joined.selectExpr(
        *ORDERED_PAIR_COLUMNS,
        "IF(id_1 < id_2, first, second)",
        "IF(id_1 < id_2, second, first)",
    )
    assert_rows(ordered_pairs, expected)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.6, 1.0])
def test_jaccard_join_threshold_is_inclusive(spark, any_scale, threshold):
    rows = [*ROWS, *(("copy", member) for id_, member in ROWS if id_ == "i5")]
    sets = build_sets(spark.createDataFrame(rows, "a string, b string"), "a", "b")
    expected = [pair for pair in naive.pairwise_overlaps(rows) if pair[3] >= threshold]
    assert threshold in {pair[3] for pair in expected}
    assert_rows(
        jaccard_join(sets, threshold).selectExpr(
            *ORDERED_PAIR_COLUMNS, "shared", "similarity"
        ),
        expected,
    )


def test_large_sets_and_thresholds(spark):
    rng = random.Random(8)
    rows = [
        (i, m)
        for i in range(40)
        for m in range(3 * i, 5 * i + 120)
        if rng.random() < 0.8
    ]
    sets = build_sets(spark.createDataFrame(rows, "a int, b int"), "a", "b")
    pairs = naive.pairwise_overlaps(rows)
    assert_rows(
        overlap_join(sets, 60).selectExpr(*ORDERED_PAIR_COLUMNS, "shared"),
        [pair[:3] for pair in pairs if pair[2] >= 60],
    )
    assert_rows(
        jaccard_join(sets, 0.5).selectExpr(*ORDERED_PAIR_COLUMNS),
        [pair[:2] for pair in pairs if pair[3] >= 0.5],
    )


def test_finds_pairs_sharing_only_their_most_frequent_members(spark):
    # Every set has 40 unique members and 80 shared ones. The overlap exactly meets the threshold, and the shared
    # members sort last by frequency, which is the worst case for prefix filtering.
    df = spark.range(4 * 120).selectExpr(
        "id % 4 AS a", "IF(id < 4 * 80, id DIV 4, id) AS b"
    )
    sets = build_sets(df, "a", "b")
    assert [overlap_join(sets, min_shared).count() for min_shared in (80, 81)] == [6, 0]
    assert [jaccard_join(sets, threshold).count() for threshold in (0.5, 0.501)] == [
        6,
        0,
    ]


def test_member_shared_by_all_sets_is_not_expanded_into_pairs(spark):
    # All 100,000 sets contain -1, which would produce five billion pairs.
    # Each set shares two more members with exactly one other set.
    df = spark.range(100_000).selectExpr(
        "id AS a", "explode(array(-1, id DIV 2 * 2, id DIV 2 * 2 + 1)) AS b"
    )
    sets = build_sets(df, "a", "b")
    assert overlap_join(sets, 2).count() == 50_000
    assert jaccard_join(sets, 0.5).count() == 50_000


def test_jaccard_join_rejects_out_of_range_threshold(sets):
    with pytest.raises(ValueError):
        jaccard_join(sets, 0)


def test_pairs_of_small_sets_are_not_shuffled(spark, configure):
    configure(limits.BROADCAST_ROWS.key, 0)
    rng = random.Random(5)
    rows = [(i, m) for i in range(150) for m in rng.sample(range(9), 6)]
    rows += [(i, m) for i in (-1, 200) for m in range(1, 300)]
    sets = store(
        spark.createDataFrame(rows, "id int, member int").selectExpr(
            "*", "id + member AS value"
        )
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        joined = overlap_join(sets, 3, terms={"dot": "value_1 * value_2"})
        actual = joined.selectExpr(*ORDERED_PAIR_COLUMNS, "shared", "dot").collect()
    members = naive.group_into_sets(rows)
    pairs = [pair[:3] for pair in naive.pairwise_overlaps(rows) if pair[2] >= 3]
    assert_rows(
        actual,
        [
            (a, b, n, sum((a + m) * (b + m) for m in members[a] & members[b]))
            for a, b, n in pairs
        ],
    )
    assert max(shuffle_rows) <= len(rows) < len(pairs) / 5
