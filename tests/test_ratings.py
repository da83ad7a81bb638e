"""Tests for similarity weights and neighbourhood-based rating predictors."""

import random

import pytest

from affinity.operators import ratings
from affinity.plans import limits
from tests import naive
from tests.comparison import assert_rows, track_shuffle_rows

RATING_HISTORIES = {
    "u1": "a5 b3 c4",
    "u2": "a4 b2 c3 d5",
    "u3": "a1 b5 d2",
    "u4": "b1 c2 e3",
    "u5": "f4",
}
EXAMPLE_RATINGS = [
    (user, business, float(stars))
    for user, history in RATING_HISTORIES.items()
    for business, stars in history.split()
]

# Computed by hand: user, business, user-based prediction, item-based prediction.
EXAMPLE_PREDICTIONS = [
    ("u1", "d", 5.0, 5.0),
    ("u3", "c", 2.863342, 2.769340),
    ("u4", "a", 3.571025, 2.0),
    ("u4", "d", 3.486833, 3.5),
    ("u5", "a", 4.0, 3.333333),
    ("u1", "z", 4.0, 3.0),
    ("u9", "a", 3.0, 3.333333),
    ("u9", "z", 3.0, 3.0),
    ("u9", "z", 3.0, 3.0),
]

# Users and businesses that are hot keys, plus some whose only rating involves a hot key.
SKEWED_PAIRS = naive.skewed_rows(seed=4, ids=16, members=14) + [
    ("lone", "m0"),
    ("i0", "lone"),
    ("i0", "also lone"),
]
SKEWED_RATINGS = [
    (*pair, float(random.Random(str(pair)).randint(1, 5))) for pair in SKEWED_PAIRS
]


def make_ratings_df(spark, rows):
    return spark.createDataFrame(
        rows, "user_id string, business_id string, stars double"
    )


def test_deduplicate_ratings_keeps_one_rating_per_pair(spark):
    df = make_ratings_df(
        spark, [("u", "b", 2.0), ("u", "b", 4.0), ("u", "c", None), (None, "b", 5.0)]
    )
    assert_rows(ratings.deduplicate_ratings(df), [("u", "b", 4.0)])
    assert_rows(ratings.deduplicate_ratings(df, keep="avg"), [("u", "b", 3.0)])


def test_business_profiles(spark):
    profiles = ratings.rating_profiles(
        make_ratings_df(spark, EXAMPLE_RATINGS), "business"
    ).where("business_id = 'd'")
    assert_rows(
        profiles.select("user_ids", "stars", "rating_count"),
        [(["u2", "u3"], [5.0, 2.0], 2)],
    )


def test_weights_centre_ratings_on_overall_mean(spark):
    pairs = spark.createDataFrame(
        [("u2", "u1"), ("u1", "u3"), ("u1", "u5")], "id_1 string, id_2 string"
    )
    weights = ratings.similarity_weights(
        ratings.rating_matrix(make_ratings_df(spark, EXAMPLE_RATINGS)),
        "user",
        pairs=pairs,
    )
    expected = [("u1", "u2", 3, 0.852803), ("u1", "u3", 2, -0.986394)]
    assert_rows(
        weights.selectExpr("id_1", "id_2", "shared", "round(weight, 6)"), expected
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_weights_match_brute_force(spark, any_scale, min_shared):
    profiles = naive.rating_profiles(SKEWED_RATINGS)
    expected = [
        (a, b, shared, naive.weight(profiles[a], profiles[b]))
        for a, b, shared, _ in naive.pairwise_overlaps(SKEWED_PAIRS)
        if shared >= min_shared
    ]
    assert_rows(
        ratings.similarity_weights(
            ratings.rating_matrix(make_ratings_df(spark, SKEWED_RATINGS)),
            "user",
            min_shared,
        ),
        expected,
    )


def assert_predicts_every_pair(
    spark, build_predictor, reference_predict, rows=SKEWED_RATINGS
):
    users, businesses = (sorted({row[index] for row in rows}) for index in (0, 1))
    expected = [
        (user, business, reference_predict(rows, user, business))
        for user in users
        for business in businesses
    ]
    predictions = build_predictor(
        ratings.rating_matrix(make_ratings_df(spark, rows))
    ).predict(make_ratings_df(spark, expected).drop("stars"))
    assert_rows(predictions.select("user_id", "business_id", "prediction"), expected)


def make_dense_rating_matrix(spark, num_users, num_businesses):
    columns = (
        f"id % {num_users} AS user_id",
        f"id DIV {num_users} AS business_id",
        f"double(id % {num_users} % 5 + 1) AS stars",
    )
    return ratings.rating_matrix(
        spark.range(num_users * num_businesses).selectExpr(*columns)
    )


def test_only_nearest_neighbours_are_shuffled(spark, configure):
    configure(limits.BROADCAST_ROWS.key, 0)
    with track_shuffle_rows(spark) as shuffle_rows:
        neighbours = ratings.nearest_neighbours(
            make_dense_rating_matrix(spark, 5, 150), "business", k=1
        ).collect()
    assert_rows(
        neighbours,
        [(business, int(business == 0), 1.0, 5, 1) for business in range(150)],
    )
    assert max(shuffle_rows) <= 5 * 150


def test_pairs_with_a_single_common_rater_are_not_shuffled(spark, configure):
    configure(limits.BROADCAST_ROWS.key, 0)
    with track_shuffle_rows(spark) as shuffle_rows:
        weights = ratings.similarity_weights(
            make_dense_rating_matrix(spark, 1, 100), "business"
        ).collect()
    assert_rows(
        weights, [(id_1, id_2, 1, 0.0) for id_2 in range(100) for id_1 in range(id_2)]
    )
    assert max(shuffle_rows) <= 100


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_nearest_neighbours_encodes_ids_for_large_matrix(
    spark, configure, watch, broadcast_rows
):
    # Businesses whose IDs differ by five get matching ratings, so many ties must be broken by ID.
    rows = [
        (f"u{u}", f"b{b}", float(1 + u * b % 5))
        for u in range(8)
        for b in range(20)
        if (u + b) % 7
    ]
    matrix = ratings.rating_matrix(make_ratings_df(spark, rows))
    expected = ratings.nearest_neighbours(matrix, "business", k=2).collect()
    configure(limits.BROADCAST_ROWS.key, broadcast_rows)
    similarity_calls = watch(ratings, "similarity_weights")
    assert_rows(ratings.nearest_neighbours(matrix, "business", k=2), expected)
    assert len(expected) > 20
    assert "string" not in dict(similarity_calls[0][0].df.dtypes).values()
