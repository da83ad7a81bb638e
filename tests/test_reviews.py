"""Tests for exact and approximate review statistics."""

import pytest

from affinity.operators import reviews as ops
from affinity.queries import reviews as queries
from affinity.queries.reviews_sql import STATE_REVIEW_SUMMARY
from tests.comparison import assert_rows, connect_duckdb


@pytest.fixture
def reviews(spark):
    rows = [
        ("u1", "b1", 5.0, 1, "good"),
        ("u2", "b1", 5.0, 0, ""),
        ("u1", "b2", 2.0, 2, "so so"),
        ("u2", "b3", 4.0, -1, "😀😀😀"),
        ("u3", "b9", 1.0, 0, "no"),
        (None, None, 5.0, 9, "not counted without ids"),
    ]
    return spark.createDataFrame(
        rows,
        "user_id string, business_id string, stars double, useful long, text string",
    )


@pytest.fixture
def businesses(spark):
    rows = [("b1", "AZ"), ("b2", "AZ"), ("b3", "NV"), ("b4", "OH"), (None, "OH")]
    return spark.createDataFrame(rows, "business_id string, state string")


def test_summary_counts_code_points_and_breaks_ties_by_id(reviews):
    assert_rows(
        ops.review_summary(reviews, k=2),
        [(2, 2, 5, 3, 4, ["u1", "u2"], [2, 2], ["b1", "b2"], [2, 1])],
    )


def test_state_average_is_computed_over_reviews_not_businesses(reviews, businesses):
    assert_rows(ops.top_states(reviews, businesses), [("AZ", 4.0, 1), ("NV", 4.0, 2)])


def test_duplicate_businesses_fan_out_reviews(reviews, businesses):
    with_duplicate = businesses.union(businesses.where("business_id = 'b2'"))
    assert_rows(
        ops.average_stars_by_state(reviews, with_duplicate),
        [("AZ", 3.5, 4), ("NV", 4.0, 1)],
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plan = (
        queries.useful_five_star_reviews(spark, f"{data_root}/sf0.001")
        ._jdf.queryExecution()
        .toString()
    )
    assert "GreaterThan(useful,0)" in plan and "EqualTo(stars,5.0)" in plan
    plan = (
        queries.best_rated_states(spark, f"{data_root}/sf0.001")
        ._jdf.queryExecution()
        .toString()
    )
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    exact = {
        row[0]: row
        for row in connect_duckdb(f"{data_root}/sf0.1")
        .execute(STATE_REVIEW_SUMMARY)
        .fetchall()
    }
    estimated = queries.approx_distinct_per_state(spark, f"{data_root}/sf0.1").collect()
    assert {row.state: row.review_count for row in estimated} == {
        state: row[1] for state, row in exact.items()
    }
    for row in estimated:
        assert row[2:] == pytest.approx(exact[row.state][-2:], rel=0.05, abs=2)


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    # Of 200,000 rows, users "0" to "39" have 1, 11, 21, ... rows; each remaining row has a unique user.
    is_seeded_user = "id < 40 * 1000 AND id DIV 40 <= id % 40 * 10"
    reviews = spark.range(200_000).selectExpr(
        f"string(IF({is_seeded_user}, id % 40, -id)) AS user_id", "'b' AS business_id"
    )
    estimates = {
        (row.kind, row.id): row.review_count
        for row in ops.heavy_hitters(reviews, share=0.001).collect()
    }
    assert estimates.pop(("business", "b")) == 200_000
    assert (
        {str(user) for user in range(20, 40)}
        <= {user for _, user in estimates}
        <= {str(user) for user in range(10, 40)}
    )
    assert all(
        abs(count - (int(user) * 10 + 1)) <= 100
        for (_, user), count in estimates.items()
    )
