"""Tests for shuffle volume and ID encoding in the recommenders."""

from affinity.jobs.recommendations import judge_recommenders, recommend_by_rules
from affinity.operators import recommending
from affinity.operators.recommending import recommend_from_neighbours
from affinity.plans.limits import BROADCAST_ROWS
from affinity.plans.stored import store
from tests.comparison import assert_rows, track_shuffle_rows, stage_figures


def test_neighbour_ids_are_not_shuffled_for_every_rating(spark):
    def business_id_sql(index_expr):
        return f"sha2(string(pmod({index_expr}, 2000)), 512)"

    df = spark.range(20_000)
    matrix = store(
        df.selectExpr(
            "id AS user_id",
            f"{business_id_sql('hash(id)')} AS business_id",
            "4D AS stars",
        )
    )
    neighbour_exprs = (
        f"{business_id_sql('id DIV 10')} AS id",
        f"{business_id_sql('id DIV 10 + id % 10 + 1')} AS neighbour_id",
        "1D AS weight",
    )
    with stage_figures(spark, "shuffleWriteBytes") as shuffle_bytes:
        recommendations = recommend_from_neighbours(
            matrix, df.selectExpr(*neighbour_exprs), k=1
        )
        assert recommendations.selectExpr(
            "count(*)", "min(score)", "min(length(business_id))"
        ).first() == (20_000, 4.0, 128)
    assert max(shuffle_bytes) < 20_000 * 2 * 128


def test_recommend_by_rules_encodes_ids_for_large_input(
    spark, tmp_path, configure, watch
):
    visits = [f"{user},{business}" for user in "uvw" for business in "cab"] + [
        "x,c",
        "x,b",
    ]
    (tmp_path / "visits.csv").write_text("\n".join(visits))
    configure(BROADCAST_ROWS.key, len(visits) - 1)
    join_calls = watch(recommending, "containing_baskets")
    result = recommend_by_rules(
        spark, 3, 0.5, 5, f"{tmp_path}/visits.csv", f"{tmp_path}/out"
    )
    assert_rows(result.rows, [("x", 1, "a", 0.75, 3)])
    rules = spark.read.parquet(f"{tmp_path}/out/rules").where("consequent = 'a'")
    assert_rows(
        rules,
        [(list(antecedent), "a", 3, 0.75, 1.0) for antecedent in ("b", "c", "bc")],
    )
    assert {dtype for _, dtype in join_calls[0][1].df.dtypes} == {"bigint"}


def test_recommend_popular_filters_out_long_tail_ratings_before_join(spark, configure):
    # Each of 1,000 users rates 20 of 2,000 long-tail businesses and one of the two popular businesses, -1 and -2.
    configure(BROADCAST_ROWS.key, 5_000)
    business_expr = "IF(id < 1000, -1 - id % 2, id DIV 10) AS business_id"
    matrix = store(
        spark.range(21_000, numPartitions=1).selectExpr(
            "id % 1000 AS user_id", business_expr
        )
    )
    users = store(spark.range(1, 1_001).toDF("user_id"))
    with track_shuffle_rows(spark) as shuffle_rows:
        recommendations = recommending.recommend_popular(matrix, users, k=2).collect()
    expected_per_user = (
        [(user, 1, user % 2 - 2, 500), (user, 2, 100 + (user < 10), 10)]
        for user in range(1, 1_000)
    )
    assert_rows(
        recommendations, [row for user_rows in expected_per_user for row in user_rows]
    )
    assert max(shuffle_rows) < matrix.rows / 5


def test_recommender_evaluation_encodes_ids_for_large_matrix(
    spark, tmp_path, configure, watch
):
    schema = "user_id string, business_id string, stars double"
    rows = [
        (f"u{u}", f"b{b}", float(1 + (u * b + u // 3) % 5))
        for u in range(14)
        for b in range(12)
    ]
    train_rows, test_rows = [row for index, row in enumerate(rows) if index % 5], rows[
        ::5
    ]
    test_rows += [
        ("u1", "new", 5.0),
        ("u1", "new", 4.0),
        ("u1", "newer", 5.0),
        ("new", "b1", 5.0),
        ("u1", None, 5.0),
    ]

    def run_evaluation(subdir):
        split_dfs = (
            spark.createDataFrame(split, schema) for split in (train_rows, test_rows)
        )
        report = judge_recommenders(
            *split_dfs, 2, f"{tmp_path}/{subdir}"
        ).rows.collect()
        return report, spark.read.parquet(f"{tmp_path}/{subdir}/lists").collect()

    expected = run_evaluation("small")
    configure(BROADCAST_ROWS.key, len(train_rows) - 1)
    calls = watch(recommending, "recommend_from_neighbours")
    for actual_rows, expected_rows in zip(run_evaluation("large"), expected):
        assert_rows(actual_rows, expected_rows)
    assert all(row.hits for row in expected[0])
    assert "string" not in dict(calls[0][0].df.dtypes).values()
