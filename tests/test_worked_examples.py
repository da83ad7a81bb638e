"""Small synthetic test cases with hand-computed results, each covering a tie or a threshold boundary."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from affinity.jobs.recommendations import judge_recommenders
from affinity.operators import recommending
from affinity.operators.ratings import nearest_neighbours, rating_matrix
from affinity.operators.reviews import home_states
from affinity.queries import graphs, itemsets, ratings
from affinity.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_rows


def rated(**histories):
    """Build (user, business, stars) rows. ``u="a5 b3"`` means user u gave business a five stars and b three."""
    return [
        (user, entry[:-1], float(entry[-1]))
        for user, history in histories.items()
        for entry in history.split()
    ]


@pytest.fixture
def folder(tmp_path):
    """Provide a function that writes Parquet tables and returns their directory. Rows may omit trailing columns."""

    def write_tables(**tables):
        for name, rows in tables.items():
            columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
            pq.write_table(
                pa.table(dict(zip(columns, zip(*rows)))), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_association_rules_and_maximal_itemsets(spark, folder):
    # ab and ac exactly meet the minimum support of 6; cd is below it. Rules with antecedent a have exactly 0.5 confidence.
    baskets = ["ab"] * 6 + ["ac"] * 6 + ["cd"] * 5 + ["c"] * 2
    data_dir = folder(
        interactions=[
            (f"u{n}", item) for n, basket in enumerate(baskets) for item in basket
        ]
        * 2
    )
    expected = [
        (["a"], "b", 6, 0.5, 19 / 12),
        (["b"], "a", 6, 1.0, 19 / 12),
        (["a"], "c", 6, 0.5, 19 / 26),
    ]
    assert_rows(itemsets.association_rules(spark, data_dir), expected)
    assert_rows(
        itemsets.maximal_itemsets(spark, data_dir),
        [(["a", "b"], 2, 6), (["a", "c"], 2, 6)],
    )


def test_nearest_businesses(spark, folder):
    # Correlation with a is 1 for b and c, 0.5 for g and -1 for e. d has only two raters.
    data_dir = folder(
        ratings=rated(u="a5 b4 c4 d5 e1 g5", v="a3 b3 c3 d1 e3 g1", w="a1 b2 c2 e5 g3")
    )
    nearest_df = (
        ratings.nearest_businesses(spark, data_dir)
        .where("business_id NOT IN ('b', 'c')")
        .drop("co_raters")
    )
    expected = [("a", 1, "b", 1.0), ("a", 2, "c", 1.0), ("a", 3, "g", 0.5)]
    assert_rows(
        nearest_df,
        expected + [("g", 1, "a", 0.5), ("g", 2, "b", 0.5), ("g", 3, "c", 0.5)],
    )
    matrix = rating_matrix(read_table(spark, data_dir, "ratings"))
    assert (
        nearest_neighbours(matrix, "business", min_weight=0.5).where("id = 'g'").count()
        == 0
    )


def test_recommendations_from_neighbours(spark, folder, any_scale):
    neighbour_rows = [
        ("a", "x", 0.5),
        ("a", "y", 0.5),
        ("a", "z", 0.2),
        ("b", "x", 0.25),
        ("b", "a", 1.0),
    ]
    neighbours = spark.createDataFrame(
        neighbour_rows, "id string, neighbour_id string, weight double"
    )
    long_history = "a5 b2 z1 " + " ".join(f"other{n}1" for n in range(30))
    data_dir = folder(
        ratings=rated(u="a5 b2 z1", tied="a3", long=long_history, nothing="x4")
    )
    actual = recommending.recommend_from_neighbours(
        rating_matrix(read_table(spark, data_dir, "ratings")), neighbours, 2
    )
    expected = [
        (user, *entry)
        for user in ("u", "long")
        for entry in ((1, "y", 5.0), (2, "x", 4.0))
    ]
    assert_rows(actual, [*expected, ("tied", 1, "x", 3.0), ("tied", 2, "y", 3.0)])


def test_favourite_businesses(spark, folder):
    # u and v share five businesses, as do v and w. x shares at most four with any user.
    histories = {"u": "abcde", "v": "abcdefghi", "w": "efghi", "x": "abcd"}
    data_dir = folder(
        interactions=[
            (user, item) for user, history in histories.items() for item in history
        ]
    )
    expected = [
        ("u", 1, "e", 3, 1.0),
        *(("u", i + 2, item, 2, 2 / 3) for i, item in enumerate("abcd")),
    ]
    assert_rows(graphs.component_favourite_businesses(spark, data_dir), expected)


def test_rating_deviations(spark, folder):
    data_dir = folder(ratings=rated(u="a5 a1 b2 c2 d6", v="a1 b0"))
    expected = [("u", "a", 5.0, 2.0, 2.0, 3.0), ("v", "a", 1.0, 0.0, -2.0, None)]
    expected += [("u", business, 2.0, -1.0, 0.0, -1.5) for business in "bc"]
    assert_rows(ratings.rating_deviations(spark, data_dir), expected)


def test_home_states_breaks_ties_alphabetically(spark, folder):
    data_dir = folder(
        interactions=[
            ("u", "a"),
            ("u", "b"),
            ("v", "a"),
            ("v", "b"),
            ("v", "c"),
            ("w", "d"),
        ],
        businesses=[("a", "NV"), ("a", "NV"), ("b", "AZ"), ("c", "NV"), ("d", None)],
    )
    home_states_df = home_states(
        *(read_table(spark, data_dir, name) for name in ("interactions", "businesses"))
    )
    assert_rows(home_states_df, [("u", "AZ"), ("v", "NV")])


def test_error_reports(spark, folder):
    # Businesses a and b have a similarity weight of 1, as do users u and x. The invalid 6-star rating is not evaluated.
    train_rows = rated(u="a5 b4 c3", v="a1 b2", x="a3 c1")
    data_dir = folder(
        ratings=train_rows, test_pairs=rated(x="b5 b2 b6", new="a1", u="unknown5")
    )
    expected_item_based = [
        ("neighbours", 2, math.sqrt(4.5), 1.5),
        ("business_mean", 1, 2.0, 2.0),
        ("default", 1, 2.0, 2.0),
    ]
    assert_rows(ratings.item_based_error_report(spark, data_dir), expected_item_based)
    expected_user_based = [
        ("neighbours", 2, 2.5, 2.0),
        ("user_mean", 1, 1.0, 1.0),
        ("default", 1, 2.0, 2.0),
    ]
    assert_rows(ratings.user_based_error_report(spark, data_dir), expected_user_based)


def test_popularity_baseline_ranking_metrics(spark, folder, tmp_path):
    # The popularity ranking is a, b, c, d, so v is recommended b and c, and w c and d. u has no unseen relevant items.
    data_dir = folder(
        ratings=rated(u="a5 b4 c3 d1", v="a1", w="a2 b2"),
        test_pairs=rated(u="a5", v="c4 d5", w="c3 z5"),
    )
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("ratings", "test_pairs")
    )
    report_df = judge_recommenders(train_df, test_df, 2, f"{tmp_path}/out").rows
    discount = 1 / math.log2(3)
    expected = [
        ("popular", 2, 1, 0.25, 0.25, discount / (1 + discount) / 2, 0.75),
        ("item_based", 2, 0, *[0.0] * 4),
    ]
    assert_rows(report_df.where("recommender != 'factor_model'"), expected)
    hits_df = spark.read.parquet(f"{tmp_path}/out/lists").where(
        "recommender = 'popular' AND is_hit"
    )
    assert_rows(hits_df.select("user_id", "position", "business_id"), [("v", 2, "c")])
