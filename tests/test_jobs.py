"""End-to-end CLI tests for the file-based jobs. All input lines are synthetic, and some are deliberately malformed."""

import json
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from affinity import cli
from affinity.jobs.export import state_path
from affinity.jobs.loading import RatingStore
from affinity.sources.lines import (
    RATING_SCHEMA,
    InvalidLineError,
    accepted,
    parse_csv_files,
    read_csv,
    read_lines,
)
from affinity.sources.tables import restore_delivery
from tests.comparison import assert_rows

REVIEWS = [
    '{"user_id":"u1","business_id":"b1","stars":5.0,"useful":1,"text":"good"}',
    '{"user_id":"u2","business_id":"b1","stars":4,"useful":0,"text":"so so"}',
    '{"user_id":"u2","business_id":"b2","stars":5}',
    '{"user_id":"u3","busin',
    "",
]
VISITS = [
    "user_id,business_id",
    "u1,a",
    "u1,b",
    "u1,it's",
    "u2,a",
    "u2,b",
    "u3,a",
    "u3,it's",
    "u3,it's",
    "u4",
    "u5,c",
]
RATINGS = [
    "user_id,business_id,stars",
    "u1,a,5",
    "u1,b,3.0",
    "u2,a,4",
    "u2,b,2",
    "u2,c,3",
    "u3,a,n/a",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that writes list arguments to input files and replaces ``...`` with the output path."""

    def run_job(*args):
        argv = []
        for index, arg in enumerate(args):
            if isinstance(arg, list):
                (tmp_path / f"input-{index}").write_text(
                    "".join(f"{line}\n" for line in arg)
                )
                arg = tmp_path / f"input-{index}"
            argv.append(str(tmp_path / "out" if arg is ... else arg))
        return cli.parse_job(argv)(spark)

    return run_job


@pytest.fixture
def written(tmp_path):
    """Return a function that reads a report's lines from its part files in sorted order."""

    def read_report(output_dir="out/result"):
        return [
            line
            for part in sorted((tmp_path / output_dir).glob("part-*"))
            for line in part.read_text().splitlines()
        ]

    return read_report


def test_summary_report(spark, run, written, tmp_path):
    assert run("summary", REVIEWS, ...).rejected_lines == 2
    assert list(map(json.loads, written())) == [
        {
            "useful_count": 1,
            "5_stars_rating": 2,
            "longest_characters": 5,
            "distinct_users": 2,
            "top_20_users": [{"id": "u2", "count": 2}, {"id": "u1", "count": 1}],
            "distinct_business": 2,
            "top20_business": [{"id": "b1", "count": 2}, {"id": "b2", "count": 1}],
        }
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert_rows(rejected_df, [("input-1", line, "malformed") for line in REVIEWS[3:]])


def test_state_report(run, written):
    businesses = [
        '{"business_id":"b1","state":"AZ "}',
        '{"business_id":"b2","state":"NV"}',
        '{"business_id":"b3"}',
    ]
    assert run("states", REVIEWS, businesses, ...).rejected_lines == 3
    assert written() == written("out/top_five") == ["state,stars", "NV,5.0", "AZ ,4.5"]


def test_review_jobs_reject_json_with_trailing_content(run):
    malformed_lines = [
        REVIEWS[0] + suffix for suffix in ('],"x":[1', '],"closed":true} junk')
    ]
    assert run("summary", [REVIEWS[1], *malformed_lines], ...).rejected_lines == 2
    states_result = run(
        "states",
        [REVIEWS[1], *malformed_lines],
        ['{"business_id":"b1","state":"AZ"}'],
        ...,
    )
    assert (states_result.rejected_lines, states_result.rows.first().stars) == (2, 4.0)


@pytest.mark.parametrize("chunks", [1, 2])
def test_itemset_report(run, written, configure, chunks):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        run("itemsets", "user", 2, VISITS, ..., "--chunks", chunks).rejected_lines == 1
    )
    frequent = ["('a')", "('b')", r"('it\'s')", "('a', 'b')", r"('a', 'it\'s')"]
    report = written()
    assert report[0] == "Candidates:"
    assert report[-6:] == ["Frequent Itemsets:", *frequent]
    assert set(frequent) <= set(report[1:-6])


def test_large_basket_report(run):
    itemsets_df = run("large-itemsets", 2, 2, VISITS, ...).rows
    assert_rows(itemsets_df, [(["a"], 1, 2), (["it's"], 1, 2), (["a", "it's"], 2, 2)])


def test_rerun_overwrites_report_and_preserves_other_files(run, written, tmp_path):
    run("similar", RATINGS, ...)
    assert written() == [
        "business_id_1,business_id_2,similarity",
        f"a,b,{2 / 3}",
        "b,c,0.5",
    ]
    (tmp_path / "out/notes.txt").write_text("kept")
    (tmp_path / "out/result/part-left-by-a-stopped-run").write_text("stale")
    run("similar", RATINGS, ..., "--threshold", 0.6, "--method", "lsh")
    assert written()[1:] == [f"a,b,{2 / 3}"]
    assert (tmp_path / "out/notes.txt").exists()


@pytest.mark.parametrize(
    "method, unknown", [("factors", 3.7), ("user_based", 3.0), ("item_based", 3.0)]
)
def test_prediction_report(run, written, method, unknown):
    result = run(
        "predict",
        [*RATINGS, "u4,c,5"],
        ["u1,c,junk", "new,new", "new,new", "u1,"],
        method,
        ...,
    )
    assert result.rejected_lines == 2
    assert_rows(
        result.rows.select("user_id", "is_fallback"),
        [("u1", False), ("new", True), ("new", True)],
    )
    assert written()[0] == "user_id,business_id,prediction"
    assert written().count(f"new,new,{unknown}") == 2


def test_rule_recommendations(spark, run, tmp_path):
    for _ in range(2):
        result = run("rules", 2, 0.6, 1, VISITS, ...)
    assert_rows(result.rows, [("u2", 1, "it's", 2 / 3, 1), ("u3", 1, "b", 2 / 3, 1)])
    assert (
        result.rejected_lines,
        spark.read.parquet(f"{tmp_path}/out/rules").count(),
    ) == (1, 4)


def test_trends_skip_years_without_reviews(spark, run, tmp_path):
    pairs_by_year = {2019: "ua va", 2020: "ua vb", 2021: "ub vb", 2023: "ub"}
    rows = [
        (*pair, datetime(year, 12, 31))
        for year, pairs in pairs_by_year.items()
        for pair in pairs.split()
    ]
    schema = "user_id string, business_id string, posted_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/reviews")
    trend_a = [
        (2019, 2, 1.0, None),
        (2020, 1, 0.5, 0.5),
        (2021, 0, 0.0, 0.0),
        (2023, 0, 0.0, None),
    ]
    trend_b = [
        (2019, 0, 0.0, None),
        (2020, 1, 0.5, None),
        (2021, 2, 1.0, 2.0),
        (2023, 1, 1.0, None),
    ]
    expected = [(["a"], *row) for row in trend_a] + [(["b"], *row) for row in trend_b]
    assert_rows(run("trends", 2, tmp_path / "reviews", ...).rows, expected)


def test_merged_near_duplicates_round_trip_through_csv(spark, run, tmp_path):
    # By Jaccard similarity of their raters, a and b are identical; c scores 1/2 against them and d scores 1/3.
    result = run("lookalikes", 0.5, [*RATINGS, "u1,d,1", 'u"4,d,0.0001'], ...)
    expected = [
        ("u1", "a", 5.0, 2, 3),
        ("u2", "a", 4.0, 3, 3),
        ("u1", "d", 1.0, 1, 1),
        ('u"4', "d", 0.0001, 1, 1),
    ]
    assert_rows(result.rows, expected)
    assert_rows(
        read_csv(spark, f"{tmp_path}/out/result", RATING_SCHEMA),
        [row[:3] for row in expected],
    )
    expected_mapping = [
        *((business, "a", 3, 2) for business in "abc"),
        ("d", "d", 1, 0),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/mapping"), expected_mapping)


def test_blend_saves_weights_and_rmse_is_within_tolerance_of_best_base_model(
    spark, run, data_root, tmp_path
):
    train, test = (
        restore_delivery(spark, f"{data_root}/sf0.01", name)
        for name in ("rating_lines", "test_lines")
    )
    predictions_by_pair = {
        row[:2]: row[2:] for row in run("blend", train, test, ...).rows.collect()
    }
    test_rows = accepted(parse_csv_files(spark, test, RATING_SCHEMA)).collect()
    predictions = np.array([predictions_by_pair[row[:2]] for row in test_rows])
    stars = np.array([[row.stars] for row in test_rows])
    intercept, *weights = spark.read.parquet(f"{tmp_path}/out/weights").first()
    assert predictions[:, 3] == pytest.approx(
        np.clip(intercept + predictions[:, :3] @ weights, 1, 5)
    )
    *base_rmses, blend_rmse = np.sqrt(((predictions - stars) ** 2).mean(axis=0))
    assert blend_rmse <= 1.02 * min(base_rmses)


def test_graph_reports(run, written, tmp_path):
    edges = [*combinations("abc", 2), ("c", "d"), ("d", "e")]
    visits = [
        f"{user},{a}{b}{n}" for a, b in edges for user in (a, b) for n in range(2)
    ] + ["a,ae", "e,ae", "e,ae"]
    run("communities", 2, visits, ..., tmp_path / "groups")
    assert written() == [
        "('c', 'd'), 6.0",
        "('d', 'e'), 4.0",
        "('a', 'c'), 3.0",
        "('b', 'c'), 3.0",
        "('a', 'b'), 1.0",
    ]
    assert written("groups/result") == ["'d', 'e'", "'a', 'b', 'c'"]


def test_strict_load_fails_before_writing(spark, run, tmp_path):
    assert run("load", "ratings", RATINGS, ...).rejected_lines == 1
    with pytest.raises(InvalidLineError):
        run("load", "reviews", REVIEWS, ..., "--strict")
    loaded_df = spark.read.parquet(f"{tmp_path}/out/result")
    assert loaded_df.dtypes == [
        ("user_id", "string"),
        ("business_id", "string"),
        ("stars", "double"),
    ]
    assert loaded_df.count() == 5


def test_ratings_upsert_is_idempotent(spark, run, tmp_path):
    rating_store = RatingStore(spark, f"{tmp_path}/out")
    seed_rows = [("u", "a", 5.0), ("u", "b", 3.0), ("u", "b", 1.0), ("u", "c", 2.0)]
    rating_store.seed(
        spark.createDataFrame(
            seed_rows, "user_id string, business_id string, stars double"
        )
    )
    result = run("merge", ["u,a,1", "u,a,2", "u,b,3", "u,c,9", "u,d,4", "u,e,?"], ...)
    expected = [
        ("a", 2.0, "updated"),
        ("b", 3.0, "unchanged"),
        ("c", 2.0, "unchanged"),
        ("d", 4.0, "inserted"),
    ]
    assert_rows(result.rows.drop("user_id"), expected)
    assert result.rejected_lines == 2

    replay_result = rating_store.apply(read_lines(spark, f"{tmp_path}/input-1"))
    assert_rows(replay_result.rows.select("outcome").distinct(), [("unchanged",)])
    assert_rows(rating_store.read().drop("user_id"), [row[:2] for row in expected])


def test_exported_state_partitions_are_readable_by_downstream_jobs(
    spark, run, written, tmp_path
):
    def make_review(user_id, business_id, stars):
        return json.dumps(
            {
                "user_id": user_id,
                "business_id": business_id,
                "stars": stars,
                "useful": "any",
            }
        )

    states = ["NV", "nv", "NV ", "", "a/{b,c}*é"]
    businesses = [
        json.dumps({"business_id": "a", "state": state}) for state in states * 2
    ]
    businesses += [
        '{"business_id":"b","state":"AZ"}',
        '{"business_id":"c","state":null}',
    ]
    reviews = [make_review("#u 1", "a", stars) for stars in (2, 4.5, 7, "5")]
    reviews += [make_review("u2", "b", [5]), make_review("u2", "c", 3)]
    reviews += [
        make_review(user_id, "a", 3)
        for user_id in ("", "user_id", "x,y", 'x"y', "x\n", "x\r")
    ] + ["{"]
    result = run("export", reviews, businesses, ...)
    out_dir = str(tmp_path / "out")
    assert_rows(
        result.rows,
        [
            *((state, "#u 1", "a", 4, 4.5) for state in states),
            ("AZ", "u2", "b", 1, None),
        ],
    )
    status_counts_df = (
        spark.read.parquet(f"{out_dir}/rejected").groupBy("status").count()
    )
    assert_rows(
        status_counts_df,
        [("unwritable_id", 6), ("no_state", 1), ("malformed", 1), ("bad_value", 1)],
    )
    assert result.rejected_lines == 9
    for state in states:
        assert written(state_path(out_dir, "visits", state)) == [
            "user_id,business_id",
            *["#u 1,a"] * 4,
        ]
    assert_rows(
        read_csv(spark, state_path(out_dir, "ratings", states[-1]), RATING_SCHEMA),
        [("#u 1", "a", 4.5)],
    )
    assert written(state_path(out_dir, "ratings", "AZ")) == [
        "user_id,business_id,stars"
    ]
    assert_rows(
        run(
            "itemsets",
            "user",
            1,
            state_path(out_dir, "visits", "NV"),
            tmp_path / "sets",
        ).rows,
        [(["a"], 1, 1)],
    )

    run("export", reviews[4:5], businesses, ...)
    assert [
        partition_dir.name for partition_dir in (tmp_path / "out").glob("*/state=*")
    ] == ["state=AZ"] * 2
