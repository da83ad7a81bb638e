"""Test every built-in query against its reference SQL or output contract on real, edge-case and empty tables."""

import importlib
import inspect
import math
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from affinity.sources.tables import SCHEMAS
from tests.comparison import assert_rows, connect_duckdb

QUERIES, STATEMENTS = {}, {}
for topic in (
    "deliveries",
    "reviews",
    "itemsets",
    "similarity",
    "ratings",
    "graphs",
    "streams",
):
    module = importlib.import_module(f"affinity.queries.{topic}")
    statements = vars(importlib.import_module(f"affinity.queries.{topic}_sql"))
    for query_name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not query_name.startswith("_"):
            QUERIES[query_name] = function
            STATEMENTS[query_name] = statements.get(query_name.upper())

# For queries with no SQL equivalent: the schema, the unique key, and a predicate that every row must satisfy.
OUTPUT_CONTRACTS = {
    "factor_model_prediction_job": (
        "user_id string, business_id string, prediction double, is_fallback boolean",
        "",
        lambda row: math.isfinite(row.prediction)
        and (row.prediction == 3.7 or not row.is_fallback),
    ),
    "blended_prediction_job": (
        "user_id string, business_id string, factor_model double, user_based double, item_based double, "
        "prediction double",
        "",
        lambda row: math.isfinite(row.factor_model) and 1 <= row.prediction <= 5,
    ),
    "recommendation_quality_job": (
        "recommender string, users bigint, hits bigint, precision_at_5 double, recall_at_5 double, ndcg_at_5 double, "
        "coverage double",
        "recommender",
        lambda row: row.hits <= 5 * row.users
        and all(0 <= r <= 1 if row.users else r is None for r in row[3:]),
    ),
    "community_detection_job": (
        "community_id string, members array<string>, size bigint, position bigint",
        "community_id",
        lambda row: row.members == sorted(set(row.members))
        and (row.members[0], len(row.members)) == row[:3:2],
    ),
    "approx_distinct_per_state": (
        "state string, review_count bigint, distinct_users bigint, distinct_businesses bigint",
        "state",
        lambda row: all(
            1 <= estimate <= 1.05 * row.review_count + 2 for estimate in row[2:]
        ),
    ),
    "approx_most_reviewed": (
        "kind string, id string, review_count bigint",
        "kind id",
        lambda row: row.kind in ("user", "business") and row.review_count > 0,
    ),
    "approx_frequent_itemsets": (
        "itemset array<string>, size int, share double",
        "itemset",
        lambda row: row.itemset == sorted(set(row.itemset))
        and row.size == len(row.itemset)
        and 0.03 <= row.share <= 1,
    ),
    "factor_model_fit": (
        "kind string, id string, rating_count bigint, factors array<float>",
        "kind id",
        lambda row: row.rating_count > 0
        and len(row.factors) == 5
        and all(map(math.isfinite, row.factors)),
    ),
    "factor_model_update_job": (
        "kind string, id string, status string, rating_count bigint, factors array<float>",
        "kind id",
        lambda row: row[2:] == ("waiting", 0, None)
        or row.rating_count > 0
        and len(row.factors) == 5,
    ),
    "factor_model_recommendations": (
        "user_id string, position int, business_id string, score double",
        "user_id position",
        lambda row: 1 <= row.position <= 10 and math.isfinite(row.score),
    ),
    "factor_model_tuning": (
        "factor_count int, regularization double, test_rows bigint, baseline_rmse double, rmse double, is_best boolean",
        "factor_count regularization",
        lambda row: row[:2] in product((5, 10), (0.1, 0.3))
        and (row.rmse is None) == (row.test_rows == 0),
    ),
    "predictor_comparison": (
        "predictor string, test_rows bigint, rmse double, mae double, fallback_share double, "
        "rmse_without_fallbacks double",
        "predictor",
        lambda row: not row.test_rows
        or 0 < row.mae <= row.rmse
        and 0 <= row.fallback_share <= 1,
    ),
    "approx_edge_betweenness": (
        "src string, dst string, betweenness double",
        "src dst",
        lambda row: row.src < row.dst and 0 <= row.betweenness < math.inf,
    ),
    "edge_removal_trace": (
        "step bigint, src string, dst string, betweenness double, communities bigint, modularity double",
        "step",
        lambda row: row.src < row.dst
        and row.betweenness > 0.999
        and -0.5 <= row.modularity < 1,
    ),
    "communities_per_component": (
        "user_id string, component_id string, community_id string, modularity double",
        "user_id",
        lambda row: row.component_id <= row.community_id <= row.user_id
        and 0 <= row.modularity < 1,
    ),
    "giant_component_communities": (
        "business_id string, community_id string, community_size bigint, modularity double",
        "business_id",
        lambda row: row.community_id <= row.business_id
        and row.community_size > 1
        and 0 <= row.modularity < 1,
    ),
}

SLOW_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

# IDs that expose unwanted trimming, case folding, numeric parsing, or comparison by UTF-16 unit instead of code point.
EDGE_CASE_IDS = ["", " ", "007", "7", "a", "A", "é", "￿", "😀", "it's"]
EDGE_CASE_STARS = [1.0, 2.5, 5.0, 4.0, 0.0, 3.0, float("nan"), 4.5, None, 2.0, 6.0]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build synthetic rows, some deliberately corrupt, to append to the smallest tables."""
    pairs = [
        pair
        for index, pair in enumerate(product([*EDGE_CASE_IDS, None], repeat=2))
        if index * 7 % 13 > 3
    ]
    ratings = [
        {
            "user_id": user,
            "business_id": business,
            "stars": EDGE_CASE_STARS[index * 5 % len(EDGE_CASE_STARS)],
        }
        for index, (user, business) in enumerate(pairs + pairs[::4])
    ]
    timestamps = {
        "posted_at": datetime(2022, 3, 1, 23, 59, 59),
        "received_at": datetime(2022, 3, 2, 23, 59, 59),
    }
    csv_lines = [
        f"{row['user_id'] or ''},{row['business_id'] or ''},{row['stars']}"
        for row in ratings
    ]
    csv_lines += [
        "user_id",
        "a,a,4.",
        "a,A,.5",
        "a,7,-1",
        "A,a,٣",
        '"a","a",3',
        "a, a,3 ",
        ",,,",
    ]
    json_lines = [
        '{"user_id":"","business_id":"a","stars":5,"useful":3,"text":"\\ud83d\\ude00e\\u0301","state":" x"}',
        '{"user_id":7,"business_id":"a","stars":4.5e0,"state":"X"}',
        '{"user_id":"a","business_id":"a","useful":1.0,"state":3}',
        '{"User_id":"a","business_id":"a","reply":{"user_id":"a"}}',
        '{"user_id":"a","business_id":"a"} trailing',
        '{"user_id":"a","business_id":"a"},{"user_id":"a","business_id":"a"}',
        "{'user_id':'a','business_id':'a'}",
        '[{"user_id":"a","business_id":"a"}]',
        "null",
        '{"user_id":"a","business_id":"a","stars":1,"state":"X"}],"x":[1',
        '{"user_id":"a","business_id":"a","stars":1,"state":"X"}],"closed":true} junk',
        '{"user_id":"a","business_id":"a","stars":1,"state":"X","text":{"k":1,"k":2}}',
    ]

    def make_raw_rows(lines):
        return [
            {"line_id": -index - 1, "file_name": "odd", "line": line}
            for index, line in enumerate(lines)
        ]

    return {
        "reviews": [
            row | timestamps | {"review_id": 1, "useful": 1, "text": row["user_id"]}
            for row in ratings
        ],
        "businesses": [
            {"business_id": business, "state": state}
            for business, state in pairs[::5] * 2
        ],
        "interactions": ratings,
        "ratings": ratings,
        "test_pairs": [row | {"business_id": row["user_id"]} for row in ratings[::3]],
        "bundles": [
            {"bundle_id": -index - 1, "business_ids": list(pair)}
            for index, pair in enumerate(pairs)
        ],
        **{
            name: make_raw_rows(json_lines)
            for name in ("review_lines", "business_lines")
        },
        **{
            name: make_raw_rows(csv_lines)
            for name in ("interaction_lines", "rating_lines", "test_lines")
        },
    }


@pytest.fixture(scope="module", params=["real", "roughened", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "real":
        return f"{data_root}/sf0.01"
    directory = tmp_path_factory.mktemp(request.param)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        with_edge_cases = pa.concat_tables(
            [table, pa.Table.from_pylist(make_edge_case_rows()[name], table.schema)]
        )
        pq.write_table(
            table[:0] if request.param == "empty" else with_edge_cases,
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a mapping from each query name to a future of its dtypes and rows.

    Each query's final plan and the plan of every table it writes are checked for slow operators. Queries run
    concurrently because the tables are too small for a single query to use all cores.
    """
    original_write = DataFrameWriter.parquet

    def check_plan(df):
        assert not re.findall(
            SLOW_OPERATOR_PATTERN, df._jdf.queryExecution().sparkPlan().toString()
        )
        return df

    def check_plan_and_write(writer, *args, **kwargs):
        check_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(query):
        df = check_plan(query(spark, data_dir))
        return df.dtypes, df.collect()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(run_query, query) for name, query in QUERIES.items()}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_or_contract(results, data_dir, name):
    dtypes, rows = results[name].result()
    if STATEMENTS[name]:
        expected = connect_duckdb(data_dir).execute(STATEMENTS[name])
        assert [column for column, _ in dtypes] == [
            column[0] for column in expected.description
        ]
        assert_rows(rows, expected.fetchall())
    else:
        schema, key, is_valid = OUTPUT_CONTRACTS[name]
        assert ", ".join(map(" ".join, dtypes)) == schema
        assert [row for row in rows if not is_valid(row)] == []
        assert not key or len(
            {repr([row[column] for column in key.split()]) for row in rows}
        ) == len(rows)
        assert rows or Path(data_dir).name.startswith("empty")


def test_catalogue_lists_every_query():
    catalogue = (Path(__file__).parent.parent / "QUERIES.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == QUERIES.keys()
