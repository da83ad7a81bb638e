"""Each streaming job gets its table in three parts, is stopped mid-batch, and must still end up with the SQL result."""

import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from affinity.operators import setjoins
from affinity.operators.ratings import with_valid_stars
from affinity.plans import limits
from affinity.plans.concurrency import run_concurrently
from affinity.plans.stored import store
from affinity.queries import streams_sql
from affinity.sources.tables import read_table, stream_table
from affinity.streaming.reviews import (
    DailyCountsStream,
    ReviewSummaryStream,
    StateStarsStream,
)
from affinity.streaming.visits import (
    BundleSupportStream,
    LargeBasketsStream,
    UserGraphStream,
)
from tests import naive
from tests.comparison import assert_rows, connect_duckdb, stage_figures


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def check(spark, data_dir, tmp_path):
    def run(job_type, arguments, table, statement, narrow=lambda stream: stream):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        arrivals = tmp_path / f"{table}.parquet"
        arrivals.mkdir()

        def new_job():
            return job_type(spark, str(tmp_path / "job"), *arguments)

        def deliver(part):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))), arrivals / f"{part}.parquet"
            )
            return narrow(stream_table(spark, str(tmp_path), table))

        expected = connect_duckdb(data_dir).execute(statement).fetchall()
        early = new_job().catch_up(deliver(0)).collect()
        with pytest.raises(AssertionError):
            assert_rows(early, expected)

        doomed = new_job()
        finish_batch = doomed.update

        def write_then_stop(batch_rows, batch):
            finish_batch(batch_rows, batch)
            raise RuntimeError("stopped after writing, before Spark recorded the batch")

        doomed.update = write_then_stop
        with pytest.raises(StreamingQueryException, match="stopped after writing"):
            doomed.catch_up(deliver(1))

        result = new_job().catch_up(deliver(2))
        assert_rows(result, expected)
        assert not any(
            f"{path}/" in file
            for path in new_job().expired_paths()
            for file in result.inputFiles()
        )

    return run


def test_review_summary(check):
    check(ReviewSummaryStream, [], "reviews", streams_sql.STREAM_REVIEW_SUMMARY)


def test_state_stars(check, spark, data_dir):
    businesses = read_table(spark, data_dir, "businesses")
    check(
        StateStarsStream,
        [businesses],
        "reviews",
        streams_sql.STREAM_STATE_AVERAGE_STARS,
        with_valid_stars,
    )


def test_daily_counts(check):
    check(DailyCountsStream, [], "reviews", streams_sql.STREAM_DAILY_REVIEW_COUNTS)


def test_large_baskets(check):
    check(LargeBasketsStream, [10], "interactions", streams_sql.STREAM_LARGE_BASKETS)


def test_bundle_support(check, spark, data_dir):
    bundles = read_table(spark, data_dir, "bundles")
    check(
        BundleSupportStream,
        [bundles],
        "interactions",
        streams_sql.STREAM_BUNDLE_SUPPORT,
    )


def test_user_graph(check):
    check(
        UserGraphStream, [5], "interactions", streams_sql.STREAM_SHARED_BUSINESS_EDGES
    )


def test_twenty_batches_with_a_stop_while_history_is_merged(spark, tmp_path):
    visits = naive.skewed_rows(seed=2, density=0.3)
    arriving = random.Random(0).sample(
        visits + visits[::3], len(visits) + len(visits[::3])
    )
    (tmp_path / "interactions.parquet").mkdir()
    for part in range(20):
        rows = pa.table(dict(zip(("user_id", "business_id"), zip(*arriving[part::20]))))
        pq.write_table(rows, tmp_path / f"interactions.parquet/{part}.parquet")
    bundles = [(n, [f"m{n % 3}", f"m{n % 5}", f"m{n % 7}"]) for n in range(30)]

    def run(job_type, argument):
        stream = stream_table(spark, str(tmp_path), "interactions", batch_bytes=1)
        doomed, resumed = (
            job_type(spark, str(tmp_path / job_type.__name__), argument)
            for _ in range(2)
        )
        finish_batch = doomed.update

        def write_then_stop(batch_rows, batch):
            finish_batch(batch_rows, batch)
            if batch == 7:
                raise RuntimeError("stopped after writing")

        doomed.update = write_then_stop
        with pytest.raises(StreamingQueryException, match="stopped after writing"):
            doomed.catch_up(stream)
        result = resumed.catch_up(stream)
        assert any("/by_user/" in path for path in resumed.expired_paths())
        merged_away = (
            "/edges/batch=0" if job_type is UserGraphStream else "/supports/batch-"
        )
        assert any(merged_away in path for path in resumed.expired_paths())
        return result

    listed = spark.createDataFrame(
        pa.table(dict(zip(("bundle_id", "business_ids"), zip(*bundles))))
    )
    edges, supports = run_concurrently(
        spark, lambda: run(UserGraphStream, 3), lambda: run(BundleSupportStream, listed)
    )
    assert_rows(
        edges,
        [(a, b) for a, b, shared, _ in naive.pairwise_overlaps(visits) if shared >= 3],
    )
    baskets = naive.group_into_sets(visits).values()
    assert_rows(
        supports,
        [(n, sum(basket >= set(items) for basket in baskets)) for n, items in bundles],
    )


def make_skewed_visits(spark, users):
    """Everyone visits two landmarks and the five businesses of their own town of four users."""
    places = "explode(array('landmark', 'other landmark') || transform(sequence(1, 5), n -> id DIV 4 || '/' || n))"
    return spark.range(users).selectExpr("string(id) AS id", f"{places} AS member")


# In a large file the file system reads far ahead of each page, so there the work is counted in rows.
@pytest.mark.parametrize(
    "file_rows, figure",
    [(2_000, "inputBytes"), (limits.LOOKUP_ROWS.default, "inputRecords")],
)
@pytest.mark.parametrize("job_type", [UserGraphStream, BundleSupportStream])
def test_a_small_batch_reads_no_more_of_a_tenfold_history(
    spark, configure, tmp_path, job_type, file_rows, figure
):
    configure(limits.LOOKUP_ROWS.key, file_rows)
    # Vectored reads bypass the file system's count of bytes.
    configure("parquet.hadoop.vectored.io.enabled", False)
    bundles = spark.sql(
        "SELECT 1L AS bundle_id, array('landmark', '7/1', '9/1') AS business_ids"
    )
    visits = [
        ("new", business)
        for business in ("landmark", "other landmark", "3/1", "3/2", "3/3")
    ] + [("29", "9/1")]
    batch = spark.createDataFrame(pa.table(dict(zip(("id", "member"), zip(*visits)))))

    def amount_read(users):
        job = job_type(
            spark,
            str(tmp_path / str(users)),
            5 if job_type is UserGraphStream else bundles,
        )
        job.update(make_skewed_visits(spark, users), 0)
        with stage_figures(spark, figure) as read:
            job.update(batch, 1)
        if job_type is UserGraphStream:
            assert_rows(
                job.read().where("dst = 'new'"),
                [(str(user), "new") for user in range(12, 16)],
            )
            assert job.read().count() == users // 4 * 6 + 4
        else:
            assert_rows(job.read(), [(1, 1)])
        return sum(read)

    short, long = run_concurrently(
        spark, partial(amount_read, 8_000), partial(amount_read, 80_000)
    )
    assert 0 < long < 1.5 * short


def test_a_visit_to_a_landmark_reads_no_more_of_tenfold_bundles_that_all_list_it(
    spark, configure, tmp_path
):
    configure(limits.LOOKUP_ROWS.key, 2_000)
    configure("parquet.hadoop.vectored.io.enabled", False)
    batch = spark.sql("SELECT 'new' AS id, explode(array('landmark', '3/1')) AS member")

    def bytes_read(count):
        folder = f"{tmp_path}/{count}"
        listed = spark.range(count).selectExpr(
            "id AS bundle_id", "array('landmark', id || '/1') AS business_ids"
        )
        listed.write.parquet(f"{folder}/given")
        job = BundleSupportStream(spark, folder, spark.read.parquet(f"{folder}/given"))
        job.update(make_skewed_visits(spark, 40), 0)
        with stage_figures(spark, "inputBytes") as read:
            job.update(batch, 1)
        assert job.read().count() == count
        assert_rows(
            job.read().where("support > 0"),
            [(town, 4 + (town == 3)) for town in range(10)],
        )
        return sum(read)

    # At both sizes the two businesses lie in different files.
    few, many = run_concurrently(
        spark, partial(bytes_read, 20_000), partial(bytes_read, 200_000)
    )
    assert 0 < many < 1.5 * few


def test_bundles_are_found_after_an_empty_first_batch_and_a_batch_without_gains(
    spark, tmp_path
):
    lists = [["a"], ["a", "b", "a", None], ["b", "a"], ["c", "a"], [None], None]
    bundles = spark.createDataFrame(
        pa.table({"bundle_id": range(len(lists)), "business_ids": lists})
    )
    job = BundleSupportStream(spark, str(tmp_path), bundles)
    visits = spark.sql(
        "SELECT * FROM VALUES ('u', 'a'), ('v', 'a'), ('u', 'b') AS (id, member)"
    )
    for batch, arriving in enumerate(["false", "member = 'a'", "id = 'v'", "true"]):
        job.update(visits.where(arriving), batch)
    assert_rows(job.read(), [(0, 2), (1, 1), (2, 1), (3, 0)])


def test_a_set_is_probed_through_whichever_members_have_fewer_holders(spark):
    # Capitals are new members. The first three letters are landmarks.
    sets = {
        "new to a landmark": "aBxy",
        "landmark in the prefix": "abcX",
        "unchanged": "axyz",
        "too small": "XY",
    }
    rows = [
        (name, letter.lower(), letter.isupper())
        for name, letters in sets.items()
        for letter in letters
    ]
    grown = store(
        spark.createDataFrame(rows, "id string, member string, is_new boolean")
    )
    popularity = grown.aggregate("member", holders="IF(member < 'd', 1000, 5)")
    expected = [
        ("new to a landmark", "x"),
        ("new to a landmark", "y"),
        ("landmark in the prefix", "x"),
    ]
    assert_rows(setjoins.probing_members(grown, popularity, 3), expected)
