"""Tests for materialized tables, skew joins and global ordering."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count_distinct, desc, spark_partition_id

from affinity.operators.setjoins import overlap_join
from affinity.plans import limits, skew
from affinity.plans.concurrency import run_concurrently
from affinity.plans.ordering import top_k_per_group, with_position, with_running_totals
from affinity.plans.skew import skew_join, with_slices
from affinity.plans.stored import store
from affinity.plans.workspace import scratch, get_checkpoint_dir, tidy
from tests.comparison import assert_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_counts_rows_and_writes_to_checkpoint_dir(spark):
    table = store(spark.range(10), top="max(id)")
    assert (table.rows, table.stats["top"]) == (10, 9)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in table.df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_tidy_removes_only_its_own_intermediate_tables(spark):
    def exists_on_disk(table):
        return all(
            Path(path.removeprefix("file:")).exists() for path in table.df.inputFiles()
        )

    input_table = store(spark.range(3))
    intermediates = []

    @tidy
    def double_ids(table):
        intermediates.extend(
            run_concurrently(spark, lambda: store(table.df.selectExpr("2 * id AS id")))
        )
        return store(intermediates[-1].df)

    result = tidy(lambda: double_ids(double_ids(input_table)))()
    assert_rows(result.df, [(0,), (4,), (8,)])
    assert exists_on_disk(input_table)
    assert not any(map(exists_on_disk, intermediates))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, any_scale, how):
    left = spark.range(150).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 20, 7)) AS key", "id % 100 AS a"
    )
    right = spark.range(60).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 12, 5)) AS key", "id % 50 AS b"
    )
    assert_rows(
        skew_join(left, store(right), ["key"], how),
        left.join(right, "key", how).collect(),
    )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_skew_join_spreads_hot_key_across_partitions(spark, configure, payload):
    configure(limits.BROADCAST_ROWS.key, 0)
    configure(limits.SLICE_ROWS.key, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    left = spark.range(6_000, numPartitions=60).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", payload
    )
    joined = skew_join(left, store(spark.range(-1, 6_000).toDF("key")), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6_000
    assert max(partition_sizes) < 6_000 / 3


def test_broadcasts_only_tables_within_row_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(limits.BROADCAST_ROWS.key, 10)
    assert "BroadcastHashJoin" in get_executed_plan(
        skew_join(spark.range(50), store(spark.range(10)), ["id"])
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        skew_join(spark.range(50), store(spark.range(11)), ["id"])
    )


@pytest.mark.parametrize(
    "wide",
    ["repeat('x', 200)", "sequence(1, 50)", "array(struct(map(1, repeat('x', 200))))"],
)
def test_wide_rows_over_byte_limit_are_not_broadcast(spark, configure, wide):
    configure(limits.BROADCAST_BYTES.key, 1_000)
    assert store(spark.range(10)).is_small
    assert not store(spark.range(10).selectExpr("id", wide)).where("id > 0").is_small


def test_skew_lookups_detects_hot_keys_without_running_a_join(
    spark, tight, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        skew, "store", lambda df: plans.append(get_executed_plan(df)) or store(df)
    )
    tables = {
        name: store(spark.range(3).selectExpr(f"id AS {name}", f"-id AS minus_{name}"))
        for name in "ab"
    }
    joined = skew.skew_lookups(
        spark.range(60).selectExpr("id % 2 AS a", "id % 3 AS b"), tables
    )
    assert joined.where("a = -minus_a AND b = -minus_b").count() == 60
    assert len(plans) == 2 and "Join" not in "".join(plans)


def test_scratch_removes_temporary_tables_on_exit(spark):
    def list_table_paths():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*"))

    before = list_table_paths()
    with scratch():
        assert (
            overlap_join(
                store(spark.range(4).selectExpr("id % 2 AS id", "id DIV 2 AS member")),
                2,
            ).count()
            == 1
        )
        assert list_table_paths() > before
    assert list_table_paths() == before


def test_only_skewed_groups_are_salted(spark, tight):
    salted = with_slices(
        store(spark.range(105).selectExpr("id < 100 AS hot", "id")), ["hot"], "id"
    )
    assert_rows(
        salted.groupBy("hot", "crowd").agg(count_distinct("slice")),
        [(True, 100, 9), (False, None, 1)],
    )


@pytest.mark.parametrize("merge_small_ranges", [True, False])
def test_positions_and_running_totals_continue_across_partitions(
    spark, configure, merge_small_ranges
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", merge_small_ranges)
    df = spark.range(200).selectExpr("id", "id % 7 - 3 AS amount")
    sorted_ids = sorted(range(200), key=lambda n: (-(n % 7), n))
    totals = accumulate(n % 7 - 3 for n in sorted_ids)
    expected = [
        (n, n % 7 - 3, index + 1, total)
        for index, (n, total) in enumerate(zip(sorted_ids, totals))
    ]
    assert_rows(
        with_position(df, [desc("amount"), "id"]).df, [row[:3] for row in expected]
    )
    assert_rows(
        with_running_totals(df, [desc("amount"), "id"], total="amount"), expected
    )


def test_top_k_applies_limit_before_shuffle(spark):
    top = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], "id DESC", 2
    )
    assert_rows(top, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(top).splitlines()
    )
