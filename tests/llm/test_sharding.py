"""Test that shards are ordered key ranges balanced by byte size, regardless of key or row size skew."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from affinity.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns


def generate_docs(spark, text_expr):
    return spark.range(6_000, numPartitions=3).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def loads(sharded_df):
    """Assert that each shard's slots are contiguous and return the shard byte sizes relative to the mean."""
    shards = (
        sharded_df.groupBy("shard")
        .agg(F.sum("size").alias("size"), collect_list("slot").alias("slots"))
        .collect()
    )
    assert all(sorted(shard.slots) == list(range(len(shard.slots))) for shard in shards)
    return [
        shard.size * len(shards) / sum(other.size for other in shards)
        for shard in shards
    ]


def test_balances_by_size_without_splitting_small_groups(spark):
    sharded_df = assign_shards(
        generate_docs(spark, "repeat(id % 900, IF(id % 900 < 90, 40, 3))"), 8
    )
    assert loads(sharded_df) == pytest.approx([1] * 8, abs=0.06)
    assert (
        sharded_df.select("text", "shard").distinct().count()
        == sharded_df.select("text").distinct().count()
    )


def test_splits_group_larger_than_shard(spark):
    sharded_df = assign_shards(
        generate_docs(spark, "md5(string(IF(id % 3 = 0, 0, id)))"), 8
    )
    assert loads(sharded_df) == pytest.approx([1] * 8, abs=0.05)


def test_splits_heavily_duplicated_rows_regardless_of_partitioning(spark):
    docs_df = generate_docs(spark, "md5(string(IF(id % 3 = 0, 0, id)))")
    docs_df = docs_df.withColumn("doc_id", expr("IF(doc_id % 3 = 0, NULL, doc_id)"))
    sharded_df = assign_shards(docs_df, 8)
    assert loads(sharded_df) == pytest.approx([1] * 8, abs=0.05)
    assert_rows(sharded_df.select(*docs_df.columns), docs_df.collect())
    assert_rows(assign_shards(docs_df.repartition(7), 8), sharded_df.collect())


def test_skewed_key_produces_ordered_shards_regardless_of_partitioning(spark):
    docs_df = generate_docs(spark, "repeat('x', id DIV 100)")
    sharded_df = assign_shards(docs_df, 5, key=expr("-pow(doc_id, 4)"))
    assert loads(sharded_df) == pytest.approx([1] * 5, abs=0.02)
    assert [
        row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()
    ] == list(range(5_999, -1, -1))
    assert_rows(
        assign_shards(docs_df.repartition(7), 5, key=expr("-pow(doc_id, 4)")),
        sharded_df.collect(),
    )


@pytest.mark.parametrize(
    "range_bytes", [2**30, 1], ids=["usual ranges", "a range for each row"]
)
def test_shard_boundaries_match_exact_weighted_key_quantiles(spark, range_bytes):
    rng = np.random.default_rng(0)
    keys = np.sort(rng.lognormal(20, 3, 1_500).astype(np.int64))
    sizes = rng.integers(1, 2 + np.arange(1_500) // 5)
    rows = [(int(key), "x" * (size - 1)) for key, size in zip(keys, sizes)]
    sharded_df = assign_shards(
        documents(spark, rows[::-1]), 4, key=col("doc_id"), range_bytes=range_bytes
    )
    shard_ids = [row.shard for row in sharded_df.orderBy("doc_id").collect()]

    offsets = np.append(0, np.cumsum(sizes))
    exact_boundaries = [
        np.abs(offsets - offsets[-1] * shard / 4).argmin() for shard in range(4)
    ]
    boundary_errors = np.abs(
        offsets[[shard_ids.index(shard) for shard in range(4)]]
        - offsets[exact_boundaries]
    )
    # Boundary error is at most half a range, and a range is at most twice its target size of 1/128 of a shard.
    assert shard_ids == sorted(shard_ids) and boundary_errors.max() <= (
        offsets[-1] / 4 / 128 + sizes.max() if range_bytes > 1 else 0
    )

    # Boundaries based on row counts alone far exceed that error bound.
    blank_docs_df = documents(spark, [(key, "") for key, _ in rows])
    unweighted_boundary = (
        assign_shards(blank_docs_df, 4, key=col("doc_id"), range_bytes=range_bytes)
        .where("shard < 2")
        .count()
    )
    assert (
        abs(offsets[unweighted_boundary] - offsets[exact_boundaries[2]])
        > offsets[-1] / 8
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    write_shards(
        assign_shards(with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)), 4),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "theirs")
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_rows(written_df.select("doc_id", "text", "size", "range"), expected)
    assert 1 < len(loads(written_df)) <= 4


def test_empty_input_and_identical_rows(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    assert loads(assign_shards(documents(spark, [(1, "same")] * 48), 8)) == [1] * 8
