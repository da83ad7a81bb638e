"""Tests for the stream history lookup table: data skipping, compaction, batch replay and expiry."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from affinity.plans import limits
from affinity.plans.stored import Table
from affinity.sources import lookup
from affinity.sources.lookup import LookupTable
from tests.comparison import assert_rows, stage_figures


def numbers(spark, start, end, key="IF(id % 3 = 0, -1, id % 500)"):
    """Build a key-value table from an ID range. The default key is skewed: a third of the rows have key -1."""
    return Table(
        spark.range(start, end).selectExpr(f"{key} AS key", "id AS value"), end - start
    )


def make_lookup_table(spark, path, summed=None):
    return LookupTable(spark, str(path), "key bigint, value bigint", "key", summed)


def test_lookup_prunes_files_by_key(spark, configure, tmp_path):
    configure(limits.LOOKUP_ROWS.key, 100)
    table = make_lookup_table(spark, tmp_path)
    for batch_id, bounds in enumerate(
        [(0, 3_000), (3_000, 3_600), (3_600, 3_600), (3_600, 3_610)]
    ):
        table.append(numbers(spark, *bounds), batch_id)
    assert_rows(table.read(), numbers(spark, 0, 3_610).df.collect())

    for before_batch_id, end in ((3, 3_600), (4, 3_610)):
        matches_df = table.look_up(numbers(spark, 0, 5, key="101L"), before_batch_id)
        assert_rows(matches_df, [(101, n) for n in range(101, end, 500) if n % 3])
        assert len(matches_df.inputFiles()) <= 5
    hot_key_df = table.look_up(numbers(spark, 0, 1), 4)
    assert hot_key_df.count() == 1_204 and 12 <= len(hot_key_df.inputFiles()) < 20
    assert table.look_up(numbers(spark, 700, 705, key="id"), 4).count() == 0


def test_lookup_with_few_keys_prunes_parquet_pages(spark, configure, tmp_path):
    table = make_lookup_table(spark, tmp_path)
    table.append(numbers(spark, 0, 1_200_000, key="IF(id % 3 = 0, -1, id DIV 3)"), 0)

    def count_scanned_rows(num_keys):
        with stage_figures(spark, "inputRecords") as input_records:
            actual = table.look_up(numbers(spark, 0, num_keys, key="id"), 1).collect()
        assert_rows(actual, [(n // 3, n) for n in range(3 * num_keys) if n % 3])
        return sum(input_records)

    assert count_scanned_rows(0) < 100
    for num_keys in (1, 9, 60, limits.LOOKUP_KEYS.default):
        assert count_scanned_rows(num_keys) <= (num_keys + 2) * lookup._PAGE_ROWS
    assert table.look_up(numbers(spark, 0, 1), 1).count() == 400_000
    configure(limits.LOOKUP_KEYS.key, 59)
    assert count_scanned_rows(60) > 800_000


def test_lookup_returns_all_matches_from_file_without_hashes(spark, tmp_path):
    table = make_lookup_table(spark, tmp_path)
    (tmp_path / "batch-0-plain/rows").mkdir(parents=True)
    pq.write_table(
        numbers(spark, 0, 9_000, key="id").df.toArrow(),
        tmp_path / "batch-0-plain/rows/0.parquet",
    )
    (tmp_path / "manifest-0.json").write_text(
        '[{"name": "batch-0-plain", "rows": 9000, "files": 1}]'
    )
    assert_rows(table.look_up(numbers(spark, 5, 7, key="id"), 1), [(5, 5), (6, 6)])


def test_compaction_merges_batches_and_sums_counts(spark, configure, tmp_path):
    configure(limits.LOOKUP_ROWS.key, 4)
    table = make_lookup_table(spark, tmp_path, summed="value")
    for batch_id in range(18):
        table.append(
            numbers(spark, 3 * batch_id, 3 * batch_id + 3, key="id % 5"), batch_id
        )
    assert_rows(
        table.look_up(numbers(spark, 3, 9, key="id"), 18),
        [(key, sum(range(key, 54, 5))) for key in (3, 4)],
    )
    assert sorted(path.name.split("-")[1] for path in tmp_path.glob("batch-*")) == [
        "15",
        "16",
        "17",
    ]
    assert table.expired_paths() == []


def test_files_from_previous_run_expire_but_are_not_deleted(spark, watch, tmp_path):
    first_run = make_lookup_table(spark, tmp_path)
    second_run = make_lookup_table(spark, tmp_path)
    watch(lookup, "publish_text", stop_at=3)
    first_run.append(numbers(spark, 0, 10), 0)
    first_run.append(numbers(spark, 10, 20), 1)
    with pytest.raises(InterruptedError):
        first_run.append(numbers(spark, 20, 30), 2)
    first_run_paths = sorted(str(path) for path in tmp_path.glob("[bm]*"))
    assert (
        len(first_run_paths) == 5
        and second_run.expired_paths() == []
        and second_run.read().count() == 20
    )

    for batch_id in (1, 2, 3):
        second_run.append(numbers(spark, 10 * batch_id, 10 * batch_id + 10), batch_id)
    assert second_run.expired_paths() == first_run_paths and all(
        Path(path).exists() for path in first_run_paths
    )
    assert not any(
        path in file
        for path in first_run_paths
        for file in second_run.read().inputFiles()
    )
    assert_rows(second_run.read(), numbers(spark, 0, 40).df.collect())
