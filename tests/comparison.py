"""Helpers for comparing Spark results with expected rows, ignoring row order and floating-point error."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from affinity.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@contextmanager
def stage_figures(spark: SparkSession, figure: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with a Spark metric, such as ``inputBytes``, for each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stage_ids = filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        metrics += [
            getattr(status_store.lastStageAttempt(stage_id), figure)()
            for stage_id in stage_ids
        ]


def track_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track the number of shuffle records written by each stage in the ``with`` block."""
    return stage_figures(spark, "shuffleWriteRecords")


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def assert_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-7."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx = tuple(
                pytest.approx(v, rel=1e-7, abs=1e-7) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx, f"{actual_row} instead of {expected_row}"
