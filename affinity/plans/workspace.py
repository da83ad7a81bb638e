"""Checkpoint directory management and cleanup of a run's intermediate tables."""

import dataclasses
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from affinity.plans.filesystem import hadoop_path

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

# Tables created so far in the innermost ``tidy`` or ``scratch`` scope, as ``(session, path)`` pairs.
_created_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("tables_made")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach and which outlives them.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="affinity-"))
        checkpoint_dir = context.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing for iterative Spark ML solvers, even if the directory was configured after startup."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's checkpoint subdirectory, which is deleted when the application exits."""
    return f"{_create_run_dir(spark.sparkContext, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def new_table_path(spark: SparkSession) -> str:
    """Return a ``new_path`` for an intermediate table, which an enclosing ``tidy`` function may delete earlier."""
    path = new_path(spark, "table")
    _created_tables.get([]).append((spark, path))
    return path


def tidy(function: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Decorate a function to delete its intermediate tables on exit, except those that its result scans.

    The result may be a DataFrame, a tuple or dataclass containing DataFrames, or ``None``. Tables referenced only in
    a subquery are not detected, so materialize such a result with ``store`` before returning it.
    """

    @wraps(function)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        with scratch() as results:
            results.append(function(*args, **kwargs))
        return results[0]

    return wrapper


@contextmanager
def scratch() -> Iterator[list]:
    """Delete tables created in the block on exit, except those scanned by results appended to the yielded list.

    A long-lived session should write or collect an operator's result inside this block. Otherwise the tables
    backing that result remain until the application exits.
    """
    created_tables, results = [], []
    token = _created_tables.set(created_tables)
    try:
        yield results
    finally:
        _created_tables.reset(token)
        input_dirs = _get_input_dirs(tuple(results)) if created_tables else set()
        for spark, path in created_tables:
            if path.split("/")[-1] in input_dirs:
                _created_tables.get([]).append((spark, path))
            else:
                _delete_path(spark, path)


def discard(result: object) -> None:
    """Immediately delete the tables backing stale iteration state, if the current ``tidy`` function created them."""
    created_tables = _created_tables.get([])
    input_dirs = _get_input_dirs(result)
    for spark, path in [
        table for table in created_tables if table[1].split("/")[-1] in input_dirs
    ]:
        created_tables.remove((spark, path))
        _delete_path(spark, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    filesystem, fs_path = hadoop_path(spark.sparkContext, path)
    filesystem.delete(fs_path, True)


def _get_input_dirs(result: object) -> set[str]:
    return {
        file.split("/")[-2]
        for df in _iter_dataframes(result)
        for file in df.inputFiles()
    }


def _iter_dataframes(value: object) -> Iterator[DataFrame]:
    if isinstance(value, DataFrame):
        yield value
    elif dataclasses.is_dataclass(value):
        yield from _iter_dataframes(tuple(vars(value).values()))
    elif isinstance(value, tuple):
        for item in value:
            yield from _iter_dataframes(item)


@cache
def _create_run_dir(context: SparkContext, parent: str) -> str:
    """Create a directory exclusive to this process. Cleanup never deletes anything outside it."""
    path = f"{parent}/affinity-{uuid.uuid4().hex}"
    filesystem, fs_path = hadoop_path(context, path)
    filesystem.mkdirs(fs_path)
    filesystem.deleteOnExit(fs_path)
    return path
