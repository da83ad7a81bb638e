"""Run independent Spark actions concurrently, so that stages with low parallelism do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 4


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results."""
    with meanwhile(spark, *actions) as futures:
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run the actions in background threads that inherit the caller's job group and context. Wait for them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
