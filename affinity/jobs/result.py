"""The result type returned by jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """The written report as a typed DataFrame, and the number of rejected lines."""

    rows: DataFrame
    rejected_lines: int
