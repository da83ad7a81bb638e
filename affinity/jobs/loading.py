"""Load raw input batches into typed tables.

These jobs take ``delivery``, a DataFrame of ``(file_name, line)`` from ``lines.read_lines`` or from an
archive. Additional columns, such as a line id, are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from affinity.jobs.result import JobResult
from affinity.operators.ratings import (
    VALID_STARS,
    merge_ratings,
    deduplicate_ratings,
    with_valid_stars,
)
from affinity.plans.stored import store
from affinity.plans.workspace import tidy
from affinity.sources import lines
from affinity.sources.tables import SCHEMAS
from affinity.sources.versioned import KeyedTable


def load_reviews(
    delivery: DataFrame, output_path: str, strict: bool = False
) -> JobResult:
    """Write the valid review JSON lines as a Parquet table, and return every line's ``status`` and fields.

    With ``strict``, an invalid line raises ``InvalidLineError`` before anything is written.
    """
    return _write_parsed_table(
        lines.parse_json_lines(delivery, lines.REVIEW_SCHEMA), output_path, strict
    )


def load_ratings(
    delivery: DataFrame, output_path: str, strict: bool = False
) -> JobResult:
    """Write the valid rating CSV lines as a Parquet table. See ``load_reviews`` for ``strict`` and the result."""
    return _write_parsed_table(
        lines.parse_csv_lines(delivery, lines.RATING_SCHEMA), output_path, strict
    )


def _write_parsed_table(parsed: DataFrame, output_path: str, strict: bool) -> JobResult:
    parsed = lines.parsed_once(parsed)
    if strict:
        lines.require_valid(parsed)
    lines.accepted(parsed).write.parquet(f"{output_path}/result", mode="overwrite")
    return JobResult(
        parsed.drop("file_name", "line"), lines.set_aside(output_path, parsed)
    )


def validate_star_range(parsed: DataFrame) -> DataFrame:
    """Set ``status`` to ``bad_stars`` for parsed rating lines whose stars are out of range."""
    return parsed.withColumn(
        "status", expr(f"IF(NOT {VALID_STARS}, 'bad_stars', status)")
    )


class RatingStore:
    """A table of the current rating for each user-business pair, stored under one path and updated by batch upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = KeyedTable(
            spark, f"{path}/ratings", SCHEMAS["ratings"], ["user_id", "business_id"]
        )

    def seed(self, ratings: DataFrame) -> None:
        """Run the initial load. This is idempotent: a store that is already populated is left unchanged."""
        if self._table.next_batch() == 0:
            self._table.upsert(deduplicate_ratings(with_valid_stars(ratings)), 0)

    @tidy
    def apply(self, delivery: DataFrame) -> JobResult:
        """Upsert rating CSV lines and return every pair with its ``outcome``. Only changed pairs are written.

        Invalid lines are written to ``<path>/deliveries/<batch_id>/rejected``. Reapplying the same input, including
        after an interruption, produces the same table.
        """
        batch_id = self._table.next_batch()
        parsed = validate_star_range(
            lines.parse_csv_lines(delivery, lines.RATING_SCHEMA)
        )
        with lines.sifted(f"{self._path}/deliveries/{batch_id}", parsed) as (
            updates,
            rejected,
        ):
            merged = store(merge_ratings(self.read(), updates)).df
        self._table.upsert(
            merged.where("outcome != 'unchanged'").drop("outcome"), batch_id
        )
        return JobResult(merged, rejected.result())

    def read(self) -> DataFrame:
        """``(user_id, business_id, stars)``, one row per pair."""
        return self._table.read()
