"""Aggregate expressions over reviews, usable with any grouping in batch or streaming queries."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def review_count() -> Column:
    """Count all reviews."""
    return expr("count(*) AS review_count")


def useful_count() -> Column:
    """Count reviews with at least one useful vote."""
    return expr("count_if(useful > 0) AS useful_count")


def star_count(stars: float = 5, alias: str = "five_star_count") -> Column:
    """Count reviews whose rating equals ``stars``."""
    return expr(f"count_if(stars = {stars}) AS {alias}")


def max_text_length() -> Column:
    """Return the maximum text length from the ``characters`` column, or null if there are no texts."""
    return expr("max(characters) AS longest_characters")


def distinct_count(column: str, alias: str) -> Column:
    """Return the exact distinct count of a column."""
    return expr(f"count(DISTINCT {column}) AS {alias}")


def estimated_distinct_count(column: str, alias: str, precision: int = 14) -> Column:
    """Estimate the distinct count of a non-null column using HyperLogLog.

    The sketch has ``2 ** precision`` registers and a relative standard error of ``1.04 / sqrt(2 ** precision)``.
    Values are hashed first because the sketch ignores empty strings.
    """
    return expr(
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({column}), {precision})) AS {alias}"
    )
