"""Helpers for building Spark SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Compare scores at six decimal places so that floating-point summation order cannot break a tie.
SCORE_SCALE = 1_000_000

# Slightly above 0.5, so a midpoint still rounds up when floating-point error leaves it just below.
SCORE_HALF = 0.50001


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using each keyword as the alias."""
    return [
        expr(f"{expression} AS `{alias}`") for alias, expression in expressions.items()
    ]


def score_sort_key(score: str) -> str:
    """Build a sort key that treats scores as equal if they match when rounded to six decimal places."""
    scaled = f"({score} * {SCORE_SCALE} + {SCORE_HALF}D)"
    return f"({scaled} - pmod({scaled}, 1))"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` to the range ``[low, high]``."""
    return f"least(greatest({value}, {low}D), {high}D)"


def ordered_pair(first_alias: str, second_alias: str) -> list[str]:
    """Select ``id_1`` and ``id_2`` under the given aliases, with the lower id first."""
    return [
        f"least(id_1, id_2) AS {first_alias}",
        f"greatest(id_1, id_2) AS {second_alias}",
    ]


def explode_by_kind(*extra_cols: str) -> list[str]:
    """Build a projection that explodes each row into two ``(kind, id)`` rows, for its user and its business."""
    return [
        "inline(array(('user', user_id AS col2), ('business', business_id AS col2))) AS (kind, id)",
        *extra_cols,
    ]
