"""General row operators: projection, group filters, lookups, counts and rankings."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from affinity.functions.expressions import named
from affinity.plans.ordering import with_position
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``business_id``."""
    return df.where("user_id IS NOT NULL AND business_id IS NOT NULL")


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "count"
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*keys).agg(*named(**{output_col: "count(*)"}))


def distinct_interactions(df: DataFrame) -> DataFrame:
    """Deduplicate user-business pairs, recording each pair's original row count in ``pair_rows``."""
    return count_by(drop_null_ids(df), ["user_id", "business_id"], "pair_rows")


def filter_groups(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int,
    output_col: str = "group_rows",
    weight: str = "1",
) -> DataFrame:
    """Keep groups with at least ``min_rows`` rows and add their size as a column. Each row counts ``weight`` times.

    Sizes are aggregated and joined back, since a window would send all rows of a hot key to one task.
    """
    sizes = (
        df.groupBy(*keys)
        .agg(*named(**{output_col: f"sum({weight})"}))
        .where(f"{output_col} >= {min_rows}")
    )
    return skew_join(df, store(sizes), keys)


def lookup_or_default(
    df: DataFrame, lookup: Table, on: Sequence[str], defaults: Mapping[str, Any]
) -> DataFrame:
    """Left join ``df`` to ``lookup`` and fill nulls, such as those from unmatched keys, with ``defaults``."""
    return skew_join(df, lookup, on, "left").fillna(dict(defaults))


def rank_by(df: DataFrame, score: str, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``position``, ordered by the SQL expression ``score`` descending, then by ``keys`` ascending."""
    return with_position(df, [expr(score).desc(), *keys]).df


def top_by(df: DataFrame, score: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows of ``rank_by`` without a full sort."""
    order_by = ", ".join([f"{score} DESC", *keys])
    top_k = df.orderBy(expr(score).desc(), *keys).limit(k)
    return top_k.selectExpr(
        "*", f"bigint(row_number() OVER (ORDER BY {order_by})) AS position"
    )


def top_by_count(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """Return a column's ``k`` most frequent values with ``count`` and ``position``, breaking ties by ascending value."""
    return top_by(count_by(df, [key]), "count", [key], k)
