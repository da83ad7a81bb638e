"""Skew-resistant joins and grouping that use salting to spread hot keys across tasks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import MapType

from affinity.functions.expressions import named
from affinity.plans.limits import SLICE_PAIRS, SLICE_ROWS, shuffle_partitions
from affinity.plans.stored import Table, store

# Salt grids for up to this many hot keys are always broadcast, regardless of the session's broadcast limit.
_SMALL_GRID_COUNT = 10_000

# Expected number of sampled rows for a key at the skew threshold. Joins need the larger sample because a key with a
# moderate row count can still produce many matches. Estimates only affect partitioning, never correctness.
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SAMPLED_ROWS_PER_SLICE = 4_000

# Number of input rows that justifies a separate task in a fan-out join.
_FAN_OUT_ROWS = 1_000


def task_count(
    spark: SparkSession, amount: float, least_each: float, most_each: float = math.inf
) -> int:
    """Return the task count for a workload: one per core, adjusted for the minimum and maximum work per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(amount / least_each)
    )
    return max(1, parallelism, math.ceil(amount / most_each))


def skew_join(
    left: DataFrame,
    right: Table,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two tables so that no single task processes all rows or all matches of a hot key.

    A small right side is broadcast. Otherwise each hot key is salted over a 2D grid: a left row is replicated across
    one grid row and a right row across one grid column, so each pair is joined in exactly one cell
    (Okcan and Riedewald, 2011). Detecting hot keys takes an extra scan of the join keys on both sides. If the left side
    is expensive (e.g. another join), pass a cheaper DataFrame with a similar key distribution as ``keys_from``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If two small tables fan out into many rows, set
    ``spread_by`` to the left columns to repartition by; otherwise the join would run as a single task.
    """
    on = list(on)
    if right.is_small:
        if spread_by:
            left = left.repartition(
                task_count(right.spark, right.rows, _FAN_OUT_ROWS), *spread_by
            )
        return left.join(broadcast(right.df), on, how)

    grids = store(
        _compute_salt_grids(
            left if keys_from is None else keys_from,
            right.df,
            on,
            may_copy_left=how == "inner",
        )
    )
    if not grids.rows:
        return left.join(right.joinable, on, how)
    grids_df = (
        broadcast(grids.df) if grids.rows <= _SMALL_GRID_COUNT else grids.joinable
    )
    salted_left = _salt_and_replicate(
        left, grids_df, on, pick="_grid_row", copy="_grid_column"
    )
    salted_right = _salt_and_replicate(
        right.df, grids_df, on, pick="_grid_column", copy="_grid_row"
    )
    salt_columns = ["_grid_row", "_grid_column"]
    return salted_left.join(
        right.like(salted_right).joinable, on + salt_columns, how
    ).drop(*salt_columns)


def skew_lookups(
    rows: DataFrame, tables: Mapping[str, Table], how: str = "inner"
) -> DataFrame:
    """Apply ``skew_join`` for each join key and lookup table, without recomputing earlier joins to detect hot keys."""
    joined_df = rows
    for join_key, table in tables.items():
        joined_df = skew_join(joined_df, table, [join_key], how, keys_from=rows)
    return joined_df


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, on: list[str], may_copy_left: bool
) -> DataFrame:
    """Return the salt grid dimensions for each key with too many rows or matches for one task."""
    spark = left.sparkSession
    slice_rows = SLICE_ROWS.of(spark)
    slice_pairs = SLICE_PAIRS.of(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_rows)
    max_grid_dim = 4 * max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )

    keys_df = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    estimates_df = (
        keys_df.sample(fraction, seed=0)
        .groupBy(*on)
        .agg(
            *named(
                _left_rows=f"greatest(count_if(_left) / {fraction}D, 1)",
                _right_rows=f"greatest(count_if(NOT _left) / {fraction}D, 1)",
            )
        )
        .withColumn("_cells", expr(f"_left_rows * _right_rows / {slice_pairs}"))
    )
    # Square cells minimize row replication for a given number of matches.
    square_columns_sql = "least(sqrt(_cells * _right_rows / _left_rows), _cells)"
    grid_columns_sql = (
        f"greatest(_right_rows / {slice_rows}, {square_columns_sql})"
        if may_copy_left
        else "1"
    )
    grid_rows_sql = f"greatest(_left_rows / {slice_rows}, _cells / _grid_columns)"
    return (
        estimates_df.withColumn(
            "_grid_columns",
            expr(f"int(least(ceil({grid_columns_sql}), {max_grid_dim}))"),
        )
        .withColumn(
            "_grid_rows", expr(f"int(least(ceil({grid_rows_sql}), {max_grid_dim}))")
        )
        .where("_grid_rows > 1 OR _grid_columns > 1")
        .select(*on, "_grid_rows", "_grid_columns")
    )


def _salt_and_replicate(
    side: DataFrame, grids_df: DataFrame, on: list[str], pick: str, copy: str
) -> DataFrame:
    """Salt rows along the ``pick`` grid axis and replicate them along the ``copy`` axis.

    The salt is a hash of the row and its input partition ID. This spreads even exact duplicates and, unlike a random
    salt, assigns a row to the same cell when its task is retried.
    """
    hash_columns = ", ".join(
        f"`{field.name}`"
        for field in side.schema
        if not isinstance(field.dataType, MapType)
    )
    return (
        side.join(grids_df, on, "left")
        .selectExpr(
            "*",
            f"int(pmod(xxhash64({hash_columns}, spark_partition_id()), coalesce({pick}s, 1))) AS {pick}",
            f"explode(sequence(0, coalesce({copy}s, 1) - 1)) AS {copy}",
        )
        .drop("_grid_rows", "_grid_columns")
    )


def find_skewed_groups(table: Table, keys: Sequence[str], rows: int) -> Table | None:
    """Return the groups whose estimated row count (``crowd``) exceeds ``rows``, or ``None`` if there are none."""
    if table.rows <= rows:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / rows)
    estimates_df = (
        table.df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(*named(crowd=f"count(*) / {fraction}D"))
    )
    skewed_groups = store(estimates_df.where(f"crowd > {rows}"))
    return skewed_groups if skewed_groups.rows else None


def with_slices(table: Table, keys: Sequence[str], by: str) -> DataFrame:
    """Add a salt column, ``slice``, that splits each skewed group into task-sized buckets by hashing ``by``.

    Also adds ``crowd``, the exact row count of a skewed group. Other groups get a null ``crowd`` and ``slice`` 0.
    """
    slice_rows = SLICE_ROWS.of(table.spark)
    skewed_groups = find_skewed_groups(table, keys, slice_rows)
    if skewed_groups is None:
        return table.df.selectExpr("*", "bigint(NULL) AS crowd", "0L AS slice")
    skewed_df = skew_join(table.df, skewed_groups, keys, "left_semi")
    group_sizes = store(skewed_df.groupBy(*keys).agg(*named(crowd="count(*)")))
    salt_sql = f"coalesce(pmod(xxhash64({by}), ceil(crowd / {slice_rows})), 0) AS slice"
    return skew_join(table.df, group_sizes, keys, "left").selectExpr("*", salt_sql)
