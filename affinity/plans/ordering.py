"""Row numbers, running totals and top-k selection without sorting a whole table or skewed group in a single task."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from affinity.functions.expressions import named
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

# Number of low bits in which monotonically_increasing_id() stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], **stats: str
) -> Table:
    """Add a global 1-based row number as ``position``. The sort order must have no ties."""
    ranges = _range_partition_and_sort(df, order_by, **stats)
    offset_exprs = _partition_offsets_sql(ranges, position="1")
    numbered_df = ranges.df.selectExpr(
        "* EXCEPT (_range, _place)", f"{offset_exprs['position']} + _place AS position"
    )
    return replace(ranges, df=numbered_df)


def with_position_in_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Table:
    """Add a 1-based row number per group as ``position``. Unlike a window, this spreads a large group across tasks.

    Also adds ``group_rows`` (the group size) and ``rows_before`` (the row count of all groups with lower keys).
    ``stats["largest_group"]`` is the maximum ``group_rows``. Keys must not be null, but struct keys may contain nulls.
    """
    sorted_table = with_position(df, [*keys, *order_by])
    group_stats_df = sorted_table.df.groupBy(*keys).agg(
        *named(rows_before="min(position) - 1", group_rows="count(*)")
    )
    groups = store(group_stats_df, largest_group="coalesce(max(group_rows), 0)")
    numbered_df = skew_join(sorted_table.df, groups, keys).withColumn(
        "position", expr("position - rows_before")
    )
    return replace(sorted_table, df=numbered_df, stats=groups.stats)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **totals: str
) -> DataFrame:
    """Add ``position`` and an inclusive cumulative sum for each ``name=column``. Values must be integers."""
    ranges = _range_partition_and_sort(df, order_by)
    totals = {"position": "1", **totals}
    offset_exprs = _partition_offsets_sql(ranges, **totals)
    window_sql = "OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    sum_exprs = (
        f"{offset_exprs[name]} + sum({column}) {window_sql} AS {name}"
        for name, column in totals.items()
    )
    return ranges.df.selectExpr("* EXCEPT (_range, _place)", *sum_exprs)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], **stats: str
) -> Table:
    """Range-partition and sort, adding each row's partition ID and its row number within that partition.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    row_number_sql = f"(monotonically_increasing_id() & {2**_ROW_OFFSET_BITS - 1}) + 1"
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range", f"{row_number_sql} AS _place"
    )
    return store(sorted_df, last_range="coalesce(max(_range), 0)", **stats)


def _partition_offsets_sql(ranges: Table, **totals: str) -> dict[str, str]:
    """Return a SQL expression per named column for its sum over all partitions preceding the current row's.

    Only one row of subtotals per range (shuffle partition) is collected to the driver.
    """
    last_partition_id = ranges.stats["last_range"]
    if not last_partition_id:
        return dict.fromkeys(totals, "0")
    subtotals_df = ranges.df.groupBy("_range").agg(
        *named(**{name: f"sum({column})" for name, column in totals.items()})
    )
    subtotals = {row["_range"]: row for row in subtotals_df.collect()}
    dtypes = dict(subtotals_df.dtypes)

    def build_offset_sql(name: str) -> str:
        partition_sums = (
            int(subtotals[i][name]) if i in subtotals else 0
            for i in range(last_partition_id)
        )
        offsets = ",".join(map(str, accumulate(partition_sums, initial=0)))
        return f"CAST(split('{offsets}', ',') AS array<{dtypes[name]}>)[_range]"

    return {name: build_offset_sql(name) for name in totals}


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by a SQL sort expression, with a 1-based row number in ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so a skewed group shuffles at most ``k`` rows per input partition.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS position"
    return df.selectExpr("*", row_number_sql).where(f"position <= {k}")
