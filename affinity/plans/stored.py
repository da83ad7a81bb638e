"""Materialized intermediate tables that are computed once, survive executor loss and carry size statistics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from affinity.functions.expressions import named
from affinity.plans.limits import BROADCAST_BYTES, BROADCAST_ROWS, shuffle_partitions
from affinity.plans.workspace import new_table_path

# Disable dictionary encoding so file sizes give the planner realistic size estimates. _SUCCESS markers are unused.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_SLOT_BYTES = 8

# Fraction of the broadcast limits that a single table may use, and the lower fraction that applies inside loops.
_broadcast_share: ContextVar[float] = ContextVar("broadcast_share", default=1)
_LOOP_BROADCAST_SHARE = 0.05


@contextmanager
def repeated_joins() -> Iterator[None]:
    """Lower the broadcast limits within the block or decorated function.

    Every broadcast passes through the driver, and a loop creates new ones on each iteration.
    """
    token = _broadcast_share.set(_LOOP_BROADCAST_SHARE)
    try:
        yield
    finally:
        _broadcast_share.reset(token)


@dataclass(frozen=True)
class Table:
    """A DataFrame that is cheap to re-read, with a guaranteed upper bound on its row count and a ``size``.

    ``store`` measures both, with ``size`` in uncompressed bytes. Broadcast decisions are based solely on these two
    values. ``size`` may be omitted for tables with only a few numeric columns.
    """

    df: DataFrame
    rows: int
    stats: Mapping[str, Any] = field(default_factory=dict)
    size: int = 0

    @property
    def spark(self) -> SparkSession:
        return self.df.sparkSession

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self._fits(_broadcast_share.get())

    def _fits(self, limit_factor: float) -> bool:
        max_rows = BROADCAST_ROWS.of(self.spark)
        max_bytes = BROADCAST_BYTES.of(self.spark)
        return (
            self.rows <= limit_factor * max_rows
            and self.size <= limit_factor * max_bytes
        )

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame hinted for use as the right side of a join, assuming its join keys are mostly unique.

        Uses a broadcast join if the table is small, a shuffle hash join if its shuffle partitions are small, and a
        sort-merge join otherwise. Spark's adaptive skew join splits hot keys on the left side; ``skew.skew_join``
        handles skew on both sides.
        """
        if self.is_small:
            return broadcast(self.df)
        return (
            self.df.hint("shuffle_hash")
            if self._fits(shuffle_partitions(self.spark))
            else self.df
        )

    def where(self, condition: str) -> Table:
        """Filter rows by a SQL condition."""
        return self.like(self.df.where(condition))

    def select(self, *expressions: str) -> Table:
        """Project SQL expressions, which must not increase the row count."""
        return self.like(self.df.selectExpr(*expressions))

    def like(self, df: DataFrame, times: int = 1) -> Table:
        """Wrap a DataFrame with a similar row width and at most ``times`` rows per row of this table."""
        return Table(df, times * self.rows, size=times * self.size)

    def union(self, other: Table) -> Table:
        """Return the union of both tables, matching columns by name."""
        return Table(
            self.df.unionByName(other.df),
            self.rows + other.rows,
            size=self.size + other.size,
        )

    def derive(self, df: DataFrame) -> Table:
        """Wrap an aggregation or lookup on this table that does not increase the row count.

        If this table is small, the result inherits its bounds; otherwise the result is materialized and measured.
        """
        return self.like(df) if self.is_small else store(df)

    def aggregate(self, *keys: str, **aggregates: str) -> Table:
        """Group by the keys and compute the named SQL aggregates."""
        return self.derive(self.df.groupBy(*keys).agg(*named(**aggregates)))


def store(df: DataFrame, **stats: str) -> Table:
    """Write a DataFrame to the checkpoint directory and read it back, truncating its lineage.

    The row count and the named SQL aggregates in ``stats`` are computed in the same pass.
    """
    spark = df.sparkSession
    path = new_table_path(spark)
    observation = Observation()
    df.observe(observation, *named(**_size_aggregates(df), **stats)).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)
    metrics = observation.get
    return Table(
        spark.read.schema(df.schema).parquet(path),
        metrics["_rows"],
        metrics,
        metrics["_size"],
    )


def store_in_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize a DataFrame bucketed and sorted by the keys, so later joins on those keys do not shuffle it."""
    spark = df.sparkSession
    path = new_table_path(spark)
    table_name = f"affinity_{uuid.uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.options(path=path, **_WRITE_OPTIONS)
        .format("parquet")
    )
    writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(table_name)
    # Only the catalog has bucketing metadata. Once the scan is resolved, the table can be dropped; its files remain.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def measure_table(df: DataFrame, **stats: str) -> Table:
    """Compute the same statistics as ``store`` without copying. ``df`` must be a plain scan of durable files."""
    metrics = df.select(*named(**_size_aggregates(df), **stats)).first().asDict()
    return Table(df, metrics["_rows"], metrics, metrics["_size"])


def _size_aggregates(df: DataFrame) -> dict[str, str]:
    size_exprs = (
        _variable_bytes_sql(_quote_identifier(column.name), column.dataType)
        for column in df.schema
    )
    sum_exprs = (
        f"coalesce(sum({size_expr}), 0)" for size_expr in size_exprs if size_expr
    )
    return {
        "_rows": "count(*)",
        "_size": " + ".join([f"count(*) * {_SLOT_BYTES * len(df.schema)}", *sum_exprs]),
    }


def _variable_bytes_sql(expr: str, data_type: DataType) -> str | None:
    """Return SQL for the bytes a value needs beyond its fixed row or array slot, or ``None`` for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0L)"
    if isinstance(data_type, StructType):
        size_exprs = (
            _variable_bytes_sql(f"{expr}.{_quote_identifier(f.name)}", f.dataType)
            for f in data_type
        )
        return " + ".join(
            [f"{_SLOT_BYTES * len(data_type)}L", *filter(None, size_exprs)]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        slot_bytes = f"{_SLOT_BYTES}L * array_size({expr})"
        element_bytes = _variable_bytes_sql("element", data_type.elementType)
        total_bytes = (
            f"aggregate({expr}, {slot_bytes}, (total, element) -> total + {element_bytes})"
            if element_bytes
            else slot_bytes
        )
        return f"coalesce({total_bytes}, 0)"
    return None


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
