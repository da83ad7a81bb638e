"""Dictionary encoding of ids as dense indices from 0 to n-1, assigned in ascending id order by a distributed sort."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.types import ArrayType

from affinity.functions.expressions import explode_by_kind
from affinity.operators.relational import count_by, drop_null_ids
from affinity.plans.ordering import with_position
from affinity.plans.skew import skew_join, skew_lookups
from affinity.plans.stored import Table, measure_table, store


def id_dictionary(df: DataFrame, column: str) -> Table:
    """Build an ``(id, idx)`` dictionary from the distinct non-null values of a column."""
    ids = df.select(column).toDF("id").where("id IS NOT NULL").distinct()
    return with_position(ids, ["id"]).select("id", "position - 1 AS idx")


def encode_ids(
    df: DataFrame, dictionary: Table, input_col: str, output_col: str
) -> DataFrame:
    """Replace the ids in ``input_col`` with their indices in ``output_col``, dropping rows with unknown ids."""
    return skew_join(
        df, dictionary.select(f"id AS {input_col}", f"idx AS {output_col}"), [input_col]
    ).drop(input_col)


def decode_ids(
    df: DataFrame, dictionary: Table, input_col: str, output_col: str
) -> DataFrame:
    """Replace the indices in ``input_col`` with their original ids in ``output_col``."""
    return skew_join(
        df, dictionary.select(f"idx AS {input_col}", f"id AS {output_col}"), [input_col]
    ).drop(input_col)


@dataclass(frozen=True)
class Dictionaries:
    """User and business id dictionaries, each with the schema ``(kind, id, idx, row_count)``."""

    users: Table
    businesses: Table

    @classmethod
    def of(cls, df: DataFrame) -> "Dictionaries":
        """Build both dictionaries with a single sort. Every row must have a ``user_id`` and a ``business_id``."""
        ids = count_by(df.selectExpr(*explode_by_kind()), ["kind", "id"], "row_count")
        indexed = with_position(
            ids, ["kind", "id"], businesses="count_if(kind = 'business')"
        )
        business_count = indexed.stats["businesses"]

        def select_kind(kind: str, offset: int, count: int) -> Table:
            entries = indexed.where(f"kind = '{kind}'").select(
                "kind", "id", f"position - {offset} AS idx", "row_count"
            )
            return replace(entries, rows=count)

        return cls(
            select_kind("user", business_count + 1, indexed.rows - business_count),
            select_kind("business", 1, business_count),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionaries":
        """Load the dictionaries written by ``save``."""
        entries = spark.read.parquet(f"{path}/dictionaries")
        return cls(
            measure_table(entries.where("kind = 'user'")),
            measure_table(entries.where("kind = 'business'")),
        )

    def save(self, path: str) -> None:
        """Write both dictionaries to ``<path>/dictionaries`` so that a later run can decode the indices."""
        self.entries().write.parquet(f"{path}/dictionaries", mode="overwrite")

    def entries(self) -> DataFrame:
        """Return the union of both dictionaries."""
        return self.users.df.union(self.businesses.df)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``user_id`` and ``business_id`` with ``user_idx`` and ``business_idx``."""
        return self._translate(df, "id", "idx")

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore ``user_id`` and ``business_id`` from their indices."""
        return self._translate(df, "idx", "id")

    def _translate(self, df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        lookups = {
            f"{kind}_{key_col}": table.select(
                f"{key_col} AS {kind}_{key_col}", f"{value_col} AS {kind}_{value_col}"
            )
            for kind, table in (("user", self.users), ("business", self.businesses))
        }
        return skew_lookups(df, lookups).drop(*lookups)


@dataclass(frozen=True)
class NumberedMatrix(Table):
    """A rating matrix with ``user_id`` and ``business_id`` dictionary-encoded by ``ids`` to reduce shuffle size.

    Encoding preserves sort order, so tie-breaking is unchanged. A matrix that is small enough to broadcast, or has
    non-string ids, is left unencoded and its ``ids`` is ``None``.
    """

    ids: Dictionaries | None = None

    @classmethod
    def of(cls, matrix: Table) -> "NumberedMatrix":
        """Dictionary-encode the user and business ids."""
        if matrix.is_small or not {
            ("user_id", "string"),
            ("business_id", "string"),
        } <= set(matrix.df.dtypes):
            return cls(matrix.df, matrix.rows, matrix.stats, matrix.size)
        ids = Dictionaries.of(matrix.df)
        encoded = ids.encode(matrix.df).withColumnsRenamed(
            {"user_idx": "user_id", "business_idx": "business_id"}
        )
        materialized = store(encoded.select(*matrix.df.columns))
        return cls(
            materialized.df, materialized.rows, matrix.stats, materialized.size, ids
        )

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Drop rows with null ids and encode the rest like the matrix. Unknown ids get a new negative index per row."""
        pairs = drop_null_ids(pairs)
        if self.ids is None:
            return pairs
        lookups = {
            f"{kind}_id": self._dictionary(kind) for kind in ("user", "business")
        }
        index_exprs = {
            name: coalesce(name, -1 - monotonically_increasing_id()) for name in lookups
        }
        return store(
            _map_columns(pairs, lookups, "id", "idx", "left").withColumns(index_exprs)
        ).df

    def decode(self, df: DataFrame, **columns: str) -> DataFrame:
        """Restore the original string ids. ``columns`` maps each column name to ``"user"`` or ``"business"``."""
        if self.ids is None:
            return df
        lookups = {column: self._dictionary(kind) for column, kind in columns.items()}
        encoded = (
            df if all(table.is_small for table in lookups.values()) else store(df).df
        )
        return _map_columns(encoded, lookups, "idx", "id")

    def _dictionary(self, kind: str) -> Table:
        return self.ids.users if kind == "user" else self.ids.businesses


@dataclass(frozen=True)
class NumberedSets:
    """Dictionary-encoded ``(id, member)`` rows, which make repeated shuffles several times smaller.

    Encoding preserves sort order. Tables small enough to broadcast are neither encoded nor decoded.
    """

    sets: Table
    dictionaries: Mapping[str, Table]

    @classmethod
    def of(
        cls, sets: Table, columns: Sequence[str] = ("id", "member")
    ) -> "NumberedSets":
        """Dictionary-encode the given string ``columns``, by default both ``id`` and ``member``."""
        string_cols = [
            column for column in columns if (column, "string") in sets.df.dtypes
        ]
        if sets.is_small or not string_cols:
            return cls(sets, {})
        dictionaries = {
            column: id_dictionary(sets.df, column) for column in string_cols
        }
        return cls(
            store(_map_columns(sets.df, dictionaries, "id", "idx")), dictionaries
        )

    def decode(self, df: DataFrame, **columns: str) -> DataFrame:
        """Restore the original strings. ``columns`` maps each column name to ``"id"`` or ``"member"``.

        Columns may hold non-empty arrays, which are returned sorted in ascending order.
        """
        lookups = {
            column: self.dictionaries[kind]
            for column, kind in columns.items()
            if kind in self.dictionaries
        }
        for column in [
            column
            for column in lookups
            if isinstance(df.schema[column].dataType, ArrayType)
        ]:
            with_row_id = store(
                df.selectExpr("*", "monotonically_increasing_id() AS _row")
            ).df
            elements = _map_columns(
                with_row_id.withColumn(column, explode(column)),
                {column: lookups.pop(column)},
                "idx",
                "id",
            )
            arrays = elements.groupBy(*with_row_id.drop(column).columns).agg(
                sort_array(collect_list(column)).alias(column)
            )
            df = arrays.select(*df.columns)
        return _map_columns(store(df).df, lookups, "idx", "id") if lookups else df


def _map_columns(
    df: DataFrame,
    dictionaries: Mapping[str, Table],
    key_col: str,
    value_col: str,
    how: str = "inner",
) -> DataFrame:
    """Map each given column from ``key_col`` to ``value_col`` values using its ``id_dictionary``."""
    lookups = {
        name: table.select(f"{key_col} AS {name}", f"{value_col} AS _{name}")
        for name, table in dictionaries.items()
    }
    joined = skew_lookups(df, lookups, how)
    return joined.withColumns({name: col(f"_{name}") for name in lookups}).select(
        *df.columns
    )
