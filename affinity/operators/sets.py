"""Collections of sets, the shared representation for itemset mining, similarity, rating weights and graph building.

A collection is a ``Table`` of distinct ``(id, member)`` rows with an optional ``value``. Sets are not packed into
arrays, so a single set may hold any fraction of the rows. ``scope`` names additional columns that partition the rows
into independent collections.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from affinity.functions.expressions import named
from affinity.functions.weights import JACCARD
from affinity.operators.relational import lookup_or_default
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

# The columns that describe a pair of sets.
PAIR_COLUMNS = ("id_1", "id_2", "size_1", "size_2")


def build_sets(
    df: DataFrame, set_col: str, member_col: str, scope: Sequence[str] = ()
) -> Table:
    """Build distinct ``(id, member)`` rows from two columns, keeping the scope and dropping rows with any null."""
    members = df.select(*scope, set_col, member_col).toDF(*scope, "id", "member")
    return store(
        members.where(
            " AND ".join(f"{name} IS NOT NULL" for name in members.columns)
        ).distinct()
    )


def set_sizes(sets: Table) -> Table:
    """Return ``(id, size)`` for every set."""
    return sets.aggregate("id", size="count(*)")


def side(table: Table, suffix: int, exclude: Sequence[str] = ()) -> Table:
    """Alias the table as one side of a pair by appending ``_1`` or ``_2`` to every column not in ``exclude``."""
    return table.select(
        *(
            name if name in exclude else f"{name} AS {name}_{suffix}"
            for name in table.df.columns
        )
    )


def with_sizes(pairs: DataFrame, sets: Table) -> DataFrame:
    """Add ``size_1`` and ``size_2`` to rows with ``id_1`` and ``id_2``. Unknown ids are treated as empty sets."""
    sizes = set_sizes(sets)
    for suffix in (1, 2):
        pairs = lookup_or_default(
            pairs, side(sizes, suffix), [f"id_{suffix}"], {f"size_{suffix}": 0}
        )
    return pairs


def compute_pair_similarity(pairs: DataFrame, sets: Table) -> DataFrame:
    """Compute ``shared`` and Jaccard ``similarity`` for distinct ``PAIR_COLUMNS`` rows, dropping disjoint pairs."""
    overlap_counts = (
        shared_members(pairs, sets)
        .groupBy(*PAIR_COLUMNS)
        .agg(*named(shared="count(*)"))
    )
    return overlap_counts.selectExpr("*", f"{JACCARD} AS similarity")


def shared_members(
    pairs: DataFrame, sets: Table, scope: Sequence[str] = ()
) -> DataFrame:
    """Expand ``pairs``, which must include ``PAIR_COLUMNS``, to one row per ``member`` shared by both sets.

    Members of the smaller set are looked up in the larger, so the cost depends only on the smaller set's size. If
    the sets have values, they are included as ``value_1`` and ``value_2``.
    """
    value_cols = ["value"] if "value" in sets.df.columns else []
    sets = sets.select(*scope, "id", "member", *value_cols)
    first_is_smaller = "size_1 <= size_2"
    keyed_pairs = pairs.selectExpr("*", f"IF({first_is_smaller}, id_1, id_2) AS id")
    if sets.is_small:
        expanded = keyed_pairs.join(sets.joinable, [*scope, "id"])
    else:
        expanded = skew_join(sets.df, store(keyed_pairs), [*scope, "id"])

    join_keys = [*scope, "id", "member"]
    probes = expanded.withColumn("id", expr(f"IF({first_is_smaller}, id_2, id_1)"))
    if not value_cols:
        return probes.join(sets.joinable, join_keys, "left_semi").drop("id")
    return probes.join(
        sets.select(*join_keys, "value AS found").joinable, join_keys
    ).selectExpr(
        "* EXCEPT (id, value, found)",
        f"IF({first_is_smaller}, value, found) AS value_1",
        f"IF({first_is_smaller}, found, value) AS value_2",
    )
