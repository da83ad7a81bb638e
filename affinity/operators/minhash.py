"""MinHash signatures (Broder, 1997) and banded locality-sensitive hashing (Indyk and Motwani, 1998).

Sets are the ``(id, member)`` rows returned by ``sets.build_sets``.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from affinity.functions.expressions import named, ordered_pair
from affinity.functions.hashing import affine_hashes, salted_hashes
from affinity.kernels.cells import bucket_matches, signature_matches
from affinity.operators.dictionary import encode_ids, id_dictionary
from affinity.operators.relational import filter_groups
from affinity.operators.sets import side
from affinity.plans.limits import SLICE_PAIRS
from affinity.plans.skew import skew_join, skew_lookups, task_count, with_slices
from affinity.plans.stored import Table, store

# Rows per hashing task: the minimum that justifies a separate task, and the target maximum.
_HASHED_ROWS_PER_TASK = (10_000, 2_000_000)

# Signature pairs per comparison task: the minimum that justifies a separate task, and the target maximum.
# Shuffling a signature to its bucket costs as much as comparing several pairs.
_PAIRS_PER_TASK = (100_000, 10_000_000)
_PAIRS_PER_ROW = 10


def index_members(sets: Table) -> tuple[Table, int]:
    """Return the sets with members encoded as dense indices, and the number of distinct members."""
    dictionary = id_dictionary(sets.df, "member")
    encoded = encode_ids(sets.df, dictionary, "member", "number").withColumnRenamed(
        "number", "member"
    )
    return sets.derive(encoded), dictionary.rows


def member_sets(sets: Table) -> DataFrame:
    """Return the sparse binary matrix: each ``id`` with the sorted indices of its ``members`` and its ``size``."""
    encoded, _ = index_members(sets)
    return encoded.df.groupBy("id").agg(
        *named(members="sort_array(collect_list(member))", size="count(*)")
    )


def minhash(
    sets: Table, num_hashes: int = 102, family: str = "salted", **aggs: str
) -> DataFrame:
    """Return ``(id, signature)``, where the signature holds each hash function's minimum over the set's members.

    The ``salted`` family applies independent hashes to the members themselves. The ``affine`` family hashes their
    dense indices and is easy to reproduce elsewhere, but its hashes are correlated, which costs some recall.
    ``aggs`` are additional named SQL aggregates, in which ``member`` is the member's hash or dense index.
    """
    if family == "salted":
        sets, hashes = sets.select("id", "xxhash64(member) AS member"), salted_hashes(
            "member", num_hashes
        )
    elif family == "affine":
        sets, num_members = index_members(sets)
        hashes = affine_hashes("member", max(num_members, 1), num_hashes)
    else:
        raise ValueError(f"Unknown hash family {family!r}; use 'salted' or 'affine'")
    # Signatures are much wider than input rows, so shuffle before aggregating. Slices of a skewed set are merged later.
    num_tasks = task_count(sets.spark, sets.rows, *_HASHED_ROWS_PER_TASK)
    sliced = with_slices(sets, ["id"], "member")
    min_hashes = ", ".join(f"min({hash_sql})" for hash_sql in hashes)

    def aggregate(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.repartition(num_tasks, *keys)
            .groupBy("id")
            .agg(*named(signature=f"array({min_hashes})", **aggs))
        )

    return aggregate(sliced.where("crowd IS NULL"), "id").union(
        aggregate(sliced.where("crowd IS NOT NULL"), "id", "slice")
    )


@dataclass(frozen=True)
class Signatures:
    """A materialized ``(id, signature, serial)`` table of equal-length signatures, with LSH banding operations."""

    numbered: Table
    length: int

    @property
    def table(self) -> Table:
        """The ``(id, signature)`` columns."""
        return self.numbered.select("id", "signature")

    @classmethod
    def of(
        cls, sets: Table, num_hashes: int = 102, family: str = "salted"
    ) -> "Signatures":
        """Compute and materialize the ``minhash`` signatures of the sets."""
        return cls.stored(minhash(sets, num_hashes, family), num_hashes)

    @classmethod
    def stored(cls, signatures: DataFrame, length: int) -> "Signatures":
        """Materialize ``(id, signature)`` with a surrogate key, ``serial``, that is cheaper to shuffle than the id."""
        return cls(
            store(signatures.withColumn("serial", monotonically_increasing_id())),
            length,
        )

    def bands(self, rows: int, key: str = "id") -> Table:
        """Split each signature into consecutive bands: ``(<key>, band, value_1, ..., value_<rows>)``."""
        if rows < 1 or self.length % rows:
            raise ValueError(
                f"A signature of {self.length} values cannot be cut into bands of {rows}"
            )
        num_bands = self.length // rows
        values = (
            f"signature[band * {rows} + {i}] AS value_{i + 1}" for i in range(rows)
        )
        exploded = self.numbered.df.selectExpr(
            "*", f"explode(sequence(0, {num_bands - 1})) AS band"
        )
        return Table(
            exploded.selectExpr(key, "band", *values),
            self.table.rows * num_bands,
            size=self.table.size,
        )

    def buckets(self, rows: int = 2) -> DataFrame:
        """Return the bands whose bucket contains more than one set, with the ``bucket_size``."""
        return filter_groups(
            self.bands(rows).df, _bucket_columns(rows), 2, "bucket_size"
        )

    def candidates(self, rows: int = 2, labels: Table | None = None) -> DataFrame:
        """Return the pairs that share a bucket, lower id first, with ``shared_bands`` and ``signature_agreement``.

        Signatures are shuffled to their shared buckets, and each pair is scored and emitted in the first one it shares,
        so pairs are never shuffled. Buckets with the same lowest member overlap heavily, so they form one cell that
        receives each signature once. An oversized bucket is split into slices, with one cell per pair of slices.

        ``labels`` maps each ``serial`` to its output ``id``. If given, the same pairs are returned without
        ``signature_agreement``, and only the ids of each set's shared buckets are shuffled instead of its signature.
        """
        bands = self.bands(rows, "serial").df
        bucket_key = ", ".join(_bucket_columns(rows))
        spark = self.table.spark
        if labels is None:
            # Hash collisions are safe: colliding buckets only share a cell, where the actual band values are compared.
            bands = bands.selectExpr("serial", "band", f"hash({bucket_key}) AS bucket")
            bucket_key = "bucket, band"
        window = f"OVER (PARTITION BY {bucket_key})"
        sized = bands.selectExpr(
            "serial",
            "band",
            f"count(*) {window} AS size",
            f"min(serial) {window} AS anchor",
        )
        slices = f"ceil(size / {math.isqrt(SLICE_PAIRS.of(spark))})"
        shared = store(
            sized.where("size > 1"),
            load=f"coalesce(sum(size / 2 + {_PAIRS_PER_ROW} * {slices}), 0)",
        )
        cell_cols = named(
            cell="struct(anchor, least(own, other), greatest(own, other))",
            waits="own <= other",
        )
        assignments = (
            shared.df.repartition("serial")
            .selectExpr(
                "*",
                f"pmod(xxhash64(serial), {slices}) AS own",
                f"explode(sequence(0, {slices} - 1)) AS other",
            )
            .groupBy("serial", *cell_cols, *named(home="own = other"))
            .agg(*named(bands="collect_list(band)"))
        )
        if labels is None:
            joined = assignments.join(self.numbered.joinable, "serial").drop("serial")
            compare = partial(signature_matches, band_length=rows)
        else:
            joined = _with_buckets(assignments).join(labels.joinable, "serial")
            compare = partial(bucket_matches, band_count=self.length // rows)
        joined = joined.repartition(
            task_count(spark, shared.stats["load"], *_PAIRS_PER_TASK), "cell"
        )
        joined = joined.sortWithinPartitions("cell.anchor", "cell", desc("waits"))
        metric_cols = ("shared_bands", "signature_agreement")
        schema = (
            joined.selectExpr("id", "id", "0L", "0D")
            .toDF("id_1", "id_2", *metric_cols)
            .schema.toNullable()
        )
        pairs = joined.mapInArrow(compare, schema).selectExpr(
            *ordered_pair("id_1", "id_2"), *metric_cols
        )
        return pairs if labels is None else pairs.drop("signature_agreement")

    def agreement(self, pairs: DataFrame) -> DataFrame:
        """Add ``signature_agreement``, the fraction of equal signature values, which estimates Jaccard similarity."""
        match_count = (
            "size(filter(signature_1, (value, place) -> value = signature_2[place]))"
        )
        with_signatures = skew_lookups(
            pairs, {"id_1": side(self.table, 1), "id_2": side(self.table, 2)}
        )
        scored = with_signatures.withColumn(
            "signature_agreement", expr(f"{match_count} / {self.length}")
        )
        return scored.drop("signature_1", "signature_2")


def _with_buckets(assignments: DataFrame) -> DataFrame:
    """Add each set's colliding bands (``busy_bands``) and their anchor ids (``buckets``) to its cell assignments."""
    buckets_sql = "collect_list(IF(home, struct(bands, array_repeat(cell.anchor, size(bands)) AS anchors), NULL))"
    nested = assignments.selectExpr(
        "*", f"{buckets_sql} OVER (PARTITION BY serial) AS homes"
    )
    return nested.selectExpr(
        "* EXCEPT (homes)",
        "flatten(homes.bands) busy_bands",
        "flatten(homes.anchors) buckets",
    )


def _bucket_columns(rows: int) -> list[str]:
    """Return the bucket key columns, most selective first to speed up sorting."""
    return [*(f"value_{i + 1}" for i in range(rows)), "band"]
