"""Hamming-distance similarity self-join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are partitioned into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``l`` consecutive segments contains at most ``l * d / m`` differing bits.
The leading segments of that chain therefore match exactly and serve as a join key, and the thresholds for longer
chains prune candidate pairs before the full distance is checked.

Oversized buckets are never self-joined. Their members share the key bits and can only differ in the remaining bits,
so they are split by a new ring over those bits. This repeats until all buckets are small, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, exists, inline, lit

from affinity.llm.corpus import array_literal
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

# Single-bit masks for a signed 64-bit integer, which is how Spark stores a fingerprint.
_BIT_MASKS = [*(1 << bit_index for bit_index in range(63)), -(1 << 63)]

# Cumulative bit masks covering a ring's first segment, its first two segments, and so on.
_Prefixes = tuple[int, ...]


@dataclass(frozen=True)
class _Chain:
    """A choice of starting segment for each nested ring built so far.

    Matching pairs share the ``key`` bits and satisfy the thresholds from every start in ``path``. A pair that also
    satisfies them from an ``earlier`` start is emitted only for that start, which prevents duplicate pairs.
    """

    parent: int = 0
    key: int = 0
    path: tuple[_Prefixes, ...] = ()
    earlier: tuple[_Prefixes, ...] = ()


@tidy
def close_pairs(
    fingerprints: Table, max_distance: int, bucket_size: int = 128
) -> Table:
    """Return all pairs ``src < dst`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    ``bucket_size`` limits the size of buckets that are compared pairwise. It does not affect the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    n_segments = 2 * max_distance + 1
    thresholds = [
        length * max_distance // n_segments for length in range(1, n_segments + 1)
    ]

    chains, members, pair_dfs = (
        [_Chain()],
        fingerprints.select("fingerprint", "0 AS parent"),
        [],
    )
    while not pair_dfs or members.rows:
        chains = list(_extend_chains(chains, members.df, thresholds))
        metadata = _describe(chains)
        chains_df = Table(
            fingerprints.spark.createDataFrame(metadata),
            len(metadata),
            size=metadata.nbytes,
        ).joinable
        keyed = members.df.select(
            "fingerprint", inline(_keys_by_parent(chains)[col("parent")])
        )
        bucketed = keyed.selectExpr(
            "chain", "fingerprint & key AS bucket", "fingerprint"
        )
        bucket_counts = store(
            bucketed.groupBy("chain", "bucket").count().where("count > 1")
        )
        # A chain with fewer free bits than segments cannot be split further, but its buckets cannot be large either.
        terminal_ids = [
            chain_id
            for chain_id, chain in enumerate(chains)
            if len(_free_bits(chain)) < n_segments
        ]
        is_oversized = (col("count") > bucket_size) & ~col("chain").isin(terminal_ids)
        candidates = (
            skew_join(bucketed, bucket_counts, ["chain", "bucket"])
            .withColumn("crowded", is_oversized)
            .drop("count")
        )
        candidates = store(candidates, crowded="count_if(crowded)")
        pair_dfs.append(
            _pairs_within(
                candidates.df.where("NOT crowded"),
                chains_df,
                len(pair_dfs) + 1,
                thresholds,
            )
        )
        members = Table(
            candidates.df.where("crowded"), candidates.stats["crowded"]
        ).select("fingerprint", "chain AS parent")
    return store(reduce(DataFrame.union, pair_dfs))


def _free_bits(chain: _Chain) -> list[int]:
    return [bit for bit in _BIT_MASKS if not bit & chain.key]


def _extend_chains(
    chains: list[_Chain], members: DataFrame, thresholds: list[int]
) -> Iterator[_Chain]:
    """For each chain that still has members, yield one child per starting segment of a ring over its non-key bits."""
    active_ids = (
        [0]
        if len(chains) == 1
        else sorted(row[0] for row in members.select("parent").distinct().collect())
    )
    for parent in active_ids:
        chain = chains[parent]
        ring = [
            sum(_free_bits(chain)[segment :: len(thresholds)])
            for segment in range(len(thresholds))
        ]
        rotations = [
            tuple(accumulate(ring[start:] + ring[:start], or_))
            for start in range(len(ring))
        ]
        for start, prefix_masks in enumerate(rotations):
            key_mask = chain.key | prefix_masks[thresholds.count(0) - 1]
            yield _Chain(
                parent,
                key_mask,
                (*chain.path, prefix_masks),
                (*chain.earlier, *rotations[:start]),
            )


def _keys_by_parent(chains: list[_Chain]) -> Column:
    children = [[] for _ in range(chains[-1].parent + 1)]
    for chain_id, chain in enumerate(chains):
        children[chain.parent].append({"chain": chain_id, "key": chain.key})
    return array_literal(children, "array<struct<chain: int, key: bigint>>")


def _describe(chains: list[_Chain]) -> pa.Table:
    masks_type = pa.list_(pa.list_(pa.int64()))
    schema = pa.schema({"chain": pa.int32(), "path": masks_type, "earlier": masks_type})
    return pa.Table.from_pylist(
        [{"chain": chain_id, **vars(chain)} for chain_id, chain in enumerate(chains)],
        schema,
    )


def _pairs_within(
    buckets: DataFrame, chains_df: DataFrame, depth: int, thresholds: list[int]
) -> DataFrame:
    diff_bits = col("src").bitwiseXOR(col("dst"))

    def within_thresholds(prefix_masks: Column) -> Column:
        distances = (
            bit_count(diff_bits.bitwiseAND(prefix_masks[i]))
            for i in range(len(thresholds) - 1)
        )
        return reduce(
            and_,
            (
                distance <= threshold
                for distance, threshold in zip(distances, thresholds)
            ),
            lit(True),
        )

    sides = [
        buckets.selectExpr("chain", "bucket", f"fingerprint AS {side}")
        for side in ("src", "dst")
    ]
    matches_path = reduce(
        and_,
        (within_thresholds(col("path")[level]) for level in reversed(range(depth))),
    )
    candidates = (
        sides[0]
        .join(chains_df.select("chain", "path"), "chain")
        .join(sides[1], ["chain", "bucket"])
    )
    matches = candidates.where(
        (col("src") < col("dst"))
        & matches_path
        & (bit_count(diff_bits) <= thresholds[-1])
    )
    deduplicated = matches.join(chains_df.select("chain", "earlier"), "chain").where(
        ~exists("earlier", within_thresholds)
    )
    return deduplicated.select("src", "dst")
