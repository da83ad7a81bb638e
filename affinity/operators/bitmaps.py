"""Intersect dense sets using Spark's built-in bitmap aggregates.

Members are assigned integer indices, and each set is encoded as one bitmap per chunk of 32,768 indices. An intersection
then costs one row per set and chunk instead of one per set and member, and very large sets are spread across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from affinity.functions.expressions import named
from affinity.plans.limits import shuffle_partitions
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

_CHUNK_BITS = 15
_WORDS_PER_CHUNK = 2**_CHUNK_BITS // 64


@dataclass(frozen=True)
class Intersections:
    """Set intersections, each identified by the ``keys`` columns and stored as one bitmap (``bits``) per ``chunk``."""

    keys: list[str]
    chunks: DataFrame
    numbers: Table

    @classmethod
    def of(cls, itemsets: Table, sets: Table) -> Intersections:
        """Intersect the sets listed in each row's ``itemset`` of distinct ids, keyed by the remaining columns.

        ``itemsets.rows`` is the total number of ids across all itemsets.
        """
        keys = [name for name in itemsets.df.columns if name != "itemset"]
        exploded = itemsets.like(
            itemsets.df.selectExpr(
                *keys, "size(itemset) AS needed", "explode(itemset) AS id"
            )
        )
        members_df = skew_join(
            sets.df, store(exploded.df.select("id").distinct()), ["id"], "left_semi"
        )
        # The indices have gaps between partitions, which is harmless because empty chunks have no bitmap.
        member_index = store(
            members_df.select("member")
            .distinct()
            .selectExpr("member", "monotonically_increasing_id() number")
        )
        chunk_expr = f"number >> {_CHUNK_BITS} AS chunk"
        indexed_df = skew_join(members_df, member_index, ["member"]).selectExpr(
            "id", "number", chunk_expr
        )
        bitmap_aggs = named(bits=f"bitmap_construct_agg(number % {2**_CHUNK_BITS})")
        bitmaps = store(
            indexed_df.repartition("chunk").groupBy("chunk", "id").agg(*bitmap_aggs)
        )

        if bitmaps.is_small:
            joined_df = exploded.df.repartition(
                shuffle_partitions(sets.spark), *keys
            ).join(bitmaps.joinable, "id")
        else:
            joined_df = skew_join(bitmaps.df, exploded, ["id"])
        chunks_df = joined_df.groupBy(*keys, "needed", "chunk").agg(
            *named(bits="bitmap_and_agg(bits)", found="count(*)")
        )
        return cls(keys, chunks_df.where("found = needed"), member_index)

    def sizes(self) -> DataFrame:
        """Return the keys and ``size`` of each intersection. Empty intersections may be omitted."""
        return self.chunks.groupBy(*self.keys).agg(
            *named(size="sum(bitmap_count(bits))")
        )

    def members(self) -> DataFrame:
        """Return one row per ``member`` of each intersection, along with the intersection's keys."""
        word_bytes_expr = "substring(bits, 8 * word + 1, 8)"
        nonzero_words_expr = f"filter(sequence(0, {_WORDS_PER_CHUNK - 1}), word -> {word_bytes_expr} != X'{'00' * 8}')"
        words_expr = f"transform({nonzero_words_expr}, word -> (word, bigint(conv(hex({word_bytes_expr}), 16, -10))))"
        # Words are parsed as big-endian, but bits within a byte are LSB-first. XOR with 56 reverses the byte order.
        set_bits_expr = (
            "filter(sequence(0, 63), place -> getbit(value, place ^ 56) = 1)"
        )
        decoded_df = (
            self.chunks.selectExpr(
                *self.keys, "chunk", f"inline({words_expr}) AS (word, value)"
            )
            .selectExpr("*", f"explode({set_bits_expr}) AS place")
            .selectExpr(
                *self.keys, f"(chunk << {_CHUNK_BITS}) + 64 * word + place AS number"
            )
        )
        return decoded_df.join(self.numbers.joinable, "number").select(
            *self.keys, "member"
        )
