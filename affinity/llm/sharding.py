"""Build size-balanced shards from sampled splitters, as in sample sort. All row-level work runs in Spark SQL.

A size-weighted sample of the keys provides quantile splitters for many small ranges. Range sizes are then measured
exactly, oversized ranges are resampled and split again, and each shard is assigned a contiguous run of whole ranges.
Rows are sorted within each range, so no task ever holds a whole shard. Like Spark's own range partitioning, this
collects only a few sampled keys and one row of statistics per range to the driver.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from affinity.llm.corpus import (
    MAX_DOC_ID,
    array_literal,
    doc_id_sort_key,
    text_or_empty,
    pack_row_struct,
)
from affinity.plans.ordering import with_position
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

# A row's sort position: the key, the document id, and a tiebreaker for heavily duplicated rows.
# Rows with the same key form a group.
Position = tuple[int, int, int]
_POSITION_FIELDS = ("key", "id", "copy")
_POSITION_TYPE = "struct<key: bigint, id: bigint, copy: bigint>"
_GROUP_START = -MAX_DOC_ID - 1

_RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 16

# A range is oversized when it exceeds this multiple of the target size.
_OVERFLOW_FACTOR = 2


@dataclass(frozen=True)
class _RangeStats:
    """Statistics for the rows between two splitters."""

    number: int
    rows: int
    size: int
    first: Position
    last: Position


@tidy
def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    slack: float = 0.03,
    range_bytes: int = 2**30,
) -> DataFrame:
    """Add or replace ``size`` (UTF-8 bytes of the text plus 1), ``shard`` (0-based) and ``slot`` (consecutive from 0).

    Rows are ordered by ``key`` and then ``doc_id``, nulls last. The key is an integer and defaults to a hash of the
    text, which randomizes the corpus order and keeps duplicates adjacent. Rows with the same key stay in one shard
    unless that would move a boundary by more than ``slack`` times the shard size. Each task sorts at most about
    ``range_bytes``.

    Null text is treated as empty. Rows with the same key and id are adjacent in arbitrary order, and a very large set
    of them is split like any other group. With very few or very long documents, a shard may be empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = (
        xxhash64(text_or_empty())
        if key is None
        else coalesce(key.cast("bigint"), lit(MAX_DOC_ID))
    )
    size = octet_length(text_or_empty()).cast("bigint") + 1
    rows = pack_row_struct(
        docs,
        position=struct(key, doc_id_sort_key(), lit(0)).cast(_POSITION_TYPE),
        size=size,
    )

    sizes = store(rows.drop("row"), size="coalesce(sum(size), 0)")
    target_bytes = max(
        1.0, min(range_bytes, sizes.stats["size"] / (shards * _RANGES_PER_SHARD))
    )
    ranges = _balanced_ranges(sizes, target_bytes)
    if skewed_indices := [
        i
        for i, stats in enumerate(ranges)
        if stats.rows > 1 and stats.size > _OVERFLOW_FACTOR * target_bytes
    ]:
        rows, sizes = _number_duplicates(
            rows, sizes, _range_index(ranges).isin(skewed_indices)
        )
        ranges = _balanced_ranges(sizes, target_bytes)
    boundaries = _shard_boundaries(ranges, shards, slack)
    shard_by_range = [bisect_right(boundaries, i) for i in range(len(ranges))]
    row_offsets = [0, *accumulate(stats.rows for stats in ranges)]
    slot_offsets = [
        row_offsets[i] - row_offsets[[0, *boundaries][shard]]
        for i, shard in enumerate(shard_by_range)
    ]

    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    )
    output_row = (
        col("row")
        .withField("size", col("size"))
        .withField("shard", array_literal(shard_by_range, "int")[col("range")])
        .withField(
            "slot", array_literal(slot_offsets, "bigint")[col("range")] + index_in_range
        )
    )
    return (
        rows.withColumn("range", _range_index(ranges))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _number_duplicates(
    rows: DataFrame, sizes: Table, is_skewed: Column
) -> tuple[DataFrame, Table]:
    """Give each row in a skewed range a unique position, and return the updated rows and sizes."""
    duplicates = rows.where(is_skewed).selectExpr(
        "row", "position.*", "size", "monotonically_increasing_id() AS serial"
    )
    numbered = with_position(store(duplicates).df, ["key", "id", "serial"]).df
    salted = numbered.selectExpr(
        "row", "struct(key, id, position AS copy) AS position", "size"
    )
    return rows.where(~is_skewed).union(salted), replace(
        sizes, df=sizes.df.where(~is_skewed).union(salted.drop("row"))
    )


def _balanced_ranges(sizes: Table, target_bytes: float) -> list[_RangeStats]:
    """Split the positions into ranges until none is oversized, except ranges with a single position."""
    if not sizes.rows:
        return []
    splitters: list[Position] = []
    oversized = [
        _RangeStats(
            0, sizes.rows, sizes.stats["size"], (_GROUP_START,) * 3, (MAX_DOC_ID,) * 3
        )
    ]
    for seed in count():
        ranged_df = sizes.df.withColumn("range", _range_number(splitters))
        samples = _weighted_samples(
            ranged_df, oversized, target_bytes / _SAMPLES_PER_RANGE, seed
        )
        new_splitters = (
            _choose_splitters(stats, samples.get(stats.number, []), target_bytes)
            for stats in oversized
        )
        splitters = sorted(set(splitters).union(*new_splitters))
        ranges = _collect_range_stats(
            sizes.df.withColumn("range", _range_number(splitters))
        )
        oversized = [
            stats
            for stats in ranges
            if stats.size > _OVERFLOW_FACTOR * target_bytes
            and stats.first != stats.last
        ]
        if not oversized:
            return ranges


def _weighted_samples(
    df: DataFrame, ranges: list[_RangeStats], bytes_per_sample: float, seed: int
) -> dict[int, list[tuple[Position, float]]]:
    """Sample about one position per ``bytes_per_sample`` and return sorted (position, byte weight) pairs per range."""
    uniform = pmod(xxhash64("position", lit(seed)), lit(2**52)) / 2**52
    sampled = df.where(
        col("range").isin([stats.number for stats in ranges])
        & (uniform * bytes_per_sample < col("size"))
    )
    weighted = sorted(
        sampled.groupBy("range", "position")
        .agg(F.sum(greatest("size", lit(bytes_per_sample))))
        .collect()
    )
    by_range = groupby(weighted, lambda row: row["range"])
    return {
        number: [(tuple(position), weight) for _, position, weight in rows]
        for number, rows in by_range
    }


def _choose_splitters(
    stats: _RangeStats, sample: list[tuple[Position, float]], target_bytes: float
) -> Iterator[Position]:
    """Yield the weighted quantiles of a range's sample, each aligned to its group's start unless already split there.

    Falls back to the range's last position if no quantile is usable, so every iteration makes progress.
    """
    num_splits = math.ceil(stats.size / target_bytes)
    cum_weights = list(accumulate(weight for _, weight in sample))
    indices = (
        bisect_left(cum_weights, cum_weights[-1] * i / num_splits)
        for i in range(1, num_splits)
        if sample
    )
    previous_key = stats.first[0]
    for position in sorted({sample[index][0] for index in indices} - {stats.first}) or [
        stats.last
    ]:
        yield (
            position if position[0] == previous_key else (position[0], _GROUP_START, 0)
        )
        previous_key = position[0]


def _collect_range_stats(df: DataFrame) -> list[_RangeStats]:
    stats_df = df.groupBy("range").agg(
        F.count("*"), F.sum("size"), F.min("position"), F.max("position")
    )
    return [
        _RangeStats(*counts, tuple(first), tuple(last))
        for *counts, first, last in sorted(stats_df.collect())
    ]


def _shard_boundaries(
    ranges: list[_RangeStats], shards: int, slack: float
) -> list[int]:
    """Return the index of the starting range of every shard except the first."""
    offsets = [0, *accumulate(stats.size for stats in ranges)]
    all_bounds = list(range(len(offsets)))
    group_bounds = [
        i
        for i in all_bounds
        if not 0 < i < len(ranges) or ranges[i - 1].last[0] != ranges[i].first[0]
    ]

    def find_nearest(candidates: list[int], target: float) -> int:
        upper = bisect_left(candidates, target, key=offsets.__getitem__)
        return min(
            candidates[max(upper - 1, 0) : upper + 1],
            key=lambda index: abs(offsets[index] - target),
        )

    def choose_boundary(target: float) -> int:
        aligned = find_nearest(group_bounds, target)
        return (
            aligned
            if abs(offsets[aligned] - target) <= slack * offsets[-1] / shards
            else find_nearest(all_bounds, target)
        )

    return sorted(
        choose_boundary(offsets[-1] * shard / shards) for shard in range(1, shards)
    )


def _range_index(ranges: list[_RangeStats]) -> Column:
    """Return the index in ``ranges`` of the range that contains the row."""
    return _range_number([stats.first for stats in ranges[1:]])


def _range_number(splitters: list[Position]) -> Column:
    """Count the sorted splitters at or below the row's ``position``, using binary search."""
    bounds = array_literal(
        [dict(zip(_POSITION_FIELDS, splitter)) for splitter in splitters],
        _POSITION_TYPE,
    )
    steps = array_literal(
        [2**bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(
            get(bounds, acc + step - 1) <= col("position"), acc + step
        ).otherwise(acc)

    return aggregate(steps, lit(0), advance)
