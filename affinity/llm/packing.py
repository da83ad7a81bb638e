"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. Its shortest piece is then swapped for two unpacked pieces if
they leave less unused space. Pieces of equal length are interchangeable, so the algorithm runs on the length histogram,
which has at most ``capacity`` entries regardless of corpus size, and repeats each packing pattern while enough pieces
remain. The result matches a single global run. Spark then numbers the pieces within each length and joins each number
to its slot.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from affinity.llm import arrays
from affinity.llm.tokenizing import Encoder, to_token_id_column, token_id_column_type
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

# The piece lengths in a sequence, in descending order, and the number of sequences that use this pattern.
PackingPattern = tuple[tuple[int, ...], int]

# Swapping in very short pieces can exhaust those needed for later gaps. A plan is built for each of these minimum
# swap lengths, given as fractions of the capacity, and the best is kept. The published algorithm uses 1/6.
_MIN_SWAP_FRACTIONS = (1 / 6, 1 / 4, 1 / 8, 0)

# Minimum bucket count and approximate maximum bucket size used when numbering the pieces of each length.
_MIN_BUCKETS = 64
_LANE_PIECES = 200_000

_SLICE_BYTES = 4 * 2**20


def pack_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids, raw_ids, sequence_id, offset``. All indices are
    zero-based.

    Each document is encoded as its token ids plus the end token. Only documents longer than ``capacity`` are split:
    the first piece holds the remainder and the rest are full. ``start`` is the piece's position in the document and
    ``offset`` is its position in the sequence. ``raw_ids`` holds ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text produces only the end token. Duplicate rows and null ids are packed like any other row. Pieces of
    equal length are assigned to slots by content hash, so the result does not depend on partitioning. Other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    bucketing_cols = {
        "content": xxhash64("doc_id", "piece", "ids"),
        "serial": monotonically_increasing_id(),
    }
    pieces = store(
        texts.mapInArrow(
            partial(_tokenize_and_split, encoder, capacity), schema
        ).withColumns(bucketing_cols)
    )
    plan = plan_packing(dict(pieces.df.groupBy("length").count().collect()), capacity)

    # Small enough to broadcast: each pattern nearly exhausts one length, so there are only a few patterns per length.
    slots = broadcast(docs.sparkSession.createDataFrame(_build_slot_table(plan)))
    assigned = (
        _number_within_length(pieces)
        .join(slots, "length")
        .where("number BETWEEN first_number AND last_number")
    )
    return assigned.select(
        "doc_id",
        "piece",
        "start",
        "length",
        _unpack_token_ids(encoder.dtype, raw=False).alias("ids"),
        _unpack_token_ids(encoder.dtype, raw=True).alias("raw_ids"),
        expr(
            "first_sequence + (number - first_number) DIV per_sequence AS sequence_id"
        ),
        expr(
            "first_offset + (number - first_number) % per_sequence * length AS offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    grouped = pieces.groupBy("sequence_id").agg(parts)
    return grouped.selectExpr(
        "sequence_id",
        "flatten(parts.ids) ids",
        "parts.doc_id doc_ids",
        "parts.length lengths",
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build candidate plans for a histogram of piece lengths and return the one with the fewest sequences."""
    plans = (
        best_two_fit(histogram, capacity, max(1, math.ceil(fraction * capacity)))
        for fraction in _MIN_SWAP_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(num_sequences for _, num_sequences in plan))


def best_two_fit(
    histogram: Mapping[int, int], capacity: int, min_swap_length: int
) -> list[PackingPattern]:
    """Run best-two-fit once, swapping in only pieces of at least ``min_swap_length`` tokens."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan = []
    while remaining.any():
        lengths = _fill_sequence(remaining.copy(), capacity, min_swap_length)
        length_counts = Counter(lengths)
        num_sequences = int(
            min(remaining[length] // count for length, count in length_counts.items())
        )
        remaining[list(length_counts)] -= num_sequences * np.array(
            list(length_counts.values())
        )
        plan.append((lengths, num_sequences))
    return plan


def _fill_sequence(
    remaining: np.ndarray, capacity: int, min_swap_length: int
) -> tuple[int, ...]:
    lengths, gap = [], capacity
    while len(candidates := np.flatnonzero(remaining[: gap + 1])):
        longest = int(candidates[-1])
        count = int(min(remaining[longest], gap // longest))
        lengths += [longest] * count
        remaining[longest] -= count
        gap -= longest * count
    if gap and len(lengths) > 1:
        pair = _best_fit_pair(remaining, gap + lengths[-1], min_swap_length)
        if sum(pair) > lengths[-1]:
            lengths[-1:] = pair
    return tuple(sorted(lengths, reverse=True))


def _best_fit_pair(remaining: np.ndarray, gap: int, min_length: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum that fits ``gap``, or ``()``. Ties go to the most balanced pair."""
    lengths = np.arange(min_length, gap - min_length + 1)
    lengths = np.repeat(lengths, np.minimum(remaining[lengths], 2))
    complement_idx = np.searchsorted(lengths, gap - lengths, side="right") - 1
    shorter_idx = np.flatnonzero(complement_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return ()
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[complement_idx[shorter_idx]])
    ]
    return int(lengths[complement_idx[best_idx]]), int(lengths[best_idx])


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build a lookup table from piece number ranges to sequences and offsets, with one row per pattern and length."""
    columns = (
        "length",
        "first_number",
        "last_number",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    slots, assigned = [], Counter()
    for (lengths, num_sequences), first_sequence in zip(
        plan, accumulate((count for _, count in plan), initial=0)
    ):
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            first_number = assigned[length]
            assigned[length] += per_sequence * num_sequences
            slots.append(
                dict(
                    zip(
                        columns,
                        (
                            length,
                            first_number,
                            assigned[length] - 1,
                            per_sequence,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += per_sequence * length
    return pa.Table.from_pylist(
        slots, pa.schema([(name, pa.int64()) for name in columns])
    )


def _assign_buckets(pieces: Table) -> DataFrame:
    """Bucket pieces by ``content`` hash, salting with ``serial`` any hot key that would overflow a bucket.

    Duplicates are interchangeable and get their own consecutive buckets, so the salt does not affect the result.
    """
    num_buckets = max(_MIN_BUCKETS, pieces.rows // _LANE_PIECES)
    hot_keys = store(
        pieces.df.groupBy("content")
        .agg(F.count("*").alias("copies"))
        .where(f"copies > {_LANE_PIECES}")
    )
    salted_bucket = f"struct(content AS major, pmod(xxhash64(serial), ceil(copies / {_LANE_PIECES})) AS minor)"
    hash_bucket = f"struct(pmod(content, {num_buckets}) AS major, -1L AS minor)"
    joined = skew_join(pieces.df, hot_keys, ["content"], "left")
    return joined.selectExpr(
        "* EXCEPT (content, serial, copies)",
        f"nvl2(copies, {salted_bucket}, {hash_bucket}) AS lane",
    )


def _number_within_length(pieces: Table) -> DataFrame:
    """Add ``number``, a zero-based index within each length, without shuffling all pieces of a length to one task."""
    bucketed = _assign_buckets(pieces)
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", rows_before.alias("lane_start"))
    )
    local_index = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "piece", "ids")
        )
        - 1
    )
    return bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", col("lane_start") + local_index
    )


def _tokenize_and_split(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in arrays.slices(batch["text"], _SLICE_BYTES)
    ):
        ids, bounds = encoder.encode(docs["text"])
        piece_bounds = arrays.lengths_to_bounds(-(-np.diff(bounds) // capacity))
        doc_idx = arrays.row_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx))
        starts = np.maximum(
            bounds[doc_idx],
            bounds[doc_idx + 1] - (piece_bounds[doc_idx + 1] - piece_idx) * capacity,
        )
        split_points = np.append(starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": (piece_idx - piece_bounds[doc_idx]).astype(np.int32),
                "start": starts - bounds[doc_idx],
                "length": np.diff(split_points),
                "ids": arrays.to_binary(ids, split_points),
            }
        )


def _unpack_token_ids(dtype: type, raw: bool) -> Column:
    """Decode the binary ``ids`` column into the format of ``to_token_id_column``.

    Token ids are shuffled as compact binary values, which are half the size of an array.
    """

    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        return to_token_id_column(*arrays.from_binary(packed_ids, dtype), raw)

    return arrow_udf(decode_ids, token_id_column_type(raw))("ids")
