"""Remove passages duplicated from earlier documents, using level-wise doubling (after Karp, Miller and Rosenberg).

A window of words can only repeat if both its halves do. Short windows are therefore counted first, and a window of
twice the length is checked only where they repeat, until no candidates remain or the requested length is reached.
Doubling further would remove nothing more, as every longer duplicate consists of windows of that length.

The texts are written once, in blocks, to a bucketed table and are never shuffled. At each level, a block sends the
hashes of its distinct candidates to the hash ranges that count them, and the responses list the duplicates. Even a
very frequent passage therefore costs one entry per block. Hashes are packed into one row per block and range.

With very many ranges, these rows would be nearly empty, so each block sends its requests to a few relays instead.
A relay handles a subset of the ranges for a subset of the blocks: it merges their requests and queries the ranges as
if it were a single block.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from affinity.llm import arrays
from affinity.llm.corpus import MAX_DOC_ID, text_or_empty
from affinity.plans.limits import Limit
from affinity.plans.skew import task_count
from affinity.plans.stored import Table, store
from affinity.plans.workspace import new_table_path, tidy

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

# Bytes of text per hash range. At six bytes per word, this keeps a range under three million entries.
_RANGE_BYTES = 2**24

_BLOCKS_PER_TASK = 8

# Maximum number of hash ranges a block sends to without relays. At this limit, a row holds about 40 keys.
DIRECT_RANGES = Limit("spark.affinity.directRanges", 2**14)

_RESPONSES_SCHEMA = "block bigint, hash_range bigint, keys binary"
_REQUESTS_SCHEMA = f"{_RESPONSES_SCHEMA}, owners binary"


@dataclass(frozen=True)
class _Level:
    """Settings for one window length. A key's top ``range_bits`` select its hash range, and its low bits are sent.

    Before the last level, 32 low bits are enough, since a hash collision only lets one extra candidate through. A
    relay serves the ranges that differ in their last ``relay_bits``, so it also needs the key's top bits.
    """

    length: int
    range_bits: int
    is_last: bool
    relay_bits: int

    @property
    def sent_type(self) -> type:
        return np.uint64 if self.is_last or self.relay_bits else np.uint32

    @property
    def from_relay(self) -> _Level:
        return replace(self, relay_bits=0)

    def keys(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the key of the window starting at each word."""
        key_mask = (2**64 - 2 ** (64 - self.range_bits)) | int(
            np.iinfo(self.from_relay.sent_type).max
        )
        return arrays.window_hashes(word_hashes, self.length) & np.uint64(key_mask)

    def confirmed(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a mask of the keys that appear in the responses from the hash ranges."""
        low, bounds = arrays.from_binary(responses["keys"], self.sent_type)
        high = responses["hash_range"].to_numpy().astype(np.uint64) << np.uint64(
            64 - self.range_bits
        )
        return pc.is_in(
            keys, pa.array(np.repeat(high, np.diff(bounds)) | low)
        ).to_numpy(zero_copy_only=False)


@tidy
def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` spans.

    A word is removed, with its trailing whitespace, if it is in a sequence of ``window`` words that also occurs in a
    document with a smaller id. Windows are matched against the original input, not the remaining text, and compared
    by a 64-bit hash. ``removed`` holds ``(start, end)`` as 0-based, end-exclusive word offsets. Window lengths double
    from ``first_length``; neither it nor ``block_bytes``, the amount of text a task holds at once, affects the result.

    Null text is treated as empty, and a null id as the largest id. Rows with the same id are never deduplicated
    against each other, nor is a document against itself. Other columns are ignored.
    """
    blocks, range_bits = _store_blocks(docs, block_bytes)
    *_, (level, responses) = _levels(blocks, range_bits, first_length, window)
    last_level = replace(level, length=window, is_last=True)
    return _cogroup_by_block(blocks, responses.df).applyInArrow(
        lambda block, block_responses: _remove_duplicate_spans(
            block, block_responses, last_level
        ),
        _RESULT_SCHEMA,
    )


@tidy
def repeated_lengths(
    docs: DataFrame, first_length: int = 4, block_bytes: int = 4 * 2**20
) -> list[int]:
    """Return the window lengths that have duplicates, doubling from ``first_length`` until no candidates remain.

    The longest duplicate passage in the corpus is shorter than twice the last length, which helps choose a ``window``.
    """
    levels = _levels(*_store_blocks(docs, block_bytes), first_length, math.inf)
    return [level.length for level, responses in levels if responses.rows]


def _levels(
    blocks: DataFrame, range_bits: int, length: int, window: float
) -> Iterator[tuple[_Level, Table]]:
    """Yield each level and its responses, doubling ``length`` until there are no responses or ``window`` is reached."""
    if min(length, window) < 1:
        raise ValueError("window and first_length must be at least 1")
    responses = Table(
        blocks.sparkSession.range(0).selectExpr(
            "id AS block", "id AS hash_range", "X'' AS keys"
        ),
        0,
    )
    level = None
    relay_bits = (
        range_bits // 2 if 2**range_bits > DIRECT_RANGES.of(blocks.sparkSession) else 0
    )
    while level is None or (responses.rows and not level.is_last):
        prev_level = level
        level = _Level(min(length, window), range_bits, length >= window, relay_bits)
        responses = _count_level(blocks, responses.df, prev_level, level)
        yield level, responses
        length *= 2


def _store_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Write a ``(doc_id, text, block)`` table and return it with its ``range_bits``.

    The table is bucketed by block so that responses can be cogrouped with it without shuffling the text.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + arrays.lengths_to_bounds(
                pc.binary_length(batch["text"]).to_numpy() + arrays.ROW_BYTES
            )
            bytes_seen = offsets[-1]
            yield batch.append_column(
                "block", pa.array(first_block + offsets[:-1] // block_bytes)
            )

    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    text_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        max_buckets,
        task_count(spark, text_bytes, block_bytes, _BLOCKS_PER_TASK * block_bytes),
    )

    table_name = f"affinity_blocks_{uuid.uuid4().hex}"
    writer = texts.mapInArrow(
        assign_block_ids, "doc_id bigint, text string, block bigint"
    ).write.bucketBy(num_buckets, "block")
    writer.saveAsTable(
        table_name, "parquet", path=new_table_path(spark), compression="zstd"
    )
    blocks = spark.table(table_name)
    # The DataFrame is already resolved against the catalog, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return blocks, max(
        1,
        math.ceil(math.log2(task_count(spark, text_bytes, block_bytes, _RANGE_BYTES))),
    )


def _cogroup_by_block(blocks: DataFrame, responses: DataFrame) -> PandasCogroupedOps:
    return blocks.groupBy("block").cogroup(responses.groupBy("block"))


def _count_level(
    blocks: DataFrame,
    prev_responses: DataFrame,
    prev_level: _Level | None,
    level: _Level,
) -> Table:
    """Compute one level's ``(block, hash_range, keys)`` responses from those of the previous level."""
    block_requests = _cogroup_by_block(blocks, prev_responses).applyInArrow(
        lambda block, responses: _ask(block, responses, prev_level, level),
        _REQUESTS_SCHEMA,
    )

    def process_requests(requests: DataFrame) -> DataFrame:
        return requests.groupBy("hash_range").applyInArrow(
            lambda rows: _build_responses(rows, level.from_relay), _RESPONSES_SCHEMA
        )

    if not level.relay_bits:
        return store(process_requests(block_requests))
    relay_expr = f"hash_range + pmod(xxhash64(block), {2**level.relay_bits}) AS relay"
    relays = block_requests.selectExpr("*", relay_expr).groupBy("relay")
    range_responses = process_requests(
        relays.applyInArrow(lambda rows: _relay_requests(rows, level), _REQUESTS_SCHEMA)
    ).groupBy("block")
    return store(
        relays.cogroup(range_responses).applyInArrow(
            lambda rows, responses: _build_responses(rows, level, responses),
            _RESPONSES_SCHEMA,
        )
    )


def _ask(
    block: pa.Table, prev_responses: pa.Table, prev_level: _Level | None, level: _Level
) -> pa.Table:
    """Build the requests for a block's candidate windows."""
    words = arrays.WordBatch.of(block["text"])
    hashes = words.hashes()
    starts = arrays.window_starts(words.bounds, level.length)
    if prev_level:
        is_duplicate = prev_level.confirmed(prev_level.keys(hashes), prev_responses)
        starts = starts[
            is_duplicate[starts]
            & is_duplicate[starts + level.length - prev_level.length]
        ]
    owners = (
        _word_doc_ids(block, words)[starts] if level.is_last else np.zeros(0, np.int64)
    )
    return _build_requests(block["block"][0], level.keys(hashes)[starts], owners, level)


def _relay_requests(requests: pa.Table, level: _Level) -> pa.Table:
    keys, _ = arrays.from_binary(requests["keys"], level.sent_type)
    owners, _ = arrays.from_binary(requests["owners"], np.int64)
    return _build_requests(requests["relay"][0], keys, owners, level.from_relay)


def _build_requests(
    sender: pa.Scalar, keys: np.ndarray, owners: np.ndarray, level: _Level
) -> pa.Table:
    """Pack keys by hash range. Each key is sent at most twice, or at the last level once with its smallest owner id."""
    if level.is_last:
        keys, _, owners = _min_owner_per_key(keys, owners)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
    else:
        keys = np.sort(keys)
        keys = np.concatenate((keys[:2], keys[2:][keys[2:] != keys[:-2]]))

    hash_range = (keys >> np.uint64(64 - level.range_bits)).astype(np.int64) & -(
        2**level.relay_bits
    )
    bounds = np.append(np.flatnonzero(arrays.run_start_mask(hash_range)), len(keys))
    return pa.table(
        {
            "block": pa.repeat(sender, len(bounds) - 1),
            "hash_range": hash_range[bounds[:-1]],
            "keys": arrays.to_binary(keys.astype(level.sent_type), bounds),
            "owners": arrays.to_binary(owners, np.minimum(bounds, len(owners))),
        }
    )


def _build_responses(
    requests: pa.Table, level: _Level, range_responses: pa.Table | None = None
) -> pa.Table:
    """Return each block's duplicate keys, or at the last level its keys that have a smaller owner id elsewhere.

    A relay combines ``range_responses`` with the duplicates it finds among its own blocks.
    """
    keys, bounds = arrays.from_binary(requests["keys"], level.sent_type)
    if level.is_last:
        owners, _ = arrays.from_binary(requests["owners"], np.int64)
        _, key_indices, min_owners = _min_owner_per_key(keys, owners)
        is_duplicate = min_owners[key_indices] < owners
    else:
        sorted_keys = np.sort(keys)
        is_duplicate = pc.is_in(
            keys, pa.array(sorted_keys[~arrays.run_start_mask(sorted_keys)])
        ).to_numpy(zero_copy_only=False)
    if range_responses is not None:
        is_duplicate = is_duplicate | level.from_relay.confirmed(keys, range_responses)
    counts = arrays.row_sums(is_duplicate, bounds)
    duplicate_keys = arrays.to_binary(
        keys[is_duplicate], arrays.lengths_to_bounds(counts)
    )
    return (
        requests.select(["block", "hash_range"])
        .append_column("keys", duplicate_keys)
        .filter(counts > 0)
    )


def _remove_duplicate_spans(
    block: pa.Table, responses: pa.Table, level: _Level
) -> pa.Table:
    words = arrays.WordBatch.of(block["text"])
    starts = arrays.window_starts(words.bounds, level.length)
    keys = level.keys(words.hashes())[starts]
    owners = _word_doc_ids(block, words)[starts]
    _, key_indices, min_owners = _min_owner_per_key(keys, owners)
    is_duplicate = (min_owners[key_indices] < owners) | level.confirmed(keys, responses)
    removed = arrays.window_coverage_mask(
        starts[is_duplicate], level.length, len(words.starts)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": _drop_words(block["text"], words, removed),
            "n_words": np.diff(words.bounds),
            "n_removed": arrays.row_sums(removed, words.bounds),
            "removed": _runs(removed, words.bounds),
        }
    )


def _word_doc_ids(block: pa.Table, words: arrays.WordBatch) -> np.ndarray:
    """Return the document id of each word."""
    return np.repeat(
        block["doc_id"].fill_null(MAX_DOC_ID).to_numpy(), np.diff(words.bounds)
    )


def _min_owner_per_key(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each input key's index into them, and the smallest owner id of each distinct key."""
    distinct_keys, key_indices = arrays.dictionary_encode(keys)
    min_owners = np.full(len(distinct_keys), MAX_DOC_ID)
    np.minimum.at(min_owners, key_indices, owners)
    return distinct_keys.to_numpy(), key_indices, min_owners


def _drop_words(
    texts: pa.ChunkedArray, words: arrays.WordBatch, removed: np.ndarray
) -> pa.Array:
    data, bounds = arrays.from_binary(texts)
    text_ends = np.repeat(bounds[1:], np.diff(words.bounds))
    ends = np.minimum(np.append(words.starts[1:], len(data)), text_ends)
    deltas = np.zeros(len(data) + 1, np.int8)
    deltas[words.starts[removed]] += 1
    deltas[ends[removed]] -= 1
    bytes_removed = arrays.row_sums((ends - words.starts) * removed, words.bounds)
    remaining_data = data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
    return arrays.to_binary(
        remaining_data, bounds - arrays.lengths_to_bounds(bytes_removed)
    ).view(pa.string())


def _runs(mask: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the ``(start, end)`` offsets of each run of true values, per row."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    run_bounds = np.searchsorted(starts, bounds)
    row_offsets = bounds[arrays.row_indices(run_bounds)]
    return arrays.to_lists(
        arrays.to_struct(start=starts - row_offsets, end=ends - row_offsets), run_bounds
    )
