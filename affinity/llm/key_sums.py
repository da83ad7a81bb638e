"""Count 64-bit keys (words, byte contexts) across all texts, and sum per-key values for each text.

The value table grows with the corpus and cannot be broadcast, but a bounded set of frequent keys accounts for nearly
all occurrences. Those keys are resolved with a map-side lookup. Only the remaining rare keys are shuffled and joined,
so the sums are exact and hot keys never reach a join.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from affinity.llm import arrays
from affinity.llm.corpus import text_or_empty
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

# Maps a batch of texts to their signed 64-bit keys and the per-text bounds into those keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SLICE_BYTES = 2 * 2**20

# A task merges and flushes its buffered counts once they exceed this many entries.
_MAX_PENDING_COUNTS = 1_500_000


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> Table:
    """Return ``(key, n)`` counts across all texts. ``stats["total"]`` is the sum of all counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in arrays.slices(batch["text"], _SLICE_BYTES)
        )
        return partial_counts(extract_keys(texts)[0] for texts in text_batches)

    counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "key bigint, n bigint"
    )
    return store(
        counts_df.groupBy("key").agg(F.sum("n").alias("n")), total="coalesce(sum(n), 0)"
    )


def partial_counts(key_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial ``(key, n)`` counts. Counts are flushed to bound memory, so a key may repeat."""
    pending = []
    for key_batch in key_batches:
        keys, indices = arrays.dictionary_encode(key_batch)
        pending.append((keys.to_numpy(), np.bincount(indices)))
        if sum(len(keys) for keys, _ in pending) > _MAX_PENDING_COUNTS:
            yield _merge_counts(pending)
            pending = []
    if pending:
        yield _merge_counts(pending)


def most_frequent(counts: Table, limit: int) -> Table:
    """Filter ``count_keys`` output by the lowest power-of-two count threshold that leaves at most ``limit`` rows."""
    if counts.rows <= limit:
        return counts
    log2_bucket = floor(log2("n"))
    num_selected = 0
    for bucket, num_keys in sorted(
        counts.df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if num_selected + num_keys > limit:
            return Table(counts.df.where(log2_bucket > bucket), num_selected)
        num_selected += num_keys
    return Table(counts.df, num_selected)


def sum_frequent_keys(
    text: Column | str, extract_keys: KeyExtractor, frequent_df: DataFrame
) -> Column:
    """Sum the values of a text's keys using a small broadcast ``(key, value)`` lookup table.

    Return a struct of the key count (``keys``), the match count (``found``), the sum of matched values (``total``) and
    the unmatched keys (``rest``).
    """
    lookup_table = frequent_df.select("key", "value").toArrow().sort_by("key")
    broadcast_lookup = frequent_df.sparkSession.sparkContext.broadcast(
        (lookup_table["key"].to_numpy(), lookup_table["value"].to_numpy())
    )

    def sum_batch(texts: pa.Array) -> pa.Array:
        keys, bounds = extract_keys(texts)
        unique_keys, indices = arrays.dictionary_encode(keys)
        values = _lookup_or_nan(unique_keys.to_numpy(), *broadcast_lookup.value)[
            indices
        ]
        unmatched_indices = np.flatnonzero(np.isnan(values))
        values[unmatched_indices] = 0
        unmatched_bounds = np.searchsorted(unmatched_indices, bounds)
        counts = np.diff(bounds)
        totals = np.zeros(len(texts))
        totals[counts > 0] = np.add.reduceat(values, bounds[:-1][counts > 0])
        unmatched_keys = arrays.to_lists(keys[unmatched_indices], unmatched_bounds)
        return arrays.to_struct(
            keys=counts,
            found=counts - np.diff(unmatched_bounds),
            total=totals,
            rest=unmatched_keys,
        )

    return arrays.make_text_udf(
        sum_batch, "keys long, found long, total double, rest array<long>", _SLICE_BYTES
    )(text)


def sum_remaining_keys(remaining_df: DataFrame, values: Table) -> DataFrame:
    """Join ``(row, key)`` rows to a ``(key, value)`` table of any size and aggregate to ``(row, found, total)``."""
    matched_df = skew_join(remaining_df, values.select("key", "value"), ["key"])
    return matched_df.groupBy("row").agg(
        count("*").alias("found"), F.sum("value").alias("total")
    )


def _merge_counts(partials: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*partials))
    unique_keys, indices = arrays.dictionary_encode(keys)
    return pa.record_batch(
        {"key": unique_keys, "n": np.bincount(indices, counts).astype(np.int64)}
    )


def _lookup_or_nan(
    query_keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(query_keys), np.nan)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], np.nan)
