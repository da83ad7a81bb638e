"""NumPy helpers that operators use to process batches of text within a task.

Variable-length rows are stored as a flat array plus offsets (``bounds``): row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text processed at once. Limits a task's memory use and keeps its arrays near the size of a CPU cache.
SLICE_BYTES = 2**20

# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
ROW_BYTES = 16

# Lookup table of the byte values that belong to a word: everything except ASCII whitespace.
IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive rows to their bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Recent versions of ``np.unique`` hash first, which is many times slower."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by a window of ``length`` at any of the ``starts``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + length, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def find_sorted_indices(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in the distinct ``sorted_keys``, or -1 if it is not found."""
    indices = np.searchsorted(sorted_keys, values)
    return np.where(
        (indices < len(sorted_keys)) & (np.pad(sorted_keys, (0, 1))[indices] == values),
        indices,
        -1,
    )


def count_distinct_cells(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and count of each distinct cell, excluding column 0."""
    cells, counts = np.unique((rows * width + columns)[columns > 0], return_counts=True)
    return *np.divmod(cells, width), counts


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build one binary value per row without copying. Spark transfers these much faster than numeric arrays."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a binary or string array, which must not contain nulls."""
    rows = rows.cast(pa.large_binary())
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    if not len(rows):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_lists(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a numeric list array, which must not contain nulls."""
    return pc.list_flatten(rows).to_numpy(), lengths_to_bounds(
        pc.list_value_length(rows).to_numpy()
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given field arrays."""
    return pa.record_batch(fields).to_struct_array()


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` bytes of text, without splitting any text.

    Unused memory is then released to the OS, because workers outlive their tasks and would each retain their peak.
    """
    starts = lengths_to_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )[:-1]
    yield from (
        slice(*span)
        for span in pairwise(
            [*np.flatnonzero(run_start_mask(starts // slice_bytes)), len(texts)]
        )
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function that returns one result per text as an Arrow UDF. It receives slices with nulls as empty strings.

    The UDF is marked nondeterministic only to stop the optimizer from duplicating it into filters.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows].fill_null("")) for rows in slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


@dataclass(frozen=True)
class WordBatch:
    """A tokenized batch of texts: each word's bytes (``values``) and offset (``starts``), and per-text ``bounds``."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: np.ndarray = IS_NON_WHITESPACE
    ) -> WordBatch:
        """Tokenize texts, treating every byte not set in the ``word_bytes`` mask as a delimiter."""
        data, text_bounds = from_binary(texts)
        in_word = word_bytes.take(data)
        prev_in_word = np.concatenate(([False], in_word))
        prev_in_word[text_bounds] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        starts = np.flatnonzero(is_word_start)
        word_data = data[in_word]
        values = to_binary(
            word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
        )
        return cls(values, starts, np.searchsorted(starts, text_bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = dictionary_encode(self.values)
        words = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            indices
        ]


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of all windows of ``length`` elements that fit within a row."""
    row_ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(length, length + len(row_ends)) <= row_ends)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``length`` words, combining the hashes of two shorter windows."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = (hashes[:-step] * _ODD_MULTIPLIER + hashes[step:]) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        current_length += step
    return hashes
