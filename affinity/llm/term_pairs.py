"""Gram matrix ``Aᵀ A`` of a sparse passage-term matrix ``A``: each term pair's products, summed over passages.

Its size depends only on the vocabulary, so the corpus is scanned once however often the result is multiplied. Only one
triangle is stored. It is split into square tiles for multiplication, and each tile into stripes for aggregation.
Term ids start at 0. With the most frequent terms first, most products fall in the leading tiles, which each task
buffers in full.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from affinity.llm import arrays

STRIPES_SCHEMA = "stripe long, cells binary, sums binary"

_TILE_TERMS = 1_024
_TILE_CELLS = _TILE_TERMS**2
_STRIPE_CELLS = 2**16

# Each task sums the leading cells in a dense buffer. Products for other cells are flushed at the threshold below.
_MAX_BUFFERED_CELLS = 10 * _TILE_CELLS
_LOOSE_PRODUCTS = 2**21


def partial_stripes(
    parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial sums as ``STRIPES_SCHEMA`` batches.

    Each part holds the ``(passage, term, value)`` arrays of complete passages, in ascending order.
    """
    dense_sums = np.zeros(_MAX_BUFFERED_CELLS)
    overflow = []
    overflow_count = 0
    for cells, products in (
        chunk for part in parts for chunk in _pairwise_products(*part)
    ):
        if cells.max() >= len(dense_sums):
            is_overflow = cells >= len(dense_sums)
            overflow.append((cells[is_overflow], products[is_overflow]))
            cells = cells[~is_overflow]
            products = products[~is_overflow]
            overflow_count = overflow_count + np.count_nonzero(is_overflow)
        np.add.at(dense_sums, cells, products)
        if overflow_count >= _LOOSE_PRODUCTS:
            yield _merge_products(overflow)
            overflow, overflow_count = [], 0
    if overflow:
        yield _merge_products(overflow)
    for start in range(0, len(dense_sums), _TILE_CELLS):
        if len(
            cells := start + np.flatnonzero(dense_sums[start : start + _TILE_CELLS])
        ):
            yield _to_stripes(cells, dense_sums[cells])


def sum_stripes(partial_df: DataFrame) -> DataFrame:
    """Aggregate partial sums into one row per stripe and add its ``tile``. Each group is processed as a stream."""

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_STRIPE_CELLS)
        for chunk in (
            batch[rows] for batch in batches for rows in arrays.slices(batch["sums"])
        ):
            cells, _ = arrays.from_binary(chunk["cells"], np.uint16)
            sums += np.bincount(
                cells, arrays.from_binary(chunk["sums"], np.float32)[0], _STRIPE_CELLS
            )
        nonzero_cells = np.flatnonzero(sums)
        yield _to_stripes(
            chunk["stripe"][0].as_py() * _STRIPE_CELLS + nonzero_cells,
            sums[nonzero_cells],
        )

    summed_df = partial_df.groupBy("stripe").applyInArrow(sum_stripe, STRIPES_SCHEMA)
    return summed_df.selectExpr(
        "*", f"stripe DIV {_TILE_CELLS // _STRIPE_CELLS} AS tile"
    )


def tile_matrix(stripes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's row terms, column terms and values. All tiles and their transposes sum to ``Aᵀ A``."""
    cells, bounds = arrays.from_binary(stripes["cells"], np.uint16)
    cells = (
        np.repeat(stripes["stripe"].to_numpy() * _STRIPE_CELLS, np.diff(bounds)) + cells
    )
    tile = int(cells[0]) // _TILE_CELLS
    tile_row = (math.isqrt(8 * tile + 1) - 1) // 2
    tile_column = tile - tile_row * (tile_row + 1) // 2
    row, column = np.divmod(cells % _TILE_CELLS, _TILE_TERMS) + _TILE_TERMS * np.array(
        [[tile_row], [tile_column]]
    )
    sums = arrays.from_binary(stripes["sums"], np.float32)[0] / (1 + (row == column))
    (row_terms, row), (column_terms, column) = (
        np.unique(terms, return_inverse=True) for terms in (row, column)
    )
    matrix = np.zeros((len(row_terms), len(column_terms)), np.float32)
    matrix[row, column] = sums
    return row_terms, column_terms, matrix


def _pairwise_products(
    passage: np.ndarray, term: np.ndarray, value: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cells and products per position, pairing each term with itself and the earlier terms in its passage."""
    lengths = np.bincount(passage)
    positions = np.arange(len(passage)) - arrays.lengths_to_bounds(lengths)[passage]
    # Sort passages longest first, so that those with a term at a given position are contiguous.
    indices = positions, np.argsort(-lengths, kind="stable").argsort()[passage]
    shape, (block, offset) = (lengths.max(initial=0), len(lengths)), np.divmod(
        term.astype(np.int64), _TILE_TERMS
    )
    row_offsets = np.zeros(shape, np.int64)
    column_offsets = np.zeros(shape, np.int64)
    values = np.zeros(shape)
    row_offsets[indices] = block * (block + 1) // 2 * _TILE_CELLS + offset * _TILE_TERMS
    column_offsets[indices], values[indices] = block * _TILE_CELLS + offset, value
    for position, count in enumerate(np.bincount(positions)):
        cells = row_offsets[position, :count] + column_offsets[: position + 1, :count]
        yield cells.ravel(), (
            values[position, :count] * values[: position + 1, :count]
        ).ravel()


def _merge_products(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    cells, products = map(np.concatenate, zip(*chunks))
    cells, inverse = np.unique(cells, return_inverse=True)
    return _to_stripes(cells, np.bincount(inverse, products))


def _to_stripes(cells: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    stripe, offset = np.divmod(cells, _STRIPE_CELLS)
    bounds = np.append(np.flatnonzero(arrays.run_start_mask(stripe)), len(cells))
    packed = (
        arrays.to_binary(values, bounds)
        for values in (offset.astype(np.uint16), sums.astype(np.float32))
    )
    return pa.record_batch([stripe[bounds[:-1]], *packed], ["stripe", "cells", "sums"])
