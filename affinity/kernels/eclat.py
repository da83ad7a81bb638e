"""Depth-first itemset mining within one branch, by intersecting basket bitsets (Eclat; Zaki, 2000)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_ROWS_PER_BATCH = 20_000


def search(
    extensions: list[tuple[object, int]], min_support: int, prefix: tuple = ()
) -> Iterator[tuple[tuple, int]]:
    """Yield ``(items, support)`` for each union of two frequent itemsets that differ only in their last item.

    ``extensions`` pairs each item that is frequent together with ``prefix`` with a bitset of baskets containing both.
    """
    for i, (item, bitset) in enumerate(extensions):
        frequent = []
        for other_item, other_bitset in extensions[i + 1 :]:
            intersection = bitset & other_bitset
            support = intersection.bit_count()
            yield (*prefix, item, other_item), support
            if support >= min_support:
                frequent.append((other_item, intersection))
        if len(frequent) > 1:
            yield from search(frequent, min_support, (*prefix, item))


def mine_branches(
    batches: Iterator[pa.RecordBatch], keep_infrequent: bool
) -> Iterator[pa.RecordBatch]:
    """Run ``search`` on each row's ``extensions``, replacing that column with each result's ``tail`` and ``support``."""
    for batch in batches:
        results = _search_rows(batch, keep_infrequent)
        passthrough = batch.drop_columns("extensions")
        tail_type = pa.list_(batch["extensions"].type.value_type["id"].type)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            row_indices, tails, supports = zip(*chunk)
            with_tails = passthrough.take(list(row_indices)).append_column(
                "tail", pa.array(tails, tail_type)
            )
            yield with_tails.append_column("support", pa.array(supports, pa.int64()))


def _search_rows(
    batch: pa.RecordBatch, keep_infrequent: bool
) -> Iterator[tuple[int, tuple, int]]:
    flattened = batch["extensions"].flatten()
    extensions = zip(
        flattened.field("id").to_pylist(), _build_bitsets(batch["extensions"])
    )
    branches = zip(
        batch["extensions"].value_lengths().to_pylist(),
        batch["min_support"].to_pylist(),
    )
    for row_idx, (count, min_support) in enumerate(branches):
        by_support = sorted(
            islice(extensions, count),
            key=lambda extension: (extension[1].bit_count(), extension[0]),
        )
        for tail, support in search(by_support, min_support):
            if keep_infrequent or support >= min_support:
                yield row_idx, tail, support


def _build_bitsets(branches: pa.Array) -> Iterator[int]:
    """Encode each extension's baskets as an integer bitset. Baskets are indexed per branch to keep bitsets small."""
    lists = branches.flatten().field("baskets")
    branch = branches.value_parent_indices().to_numpy()
    extension = lists.value_parent_indices().to_numpy()
    basket = lists.flatten().dictionary_encode().indices.to_numpy()
    unique_keys, bit_idx = np.unique(
        branch[extension] * len(basket) + basket, return_inverse=True
    )
    sizes = np.bincount(unique_keys // len(basket))
    bit_idx -= (sizes.cumsum() - sizes)[branch[extension]]

    widths = (sizes[branch] + 7) // 8
    starts = widths.cumsum() - widths
    packed = np.zeros(widths.sum(), np.uint8)
    np.add.at(
        packed, starts[extension] + bit_idx // 8, (1 << bit_idx % 8).astype(np.uint8)
    )
    return (
        int.from_bytes(packed.data[start : start + width], "little")
        for start, width in zip(starts, widths)
    )
