"""Vectorised computation of the biconnected components (blocks) of a task's edges (Tarjan and Vishkin, 1985).

Edges are passed as ``endpoints``, a two-row array. Each endpoint's weight is the number of vertices it represents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from affinity.kernels.subgraph import (
    label_components,
    number_vertices,
    factorize,
    spanning_forest,
    read_task_table,
)


def find_biconnected_components(
    endpoints: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's block, labelled by one of the block's vertices, and its endpoint weights within that block.

    A vertex's weight within a block is its own weight plus that of all vertices the block can reach only through it.
    """
    vertices, endpoints = factorize(endpoints)
    n, (src, dst) = len(vertices), endpoints
    vertex_weight = np.zeros(n)
    vertex_weight[endpoints] = weights
    root, tree_edges = spanning_forest(n, src, dst)
    parent, t_in, t_out = _euler_tour(root, src[tree_edges], dst[tree_edges])
    children = np.flatnonzero(t_in >= 0)

    # Find the lowest and highest entry times adjacent to each subtree. An edge to its own parent is not an escape.
    bounds = np.zeros((2, 2 * len(tree_edges) + 1), np.int64)
    bounds[0], bounds[1] = len(bounds[0]), 1
    for vertex_vals, neighbour_vals in (t_in[endpoints], t_in[endpoints[::-1]]):
        np.minimum.at(bounds[0], vertex_vals, neighbour_vals)
        np.minimum.at(bounds[1], vertex_vals, -neighbour_vals)
    low, high = _range_minima(bounds, t_in[children], t_out[children]) * [[1], [-1]]
    escaping = children[
        (low < t_in[parent[children]]) | (high > t_out[parent[children]])
    ]

    # Each vertex represents the tree edge to its parent. Two tree edges share a block if a cycle contains both.
    earlier, later = np.where(t_in[src] < t_in[dst], endpoints, endpoints[::-1])
    is_cross_edge = t_in[later] > t_out[earlier]
    labels = label_components(
        n,
        np.r_[earlier[is_cross_edge], escaping],
        np.r_[later[is_cross_edge], parent[escaping]],
    )

    prefix_sum = np.cumsum(
        np.bincount(t_in[children] + 1, vertex_weight[children], len(bounds[0]))
    )
    subtree_sum = prefix_sum[t_out[children]] - prefix_sum[t_in[children]]
    shared = labels[children] == labels[parent[children]]
    vertex_vals = np.bincount(children, subtree_sum, n) - np.bincount(
        parent[children[shared]], subtree_sum[shared], n
    )
    block = labels[later]
    block_root_weight = (
        np.bincount(root, vertex_weight)[root[block]]
        - np.bincount(labels, vertex_vals)[block]
    )
    return vertices[block], np.where(
        labels[endpoints] == block, vertex_vals[endpoints], block_root_weight
    )


def _euler_tour(
    root: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vertex's parent and its entry and exit times in an Euler tour of the forest."""
    tails, heads = np.r_[src, dst], np.r_[dst, src]
    n_arcs = len(tails)
    by_tail = np.argsort(tails, kind="stable")
    degree = np.bincount(tails, minlength=len(root))
    reverse = np.roll(np.arange(n_arcs), len(src))
    position = np.empty(n_arcs, np.int64)
    end = degree.cumsum()[heads]
    position[by_tail] = np.arange(n_arcs)
    is_last = position[reverse] + 1 == end
    successor = by_tail[np.where(is_last, end - degree[heads], position[reverse] + 1)]

    # List ranking by pointer jumping: count the arcs after each arc, doubling the jump distance on each iteration.
    successor = np.r_[
        np.where(is_last & (root[heads] == heads), n_arcs, successor), n_arcs
    ]
    remaining = np.r_[np.ones(n_arcs, np.int64), 0]
    while successor.min() < n_arcs:
        remaining = remaining + remaining[successor]
        successor = successor[successor]
    rank = np.bincount(root[tails]).cumsum()[root[tails]] - remaining[:-1]

    down = rank < rank[reverse]
    parent = np.arange(len(root))
    t_in = np.full(len(root), -1)
    t_out = np.full(len(root), n_arcs)
    parent[heads[down]], t_in[heads[down]], t_out[heads[down]] = (
        tails[down],
        rank[down],
        rank[reverse[down]],
    )
    return parent, t_in, t_out


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each row's minimum over each non-empty range, using two overlapping power-of-two ranges (sparse table)."""
    minima = np.empty((len(values), len(starts)), values.dtype)
    lengths = ends - starts
    width = 1
    while width <= lengths.max(initial=0):
        queries = np.flatnonzero(lengths // width == 1)
        minima[:, queries] = np.minimum(
            values[:, starts[queries]], values[:, ends[queries] - width]
        )
        values = np.minimum(values[:, :-width], values[:, width:])
        width = 2 * width
    return minima


def blocks_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``block``, ``src_weight`` and ``dst_weight`` columns to the edges of complete connected components."""
    if edges := read_task_table(batches):
        ids, src, dst = number_vertices(edges)
        block, weights = find_biconnected_components(
            np.array([src, dst]), np.ones((2, len(edges)))
        )
        new_columns = dict(
            zip(
                ("block", "src_weight", "dst_weight"),
                (ids.take(block), *weights.astype(np.int64)),
            )
        )
        yield from pa.table(
            dict(zip(edges.column_names, edges.columns)) | new_columns
        ).to_batches()
