"""Helpers for processing a task's edges as NumPy arrays, with vertices indexed in id order."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def read_task_table(batches: Iterable[pa.RecordBatch]) -> pa.Table | None:
    """Combine a task's batches into one table, or return ``None`` if there are no rows."""
    batches = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def number_vertices(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids, and each edge's ``src`` and ``dst`` as indices into them."""
    ids = pc.unique(pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)).sort()
    return ids, find_indices(edges["src"], ids), find_indices(edges["dst"], ids)


def find_indices(values: pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    """Return the index of each value in ``ids``, dropping values that are not found."""
    return pc.index_in(values, ids).drop_null().to_numpy().astype(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices, which have the shape of the input."""
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, inverse.reshape(values.shape)


def label_components(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the lowest vertex in its connected component, using hooking and pointer jumping."""
    label = np.arange(num_vertices)
    while ((src_label := label[src]) != (dst_label := label[dst])).any():
        np.minimum.at(
            label, np.maximum(src_label, dst_label), np.minimum(src_label, dst_label)
        )
        while ((grandparent := label[label]) != label).any():
            label = grandparent
    return label


def spanning_forest(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``label_components`` labels and the hooking edges, which form a spanning tree of each component."""
    label = np.arange(num_vertices)
    hook_edge = np.full(num_vertices, -1)
    edges = np.arange(len(src))
    while len(edges := edges[label[src[edges]] != label[dst[edges]]]):
        src_label = label[src[edges]]
        dst_label = label[dst[edges]]
        higher = np.maximum(src_label, dst_label)
        lower = np.minimum(src_label, dst_label)
        np.minimum.at(label, higher, lower)
        is_selected = label[higher] == lower
        hook_edge[higher[is_selected]] = edges[is_selected]
        while ((grandparent := label[label]) != label).any():
            label = grandparent
    return label, hook_edge[hook_edge >= 0]


def pieces_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(vertex, label)`` for a task's edges, where the label is the smallest id in the vertex's component."""
    if edges := read_task_table(batches):
        ids, src, dst = number_vertices(edges)
        yield pa.record_batch(
            {"vertex": ids, "label": ids.take(label_components(len(ids), src, dst))}
        )
