"""Exact edge betweenness of weighted blocks, using graph reduction to minimize searches (Sarıyüce et al., 2013).

Each block (biconnected component) gets its own copy of a cut vertex, so searches stay within the block. Bridges,
including all edges that degree-1 pruning would remove, need no search. Twins (vertices with equal weight and the same
neighbors) are merged into one vertex with a multiplicity, which is used as a source once and traversed once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.kernels.blocks import find_biconnected_components
from affinity.kernels.brandes import BrandesGraph
from affinity.kernels.subgraph import number_vertices, factorize

# Batch size for computing per-edge results and decoding dictionary-encoded ids.
_EDGES_PER_BATCH = 10_000


class Reduced:
    """The reduced graph that is searched in place of the blocks returned by ``find_biconnected_components``."""

    def __init__(self, ends: np.ndarray, block: np.ndarray, weights: np.ndarray):
        vertices, ends = factorize(_renumber_by_part(ends, block))
        weight = np.zeros(len(vertices))
        degree = np.bincount(ends.ravel())
        weight[ends] = weights
        reps, twin = factorize(_find_twin_representatives(ends, weight))
        self._vertices = ends
        self._twin = twin
        self._weights = weights
        copies = np.bincount(twin)
        weight = weight[reps]
        degree = degree[reps]
        ends = np.sort(twin[ends], axis=0)

        # An edge between twins, like a bridge, only carries paths between its own weighted endpoints. Paths between
        # non-adjacent twins are split evenly across their neighbors.
        is_twin_edge = ends[0] == ends[1]
        twin_credit = (copies - 1) * weight**2 / degree
        twin_credit[ends[0, is_twin_edge]] = 0
        self._copies = copies
        self._to_twins = twin_credit / weight
        self._searched = ~is_twin_edge & (degree[ends[0]] > 1)
        self._known = np.where(
            self._searched, twin_credit[ends].sum(axis=0), weights.prod(axis=0)
        )

        self._ends = ends[:, self._searched]
        edge_keys, self._link = factorize(self._ends[0] * len(reps) + self._ends[1])
        self._parallel = copies[self._ends].prod(axis=0)
        self._graph = BrandesGraph(
            len(reps), *np.divmod(edge_keys, max(1, len(reps))), copies, copies * weight
        )
        self.roots = np.flatnonzero(self._graph.degree)

    @property
    def work(self) -> float:
        """The total number of arcs that the searches will traverse."""
        return self._graph.work(self.roots)

    def scores(
        self, shard: np.ndarray | int = 0, num_shards: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return each edge's betweenness, or one shard's partial sum of it. Both arguments may vary by block."""
        flows = self._graph.credits(
            self._share_of(self.roots, self._graph.slot[self.roots], shard, num_shards)
        )
        scores = self._known * (shard == 0)
        scores[self._searched] += (flows.sum(axis=0) / 2)[self._link] / self._parallel
        return scores

    def origins(self, root_counts: np.ndarray) -> np.ndarray:
        """Return the subset of ``roots`` that ``loads`` searches from."""
        return self.roots[self._behind_classes(root_counts)[self.roots] > 0]

    def loads(
        self,
        root_counts: np.ndarray,
        shard: np.ndarray | int = 0,
        num_shards: np.ndarray | int = 1,
    ) -> np.ndarray:
        """Return three rows: each edge's forward credit, backward credit and sum of squared per-root contributions.

        ``root_counts`` is the number of selected roots that each endpoint represents. Sharding works as in ``scores``.
        """
        class_counts = self._behind_classes(root_counts)
        sources = self.origins(root_counts)
        assigned = self._share_of(sources, self._ranks(sources), shard, num_shards)
        counts = np.zeros(len(class_counts))
        counts[assigned] = class_counts[assigned]
        arc_loads = self._graph.loads(counts)
        loads = np.empty((3, len(self._searched)))
        offset = 0
        is_first_shard = np.broadcast_to(shard == 0, self._searched.shape)
        for start in range(0, len(self._searched), _EDGES_PER_BATCH):
            batch = slice(start, start + _EDGES_PER_BATCH)
            links = self._link[
                offset : offset + np.count_nonzero(self._searched[batch])
            ]
            loads[:, batch] = self._edge_loads(
                batch,
                arc_loads[:, :, links],
                counts,
                root_counts[:, batch],
                is_first_shard[batch],
            )
            offset += len(links)
        return loads

    def _edge_loads(
        self,
        batch: slice,
        arc_loads: np.ndarray,
        class_counts: np.ndarray,
        root_counts: np.ndarray,
        is_first_shard: np.ndarray,
    ) -> np.ndarray:
        """Compute ``loads`` for a batch of edges, using the ``arc_loads`` between twin classes for searched edges."""
        tails = self._twin[self._vertices[:, batch]]
        searched = self._searched[batch]
        heads = tails[::-1]
        flows = np.zeros((3, *tails.shape))
        direction = (tails > heads)[:, searched].astype(np.int64)
        flows[:, :, searched] = arc_loads[:, direction, np.arange(arc_loads.shape[2])]
        transit_flow, squares, source_flow = flows

        # The shard that searches from a class also counts the paths between its twins. Shard 0 covers unsearched edges.
        tail_roots = root_counts * np.where(
            searched, class_counts[tails] > 0, is_first_shard
        )
        direct = np.where(
            searched,
            source_flow / self._copies[heads] + self._to_twins[tails],
            self._weights[::-1, batch],
        )
        twin_roots = np.maximum(class_counts[heads] - root_counts[::-1], 0)
        last_hop = (self._to_twins / np.maximum(self._copies - 1, 1))[heads]
        multiplicity = self._copies[tails].prod(axis=0, dtype=float)
        credits = (
            transit_flow / multiplicity + tail_roots * direct + twin_roots * last_hop
        )
        return np.vstack(
            [
                credits,
                (
                    squares / multiplicity**2
                    + tail_roots * direct**2
                    + twin_roots * last_hop**2
                ).sum(axis=0),
            ]
        )

    def _behind_classes(self, root_counts: np.ndarray) -> np.ndarray:
        per_vertex = np.zeros(len(self._twin))
        per_vertex[self._vertices] = root_counts
        return np.bincount(self._twin, per_vertex)

    def _ranks(self, roots: np.ndarray) -> np.ndarray:
        """Rank the sorted ``roots`` within each block. Relies on a block's vertices being numbered consecutively."""
        components = self._graph.piece[roots]
        return np.arange(len(roots)) - np.searchsorted(components, components)

    def _share_of(
        self,
        roots: np.ndarray,
        ranks: np.ndarray,
        shard: np.ndarray | int,
        num_shards: np.ndarray | int,
    ) -> np.ndarray:
        """Select this shard's roots round-robin by ``ranks``, which must not depend on the task's other blocks."""
        sharding = np.ones((2, len(self._graph.degree)), np.int64)
        for row, values in zip(sharding, (shard, num_shards)):
            row[self._ends] = np.broadcast_to(values, self._searched.shape)[
                self._searched
            ]
        shard_ids, shard_counts = sharding[:, roots]
        return roots[ranks % shard_counts == shard_ids]


def _renumber_by_part(ends: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Renumber endpoints so that parts have disjoint vertex ids, preserving the order within each part."""
    return part.astype(np.int64) * (ends.max(initial=0) + 1) + ends


def _find_twin_representatives(ends: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Map each vertex to the first vertex with the same weight and the same open or closed neighborhood.

    Neighborhoods are compared by 128-bit fingerprints, computed by summing a random value per member.
    """
    num_vertices = len(weight)
    hashes = np.random.default_rng(0).integers(
        2**64, size=(2, num_vertices + 1), dtype=np.uint64
    )
    sums = weight.astype(np.uint64) * (hashes[:, -1:] | np.uint64(1))
    for sum_row, hash_row in zip(sums, hashes):
        np.add.at(sum_row, ends.ravel(), hash_row[ends[::-1].ravel()])
    twin = np.arange(num_vertices)
    for fingerprint, checksum in (sums, sums + hashes[:, :-1]):
        _, first_indices, inverse = np.unique(
            fingerprint, return_index=True, return_inverse=True
        )
        np.minimum(
            twin,
            first_indices[inverse],
            out=twin,
            where=checksum[first_indices[inverse]] == checksum,
        )
    return twin


def scores_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(src, dst, component, betweenness)`` for one shard (``share``) of each weighted, connected ``block``.

    Each input block is first split into biconnected components, so it may be a whole connected component.
    """
    if edges := _read_task_edges(
        batches, "src_weight", "dst_weight", "share", "shares"
    ):
        weights, sharding = np.split(edges.figures, 2)
        yield from edges.named(
            betweenness=Reduced(
                edges.ends, *find_biconnected_components(edges.ends, weights)
            ).scores(*sharding)
        )


def loads_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``scores_in_task``, but yield ``Reduced.loads`` for the root counts in ``src_roots`` and ``dst_roots``."""
    if edges := _read_task_edges(
        batches, "src_roots", "dst_roots", "src_weight", "dst_weight", "share", "shares"
    ):
        roots, weights, sharding = np.split(edges.figures, 3)
        root_counts = find_biconnected_components(edges.ends, roots)[1]
        forward, backward, squares = Reduced(
            edges.ends, *find_biconnected_components(edges.ends, weights)
        ).loads(root_counts, *sharding)
        yield from edges.named(forward=forward, backward=backward, squares=squares)


class _TaskEdges(NamedTuple):
    """A task's edges: dictionary-encoded ids (``names``), ``ends`` numbered by block, and counts (``figures``)."""

    names: pa.Table
    ends: np.ndarray
    figures: np.ndarray

    def named(self, **results: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of decoded ``(src, dst, component)`` rows with the given result columns appended."""
        for start in range(0, len(self.names), _EDGES_PER_BATCH):
            batch = slice(start, start + _EDGES_PER_BATCH)
            ids = {
                name: self.names[name].chunk(0)[batch].dictionary_decode()
                for name in self.names.column_names
            }
            yield pa.record_batch(
                ids | {name: values[batch] for name, values in results.items()}
            )


def _read_task_edges(
    batches: Iterator[pa.RecordBatch], *count_cols: str
) -> _TaskEdges | None:
    """Read a task's edges with dictionary-encoded ids and the given count columns, or return ``None`` if empty."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return None
    table = pa.Table.from_batches(batches)
    ids, *ends = number_vertices(table)
    component, block = (
        table[name].dictionary_encode().combine_chunks()
        for name in ("component", "block")
    )
    src, dst = (
        pa.DictionaryArray.from_arrays(end.astype(np.int32), ids) for end in ends
    )
    encoded_ids = pa.table({"src": src, "dst": dst, "component": component})
    min_dtype = np.min_scalar_type(
        max(pc.max(table[name]).as_py() for name in count_cols)
    )
    counts = np.array(
        [
            table[name].cast(pa.from_numpy_dtype(min_dtype)).to_numpy()
            for name in count_cols
        ]
    )
    del batches, table
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return _TaskEdges(
        encoded_ids, _renumber_by_part(np.array(ends), block.indices.to_numpy()), counts
    )
