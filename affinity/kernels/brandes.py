"""Shortest paths and edge betweenness credits (Brandes, 2001) for batches of roots, within a task's components.

Each root has one array slot per vertex in its connected component, so a BFS level is vectorised across all roots.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from affinity.kernels.subgraph import (
    label_components,
    number_vertices,
    find_indices,
    read_task_table,
)

# Arc traversal budget per BFS batch, which bounds memory use and keeps the slots in the CPU cache.
_ARCS_PER_SWEEP = 500_000


class BfsLevel(NamedTuple):
    """One BFS level across all roots: the traversed ``arcs`` and their parent and child slots."""

    arcs: np.ndarray
    parents: np.ndarray
    children: np.ndarray


class BfsBatch(NamedTuple):
    """The result of a BFS batch: the roots, each root's slot end offset, the path count per slot, and the levels."""

    roots: np.ndarray
    ends: np.ndarray
    paths: np.ndarray
    levels: list[BfsLevel]

    def distances(self) -> np.ndarray:
        """Return each slot's distance from its root."""
        distances = np.zeros(len(self.paths), np.int32)
        for distance, level in enumerate(self.levels, 1):
            distances[level.children] = distance
        return distances


class BrandesGraph:
    """An undirected graph stored as arcs grouped by source vertex.

    ``copies`` is a vertex's multiplicity: each copy is a separate route through it. ``mass`` is its weight as a path
    endpoint.
    """

    def __init__(
        self,
        count: int,
        src: np.ndarray,
        dst: np.ndarray,
        copies: np.ndarray | int = 1,
        mass: np.ndarray | int = 1,
    ):
        self._copies = np.ones(count) * copies
        self._mass = np.ones(count) * mass
        tails, heads = np.r_[src, dst], np.r_[dst, src]
        self._origin = np.argsort(tails, kind="stable")
        self.tails, self.heads = tails[self._origin], heads[self._origin]
        self.degree = np.bincount(tails, minlength=count)
        self._last_arc = self.degree.cumsum()
        self.piece = label_components(count, src, dst)
        sizes = np.bincount(self.piece)
        self._piece_size = sizes[self.piece]
        self._piece_arcs = np.bincount(self.piece, self.degree)[self.piece]
        self._by_piece = np.argsort(self.piece, kind="stable")
        self._piece_end = sizes.cumsum()[self.piece]
        self.slot = np.argsort(self._by_piece) - (self._piece_end - self._piece_size)
        self._slot_step = self.slot[self.heads] - self.slot[self.tails]

    def work(self, roots: np.ndarray) -> float:
        """Return the total number of arcs traversed by running BFS from each root."""
        return float(self._piece_arcs[roots].sum())

    def sweeps(self, roots: np.ndarray) -> Iterator[BfsBatch]:
        """Run BFS from each root, yielding results in batches of bounded size."""
        batch_ids = self._piece_arcs[roots].cumsum() // _ARCS_PER_SWEEP
        for batch_roots in np.split(roots, np.flatnonzero(np.diff(batch_ids)) + 1):
            if len(batch_roots):
                yield self.sweep(batch_roots)

    def sweep(self, roots: np.ndarray) -> BfsBatch:
        """Run a vectorised BFS from a small batch of roots."""
        ends = self._piece_size[roots].cumsum()
        vertices = roots
        slots = ends - self._piece_size[roots] + self.slot[roots]
        path_counts = np.zeros(ends[-1])
        discovered_by = np.empty(ends[-1], np.int64)
        levels = []
        unvisited = np.ones(ends[-1], bool)
        path_counts[slots] = 1
        while len(slots):
            unvisited[slots] = False
            degree = self.degree[vertices]
            cum_degree = degree.cumsum()
            arcs = np.repeat(self._last_arc[vertices] - cum_degree, degree) + np.arange(
                cum_degree[-1]
            )
            children = np.repeat(slots, degree) + self._slot_step[arcs]
            unvisited_idx = np.flatnonzero(unvisited[children])
            arcs = arcs[unvisited_idx]
            children = children[unvisited_idx]
            parents = children - self._slot_step[arcs]
            np.add.at(path_counts, children, path_counts[parents])
            levels.append(BfsLevel(arcs, parents, children))
            # Deduplicate the next frontier: if several arcs reach the same child, keep the last one.
            discovered_by[children] = unvisited_idx
            unique_idx = np.flatnonzero(discovered_by[children] == unvisited_idx)
            vertices = self.heads[arcs[unique_idx]]
            slots = children[unique_idx]
            path_counts[slots] *= self._copies[vertices]
        return BfsBatch(roots, ends, path_counts, levels)

    def credits(self, roots: np.ndarray, squared: bool = False) -> np.ndarray:
        """Sum each edge's forward and backward credits over the roots. If ``squared``, also sum their squares."""
        sums = np.zeros((1 + squared, len(self.tails)))
        for bfs in self.sweeps(roots):
            for level, credit in self._passed_back(bfs, self._mass[bfs.roots]):
                np.add.at(sums[0], level.arcs, credit)
                if squared:
                    np.add.at(sums[1], level.arcs, credit * credit)
        return self._in_edge_order(sums)

    def loads(self, root_counts: np.ndarray) -> np.ndarray:
        """Return three statistics per edge direction, using one copy of each vertex as a root ``root_counts`` times.

        These are the sum of credits from all roots except the arc's tail, the sum of their squares, and the tail's
        own credit, counted once.
        """
        sums = np.zeros((3, len(self.tails)))
        for bfs in self.sweeps(np.flatnonzero(root_counts * self.degree)):
            slot_weights = np.repeat(
                root_counts[bfs.roots], self._piece_size[bfs.roots]
            )
            for level, credit in self._passed_back(bfs, np.ones(len(bfs.roots))):
                if level is bfs.levels[0]:
                    sums[2, level.arcs] = credit
                else:
                    weighted_credit = credit * slot_weights[level.parents]
                    np.add.at(sums[0], level.arcs, weighted_credit)
                    np.add.at(sums[1], level.arcs, weighted_credit * credit)
        return self._in_edge_order(sums).reshape(3, 2, len(self.tails) // 2)

    def _passed_back(
        self, bfs: BfsBatch, root_mass: np.ndarray
    ) -> Iterator[tuple[BfsLevel, np.ndarray]]:
        """Back-propagate credits, yielding each level and its per-arc credits, deepest level first."""
        sizes = self._piece_size[bfs.roots]
        offsets = np.repeat(self._piece_end[bfs.roots] - bfs.ends, sizes)
        vertex = self._by_piece[offsets + np.arange(len(offsets))]
        credit_per_path = np.repeat(root_mass, sizes) * self._mass[vertex] / bfs.paths
        copies = self._copies[vertex]
        for level in reversed(bfs.levels):
            propagated = credit_per_path[level.children] * copies[level.children]
            np.add.at(credit_per_path, level.parents, propagated)
            yield level, propagated * bfs.paths[level.parents]

    def _in_edge_order(self, sums: np.ndarray) -> np.ndarray:
        """Restore the original edge order and split each per-arc row in two: ``src`` to ``dst``, then the reverse."""
        for row in sums:
            row[self._origin] = row.copy()
        return sums.reshape(2 * len(sums), len(self.tails) // 2)

    def flows(self, bfs: BfsBatch, demands: np.ndarray) -> np.ndarray:
        """Return edge flows, splitting each slot's demand over its shortest paths. Vertex copies are not supported."""
        flow_per_path = demands / bfs.paths
        sums = np.zeros(len(self.tails))
        for level in reversed(bfs.levels):
            active_idx = np.flatnonzero(flow_per_path[level.children] > 0)
            arcs, parents, children = (field[active_idx] for field in level)
            np.add.at(flow_per_path, parents, flow_per_path[children])
            np.add.at(
                sums, self._origin[arcs], flow_per_path[children] * bfs.paths[parents]
            )
        return sums.reshape(2, -1).sum(axis=0)


def _unpack_task_rows(
    rows: pa.Table,
) -> tuple[pa.Table, pa.Array, BrandesGraph, np.ndarray]:
    """Return a task's edges, vertex ids, graph and root indices. Roots are the rows with a null ``dst``."""
    edges = rows.filter(rows["dst"].is_valid())
    ids, src, dst = number_vertices(edges)
    return (
        edges,
        ids,
        BrandesGraph(len(ids), src, dst),
        find_indices(rows.filter(rows["dst"].is_null())["src"], ids),
    )


def credits_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield edges with ``forward`` and ``backward`` credits and ``squares``, the sum of squared per-root credits."""
    rows = read_task_table(batches)
    if rows and rows["dst"].null_count < len(rows):
        edges, _, graph, roots = _unpack_task_rows(rows)
        forward, backward, *squares = graph.credits(roots, squared=True)
        for name, values in {
            "forward": forward,
            "backward": backward,
            "squares": sum(squares),
        }.items():
            edges = edges.append_column(name, pa.array(values))
        yield from edges.to_batches()


def paths_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(root, vertex, distance, path_count, parents)`` for every reachable vertex except the root itself."""
    rows = read_task_table(batches)
    if rows and rows["dst"].null_count < len(rows):
        _, ids, graph, roots = _unpack_task_rows(rows)
        for bfs in graph.sweeps(roots):
            arcs, _, children = map(np.concatenate, zip(*bfs.levels))
            distance = np.repeat(
                np.arange(len(bfs.levels)) + 1,
                [len(level.arcs) for level in bfs.levels],
            )
            order = np.lexsort((arcs, children))
            slots, starts = np.unique(children[order], return_index=True)
            offsets = np.r_[starts, len(order)].astype(np.int32)
            yield pa.record_batch(
                {
                    "root": ids.take(
                        bfs.roots[np.searchsorted(bfs.ends, slots, side="right")]
                    ),
                    "vertex": ids.take(graph.heads[arcs[order[starts]]]),
                    "distance": distance[order[starts]].astype(np.int32),
                    "path_count": bfs.paths[slots],
                    "parents": pa.ListArray.from_arrays(
                        offsets, ids.take(graph.tails[arcs[order]])
                    ),
                }
            )
