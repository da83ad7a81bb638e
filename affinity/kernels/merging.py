"""Louvain local moving, and an in-task implementation of the final levels once the contracted graph is small enough.

``optimize_modularity`` runs a level on either Spark tables or in-task arrays, so both produce the same communities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa

from affinity.kernels.subgraph import number_vertices, read_task_table

_PRIME = 2**31 - 1

# Node ids as a Spark column or a NumPy array. The shared logic uses only operators that both support.
_Nodes = TypeVar("_Nodes")


class CommunityPartition(Protocol):
    """An assignment of nodes to communities, with each node's best move assuming no other node moves.

    Ties in gain favor the current community, then the lowest community id.
    """

    # Modularity multiplied by the squared total weight, which makes it an integer.
    score: int
    # The node with the largest modularity gain (lowest id on ties), or None if no move improves modularity.
    keenest: int | None

    def after(self, can_move: Callable[[_Nodes], _Nodes]) -> CommunityPartition:
        """Return the partition after every node selected by ``can_move`` makes its best move."""


def optimize_modularity(
    partition: CommunityPartition, depth: int
) -> CommunityPartition:
    """Move a different pseudorandom half of the nodes in each sweep until modularity stops improving.

    Simultaneous moves can cancel out. If that happens in the first sweep, only the node with the largest gain moves,
    which is guaranteed to improve modularity.
    """
    for sweep in count():
        candidate = partition.after(partial(_is_eligible_to_move, depth, sweep))
        if candidate.score <= partition.score:
            if sweep:
                return partition
            candidate = partition.after(lambda nodes: nodes == partition.keenest)
        partition = candidate
        if partition.keenest is None:
            return partition


def _is_eligible_to_move(depth: int, sweep: int, nodes: _Nodes) -> _Nodes:
    hashed = (
        nodes % _PRIME * 48_271 + pow(16_807, 1 + sweep + 1_000 * depth, _PRIME)
    ) % _PRIME
    return hashed * hashed % _PRIME % 2 == 0


def merge_in_task(
    batches: Iterator[pa.RecordBatch], first_depth: int = 0
) -> Iterator[pa.RecordBatch]:
    """Run the remaining Louvain levels and yield ``(node, community)`` rows.

    Input rows are arcs ``(src, dst, weight)`` between integer node ids, in both directions and including self-loops.
    """
    if arcs := read_task_table(batches):
        ids, src, dst = number_vertices(arcs)
        node_ids = ids.to_numpy()
        weight = arcs["weight"].to_numpy()
        membership = np.arange(len(ids))
        for depth in count(first_depth):
            partition = _ArrayCommunityPartition(
                node_ids, membership[src], membership[dst], weight, np.arange(len(ids))
            )
            if partition.keenest is None:
                break
            membership = optimize_modularity(partition, depth).community[membership]
        yield pa.record_batch({"node": ids, "community": ids.take(membership)})


class _ArrayCommunityPartition:
    """A NumPy-backed ``CommunityPartition`` whose nodes are indices into the sorted ``node_ids``."""

    def __init__(
        self,
        node_ids: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        weight: np.ndarray,
        community: np.ndarray,
    ):
        self._graph = (node_ids, src, dst, weight)
        self.community = community
        num_nodes = len(node_ids)
        total_weight = int(weight.sum())
        degree = np.bincount(src, weight, num_nodes)
        volume = np.bincount(community, degree, num_nodes)
        is_internal = community[src] == community[dst]
        self.score = total_weight * int(weight[is_internal].sum()) - sum(
            int(vol) ** 2 for vol in volume[volume > 0]
        )

        moves, move_idx = np.unique(
            src[~is_internal] * num_nodes + community[dst[~is_internal]],
            return_inverse=True,
        )
        node, target = np.divmod(moves, num_nodes)
        internal_weight = np.bincount(
            src, weight * (is_internal & (src != dst)), num_nodes
        )
        stay_score = internal_weight * total_weight - degree * (
            volume[community] - degree
        )
        move_score = (
            np.bincount(move_idx, weight[~is_internal]) * total_weight
            - degree[node] * volume[target]
        )
        order = np.lexsort((-move_score, node))
        best = order[np.unique(node[order], return_index=True)[1]]
        best = best[move_score[best] > stay_score[node[best]]]
        self._target = community.copy()
        self._target[node[best]] = target[best]
        gains = move_score[best] - stay_score[node[best]]
        self.keenest = int(node_ids[node[best[gains.argmax()]]]) if len(best) else None

    def after(
        self, can_move: Callable[[np.ndarray], np.ndarray]
    ) -> _ArrayCommunityPartition:
        return _ArrayCommunityPartition(
            *self._graph,
            np.where(can_move(self._graph[0]), self._target, self.community),
        )
