"""Incremental betweenness updates that search only near a removed edge. See ``operators.rerouting``."""

import numpy as np

from affinity.kernels.brandes import BrandesGraph
from affinity.kernels.subgraph import factorize

# Rounding error grows with the total score rerouted by updates. Recompute beyond this multiple of the top score.
MOST_WEAR = 500


def edge_removal_deltas(
    ends: np.ndarray, weights: np.ndarray, removed_edge: np.ndarray, most_work: float
) -> tuple[np.ndarray, float]:
    """Return the score deltas of a weighted block after an edge removal, and the number of arcs traversed.

    The block must still be connected. If the update would traverse more than ``most_work`` arcs, the deltas are NaN.
    """
    vertices, ends = factorize(ends)
    num_vertices = len(vertices)
    deltas = np.zeros(ends.shape[1])
    graph, (weight, lost_flow) = BrandesGraph(num_vertices, *ends), np.zeros(
        (2, num_vertices)
    )
    weight[ends] = weights

    endpoint_sweep = graph.sweep(np.searchsorted(vertices, removed_edge))
    distances = endpoint_sweep.distances().reshape(2, num_vertices)
    side_masks = distances < distances[::-1]
    level = distances.min(axis=0)
    num_paths = (endpoint_sweep.paths.reshape(2, num_vertices) * side_masks).sum(axis=0)
    level_order = np.argsort(level, kind="stable")
    pending = [level_order[mask[level_order]] for mask in side_masks]
    searched = [0, 0]
    work = 0.0

    while all(map(len, pending)):
        # Process whole BFS levels, batching progressively more of them when they are small.
        max_levels = [
            level[queue[min(done // 2, len(queue) - 1)]]
            for queue, done in zip(pending, searched)
        ]
        sizes = [
            np.count_nonzero(level[queue] <= max_level)
            for queue, max_level in zip(pending, max_levels)
        ]
        side = int(sizes[1] < sizes[0])
        (roots, pending[side]), targets = (
            np.split(pending[side], [sizes[side]]),
            pending[1 - side],
        )
        if work + graph.work(roots) > most_work:
            return deltas + np.nan, work
        searched[side], work = searched[side] + len(roots), work + graph.work(roots)

        is_affected = np.zeros(len(targets), bool)
        for sweep in graph.sweeps(roots):
            new_dist, new_paths = (
                values.reshape(-1, num_vertices)[:, targets]
                for values in (sweep.distances(), sweep.paths)
            )
            dist_via_edge = level[sweep.roots, None] + 1 + level[targets]
            paths_via_edge = np.outer(num_paths[sweep.roots], num_paths[targets])
            fraction = (
                (new_dist >= dist_via_edge)
                * paths_via_edge
                / (paths_via_edge + new_paths * (new_dist == dist_via_edge))
            )
            rerouted = np.zeros((len(sweep.roots), num_vertices))
            rerouted[:, targets] = (
                np.outer(weight[sweep.roots], weight[targets]) * fraction
            )
            deltas += graph.flows(sweep, rerouted.ravel())
            lost_flow += rerouted.sum(axis=0)
            lost_flow[sweep.roots] += rerouted.sum(axis=1)
            is_affected |= fraction[level[sweep.roots] == max_levels[side]].any(axis=0)
        pending[1 - side] = targets[is_affected]
    return deltas - graph.flows(endpoint_sweep, (lost_flow * side_masks).ravel()), work


def bridge_removal_deltas(
    ends: np.ndarray, bridge: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return a whole component's score deltas after removing ``bridge``. Vertex ids must be below ``num_vertices``."""
    graph = BrandesGraph(num_vertices, *ends)
    src_size, dst_size = np.bincount(graph.piece)[graph.piece[bridge]]
    return -graph.credits(bridge).sum(axis=0) * np.where(
        graph.piece[ends[0]] == graph.piece[bridge[0]], dst_size, src_size
    )
