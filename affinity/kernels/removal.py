"""Girvan-Newman edge removal for connected components (pieces) that fit in a single task.

Removing an edge changes betweenness only within its component. Each pass therefore removes the top edge of every
component at once, and the equivalent sequential removal order is reconstructed afterwards.

A removal that does not split its component only affects its own biconnected block, so only that block is decomposed
again. Small blocks are rescored from scratch, and large ones are updated incrementally by ``rerouting``.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from affinity.functions.expressions import SCORE_HALF, SCORE_SCALE
from affinity.kernels.blocks import find_biconnected_components
from affinity.kernels.reduction import Reduced
from affinity.kernels.rerouting import (
    MOST_WEAR,
    edge_removal_deltas,
    bridge_removal_deltas,
)
from affinity.kernels.subgraph import (
    label_components,
    number_vertices,
    find_indices,
    read_task_table,
)

# Kinds of note, the per-edge state records passed between rounds. REMOVED: the edge was removed. SCORED: its score is
# still valid, and it is in a large block or is the top edge of a small one. OPEN: its component has removals pending.
REMOVED = "removed"
SCORED = "scored"
OPEN = "open"

# Marks an edge that no task can remove: a bridge of a component, or an edge of a block, too large for one task.
BARRED = "barred"

# Overhead of a pass excluding searches, measured in arcs traversed: a fixed cost and a cost per edge in the task.
_PASS_WORK, _EDGE_WORK = 100_000, 5

# Minimum edge count at which updating a block's scores is cheaper than recomputing them.
_LARGE_BLOCK = 400


class TaskBudget(NamedTuple):
    """Limits at which a task stops processing a large component."""

    # Stop when the component has at most ``light_edges`` edges, or was produced by a chain of ``steps`` removals.
    light_edges: int
    steps: int
    # Stop when the next search would traverse over ``search_work`` arcs, or the task's total exceeds ``task_work``.
    search_work: int
    task_work: int


class _EdgeRemovalState:
    """Edges sorted by endpoint, with their components, blocks and scores during edge removal.

    A removed edge records its last ``score``, the number of original edges it ``cut``, the degree sums on both sides of
    the cut (``volumes``), and the removal it depends on (``waits_for``, negative if none). Unknown scores are NaN.
    ``wear`` sums the scores removed since an edge's score was last recomputed, and ``update_work`` counts the arcs
    traversed by incremental updates. A single block of a larger component also has ``src_weight`` and ``dst_weight``.
    """

    def __init__(self, edges: pa.Table, removed: pa.Table | None = None):
        self.rows = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
        self.ids, self.src, self.dst = number_vertices(self.rows)
        self._ends, self._degree = np.array([self.src, self.dst]), np.zeros(
            len(self.ids)
        )
        self._degree[self._ends] = (
            self.rows["src_degree"].to_numpy(),
            self.rows["dst_degree"].to_numpy(),
        )
        self.alive = self.rows["alive"].to_numpy().copy()
        if removed:
            self.alive[self.find(removed)] = False

        self.score = np.full(len(edges), np.nan)
        self._weights = np.ones((2, len(edges)))
        if "src_weight" in edges.column_names:
            self._weights[:] = (
                self.rows["src_weight"].to_numpy(),
                self.rows["dst_weight"].to_numpy(),
            )
        self.wear = np.zeros(len(edges))
        self.update_work = 0.0
        self.block, self.waits_for = np.full((2, len(edges)), -1)
        self.cut = np.zeros(len(edges), np.int64)
        self.volumes = np.zeros((2, len(edges)), np.int64)
        self._piece = label_components(len(self.ids), *self._ends[:, self.alive])
        self._cut_into_blocks(np.flatnonzero(self.alive))

    def find(self, edges: pa.Table) -> np.ndarray:
        """Return the row indices of the given edges."""
        src, dst = (find_indices(edges[end], self.ids) for end in ("src", "dst"))
        return np.searchsorted(
            self.src * len(self.ids) + self.dst, src * len(self.ids) + dst
        )

    def piece_of(self, edges: np.ndarray) -> np.ndarray:
        return self._piece[self.src[edges]]

    def note(self, edge: int, kind: str, **fields: object) -> dict:
        return (
            {name: self.rows[name][edge].as_py() for name in ("piece", "src", "dst")}
            | {"kind": kind}
            | fields
        )

    def priority(self, edge: int, before: list[tuple]) -> list[tuple]:
        """Return an edge's removal priority at its current score, given the priority of the removal it depends on."""
        edge_key = (
            _sort_key(self.score[edge]),
            *(self.rows[end][edge].as_py() for end in ("src", "dst")),
        )
        return [*(key for key in before if key > edge_key), edge_key]

    def report(
        self, notes: list[dict], known: np.ndarray, schema: pa.Schema
    ) -> pa.Table:
        """Convert the notes to a table and append a ``SCORED`` note for each edge in ``known``."""
        scores = {name: self.rows[name].take(known) for name in ("piece", "src", "dst")}
        scores |= {
            "kind": pa.repeat(SCORED, len(known)),
            "betweenness": self.score[known],
            "wear": self.wear[known],
        }
        null_cols = {field.name: pa.nulls(len(known), field.type) for field in schema}
        return pa.concat_tables(
            [pa.Table.from_pylist(notes, schema), pa.table(null_cols | scores, schema)]
        )

    def is_in_large_block(self, edges: np.ndarray) -> np.ndarray:
        """Return a mask of the edges whose scores are updated incrementally. ``edges`` must cover whole blocks."""
        return np.bincount(self.block[edges])[self.block[edges]] >= _LARGE_BLOCK

    def unscored(self, edges: np.ndarray) -> tuple[np.ndarray, Reduced]:
        """Return the edges that need scoring, which form whole blocks, and their reduced graph."""
        edges = edges[np.isnan(self.score[edges])]
        return edges, Reduced(
            self._ends[:, edges], self.block[edges], self._weights[:, edges]
        )

    def tops(self, edges: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Map each edge to the highest-scoring edge in its group, breaking ties by lowest index."""
        key = _sort_key(self.score[edges])
        num_groups = group.max(initial=0) + 1
        min_key = np.zeros(num_groups)
        top_edge = np.full(num_groups, len(self.src))
        np.minimum.at(min_key, group, key)
        tied = key == min_key[group]
        np.minimum.at(top_edge, group[tied], edges[tied])
        return top_edge[group]

    def remove_tops(
        self, edges: np.ndarray, most_work: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Remove the top edge of each component in the scored ``edges``, and return the removed and remaining edges.

        An update that would traverse more than ``most_work`` arcs leaves its block unscored instead.
        """
        top = self.tops(edges, self.piece_of(edges))
        removed = edges[top == edges]
        rest = edges[top != edges]
        top = top[top != edges]
        self.alive[removed], self.waits_for[rest] = False, top
        in_top_block = self.block[rest] == self.block[top]
        is_bridge = np.ones(len(self.src), bool)
        is_bridge[top[in_top_block]] = False
        if is_bridge[removed].any():
            self._split(removed[is_bridge[removed]], rest[is_bridge[top]])
        is_affected = in_top_block | is_bridge[top]
        self._update_blocks(rest[is_affected], top[is_affected], is_bridge, most_work)
        return removed, rest

    def _update_blocks(
        self,
        edges: np.ndarray,
        removed: np.ndarray,
        is_bridge: np.ndarray,
        most_work: float,
    ) -> None:
        """Recompute blocks, given the ``removed`` edge affecting each of ``edges``. Only large blocks keep scores."""
        weights = self._weights.copy()
        self._cut_into_blocks(edges)
        is_large = self.is_in_large_block(edges)
        for edge in np.flatnonzero(np.bincount(removed[is_large])):
            affected = edges[removed == edge]
            if is_bridge[edge]:
                deltas = bridge_removal_deltas(
                    self._ends[:, affected], self._ends[:, edge], len(self.ids)
                )
            else:
                deltas, work = edge_removal_deltas(
                    self._ends[:, affected],
                    weights[:, affected],
                    self._ends[:, edge],
                    most_work,
                )
                self.update_work += work
            self.score[affected] += deltas
        self.wear[edges] += self.score[removed]
        max_score = np.zeros(len(self.src))
        np.maximum.at(
            max_score,
            self.block[edges[is_large]],
            np.nan_to_num(self.score[edges[is_large]]),
        )
        stale = edges[self.wear[edges] > MOST_WEAR * max_score[self.block[edges]]]
        self.score[stale], self.wear[stale] = np.nan, 0

    def _split(self, bridges: np.ndarray, rest: np.ndarray) -> None:
        """Split each bridge's component in two, record the cut, and reset the weights, which are no longer valid."""
        before = self._piece
        split_ids = self.piece_of(bridges)
        num_vertices = len(self.ids)
        self._piece = after = np.where(
            np.isin(before, split_ids),
            label_components(num_vertices, *self._ends[:, rest]),
            before,
        )
        is_cut = (before[self.src] == before[self.dst]) & (
            after[self.src] != after[self.dst]
        )
        self.cut[bridges] = np.bincount(
            before[self.src[is_cut]], minlength=num_vertices
        )[split_ids]
        self.volumes[:, bridges] = np.bincount(after, self._degree)[
            after[self._ends[:, bridges]]
        ]
        self._weights[:, rest] = 1

    def _cut_into_blocks(self, edges: np.ndarray) -> None:
        """Decompose edges into blocks, labeling each by one of its edges to avoid collisions with unchanged blocks."""
        if len(edges):
            block, self._weights[:, edges] = find_biconnected_components(
                self._ends[:, edges], self._weights[:, edges]
            )
            labels = np.empty(len(self.ids), np.int64)
            labels[block] = edges
            self.block[edges] = labels[block]


def removals_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove all ``alive`` edges in ``(src, dst, src_degree, dst_degree, alive, ...)`` and yield a row per removal.

    Adds the ``betweenness`` at removal, the ``cut`` and volumes, the sequence number (``turn``), and the gate
    (see ``_order_removals``).
    """
    if edges := read_task_table(batches):
        state = _EdgeRemovalState(edges)
        initial = active = np.flatnonzero(state.alive)
        while len(active):
            unscored, graph = state.unscored(active)
            state.score[unscored] = graph.scores()
            _, active = state.remove_tops(active)

        key = _sort_key(state.score)
        order, gates = _order_removals(
            initial.tolist(), key.tolist(), state.waits_for.tolist()
        )
        new_cols = _removal_effects(state, order) | {
            "turn": np.arange(len(order)),
            "gate_key": key[gates],
        }
        new_cols |= {
            "gate_src": state.ids.take(state.src[gates]),
            "gate_dst": state.ids.take(state.dst[gates]),
        }
        yield from pa.table(
            dict(zip(edges.column_names, state.rows.take(order).columns)) | new_cols
        ).to_batches()


def resume_removals_in_task(
    edges: pa.Table, notes: pa.Table, budget: TaskBudget
) -> pa.Table:
    """Resume edge removal on a large component from ``notes``, run within the budget, and return new notes.

    Components that become small enough are left for ``removals_in_task``. One ``OPEN`` note holds the ``work`` of
    the next search.
    """
    state, active, chains = _restore_state(edges, notes)
    new_notes = []
    work_done = 0
    steps = np.zeros(len(edges), np.int64)
    known = active[:0]
    while len(active):
        unscored, graph = state.unscored(active)
        if (
            graph.work > budget.search_work
            or work_done + state.update_work > budget.task_work
        ):
            scored = active[~np.isnan(state.score[active])]
            top_edges = np.flatnonzero(
                np.bincount(state.tops(scored, state.block[scored])) > 1
            )
            known = np.union1d(top_edges, scored[state.is_in_large_block(scored)])
            for i, edge in enumerate(
                active[np.unique(state.piece_of(active), return_index=True)[1]]
            ):
                chain = chains[state.waits_for[edge]]
                new_notes.append(
                    state.note(edge, OPEN, **chain, work=None if i else graph.work)
                )
            break
        state.score[unscored] = graph.scores()
        work_done += graph.work + _PASS_WORK + _EDGE_WORK * len(edges)
        removed, active = state.remove_tops(active, budget.search_work)
        for edge in removed:
            previous = chains[state.waits_for[edge]]
            steps[edge] = previous["turn"] + 1
            chains[edge] = {
                "priority": state.priority(edge, previous["priority"]),
                "turn": steps[edge],
            }
            new_notes.append(
                state.note(
                    edge, REMOVED, **chains[edge], **_removal_effects(state, edge)
                )
            )
        labels = state.piece_of(active)
        active = active[
            (np.bincount(labels)[labels] > budget.light_edges)
            & (steps[state.waits_for[active]] < budget.steps)
        ]
    return state.report(new_notes, known, notes.schema)


def remove_block_edges_in_task(
    block: pa.Table, start: pa.Table, budget: TaskBudget
) -> pa.Table:
    """Repeatedly remove the top edge of a weighted, scored block of a larger component, without disconnecting it.

    ``start`` is a single note with the component's ``priority`` and ``wear`` and the minimum ``betweenness`` to remove.
    The output lists the removals, then one ``BARRED`` or ``OPEN`` note with the priority up to which the block has no
    further removals. The updated scores follow, unless recomputing them would exceed the search budget.
    """
    (start_note,), state, active = (
        start.to_pylist(),
        _EdgeRemovalState(block),
        np.arange(len(block)),
    )
    state.score[:], state.wear[:] = (
        state.rows["betweenness"].to_numpy(),
        start_note["wear"],
    )
    new_notes = []
    work_done = 0
    priority = _parse_priority(start_note)
    known = active[:0]
    while True:
        top = state.tops(active, np.zeros_like(active))[0]
        priority = state.priority(top, priority)
        is_bridge = (state.block[active] == state.block[top]).sum() == 1
        is_below_threshold = _sort_key(state.score[top]) > _sort_key(
            start_note["betweenness"]
        )
        if (
            is_bridge
            or is_below_threshold
            or work_done + state.update_work > budget.task_work
        ):
            new_notes.append(
                state.note(top, BARRED if is_bridge else OPEN, priority=priority)
            )
            break
        new_notes.append(
            state.note(top, REMOVED, priority=priority, **_removal_effects(state, top))
        )
        known = active = state.remove_tops(active, budget.search_work)[1]
        unscored, graph = state.unscored(active)
        if graph.work > budget.search_work:
            new_notes.append(state.note(top, OPEN, priority=priority))
            known = active[:0]
            break
        state.score[unscored] = graph.scores()
        work_done += graph.work + _PASS_WORK + _EDGE_WORK * len(block)
    schema = pa.schema(
        field.with_nullable(True) for field in start.schema if field.name != "block"
    )
    notes = state.report(new_notes, known, schema)
    return notes.append_column("block", pa.repeat(start["block"][0], len(notes)))


def share_in_task(edges: pa.Table, notes: pa.Table) -> pa.Table:
    """Compute one shard (``share``) of the ``betweenness`` that ``resume_removals_in_task`` left to multiple tasks."""
    state, active, _ = _restore_state(edges, notes)
    unscored, graph = state.unscored(active)
    scores = graph.scores(edges["share"][0].as_py(), edges["shares"][0].as_py())
    return (
        state.rows.select(["piece", "src", "dst"])
        .take(unscored)
        .append_column("betweenness", [scores])
    )


def _restore_state(
    edges: pa.Table, notes: pa.Table
) -> tuple[_EdgeRemovalState, np.ndarray, dict[int, dict]]:
    """Rebuild from notes the state, the edges of open components, and each one's last removal priority and turn."""
    removed, scored, open_notes = (
        notes.filter(notes["kind"].to_numpy() == kind)
        for kind in (REMOVED, SCORED, OPEN)
    )
    state = _EdgeRemovalState(edges, removed)
    chains = {}
    known = state.find(scored)
    active = np.flatnonzero(state.alive)
    state.score[np.isin(state.block, state.block[known])] = 0
    state.score[known], state.wear[known] = (
        scored["betweenness"].to_numpy(),
        scored["wear"].fill_null(0).to_numpy(),
    )
    for component, note in zip(
        state.piece_of(state.find(open_notes)), open_notes.to_pylist()
    ):
        state.waits_for[active[state.piece_of(active) == component]] = (
            placeholder_id
        ) = -2 - len(chains)
        chains[placeholder_id] = {
            "priority": _parse_priority(note),
            "turn": note["turn"],
        }
    return state, np.flatnonzero(state.waits_for < -1), chains


def _parse_priority(note: dict) -> list[tuple]:
    return [tuple(key.values()) for key in note["priority"]]


def _removal_effects(
    state: _EdgeRemovalState, edges: int | list[int]
) -> dict[str, np.ndarray]:
    effects = zip(
        ("betweenness", "cut", "src_volume", "dst_volume"),
        (state.score, state.cut, *state.volumes),
    )
    return {name: values[edges] for name, values in effects}


def _sort_key(betweenness: np.ndarray) -> np.ndarray:
    return -np.floor(betweenness * SCORE_SCALE + SCORE_HALF)


def _order_removals(
    edges: list[int], key: list[float], predecessors: list[int]
) -> tuple[list[int], list[int]]:
    """Sort removals topologically, taking the lowest ready key first, and return the order and each removal's gate.

    A gate is the removal with the highest key in a removal's dependency chain, itself included. A removal in another
    component comes first if and only if its gate is lower, so sequences can be merged by sorting.
    """
    successors = defaultdict(list)
    for edge in edges:
        successors[predecessors[edge]].append((key[edge], edge))
    ready = sorted((entry, entry) for entry in successors[-1])
    order, gates = [], []
    while ready:
        (_, edge), gate = heapq.heappop(ready)
        order.append(edge)
        gates.append(gate[1])
        for entry in successors[edge]:
            heapq.heappush(ready, (entry, max(entry, gate)))
    return order, gates
