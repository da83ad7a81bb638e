"""Compute the Girvan-Newman edge removal order and the effect of each removal.

A removal changes betweenness only within its biconnected block or, for a bridge, its connected subcomponent
(``piece``). Only that part is recomputed, and a large block only from roots near the removed edge (``rerouting``).
Each piece uses one of three strategies, depending on its size:

* Small pieces are batched into tasks, which remove all their edges in a single pass.
* A large piece gets a task that removes as many edges as the round's budget allows. If a single search is too
  expensive for that task, the next round first distributes its roots across many tasks.
* An oversized piece, which fits in no task, is decomposed into blocks using joins. The blocks are independent until the
  piece splits, so those that fit in a task have many edges removed in parallel. Only bridges and edges of oversized
  blocks are removed using joins.

The last two strategies write only their removals to a log and carry forward the scores that are still valid. Pieces are
repartitioned only after a split. All other state derives from the graph and the log, so a run resumes from the end of
an existing log.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from affinity.functions.expressions import named, score_sort_key
from affinity.functions.hashing import table_fingerprint
from affinity.kernels.removal import (
    BARRED,
    OPEN,
    REMOVED,
    SCORED,
    TaskBudget,
    resume_removals_in_task,
    removals_in_task,
    share_in_task,
    remove_block_edges_in_task,
)
from affinity.kernels.rerouting import MOST_WEAR
from affinity.operators.betweenness import block_betweenness
from affinity.operators.blocks import blocks_by_joins
from affinity.operators.components import join_endpoint_values, connected_components
from affinity.operators.frontier import breadth_first
from affinity.operators.graph import Graph
from affinity.operators.rerouting import betweenness_changes
from affinity.plans.limits import (
    REMOVAL_ARCS,
    REMOVAL_BLOCKS,
    REMOVAL_EDGES,
    ROUND_ARCS,
    SEARCH_EDGES,
)
from affinity.plans.ordering import top_k_per_group
from affinity.plans.skew import skew_join, skew_lookups, task_count
from affinity.plans.stored import Table, store
from affinity.plans.workspace import discard, new_table_path, tidy
from affinity.sources.versioned import AppendTable

# The effect of a removal: the original edges cut if it splits its piece, and the total degree on either side.
REMOVAL_EFFECT_COLUMNS = (
    "component",
    "component_edges",
    "src",
    "dst",
    "betweenness",
    "cut",
    "src_volume",
    "dst_volume",
)

# Sort columns for removals. ``priority`` lists, in descending order, the keys in this removal's dependency chain that
# no later key in the chain exceeds. Equal priorities come from the same task and are ordered by ``turn``. In the
# log, ``turn`` is the length of that chain.
ORDER = ("priority", "turn")

_EFFECT_DEFAULTS = {
    "betweenness": "0D",
    "cut": "0L",
    "src_volume": "0L",
    "dst_volume": "0L",
}
_CHAIN_DEFAULTS = {
    "priority": "slice(array(struct(0D AS key, src, dst)), 1, 0)",
    "turn": "0L",
}
_UNIT_WEIGHTS = {"src_weight": "1L", "dst_weight": "1L"}
_EDGE_KEYS = ["src", "dst"]
_EDGE_STATE_COLUMNS = ["piece", "src", "dst", "src_degree", "dst_degree", "alive"]
_BLOCK_KEYS = ["piece", "block"]
_TOP_EDGE = f"min(struct(-{score_sort_key('betweenness')} AS key, src, dst, betweenness, block, block_edges))"

# Target (min, max) number of edges per removal task.
_REMOVALS_PER_TASK = (250, 10_000)

# Target (min, max) cost per task in a distributed search, as multiples of the single-task search budget.
_SEARCH_COST_RATIO_BOUNDS = (0.1, 10)


@tidy
def edge_removals(graph: Graph, steps: int, progress: str | None = None) -> Table:
    """Return ``REMOVAL_EFFECT_COLUMNS`` and ``ORDER`` for every edge. Only the first ``steps`` are guaranteed correct.

    If ``progress`` is given, the log is checkpointed in that directory under a fingerprint of the edges it covers.
    """
    spark = graph.edges.spark
    edge_limit = REMOVAL_EDGES.of(graph.edges.spark)
    edges = join_endpoint_values(
        graph.edges.df,
        graph.vertices.select("vertex", "degree"),
        "src_degree",
        "dst_degree",
    )
    edges = edges.drop("component_size")
    small_pieces = edges.where(f"component_edges <= {edge_limit}").select(
        "*", *named(alive="true", piece="component", **_CHAIN_DEFAULTS)
    )
    if graph.vertices.stats["most_edges"] <= edge_limit:
        return store(_finish_in_tasks(small_pieces, graph))

    large_components = store(
        edges.where(f"component_edges > {edge_limit}"),
        name=table_fingerprint(*_EDGE_KEYS),
    )
    log = _RemovalLog(
        small_pieces,
        (
            f"{progress}/removals-{large_components.stats['name']}"
            if progress
            else new_table_path(spark)
        ),
    )
    scored = None
    while (
        pieces := _Subcomponents.after(log, large_components.df, graph, steps)
    ).chains.stats["open"]:
        if pieces.chains.stats["oversized"]:
            previous = scored
            scored = _remove_by_joins(
                pieces.where("is_oversized"), log, steps, progress, scored
            )
            discard(previous)
        else:
            _remove_in_rounds(pieces.where("is_open"), log, steps)
        discard(pieces)

    remaining = skew_join(
        pieces.edges.df, pieces.chains.select("piece", "piece_edges", *ORDER), ["piece"]
    )
    small_pieces = small_pieces.unionByName(
        remaining.where(f"piece_edges <= {edge_limit}").drop("piece_edges")
    )
    # Edges of pieces that are still large sort after all actual removals, whose keys are negative.
    unprocessed = remaining.where(f"alive AND piece_edges > {edge_limit}").select(
        "*", *named(**_EFFECT_DEFAULTS)
    )
    unprocessed = unprocessed.withColumn(
        "priority", expr(_next_priority_sql("0D", *_EDGE_KEYS))
    )
    removals = (
        large_components.df.join(log.read().df, _EDGE_KEYS)
        .select(*REMOVAL_EFFECT_COLUMNS, *ORDER)
        .union(unprocessed.select(*REMOVAL_EFFECT_COLUMNS, *ORDER))
    )
    return store(_finish_in_tasks(small_pieces, graph).union(removals))


def _next_priority_sql(key: str, src: str, dst: str) -> str:
    """Build the SQL for a removal's priority from its key and the ``priority`` of the removal it depends on."""
    entry = f"struct({key} AS key, {src} AS src, {dst} AS dst)"
    return f"array_append(filter(priority, earlier -> earlier > {entry}), {entry})"


def _get_budget(spark: SparkSession, steps: int) -> TaskBudget:
    return TaskBudget(
        REMOVAL_EDGES.of(spark), steps, REMOVAL_ARCS.of(spark), ROUND_ARCS.of(spark)
    )


def _finish_in_tasks(pieces: DataFrame, graph: Graph) -> DataFrame:
    """Remove all edges of small pieces. The average work per task is at most that of the largest allowed piece."""
    spark = pieces.sparkSession
    stats = graph.vertices.stats
    edge_limit = max(1, REMOVAL_EDGES.of(spark))
    max_piece_edges = min(stats["most_edges"], edge_limit)
    work = (
        min(stats["squared_edges"], graph.edges.rows * max_piece_edges)
        * max_piece_edges
    )
    num_tasks = max(
        task_count(spark, graph.edges.rows, *_REMOVALS_PER_TASK),
        math.ceil(work / max(edge_limit, 1_000) ** 3),
    )
    schema = pieces.select(
        "*", *named(**_EFFECT_DEFAULTS, gate_key="0D", gate_src="src", gate_dst="dst")
    ).schema
    removals = pieces.repartition(num_tasks, "piece").mapInArrow(
        removals_in_task, schema.toNullable()
    )
    return removals.withColumn(
        "priority", expr(_next_priority_sql("gate_key", "gate_src", "gate_dst"))
    ).select(*REMOVAL_EFFECT_COLUMNS, *ORDER)


def _to_log_records(rows: DataFrame, kind: str, *extra_columns: str) -> DataFrame:
    """Convert a ``piece``'s edge rows to log records of the given kind, filling missing columns with typed nulls."""
    defaults = {**_EFFECT_DEFAULTS, **_CHAIN_DEFAULTS, "work": "0D", "wear": "0D"}
    exprs = {
        name: name if name in rows.columns else f"IF(false, {default}, NULL)"
        for name, default in defaults.items()
    }
    return rows.select(
        "piece", *_EDGE_KEYS, lit(kind).alias("kind"), *named(**exprs), *extra_columns
    )


class _RemovalLog:
    """Append-only log of removals from large pieces, each tagged with the ``round`` that wrote it."""

    def __init__(self, edges: DataFrame, path: str):
        schema = (
            _to_log_records(edges, REMOVED)
            .selectExpr("* EXCEPT (kind, work, wear)", "0L AS round")
            .schema.toNullable()
        )
        self._table = AppendTable(edges.sparkSession, path, schema.toDDL(), expire=True)
        self.rounds = self._table.next_batch()
        self._rows = self._table.read().count() if self.rounds else 0

    def append(self, removals: DataFrame, rows: int) -> None:
        self._table.write(removals.withColumn("round", lit(self.rounds)), self.rounds)
        self.rounds, self._rows = self.rounds + 1, self._rows + rows

    def read(self, since: int = 0) -> Table:
        return Table(
            self._table.read(before=self.rounds).where(f"round >= {since}"), self._rows
        )

    def mark(self, edges: DataFrame) -> DataFrame:
        """Set ``alive`` to false for removed edges and true for all others."""
        removed = self.read().select(*_EDGE_KEYS, "true AS gone")
        return (
            edges.join(removed.joinable, _EDGE_KEYS, "left")
            .withColumn("alive", isnull("gone"))
            .drop("gone")
        )


@dataclass(frozen=True)
class _Subcomponents:
    """The connected subcomponents that remain after applying the logged removals.

    ``edges`` holds every edge with both endpoints in one ``piece``, including those no longer ``alive``, which still
    count as internal edges of the original graph. ``chains`` has one row per piece, with a representative edge and the
    ``ORDER`` of its last removal.
    """

    edges: Table
    chains: Table

    @classmethod
    @tidy
    def after(
        cls, log: _RemovalLog, edges: DataFrame, graph: Graph, steps: int
    ) -> _Subcomponents:
        spark = edges.sparkSession
        marked = log.mark(edges)
        labels = (
            connected_components(store(marked.where("alive").select(*_EDGE_KEYS)))
            if log.rounds
            else graph.vertices
        )
        labels = labels.select("vertex", "component AS piece")
        internal_edges = store(
            join_endpoint_values(marked, labels, "piece", "other")
            .where("piece = other")
            .drop("other")
        )

        # Every removal incident to a piece is in that piece's dependency chain, and the latest one ends the chain.
        vertex_removals = log.read().df.selectExpr(
            "explode(array(src, dst)) AS vertex", "struct(turn, priority) AS last"
        )
        latest = (
            skew_join(vertex_removals, labels, ["vertex"])
            .groupBy("piece")
            .agg(*named(last="max_by(last, last.turn)"))
        )
        aggregates = named(
            piece_edges="count_if(alive)",
            held="count(*)",
            edge="min(IF(alive, struct(src, dst), NULL))",
        )
        chains = (
            internal_edges.df.groupBy("piece")
            .agg(*aggregates)
            .join(latest, "piece", "left")
            .select("*", "edge.*")
            .select(
                "*",
                *named(
                    **{
                        name: f"nvl(last.{name}, {default})"
                        for name, default in _CHAIN_DEFAULTS.items()
                    }
                ),
            )
            .selectExpr(
                "* EXCEPT (edge, last)",
                f"piece_edges > {REMOVAL_EDGES.of(spark)} AND turn < {steps} is_open",
            )
            .selectExpr(
                "*", f"is_open AND held > {SEARCH_EDGES.of(spark)} AS is_oversized"
            )
        )
        return cls(
            internal_edges,
            store(chains, open="count_if(is_open)", oversized="count_if(is_oversized)"),
        )

    def where(self, condition: str) -> _Subcomponents:
        chains = store(
            self.chains.df.where(condition).select("piece", *_EDGE_KEYS, *ORDER)
        )
        return _Subcomponents(
            self.edges.like(
                self.edges.df.join(chains.select("piece").joinable, "piece")
            ),
            chains,
        )


@tidy
def _remove_in_rounds(pieces: _Subcomponents, log: _RemovalLog, steps: int) -> None:
    """Remove edges from large pieces until they are small, or one splits into several that each need their own task."""
    budget = _get_budget(pieces.edges.spark, steps)
    first_round = log.rounds
    edges = pieces.edges.df.select(*_EDGE_STATE_COLUMNS)
    state = _to_log_records(pieces.chains.df, OPEN)
    distributed_work = 0
    exceeds_budget = f"work > {budget.search_work}"
    counts = {kind: f"count_if(kind = '{kind}')" for kind in (REMOVED, OPEN)}

    def group_by_piece(rows: DataFrame) -> GroupedData:
        return (
            rows.toDF(*rows.columns)
            .repartition(2 * pieces.chains.rows - 1, "piece")
            .groupBy("piece")
        )

    while True:
        records = state.union(
            _to_log_records(
                log.read(first_round).df.select("piece", *_EDGE_KEYS), REMOVED
            )
        )
        if distributed_work:
            costly = Table(
                state.where(exceeds_budget).select("piece", "work"), pieces.chains.rows
            )
            records = records.union(
                _to_log_records(
                    _shared_scores(edges, records, costly, distributed_work), SCORED
                )
            )
        output = group_by_piece(edges).cogroup(group_by_piece(records))
        output = output.applyInArrow(
            lambda piece_edges, piece_records: resume_removals_in_task(
                piece_edges, piece_records, budget
            ),
            records.schema,
        )
        results = store(
            output,
            **counts,
            tasks="count(work)",
            shared_work=f"nvl(sum(IF({exceeds_budget}, work, 0)), 0)",
        )
        if results.stats[REMOVED]:
            log.append(results.df.where(f"kind = '{REMOVED}'"), results.stats[REMOVED])
        if not 0 < results.stats[OPEN] <= results.stats["tasks"]:
            return
        discard(state)
        state = results.df.where(f"kind != '{REMOVED}'")
        distributed_work = results.stats["shared_work"]


def _shared_scores(
    edges: DataFrame, notes: DataFrame, costly: Table, work: float
) -> DataFrame:
    """Compute ``(piece, src, dst, betweenness)`` for unscored blocks of over-budget pieces, each across several tasks."""
    task_budget = max(1, REMOVAL_ARCS.of(costly.spark))
    min_work, max_work = (task_budget * ratio for ratio in _SEARCH_COST_RATIO_BOUNDS)
    num_tasks = task_count(
        costly.spark, work, min_work, max(max_work, REMOVAL_ARCS.default)
    )
    shard_counts = costly.select(
        "piece", f"least(ceil(work / {work / num_tasks}D), {num_tasks}) AS shares"
    )

    def replicate_to_tasks(rows: DataFrame) -> GroupedData:
        replicated = rows.join(shard_counts.joinable, "piece").selectExpr(
            "*", "explode(sequence(0, shares - 1)) AS share"
        )
        assigned = replicated.toDF(*replicated.columns).selectExpr(
            "*", f"int(pmod(hash(piece) + share, {num_tasks})) AS task"
        )
        return assigned.repartitionById(num_tasks, "task").groupBy("task", "piece")

    schema = edges.selectExpr(
        "piece", *_EDGE_KEYS, "0D AS betweenness"
    ).schema.toNullable()
    partial_scores = (
        replicate_to_tasks(edges)
        .cogroup(replicate_to_tasks(notes))
        .applyInArrow(share_in_task, schema)
    )
    return partial_scores.groupBy("piece", *_EDGE_KEYS).agg(
        *named(betweenness="sum(betweenness)")
    )


@dataclass(frozen=True)
class _ScoredBlocks:
    """Blocks with their ``betweenness`` from before the ``removed`` edges (one per piece) were deleted.

    ``wear`` tracks rounding error as the sum of the highest scores removed since the last full recomputation.
    """

    blocks: DataFrame
    removed: Table
    wear: float

    @tidy
    def updated(self) -> DataFrame:
        """Return the remaining edges with updated scores. There are few pieces to collect, since each is oversized."""
        spark = self.removed.spark
        remaining = self.blocks.join(
            self.removed.select(*_EDGE_KEYS).joinable, _EDGE_KEYS, "left_anti"
        )
        for removal in self.removed.df.select(
            "piece", "block", "block_edges", "cut"
        ).collect():
            in_piece = col("component") == removal.piece
            removed_edge = self.removed.df.where(col("piece") == removal.piece)
            block = remaining.where(in_piece & (col("block") == removal.block))
            if removal.cut:
                deltas = betweenness_changes(
                    remaining.where(in_piece).select(
                        *_EDGE_KEYS, *named(**_UNIT_WEIGHTS)
                    ),
                    removed_edge,
                )
            elif removal.block_edges > SEARCH_EDGES.of(spark):
                deltas = betweenness_changes(
                    block.select(*_EDGE_KEYS, *_UNIT_WEIGHTS), removed_edge
                )
            else:
                rescored = block_betweenness(block).join(
                    block.selectExpr(*_EDGE_KEYS, "betweenness AS before"), _EDGE_KEYS
                )
                deltas = store(
                    rescored.selectExpr(*_EDGE_KEYS, "betweenness - before AS change")
                )
            joined = remaining.join(deltas.joinable, _EDGE_KEYS, "left")
            remaining = joined.withColumn(
                "betweenness", expr("betweenness + nvl(change, 0)")
            ).drop("change")
        return store(remaining).df


@tidy
def _remove_by_joins(
    pieces: _Subcomponents,
    log: _RemovalLog,
    steps: int,
    progress: str | None,
    earlier: _ScoredBlocks | None,
) -> _ScoredBlocks:
    """Repeatedly remove each piece's highest-betweenness edge until a piece splits or reaches ``steps`` removals."""
    blocks = blocks_by_joins(
        pieces.edges.df.where("alive").selectExpr(*_EDGE_KEYS, "piece AS component")
    )
    chains = pieces.chains.df.select("piece", *ORDER)
    wear = earlier.wear if earlier else 0.0

    def with_scores(scores: DataFrame) -> DataFrame:
        return store(
            blocks.join(scores.select(*_EDGE_KEYS, "betweenness"), _EDGE_KEYS)
        ).df

    current = with_scores(
        earlier.updated() if earlier else block_betweenness(blocks, progress)
    )
    snapshot = None
    spark, needs_joins = blocks.sparkSession, False
    while True:
        top_edges = (
            current.groupBy(*named(piece="component"))
            .agg(*named(top=_TOP_EDGE))
            .select("piece", "top.*")
        )
        next_order = {
            "priority": expr(_next_priority_sql("key", *_EDGE_KEYS)),
            "turn": col("turn") + 1,
        }
        top_edges = top_edges.join(chains, "piece").withColumns(next_order)
        top_edges = store(
            top_edges,
            low="min(betweenness)",
            high="max(betweenness)",
            fits=f"bool_or({_fits_task_sql(spark)})",
        )
        if wear > MOST_WEAR * top_edges.stats["low"]:
            current = with_scores(block_betweenness(current, progress))
            wear = 0.0
            continue
        if top_edges.stats["fits"] and REMOVAL_BLOCKS.of(spark) and not needs_joins:
            updated_blocks, chains, wear, needs_joins = _remove_block_edges(
                current, chains, wear, log, steps
            )
            discard(top_edges if updated_blocks is current else (top_edges, current))
            current = updated_blocks
            continue
        removed = _with_effects(top_edges, log.mark(pieces.edges.df))
        needs_joins = False
        log.append(removed.df, removed.rows)
        discard((snapshot, top_edges))
        snapshot = _ScoredBlocks(
            current, removed, wear := wear + top_edges.stats["high"]
        )
        if removed.stats["any_split"] or removed.stats["most_turns"] >= steps:
            return snapshot
        current = snapshot.updated()
        chains = removed.df.select("piece", *ORDER)


def _fits_task_sql(spark: SparkSession) -> str:
    return f"block_edges BETWEEN 2 AND {SEARCH_EDGES.of(spark)}"


@tidy
def _remove_block_edges(
    blocks: DataFrame, chains: DataFrame, wear: float, log: _RemovalLog, steps: int
) -> tuple[DataFrame, DataFrame, float, bool]:
    """Speculatively remove edges from each piece's top blocks, one task per block, and log the confirmed removals.

    Each task resumes from the piece's priority, assuming the other blocks are unchanged. Sorting by priority then
    reproduces the sequential removal order up to the horizon: the first point at which a block's next removal is
    unknown or might split the piece. Returns the blocks, chains and wear at that point, and whether to fall back to joins.
    """
    results, pending_blocks = _run_speculative_removals(blocks, chains, wear, steps)
    stop_points = (
        results.df.where(f"kind IN ('{OPEN}', '{BARRED}')")
        .select(pending_blocks.columns)
        .union(pending_blocks)
    )
    horizons = stop_points.groupBy("piece").agg(
        *named(horizon="min(priority)", stop="min_by(kind, priority)")
    )
    horizons = store(horizons, barred=f"bool_or(stop = '{BARRED}')")

    # Window partitions stay small: a piece's removals are bounded by the budgets of its few scheduled blocks.
    speculative = (
        results.df.where(f"kind = '{REMOVED}'")
        .drop("turn")
        .join(horizons.joinable, "piece")
    )
    turn = expr("turn + row_number() OVER (PARTITION BY piece ORDER BY priority)")
    speculative = speculative.join(chains.select("piece", "turn"), "piece").withColumn(
        "turn", turn
    )
    counts = {
        "certain": "count_if(is_certain)",
        "most_turns": "max(IF(is_certain, turn, 0))",
    }
    speculative = store(
        speculative.withColumn("is_certain", expr("priority <= horizon")), **counts
    )
    if not speculative.stats["certain"]:
        return blocks, chains, wear, True

    confirmed = speculative.where("is_certain")
    log.append(confirmed.df, speculative.stats["certain"])
    chains_by_piece = chains.union(confirmed.df.select(chains.columns)).groupBy("piece")
    chains = store(
        chains_by_piece.agg(*named(priority="max_by(priority, turn)", turn="max(turn)"))
    ).df
    remaining = blocks.join(
        confirmed.select(*_EDGE_KEYS).joinable, _EDGE_KEYS, "left_anti"
    )
    needs_joins = horizons.stats["barred"] or speculative.stats["most_turns"] >= steps
    return (
        _rescore_blocks(remaining, speculative, results),
        chains,
        max(wear, results.stats["wear"]),
        needs_joins,
    )


def _run_speculative_removals(
    blocks: DataFrame, chains: DataFrame, wear: float, steps: int
) -> tuple[Table, DataFrame]:
    """Return ``remove_block_edges_in_task`` records and ``(piece, kind, priority)`` of each piece's top unscheduled block."""
    spark = blocks.sparkSession
    edges = blocks.withColumnRenamed("component", "piece")
    max_blocks = REMOVAL_BLOCKS.of(spark)
    budget = _get_budget(spark, steps)
    top_edges = (
        edges.groupBy(*_BLOCK_KEYS).agg(*named(top=_TOP_EDGE)).select("piece", "top.*")
    )
    is_deferred = f"position > {max_blocks} OR NOT {_fits_task_sql(spark)}"
    first_deferred = named(
        rival=f"min(IF({is_deferred}, struct(position, betweenness), NULL)) OVER (PARTITION BY piece)"
    )
    top_blocks = (
        top_k_per_group(top_edges, ["piece"], "key, src, dst", max_blocks + 1)
        .select("*", *first_deferred)
        .join(chains, "piece")
    )
    is_scheduled = "nvl(position < rival.position, true)"
    top_blocks = store(top_blocks, tasks=f"count_if({is_scheduled})")

    # Removals below the first deferred block's score must wait; below the wear bound, rounding could change the order.
    min_score = expr(f"greatest(rival.betweenness, {wear / MOST_WEAR}D)")
    initial_states = top_blocks.df.where(is_scheduled).withColumns(
        {"betweenness": min_score, "wear": lit(wear)}
    )
    initial_states = _to_log_records(initial_states, OPEN, "block")
    block_edges = edges.join(
        top_blocks.where(is_scheduled).select(*_BLOCK_KEYS).joinable,
        _BLOCK_KEYS,
        "left_semi",
    )
    block_edges = block_edges.select(
        "*", *named(src_degree="0L", dst_degree="0L", alive="true")
    )
    num_tasks = 2 * top_blocks.stats["tasks"] - 1
    block_edges, block_states = (
        df.toDF(*df.columns).repartition(num_tasks, *_BLOCK_KEYS).groupBy(*_BLOCK_KEYS)
        for df in (block_edges, initial_states)
    )
    schema = initial_states.schema.toNullable()
    results = block_edges.cogroup(block_states).applyInArrow(
        lambda block, state: remove_block_edges_in_task(block, state, budget), schema
    )

    exprs = named(
        kind=f"IF({_fits_task_sql(spark)}, '{OPEN}', '{BARRED}')",
        priority=_next_priority_sql("key", *_EDGE_KEYS),
    )
    return store(results, wear="nvl(max(wear), 0)"), top_blocks.df.where(
        "position = rival.position"
    ).select("piece", *exprs)


def _rescore_blocks(
    remaining: DataFrame, speculative: Table, results: Table
) -> DataFrame:
    """Reuse a block's task scores if all of that task's removals were confirmed; otherwise recompute them."""
    modified = speculative.df.groupBy(*_BLOCK_KEYS).agg(
        *named(is_touched="bool_or(is_certain)", is_whole="bool_and(is_certain)")
    )
    task_scores = results.where(f"kind = '{SCORED}'")
    score_counts = task_scores.df.groupBy(*_BLOCK_KEYS).agg(*named(scores="count(*)"))
    modified = modified.where("is_touched").join(score_counts, _BLOCK_KEYS, "left")
    modified = store(
        modified.selectExpr(*_BLOCK_KEYS, "is_whole AND scores IS NOT NULL AS holds"),
        holds="bool_and(holds)",
    )

    scores = task_scores.df.join(
        modified.where("holds").joinable, _BLOCK_KEYS, "left_semi"
    ).select(*_EDGE_KEYS, "betweenness")
    if not modified.stats["holds"]:
        stale = modified.where("NOT holds").select("piece AS component", "block")
        recomputed = block_betweenness(
            remaining.join(stale.joinable, ["component", "block"], "left_semi")
        )
        scores = scores.union(recomputed.select(scores.columns))
    joined = remaining.join(
        store(scores.toDF(*_EDGE_KEYS, "now")).joinable, _EDGE_KEYS, "left"
    )
    return store(
        joined.withColumn("betweenness", coalesce("now", "betweenness")).drop("now")
    ).df


@tidy
def _with_effects(chosen: Table, edges: DataFrame) -> Table:
    """Add ``cut`` and volumes to each piece's chosen edge, using one BFS from its ``src`` that excludes the edge."""
    remaining = edges.where("alive").join(
        chosen.select(*_EDGE_KEYS).joinable, _EDGE_KEYS, "left_anti"
    )
    reachable = store(
        breadth_first(remaining, chosen.df.selectExpr("src AS vertex")).select("vertex")
    )
    lookups = {
        endpoint: reachable.select(f"vertex AS {endpoint}", f"true AS {endpoint}_near")
        for endpoint in _EDGE_KEYS
    }
    flagged_edges = skew_lookups(edges, lookups, "left").fillna(
        False, ["src_near", "dst_near"]
    )

    crosses_cut = "src_near != dst_near"
    endpoints_sql = f"stack(2, src, src_near, src_degree, {crosses_cut}, dst, dst_near, dst_degree, false)"
    vertices = flagged_edges.selectExpr(
        "piece", f"{endpoints_sql} AS (vertex, near, degree, crosses)"
    )
    vertices = vertices.groupBy("piece", "vertex", "near", "degree").agg(
        *named(cut="count_if(crosses)")
    )
    totals = named(
        cut="sum(cut)",
        src_volume="sum(IF(near, degree, 0))",
        dst_volume="sum(IF(near, 0, degree))",
    )
    effects = chosen.df.join(vertices.groupBy("piece").agg(*totals), "piece")
    return store(effects, any_split="bool_or(cut > 0)", most_turns="max(turn)")
