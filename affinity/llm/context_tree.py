"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, most significant bit first. Each decision has a tree of contexts:
the empty context, the previous byte, the previous two bytes, and so on. Every node holds a Krichevsky-Trofimov (KT)
estimate. Its weighted probability is the mean of its own probability and the product of its children's, which mixes all
depths. These probabilities depend only on counts, not on order, so the model can be built from corpus-wide counts of
(context, next byte) pairs.

An *n-gram* packs a context and the next byte into one integer, with the next byte least significant. A *node* id packs
a context and, in the lowest byte, a 1 followed by the bits decided so far. The subtrees under each two-byte context are
independent and are computed in parallel. The upper levels (``crown``) have at most 257 * 255 nodes regardless of corpus
size. A subtree with too many n-grams for one task is split on a third context byte, and its 255 root nodes are added to
the upper levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from affinity.functions.expressions import named
from affinity.plans.limits import SLICE_ROWS
from affinity.plans.stored import Table, store

# Subtrees are rooted at SUBTREE_DEPTH. At MAX_DEPTH an n-gram still fits in a signed 64-bit integer.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6

_SUBTREE = f"shiftright(key, 8) & {256**SUBTREE_DEPTH - 1}"


@dataclass(frozen=True)
class _Nodes:
    """Node ids with their counts of 0 and 1 bits and the natural log of their weighted probability."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None = None


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth, sorted by id, each with its KT estimate of a 1 bit and that estimate's mixture weight."""

    depth: int
    ids: np.ndarray
    estimate: np.ndarray
    share: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A trained model: ``(key, n)`` n-gram counts and the upper levels of the tree (``crown``), deepest first.

    ``divided`` lists each oversized ``subtree`` and the number of ``parts`` it is split into.
    """

    counts: Table
    depth: int
    divided: Table
    crown: list[_Level]

    @classmethod
    def of(cls, counts: Table, depth: int) -> ContextTree:
        """Build the weighted tree from n-gram counts whose contexts are ``depth`` bytes long."""
        num_parts_expr = f"least(ceil(count(*) / {SLICE_ROWS.of(counts.spark)}), {256 if depth > SUBTREE_DEPTH else 1})"
        split_subtrees = store(
            counts.df.groupBy(*named(subtree=_SUBTREE))
            .agg(*named(parts=num_parts_expr))
            .where("parts > 1")
        )

        def compute_roots(ngram_counts: pa.Table) -> pa.Table:
            root_depth = ngram_counts["top"][0].as_py()
            _, nodes = _compute_weighted_levels(
                _build_leaves(ngram_counts), range(depth, root_depth - 1, -1)
            )
            return pa.table(
                vars(nodes)
                | {
                    "ids": nodes.ids & _node_mask(root_depth - 1),
                    "top": np.full(len(nodes.ids), root_depth),
                }
            )

        schema = (
            "ids bigint, zeros double, ones double, log_weighted double, top bigint"
        )
        roots_df = _group_by_subtree(counts.df, split_subtrees).applyInArrow(
            compute_roots, schema
        )
        root_depths, *sums = (
            column.to_numpy()
            for column in roots_df.groupBy("top", "ids")
            .sum(*roots_df.columns[1:4])
            .toArrow()
        )
        is_split = root_depths > SUBTREE_DEPTH
        merged_levels, merged_roots = _compute_weighted_levels(
            _Nodes(*(column[is_split] for column in sums)),
            range(SUBTREE_DEPTH, SUBTREE_DEPTH + 1),
        )
        subtrees = _Nodes(
            *(
                np.append(column[~is_split], merged_column)
                for column, merged_column in zip(sums, vars(merged_roots).values())
            )
        )
        return cls(
            counts,
            depth,
            split_subtrees,
            merged_levels
            + _compute_weighted_levels(subtrees, range(SUBTREE_DEPTH - 1, -1, -1))[0],
        )

    def log10_probabilities(self, ngrams_df: DataFrame) -> DataFrame:
        """Return ``(key, value)`` with log10 P(byte | context) for distinct n-grams, even if unseen in training."""
        depth, upper_levels = self.depth, self.crown

        def predict(queries: pa.Table, train_counts: pa.Table) -> pa.Table:
            keys = queries["key"].to_numpy()
            levels = (
                _compute_weighted_levels(
                    _build_leaves(train_counts),
                    range(depth, queries["top"][0].as_py() - 1, -1),
                )[0]
                if len(keys)
                else []
            )
            return pa.table(
                {
                    "key": keys,
                    "value": _log10_probabilities(keys, levels + upper_levels),
                }
            )

        query_groups, train_groups = (
            _group_by_subtree(df, self.divided)
            for df in (ngrams_df.select("key"), self.counts.df)
        )
        return query_groups.cogroup(train_groups).applyInArrow(
            predict, "key bigint, value double"
        )


def _group_by_subtree(ngrams_df: DataFrame, split_subtrees: Table) -> GroupedData:
    """Group n-grams by subtree, and by part if it is split. ``top`` is the shallowest depth exclusive to a group."""
    joined_df = ngrams_df.selectExpr("*", f"{_SUBTREE} AS subtree").join(
        split_subtrees.joinable, "subtree", "left"
    )
    return joined_df.selectExpr(
        *(f"{name} AS {name}" for name in (*ngrams_df.columns, "subtree")),
        f"(shiftright(key, {8 * SUBTREE_DEPTH + 8}) & 255) % nvl(parts, 1) AS part",
        f"{SUBTREE_DEPTH} + int(parts IS NOT NULL) AS top",
    ).groupBy("subtree", "part")


def _node_mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1


def _bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight leaf node ids of each n-gram and the bit observed at each."""
    prefixed_bytes = (ngrams & 255 | 256)[:, None]
    remaining_bits = np.arange(8, 0, -1)
    return ((ngrams & ~255)[:, None] | prefixed_bytes >> remaining_bits).ravel(), (
        prefixed_bytes >> (remaining_bits - 1) & 1
    ).ravel()


def _build_leaves(ngram_counts: pa.Table) -> _Nodes:
    leaf_ids, bits = _bit_decisions(ngram_counts["key"].to_numpy())
    counts = np.repeat(ngram_counts["n"].to_numpy(), 8)
    return _Nodes(leaf_ids, counts * (1 - bits), counts * bits)


def _compute_weighted_levels(
    nodes: _Nodes, depths: range
) -> tuple[list[_Level], _Nodes]:
    """Aggregate nodes bottom-up over decreasing depths. Return one level per depth and the nodes at the last depth."""
    levels = []
    for depth in depths:
        ids, parent_indices = np.unique(
            nodes.ids & _node_mask(depth), return_inverse=True
        )
        zeros = np.bincount(parent_indices, nodes.zeros)
        ones = np.bincount(parent_indices, nodes.ones)
        log_kt_term = log_weighted = _log_kt_probability(zeros, ones)
        if nodes.log_weighted is not None:
            log_kt_term = log_kt_term - math.log(2)
            log_weighted = np.logaddexp(
                log_kt_term,
                np.bincount(parent_indices, nodes.log_weighted) - math.log(2),
            )
        levels.append(
            _Level(
                depth,
                ids,
                (ones + 0.5) / (zeros + ones + 1),
                np.exp(log_kt_term - log_weighted),
            )
        )
        nodes = _Nodes(ids, zeros, ones, log_weighted)
    return levels, nodes


def _log10_probabilities(ngrams: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Mix the estimates bottom-up along each bit's context path. Unseen contexts give a bit probability 0.5."""
    leaf_ids, bits = _bit_decisions(ngrams)
    prob_one = np.full(len(leaf_ids), 0.5)
    for level in (level for level in levels if len(level.ids)):
        query_ids = leaf_ids & _node_mask(level.depth)
        indices = np.minimum(np.searchsorted(level.ids, query_ids), len(level.ids) - 1)
        weights = np.where(level.ids[indices] == query_ids, level.share[indices], 0)
        prob_one = weights * level.estimate[indices] + (1 - weights) * prob_one
    return np.log10(np.where(bits, prob_one, 1 - prob_one)).reshape(-1, 8).sum(axis=1)


def _log_kt_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()], float)[
        inverse_indices
    ]
