"""Score text likelihood with a byte-level context-tree model and a word-unigram baseline trained on a corpus.

Both models lowercase A-Z, split the text into words and append an end-of-text marker. For the context tree, the words
are joined by single spaces and terminated by a line feed, which also left-pads the context at the start of the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from affinity.llm import arrays
from affinity.llm.context_tree import MAX_DEPTH, SUBTREE_DEPTH, ContextTree
from affinity.llm.key_sums import (
    count_keys,
    most_frequent,
    sum_frequent_keys,
    sum_remaining_keys,
)
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

_END_KEY = 0
_END_BYTE = b"\n"


@dataclass(frozen=True)
class LanguageModel:
    """A corpus's word counts, keyed by 64-bit hash, and its context tree."""

    words: Table
    tree: ContextTree

    @classmethod
    def train(cls, docs: DataFrame, depth: int = 4) -> LanguageModel:
        """Train on ``text`` with ``depth`` bytes of context. Nulls are treated as empty, and duplicate rows each count.

        Each task holds the n-grams that share their last two context bytes, at most ``256 ** (depth - 1)`` of them.
        """
        if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
            raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
        return cls(
            count_keys(docs, _word_keys),
            ContextTree.of(count_keys(docs, partial(_byte_ngrams, depth)), depth),
        )

    @tidy
    def score(self, docs: DataFrame, broadcast_keys: int = 1_000_000) -> DataFrame:
        """Return one row of scores per input row, even for duplicate or null ids. Other columns are ignored.

        ``score`` is the text's log10 probability under the context tree, and ``bits_per_byte`` is its code length
        divided by ``n_bytes``. ``base_score`` is its log10 probability under a unigram model with add-one smoothing:
        the sum of ``log10((c + 1) / (N + V + 1))`` over its ``n_tokens``, where ``c`` is the token's training count,
        ``N`` is ``train_tokens`` and ``V`` is the vocabulary size. ``n_known`` counts the tokens with ``c > 0``.
        Null or empty text is scored as just the end-of-text marker. A model trained on no data uses 8 bits per byte.
        ``broadcast_keys`` limits how many words, and how many n-grams, are broadcast. It does not affect the result.
        """
        log_count_expr = "log10(n + 1) AS value"
        frequent_words = (
            most_frequent(self.words, broadcast_keys).select("key", log_count_expr).df
        )
        frequent_ngrams = self.tree.log10_probabilities(
            most_frequent(self.tree.counts, broadcast_keys).df
        )
        frequent_sums = docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            sum_frequent_keys("text", _word_keys, frequent_words).alias("words"),
            sum_frequent_keys(
                "text", partial(_byte_ngrams, self.tree.depth), frequent_ngrams
            ).alias("grams"),
        )
        partial_scores = store(frequent_sums).df

        rare_words = partial_scores.selectExpr("row", "explode(words.rest) AS key")
        rare_ngrams = partial_scores.selectExpr("row", "explode(grams.rest) AS key")
        rare_word_sums = sum_remaining_keys(
            rare_words, self.words.select("key", log_count_expr)
        ).toDF("row", "more_known", "more_base")
        ngram_log_probs = store(
            self.tree.log10_probabilities(rare_ngrams.select("key").distinct())
        )
        rare_ngram_sums = sum_remaining_keys(rare_ngrams, ngram_log_probs).selectExpr(
            "row", "total AS more_score"
        )

        train_tokens = self.words.stats["total"]
        score_expr = "(grams.total + coalesce(more_score, 0))"
        smoothed_total = train_tokens + self.words.rows + 1
        return (
            partial_scores.join(rare_word_sums, "row", "left")
            .join(rare_ngram_sums, "row", "left")
            .selectExpr(
                "doc_id",
                "words.keys AS n_tokens",
                "words.found + coalesce(more_known, 0) AS n_known",
                f"{train_tokens}L AS train_tokens",
                f"words.total + coalesce(more_base, 0) - words.keys * log10({smoothed_total}) AS base_score",
                f"{score_expr} AS score",
                "grams.keys AS n_bytes",
                f"-{score_expr} / log10(2) / grams.keys AS bits_per_byte",
            )
        )


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.WordBatch.of(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_KEY)
    return keys, words.bounds + np.arange(len(words.bounds))


def _byte_ngrams(depth: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each byte and its ``depth`` preceding bytes as the low-order bytes of a big-endian integer."""
    words = arrays.WordBatch.of(pc.ascii_lower(texts))
    normalized = pc.binary_join(arrays.to_lists(words.values, words.bounds), b" ")
    data, padded_offsets = arrays.from_binary(
        pc.binary_join_element_wise(_END_BYTE * 7, normalized, _END_BYTE, b"")
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    ends_in_text = np.ones(len(windows), bool)
    ends_in_text[(padded_offsets[1:-1, None] - np.arange(1, 8)).ravel()] = False
    ngrams = windows.astype(np.int64)[ends_in_text] & (256 ** (depth + 1) - 1)
    return ngrams, padded_offsets - 7 * np.arange(len(padded_offsets))
