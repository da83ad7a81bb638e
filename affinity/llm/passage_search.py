"""Search one partition of documents for a block of benchmark passages.

Documents are split into overlapping passages. An inverted index stores each benchmark vector under the rarer half of
its terms, so a passage is compared only with vectors that share several of those terms, not with the whole benchmark.
Cosine similarity is computed over the passage's best-matching span, so surrounding text does not dilute a short item.

The result for each benchmark passage is independent of the other passages in the block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from affinity.llm import arrays
from affinity.llm.latent import (
    PASSAGE_TERMS,
    TermVectors,
    to_padded_matrix,
    sum_selected_rows,
    term_hashes,
    lookup_term_ids,
)

STRIDE = PASSAGE_TERMS // 2

# Spans within a passage start and end at multiples of this many terms.
_STEP = 8

# In order: the fraction of a vector's terms that are indexed, the fraction of those a passage must match (by both
# count and weight), and the minimum number of hits.
_FILED_SHARE = 0.5
_HIT_SHARE = 0.3
_LEAST_HITS = 3

_HITS_PER_BATCH = 2**19
_CANDIDATES_PER_BATCH = 512

# Number of high-order hash bits used to prefilter n-grams.
_PREFILTER_BITS = 23


@dataclass(frozen=True)
class Settings:
    """Search parameters and leak detection thresholds."""

    # Dimensions of the latent space.
    rank: int = 256
    # Maximum number of common terms. A document passage is embedded using only these and the item's own terms,
    # because rare terms from other items would only add noise.
    common_terms: int = 2**14
    # Number of benchmark passages collected and broadcast at a time. Does not affect the result.
    block_passages: int = 10_000
    # A candidate needs this cosine similarity or a shared n-gram. A leak must match this fraction of a benchmark
    # passage's term weight, in order.
    min_cosine: float = 0.3
    min_overlap: float = 0.5
    min_overlap_with_answer: float = 0.4
    # A leak shares at least this many terms, or every term of a shorter item. Items below ``min_item_terms`` are short
    # enough to occur in clean text, so a verbatim match within a longer text counts only as a mention.
    min_shared_terms: int = 8
    min_item_terms: int = 5
    # Shared terms must fall within this multiple of the item's length. A wider span would allow chance matches.
    max_spread: int = 4
    # Number of trailing terms used as the answer when an item has none.
    closing_terms: int = 4
    # A contiguous match of this many terms is a leak, regardless of how little of the item it covers.
    min_run_terms: int = 13

    @property
    def seed_terms(self) -> int:
        """The n-gram length used to generate candidates. A shorter passage is treated as a single n-gram."""
        return max(1, min(self.min_item_terms, self.min_run_terms, STRIDE))


def heaviest_common_subsequence(
    first: np.ndarray, weights: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of ``first`` and ``second`` for each row."""
    best = np.zeros((len(second), second.shape[1] + 1))
    for terms, weight in zip(first.T, weights.T):
        matched = best[:, :-1] + weight[:, None] * (second == terms[:, None])
        best[:, 1:] = np.maximum.accumulate(np.maximum(best[:, 1:], matched), axis=1)
    return best[:, -1]


def longest_common_run(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the longest common substring length of ``first`` and ``second`` for each row. Term id 0 never matches."""
    suffix_lengths = np.zeros((len(second), second.shape[1] + 1), np.int32)
    longest = np.zeros(len(second), np.int32)
    for terms in first.T:
        suffix_lengths[:, 1:] = (suffix_lengths[:, :-1] + 1) * (
            (second == terms[:, None]) & (terms[:, None] > 0)
        )
        longest = np.maximum(longest, suffix_lengths.max(axis=1))
    return longest


def _rowwise_isin(terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that appear in the same row of ``other_terms``. Term id 0 never matches."""
    return (terms[:, :, None] == other_terms[:, None]).any(axis=2) & (terms > 0)


@dataclass(frozen=True)
class _Postings:
    """Posting lists that map each key to benchmark passages. Keys start at 1, and key 0 has no postings."""

    passages: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, passages: np.ndarray, key_count: int) -> "_Postings":
        return cls(
            passages[np.argsort(keys)],
            arrays.lengths_to_bounds(np.bincount(keys, minlength=key_count + 1)),
        )

    def sizes(self, keys: np.ndarray) -> np.ndarray:
        return self.bounds[keys + 1] - self.bounds[keys]

    def hits(self, keys: np.ndarray, radix: int) -> tuple[np.ndarray, np.ndarray]:
        """Look up each row of keys. Return the sorted hits, encoded as ``passage * radix + row``, and their keys."""
        row, key, _ = arrays.count_distinct_cells(
            np.arange(len(keys))[:, None], keys, len(self.bounds)
        )
        sizes = self.sizes(key)
        positions = np.repeat(
            self.bounds[key + 1] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        encoded = self.passages[positions] * (radix * len(self.bounds)) + np.repeat(
            row * len(self.bounds) + key, sizes
        )
        return np.divmod(np.sort(encoded), len(self.bounds))


class _RareTermIndex:
    """An inverted index of benchmark vectors, keyed by their rarest terms.

    A candidate must reach a minimum hit count and hit weight. The count is higher when a leak can omit only a few
    terms. Each repeated occurrence of a term has its own key, so an item that repeats two words does not match text
    that contains them only once.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, settings: Settings):
        lengths, (terms, occurrences) = np.count_nonzero(
            terms, axis=1
        ), self._occurrences(terms)
        num_indexed = np.clip(
            np.ceil(_FILED_SHARE * lengths), settings.min_shared_terms, lengths
        )
        num_indexed[lengths < settings.min_item_terms] = 0
        max_missing = np.maximum(lengths - settings.min_shared_terms, 0)
        min_hits = np.max(
            [
                num_indexed - max_missing,
                np.ceil(_HIT_SHARE * num_indexed),
                np.minimum(num_indexed, _LEAST_HITS),
            ],
            axis=0,
        )

        is_indexed = (
            np.argsort(-idf[terms], kind="stable").argsort() < num_indexed[:, None]
        )
        self._most = np.zeros(len(idf), np.int64)
        np.maximum.at(self._most, terms[is_indexed], occurrences[is_indexed])
        self._keys_before = arrays.lengths_to_bounds(self._most)
        self.postings = _Postings.of(
            self.keys(terms)[is_indexed],
            np.nonzero(is_indexed)[0],
            self._keys_before[-1],
        )
        self._weights = np.append(0.0, np.repeat(idf, self._most))
        self._needed = np.array(
            [min_hits, _HIT_SHARE * (idf[terms] * is_indexed).sum(axis=1)]
        )

    def candidates(
        self, keys: np.ndarray, has_next: np.ndarray, radix: int
    ) -> np.ndarray:
        """Return the pairs that meet the hit thresholds, encoded as ``passage * radix + row``.

        A row's hits include those of the next row if it belongs to the same document.
        """
        hit_pairs, hit_keys = self.postings.hits(keys, radix)
        starts = np.flatnonzero(arrays.run_start_mask(hit_pairs))
        hits = np.array(
            [
                np.diff(starts, append=len(hit_pairs)),
                np.add.reduceat(self._weights[hit_keys], starts),
            ]
        )
        pairs = hit_pairs[starts]
        adjacent_idx = np.flatnonzero(
            (np.diff(pairs) == 1) & has_next[pairs[:-1] % radix]
        )
        hits[:, adjacent_idx] += hits[:, adjacent_idx + 1]
        return pairs[(hits >= self._needed[:, pairs // radix]).all(axis=0)]

    def keys(self, terms: np.ndarray) -> np.ndarray:
        """Map rows of term ids to the index key of each occurrence, or 0 if it is not indexed."""
        terms, occurrences = self._occurrences(terms)
        return (self._keys_before[terms] + occurrences) * (
            occurrences <= self._most[terms]
        )

    @staticmethod
    def _occurrences(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row sorted, along with the one-based occurrence number of each term within its row."""
        ordered = np.sort(terms, axis=1)
        positions = np.arange(terms.shape[1])
        return ordered, positions + 1 - np.maximum.accumulate(
            positions * (np.diff(ordered, prepend=-1) > 0), axis=1
        )


class _NgramIndex:
    """An index of all n-grams of ``length`` terms in the benchmark passages. Shorter passages are indexed whole."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, length: int):
        lengths = np.minimum(np.diff(bounds), length)
        passage_idx = arrays.row_indices(bounds)
        self.lengths = np.unique(lengths).tolist()
        ngram_hashes = []
        ngram_passages = []
        for length in self.lengths:
            starts = arrays.window_starts(bounds, length)
            starts = starts[lengths[passage_idx[starts]] == length]
            ngram_hashes.append(arrays.window_hashes(hashes, length)[starts])
            ngram_passages.append(passage_idx[starts])
        self._hashes, ngram_ids = np.unique(
            np.concatenate(ngram_hashes), return_inverse=True
        )
        self.postings = _Postings.of(
            ngram_ids + 1, np.concatenate(ngram_passages), len(self._hashes)
        )
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._slots(self._hashes)] = True

    def find(self, hashes: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
        """Return the key of the n-gram of ``length`` terms starting at each position, or 0 if it is not indexed."""
        starts = arrays.window_starts(bounds, length)
        keys = np.zeros(len(hashes), np.int32)
        ngram_hashes = arrays.window_hashes(hashes, length)
        starts = starts[self._sieve[self._slots(ngram_hashes[starts])]]
        keys[starts] = (
            arrays.find_sorted_indices(ngram_hashes[starts], self._hashes) + 1
        )
        return keys

    @staticmethod
    def _slots(ngram_hashes: np.ndarray) -> np.ndarray:
        return (ngram_hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


class PassageIndex:
    """A search index over ``(item_id, terms, answer)`` rows. ``space`` must cover their terms and ``common_terms``."""

    def __init__(
        self,
        block: pa.Table,
        space: TermVectors,
        common_terms: np.ndarray,
        settings: Settings,
    ):
        self._space = space
        self._settings = settings
        self._item_ids = block["item_id"].combine_chunks()
        self._is_common = np.append(False, np.isin(space.hashes, common_terms))
        self._answers, self._answer_bounds = arrays.from_lists(block["answer"])
        hashes, bounds = arrays.from_lists(block["terms"])
        self._terms, _ = to_padded_matrix(
            lookup_term_ids(hashes.view(np.uint64), space.hashes),
            bounds,
            PASSAGE_TERMS,
            0,
        )
        self._lengths, self._vectors = np.diff(bounds), sum_selected_rows(
            space.vectors, self._terms
        )
        self._runs = _NgramIndex(hashes.view(np.uint64), bounds, settings.seed_terms)
        self._index = _RareTermIndex(self._terms, space.idf, settings)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the confirmed matches for batches of ``(key, text)`` rows."""
        for docs in (
            batch[rows] for batch in batches for rows in arrays.slices(batch["text"])
        ):
            yield from self._matches(docs)

    def _matches(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the confirmed matches for one batch of documents.

        A passage is two consecutive chunks of ``STRIDE`` terms, verified with one extra chunk of context on each side.
        """
        hashes, bounds = term_hashes(docs["text"])
        positions, chunk_bounds = to_padded_matrix(
            np.arange(len(hashes), dtype=np.int32), bounds, STRIDE, -1
        )
        term_ids = np.pad(lookup_term_ids(hashes, self._space.hashes), (0, 1))
        doc_idx = arrays.row_indices(chunk_bounds)
        ngram_keys = np.hstack(
            [
                np.pad(self._runs.find(hashes, bounds, n), (0, 1))[positions]
                for n in self._runs.lengths
            ]
        )
        signed_hashes = np.pad(hashes.view(np.int64), (0, 1))

        for chunk_idx, benchmark_idx, shares_ngram in self._candidates(
            self._index.keys(term_ids[positions]), ngram_keys, doc_idx
        ):
            windows = positions[chunk_idx, :1] + np.arange(-STRIDE, 3 * STRIDE)
            windows[
                (windows < bounds[doc_idx[chunk_idx], None])
                | (windows >= bounds[doc_idx[chunk_idx] + 1, None])
            ] = -1
            cosine = self._cosines(benchmark_idx, term_ids[windows[:, STRIDE:-STRIDE]])
            shortlist = np.flatnonzero(
                shares_ngram | (cosine >= self._settings.min_cosine)
            )
            confirmed, overlap, answer_found = self._confirm(
                benchmark_idx[shortlist],
                term_ids[windows[shortlist]],
                signed_hashes[windows[shortlist]],
            )
            match_idx = shortlist[confirmed]
            length = self._lengths[benchmark_idx[match_idx]]
            doc_length = np.diff(bounds)[doc_idx[chunk_idx[match_idx]]]
            yield pa.record_batch(
                {
                    "key": docs["key"].take(doc_idx[chunk_idx[match_idx]]),
                    "item_id": self._item_ids.take(benchmark_idx[match_idx]),
                    "is_leak": (length >= self._settings.min_item_terms)
                    | (length == doc_length),
                    "overlap": overlap,
                    "answer_found": answer_found,
                    "cosine": cosine[match_idx].astype(float).round(3),
                }
            )

    def _candidates(
        self, term_keys: np.ndarray, ngram_keys: np.ndarray, doc_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidates in batches of (passage's first chunk, benchmark passage, whether they share an n-gram)."""
        has_next = np.append(doc_idx[1:] == doc_idx[:-1], False)
        cumulative_hits = np.cumsum(
            self._index.postings.sizes(term_keys).sum(axis=1)
            + self._runs.postings.sizes(ngram_keys).sum(axis=1)
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(
                    arrays.run_start_mask(cumulative_hits // _HITS_PER_BATCH)
                ),
                len(term_keys),
            ]
        ):
            radix = end - start + 1
            term_pairs = self._index.candidates(
                term_keys[start : end + 1], has_next[start:], radix
            )
            ngram_pairs = arrays.distinct(
                self._runs.postings.hits(ngram_keys[start:end], radix)[0]
            )
            pairs = arrays.distinct(
                np.append(term_pairs[start + term_pairs % radix < end], ngram_pairs)
            )
            for offset in range(0, len(pairs), _CANDIDATES_PER_BATCH):
                batch = pairs[offset : offset + _CANDIDATES_PER_BATCH]
                yield start + batch % radix, batch // radix, arrays.find_sorted_indices(
                    batch, ngram_pairs
                ) >= 0

    def _cosines(self, benchmark_idx: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Return the maximum cosine similarity over each passage's spans.

        Spans with a smaller norm than the benchmark vector are penalized. Otherwise, a single shared rare term would
        be enough to score highly.
        """
        masked_terms = passages * (
            _rowwise_isin(passages, self._terms[benchmark_idx])
            | self._is_common[passages]
        )
        step_vectors = (
            sum_selected_rows(self._space.vectors, step)
            for step in np.hsplit(masked_terms, range(0, PASSAGE_TERMS, _STEP))
        )
        prefix_sums = np.stack(list(accumulate(step_vectors)), axis=1)
        # Dot products of the prefix sums give each span's norm and its dot product with the item vector.
        item_vectors = self._vectors[benchmark_idx]
        gram = prefix_sums @ prefix_sums.transpose(0, 2, 1)
        item_dots = (prefix_sums * item_vectors[:, None]).sum(axis=2)
        prefix_sq_norms = gram.diagonal(axis1=1, axis2=2)
        item_sq_norms = np.maximum(
            (item_vectors * item_vectors).sum(axis=1), np.finfo(np.float32).eps
        )[:, None, None]
        span_sq_norms = np.maximum(
            prefix_sq_norms[:, None] + prefix_sq_norms[:, :, None] - 2 * gram,
            item_sq_norms,
        )
        return np.triu(
            (item_dots[:, None] - item_dots[:, :, None])
            / np.sqrt(item_sq_norms * span_sq_norms)
        ).max(axis=(1, 2))

    def _confirm(
        self, benchmark_idx: np.ndarray, windows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidates and return the matching indices, their overlaps and whether each answer was found."""
        settings = self._settings
        lengths = self._lengths[benchmark_idx]
        terms = self._terms[benchmark_idx, : lengths.max(initial=0)]
        is_verbatim = longest_common_run(terms, windows) >= np.minimum(
            lengths, settings.min_run_terms
        )
        overlap = np.zeros(len(benchmark_idx))
        threshold = min(settings.min_overlap, settings.min_overlap_with_answer)
        weights = self._space.idf[terms].astype(float)
        unordered_overlap = (
            (weights * _rowwise_isin(terms, windows)).sum(axis=1) / weights.sum(axis=1)
        ).round(6)
        may_match = is_verbatim | (
            (unordered_overlap >= threshold) & (lengths >= settings.min_item_terms)
        )
        overlap[may_match] = self._overlaps(terms[may_match], windows[may_match])

        # If the full window meets the threshold, check each span that starts with one of the item's terms.
        pending = np.flatnonzero(~is_verbatim & (overlap >= threshold))
        rows, start = np.nonzero(_rowwise_isin(windows[pending], terms[pending]))
        end = np.minimum(
            start + settings.max_spread * lengths[pending[rows]], windows.shape[1]
        )
        is_longest = arrays.run_start_mask(rows) | arrays.run_start_mask(end)
        rows = pending[rows[is_longest]]
        positions = np.arange(windows.shape[1])
        spans = windows[rows] * (
            (positions >= start[is_longest, None]) & (positions < end[is_longest, None])
        )
        num_shared = heaviest_common_subsequence(terms[rows], terms[rows] > 0, spans)
        has_min_terms = num_shared >= np.minimum(
            lengths[rows], settings.min_shared_terms
        )
        overlap[pending] = 0
        np.maximum.at(
            overlap,
            rows[has_min_terms],
            self._overlaps(terms[rows[has_min_terms]], spans[has_min_terms]),
        )

        shortlist = np.flatnonzero(is_verbatim | (overlap >= threshold))
        answer_found = np.array(
            [self._has_answer(hashes[i], benchmark_idx[i]) for i in shortlist], bool
        )
        confirmed = (
            is_verbatim[shortlist]
            | answer_found
            | (overlap[shortlist] >= settings.min_overlap)
        )
        return (
            shortlist[confirmed],
            overlap[shortlist[confirmed]],
            answer_found[confirmed],
        )

    def _overlaps(self, terms: np.ndarray, windows: np.ndarray) -> np.ndarray:
        weights = self._space.idf[terms].astype(float)
        return (
            heaviest_common_subsequence(terms, weights, windows) / weights.sum(axis=1)
        ).round(6)

    def _has_answer(self, window: np.ndarray, benchmark_idx: int) -> bool:
        answer = self._answers[
            self._answer_bounds[benchmark_idx] : self._answer_bounds[benchmark_idx + 1]
        ]
        return (
            (np.lib.stride_tricks.sliding_window_view(window, len(answer)) == answer)
            .all(axis=1)
            .any()
        )
