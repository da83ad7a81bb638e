"""Find token n-grams shared by multiple pages, using a suffix array over the concatenated pages."""

import numpy as np

from affinity.llm import arrays


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Tokens must be non-negative.

    Uses prefix doubling (Larsson and Sadakane, 2007): each round sorts only the suffixes that are still tied.
    """
    size, length = len(tokens), 1
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.append(tokens.astype(np.int64), -1)
    radix = max(size, rank.max()) + 2
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * radix + rank[np.minimum(suffixes + length, size)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = arrays.run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        length = 2 * length
    return order


def ngram_page_counts(
    tokens: np.ndarray,
    page_bounds: np.ndarray,
    length: int,
    page_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Count the pages containing the ``length``-token n-gram at each position, or 1 if it runs past the page's end.

    Suffixes that begin with the same n-gram are adjacent in the suffix array, so each n-gram maps to one interval.
    ``page_mask`` selects the pages to count and defaults to all pages.
    """
    order = suffix_array(tokens)
    page_ids = arrays.row_indices(page_bounds)
    order = order[order + length <= page_bounds[page_ids[order] + 1]]
    matching = np.arange(1, len(order))
    for offset in range(length):
        matching = matching[
            tokens[order[matching] + offset] == tokens[order[matching - 1] + offset]
        ]

    matches_previous = np.zeros(len(order) + 1, bool)
    matches_previous[matching] = True
    in_interval = matches_previous[:-1] | matches_previous[1:]
    starts = order[in_interval]
    interval_ids = np.cumsum(~matches_previous[:-1][in_interval])
    counts = np.ones(len(tokens), np.int64)
    weights = np.ones(len(page_bounds)) if page_mask is None else page_mask
    counts[order] = weights[page_ids[order]]
    ngram_ids, ngram_pages = np.divmod(
        arrays.distinct(interval_ids * len(page_bounds) + page_ids[starts]),
        len(page_bounds),
    )
    counts[starts] = np.bincount(ngram_ids, weights[ngram_pages])[interval_ids]
    return counts
