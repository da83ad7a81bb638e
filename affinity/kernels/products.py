"""Top-k dot products between a bounded slice of users and a bounded band of businesses."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of scores computed at once, small enough to fit in the CPU cache.
_SCORES_PER_BLOCK = 100_000


def top_k_in_band(users: pa.Table, businesses: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` businesses in the band as ``(user_id, position, business_id, score)``.

    Ties are broken by ascending id. Businesses in the user's ``rated`` list and scores below the user's ``floor``
    are excluded.
    """
    businesses = businesses.sort_by("business_id")
    business_factors = _factors(businesses).reshape(len(businesses), -1).T.copy()
    user_factors = _factors(users).reshape(-1, len(business_factors))
    rated = users["rated"].combine_chunks()
    rated_rows = rated.value_parent_indices().to_numpy()
    rated_cols = pc.index_in(rated.flatten(), businesses["business_id"]).to_numpy()

    top_indices = np.zeros((len(users), k), np.int64)
    scores = np.zeros((len(users), k))
    step = max(1, _SCORES_PER_BLOCK // len(businesses))
    for start in range(0, len(users), step):
        block = user_factors[start : start + step] @ business_factors
        rated_slice = slice(*np.searchsorted(rated_rows, [start, start + step]))
        block[rated_rows[rated_slice] - start, rated_cols[rated_slice]] = -np.inf
        block_rows = np.arange(len(block))
        for rank in range(k):
            best = block.argmax(axis=1)
            top_indices[start + block_rows, rank], scores[start + block_rows, rank] = (
                best,
                block[block_rows, best],
            )
            block[block_rows, best] = -np.inf

    rows, ranks = np.nonzero(
        np.isfinite(scores) & (scores >= users["floor"].to_numpy()[:, None])
    )
    return pa.table(
        {
            "user_id": users["user_id"].take(rows),
            "position": (ranks + 1).astype(np.int32),
            "business_id": businesses["business_id"].take(top_indices[rows, ranks]),
            "score": scores[rows, ranks],
        }
    )


def _factors(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["factors"]).to_numpy().astype(np.float64)
