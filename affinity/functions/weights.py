"""Similarity measures, expressed as sums over the shared members of two sets or rating histories."""

# Mean-centred rating. Differences caused only by rounding error in the mean are treated as zero.
DEVIATION = "IF(abs(stars - mean_stars) < 1e-12, 0, stars - mean_stars)"

# A rating minus the mean of the other ratings; null if there are none.
LEAVE_ONE_OUT_DEVIATION = f"try_divide({DEVIATION} * rating_count, rating_count - 1)"

# Terms summed over shared members to compute the cosine similarity of two value columns.
COSINE_TERMS = {
    "dot": "value_1 * value_2",
    "norm_1": "value_1 * value_1",
    "norm_2": "value_2 * value_2",
}

# Cosine similarity, rounded to 9 decimals so that floating-point error cannot make a zero weight non-zero.
# Adding 0 normalises -0.0 to 0.0.
COSINE = "(rint(coalesce(try_divide(dot, sqrt(norm_1 * norm_2)), 0) * 1e9) / 1e9 + 0)"

# Jaccard similarity (intersection over union); null for two empty sets.
JACCARD = "try_divide(shared, size_1 + size_2 - shared)"


def pair_aggregates(terms: dict[str, str]) -> dict[str, str]:
    """Build aggregates over a pair's shared members: their count, as ``shared``, and the sum of each term."""
    return {
        "shared": "count(*)",
        **{name: f"sum({term})" for name, term in terms.items()},
    }
