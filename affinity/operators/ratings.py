"""Rating matrix operators: cleaning, merging, means, deviations and similarity weights.

``by`` is ``"user"`` or ``"business"``. Functions that take a ``Table`` expect the output of ``rating_matrix``.
"""

from pyspark.sql import DataFrame

from affinity.functions.expressions import explode_by_kind, named, ordered_pair
from affinity.functions.weights import (
    COSINE,
    COSINE_TERMS,
    DEVIATION,
    LEAVE_ONE_OUT_DEVIATION,
    pair_aggregates,
)
from affinity.operators.cooccurrence import cooccurrence_pairs
from affinity.operators.dictionary import NumberedMatrix
from affinity.operators.relational import lookup_or_default, drop_null_ids
from affinity.operators.setjoins import overlap_join
from affinity.operators.sets import shared_members, with_sizes
from affinity.plans.ordering import top_k_per_group
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store

LOWEST_STARS, HIGHEST_STARS = 1, 5
VALID_STARS = f"stars BETWEEN {LOWEST_STARS} AND {HIGHEST_STARS}"

# Cold-start default used by the mean-based and neighbour-based predictors for an id with no ratings.
NEUTRAL_STARS = 3.0

OTHER_KIND = {"user": "business", "business": "user"}


def with_valid_stars(df: DataFrame) -> DataFrame:
    """Return the rows whose stars are within the rating scale."""
    return df.where(VALID_STARS)


def deduplicate_ratings(ratings: DataFrame, keep: str = "max") -> DataFrame:
    """Drop incomplete ratings and deduplicate user-business pairs, combining stars with the SQL aggregate ``keep``."""
    non_null = drop_null_ids(ratings).where("stars IS NOT NULL")
    return non_null.groupBy("user_id", "business_id").agg(
        *named(stars=f"{keep}(stars)")
    )


def rating_matrix(ratings: DataFrame, keep: str = "max") -> Table:
    """Materialize the result of ``deduplicate_ratings``, with the global mean in ``stats["mean_stars"]``."""
    return store(deduplicate_ratings(ratings, keep), mean_stars="avg(stars)")


def union_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both inputs, setting ``source`` to ``train`` or ``test`` and dropping rows with a null id."""
    combined = train.selectExpr("'train' AS source", "*").unionByName(
        test.selectExpr("'test' AS source", "*"), allowMissingColumns=True
    )
    return drop_null_ids(combined)


def merge_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ratings, returning one row per pair with an ``outcome`` of ``inserted``, ``updated`` or ``unchanged``.

    Incoming stars take precedence. Duplicate pairs within either input resolve to their highest stars.
    """
    combined = existing.selectExpr(
        "user_id", "business_id", "stars AS old", "NULL AS new"
    ).union(incoming.selectExpr("user_id", "business_id", "NULL", "stars"))
    outcome = "CASE WHEN max(old) IS NULL THEN 'inserted' WHEN max(old) != max(new) THEN 'updated' ELSE 'unchanged' END"
    return combined.groupBy("user_id", "business_id").agg(
        *named(stars="coalesce(max(new), max(old))", outcome=outcome)
    )


def rating_profiles(ratings: DataFrame, by: str) -> DataFrame:
    """Collect each user's businesses, or each business's users, sorted by id, with ``stars`` in the same order."""
    other_kind = OTHER_KIND[by]
    return (
        deduplicate_ratings(ratings)
        .groupBy(f"{by}_id")
        .agg(
            *named(
                profile=f"sort_array(collect_list(struct({other_kind}_id AS id, stars)))",
                rating_count="count(*)",
            )
        )
        .selectExpr(
            f"{by}_id",
            f"profile.id AS {other_kind}_ids",
            "profile.stars AS stars",
            "rating_count",
        )
    )


def mean_ratings(matrix: DataFrame) -> DataFrame:
    """Return ``(kind, id, rating_count, mean_stars)`` for every user and business. Expects deduplicated ratings."""
    exploded = matrix.selectExpr(*explode_by_kind("stars"))
    return exploded.groupBy("kind", "id").agg(
        *named(rating_count="count(*)", mean_stars="avg(stars)")
    )


def center_ratings(matrix: Table, *by: str) -> DataFrame:
    """Add ``<by>_deviation`` (stars minus the mean) and ``<by>_leave_one_out`` (stars minus the other ratings' mean)."""
    centered = matrix.df
    for kind in by:
        means = matrix.aggregate(
            f"{kind}_id", rating_count="count(*)", mean_stars="avg(stars)"
        )
        centered = skew_join(centered, means, [f"{kind}_id"]).selectExpr(
            "* EXCEPT (rating_count, mean_stars)",
            f"{DEVIATION} AS {kind}_deviation",
            f"{LEAVE_ONE_OUT_DEVIATION} AS {kind}_leave_one_out",
        )
    return centered


def mean_predictions(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``<kind>_known`` and ``<kind>_prediction`` (the user's or business's mean rating) to every pair."""
    means = store(mean_ratings(deduplicate_ratings(ratings)))
    pairs = drop_null_ids(pairs)
    for kind in ("user", "business"):
        join_key = f"{kind}_id"
        known_col = f"{kind}_known"
        prediction_col = f"{kind}_prediction"
        kind_means = means.where(f"kind = '{kind}'")
        lookup = kind_means.select(
            f"id AS {join_key}",
            f"true AS {known_col}",
            f"mean_stars AS {prediction_col}",
        )
        pairs = lookup_or_default(
            pairs, lookup, [join_key], {known_col: False, prediction_col: NEUTRAL_STARS}
        )
    return pairs


def similarity_weights(
    matrix: Table, by: str, min_shared: int = 1, pairs: DataFrame | None = None
) -> DataFrame:
    """Compute pairwise user or business similarity as ``(id_1, id_2, shared, weight)``, lower id first.

    The weight is the cosine similarity over the ``shared`` ratings, with each side centred on the mean of all its
    ratings. This differs from Pearson correlation, which would centre on the shared ratings only. ``pairs``
    restricts the result to the given ``(id_1, id_2)``.
    """
    centered = center_ratings(matrix, by)
    deviations = store(
        centered.selectExpr(
            f"{by}_id AS id",
            f"{OTHER_KIND[by]}_id AS member",
            f"{by}_deviation AS value",
        )
    )
    if pairs is not None:
        requested = with_sizes(
            pairs.selectExpr(*ordered_pair("id_1", "id_2"))
            .where("id_1 < id_2")
            .distinct(),
            deviations,
        )
        sums = (
            shared_members(requested, deviations)
            .groupBy("id_1", "id_2")
            .agg(*named(**pair_aggregates(COSINE_TERMS)))
        )
    elif min_shared > 1 or not deviations.is_small:
        sums = overlap_join(deviations, min_shared, terms=COSINE_TERMS)
    else:
        sums = cooccurrence_pairs(deviations, terms=COSINE_TERMS)
    eligible_pairs = sums.where(f"shared >= {min_shared}")
    return eligible_pairs.selectExpr(
        *ordered_pair("id_1", "id_2"), "shared", f"{COSINE} AS weight"
    )


def nearest_neighbours(
    matrix: Table, by: str, k: int = 10, min_shared: int = 3, min_weight: float = 0.1
) -> DataFrame:
    """Return the top ``k`` neighbours per ``id`` with weight above ``min_weight``, breaking ties by ``neighbour_id``.

    A large matrix is dictionary-encoded for comparison and ranking, and only the selected neighbours are decoded.
    """
    encoded = NumberedMatrix.of(matrix)
    # A filter before the stack would be pushed down into the join, causing every weight to be computed twice.
    symmetric_pairs = (
        "stack(2, id_1, id_2, weight, id_2, id_1, weight) AS (id, neighbour_id, weight)"
    )
    weights = similarity_weights(encoded, by, min_shared).selectExpr(
        symmetric_pairs, "shared"
    )
    nearest = top_k_per_group(
        weights.where(f"weight > {min_weight}D"), ["id"], "weight DESC, neighbour_id", k
    )
    return encoded.decode(nearest, id=by, neighbour_id=by)
