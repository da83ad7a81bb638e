"""Review statistics: overall, per user, per business and per state."""

import math

from pyspark.sql import DataFrame

from affinity.functions import aggregates
from affinity.functions.expressions import explode_by_kind, named
from affinity.operators.relational import count_by, rank_by, top_by, drop_null_ids
from affinity.plans.ordering import top_k_per_group
from affinity.plans.skew import skew_join
from affinity.plans.stored import store

# Frequency sketches are merged in this many groups first, so that no task has to read one from every partition.
_SKETCH_GROUPS = 100


def filter_reviews(
    reviews: DataFrame, useful_above: int | None = None, stars: float | None = None
) -> DataFrame:
    """Return reviews with more than ``useful_above`` votes and exactly ``stars`` stars. Both filters are optional."""
    if useful_above is not None:
        reviews = reviews.where(f"useful > {useful_above}")
    if stars is not None:
        reviews = reviews.where(f"stars = {stars}")
    return reviews


def with_text_length(reviews: DataFrame) -> DataFrame:
    """Replace ``text`` with ``characters``, its length in Unicode code points, unless that column already exists."""
    if "characters" in reviews.columns:
        return reviews
    return reviews.selectExpr("*", "bigint(length(text)) AS characters").drop("text")


def join_business_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join each review to the ``state`` of every listing of its business, dropping reviews of unlisted businesses."""
    listings = store(
        businesses.where("business_id IS NOT NULL").select("business_id", "state")
    )
    return skew_join(reviews, listings, ["business_id"])


def business_states(businesses: DataFrame) -> DataFrame:
    """Return each distinct ``(business_id, state)`` with its number of ``listings``."""
    valid_listings = businesses.where("business_id IS NOT NULL AND state IS NOT NULL")
    return count_by(valid_listings, ["business_id", "state"], "listings")


def expand_by_state(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Repeat each row once per distinct state in which its business is listed."""
    return skew_join(
        df, store(business_states(businesses).drop("listings")), ["business_id"]
    )


def review_summary(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return one row of totals, with the top ``k`` users and top ``k`` businesses by review count.

    The reviews are scanned once: everything is derived from a single aggregation by user and by business.
    """
    per_id = store(
        with_text_length(drop_null_ids(reviews))
        .selectExpr(*explode_by_kind("useful", "stars", "characters"))
        .groupBy("kind", "id")
        .agg(
            aggregates.review_count(),
            aggregates.useful_count(),
            aggregates.star_count(),
            aggregates.max_text_length(),
        )
    ).df
    totals = per_id.selectExpr(
        "sum(useful_count) FILTER (WHERE kind = 'user') AS useful_count",
        "sum(five_star_count) FILTER (WHERE kind = 'user') AS five_star_count",
        "max(longest_characters) AS longest_characters",
        "count_if(kind = 'user') AS distinct_users",
        "count_if(kind = 'business') AS distinct_businesses",
    )
    return build_summary_row(
        totals.unionByName(most_reviewed(per_id, k), allowMissingColumns=True)
    )


def most_reviewed(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``(kind, id, review_count)`` per kind by review count, breaking ties by id."""
    return top_k_per_group(
        counts.select("kind", "id", "review_count"),
        ["kind"],
        "review_count DESC, id",
        k,
    )


def build_summary_row(partial_results: DataFrame) -> DataFrame:
    """Combine a totals row and the few ``most_reviewed`` rows into the single ``review_summary`` row."""

    def top_entries_sql(kind: str) -> str:
        return f"array_sort(collect_list(struct(position, id, review_count)) FILTER (WHERE kind = '{kind}'))"

    return partial_results.selectExpr(
        "coalesce(max(useful_count), 0) AS useful_count",
        "coalesce(max(five_star_count), 0) AS five_star_count",
        "max(longest_characters) AS longest_characters",
        "coalesce(max(distinct_users), 0) AS distinct_users",
        "coalesce(max(distinct_businesses), 0) AS distinct_businesses",
        f"{top_entries_sql('user')}.id AS top_user_ids",
        f"{top_entries_sql('user')}.review_count AS top_user_counts",
        f"{top_entries_sql('business')}.id AS top_business_ids",
        f"{top_entries_sql('business')}.review_count AS top_business_counts",
    )


def rank_users(reviews: DataFrame) -> DataFrame:
    """Rank all users by review count, including the number of distinct businesses each reviewed."""
    per_pair = count_by(drop_null_ids(reviews), ["user_id", "business_id"])
    per_user = per_pair.groupBy("user_id").agg(
        *named(review_count="sum(count)", distinct_businesses="count(*)")
    )
    return rank_by(per_user, "review_count", ["user_id"])


def stars_by_business(reviews: DataFrame) -> DataFrame:
    """Compute ``review_count`` and ``star_total`` per business, ignoring reviews with null stars."""
    rated = reviews.where("business_id IS NOT NULL AND stars IS NOT NULL")
    return rated.groupBy("business_id").agg(
        *named(review_count="count(*)", star_total="sum(stars)")
    )


def rank_businesses(reviews: DataFrame) -> DataFrame:
    """Rank all reviewed businesses by average stars."""
    means = stars_by_business(reviews).selectExpr(
        "business_id", "review_count", "star_total / review_count AS stars"
    )
    return rank_by(means, "stars", ["business_id"])


def stars_by_state(reviews: DataFrame, states: DataFrame) -> DataFrame:
    """Compute ``review_count`` and ``star_total`` per state, given the output of ``business_states``.

    Each review counts once per listing. Reviews are pre-aggregated by business so popular ones do not skew the join.
    """
    return (
        stars_by_business(reviews)
        .join(states, "business_id")
        .groupBy("state")
        .agg(
            *named(
                review_count="sum(review_count * listings)",
                star_total="sum(star_total * listings)",
            )
        )
    )


def average_stars_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each state's ``review_count`` and mean ``stars`` over its reviews (not a mean of business means)."""
    totals = stars_by_state(reviews, business_states(businesses))
    return totals.selectExpr(
        "state", "star_total / review_count AS stars", "review_count"
    )


def top_states(reviews: DataFrame, businesses: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by average stars, breaking ties by state."""
    return top_by(
        average_stars_by_state(reviews, businesses).drop("review_count"),
        "stars",
        ["state"],
        k,
    )


def summary_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the ``review_summary`` totals for each state."""
    projected = with_text_length(drop_null_ids(reviews)).select(
        "user_id", "business_id", "stars", "useful", "characters"
    )
    return (
        expand_by_state(projected, businesses)
        .groupBy("state")
        .agg(
            aggregates.review_count(),
            aggregates.useful_count(),
            aggregates.star_count(),
            aggregates.max_text_length(),
            aggregates.distinct_count("user_id", "distinct_users"),
            aggregates.distinct_count("business_id", "distinct_businesses"),
        )
    )


def estimated_distinct_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count each state's reviews exactly, and its distinct users and businesses to about 1% using 16 KB sketches."""
    return (
        expand_by_state(
            drop_null_ids(reviews).select("user_id", "business_id"), businesses
        )
        .groupBy("state")
        .agg(
            aggregates.review_count(),
            aggregates.estimated_distinct_count("user_id", "distinct_users"),
            aggregates.estimated_distinct_count("business_id", "distinct_businesses"),
        )
    )


def most_reviewed_by_state(
    reviews: DataFrame, businesses: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` businesses per state by review count, breaking ties by id."""
    counts = count_by(drop_null_ids(reviews), ["business_id"], "review_count")
    counts_with_state = counts.join(business_states(businesses), "business_id")
    top = top_k_per_group(
        counts_with_state, ["state"], "review_count DESC, business_id", k
    )
    return top.selectExpr("state", "bigint(position)", "business_id", "review_count")


def heavy_hitters(reviews: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the users and businesses with at least ``share`` of all reviews, in a single pass with fixed memory.

    A Misra-Gries sketch of ``n`` counters overestimates by at most ``3.5 / n`` of all rows. It is sized so that no id
    reaching ``share`` is missed, none below half of it is returned, and the count error is less than half of it.
    """
    num_counters = math.ceil(8 / share)
    max_items = math.ceil(2 / share)
    return (
        drop_null_ids(reviews)
        .selectExpr(
            *explode_by_kind(f"spark_partition_id() % {_SKETCH_GROUPS} AS part")
        )
        .groupBy("kind", "part")
        .agg(
            *named(
                total="count(*)", sketch=f"approx_top_k_accumulate(id, {num_counters})"
            )
        )
        .groupBy("kind")
        .agg(
            *named(
                total="sum(total)",
                sketch=f"approx_top_k_combine(sketch, {num_counters})",
            )
        )
        .selectExpr(
            "kind",
            "total",
            f"inline(approx_top_k_estimate(sketch, {max_items})) AS (id, review_count)",
        )
        .where(f"review_count >= {share} * total")
        .drop("total")
    )


def home_states(visits: DataFrame, businesses: DataFrame) -> DataFrame:
    """For each user in distinct ``(user_id, business_id)`` rows, the state that lists most of their businesses."""
    per_state = count_by(expand_by_state(visits, businesses), ["user_id", "state"])
    return per_state.groupBy("user_id").agg(
        *named(state="min_by(state, (-count, state))")
    )
