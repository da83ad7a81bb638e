"""Top-k recommendations of businesses each user has not rated, as ``(user_id, position, business_id, score)``."""

import math
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, desc, expr

from affinity.functions.expressions import named, score_sort_key
from affinity.kernels.products import top_k_in_band
from affinity.operators.baskets import containing_baskets
from affinity.operators.dictionary import decode_ids, encode_ids, id_dictionary
from affinity.operators.factors import FactorModel
from affinity.operators.relational import count_by, lookup_or_default
from affinity.plans.ordering import top_k_per_group, with_position
from affinity.plans.skew import skew_join, task_count, with_slices
from affinity.plans.stored import Table, store
from affinity.plans.workspace import tidy

_COLUMNS = ("user_id", "position", "business_id", "score")

# Target (min, max) number of ratings per task when aggregating candidate scores.
_RATINGS_PER_TASK = (2_000, 100_000)

# Minimum factor by which each pass extends the scanned part of the catalogue. It grows faster if few users remain.
_GROWTH_FACTOR = 4

# Target (min, max) number of user-band pairs per scoring task.
_USER_BAND_PAIRS_PER_TASK = (2_000, 100_000)


def recommend_from_neighbours(
    matrix: Table, neighbours: DataFrame, k: int = 5
) -> DataFrame:
    """Return each user's top ``k`` candidates among the ``ratings.nearest_neighbours`` of the businesses they rated.

    ``score`` is the weighted mean of the user's ratings of the businesses that have the candidate as a neighbour.
    Ratings are joined to their business's full neighbour list and partitioned by user, so candidates are aggregated,
    filtered and ranked without another shuffle. Only histories too large for one task are sliced, and their partial
    sums merged. Neighbour ids are dictionary-encoded because the lists are replicated for every rating.
    """
    neighbour_pairs = store(neighbours.select("id", "neighbour_id", "weight")).df
    dictionary = id_dictionary(neighbour_pairs, "neighbour_id")
    entries = encode_ids(
        neighbour_pairs, dictionary, "neighbour_id", "number"
    ).unionByName(dictionary.df, allowMissingColumns=True)
    list_sql = "collect_list(struct(number, weight)) FILTER (WHERE number IS NOT NULL)"
    adjacency = entries.groupBy("id").agg(
        *named(
            own="max(idx)",
            listed=f"({list_sql}).number",
            weights=f"({list_sql}).weight",
        )
    )
    adjacency = store(adjacency.withColumnRenamed("id", "business_id"))
    ratings = with_slices(matrix, ["user_id"], "business_id")
    ratings = skew_join(ratings, adjacency, ["business_id"], keys_from=matrix.df)
    num_tasks = task_count(matrix.spark, matrix.rows, *_RATINGS_PER_TASK)

    def rank_candidates(user_ratings: DataFrame) -> DataFrame:
        # Append the rated business to its own list with a null weight, which excludes it for this user.
        candidates_sql = "inline(arrays_zip(array_append(listed, own), weights)) AS (business_id, weight)"
        scored = (
            user_ratings.selectExpr("user_id", "stars", candidates_sql)
            .groupBy("user_id", "business_id")
            .agg(
                *named(
                    score="sum(weight * stars) / sum(weight)",
                    rated="bool_or(weight IS NULL)",
                )
            )
            .where("NOT rated")
        )
        return top_k_per_group(
            scored, ["user_id"], f"{score_sort_key('score')} DESC, business_id", k
        ).select(*_COLUMNS)

    unskewed_top_k = rank_candidates(
        ratings.where("crowd IS NULL").repartition(num_tasks, "user_id")
    )
    top_k = unskewed_top_k.union(
        rank_candidates(ratings.where("crowd IS NOT NULL"))
    ).withColumnRenamed("business_id", "number")
    top_k = top_k if dictionary.is_small else store(top_k).df
    return decode_ids(top_k, dictionary, "number", "business_id").select(*_COLUMNS)


def recommend_from_rules(rules: DataFrame, items: Table, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` consequents of ``itemsets.association_rules`` whose antecedent is in their basket.

    Results have the maximum ``confidence`` and the ``rule_count`` instead of a score, and rank by those, then by id.
    """
    matched_rules = containing_baskets(
        rules.selectExpr("antecedent AS itemset", "consequent", "confidence"), items
    )
    candidates = (
        matched_rules.groupBy(
            col("basket").alias("user_id"), col("consequent").alias("business_id")
        )
        .agg(*named(confidence="max(confidence)", rule_count="count(*)"))
        .join(
            items.select("member AS user_id", "id AS business_id").joinable,
            ["user_id", "business_id"],
            "left_anti",
        )
    )
    top_k = top_k_per_group(
        candidates, ["user_id"], "confidence DESC, rule_count DESC, business_id", k
    )
    return top_k.select(*_COLUMNS[:-1], "confidence", "rule_count")


def recommend_popular(matrix: Table, users: Table, k: int = 5) -> DataFrame:
    """Return the ``k`` most rated businesses each ``user_id`` has not rated, scored by count, breaking ties by id.

    A user with ``n`` ratings needs only the top ``n + k`` businesses, so the longest history bounds the ranking prefix
    to consider. Only ratings within that prefix can exclude a candidate, so only those are used in the anti join.
    """
    user_counts = skew_join(
        count_by(matrix.df, ["user_id"]),
        users,
        ["user_id"],
        "left_semi",
        keys_from=users.df,
    )
    user_counts = store(user_counts, longest="coalesce(max(count), 0)")
    popularity = count_by(matrix.df, ["business_id"], "score")
    ranking = with_position(popularity, [desc("score"), "business_id"]).select(
        "position place", "business_id", "score"
    )
    top_ranked = store(ranking.df.where(f"place <= {user_counts.stats['longest'] + k}"))
    rated = matrix.derive(
        skew_join(matrix.df, top_ranked, ["business_id"]).select("user_id", "place")
    )
    target_users = lookup_or_default(
        user_counts.df,
        rated.aggregate("user_id", taken="count(*)"),
        ["user_id"],
        {"taken": 0},
    )
    ranks = target_users.selectExpr(
        "user_id", f"explode(sequence(1, taken + {k})) AS place"
    )
    candidates = skew_join(ranks, top_ranked, ["place"]).join(
        rated.joinable, ["user_id", "place"], "left_anti"
    )
    return top_k_per_group(candidates, ["user_id"], "place", k).select(*_COLUMNS)


@tidy
def recommend_from_factors(
    matrix: Table, model: FactorModel, k: int = 10, band_size: int = 2_048
) -> DataFrame:
    """Return each user's exact top ``k`` by factor dot product, breaking ties by id, without scoring every pair.

    A dot product is bounded by the product of the two norms. Businesses are therefore split into bands by descending
    norm, and a user is pruned once ``k`` scores exceed the upper bound for the remaining bands (Teflioudi
    et al., 2015). Most users are pruned after the first band; the rest are scored against growing batches of bands.
    """
    norm_sql = f"sqrt({model.dot('factors', 'factors')}) AS length"
    ranked_by_norm = with_position(
        model.vectors("business").select("*", norm_sql).df,
        [desc("length"), "business_id"],
    )
    catalogue = ranked_by_norm.select(
        "business_id", "factors", "length", f"(position - 1) DIV {band_size} AS band"
    )
    band_count = math.ceil(catalogue.rows / band_size)

    pending_users = all_users = model.vectors("user").select(
        "*", norm_sql, "double('-Infinity') AS floor"
    )
    results = [_score_bands(all_users, catalogue, range(1), matrix.df, k)]
    start_band = 1
    while start_band < band_count:
        pending_users = _filter_pending_users(
            pending_users, results[-1], catalogue.df.where(f"band = {start_band}"), k
        )
        if not pending_users.rows:
            break
        stop_band = min(
            max(start_band * _GROWTH_FACTOR, all_users.rows // pending_users.rows),
            band_count,
        )
        pending_ratings = skew_join(
            matrix.df, pending_users.select("user_id"), ["user_id"], "left_semi"
        )
        results.append(
            _score_bands(
                pending_users,
                catalogue,
                range(start_band, stop_band),
                pending_ratings,
                k,
            )
        )
        start_band = stop_band
    if len(results) == 1:
        return results[0]
    candidates = reduce(DataFrame.union, results).drop("position")
    return top_k_per_group(
        candidates, ["user_id"], "score DESC, business_id", k
    ).select(*_COLUMNS)


def _score_bands(
    users: Table, catalogue: Table, bands: range, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` per band. Users are hashed into slices, and each slice is cogrouped with each band."""
    num_tasks = task_count(
        users.spark, users.rows * len(bands), *_USER_BAND_PAIRS_PER_TASK
    )
    num_slices = math.ceil(num_tasks / len(bands))
    candidates = catalogue.derive(
        catalogue.df.where(f"band >= {bands.start} AND band < {bands.stop}")
    )
    rated = (
        skew_join(ratings, candidates.select("business_id", "band"), ["business_id"])
        .groupBy("user_id", "band")
        .agg(*named(rated="collect_list(business_id)"))
    )
    user_bands = users.df.selectExpr(
        "*",
        f"pmod(hash(user_id), {num_slices}) AS slice",
        f"explode(sequence({bands.start}L, {bands.stop - 1}L)) AS band",
    ).join(rated, ["user_id", "band"], "left")
    replicated_candidates = candidates.df.selectExpr(
        "*", f"explode(sequence(0, {num_slices - 1})) AS slice"
    )

    def group_by_band_slice(df: DataFrame, *columns: str) -> GroupedData:
        keyed = df.selectExpr(
            f"int((band - {bands.start}) * {num_slices} + slice) AS meeting",
            "factors",
            *columns,
        )
        return keyed.repartitionById(num_tasks, "meeting").groupBy("meeting")

    dtypes = dict(ratings.dtypes)
    schema = f"user_id {dtypes['user_id']}, position int, business_id {dtypes['business_id']}, score double"
    cogrouped = group_by_band_slice(user_bands, "user_id", "floor", "rated").cogroup(
        group_by_band_slice(replicated_candidates, "business_id")
    )
    return store(
        cogrouped.applyInArrow(
            lambda user_slice, band: top_k_in_band(user_slice, band, k), schema
        )
    ).df


def _filter_pending_users(
    users: Table, found: DataFrame, next_band: DataFrame, k: int
) -> Table:
    """Raise ``floor``, the lower bound on each user's ``k``-th score, and keep users for whom later bands may reach it."""
    kth_scores = users.derive(
        found.where(f"position = {k}")
        .groupBy("user_id")
        .agg(*named(reached="max(score)"))
    )
    updated = users.df.join(kth_scores.joinable, "user_id", "left").withColumn(
        "floor", expr("greatest(floor, reached)")
    )
    max_norm = next_band.selectExpr("max(length) * (1 + 1e-9)").scalar()
    return store(
        updated.where(col("floor") <= col("length") * max_norm).drop("reached")
    )
