"""DuckDB SQL implementations of the rating queries."""

from affinity.queries.inputs_sql import IDS_NOT_NULL, TEST, TRAIN


def _weights(id_col: str, member_col: str) -> str:
    """Build the ``means``, ``centered`` and ``weights`` CTEs from ``train``.

    ``weights`` covers all ordered pairs that share a member, including self-pairs.
    """
    return f"""
    means AS (SELECT {id_col} AS id, count(*) AS n, avg(stars) AS mean FROM train GROUP BY id),
    centered AS (SELECT id, {member_col} AS member, stars, n, mean, stars - mean AS d FROM train JOIN means ON id = {id_col}),
    weights AS (
        SELECT a.id AS id_1, b.id AS id_2, count(*) AS shared, count(*) / (a.n + b.n - count(*)) AS jaccard,
            coalesce(round(sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0), 9), 0) AS weight
        FROM centered a JOIN centered b USING (member) GROUP BY a.id, b.id, a.n, b.n
    )"""


USER_WEIGHTS = _weights("user_id", "business_id")

ITEM_WEIGHTS = _weights("business_id", "user_id")

USER_BASED = f"""{USER_WEIGHTS},
votes AS (
    SELECT user_id, business_id, sum(weight * (stars - (n * mean - stars) / (n - 1))) / sum(abs(weight)) AS shift
    FROM (SELECT DISTINCT user_id, business_id FROM test)
    JOIN centered ON member = business_id JOIN weights ON id_1 = user_id AND id_2 = id
    WHERE n > 1 AND weight != 0 GROUP BY ALL
),
predicted AS (
    SELECT test.*, IF(shift IS NULL, coalesce(mean, 3), least(greatest(mean + shift, 1), 5)) AS prediction,
        CASE WHEN mean IS NULL THEN 'default' WHEN shift IS NULL THEN 'user_mean' ELSE 'neighbours' END AS basis
    FROM test LEFT JOIN votes USING (user_id, business_id) LEFT JOIN means ON id = user_id
)"""

ITEM_BASED = f"""{ITEM_WEIGHTS},
votes AS (
    SELECT user_id, business_id, least(greatest(sum(weight * stars) / sum(weight), 1), 5) AS estimate
    FROM (SELECT DISTINCT user_id, business_id FROM test)
    JOIN centered ON member = user_id JOIN weights ON id_1 = business_id AND id_2 = id
    WHERE weight > 0.1 GROUP BY ALL
),
predicted AS (
    SELECT test.*, coalesce(estimate, mean, 3) AS prediction,
        CASE WHEN mean IS NULL THEN 'default' WHEN estimate IS NULL THEN 'business_mean' ELSE 'neighbours' END AS basis
    FROM test LEFT JOIN votes USING (user_id, business_id) LEFT JOIN means ON id = business_id
)"""

_ALL_ROWS_CTE = f"""all_rows AS (
    SELECT * FROM (SELECT 'train' AS source, * FROM ratings UNION ALL SELECT 'test', * FROM test_pairs) WHERE {IDS_NOT_NULL}
)"""

_NEAREST_NEIGHBOURS_CTE = """nearest AS (
    SELECT id_1 AS business_id, (row_number() OVER (PARTITION BY id_1 ORDER BY weight DESC, id_2))::INT AS position,
        id_2 AS neighbour_id, weight, shared AS co_raters
    FROM weights WHERE id_1 != id_2 AND shared >= 3 AND weight > 0.1 QUALIFY position <= 10
)"""

_ERRORS_BY_BASIS = """
SELECT basis, count(*) AS test_rows, sqrt(avg((prediction - stars) ** 2)) AS rmse, avg(abs(prediction - stars)) AS mae
FROM predicted WHERE stars BETWEEN 1 AND 5 GROUP BY basis"""

ID_DICTIONARY = f"""
WITH {_ALL_ROWS_CTE},
ids(kind, id) AS (SELECT 'user', user_id FROM all_rows UNION SELECT 'business', business_id FROM all_rows)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx FROM ids"""

ENCODED_RATINGS = f"""
WITH {_ALL_ROWS_CTE}
SELECT source, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
    dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx, stars
FROM all_rows"""

USER_RATING_PROFILES = f"""
WITH {TRAIN}
SELECT user_id, list(business_id ORDER BY business_id) AS business_ids, list(stars ORDER BY business_id) AS stars,
    count(*) AS rating_count
FROM train GROUP BY user_id"""

MEAN_RATINGS = f"""
WITH {TRAIN}
SELECT 'user' AS kind, user_id AS id, count(*) AS rating_count, avg(stars) AS mean_stars FROM train GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*), avg(stars) FROM train GROUP BY business_id"""

RATING_DEVIATIONS = f"""
WITH {TRAIN}
SELECT *, stars - avg(stars) OVER own AS user_deviation,
    stars - avg(stars) OVER (PARTITION BY business_id) AS business_deviation,
    stars - (sum(stars) OVER own - stars) / nullif(count(*) OVER own - 1, 0) AS leave_one_out_deviation
FROM train WINDOW own AS (PARTITION BY user_id)"""

FALLBACK_PREDICTIONS = f"""
WITH {TRAIN}, {TEST}
SELECT user_id, business_id, u.mean IS NOT NULL AS user_known, coalesce(u.mean, 3) AS user_prediction,
    b.mean IS NOT NULL AS business_known, coalesce(b.mean, 3) AS business_prediction
FROM test
LEFT JOIN (SELECT user_id, avg(stars) AS mean FROM train GROUP BY ALL) u USING (user_id)
LEFT JOIN (SELECT business_id, avg(stars) AS mean FROM train GROUP BY ALL) b USING (business_id)"""

USER_SIMILARITY_WEIGHTS = f"""
WITH {TRAIN}, {USER_WEIGHTS}
SELECT id_1 AS user_id_1, id_2 AS user_id_2, shared AS co_rated, weight
FROM weights WHERE id_1 < id_2 AND shared >= 3"""

ITEM_SIMILARITY_WEIGHTS = f"""
WITH {TRAIN}, {ITEM_WEIGHTS}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, shared AS co_raters, weight FROM weights WHERE id_1 < id_2"""

NEAREST_BUSINESSES = (
    f"WITH {TRAIN}, {ITEM_WEIGHTS}, {_NEAREST_NEIGHBOURS_CTE} SELECT * FROM nearest"
)

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {TRAIN}, {ITEM_WEIGHTS}, {_NEAREST_NEIGHBOURS_CTE},
scored AS (
    SELECT user_id, neighbour_id AS business_id, sum(weight * stars) / sum(weight) AS score
    FROM train JOIN nearest USING (business_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, business_id))::INT AS position,
    business_id, score
FROM scored ANTI JOIN train USING (user_id, business_id) QUALIFY position <= 5"""

JACCARD_NEIGHBOUR_PREDICTIONS = f"""
WITH {TRAIN}, {TEST}, {ITEM_WEIGHTS},
votes AS (
    SELECT user_id, business_id, count(*) AS voters, sum(jaccard * stars) / sum(jaccard) AS estimate
    FROM (SELECT DISTINCT user_id, business_id FROM test)
    JOIN centered ON member = user_id JOIN weights ON id_1 = business_id AND id_2 = id
    WHERE id_1 != id_2 AND jaccard >= 0.2 GROUP BY ALL
)
SELECT user_id, business_id, coalesce(voters, 0) AS neighbours, coalesce(estimate, mean, 3) AS prediction
FROM test LEFT JOIN votes USING (user_id, business_id) LEFT JOIN means ON id = business_id"""

ITEM_BASED_ERROR_REPORT = f"WITH {TRAIN}, {TEST}, {ITEM_BASED} {_ERRORS_BY_BASIS}"

USER_BASED_ERROR_REPORT = f"WITH {TRAIN}, {TEST}, {USER_BASED} {_ERRORS_BY_BASIS}"
