"""DuckDB SQL implementations of the review queries."""

from affinity.queries.inputs_sql import COUNTED_REVIEWS, STATES

REVIEW_AGGREGATES = """
    count(*) FILTER (useful > 0) AS useful_count,
    count(*) FILTER (stars = 5) AS five_star_count,
    max(length(text)) AS longest_characters,
    count(DISTINCT user_id) AS distinct_users,
    count(DISTINCT business_id) AS distinct_businesses"""


def _top_twenty_sql(entity: str, column: str) -> str:
    ranking_query = f"SELECT {entity}_id AS id, count(*) AS n FROM counted GROUP BY id ORDER BY n DESC, id LIMIT 20"
    return f"(SELECT coalesce(list({column} ORDER BY n DESC, id), []) FROM ({ranking_query}))"


REVIEW_SUMMARY_SELECT = f"""
SELECT {REVIEW_AGGREGATES},
    {_top_twenty_sql("user", "id")} AS top_user_ids,
    {_top_twenty_sql("user", "n")} AS top_user_counts,
    {_top_twenty_sql("business", "id")} AS top_business_ids,
    {_top_twenty_sql("business", "n")} AS top_business_counts
FROM counted"""

USEFUL_FIVE_STAR_REVIEWS = f"""
WITH {COUNTED_REVIEWS}
SELECT review_id, user_id, business_id, useful, length(text) AS characters
FROM counted WHERE useful > 0 AND stars = 5"""

REVIEWS_WITH_STATE = """
SELECT review_id, user_id, business_id, stars, state FROM reviews JOIN businesses USING (business_id)"""

REVIEWER_ACTIVITY_RANKING = f"""
WITH {COUNTED_REVIEWS}
SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS distinct_businesses,
    row_number() OVER (ORDER BY count(*) DESC, user_id) AS position
FROM counted GROUP BY user_id"""

BUSINESS_STAR_RANKING = """
SELECT business_id, count(*) AS review_count, avg(r.stars) AS stars,
    row_number() OVER (ORDER BY avg(r.stars) DESC, business_id) AS position
FROM reviews r WHERE business_id IS NOT NULL AND r.stars BETWEEN 1 AND 5 GROUP BY business_id"""

MOST_REVIEWED_BUSINESSES = f"""
WITH {COUNTED_REVIEWS}
SELECT business_id, count(*) AS review_count, row_number() OVER (ORDER BY count(*) DESC, business_id) AS position
FROM counted GROUP BY business_id QUALIFY position <= 20"""

BEST_RATED_STATES = """
SELECT state, avg(r.stars) AS stars, row_number() OVER (ORDER BY avg(r.stars) DESC, state) AS position
FROM reviews r JOIN businesses USING (business_id)
WHERE state IS NOT NULL AND r.stars BETWEEN 1 AND 5 GROUP BY state QUALIFY position <= 5"""

STATE_REVIEW_SUMMARY = f"""
WITH {COUNTED_REVIEWS}, {STATES}
SELECT state, count(*) AS review_count, {REVIEW_AGGREGATES}
FROM counted JOIN states USING (business_id) GROUP BY state"""

MOST_REVIEWED_PER_STATE = f"""
WITH {COUNTED_REVIEWS}, {STATES}
SELECT state, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, business_id) AS position,
    business_id, count(*) AS review_count
FROM counted JOIN states USING (business_id) GROUP BY state, business_id QUALIFY position <= 20"""
