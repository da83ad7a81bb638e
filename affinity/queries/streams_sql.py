"""DuckDB SQL for the expected result of each streaming job after it has processed all input."""

from affinity.queries.graphs_sql import SHARED_BUSINESS_EDGES
from affinity.queries.inputs_sql import IDS_NOT_NULL, COUNTED_REVIEWS, TEST, TRAIN
from affinity.queries.itemsets_sql import BUNDLE_SUPPORT
from affinity.queries.ratings_sql import ITEM_BASED
from affinity.queries.reviews_sql import REVIEW_SUMMARY_SELECT

STREAM_REVIEW_SUMMARY = f"WITH {COUNTED_REVIEWS} {REVIEW_SUMMARY_SELECT}"

STREAM_STATE_AVERAGE_STARS = """
SELECT state, count(*) AS review_count, avg(r.stars) AS stars
FROM reviews r JOIN businesses USING (business_id) WHERE state IS NOT NULL AND r.stars BETWEEN 1 AND 5 GROUP BY state"""

STREAM_DAILY_REVIEW_COUNTS = f"""
WITH {COUNTED_REVIEWS}
SELECT posted_at::DATE AS review_date, count(*) AS review_count, count(*) FILTER (useful > 0) AS useful_count,
    count(*) FILTER (stars = 5) AS five_star_count,
    count(*) FILTER (received_at > posted_at + INTERVAL 24 HOURS) AS late_count
FROM counted WHERE posted_at IS NOT NULL GROUP BY review_date"""

STREAM_LARGE_BASKETS = f"""
SELECT user_id, count(*) AS user_rows, list(DISTINCT business_id ORDER BY business_id) AS business_ids
FROM interactions WHERE {IDS_NOT_NULL} GROUP BY user_id HAVING count(*) > 10"""

STREAM_BUNDLE_SUPPORT = f"SELECT bundle_id, support FROM ({BUNDLE_SUPPORT})"

STREAM_SHARED_BUSINESS_EDGES = f"SELECT src, dst FROM ({SHARED_BUSINESS_EDGES})"

STREAM_ITEM_BASED_SCORING = f"WITH {TRAIN}, {TEST}, {ITEM_BASED} SELECT user_id, business_id, prediction FROM predicted"
