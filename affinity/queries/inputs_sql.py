"""DuckDB SQL common table expressions (CTEs) for inputs shared across queries."""

IDS_NOT_NULL = "user_id IS NOT NULL AND business_id IS NOT NULL"

VISITS = f"visits AS (SELECT DISTINCT user_id, business_id FROM interactions WHERE {IDS_NOT_NULL})"

RATERS = f"raters AS (SELECT DISTINCT user_id, business_id FROM ratings WHERE {IDS_NOT_NULL})"

COUNTED_REVIEWS = f"counted AS (SELECT * FROM reviews WHERE {IDS_NOT_NULL})"

STATES = "states AS (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL)"

BUNDLE_SETS = """bundle_sets AS (
    SELECT bundle_id, list_sort(list_distinct(business_ids)) AS itemset FROM bundles WHERE len(itemset) > 0
)"""

TRAIN = f"""train AS (
    SELECT user_id, business_id, max(stars) AS stars
    FROM ratings WHERE {IDS_NOT_NULL} AND stars BETWEEN 1 AND 5 GROUP BY ALL
)"""

TEST = f"test AS (SELECT * FROM test_pairs WHERE {IDS_NOT_NULL})"
