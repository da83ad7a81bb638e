"""DuckDB reference queries for the file-based jobs, computed directly from the archived raw lines."""

from affinity.queries.graphs_sql import USER_GRAPH
from affinity.queries.inputs_sql import IDS_NOT_NULL, TRAIN
from affinity.queries.itemsets_sql import VISIT_ASSOCIATION_RULES, frequent_itemsets_cte
from affinity.queries.ratings_sql import ITEM_BASED, USER_BASED
from affinity.queries.reviews_sql import REVIEW_SUMMARY_SELECT
from affinity.queries.similarity_sql import SIMILAR_BUSINESSES_CTE


def _parse_json_sql(table: str) -> str:
    """Return a subquery that selects each line as ``doc``, or NULL if the line is not valid JSON."""
    return f"(SELECT line_id, IF(json_valid(line), line, NULL) AS doc FROM {table})"


def _json_type_sql(key: str) -> str:
    return f"coalesce(json_type(doc, '$.{key}'), 'NULL')"


def _fields(table: str) -> str:
    """Return a subquery that parses each CSV line into its fields and a validation ``status``."""
    return rf"""(
        SELECT line_id, split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id,
            try_cast(regexp_extract(split_part(line, ',', 3), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS stars,
            CASE WHEN user_id = 'user_id' THEN 'header' WHEN user_id = '' OR business_id = '' THEN 'missing_id'
                WHEN stars IS NULL THEN 'bad_stars' ELSE 'ok' END AS status
        FROM {table}
    )"""


def _id_pairs_sql(table: str) -> str:
    return f"(SELECT user_id, business_id FROM {_fields(table)} WHERE status IN ('ok', 'bad_stars'))"


_JSON_NUMERIC_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"

_VISITS = f"visit_lines AS {_id_pairs_sql('interaction_lines')}, visits AS (SELECT DISTINCT * FROM visit_lines)"

_TRAIN_AND_TEST = f"""
train AS (
    SELECT user_id, business_id, max(stars) AS stars FROM {_fields("rating_lines")} WHERE status = 'ok' GROUP BY ALL
),
test AS {_id_pairs_sql("test_lines")}"""

LOAD_REVIEW_LINES = f"""
SELECT line_id,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN {_json_type_sql("user_id")} != 'VARCHAR' OR {_json_type_sql("business_id")} != 'VARCHAR' THEN 'missing_id'
        WHEN {_json_type_sql("stars")} NOT IN ('NULL', {_JSON_NUMERIC_TYPES}) OR {_json_type_sql("useful")} NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR {_json_type_sql("text")} NOT IN ('NULL', 'VARCHAR') THEN 'bad_value'
        ELSE 'ok' END AS status,
    IF(status = 'ok', doc ->> '$.user_id', NULL) AS user_id,
    IF(status = 'ok', doc ->> '$.business_id', NULL) AS business_id,
    IF(status = 'ok', doc ->> '$.stars', NULL)::DOUBLE AS stars,
    IF(status = 'ok', doc ->> '$.useful', NULL)::BIGINT AS useful,
    IF(status = 'ok', doc ->> '$.text', NULL) AS text
FROM {_parse_json_sql("review_lines")}"""

LOAD_RATING_LINES = f"""
SELECT line_id, status, IF(status = 'ok', user_id, NULL) AS user_id,
    IF(status = 'ok', business_id, NULL) AS business_id, IF(status = 'ok', stars, NULL) AS stars
FROM {_fields("rating_lines")}"""

MERGE_RATING_DELIVERY = f"""
WITH {TRAIN},
delivered AS (
    SELECT user_id, business_id, max(stars) AS stars
    FROM {_fields("rating_lines")} WHERE status = 'ok' AND stars BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT user_id, business_id, coalesce(d.stars, t.stars) AS stars,
    CASE WHEN t.stars IS NULL THEN 'inserted' WHEN d.stars != t.stars THEN 'updated' ELSE 'unchanged' END AS outcome
FROM train t FULL JOIN delivered d USING (user_id, business_id)"""

REVIEW_SUMMARY_JOB = f"WITH counted AS (SELECT * FROM ({LOAD_REVIEW_LINES}) WHERE status = 'ok') {REVIEW_SUMMARY_SELECT}"

STATE_AVERAGE_STARS_JOB = f"""
WITH rated AS (
    SELECT doc ->> '$.business_id' AS business_id, try_cast(doc ->> '$.stars' AS DOUBLE) AS given
    FROM {_parse_json_sql("review_lines")} WHERE {_json_type_sql("business_id")} = 'VARCHAR' AND {_json_type_sql("stars")} IN ({_JSON_NUMERIC_TYPES})
),
listed AS (
    SELECT doc ->> '$.business_id' AS business_id, doc ->> '$.state' AS state
    FROM {_parse_json_sql("business_lines")} WHERE {_json_type_sql("business_id")} = 'VARCHAR' AND {_json_type_sql("state")} = 'VARCHAR'
)
SELECT state, avg(given) AS stars, count(*) AS review_count,
    row_number() OVER (ORDER BY avg(given) DESC, state) AS position
FROM rated JOIN listed USING (business_id) GROUP BY state"""

REVIEW_EXPORT_JOB = rf"""
WITH written AS (
    SELECT doc ->> '$.user_id' AS user_id, doc ->> '$.business_id' AS business_id,
        IF({_json_type_sql("stars")} IN ({_JSON_NUMERIC_TYPES}), try_cast(doc ->> '$.stars' AS DOUBLE), NULL) AS given
    FROM {_parse_json_sql("review_lines")} WHERE {_json_type_sql("user_id")} = 'VARCHAR' AND {_json_type_sql("business_id")} = 'VARCHAR'
),
listed AS (
    SELECT DISTINCT doc ->> '$.business_id' AS business_id, doc ->> '$.state' AS state
    FROM {_parse_json_sql("business_lines")} WHERE {_json_type_sql("business_id")} = 'VARCHAR' AND {_json_type_sql("state")} = 'VARCHAR'
)
SELECT state, user_id, business_id, count(*) AS review_count, max(given) FILTER (given BETWEEN 1 AND 5) AS stars
FROM written JOIN listed USING (business_id)
WHERE user_id NOT IN ('', 'user_id') AND business_id != '' AND NOT regexp_matches(user_id || business_id, '[,"\r\n]')
GROUP BY ALL"""

USER_BASKET_ITEMSETS_JOB = f"""
WITH RECURSIVE {_VISITS}, {frequent_itemsets_cte("SELECT 0, 6, user_id, business_id FROM visits")}
SELECT itemset, size, support FROM frequent"""

BUSINESS_BASKET_ITEMSETS_JOB = f"""
WITH RECURSIVE {_VISITS}, {frequent_itemsets_cte("SELECT 0, 6, business_id, user_id FROM visits")}
SELECT itemset, size, support FROM frequent"""

LARGE_BASKET_ITEMSETS_JOB = f"""
WITH RECURSIVE {_VISITS},
active AS (SELECT user_id FROM visit_lines GROUP BY user_id HAVING count(*) > 10),
{frequent_itemsets_cte("SELECT 0, 5, user_id, business_id FROM visits JOIN active USING (user_id)")}
SELECT itemset, size, support FROM frequent"""

RULE_RECOMMENDATION_JOB = f"""
WITH {_VISITS},
fired AS (
    SELECT user_id, antecedent, consequent, confidence
    FROM (SELECT *, unnest(antecedent) AS business_id FROM ({VISIT_ASSOCIATION_RULES})) JOIN visits USING (business_id)
    GROUP BY ALL HAVING count(*) = len(antecedent)
),
proposed AS (
    SELECT user_id, consequent AS business_id, max(confidence) AS confidence, count(*) AS rule_count
    FROM fired GROUP BY ALL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, rule_count DESC, business_id)::INT AS position,
    business_id, confidence, rule_count
FROM proposed ANTI JOIN visits USING (user_id, business_id) QUALIFY position <= 5"""

ITEMSET_TREND_JOB = f"""
WITH RECURSIVE reviewed AS (
    SELECT DISTINCT year(posted_at)::INT AS review_year, user_id, business_id
    FROM reviews WHERE {IDS_NOT_NULL} AND posted_at IS NOT NULL
),
{frequent_itemsets_cte("SELECT review_year, 10, user_id, business_id FROM reviewed")},
followed AS (SELECT DISTINCT itemset FROM frequent),
years AS (SELECT review_year, count(DISTINCT user_id) AS baskets FROM reviewed GROUP BY ALL),
holders AS (
    SELECT itemset, review_year, user_id
    FROM (SELECT itemset, unnest(itemset) AS business_id FROM followed) JOIN reviewed USING (business_id)
    GROUP BY ALL HAVING count(*) = len(itemset)
),
shares AS (
    SELECT itemset, review_year, count(user_id) AS support, count(user_id) / max(baskets) AS share
    FROM followed CROSS JOIN years LEFT JOIN holders USING (itemset, review_year) GROUP BY ALL
)
SELECT later.*, later.share / nullif(earlier.share, 0) AS growth
FROM shares later LEFT JOIN shares earlier
    ON earlier.itemset = later.itemset AND earlier.review_year = later.review_year - 1"""

LOOKALIKE_MERGE_JOB = f"""
WITH RECURSIVE {_TRAIN_AND_TEST}, raters AS (SELECT user_id, business_id FROM train), {SIMILAR_BUSINESSES_CTE},
links(src, dst) AS (SELECT id_1, id_2 FROM alike UNION ALL SELECT id_2, id_1 FROM alike),
reached(root, vertex) AS (
    SELECT business_id, business_id FROM train UNION SELECT root, dst FROM reached JOIN links ON src = vertex
),
merged AS (SELECT root, min(vertex) AS merged_id, count(*) AS size FROM reached GROUP BY root)
SELECT user_id, merged_id AS business_id, max(stars) AS stars, count(*) AS merged_ratings, max(size) AS group_size
FROM train JOIN merged ON root = train.business_id GROUP BY user_id, merged_id"""

SIMILAR_BUSINESSES_JOB = f"""
WITH raters AS (SELECT DISTINCT * FROM {_id_pairs_sql("rating_lines")}), {SIMILAR_BUSINESSES_CTE}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, similarity FROM alike"""

USER_BASED_PREDICTION_JOB = (
    f"WITH {_TRAIN_AND_TEST}, {USER_BASED} SELECT * EXCLUDE (basis) FROM predicted"
)

ITEM_BASED_PREDICTION_JOB = (
    f"WITH {_TRAIN_AND_TEST}, {ITEM_BASED} SELECT * EXCLUDE (basis) FROM predicted"
)

EDGE_BETWEENNESS_JOB = f"""
WITH RECURSIVE {_VISITS}, {USER_GRAPH}
SELECT *, row_number() OVER (ORDER BY round(betweenness, 6) DESC, src, dst) AS position FROM scores"""
