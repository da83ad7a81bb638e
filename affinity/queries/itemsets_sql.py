"""DuckDB SQL implementations of the market basket queries."""

from affinity.queries.inputs_sql import IDS_NOT_NULL, BUNDLE_SETS, STATES, VISITS


def frequent_itemsets_cte(source_query: str) -> str:
    """Build the ``frequent(part, itemset, size, support)`` CTE.

    ``source_query`` must return distinct ``(part, needed, basket, item)`` rows, where ``part`` is the
    partition key and ``needed`` is its minimum support.
    """
    return f"""
    held(part, needed, basket, item) AS ({source_query}),
    grown(part, itemset, baskets) AS (
        SELECT part, [item], list(basket) FROM held GROUP BY part, needed, item HAVING count(*) >= needed
        UNION ALL
        SELECT part, list_append(itemset, item), list(basket)
        FROM (SELECT part, itemset, unnest(baskets) AS basket FROM grown) JOIN held USING (part, basket)
        WHERE item > itemset[-1] GROUP BY part, needed, itemset, item HAVING count(*) >= needed
    ),
    frequent AS (SELECT part, itemset, len(itemset)::INT AS size, len(baskets) AS support FROM grown)"""


_FREQUENT = frequent_itemsets_cte("SELECT 0, 6, user_id, business_id FROM visits")

BUNDLE_MATCHES = """matches AS (
    SELECT bundle_id, user_id, size
    FROM (SELECT bundle_id, len(itemset) AS size, unnest(itemset) AS business_id FROM bundle_sets)
    JOIN visits USING (business_id) GROUP BY ALL HAVING count(*) = size
)"""

ACTIVE_USER_INTERACTIONS = f"""
SELECT user_id, business_id, count(*) AS pair_rows, (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS user_rows
FROM interactions WHERE {IDS_NOT_NULL} GROUP BY user_id, business_id QUALIFY user_rows > 10"""

USER_BASKETS = f"""
WITH {VISITS}
SELECT user_id, list(business_id ORDER BY business_id) AS business_ids, count(*)::INT AS size
FROM visits GROUP BY user_id"""

BUSINESS_SUPPORT_COUNTS = f"""
WITH {VISITS}
SELECT business_id, count(*) AS support, count(*) / (SELECT count(DISTINCT user_id) FROM visits) AS share,
    count(*) >= 6 AS is_frequent
FROM visits GROUP BY business_id"""

BUSINESS_COOCCURRENCE_PAIRS = f"""
WITH {VISITS}
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS shared_users
FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY ALL"""

CANDIDATE_TRIPLES = f"""
WITH {VISITS},
pairs AS (
    SELECT a.user_id AS low, b.user_id AS high, list(business_id) AS shared
    FROM visits a JOIN visits b USING (business_id) WHERE a.user_id < b.user_id GROUP BY ALL HAVING count(*) >= 6
)
SELECT [low, p.high, q.high] AS itemset, len(list_intersect(p.shared, q.shared)) AS support, support >= 6 AS is_frequent
FROM pairs p JOIN pairs q USING (low) WHERE p.high < q.high"""

SON_CANDIDATE_ITEMSETS = f"""
WITH RECURSIVE {VISITS},
chunked AS (SELECT greatest(unicode(user_id), 0) % 4 AS chunk, * FROM visits),
parts AS (
    SELECT chunk, 16 * count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM visits) AS needed
    FROM chunked GROUP BY chunk
),
{frequent_itemsets_cte("SELECT chunk, needed, user_id, business_id FROM chunked JOIN parts USING (chunk)")},
candidates AS (SELECT itemset, size, count(*)::INT AS chunks FROM frequent GROUP BY ALL),
holders AS (
    SELECT itemset, size, chunks, user_id
    FROM (SELECT *, unnest(itemset) AS business_id FROM candidates) JOIN visits USING (business_id)
    GROUP BY ALL HAVING count(*) = size
)
SELECT itemset, size, chunks, count(*) AS support, count(*) >= 16 AS is_frequent FROM holders GROUP BY ALL"""

LEVELWISE_ITEMSETS = f"""
WITH RECURSIVE {VISITS}, {frequent_itemsets_cte("SELECT 0, 16, user_id, business_id FROM visits")}
SELECT itemset, size, support FROM frequent"""

FREQUENT_ITEMSETS_PER_STATE = f"""
WITH RECURSIVE {VISITS}, {STATES},
{frequent_itemsets_cte("SELECT state, 6, user_id, business_id FROM visits JOIN states USING (business_id)")}
SELECT part AS state, itemset, size, support FROM frequent"""

BUNDLE_SUPPORT = f"""
WITH {VISITS}, {BUNDLE_SETS}, {BUNDLE_MATCHES}
SELECT bundle_id, len(itemset)::INT AS size, count(user_id) AS support, count(user_id) >= 6 AS is_frequent
FROM bundle_sets LEFT JOIN matches USING (bundle_id) GROUP BY bundle_id, itemset"""

BUNDLE_MATCHING_USERS = f"""
WITH {VISITS}, {BUNDLE_SETS}, {BUNDLE_MATCHES}
SELECT bundle_id, user_id, visited - size AS other_businesses
FROM matches JOIN (SELECT user_id, count(*) AS visited FROM visits GROUP BY user_id) USING (user_id)"""

VISIT_ASSOCIATION_RULES = f"""
WITH RECURSIVE {_FREQUENT},
rules AS (
    SELECT list_filter(itemset, lambda other: other != consequent) AS antecedent, consequent, support
    FROM (SELECT *, unnest(itemset) AS consequent FROM frequent WHERE size > 1)
)
SELECT antecedent, consequent, r.support, r.support / a.support AS confidence,
    r.support / a.support / (c.support / (SELECT count(DISTINCT user_id) FROM visits)) AS lift
FROM rules r JOIN frequent a ON a.itemset = antecedent JOIN frequent c ON c.itemset = [consequent]
WHERE r.support / a.support >= 0.5"""

ASSOCIATION_RULES = f"WITH {VISITS} SELECT * FROM ({VISIT_ASSOCIATION_RULES})"

MAXIMAL_ITEMSETS = f"""
WITH RECURSIVE {VISITS}, {_FREQUENT},
members AS (SELECT itemset, size, unnest(itemset) AS item FROM frequent)
SELECT itemset, size, support FROM frequent f
ANTI JOIN members m ON m.item = f.itemset[1] AND m.size > f.size AND list_has_all(m.itemset, f.itemset)"""
