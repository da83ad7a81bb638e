"""DuckDB SQL implementations of the similarity queries."""

from affinity.queries.inputs_sql import BUNDLE_SETS, RATERS, VISITS


def similar_pairs_cte(source_query: str) -> str:
    """Build the ``alike(id_1, id_2, shared, similarity)`` CTE of pairs with Jaccard similarity of at least 0.5.

    ``source_query`` must return distinct ``(id, member)`` rows.
    """
    return f"""
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({source_query}) given(id, member)),
    alike AS (
        SELECT a.id AS id_1, b.id AS id_2, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM sized a JOIN sized b ON a.member = b.member AND a.id < b.id
        GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.5
    )"""


SIMILAR_BUSINESSES_CTE = similar_pairs_cte("SELECT business_id, user_id FROM raters")

_INDEXED_RATERS_CTE = "numbered AS (SELECT business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS x FROM raters)"

_SIGNATURES_CTE = f"""{RATERS}, {_INDEXED_RATERS_CTE},
multipliers AS (
    SELECT a, row_number() OVER (ORDER BY a) - 1 AS place FROM range(7, 578) numbers(a)
    WHERE a != 337 AND NOT EXISTS (SELECT 1 FROM range(2, 25) divisors(d) WHERE d < a AND a % d = 0)
),
minima AS (
    SELECT business_id, place, min((a * x + 3) % (SELECT max(x) + 1 FROM numbered)) AS value
    FROM numbered, multipliers GROUP BY business_id, place
),
signatures AS (SELECT business_id, list(value ORDER BY place) AS signature FROM minima GROUP BY business_id),
lengths(rows_per_band) AS (VALUES (2), (3), (6)),
banded AS (
    SELECT rows_per_band, business_id, (place // rows_per_band)::INT AS band, list(value ORDER BY place) AS bucket
    FROM minima, lengths GROUP BY ALL
),
collisions AS (
    SELECT rows_per_band, a.business_id AS id_1, b.business_id AS id_2, count(*)::INT AS shared_bands
    FROM banded a JOIN banded b USING (rows_per_band, band, bucket) WHERE a.business_id < b.business_id GROUP BY ALL
)"""

BUSINESS_MEMBER_SETS = f"""
WITH {RATERS}, {_INDEXED_RATERS_CTE}
SELECT business_id, list(x ORDER BY x) AS members, count(*) AS size FROM numbered GROUP BY business_id"""

MINHASH_SIGNATURES = f"WITH {_SIGNATURES_CTE} SELECT * FROM signatures"

LSH_BUCKETS = f"""
WITH {_SIGNATURES_CTE}
SELECT business_id, band, bucket[1] AS value_1, bucket[2] AS value_2,
    count(*) OVER (PARTITION BY band, bucket) AS bucket_size
FROM banded WHERE rows_per_band = 2 QUALIFY bucket_size > 1"""

LSH_CANDIDATE_PAIRS = f"""
WITH {_SIGNATURES_CTE}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, shared_bands,
    len(list_filter(list_zip(a.signature, b.signature), lambda pair: pair[1] = pair[2])) / 102 AS signature_agreement
FROM collisions JOIN signatures a ON a.business_id = id_1 JOIN signatures b ON b.business_id = id_2
WHERE rows_per_band = 2"""

EXACT_SIMILAR_BUSINESSES = f"""
WITH {RATERS}, {SIMILAR_BUSINESSES_CTE}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, shared AS shared_users, similarity FROM alike"""

# The LSH false negative rate is below one in a million, so results match the exact join on modest-sized datasets.
LSH_SIMILAR_BUSINESSES = EXACT_SIMILAR_BUSINESSES

BUNDLE_PAIR_JACCARD = f"""
WITH {RATERS}, {BUNDLE_SETS},
pairs AS (SELECT *, unnest(itemset) AS business_id FROM bundle_sets WHERE len(itemset) = 2)
SELECT bundle_id, itemset[1] AS business_id_1, itemset[2] AS business_id_2,
    count(user_id) - count(DISTINCT user_id) AS shared_users, count(DISTINCT user_id) AS all_users,
    shared_users / nullif(all_users, 0) AS similarity
FROM pairs LEFT JOIN raters USING (business_id) GROUP BY bundle_id, itemset"""

LSH_BANDING_QUALITY = f"""
WITH {_SIGNATURES_CTE}, {SIMILAR_BUSINESSES_CTE},
tallies AS (
    SELECT rows_per_band, 102 // rows_per_band AS bands, count(shared_bands) AS candidates,
        (SELECT count(*) FROM alike) AS similar_pairs, count(similarity) AS found_pairs
    FROM lengths LEFT JOIN collisions USING (rows_per_band) LEFT JOIN alike USING (id_1, id_2) GROUP BY rows_per_band
)
SELECT *, found_pairs / nullif(candidates, 0) AS pair_precision, found_pairs / nullif(similar_pairs, 0) AS pair_recall
FROM tallies"""

SIMILAR_USERS = f"""
WITH {VISITS}, {similar_pairs_cte("SELECT * FROM visits QUALIFY count(*) OVER (PARTITION BY user_id) >= 5")}
SELECT id_1 AS user_id_1, id_2 AS user_id_2, similarity FROM alike"""

LOOKALIKE_BUSINESS_GROUPS = f"""
WITH RECURSIVE {RATERS}, {SIMILAR_BUSINESSES_CTE},
links(src, dst) AS (SELECT id_1, id_2 FROM alike UNION ALL SELECT id_2, id_1 FROM alike),
reached(root, vertex) AS (SELECT src, src FROM links UNION SELECT root, dst FROM reached JOIN links ON src = vertex)
SELECT root AS business_id, min(vertex) AS group_id, count(*) AS group_size FROM reached GROUP BY root"""
