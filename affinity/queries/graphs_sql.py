"""DuckDB SQL implementations of the graph queries."""

from affinity.queries.inputs_sql import STATES, VISITS


def _edges(vertex_col: str, join_key: str) -> str:
    return f"""edges AS (
        SELECT a.{vertex_col} AS src, b.{vertex_col} AS dst, count(*) AS shared
        FROM visits a JOIN visits b ON a.{join_key} = b.{join_key} AND a.{vertex_col} < b.{vertex_col} GROUP BY ALL HAVING count(*) >= 5
    )"""


def _shortest_path_ctes(prefix: str = "") -> str:
    """Build the ``arcs``, all-pairs shortest ``paths`` and betweenness ``scores`` CTEs from ``edges``.

    ``prefix`` is prepended to all four names. An edge (u, v) lies on a shortest path from s to t if
    d(s, u) + 1 + d(v, t) = d(s, t).
    """
    return f"""
    {prefix}arcs AS (SELECT src, dst FROM {prefix}edges UNION ALL SELECT dst, src FROM {prefix}edges),
    {prefix}paths(root, vertex, distance, path_count) USING KEY (root, vertex) AS (
        SELECT DISTINCT src, src, 0, 1::DOUBLE FROM {prefix}arcs
        UNION ALL
        SELECT p.root, a.dst, p.distance + 1, sum(p.path_count)
        FROM {prefix}paths p JOIN {prefix}arcs a ON a.src = p.vertex
        ANTI JOIN recurring.{prefix}paths seen ON seen.root = p.root AND seen.vertex = a.dst
        GROUP BY p.root, a.dst, p.distance
    ),
    {prefix}scores AS (
        SELECT e.src, e.dst, sum(head.path_count * tail.path_count / whole.path_count) AS betweenness
        FROM {prefix}edges e
        JOIN {prefix}paths head ON head.vertex = e.src
        JOIN {prefix}paths tail ON tail.root = e.dst
        JOIN {prefix}paths whole ON whole.root = head.root AND whole.vertex = tail.vertex
        WHERE head.distance + 1 + tail.distance = whole.distance GROUP BY ALL
    )"""


_COMPONENTS = """
degrees AS (SELECT src AS vertex, count(*) AS degree FROM arcs GROUP BY src),
components AS (SELECT vertex, min(root) AS component_id, count(*) AS component_size FROM paths GROUP BY vertex),
steps AS (
    SELECT child.root, parent.vertex AS parent, child.vertex AS child, parent.path_count, child.distance
    FROM paths child JOIN arcs ON dst = child.vertex
    JOIN paths parent ON parent.root = child.root AND parent.vertex = src AND parent.distance = child.distance - 1
)"""

USER_GRAPH = (
    f"{_edges('user_id', 'business_id')}, {_shortest_path_ctes()}, {_COMPONENTS}"
)

BUSINESS_GRAPH = (
    f"{_edges('business_id', 'user_id')}, {_shortest_path_ctes()}, {_COMPONENTS}"
)

_WITH_USER_GRAPH = f"WITH RECURSIVE {VISITS}, {USER_GRAPH}"

_WITH_BUSINESS_GRAPH = f"WITH RECURSIVE {VISITS}, {BUSINESS_GRAPH}"

SHARED_BUSINESS_EDGES = (
    f"{_WITH_USER_GRAPH} SELECT src, dst, shared AS shared_businesses FROM edges"
)

USER_GRAPH_ADJACENCY = f"""{_WITH_USER_GRAPH}
SELECT src AS user_id, list(dst ORDER BY dst) AS neighbours, count(*) AS degree FROM arcs GROUP BY src"""

USER_GRAPH_COMPONENTS = f"{_WITH_USER_GRAPH} SELECT vertex AS user_id, component_id, component_size FROM components"

USER_GRAPH_CUT_VERTICES = f"""{_WITH_USER_GRAPH},
reached(gone, neighbour, vertex) AS (
    SELECT src, dst, dst FROM arcs
    UNION
    SELECT gone, neighbour, dst FROM reached JOIN arcs ON src = vertex WHERE dst != gone
),
sides AS (
    SELECT gone, count(*) AS size FROM (SELECT gone, vertex, min(neighbour) AS side FROM reached GROUP BY ALL)
    GROUP BY gone, side
)
SELECT gone AS user_id, component_id, count(*) AS parts, (sum(size) - max(size))::BIGINT AS stranded,
    ((sum(size) * sum(size) - sum(size * size)) // 2)::BIGINT AS separated_pairs
FROM sides JOIN components ON vertex = gone GROUP BY gone, component_id HAVING count(*) > 1"""

BUSINESS_GRAPH_COMPONENTS = f"""{_WITH_BUSINESS_GRAPH}
SELECT vertex AS business_id, degree, component_id, component_size FROM components JOIN degrees USING (vertex)"""

SHORTEST_PATH_COUNTS = f"""{_WITH_USER_GRAPH},
lists AS (SELECT root, child AS vertex, list(parent ORDER BY parent) AS parents FROM steps GROUP BY ALL)
SELECT root AS root_id, vertex AS user_id, distance, path_count, coalesce(parents, []) AS parents
FROM paths LEFT JOIN lists USING (root, vertex)"""

EDGE_CREDITS_FROM_HUBS = f"""{_WITH_USER_GRAPH},
hubs AS (
    SELECT first(vertex ORDER BY degree DESC, vertex) AS root
    FROM components JOIN degrees USING (vertex) GROUP BY component_id
)
SELECT s.root AS root_id, parent AS parent_id, child AS child_id,
    sum(s.path_count * tail.path_count / whole.path_count) AS credit
FROM hubs JOIN steps s ON s.root = hubs.root
JOIN paths tail ON tail.root = s.child
JOIN paths whole ON whole.root = s.root AND whole.vertex = tail.vertex AND whole.distance = s.distance + tail.distance
GROUP BY ALL"""

BETWEENNESS_AFTER_CUT = f"""{_WITH_USER_GRAPH},
cut_edges AS (SELECT src, dst FROM scores ORDER BY round(betweenness, 6) DESC, src, dst OFFSET 1),
{_shortest_path_ctes("cut_")}
SELECT src, dst, scores.betweenness AS betweenness_before, cut_scores.betweenness IS NULL AS is_removed,
    cut_scores.betweenness AS betweenness_after
FROM scores LEFT JOIN cut_scores USING (src, dst)"""

BUSINESS_GRAPH_HOPS = f"""{_WITH_BUSINESS_GRAPH},
reached AS (SELECT * FROM paths WHERE root = (SELECT first(vertex ORDER BY degree DESC, vertex) FROM degrees))
SELECT r.vertex AS business_id, r.distance, r.path_count, count(*) FILTER (other.distance < r.distance) AS parent_count
FROM reached r JOIN arcs ON src = r.vertex JOIN reached other ON other.vertex = dst GROUP BY ALL"""

HOME_STATE_MODULARITY = f"""{_WITH_USER_GRAPH}, {STATES},
homes AS (
    SELECT user_id, first(state ORDER BY visited DESC, state) AS state
    FROM (SELECT user_id, state, count(*) AS visited FROM visits JOIN states USING (business_id) GROUP BY ALL)
    GROUP BY user_id
),
placed AS (SELECT vertex, coalesce(state, 'unknown') AS state FROM degrees LEFT JOIN homes ON user_id = vertex),
totals AS (
    SELECT a.state, count(DISTINCT src) AS users, count(*) FILTER (a.state = b.state AND src < dst) AS inner_edges,
        count(*) AS degree_total, (SELECT count(*) FROM edges) AS m
    FROM arcs JOIN placed a ON a.vertex = src JOIN placed b ON b.vertex = dst GROUP BY a.state
)
SELECT * EXCLUDE (m), inner_edges / m - (degree_total / (2 * m)) ** 2 AS contribution,
    sum(contribution) OVER () AS modularity
FROM totals"""

COMPONENT_FAVOURITE_BUSINESSES = f"""{_WITH_USER_GRAPH}
SELECT component_id,
    (row_number() OVER (PARTITION BY component_id ORDER BY count(*) DESC, business_id))::INT AS position,
    business_id, count(*) AS visitors, count(*) / component_size AS share
FROM components JOIN visits ON user_id = vertex
GROUP BY component_id, component_size, business_id QUALIFY position <= 5"""
