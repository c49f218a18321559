"""Independent DuckDB SQL reference implementations of the exact network queries."""

from holdgraph.groups.sql import ARCS
from holdgraph.sources.sql import RELATION_GRAPH, build_query

RELATION_TRIANGLES_SQL = build_query(
    RELATION_GRAPH,
    ARCS,
    """
    neighbours AS (SELECT DISTINCT src, dst FROM ties WHERE src <> dst),
    closed AS (
        SELECT a.src AS id, count(*) AS n
        FROM neighbours a JOIN neighbours b ON a.src = b.src AND a.dst < b.dst
        JOIN neighbours c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src)""",
    select="""
    SELECT id, degree, coalesce(n, 0) AS n_triangles,
        if(degree = 1, 0, n_triangles * 2 / (degree * (degree - 1))) AS clustering
    FROM (SELECT src AS id, count(*) AS degree FROM neighbours GROUP BY src)
    LEFT JOIN closed USING (id)""",
)

SHELL_PROXIMITY_SQL = build_query(
    RELATION_GRAPH,
    ARCS,
    """
    nearest(id, hops, nearest_shell) USING KEY (id) AS (
        SELECT company_id, 0, company_id FROM company_reviews WHERE is_shell IN (0, 1)
        GROUP BY company_id HAVING last(is_shell ORDER BY reviewed_at, review_id) = 1
        UNION ALL
        SELECT dst, min(hops) + 1, min(nearest_shell) FROM nearest JOIN arcs ON src = id
        WHERE dst NOT IN (SELECT id FROM recurring.nearest) GROUP BY dst)""",
    select="SELECT * FROM nearest",
)
