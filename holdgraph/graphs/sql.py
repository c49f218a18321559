"""DuckDB reference SQL for independently verifying the graph loading and profiling queries."""

from holdgraph.sources.sql import (
    GRAPH_FIELDS,
    GROUP_FILES,
    HOLDER_GRAPH,
    RELATION_GRAPH,
    build_query,
)

GRAPH_SNAPSHOT_JOB_SQL = build_query(
    GROUP_FILES,
    select="""
    SELECT 'edge' AS element, src AS id, dst, rel AS code FROM edges
    UNION ALL
    SELECT 'vertex', id, NULL, vtype
    FROM types FULL JOIN (SELECT DISTINCT unnest([src, dst]) AS id FROM edges) USING (id)""",
)

GRAPH_FILE_VALIDATION_SQL = build_query(
    GRAPH_FIELDS,
    """
    widths(file_name, width) AS (
        VALUES ('holder_targets', 1), ('group_targets', 1), ('holder_vertices', 2),
            ('group_vertices', 2), ('holder_edges', 3), ('group_edges', 3))""",
    select="""
    SELECT line_id, file_name, CASE
        WHEN width IS NULL THEN 'unknown_file'
        WHEN line = '' THEN 'blank'
        WHEN n_fields < width THEN 'too_few_fields'
        WHEN id IS NULL OR (width = 3 AND dst IS NULL) THEN 'bad_id'
        WHEN (width = 2 AND vtype IS NULL) OR (file_name = 'group_edges' AND rel IS NULL)
            OR (file_name = 'holder_edges' AND share IS NULL) THEN 'bad_value' END AS reason
    FROM graph_fields LEFT JOIN widths USING (file_name) WHERE reason IS NOT NULL""",
)

GRAPH_COUNTS_SQL = build_query(
    """
    ends AS (
        SELECT graph, unnest([src, dst]) AS id, 0.5 AS edge
        FROM (SELECT 'holding' AS graph, src, dst FROM holding_edges
              UNION ALL SELECT 'relation', src, dst FROM relation_edges)
        WHERE src IS NOT NULL AND dst IS NOT NULL)""",
    select="""
    SELECT graph, built_from, count(DISTINCT id) AS n_vertices, sum(edge)::BIGINT AS n_edges
    FROM (SELECT *, unnest(['edges', 'lists']) AS built_from
          FROM (FROM ends UNION ALL SELECT unnest(['holding', 'relation']), NULL, 0)
          UNION ALL SELECT 'holding', id, 0, 'lists' FROM holding_vertices
          UNION ALL SELECT 'relation', id, 0, 'lists' FROM relation_vertices)
    GROUP BY ALL""",
)

GRAPH_VERTICES_FROM_EDGES_SQL = build_query(
    RELATION_GRAPH,
    select="""
    SELECT id, coalesce(vtype, 0) AS vtype, count(*) FILTER (leaves) AS out_degree,
        count(*) FILTER (NOT leaves) AS in_degree,
        count(DISTINCT other) FILTER (other <> id) AS n_neighbours
    FROM (SELECT src AS id, dst AS other, true AS leaves FROM edges
          UNION ALL SELECT dst, src, false FROM edges)
    LEFT JOIN types USING (id) GROUP BY ALL""",
)

_TRIPLETS = "edges LEFT JOIN types a ON a.id = src LEFT JOIN types b ON b.id = dst"

GRAPH_TRIPLETS_SQL = build_query(
    HOLDER_GRAPH,
    select=f"""
    SELECT src, coalesce(a.vtype, 110) AS src_type, dst, coalesce(b.vtype, 110) AS dst_type, share
    FROM {_TRIPLETS} WHERE src IS NOT NULL AND dst IS NOT NULL AND share > 0 AND isfinite(share)""",
)

GRAPH_PROFILE_SQL = build_query(
    RELATION_GRAPH,
    select=f"""
    SELECT coalesce(a.vtype, 0) AS src_type, rel, coalesce(b.vtype, 0) AS dst_type,
        count(*) AS n_rows, count(DISTINCT (src, dst)) AS n_pairs,
        count(DISTINCT src) FILTER (src = dst) AS n_self_loops,
        count(DISTINCT src) AS n_sources, count(DISTINCT dst) AS n_targets
    FROM {_TRIPLETS} GROUP BY ALL""",
)

ENTERPRISE_SUBGRAPH_SQL = build_query(
    RELATION_GRAPH,
    select=f"""
    SELECT src, dst, rel FROM {_TRIPLETS} WHERE rel IN (100, 104) AND a.vtype = 1 AND b.vtype = 1
    """,
)

UNIFIED_VERTEX_LIST_SQL = build_query(
    """
    listed AS (
        SELECT id, CASE WHEN vtype IN (100, 101, 102) THEN vtype - 99 END AS code, true AS holding
        FROM holding_vertices
        UNION ALL
        SELECT id, CASE WHEN vtype IN (1, 2, 3) THEN vtype END, false FROM relation_vertices)""",
    select="""
    SELECT id, coalesce(min(code), 0) AS vtype, count(DISTINCT code) > 1 AS has_conflict,
        count(*) FILTER (holding) AS n_holding_rows,
        count(*) FILTER (NOT holding) AS n_relation_rows
    FROM listed WHERE id IS NOT NULL GROUP BY id""",
)

GRAPH_SNAPSHOT_DIFF_SQL = build_query(
    GROUP_FILES,
    """
    exported AS (
        SELECT src, dst, array_to_string(list_sort(list(DISTINCT rel)), ',') AS old_rels
        FROM edges GROUP BY ALL),
    today AS (
        SELECT src, dst, array_to_string(list_sort(list(DISTINCT rel)), ',') AS new_rels
        FROM relation_edges
        WHERE src IS NOT NULL AND rel IS NOT NULL AND dst IN (SELECT dst FROM edges) GROUP BY ALL)
    """,
    select="""
    SELECT src, dst, CASE WHEN old_rels IS NULL THEN 'added' WHEN new_rels IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind, old_rels, new_rels
    FROM exported FULL JOIN today USING (src, dst) WHERE old_rels IS DISTINCT FROM new_rels""",
)
