"""DuckDB SQL reference implementations used to validate the corporate-group queries."""

from holdgraph.ownership.sql import ULTIMATE_HOLDER_JOB_SQL
from holdgraph.sources.sql import (
    GROUP_FILES,
    RELATION_GRAPH,
    normalize_text,
    build_query,
)

PARENTS = """
parents AS (SELECT DISTINCT parent_id FROM group_parents WHERE parent_id IS NOT NULL)"""

ARCS = """
ties AS (SELECT src, dst, rel FROM edges UNION SELECT dst, src, rel FROM edges),
arcs AS (SELECT DISTINCT src, dst FROM ties WHERE rel BETWEEN 100 AND 103 AND src <> dst)"""

COMPONENTS = f"""{ARCS},
components(id, component) USING KEY (id) AS (
    SELECT DISTINCT src, src FROM ties
    UNION ALL
    SELECT dst, min(sender.component) FROM components sender JOIN arcs ON src = sender.id
    JOIN recurring.components receiver ON receiver.id = dst
    WHERE sender.component < receiver.component GROUP BY dst)"""

LABELS = f"""{ARCS},
labelled(parent_id, id) AS (
    SELECT parent_id, dst FROM parents JOIN ties ON src = parent_id
    UNION SELECT parent_id, dst FROM labelled JOIN arcs ON src = id),
members AS (
    SELECT id, count(*)::INTEGER AS n_labels,
        string_agg(parent_id, ',' ORDER BY parent_id) AS labels
    FROM labelled GROUP BY id)"""

CORES = f"""{RELATION_GRAPH},{PARENTS},
cores(parent_id, id) AS (
    SELECT parent_id, parent_id FROM parents
    UNION SELECT parent_id, dst FROM cores JOIN edges ON src = id WHERE rel = 100)"""

HOMES = f"""
homes AS (
    SELECT DISTINCT person_id, {normalize_text("address")} AS address_key FROM person_addresses
    WHERE person_id IS NOT NULL AND address_key <> '')"""

RULES = f"""{CORES},{HOMES},
above(parent_id, id) AS (
    SELECT parent_id, src FROM parents JOIN edges ON dst = parent_id WHERE rel = 100
    UNION SELECT parent_id, src FROM above JOIN edges ON dst = id WHERE rel = 100),
officers AS (
    SELECT parent_id, src AS person_id, min(rel) AS code, min(dst) AS via_company
    FROM cores JOIN edges ON dst = id WHERE rel IN (101, 102) GROUP BY ALL),
key_people AS (
    SELECT parent_id, person_id, min(code) AS code
    FROM (SELECT parent_id, person_id, code FROM officers
          UNION SELECT parent_id, id, 100 FROM above JOIN types USING (id) WHERE vtype = 2)
    GROUP BY ALL),
peers AS (
    SELECT parent_id, peer.person_id AS peer_id, min(own.person_id) AS via_person
    FROM key_people JOIN homes own USING (person_id) JOIN homes peer USING (address_key)
    WHERE peer.person_id <> own.person_id GROUP BY ALL),
roles(code, role) AS (VALUES (100, 'controller'), (101, 'legal_rep'), (102, 'executive')),
inside AS (SELECT parent_id, id AS dst FROM cores),
rule_1 AS (
    SELECT parent_id, dst AS company_id, min(rel) AS rel FROM parents JOIN edges ON src = parent_id
    WHERE rel IN (100, 104) AND src <> dst GROUP BY ALL),
rule_3 AS (
    SELECT DISTINCT parent_id, person_id, dst AS company_id, role
    FROM key_people JOIN roles USING (code) JOIN edges ON src = person_id AND rel = 100
    ANTI JOIN inside USING (parent_id, dst)),
rule_4 AS (
    SELECT DISTINCT parent_id, person_id, dst AS company_id, role, via_company
    FROM officers JOIN roles USING (code) JOIN edges ON src = person_id AND rel = 103
    ANTI JOIN inside USING (parent_id, dst)),
rule_5 AS (
    SELECT DISTINCT parent_id, peer_id, dst AS company_id, via_person
    FROM peers JOIN edges ON src = peer_id AND rel = 100 ANTI JOIN inside USING (parent_id, dst))"""

GROUP_MEMBERS_JOB_SQL = build_query(
    GROUP_FILES,
    " parents AS (SELECT id AS parent_id FROM graph_fields WHERE file_name = 'group_targets')",
    LABELS,
    select="""
    SELECT id, coalesce(types.vtype, 0) AS vtype, labels,
        concat(id, '  1   ', coalesce(types.vtype, 0), '    2    ', labels) AS line
    FROM members LEFT JOIN types USING (id)""",
)

SNAPSHOT_COMPANY_GROUPS_SQL = build_query(
    f"""
    answers AS (
        SELECT company_id, status, if(status = 'none', company_id, holder) AS parent_id
        FROM ({ULTIMATE_HOLDER_JOB_SQL})),
    parents AS (SELECT DISTINCT parent_id FROM answers)""",
    GROUP_FILES,
    LABELS,
    select="""
    SELECT company_id, status, parent_id,
        if(status = 'cycle', NULL, count(id)) AS n_members,
        if(status = 'cycle', NULL, count(id) FILTER (vtype = 2)) AS n_persons,
        if(status = 'cycle', NULL, count(id) FILTER (id = company_id) > 0) AS in_group
    FROM answers LEFT JOIN labelled USING (parent_id) LEFT JOIN types USING (id)
    GROUP BY company_id, status, parent_id""",
)

PARENT_NEIGHBOURS_SQL = build_query(
    RELATION_GRAPH,
    PARENTS,
    select="""
    SELECT parent_id, dst AS id,
        CASE WHEN min(way) = max(way) THEN min(way) ELSE 'both' END AS direction,
        array_to_string(list_sort(list(DISTINCT rel)), ',') AS rels
    FROM (SELECT src, dst, rel, 'out' AS way FROM edges UNION SELECT dst, src, rel, 'in' FROM edges)
    JOIN parents ON src = parent_id GROUP BY ALL""",
)

GROUP_LABELS_SQL = build_query(
    RELATION_GRAPH,
    PARENTS,
    LABELS,
    select="""
    SELECT parent_id, id, coalesce(vtype, 0) AS vtype FROM labelled LEFT JOIN types USING (id)""",
)

GROUP_SUBGRAPH_EDGES_SQL = build_query(
    RELATION_GRAPH,
    PARENTS,
    LABELS,
    select="""
    SELECT src, dst, rel, a.n_labels
    FROM edges JOIN members a ON a.id = src JOIN members b ON b.id = dst
    WHERE rel BETWEEN 100 AND 103""",
)

GROUP_OVERLAP_SQL = build_query(
    RELATION_GRAPH,
    PARENTS,
    LABELS,
    " sized AS (SELECT *, count(*) OVER (PARTITION BY parent_id) AS n FROM labelled)",
    select="""
    SELECT a.parent_id AS parent_a, b.parent_id AS parent_b, a.n AS size_a, b.n AS size_b,
        count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.id = b.id AND a.parent_id < b.parent_id
    GROUP BY a.parent_id, b.parent_id, a.n, b.n""",
)


def _group_sizes_sql(condition: str) -> str:
    edges = f"""
    edges AS (FROM relation_edges WHERE COLUMNS(*) IS NOT NULL AND {condition})"""
    return build_query(
        edges,
        PARENTS,
        LABELS,
        select="SELECT parent_id, count(*) AS n FROM labelled GROUP BY ALL",
    )


GROUP_PLACEHOLDER_INFLATION_SQL = f"""
    SELECT parent_id, whole.n AS n_members, coalesce(keyed.n, 0) AS n_without_placeholder
    FROM ({_group_sizes_sql("true")}) whole
    LEFT JOIN ({_group_sizes_sql("111111111111111111 NOT IN (src, dst)")}) keyed USING (parent_id)"""

GROUP_MEMBER_DISTANCES_SQL = build_query(
    RELATION_GRAPH,
    PARENTS,
    ARCS,
    """
    routes(parent_id, id, hops, via) USING KEY (parent_id, id) AS (
        SELECT DISTINCT parent_id, dst, 1, src FROM parents JOIN ties ON src = parent_id
        UNION ALL
        SELECT newest.parent_id, dst, min(newest.hops) + 1, min(src)
        FROM routes newest JOIN arcs ON src = newest.id
        ANTI JOIN recurring.routes seen ON seen.parent_id = newest.parent_id AND seen.id = dst
        GROUP BY newest.parent_id, dst)""",
    select="SELECT * FROM routes WHERE id <> parent_id",
)

RELATION_COMPONENTS_SQL = build_query(
    RELATION_GRAPH,
    COMPONENTS,
    select="SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM components",
)

COMPONENT_PROFILE_SQL = build_query(
    RELATION_GRAPH,
    COMPONENTS,
    """
    linked AS (
        SELECT id, component, count(dst) AS n FROM components LEFT JOIN arcs ON src = id
        GROUP BY ALL)""",
    select="""
    SELECT component, count(*) AS n_members, count(*) FILTER (vtype = 1) AS n_enterprises,
        count(*) FILTER (vtype = 2) AS n_persons, (sum(n) // 2)::BIGINT AS n_links,
        first(id ORDER BY n DESC, id) AS hub, max(n) AS hub_links
    FROM linked LEFT JOIN types USING (id) GROUP BY component""",
)

GROUP_SIZES_ALL_PARENTS_SQL = build_query(
    RELATION_GRAPH,
    COMPONENTS,
    """
    control AS (
        SELECT src, dst FROM edges JOIN types ON id = src
        WHERE rel = 100 AND vtype = 1 AND src <> dst),
    touched AS (
        SELECT DISTINCT src AS parent_id, component
        FROM (SELECT src FROM control EXCEPT SELECT dst FROM control)
        JOIN ties USING (src) JOIN components ON id = dst)""",
    select="""
    SELECT parent_id, count(*) AS n_members, count(*) FILTER (vtype = 1) AS n_enterprises,
        count(*) FILTER (vtype = 2) AS n_persons
    FROM touched JOIN components USING (component) LEFT JOIN types USING (id) GROUP BY parent_id""",
)

_COMPONENT_EDGES = """
placed AS (
    SELECT DISTINCT src, dst, rel, a.component AS src_component, b.component AS dst_component
    FROM edges JOIN components a ON a.id = src JOIN components b ON b.id = dst)"""

INTER_GROUP_INVESTMENTS_SQL = build_query(
    RELATION_GRAPH,
    COMPONENTS,
    _COMPONENT_EDGES,
    """
    flows AS (
        SELECT src_component AS from_component, dst_component AS to_component,
            count(*) AS n_investments, count(DISTINCT src) AS n_investors,
            count(DISTINCT dst) AS n_companies
        FROM placed WHERE rel = 104 AND src_component <> dst_component GROUP BY ALL)""",
    select="""
    SELECT *, EXISTS (
        SELECT 1 FROM flows back
        WHERE back.from_component = flow.to_component AND back.to_component = flow.from_component
    ) AS is_mutual FROM flows flow""",
)

SAMPLE_WHOLE_COMPONENTS_SQL = build_query(
    RELATION_GRAPH,
    COMPONENTS,
    _COMPONENT_EDGES,
    select="""
    SELECT * FROM placed
    WHERE md5(src_component::VARCHAR) < '2' AND md5(dst_component::VARCHAR) < '2'""",
)

RULE_DIRECT_INVESTMENTS_SQL = build_query(
    RULES,
    select="""
    SELECT *, company_id IN (SELECT parent_id FROM parents) AS company_is_parent FROM rule_1""",
)

RULE_CONTROL_PENETRATION_SQL = build_query(
    RELATION_GRAPH,
    PARENTS,
    """
    paths(parent_id, company_id, ids) AS (
        SELECT parent_id, parent_id, [parent_id] FROM parents
        UNION
        SELECT parent_id, dst, list_append(ids, dst) FROM paths JOIN edges ON src = company_id
        WHERE rel = 100 AND NOT list_contains(ids, dst))""",
    select="""
    SELECT parent_id, company_id, (min(len(ids)) - 1)::INTEGER AS depth,
        array_to_string(first(ids ORDER BY len(ids), ids), '>') AS path
    FROM paths WHERE company_id <> parent_id GROUP BY ALL""",
)

GROUP_KEY_PEOPLE_SQL = build_query(
    RULES,
    select="SELECT parent_id, person_id, role FROM key_people JOIN roles USING (code)",
)

RULE_PEOPLE_CONTROL_SQL = build_query(RULES, select="SELECT * FROM rule_3")
RULE_PEOPLE_POSITIONS_SQL = build_query(RULES, select="SELECT * FROM rule_4")
RULE_SHARED_ADDRESS_SQL = build_query(RULES, select="SELECT * FROM rule_5")

GROUP_GENEALOGY_SQL = build_query(
    RULES,
    select="""
    SELECT parent_id, company_id, bool_or(n = 1) AS invested, bool_or(n = 2) AS controlled,
        bool_or(n = 3) AS people_control, bool_or(n = 4) AS people_position,
        bool_or(n = 5) AS shared_address
    FROM (SELECT parent_id, company_id, 1 AS n FROM rule_1
          UNION SELECT parent_id, id, 2 FROM cores
          UNION SELECT parent_id, company_id, 3 FROM rule_3
          UNION SELECT parent_id, company_id, 4 FROM rule_4
          UNION SELECT parent_id, company_id, 5 FROM rule_5)
    WHERE company_id <> parent_id GROUP BY ALL""",
)

BRIDGING_PEOPLE_SQL = build_query(
    CORES,
    select="""
    SELECT src AS person_id, count(DISTINCT parent_id)::INTEGER AS n_parents,
        array_to_string(list_sort(list(DISTINCT parent_id)), ',') AS parents,
        count(DISTINCT dst) AS n_companies
    FROM cores JOIN edges ON dst = cores.id JOIN types ON types.id = src
    WHERE vtype = 2 AND rel BETWEEN 100 AND 103 GROUP BY src HAVING n_parents > 1""",
)

SHARED_ADDRESS_CLUSTERS_SQL = build_query(
    HOMES,
    select="""
    SELECT address_key, count(DISTINCT person_id) AS n_persons,
        count(DISTINCT dst) FILTER (rel = 100) AS n_controlled,
        count(DISTINCT dst) FILTER (rel = 101) AS n_represented
    FROM homes LEFT JOIN relation_edges ON src = person_id
    GROUP BY address_key HAVING n_persons > 1""",
)

OFFICER_INTERLOCKS_SQL = build_query(
    RELATION_GRAPH,
    """
    boards AS (
        SELECT *, count(*) OVER (PARTITION BY dst) AS n
        FROM (SELECT DISTINCT src, dst FROM edges WHERE rel IN (101, 102, 103))),
    pairs AS (
        SELECT a.dst AS company_a, b.dst AS company_b, count(*) AS n_shared,
            a.n AS n_officers_a, b.n AS n_officers_b
        FROM boards a JOIN boards b ON a.src = b.src AND a.dst < b.dst
        GROUP BY ALL HAVING count(*) > 1)""",
    select="""
    SELECT *, EXISTS (
        SELECT 1 FROM edges
        WHERE rel IN (100, 104) AND least(src, dst) = company_a AND greatest(src, dst) = company_b
    ) AS has_investment FROM pairs""",
)
