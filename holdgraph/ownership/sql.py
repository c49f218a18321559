"""Reference DuckDB SQL for independently validating the ownership queries."""

from holdgraph.sources.sql import HOLDER_FILES, HOLDER_GRAPH, build_query

STAKES = """
stakes AS (
    SELECT src, dst, max(share) AS share FROM holding_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND share > 0 AND share <= 1 GROUP BY src, dst),
outside_stakes AS (SELECT * FROM stakes WHERE src <> dst)"""

ENTERPRISE_HOLDINGS = """
contenders AS (
    SELECT src, dst, share FROM edges JOIN types ON id = src
    WHERE vtype = 100 AND dst IS NOT NULL AND share > 0 AND isfinite(share))"""

# Requires a "contenders" CTE. Produces every hop and the final result of each holder chain.
CHAIN_TRAVERSAL = """
best AS (
    SELECT src, dst, share FROM contenders
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY share DESC, src) = 1),
steps(company_id, hop, holder, share, cum_share, weakest, visited, closes_cycle) AS (
    SELECT dst, 1, src, share, share, share, [dst, src], src = dst FROM best
    UNION ALL
    SELECT company_id, hop + 1, src, best.share, cum_share * best.share,
        least(weakest, best.share), list_append(visited, src), list_contains(visited, src)
    FROM steps JOIN best ON dst = holder WHERE NOT closes_cycle),
last_steps AS (SELECT * FROM steps QUALIFY hop = max(hop) OVER (PARTITION BY company_id)),
climbs AS (
    SELECT company_id, 'ok' AS status, holder, cum_share, hop AS hops, weakest
    FROM last_steps WHERE NOT closes_cycle
    UNION ALL
    SELECT company_id, 'cycle', NULL, NULL, NULL, NULL FROM last_steps WHERE closes_cycle)"""

HOLDER_CHAIN_TRAVERSAL = ",".join([HOLDER_GRAPH, ENTERPRISE_HOLDINGS, CHAIN_TRAVERSAL])

# Result columns to select after a left join to "climbs".
HOLDER_RESULT_COLUMNS = """coalesce(climbs.status, 'none') AS status, holder, cum_share,
    CASE WHEN climbs.status IS NULL THEN 0 ELSE hops END AS hops"""

ULTIMATE_HOLDER_JOB_SQL = build_query(
    HOLDER_FILES,
    ENTERPRISE_HOLDINGS,
    CHAIN_TRAVERSAL,
    select=f"""
    SELECT company_id, {HOLDER_RESULT_COLUMNS}
    FROM (SELECT DISTINCT id AS company_id FROM graph_fields
          WHERE file_name = 'holder_targets' AND id IS NOT NULL)
    LEFT JOIN climbs USING (company_id)""",
)

ULTIMATE_HOLDERS_ALL_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL, select="SELECT * EXCLUDE weakest FROM climbs"
)

BEST_HOLDERS_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL,
    select="""
    SELECT dst AS company_id, best.src AS holder, share, count(DISTINCT contenders.src) AS n_tied
    FROM best JOIN contenders USING (dst, share) GROUP BY ALL""",
)

HOLDER_CHAINS_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL,
    select="""
    SELECT * EXCLUDE (weakest, visited) FROM steps SEMI JOIN holder_requests USING (company_id)""",
)

HOLDER_CYCLES_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL,
    select="""
    SELECT company_id, list_min(visited[entry:]) AS cycle_id,
        (hop - entry + 1)::INTEGER AS cycle_length, (entry - 1)::INTEGER AS hops_to_cycle
    FROM (SELECT *, list_position(visited, holder) AS entry FROM steps WHERE closes_cycle)""",
)

PARENT_COMPANIES_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL,
    select="""
    SELECT holder AS parent_id, count(*) AS n_companies, count(*) FILTER (hops = 1) AS n_direct,
        count(*) FILTER (weakest > 0.5) AS n_majority, max(hops) AS max_hops,
        sum(cum_share) AS total_cum_share
    FROM climbs WHERE status = 'ok' GROUP BY holder""",
)

SUBSIDIARY_ROLLUP_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL,
    select="""
    SELECT holder, count(*) FILTER (hop = 1) AS n_direct, count(*) AS n_below, max(hop) AS levels,
        sum(cum_share) AS look_through
    FROM steps WHERE company_id IN (SELECT company_id FROM climbs WHERE status = 'ok')
    GROUP BY holder""",
)

INTRA_GROUP_INVESTMENTS_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL,
    STAKES,
    """
    chains AS (
        SELECT company_id, hop, holder FROM steps
        UNION SELECT unnest([src, dst]), 0, unnest([src, dst]) FROM stakes)""",
    select="""
    SELECT src, dst, share, arg_min(a.holder, a.hop) AS common_holder, min(a.hop) AS src_hops,
        arg_min(b.hop, a.hop) AS dst_hops
    FROM outside_stakes ANTI JOIN best USING (src, dst)
    JOIN chains a ON a.company_id = src JOIN chains b ON b.company_id = dst AND b.holder = a.holder
    WHERE src NOT IN (SELECT company_id FROM climbs WHERE status = 'cycle') GROUP BY ALL""",
)

FINAL_CONTROLLERS_SQL = build_query(
    HOLDER_GRAPH,
    STAKES,
    " contenders AS (SELECT * FROM outside_stakes)",
    CHAIN_TRAVERSAL,
    select="""
    SELECT company_id, status, holder AS controller,
        CASE WHEN status = 'ok' THEN coalesce(vtype, 110) END AS controller_type,
        hops, cum_share, weakest AS weakest_share
    FROM climbs LEFT JOIN types ON id = holder""",
)

JOINT_MAJORITY_CONTROL_SQL = build_query(
    STAKES,
    """
    voters(controller, voter) USING KEY (controller, voter) AS (
        SELECT DISTINCT src, src FROM outside_stakes
        UNION ALL (
            SELECT controller, dst FROM recurring.voters JOIN outside_stakes ON src = voter
            WHERE controller IN (SELECT controller FROM voters)
            GROUP BY ALL HAVING round(sum(share), 9) > 0.5
            EXCEPT SELECT * FROM recurring.voters))""",
    select="""
    SELECT controller, dst AS company_id, sum(share) AS commanded_share,
        coalesce(max(share) FILTER (src = controller), 0) AS direct_share
    FROM voters JOIN outside_stakes ON src = voter WHERE dst <> controller
    GROUP BY ALL HAVING round(sum(share), 9) > 0.5""",
)

STRONGEST_OWNER_CHAINS_SQL = build_query(
    HOLDER_GRAPH,
    STAKES,
    """
    strongest(id, chain) USING KEY (id) AS (
        SELECT id, {negated: -1::DOUBLE, hops: 0, person: id} FROM types WHERE vtype = 101
        UNION ALL
        SELECT dst, min(offer)
        FROM (SELECT dst, struct_update(
                  chain, negated := chain.negated * share, hops := chain.hops + 1) AS offer
              FROM strongest JOIN outside_stakes ON src = id)
        LEFT JOIN recurring.strongest ON id = dst WHERE chain IS NULL OR offer < chain
        GROUP BY dst)""",
    select="""
    SELECT id AS company_id, chain.person AS person_id, -chain.negated AS cum_share, chain.hops
    FROM strongest WHERE chain.hops > 0""",
)

TYPED_HOLDING_EDGES_SQL = build_query(
    STAKES,
    select="""
    SELECT src, dst, if(share < max(share) OVER (PARTITION BY dst), 104, 100) AS rel FROM stakes
    UNION
    SELECT src, dst, 101 FROM holding_edges
    WHERE share = 105 AND src IS NOT NULL AND dst IS NOT NULL""",
)

OWNERSHIP_CONCENTRATION_SQL = build_query(
    STAKES,
    select="""
    SELECT dst AS company_id, count(*) AS n_holders, sum(share) AS total_share,
        max(share) AS max_share, list(share ORDER BY share DESC)[2] AS second_share,
        sum(share * share) AS hhi,
        CASE WHEN second_share = max_share THEN 'joint' WHEN max_share > 0.5 THEN 'majority'
            ELSE 'plurality' END AS control_kind
    FROM stakes GROUP BY dst""",
)

HOLDING_AUDIT_SQL = build_query(
    STAKES,
    """
    recorded AS (
        SELECT *, coalesce(share > 0 AND share <= 1, false) AS is_valid FROM holding_edges
        WHERE dst IS NOT NULL AND share IS DISTINCT FROM 105)""",
    select="""
    SELECT dst AS company_id, 'no_holder_id' AS finding FROM recorded WHERE src IS NULL
    UNION SELECT dst, 'bad_share' FROM recorded WHERE NOT is_valid
    UNION SELECT dst, 'self_holding' FROM recorded WHERE src = dst
    UNION SELECT dst, 'unlisted_holder' FROM recorded ANTI JOIN holding_vertices ON id = src
        WHERE src IS NOT NULL
    UNION SELECT dst, 'conflicting_shares' FROM recorded WHERE is_valid AND src IS NOT NULL
        GROUP BY src, dst HAVING count(DISTINCT share) > 1
    UNION SELECT dst, 'over_allocated' FROM stakes GROUP BY dst HAVING round(sum(share), 9) > 1""",
)

CONTROL_RECONCILIATION_SQL = build_query(
    STAKES,
    """
    largest AS (
        SELECT dst, max(share) AS max_share FROM stakes
        WHERE dst IN (SELECT dst FROM relation_edges WHERE src IS NOT NULL AND rel IN (100, 104))
        GROUP BY dst),
    claims AS (
        SELECT src, dst, 'holdings' AS found_in FROM stakes JOIN largest USING (dst)
        WHERE share = max_share
        UNION SELECT src, dst, 'relations' FROM relation_edges WHERE src IS NOT NULL AND rel = 100)
    """,
    select="""
    SELECT dst AS company_id, src AS holder, found_in, share, max_share
    FROM claims JOIN largest USING (dst) LEFT JOIN stakes USING (src, dst)
    QUALIFY count(*) OVER (PARTITION BY src, dst) = 1""",
)

CROSS_HOLDING_RINGS_SQL = build_query(
    STAKES,
    """
    reach(origin, id) AS (
        SELECT src, dst FROM outside_stakes
        UNION SELECT origin, dst FROM reach JOIN outside_stakes ON src = id),
    rings AS (
        SELECT a.origin AS id, min(a.id) AS ring_id, count(*) AS ring_size
        FROM reach a JOIN reach b ON a.id = b.origin AND b.id = a.origin GROUP BY a.origin)""",
    select="""
    SELECT dst AS company_id, held.ring_id, held.ring_size, sum(share) AS held_within
    FROM outside_stakes JOIN rings held ON held.id = dst
    JOIN rings holder ON holder.id = src AND holder.ring_id = held.ring_id GROUP BY ALL""",
)

OWNERSHIP_INFLUENCE_RANK_SQL = build_query(
    STAKES,
    """
    ids AS (SELECT DISTINCT unnest([src, dst]) AS id FROM outside_stakes),
    weights AS (
        SELECT src, dst, share / sum(share) OVER (PARTITION BY dst) AS weight FROM outside_stakes
        UNION ALL SELECT id, id, 0 FROM ids),
    scores(iteration, id, influence) AS (
        SELECT 0, id, 1::DOUBLE FROM ids
        UNION ALL
        SELECT iteration + 1, src, 0.15 + 0.85 * sum(weight * influence)
        FROM scores JOIN weights ON dst = id WHERE iteration < 20 GROUP BY iteration, src)""",
    select="SELECT id, influence FROM scores WHERE iteration = 20",
)

CO_INVESTOR_PAIRS_SQL = build_query(
    STAKES,
    select="""
    SELECT a.src AS holder_a, b.src AS holder_b, count(*) AS n_companies,
        count(*) FILTER (a.share <= 0.5 AND b.share <= 0.5 AND round(a.share + b.share, 9) > 0.5)
            AS n_joint_majorities
    FROM outside_stakes a JOIN outside_stakes b ON a.dst = b.dst AND a.src < b.src
    GROUP BY ALL HAVING count(*) > 1""",
)

SIMILAR_HOLDER_SETS_SQL = build_query(
    STAKES,
    """
    sized AS (
        SELECT src, dst, count(*) OVER (PARTITION BY dst) AS n FROM outside_stakes QUALIFY n >= 3)
    """,
    select="""
    SELECT a.dst AS company_a, b.dst AS company_b, count(*) AS n_shared,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.src = b.src AND a.dst < b.dst
    GROUP BY a.dst, b.dst, a.n, b.n HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))""",
)
