"""DuckDB reference SQL for independently verifying the filing queries."""

from holdgraph.ownership.sql import CHAIN_TRAVERSAL, ENTERPRISE_HOLDINGS, STAKES
from holdgraph.sources.sql import build_query

FILINGS = """
filings AS (
    SELECT DISTINCT * REPLACE (CASE WHEN kind = 'set' THEN share END AS share) FROM holding_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND effective_at IS NOT NULL
        AND (kind = 'remove' OR (kind = 'set' AND share > 0 AND share <= 1)))"""

EVENTS = f"""{STAKES},{FILINGS},
pair_events AS (SELECT * FROM filings UNION ALL BY NAME SELECT * FROM stakes),
instants AS (
    SELECT * FROM pair_events
    QUALIFY row_number() OVER (PARTITION BY src, dst, effective_at ORDER BY change_id DESC) = 1),
spans AS (
    SELECT *, lag(share) OVER in_order AS old_share, lead(effective_at) OVER in_order AS ends_at
    FROM instants WINDOW in_order AS (PARTITION BY src, dst ORDER BY effective_at NULLS FIRST)),
closing AS (SELECT * FROM spans WHERE ends_at IS NULL AND share IS NOT NULL)"""

TYPES = " types AS (SELECT id, min(vtype) AS vtype FROM holding_vertices GROUP BY id)"

HOLDINGS_MERGE_SQL = build_query(
    EVENTS,
    select="""
    SELECT src, dst, share, change_id AS last_change_id, effective_at AS changed_at FROM closing""",
)

HOLDING_HISTORY_SQL = build_query(
    EVENTS,
    """
    turns AS (
        SELECT src, dst, share, effective_at AS valid_from, lead(effective_at) OVER (
            PARTITION BY src, dst ORDER BY effective_at NULLS FIRST) AS valid_to
        FROM spans WHERE share IS DISTINCT FROM old_share)""",
    select="""
    SELECT src, dst,
        (row_number() OVER (PARTITION BY src, dst ORDER BY valid_from NULLS FIRST))::INTEGER
            AS version,
        share, valid_from, valid_to
    FROM turns WHERE share IS NOT NULL""",
)

BEST_HOLDER_HISTORY_SQL = build_query(
    EVENTS,
    TYPES,
    """
    leads AS (
        SELECT moments.dst, valid_from, src, share
        FROM (SELECT DISTINCT dst, effective_at AS valid_from FROM spans) moments
        LEFT JOIN (FROM spans JOIN types ON id = src WHERE vtype = 100 AND share IS NOT NULL) held
            ON held.dst = moments.dst
            AND coalesce(effective_at, '-infinity') <= coalesce(valid_from, '-infinity')
            AND coalesce(valid_from, '-infinity') < coalesce(ends_at, 'infinity')
        QUALIFY row_number() OVER (
            PARTITION BY moments.dst, valid_from ORDER BY share DESC, src) = 1),
    turns AS (
        FROM leads WINDOW in_order AS (PARTITION BY dst ORDER BY valid_from NULLS FIRST)
        QUALIFY src IS DISTINCT FROM lag(src) OVER in_order
            OR share IS DISTINCT FROM lag(share) OVER in_order)""",
    select="""
    SELECT dst AS company_id, src AS holder, share, valid_from,
        lead(valid_from) OVER (PARTITION BY dst ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns QUALIFY src IS NOT NULL""",
)

STAKE_THRESHOLD_CROSSINGS_SQL = build_query(
    EVENTS,
    select="""
    SELECT change_id, src, dst, effective_at, coalesce(lag(share) OVER (
            PARTITION BY src, dst ORDER BY effective_at NULLS FIRST, change_id), 0) AS old_share,
        coalesce(share, 0) AS new_share, if(new_share > 0.5, 'gained', 'lost') AS direction
    FROM pair_events QUALIFY change_id IS NOT NULL AND (old_share > 0.5) <> (new_share > 0.5)""",
)


def build_holder_traversal_sql(table: str) -> str:
    edges = f" edges AS (SELECT src, dst, share FROM {table})"
    return build_query(
        edges, ENTERPRISE_HOLDINGS, CHAIN_TRAVERSAL, select="SELECT * FROM climbs"
    )


ULTIMATE_HOLDER_CHANGES_SQL = build_query(
    EVENTS,
    TYPES,
    select=f"""
    SELECT company_id, coalesce(a.status, 'none') AS old_status, a.holder AS old_holder,
        coalesce(b.status, 'none') AS new_status, b.holder AS new_holder
    FROM ({build_holder_traversal_sql("stakes")}) a FULL JOIN ({build_holder_traversal_sql("closing")}) b USING (company_id)
    WHERE old_status <> new_status OR old_holder <> new_holder""",
)

ULTIMATE_HOLDER_AS_OF_SQL = build_query(
    EVENTS,
    TYPES,
    """
    steps(request_id, requested_at, holder, hops, cum_share, visited, closes_cycle) AS (
        SELECT request_id, requested_at, company_id, 0, 1::DOUBLE, [company_id], false
        FROM holder_requests
        UNION ALL
        SELECT request_id, requested_at, src, hops + 1, cum_share * share,
            list_append(visited, src), list_contains(visited, src)
        FROM steps JOIN spans ON dst = holder JOIN types ON id = src
        WHERE NOT closes_cycle AND vtype = 100 AND share IS NOT NULL
            AND (effective_at > requested_at) IS NOT TRUE AND (ends_at <= requested_at) IS NOT TRUE
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY share DESC, src) = 1)""",
    select="""
    SELECT request_id, visited[1] AS company_id,
        CASE WHEN closes_cycle THEN 'cycle' WHEN steps.hops = 0 THEN 'none' ELSE 'ok' END AS status,
        if(status = 'ok', steps.holder, NULL) AS holder,
        if(status = 'ok', steps.cum_share, NULL) AS cum_share,
        if(closes_cycle, NULL, steps.hops) AS hops
    FROM steps QUALIFY steps.hops = max(steps.hops) OVER (PARTITION BY request_id)""",
)
