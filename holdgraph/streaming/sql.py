"""DuckDB reference queries for each stream's expected result once all input is processed."""

from holdgraph.feeds.sql import ENCODED
from holdgraph.filings.sql import EVENTS, FILINGS, TYPES, build_holder_traversal_sql
from holdgraph.groups.sql import COMPONENTS, CORES, LABELS, PARENTS
from holdgraph.ownership.sql import HOLDER_RESULT_COLUMNS, HOLDER_CHAIN_TRAVERSAL
from holdgraph.sources.sql import RELATION_GRAPH, build_query

STREAM_INVESTMENT_EDGES_SQL = build_query(
    ENCODED,
    select="""
    SELECT DISTINCT md5(line) AS line_md5, src::BIGINT AS src, dst::BIGINT AS dst, share
    FROM invested""",
)

STREAM_CONTROL_EDGES_SQL = build_query(
    EVENTS,
    select="""
    SELECT src, dst, share, if(share < max(share) OVER (PARTITION BY dst), 104, 100) AS rel
    FROM closing WHERE dst IN (SELECT dst FROM filings)""",
)

STREAM_ULTIMATE_HOLDERS_SQL = build_query(
    EVENTS,
    TYPES,
    select=f"SELECT * EXCLUDE weakest FROM ({build_holder_traversal_sql('closing')})",
)

STREAM_CONTROL_GROUPS_SQL = build_query(
    EVENTS,
    """
    edges AS (
        SELECT src, dst, if(share < max(share) OVER (PARTITION BY dst), 104, 100) AS rel
        FROM closing)""",
    COMPONENTS,
    select="""
    SELECT id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size
    FROM components""",
)

STREAM_HOLDER_LOOKUPS_SQL = build_query(
    HOLDER_CHAIN_TRAVERSAL,
    select=f"""
    SELECT request_id, company_id, {HOLDER_RESULT_COLUMNS}
    FROM holder_requests LEFT JOIN climbs USING (company_id)""",
)

STREAM_STALE_LOOKUPS_SQL = build_query(
    FILINGS,
    select="""
    SELECT request_id, change_id, company_id, effective_at <= requested_at AS backdated
    FROM holder_requests JOIN filings ON dst = company_id
    WHERE received_at > requested_at AND received_at <= requested_at + INTERVAL 720 HOURS""",
)

STREAM_GROUP_MEMBERS_SQL = build_query(
    RELATION_GRAPH, PARENTS, LABELS, select="SELECT id, labels FROM members"
)

STREAM_GROUP_ALERTS_SQL = build_query(
    CORES,
    FILINGS,
    select="""
    SELECT parent_id, change_id, direction, kind, src, dst, share
    FROM (SELECT *, unnest([src, dst]) AS id, unnest(['outbound', 'inbound']) AS direction
          FROM filings)
    JOIN cores USING (id) QUALIFY count(*) OVER (PARTITION BY parent_id, change_id) = 1""",
)

STREAM_CHANGE_WINDOWS_SQL = build_query(
    FILINGS,
    select="""
    SELECT time_bucket(INTERVAL 24 HOURS, effective_at) AS day_start,
        count(*) FILTER (kind = 'set') AS n_set, count(*) FILTER (kind = 'remove') AS n_removed,
        count(DISTINCT dst) AS n_companies,
        count(*) FILTER (received_at > effective_at + INTERVAL 48 HOURS) AS n_late
    FROM filings GROUP BY day_start""",
)

STREAM_RESTRUCTURING_BURSTS_SQL = build_query(
    FILINGS,
    """
    paused AS (
        SELECT *, effective_at - INTERVAL 168 HOURS
            > lag(effective_at) OVER (PARTITION BY dst ORDER BY effective_at) AS after_pause
        FROM filings),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY dst ORDER BY effective_at) AS run
        FROM paused)""",
    select="""
    SELECT dst AS company_id, min(effective_at) AS first_at, max(effective_at) AS last_at,
        count(*) AS n_changes, count(DISTINCT src) AS n_holders
    FROM numbered GROUP BY dst, run HAVING count(*) > 1""",
)
