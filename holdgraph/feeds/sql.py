"""DuckDB SQL reference implementations of the feed queries, used as an independent check."""

from holdgraph.groups.sql import COMPONENTS
from holdgraph.ownership.sql import HOLDER_RESULT_COLUMNS, CHAIN_TRAVERSAL
from holdgraph.sources.sql import (
    ENTERPRISES,
    INVESTMENTS,
    normalize_text,
    id_text,
    build_query,
)

_LEGAL_REP_KEY_EXPR = "company_key || '1'"

ENCODED = f"""{ENTERPRISES},{INVESTMENTS},
registered AS (
    SELECT {id_text(_LEGAL_REP_KEY_EXPR)} AS src, {id_text("company_key")} AS dst
    FROM enterprises WHERE n_fields >= 2),
invested AS (
    SELECT {id_text("investor_key")} AS src, {id_text("company_key")} AS dst, share, is_person, line
    FROM investments WHERE n_fields >= 34 AND share > 0)"""

PREPARE_HOLDER_GRAPH_SQL = build_query(
    ENCODED,
    select="""
    SELECT element, src::BIGINT AS id, dst::BIGINT AS dst, attr FROM (
        SELECT 'edge' AS element, src, dst, share AS attr FROM invested
        UNION ALL SELECT 'edge', src, dst, 105 FROM registered
        UNION ALL SELECT 'vertex', dst, NULL, 100 FROM registered
        UNION ALL SELECT 'vertex', src, NULL, 101 FROM registered
        UNION ALL SELECT 'vertex', src, NULL, if(is_person, 101, 100) FROM invested)""",
)

PREPARE_GROUP_GRAPH_SQL = build_query(
    ENCODED,
    select="""
    SELECT element, src::BIGINT AS id, dst::BIGINT AS dst, code FROM (
        SELECT 'edge' AS element, src, dst,
            if(share < max(share) OVER (PARTITION BY dst), 104, 100) AS code FROM invested
        UNION ALL SELECT 'edge', src, dst, 101 FROM registered
        UNION ALL SELECT 'vertex', dst, NULL, 1 FROM registered
        UNION ALL SELECT 'vertex', src, NULL, 2 FROM registered
        UNION ALL SELECT 'vertex', src, NULL, if(is_person, 2, 1) FROM invested)""",
)

PREPARE_COLLISION_FREE_GRAPHS_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    f"""
    registered AS (SELECT company_key FROM enterprises WHERE n_fields = 13 AND company_key <> ''),
    invested AS (
        SELECT * FROM investments
        WHERE n_fields = 35 AND company_key <> '' AND investor_key <> '' AND share > 0),
    items(element, entity_key, dst_key, code) AS (
        SELECT 'edge', investor_key, company_key,
            if(share < max(share) OVER (PARTITION BY company_key), 104, 100) FROM invested
        UNION ALL SELECT 'edge', {_LEGAL_REP_KEY_EXPR}, company_key, 101 FROM registered
        UNION ALL SELECT 'vertex', company_key, NULL, 1 FROM registered
        UNION ALL SELECT 'vertex', {_LEGAL_REP_KEY_EXPR}, NULL, 2 FROM registered
        UNION ALL SELECT 'vertex', investor_key, NULL, if(is_person, 2, 1) FROM invested),
    ids AS (
        SELECT key, row_number() OVER (ORDER BY key) AS id
        FROM (SELECT entity_key AS key FROM items UNION SELECT dst_key FROM items)
        WHERE key IS NOT NULL)""",
    select="""
    SELECT element, entity_key, source.id, dst_key, target.id AS dst, code
    FROM items JOIN ids source ON source.key = entity_key
    LEFT JOIN ids target ON target.key = dst_key""",
)

APPEND_LEGAL_REP_EDGES_SQL = build_query(
    ENCODED,
    select="""
    SELECT line FROM graph_lines WHERE file_name = 'group_edges'
    UNION ALL SELECT src || ' ' || dst || ' 101' FROM registered""",
)


def _latest_holdings_cte(name: str, condition: str) -> str:
    return f"""
    {name} AS (
        SELECT investor_key AS src, company_key AS dst, share FROM investments
        WHERE n_fields = 35 AND company_key <> '' AND share > 0 AND share <= 1 AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY src, dst ORDER BY record_date DESC NULLS LAST, line_id DESC) = 1)"""


FEEDS_TO_ULTIMATE_HOLDERS_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    _latest_holdings_cte("contenders", "NOT is_person"),
    CHAIN_TRAVERSAL,
    select=f"""
    SELECT * RENAME (holder AS holder_key) FROM (
        SELECT company_key, {HOLDER_RESULT_COLUMNS}
        FROM (SELECT DISTINCT company_key FROM enterprises WHERE n_fields = 13)
        LEFT JOIN climbs ON company_id = company_key WHERE company_key <> '')""",
)

FEEDS_TO_CONSOLIDATED_CAPITAL_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    _latest_holdings_cte("contenders", "NOT is_person"),
    CHAIN_TRAVERSAL,
    """
    register AS (
        SELECT company_key AS id, name, capital FROM enterprises WHERE n_fields = 13
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY record_date DESC NULLS LAST, line_id DESC) = 1),
    members AS (
        SELECT holder AS parent_key, company_id AS id FROM climbs WHERE status = 'ok'
        UNION SELECT holder, holder FROM climbs WHERE status = 'ok'),
    inside AS (
        SELECT parent_key, dst AS id, sum(share) AS held
        FROM members JOIN contenders ON src = members.id GROUP BY ALL)""",
    select="""
    SELECT parent_key, max(name) FILTER (id = parent_key) AS parent_name, count(*) AS n_members,
        coalesce(sum(capital), 0) AS gross_capital,
        coalesce(sum(capital * greatest(round(1 - coalesce(held, 0), 9), 0)), 0) AS net_capital
    FROM members LEFT JOIN inside USING (parent_key, id) LEFT JOIN register USING (id)
    GROUP BY parent_key""",
)

FEEDS_TO_CONTROL_GROUPS_SQL = build_query(
    INVESTMENTS,
    _latest_holdings_cte("kept", "investor_key <> ''"),
    """
    edges AS (
        SELECT src, dst, if(share < max(share) OVER (PARTITION BY dst), 104, 100) AS rel FROM kept)
    """,
    COMPONENTS,
    select="""
    SELECT id AS entity_key, component AS group_key,
        count(*) OVER (PARTITION BY component) AS group_size
    FROM components""",
)

FEED_VALIDATION_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    """
    lines AS (
        SELECT 'enterprise' AS feed, 13 AS width, * FROM enterprises
        UNION ALL BY NAME SELECT 'investment' AS feed, 35 AS width, * FROM investments)""",
    select="""
    SELECT feed, line_id, n_fields, CASE
        WHEN line = '' THEN 'blank'
        WHEN n_fields <> width THEN 'field_count'
        WHEN company_key = '' THEN 'no_company_key'
        WHEN if(is_person, investor_key, investor_name) = '' THEN 'no_investor'
        WHEN feed = 'investment' AND (share > 0 AND share <= 1) IS NOT TRUE THEN 'bad_share'
        WHEN record_date IS NULL THEN 'bad_date'
        WHEN line_id > min(line_id) OVER (PARTITION BY feed, line) THEN 'repeat' END AS reason
    FROM lines QUALIFY reason IS NOT NULL""",
)

INVESTMENT_TABLE_LOAD_SQL = build_query(
    INVESTMENTS,
    select="""
    SELECT line_id, make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date, company_key,
        investor_key, is_person, amount, share, record_date
    FROM investments WHERE n_fields = 35
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY delivered_at, line_id) = 1""",
)

ENTERPRISE_REGISTER_UPSERT_SQL = build_query(
    ENTERPRISES,
    select="""
    SELECT company_key, nullif(name, '') AS name, nullif(reg_number, '') AS reg_number,
        nullif(status, '') AS status, capital, record_date,
        min(delivered_at) OVER (PARTITION BY company_key) AS first_delivered_at
    FROM enterprises WHERE n_fields = 13 AND company_key <> ''
    QUALIFY row_number() OVER (PARTITION BY company_key
        ORDER BY record_date DESC NULLS LAST, delivered_at DESC, line_id DESC) = 1""",
)

REGISTER_HISTORY_SQL = build_query(
    ENTERPRISES,
    """
    states AS (
        SELECT company_key, record_date AS valid_from,
            {name: nullif(name, ''), status: nullif(status, ''), capital: capital} AS entry
        FROM enterprises WHERE n_fields = 13 AND company_key <> '' AND record_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY company_key, record_date ORDER BY delivered_at DESC, line_id DESC) = 1),
    turns AS (
        FROM states WINDOW in_order AS (PARTITION BY company_key ORDER BY valid_from)
        QUALIFY entry IS DISTINCT FROM lag(entry) OVER in_order)""",
    select="""
    SELECT company_key, (row_number() OVER by_date)::INTEGER AS version, entry.*, valid_from,
        lead(valid_from) OVER by_date AS valid_to
    FROM turns WINDOW by_date AS (PARTITION BY company_key ORDER BY valid_from)""",
)

DUPLICATE_COMPANIES_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    f"""
    entries AS (
        SELECT company_key, {normalize_text("company_key")} AS spelling,
            nullif(reg_number, '') AS number, count(*) OVER (PARTITION BY company_key) AS n_lines
        FROM (SELECT company_key, reg_number FROM enterprises WHERE n_fields = 13
              UNION ALL SELECT company_key, '' FROM investments WHERE n_fields = 35)
        WHERE spelling <> ''),
    alike(one, other) AS (
        SELECT a.company_key, b.company_key FROM entries a JOIN entries b USING (spelling)
        UNION SELECT a.company_key, b.company_key FROM entries a JOIN entries b USING (number)),
    same(origin, twin) AS (
        FROM alike UNION SELECT origin, other FROM same JOIN alike ON one = twin)""",
    select="""
    SELECT origin AS company_key, first(twin ORDER BY n_lines DESC, twin) AS main_key,
        count(DISTINCT twin) AS n_keys
    FROM same JOIN entries ON entries.company_key = twin GROUP BY origin HAVING n_keys > 1""",
)

ENCODE_REGISTRY_KEYS_SQL = build_query(
    ENTERPRISES,
    select=f"""
    SELECT DISTINCT company_key,
        {id_text("company_key")}::BIGINT AS id,
        {id_text("company_key", keep_digits=True)}::BIGINT AS id_digits_kept,
        {id_text(_LEGAL_REP_KEY_EXPR)}::BIGINT AS rep_id,
        {id_text(_LEGAL_REP_KEY_EXPR, keep_digits=True)}::BIGINT AS rep_id_digits_kept
    FROM enterprises WHERE n_fields >= 2""",
)

ID_COLLISION_AUDIT_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    """
    uses AS (
        SELECT unnest([company_key, company_key || '1']) AS entity_key,
            unnest([false, true]) AS is_person
        FROM enterprises WHERE n_fields >= 2
        UNION
        SELECT unnest([company_key, investor_key]), unnest([false, is_person])
        FROM investments WHERE n_fields >= 34)""",
    select=f"""
    SELECT {id_text("entity_key")}::BIGINT AS id, count(DISTINCT entity_key) AS n_keys,
        count(*) FILTER (is_person) AS n_person_keys,
        min(entity_key) AS first_key, max(entity_key) AS last_key
    FROM uses GROUP BY id HAVING n_keys > 1""",
)

KEY_DICTIONARY_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    """
    uses AS (
        SELECT company_key AS entity_key, delivered_at FROM enterprises WHERE n_fields = 13
        UNION
        SELECT unnest([company_key, investor_key]), delivered_at
        FROM investments WHERE n_fields = 35)""",
    select="""
    SELECT entity_key, row_number() OVER (ORDER BY min(delivered_at), entity_key) AS id,
        min(delivered_at) AS first_delivered_at
    FROM uses WHERE entity_key <> '' GROUP BY entity_key""",
)

ORPHAN_INVESTMENTS_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    """
    registrations AS (
        SELECT company_key, min(delivered_at) AS registered_at FROM enterprises
        WHERE n_fields = 13 GROUP BY company_key)""",
    select="""
    SELECT company_key, if(registered_at IS NULL, 'missing', 'late') AS status,
        count(*) AS n_lines, min(delivered_at) AS first_seen_at, registered_at
    FROM investments LEFT JOIN registrations USING (company_key)
    WHERE n_fields = 35 AND company_key <> '' AND (registered_at <= delivered_at) IS NOT TRUE
    GROUP BY ALL""",
)

INVESTOR_REGISTER_MATCH_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    f"""
    sought AS (
        SELECT DISTINCT investor_name, investor_number, unnest([1, 2, 3]) AS test,
            unnest([investor_key, investor_number, {normalize_text("investor_name")}]) AS text
        FROM investments WHERE n_fields = 35 AND NOT is_person),
    offered AS (
        SELECT DISTINCT company_key, unnest([1, 2, 3]) AS test,
            nullif(unnest([company_key, reg_number, {normalize_text("name")}]), '') AS text
        FROM enterprises WHERE n_fields = 13 AND company_key <> ''),
    outcomes AS (
        SELECT investor_name, investor_number, test, count(company_key) AS n_candidates,
            min(company_key) AS candidate
        FROM sought LEFT JOIN offered USING (test, text) GROUP BY ALL)""",
    select="""
    SELECT investor_name, investor_number,
        if(n_candidates = 0, 'none', ['key', 'number', 'name'][test]) AS method, n_candidates,
        if(n_candidates = 1, candidate, NULL) AS company_key
    FROM outcomes QUALIFY row_number() OVER (
        PARTITION BY investor_name, investor_number ORDER BY n_candidates = 0, test) = 1""",
)

FUZZY_INVESTOR_NAMES_SQL = build_query(
    ENTERPRISES,
    INVESTMENTS,
    f"""
    registered AS (
        SELECT DISTINCT {normalize_text("name")} AS name FROM enterprises WHERE n_fields = 13),
    unmatched AS (
        SELECT {normalize_text("investor_name")} AS name FROM investments
        WHERE n_fields = 35 AND NOT is_person EXCEPT SELECT name FROM registered),
    nearby AS (
        SELECT a.name AS investor_name, b.name AS register_name,
            list_distinct(string_split(a.name || b.name, '')) AS alphabet
        FROM unmatched a JOIN registered b ON abs(length(a.name) - length(b.name)) <= 2
        WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 8)""",
    # DuckDB measures edit distance in bytes, so first re-encode each pair as one byte per character.
    select="""
    SELECT investor_name, register_name, levenshtein(
        array_to_string(list_transform(string_split(investor_name, ''),
            lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(string_split(register_name, ''),
            lambda c: chr(list_position(alphabet, c))), ''))::INTEGER AS distance
    FROM nearby WHERE distance <= 2""",
)
