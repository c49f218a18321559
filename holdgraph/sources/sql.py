"""Common table expressions (CTEs) that parse the registry's raw text in DuckDB.

Each package's ``sql`` module holds reference queries written for clarity rather than scale.
The tests run them as an independent check of the Spark results.
"""


def build_query(*ctes: str, select: str) -> str:
    """Build a query from CTEs, in the given order, and a final SELECT."""
    return "WITH RECURSIVE" + ",".join(ctes) + "\n" + select


def plain_decimal(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[0-9]+(\.[0-9]+)?') THEN {expr}::DOUBLE END"


def iso_date(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


def integer(expr: str, data_type: str) -> str:
    is_integer = f"regexp_full_match({expr}, '-?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {data_type}) END"


def normalize_text(expr: str) -> str:
    return rf"trim(regexp_replace(lower({expr}), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def id_text(key: str, keep_digits: bool = False) -> str:
    digits = f"""CASE WHEN c = '' OR ({keep_digits} AND c BETWEEN '0' AND '9') THEN c
        WHEN unicode(c) < 65536 THEN unicode(c)::VARCHAR
        ELSE concat(55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024) END"""
    encoded = f"array_to_string(list_transform(string_split({key}, ''), lambda c: {digits}), '')"
    return f"right(concat(repeat('1', 18), {encoded}), 18)"


ENTERPRISES = f"""
enterprises AS (
    SELECT line_id, delivered_at, line, len(f)::INTEGER AS n_fields, f[2] AS company_key,
        f[3] AS name, f[4] AS reg_number, {plain_decimal("f[6]")} AS capital, f[9] AS status,
        {iso_date("f[13]")} AS record_date
    FROM (SELECT *, string_split(line, chr(1)) AS f FROM enterprise_feed))"""

INVESTMENTS = f"""
investments AS (
    SELECT line_id, delivered_at, line, len(f)::INTEGER AS n_fields, f[2] AS company_key,
        f[4] AS investor_number, f[5] AS investor_name,
        f[6] IN ('20', '21', '22', '30', '35', '36', '77') AS is_person,
        CASE WHEN is_person THEN f[34] ELSE md5(f[5]) || f[4] END AS investor_key,
        {plain_decimal("f[7]")} AS amount, {plain_decimal("f[9]")} AS share,
        {iso_date("f[10]")} AS record_date
    FROM (SELECT *, string_split(line, chr(1)) AS f FROM investment_feed))"""

GRAPH_FIELDS = rf"""
graph_fields AS (
    SELECT line_id, file_name, line, len(f) AS n_fields,
        {integer("f[1]", "BIGINT")} AS id, {integer("f[2]", "BIGINT")} AS dst,
        {integer("f[2]", "INTEGER")} AS vtype, {integer("f[3]", "INTEGER")} AS rel,
        CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            THEN try_cast(f[3] AS DOUBLE) END AS share
    FROM (SELECT *, string_split(line, ' ') AS f FROM graph_lines))"""

# Each of the following defines the "edges" and "types" CTEs for one graph.
GROUP_FILES = f"""{GRAPH_FIELDS},
edges AS (
    SELECT id AS src, dst, rel FROM graph_fields
    WHERE file_name = 'group_edges' AND id IS NOT NULL AND dst IS NOT NULL AND rel IS NOT NULL),
types AS (
    SELECT id, min(vtype) AS vtype FROM graph_fields
    WHERE file_name = 'group_vertices' AND id IS NOT NULL AND vtype IS NOT NULL GROUP BY id)"""

HOLDER_FILES = f"""{GRAPH_FIELDS},
edges AS (SELECT id AS src, dst, share FROM graph_fields WHERE file_name = 'holder_edges'),
types AS (
    SELECT id, min(vtype) AS vtype FROM graph_fields
    WHERE file_name = 'holder_vertices' GROUP BY id)"""

RELATION_GRAPH = """
edges AS (
    SELECT * FROM relation_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND rel IS NOT NULL),
types AS (SELECT id, min(vtype) AS vtype FROM relation_vertices GROUP BY id)"""

HOLDER_GRAPH = """
edges AS (SELECT * FROM holding_edges),
types AS (SELECT id, min(vtype) AS vtype FROM holding_vertices GROUP BY id)"""
