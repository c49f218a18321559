"""Brute-force DuckDB reference queries for testing the corpus reports expressible in SQL."""

_LOWER = (
    "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
).format
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWER('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_cte(n_words: int) -> str:
    """Build a CTE over ``docs`` with the n-gram of up to ``n_words`` words at each index ``i``."""
    return f"""runs AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND {n_words - 1} FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM docs)
)"""


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
{_ngrams_cte(13)},
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS n FROM benchmark),
ngrams AS (
    SELECT item_id, n, array_to_string(words[i:i + n - 1], ' ') AS ngram
    FROM items, generate_series(1, len(words) - n + 1) AS starts(i) WHERE n > 0
),
windows AS (
    SELECT doc_id, i, array_to_string(run[1:n], ' ') AS ngram
    FROM runs, (SELECT DISTINCT n FROM ngrams)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT) AS item_ids
    FROM (SELECT *, unnest(range(i, i + n)) AS word FROM windows JOIN ngrams USING (ngram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
{_ngrams_cte(4)},
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM runs WHERE len(run) = 4 OR i = 0
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reach JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, regexp_replace({_LOWER("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
        AND doc_id < max(doc_id) OVER same AS dropped
    FROM lines WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
