"""Check that every query with reference SQL exactly matches DuckDB's brute-force result.

The rest are checked against pure Python elsewhere and only smoke-tested here on edge-case data.
"""

import inspect
from pathlib import Path

import pytest

from holdgraph.catalog import get_all_queries
from tests.support import (
    assert_rows_equal,
    run_sql,
    get_reference_sql,
    started_together,
    collect_tuples,
)

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    def run_query(name):
        return QUERIES[name](spark, awkward_dir).toArrow()

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, awkward_dir, name):
    actual = results[name].result()
    expected = run_sql(awkward_dir, get_reference_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_has_no_duplicate_rows(results, name):
    rows = collect_tuples(results[name].result())
    assert 0 < len(rows) == len(set(map(repr, rows)))


@pytest.mark.parametrize("name", QUERIES)
def test_docs_list_query_description_and_columns(results, name):
    description = inspect.getdoc(QUERIES[name])
    columns = results[name].result().column_names
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert f"| `{name}` | {description} | {', '.join(columns)} |" in docs
