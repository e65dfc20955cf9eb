"""Tests that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import pytest

from kassebog.llm import queries, queries_sql
from tests.helpers import assert_same_rows, run_sql

SQL = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.exact_neighbours: queries_sql.EXACT_NEIGHBOURS,
}


@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    actual = query(spark, medium_dir).toArrow()
    expected = run_sql(medium_dir, SQL[query])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
