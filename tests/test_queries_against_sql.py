"""Test that each query with DuckDB reference SQL returns the same schema and rows as that SQL."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from kassebog.queries import (
    accounts_sql,
    budget_sql,
    cards_sql,
    features_sql,
    rules_sql,
    scores_sql,
)
from kassebog.queries.catalog import build_catalog
from tests import odd_tables
from tests.helpers import (
    RESULT_COLUMNS,
    assert_expected_schema,
    assert_same_rows,
    run_sql,
)

QUERIES = build_catalog()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        accounts_sql,
        budget_sql,
        cards_sql,
        features_sql,
        rules_sql,
        scores_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
# Together, these queries cover every code path that splits a long file, hot key or large table.
SPLIT_SENSITIVE_QUERIES = (
    "account_entries",
    "card_text_scan",
    "card_entries",
    "card_line_diagnostics",
    "card_file_summary",
    "card_ledger",
    "ledger_without_overlaps",
    "notes_tfidf",
    "person_one_hot",
    "scoring_features",
)


def assert_matches_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL[name])
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_expected_schema(name, actual)
    assert_same_rows(actual, expected.to_pylist())
    return expected.num_rows


def test_every_query_has_declared_schema():
    assert RESULT_COLUMNS.keys() == QUERIES.keys()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert assert_matches_sql(spark, data_dir, name) > 0


@pytest.mark.parametrize("name", SPLIT_SENSITIVE_QUERIES)
def test_large_data_code_paths_match_reference_sql(spark, odd_dir, tiny_limits, name):
    assert_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name", ["scoring_features", "person_one_hot", "ledger_by_rules"]
)
def test_query_matches_reference_sql_without_labels_or_rules(spark, tmp_path, name):
    tables = odd_tables.build() | {"training_rows": [], "category_rules": []}
    assert_matches_sql(spark, odd_tables.write(tmp_path, tables), name)
