"""Helpers for reading test tables without Spark, creating small DataFrames and comparing rows."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import yaml
from pyspark.sql.types import StructType

from kassebog.session import create_local_df

RESULT_COLUMNS = yaml.safe_load(
    Path(__file__).with_name("result_columns.yaml").read_text()
)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts, treating missing keys as null."""
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value in Spark tasks and return results in input order."""
    df = create_local_df(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    ).repartition(2)
    results = dict(df.select("position", function(df["value"])).collect())
    return [results[position] for position in range(len(results))]


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_expected_schema(query_name, result_df):
    expected_schema = StructType.fromDDL(RESULT_COLUMNS[query_name])
    assert result_df.schema.simpleString() == expected_schema.simpleString()


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets on the columns of ``actual``, with float tolerance."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    expected = list(expected)
    columns = list((actual or expected or [{}])[0])
    actual_rows, expected_rows = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, left, right)
        ), f"{columns}\n     got {left}\nexpected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(values):
    exact_values = [
        value.timestamp() if isinstance(value, datetime.datetime) else value
        for value in values
        if not isinstance(value, float)
    ]
    return repr(exact_values), [value for value in values if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
