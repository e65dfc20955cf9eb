"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kassebog.storage import Location

DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp, content binary"
)
CONDITIONS_TYPE = "array<struct<column_name: string, op: string, operand: string>>"
RULE_SCHEMA = (
    f"ruleset string, rule_no bigint, category string, conditions {CONDITIONS_TYPE}"
)
CARD_LINE_SCHEMA = (
    "file_name string, line_no bigint, arrived_at timestamp, line_text string"
)

# Spark's minimum input split size, regardless of how many cores are idle.
SMALLEST_SPLIT_BYTES = 4 << 20
# Minimum input size that justifies the overhead of a separate task.
SMALLEST_TASK_BYTES = 64 << 10


class _Layout(NamedTuple):
    schema: str
    spread_by: tuple[str, ...] = ()


_RECORDS = _Layout(
    "file_name string, row_no bigint, arrived_at timestamp, booking_date string, "
    "amount string, title string, person string, entry_type string, sender string, "
    "recipient string, balance string, currency string",
    ("file_name", "row_no"),
)
_TABLES = {
    "account_rows": _RECORDS,
    "free_date_rows": _RECORDS,
    "card_lines": _Layout(CARD_LINE_SCHEMA, ("file_name", "line_no")),
    "training_rows": _Layout(
        "row_id bigint, notes string, person string, amount string, month_text string, "
        "year_text string, category string",
        ("row_id",),
    ),
    "account_inbox": _Layout(DELIVERY_SCHEMA, ("file_id",)),
    "card_inbox": _Layout(DELIVERY_SCHEMA, ("file_id",)),
    "training_uploads": _Layout(DELIVERY_SCHEMA, ("file_id",)),
    "category_rules": _Layout(RULE_SCHEMA),
    "rule_files": _Layout("file_name string, content string"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without repartitioning."""
    return spark.read.schema(_TABLES[name].schema).parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing; see ``repartition_if_small``."""
    return repartition_if_small(read_table(spark, data_dir, name), data_dir, name)


def repartition_if_small(
    df: DataFrame, data_dir: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``df`` only if its source table has too few input splits to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    table_bytes = Location(df.sparkSession, table_path(data_dir, name)).size()
    n_partitions = min(n_cores, table_bytes // SMALLEST_TASK_BYTES)
    if n_partitions < 2 or table_bytes >= n_cores * SMALLEST_SPLIT_BYTES:
        return df
    return df.repartition(n_partitions, *(by or _TABLES[name].spread_by))
