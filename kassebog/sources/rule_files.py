"""Parse and load user-defined rule lists, written in YAML as follows::

rules:
  - conditions:
      - {column: Notes, operator: contains, value: bageri}
    category: Food::Bakery
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.errors import RuleListError
from kassebog.functions.text import decode_utf8
from kassebog.rules.language import UNCATEGORIZED
from kassebog.rules.matching import RuleList
from kassebog.session import materialize
from kassebog.sources.tables import CONDITIONS_TYPE, RULE_SCHEMA
from kassebog.storage import Location

# Maps condition fields in the rule table to their YAML keys.
CONDITION_KEYS = {"column_name": "column", "op": "operator", "operand": "value"}


def parse_rule_files(rule_files: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and YAML ``content`` into a rule table, one ruleset per file.

    ``rule_no`` is 1-based and follows file order. A file that yields no rules gets a placeholder
    row with ``rule_no`` 0, so that it can be reported.
    """

    @F.arrow_udf(f"array<struct<category: string, conditions: {CONDITIONS_TYPE}>>")
    def parse_yaml(contents: pa.Array) -> pa.Array:
        condition_type = pa.struct([(name, pa.string()) for name in CONDITION_KEYS])
        rule_type = pa.struct(
            [("category", pa.string()), ("conditions", pa.list_(condition_type))]
        )
        return pa.array(
            [_parse_rules(text) for text in contents.to_pylist()], pa.list_(rule_type)
        )

    rules = F.posexplode_outer(parse_yaml("content")).alias("index", "rule")
    return rule_files.select("file_name", rules).select(
        F.col("file_name").alias("ruleset"),
        F.coalesce(F.col("index") + 1, F.lit(0)).cast("bigint").alias("rule_no"),
        "rule.*",
    )


def explode_conditions(rules: DataFrame) -> DataFrame:
    """Explode parsed rules into one row per condition, with status 'ok', 'faulty' or 'rejected'."""
    is_rejected = F.col("rule_no") == 0
    is_complete = F.concat(
        *(F.col("condition")[name] for name in CONDITION_KEYS)
    ).isNotNull()
    is_faulty = F.col("conditions").isNull() | (
        F.col("index").isNotNull() & ~is_complete
    )
    return rules.select(
        "*", F.posexplode_outer("conditions").alias("index", "condition")
    ).select(
        F.col("ruleset").alias("file_name"),
        F.col("rule_no").cast("int"),
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("cond_no"),
        F.when(is_rejected, "rejected")
        .when(is_faulty, "faulty")
        .otherwise("ok")
        .alias("status"),
        F.when(~is_rejected, F.coalesce("category", F.lit(UNCATEGORIZED))).alias(
            "category"
        ),
        "condition.*",
    )


def load_rules(spark: SparkSession, path: str, ruleset: str = "current") -> RuleList:
    """Load rules from a '.yaml' or '.yml' file, or load ``ruleset`` from a Parquet rule table."""
    if not Location(spark, path).exists():
        raise RuleListError(f"no rule list at {path}")
    if not path.endswith((".yaml", ".yml")):
        return RuleList.named(spark.read.schema(RULE_SCHEMA).parquet(path), ruleset)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumnRenamed("path", "file_name")
    )
    decoded = files.withColumn("content", decode_utf8(F.col("content")))
    return RuleList(materialize(parse_rule_files(decoded).filter(F.col("rule_no") > 0)))


def _parse_rules(content: str | None) -> list[dict]:
    """Parse one file's rules. Return [] if it is missing, invalid or has no 'rules' list."""

    class RuleLoader(yaml.SafeLoader):
        """Loads booleans such as 'NO' and dates as strings, since they may be merchant names."""

    for tag in ("bool", "timestamp"):
        RuleLoader.add_constructor(
            f"tag:yaml.org,2002:{tag}", RuleLoader.construct_scalar
        )
    try:
        document = yaml.load(content or "", RuleLoader)
    except (yaml.YAMLError, ValueError, RecursionError):
        return []
    raw_rules = document.get("rules") if isinstance(document, dict) else None
    return (
        [_parse_rule(item) for item in raw_rules] if isinstance(raw_rules, list) else []
    )


def _parse_rule(raw_rule: object) -> dict:
    """Parse a rule, using None for missing values and for conditions that are not a list."""
    if not isinstance(raw_rule, dict):
        return {"category": None, "conditions": None}
    items = raw_rule.get("conditions", [])
    conditions = (
        [_parse_condition(item) for item in items] if isinstance(items, list) else None
    )
    return {
        "category": _to_optional_str(raw_rule.get("category")),
        "conditions": conditions,
    }


def _parse_condition(raw_condition: object) -> dict:
    values = raw_condition if isinstance(raw_condition, dict) else {}
    return {
        name: _to_optional_str(values.get(key)) for name, key in CONDITION_KEYS.items()
    }


def _to_optional_str(value: object) -> str | None:
    if isinstance(value, float):
        return format(Decimal(repr(value)), "f")
    return None if value is None else str(value)
