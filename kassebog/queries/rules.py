"""Queries that load, validate, apply, audit and extend rule lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.operators import profiles
from kassebog.operators.entries import is_expense
from kassebog.queries import inputs
from kassebog.queries.inputs import ROW_KEY
from kassebog.rules import audit, suggestions
from kassebog.rules.checking import check_rules
from kassebog.rules.language import UNCATEGORIZED
from kassebog.sources.rule_files import explode_conditions, parse_rule_files
from kassebog.sources.tables import read_table


def rule_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the users' YAML rule files into a table with one numbered row per condition."""
    conditions = explode_conditions(
        parse_rule_files(read_table(spark, data_dir, "rule_files"))
    )
    return inputs.write_and_read_back(conditions, "loaded_rules", output_dir)


def rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every rule list and return each rule's problem and severity."""
    return check_rules(read_table(spark, data_dir, "category_rules"))


def rule_condition_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that satisfy each individual condition of the current rules."""
    return audit.count_condition_hits(
        inputs.entries(spark, data_dir), inputs.rules(spark, data_dir)
    )


def ledger_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with each entry categorized by the first matching current rule."""
    value_cols = (
        "kind",
        "year",
        "month",
        "amount_dkk",
        "amount",
        "category",
        "person",
        "entry_type",
    )
    return inputs.ledger(spark, data_dir).select(
        *ROW_KEY, *value_cols, "notes", "rule_no"
    )


def ledger_by_merchant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's first matching rule and category from the large merchant rule list."""
    rules = inputs.rules(spark, data_dir, "merchants")
    entries = inputs.entries(
        spark, data_dir, dated=bool(rules.tested_fields() & {"Year", "Month"})
    )
    return rules.categorize(entries).select(*ROW_KEY, "rule_no", "category")


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and first matches per current rule to find shadowed and unused rules."""
    return audit.compute_rule_usage(
        inputs.entries(spark, data_dir), inputs.rules(spark, data_dir)
    )


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current rules that match the same entries but assign different categories."""
    return audit.find_rule_conflicts(
        inputs.entries(spark, data_dir), inputs.rules(spark, data_dir)
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entries and amounts that would change category under the draft rules."""
    current, draft = (
        inputs.rules(spark, data_dir, ruleset) for ruleset in ("current", "draft")
    )
    return audit.compute_change_impact(inputs.entries(spark, data_dir), current, draft)


def rule_pruning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which current rules are needed to preserve every entry's category.

    The pruned list is written to the ``pruned_rules`` table in ``output_dir``.
    """
    rules = inputs.rules(spark, data_dir)
    report = audit.prune_rules(inputs.entries(spark, data_dir), rules)
    pruned = rules.table.join(report.filter("kept"), "rule_no", "left_semi")
    inputs.write_and_read_back(
        pruned.withColumn("ruleset", F.lit("current")), "pruned_rules", output_dir
    )
    return report


def uncategorized_top_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's ten most frequent uncategorized expense notes as rule candidates."""
    return profiles.top_notes(_load_uncategorized_expenses(spark, data_dir))


def keyword_cover_uncategorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to twenty keywords that together cover the most uncategorized expenses."""
    return suggestions.suggest_keywords(inputs.expenses(spark, data_dir))


def rules_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive up to twenty ordered keyword rules from the manually labelled expenses."""
    labelled = inputs.examples(spark, data_dir).select("inputs.notes", "category")
    return suggestions.derive_rules_from_labels(labelled)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category to help choose thresholds for rules."""
    return profiles.amount_quantiles(inputs.expenses(spark, data_dir))


def approx_distinct_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct expense notes per month and year."""
    return profiles.distinct_notes(inputs.entries(spark, data_dir).filter(is_expense()))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in uncategorized expenses as candidate rule keywords."""
    return profiles.frequent_tokens(_load_uncategorized_expenses(spark, data_dir))


def _load_uncategorized_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.expenses(spark, data_dir).filter(F.col("category") == UNCATEGORIZED)
