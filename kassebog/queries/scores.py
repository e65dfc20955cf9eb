"""Queries that evaluate rule lists against manually assigned labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.learning import metrics
from kassebog.learning.examples import as_entries
from kassebog.queries import inputs
from kassebog.rules.audit import categorize_per_ruleset
from kassebog.sources.tables import read_table


def rules_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the current rules against the manual labels."""
    return metrics.confusion_matrix(_predict_with_rules(spark, data_dir))


def rules_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the current rules, per category and overall."""
    return metrics.classification_report(_predict_with_rules(spark, data_dir))


def rulesets_macro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision and accuracy per rule list and year."""
    categorized = categorize_per_ruleset(
        as_entries(inputs.examples(spark, data_dir)),
        read_table(spark, data_dir, "category_rules"),
        keep=("year", "label"),
    )
    scoring_cols = {"year": F.col("year").cast("int"), "predicted": F.col("category")}
    return metrics.overall_scores(
        categorized.withColumns(scoring_cols), ["ruleset", "year"]
    )


def _predict_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = as_entries(inputs.examples(spark, data_dir))
    categorized = inputs.rules(spark, data_dir).categorize(labelled)
    return categorized.withColumnRenamed("category", "predicted")
