"""Convert labelled expenses into training examples.

An *example* is a row with a ``category`` and an ``inputs`` struct. Nesting the nine inputs in a
struct avoids collisions with ledger entry columns of the same names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.functions.amounts import parse_amount, spell_amount
from kassebog.functions.dates import month_number
from kassebog.functions.evaluation import array_literal, pushdown_barrier
from kassebog.functions.seasons import SEASON_FLAGS, season_flags
from kassebog.functions.text import null_to_empty, strip
from kassebog.operators.entries import DEFAULT_TYPE

NUMERIC_INPUTS = ("amount", "year", "month_number", *SEASON_FLAGS)


def model_inputs(amount: Column, year: Column, month: Column) -> Column:
    """Build the model input struct. Requires the ``notes`` and ``person`` columns."""
    return F.struct(
        null_to_empty("notes").alias("notes"),
        null_to_empty("person").alias("person"),
        amount.alias("amount"),
        year.try_cast("int").alias("year"),
        month_number(month).alias("month_number"),
        *(flag.alias(name) for name, flag in season_flags(month).items()),
    )


def with_inputs(entries: DataFrame, where: Column | None = None) -> DataFrame:
    """Add ``inputs`` to ledger entries, using the absolute amount.

    If ``where`` is given, ``inputs`` is null for rows that do not match it.
    """
    inputs = model_inputs(F.abs("amount_value"), F.col("year"), F.col("month"))
    return entries.withColumn(
        "inputs", inputs if where is None else F.when(where, inputs)
    )


def get_valid_examples(labelled_df: DataFrame) -> DataFrame:
    """Parse the raw labelled rows that pass validation into examples, keeping their key columns."""
    inputs = model_inputs(
        F.col("amount_value"), strip("year_text"), F.col("month_text")
    )
    return (
        _with_rejection_reason(labelled_df)
        .filter(F.col("reason").isNull())
        .withColumn("inputs", inputs)
        .drop("notes", "person", "amount", "amount_value", "year_text", "reason")
    )


def get_rejected_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the ``reason`` and the invalid ``raw_value``."""
    reason = F.col("reason")
    raw_value = (
        F.when(reason == "no_label", F.col("category"))
        .when(reason == "bad_amount", F.col("amount"))
        .otherwise(F.col("year_text"))
    )
    return (
        _with_rejection_reason(labelled_df)
        .filter(reason.isNotNull())
        .withColumn("raw_value", raw_value)
    )


def _with_rejection_reason(labelled_df: DataFrame) -> DataFrame:
    reason = (
        F.when(null_to_empty("category") == "", "no_label")
        .when(F.col("amount_value").isNull(), "bad_amount")
        .when(~strip(null_to_empty("year_text")).rlike(r"^[0-9]{1,4}\z"), "bad_year")
    )
    parsed_df = labelled_df.withColumn(
        "amount_value", pushdown_barrier(parse_amount("amount"))
    )
    return parsed_df.withColumn("reason", reason)


def class_weights(examples: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the balanced class ``weight`` for each category."""
    class_counts = examples.groupBy("category").agg(F.count("*").alias("n_rows"))
    mean_size = class_counts.agg(F.avg("n_rows")).scalar()
    return class_counts.withColumn("weight", mean_size / F.col("n_rows"))


def encode_label(category: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``category`` in ``categories``, or -1 if it is absent."""
    return (
        F.array_position(array_literal(list(categories), "array<string>"), category) - 1
    ).cast("int")


def as_entries(examples: DataFrame) -> DataFrame:
    """Project examples to the entry columns used by rules, with the category as ``label``."""
    return examples.select(
        F.col("category").alias("label"),
        "inputs.notes",
        "inputs.person",
        F.col("inputs.year").cast("string").alias("year"),
        null_to_empty("month_text").alias("month"),
        spell_amount(F.col("inputs.amount")).alias("amount_dkk"),
        F.lit(DEFAULT_TYPE).alias("entry_type"),
    )
