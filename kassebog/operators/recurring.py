"""Detect recurring monthly payments, such as rent, insurance and subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.amounts import total
from kassebog.functions.text import comparison_key
from kassebog.operators.entries import is_expense

_PAYEE_KEY = ("person", "note_key")


def payee_month() -> dict[str, Column]:
    """Return the columns that group entries by normalised notes, person and month."""
    return {
        "note_key": comparison_key("notes"),
        "person": F.col("person"),
        "month_start": F.trunc("booked_on", "month"),
    }


def find_recurring_payments(
    entries: DataFrame, min_months: int = 3, max_change_pct: int = 20
) -> DataFrame:
    """Find series of at least ``min_months`` consecutive monthly payments per person and payee.

    Expenses share a payee if their notes match, ignoring case and surrounding whitespace. A series
    ends at a month with zero or multiple matching expenses, or when the amount changes by more than
    ``max_change_pct`` from the previous month. Series detection runs on one row per month, however
    many entries a person has. Existing ``payee_month`` columns are reused, which avoids a shuffle
    if the entries are already partitioned by them.
    """
    group_cols = payee_month()
    missing_cols = {
        name: expr for name, expr in group_cols.items() if name not in entries.columns
    }
    month_window = Window.partitionBy(*group_cols)
    has_valid_key = (F.col("note_key") != "") & F.col("month_start").isNotNull()
    # Two rows are enough to detect multiple payments, so each task emits at most two per group.
    monthly_payments = (
        entries.filter(is_expense())
        .withColumns(missing_cols)
        .withColumn("entry_no", F.row_number().over(month_window.orderBy("booked_on")))
        .filter(F.col("entry_no") <= 2)
        .withColumn("n_entries", F.count_if(has_valid_key).over(month_window))
        .filter(F.col("n_entries") == 1)
        .select(*_PAYEE_KEY, F.col("month_start").alias("month"), "amount")
    )
    payee_window = Window.partitionBy(*_PAYEE_KEY).orderBy("month")
    previous_amount = F.lag("amount").over(payee_window)
    is_consecutive = F.add_months(F.lag("month").over(payee_window), 1) == F.col(
        "month"
    )
    is_within_tolerance = (
        100 * F.abs(F.col("amount") - previous_amount)
        <= max_change_pct * previous_amount
    )
    return (
        monthly_payments.withColumn(
            "starts", F.when(is_consecutive & is_within_tolerance, 0).otherwise(1)
        )
        .withColumn("series", F.sum("starts").over(payee_window))
        .groupBy(*_PAYEE_KEY, "series")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.min_by("amount", "month").alias("first_amount"),
            F.max_by("amount", "month").alias("last_amount"),
            total("amount").alias("total"),
        )
        .filter(F.col("n_months") >= min_months)
        .drop("series")
    )
