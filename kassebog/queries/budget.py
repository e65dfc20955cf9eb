"""Budget queries: monthly totals, cash flow, seasonality, deduplication and late bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassebog.functions.amounts import as_money
from kassebog.operators import budget
from kassebog.operators.entries import is_expense
from kassebog.operators.overlaps import deduplicate_entries
from kassebog.operators.recurring import payee_month, find_recurring_payments
from kassebog.queries import inputs


def monthly_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger totals by person, month, kind, type and category."""
    group_keys = ("person", "year", "month", "kind", "entry_type", "category")
    return budget.totals_by(inputs.ledger(spark, data_dir), group_keys)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's monthly income, expenses, net cash flow and cumulative net."""
    return budget.cash_flow(inputs.entries(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly expenses through the category hierarchy."""
    return budget.category_rollup(inputs.expenses(spark, data_dir))


def calendar_flag_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per category in birthday, Christmas, summer and school holiday months."""
    return budget.seasonal_spend(inputs.expenses(spark, data_dir))


def household_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare account and card spending by person, month and category."""
    card_df = inputs.rules(spark, data_dir).categorize(
        inputs.load_card_expenses(spark, data_dir)
    )
    return budget.spend_by_source(inputs.expenses(spark, data_dir), card_df)


def ledger_without_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries across overlapping exports, keeping legitimate repeat purchases."""
    return deduplicate_entries(inputs.entries(spark, data_dir))


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each month's entries that arrived more than 30 days after month end."""
    return budget.late_bookings(inputs.entries(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's recurring monthly payments, with their duration and price changes."""
    expenses = deduplicate_entries(
        inputs.entries(spark, data_dir).filter(is_expense()), payee_month()
    )
    return find_recurring_payments(
        expenses.withColumn("amount", as_money("amount_dkk"))
    )
