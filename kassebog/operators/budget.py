"""Household budget aggregations over the ledger. Each uses map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.amounts import MONEY_TOTAL, safe_divide, total
from kassebog.functions.dates import MONTH_NAMES, utc_date
from kassebog.functions.evaluation import pushdown_barrier
from kassebog.functions.seasons import SEASONS
from kassebog.operators.entries import is_expense, is_income

CATEGORY_SEPARATOR = "::"


def totals_by(ledger: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the entry count, total amount and maximum amount for each group."""
    return ledger.groupBy(*group_cols).agg(
        F.count("*").alias("n_entries"),
        total("amount").alias("total"),
        F.max("amount").alias("largest"),
    )


def cash_flow(entries: DataFrame) -> DataFrame:
    """Compute income, expenses, net cash flow and running net per person and booking month.

    The window runs after aggregation, on one row per person and month regardless of entry count.
    """
    running_window = Window.partitionBy("person").orderBy("month_start")
    return (
        _with_booking_month(entries)
        .groupBy("person", "month_start")
        .agg(
            total("amount", is_income()).alias("income"),
            total("amount", is_expense()).alias("expenses"),
        )
        .withColumn("net", (F.col("income") - F.col("expenses")).cast(MONEY_TOTAL))
        .withColumn("running_net", F.sum("net").over(running_window))
    )


def late_bookings(entries: DataFrame, grace_days: int = 30) -> DataFrame:
    """Summarise entries arriving more than ``grace_days`` after month end, by month and kind."""
    delay_days = F.datediff(utc_date("arrived_at"), F.last_day("month_start"))
    is_late = delay_days > grace_days
    return (
        _with_booking_month(entries)
        .groupBy("month_start", "kind")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(is_late).alias("n_late"),
            total("amount").alias("total"),
            total("amount", is_late).alias("late_total"),
            F.max(delay_days).alias("max_delay"),
        )
    )


def _with_booking_month(entries: DataFrame) -> DataFrame:
    with_month = entries.withColumn(
        "month_start", pushdown_barrier(F.trunc("booked_on", "month"))
    )
    return with_month.filter(F.col("month_start").isNotNull())


def category_rollup(expenses: DataFrame) -> DataFrame:
    """Roll up yearly expenses to each category level, with their share of the yearly total."""
    leaf_totals = totals_by(expenses, ["year", "category"])
    # The empty path at depth 0 is the root, which holds the yearly total.
    levels = F.split("category", CATEGORY_SEPARATOR)
    path_totals = (
        leaf_totals.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(levels))))
        .withColumn(
            "path", F.array_join(F.slice(levels, 1, F.col("depth")), CATEGORY_SEPARATOR)
        )
        .groupBy("year", "path", "depth")
        .agg(F.sum("n_entries").alias("n_entries"), total("total").alias("total"))
    )
    year_total = F.max(F.when(F.col("depth") == 0, F.col("total"))).over(
        Window.partitionBy("year")
    )
    return path_totals.withColumn("share", safe_divide("total", year_total)).filter(
        F.col("depth") > 0
    )


def seasonal_spend(expenses: DataFrame) -> DataFrame:
    """Compare in-season and out-of-season spending for each category and season.

    ``lift`` is the ratio of their per-month averages. Undated expenses are excluded.
    """
    month = F.col("month")
    seasons = F.array(
        *(
            F.struct(
                F.lit(season).alias("season"),
                F.lit(len(months)).alias("n_months"),
                month.isin(*months).alias("inside"),
            )
            for season, months in SEASONS.items()
        )
    )
    in_season = F.col("inside")
    n_months = F.col("n_months")
    season_totals = (
        totals_by(expenses, ["category", "month"])
        .select("*", F.inline(F.when(month != "", seasons)))
        .groupBy("category", "season", "n_months")
        .agg(
            F.sum(F.when(in_season, F.col("n_entries")).otherwise(0)).alias("n_inside"),
            F.sum(F.when(~in_season, F.col("n_entries")).otherwise(0)).alias(
                "n_outside"
            ),
            total("total", in_season).alias("total_inside"),
            total("total", ~in_season).alias("total_outside"),
        )
    )
    lift = (
        safe_divide("total_inside", "total_outside")
        * (len(MONTH_NAMES) - n_months)
        / n_months
    )
    return season_totals.withColumn("lift", lift).drop("n_months")


def spend_by_source(account_expenses: DataFrame, card_expenses: DataFrame) -> DataFrame:
    """Aggregate account and card spending into separate columns per person, month and category."""
    group_cols = ["person", "year", "month", "category"]
    on_card = F.col("on_card")
    all_expenses = account_expenses.select(
        *group_cols, "amount", F.lit(False).alias("on_card")
    ).unionByName(
        card_expenses.select(*group_cols, "amount", F.lit(True).alias("on_card"))
    )
    return all_expenses.groupBy(*group_cols).agg(
        F.count_if(~on_card).alias("n_account"),
        F.count_if(on_card).alias("n_card"),
        total("amount", ~on_card).alias("account_total"),
        total("amount", on_card).alias("card_total"),
        total("amount").alias("total"),
    )
