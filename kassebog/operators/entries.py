"""Transform raw statement records into income and expense entries.

A *record* is a row of strings: ``file_name``, ``booking_date``, ``amount``, ``title``,
``person`` and ``entry_type``, the last two null where the file has no such column. An *entry* is
a record with a parseable, non-zero amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.functions import dates
from kassebog.functions.amounts import as_money, parse_amount, spell_amount, total
from kassebog.functions.evaluation import pushdown_barrier
from kassebog.functions.file_names import holder
from kassebog.functions.free_form_dates import parse_free_form_date
from kassebog.functions.text import null_to_empty, strip
from kassebog.operators.skew import SkewJoinLookup

# The two entry kinds, and the default entry type for files with no Type column.
INCOME = "income"
EXPENSES = "expenses"
DEFAULT_TYPE = "Actual"


def is_expense() -> Column:
    return F.col("kind") == EXPENSES


def is_income() -> Column:
    return F.col("kind") == INCOME


def entry_key_columns(entries: DataFrame) -> list[str]:
    """Return the entry key: ``file_id`` (or ``file_name`` if that is absent) and ``row_no``."""
    return ["file_id" if "file_id" in entries.columns else "file_name", "row_no"]


def with_date_order(records: DataFrame) -> DataFrame:
    """Add ``month_first`` to records keyed by ``file_name`` and ``row_no``.

    '03/04/2025' is 3 April only in a file that uses d/M/yyyy throughout. One pass over two columns
    finds the files that mix ambiguous dates with values in another format. If there are too many
    to broadcast, only the records with an ambiguous date are shuffled.
    """
    date_text = F.col("booking_date")
    is_ambiguous = dates.is_ambiguous(date_text)
    month_first = F.bool_or(is_ambiguous) & F.bool_or(
        dates.rules_out_day_first(date_text)
    )
    files = records.groupBy("file_name").agg(month_first.alias("month_first"))
    mixed_files = SkewJoinLookup.of(files.filter("month_first"), "file_name")
    return mixed_files.join(records, ["row_no"], only=is_ambiguous).fillna(
        {"month_first": False}
    )


def with_booking_dates(records: DataFrame, free_form: bool = False) -> DataFrame:
    """Add ``booked_on``, ``year`` and ``month`` to records that have ``month_first``.

    With ``free_form``, values that match no standard format fall back to free-form parsing, with
    two-digit years resolved relative to the year of ``arrived_at``. ``read_as`` then records the
    outcome: 'standard', 'free_form', 'empty' or 'unreadable'.
    """
    date_text = F.col("_date_text")
    booked_on = F.col("booked_on")
    dated = records.withColumn("_date_text", strip("booking_date")).withColumn(
        "booked_on", dates.parse_date(date_text, F.col("month_first"))
    )
    if free_form:
        fallback_date = parse_free_form_date(
            date_text, F.year(dates.utc_date("arrived_at"))
        )
        read_as = (
            F.when(booked_on.isNotNull(), "standard")
            .when(null_to_empty(date_text) == "", "empty")
            .when(fallback_date.isNotNull(), "free_form")
            .otherwise("unreadable")
        )
        dated = dated.withColumns(
            {"booked_on": F.coalesce(booked_on, fallback_date), "read_as": read_as}
        )
    date_parts = {
        "year": dates.year_text(booked_on),
        "month": dates.month_text(booked_on),
    }
    return dated.withColumns(date_parts).drop("_date_text")


def with_kind(records: DataFrame) -> DataFrame:
    """Add the signed ``amount_value`` and ``kind``, which is null if the record is not an entry."""
    amount_value = F.col("amount_value")
    return records.withColumn(
        "amount_value", pushdown_barrier(parse_amount("amount"))
    ).withColumn(
        "kind", F.when(amount_value > 0, INCOME).when(amount_value < 0, EXPENSES)
    )


def to_entries(records: DataFrame) -> DataFrame:
    """Convert records with a non-zero amount to ledger entries, passing other columns through.

    ``amount_dkk`` is the absolute amount as a string and ``amount`` is that string as a decimal;
    ``notes`` is the title. A missing Person or Type column defaults to the holder in the file name
    or 'Actual' respectively; an empty cell gets no default.
    """
    return (
        with_kind(records)
        .filter(F.col("amount_value") != 0)
        .withColumns(
            {
                "amount_dkk": spell_amount(F.col("amount_value")),
                "person": F.coalesce("person", holder("file_name")),
                "entry_type": F.coalesce("entry_type", F.lit(DEFAULT_TYPE)),
                "notes": null_to_empty("title"),
                "booking_date": null_to_empty("booking_date"),
            }
        )
        .withColumn("amount", as_money("amount_dkk"))
        .drop("title")
    )


def get_dropped_records(records: DataFrame) -> DataFrame:
    """Return records that produce no entry, with a ``reason``: 'empty', 'unreadable' or 'zero'."""
    reason = (
        F.when(null_to_empty("amount") == "", "empty")
        .when(F.col("amount_value").isNull(), "unreadable")
        .otherwise("zero")
    )
    return (
        with_kind(records).filter(F.col("kind").isNull()).withColumn("reason", reason)
    )


def detect_date_formats(records: DataFrame) -> DataFrame:
    """Detect each file's date format and count the day/month swaps caused by mixed formats.

    Both interpretations of every date are counted in a single aggregation, so no join is needed.
    """
    date_text = F.col("booking_date")
    trimmed = F.col("trimmed")
    is_empty = null_to_empty(date_text) == ""
    parsed_dates = records.withColumn("trimmed", strip("booking_date")).select(
        "file_name",
        (is_empty | dates.is_year_first(date_text)).alias("year_first"),
        (is_empty | dates.is_day_first(date_text)).alias("day_first"),
        dates.parse_date(trimmed, F.lit(True)).alias("if_mixed"),
        dates.parse_date(trimmed, F.lit(False)).alias("if_day_first"),
    )
    date_style = (
        F.when(F.bool_and("year_first"), "year_first")
        .when(F.bool_and("day_first"), "day_first")
        .otherwise("mixed")
    )
    n_ambiguous = F.count_if(F.col("if_mixed") != F.col("if_day_first"))
    return parsed_dates.groupBy("file_name").agg(
        date_style.alias("date_style"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("if_mixed").isNull()).alias("n_undated"),
        F.when(date_style == "mixed", n_ambiguous).otherwise(0).alias("n_swapped"),
    )


def summarize_files(dated_records: DataFrame) -> DataFrame:
    """Summarise all records per file: entries by kind, dropped records, months and totals."""
    entry_date = F.when(F.col("kind").isNotNull(), F.col("booked_on"))
    amount = F.when(
        F.col("kind").isNotNull(), as_money(spell_amount(F.col("amount_value")))
    )
    monthly_stats = (
        with_kind(dated_records)
        .select("file_name", "kind", entry_date.alias("day"), amount.alias("amount"))
        .groupBy("file_name", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_income()).alias("n_income"),
            F.count_if(is_expense()).alias("n_expenses"),
            F.count_if(F.col("kind").isNull()).alias("n_dropped"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            total("amount", is_income()).alias("income"),
            total("amount", is_expense()).alias("expenses"),
        )
    )
    return monthly_stats.groupBy("file_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_income", "n_expenses", "n_dropped")
        ),
        F.count("month_start").alias("n_months"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        total("income").alias("income"),
        total("expenses").alias("expenses"),
    )
