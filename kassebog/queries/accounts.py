"""Account statement queries: read files, parse amounts and dates, and build ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.functions.amounts import expense_amount, parse_amount, spell_amount
from kassebog.functions.file_names import holder
from kassebog.operators import entries
from kassebog.operators.balances import find_balance_breaks
from kassebog.queries import inputs
from kassebog.queries.inputs import ROW_KEY
from kassebog.sources.csv_files import (
    STATEMENT_FORMAT,
    read_csv_blocks,
    explode_csv_records,
)
from kassebog.sources.deliveries import get_failed_files
from kassebog.sources.statements import statement_blocks, statement_outcomes
from kassebog.sources.tables import read_spread, read_table


def account_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all well-formed statement files as string columns, using each file's own header.

    Failed files are listed with the reason in the ``failed_statements`` table in ``output_dir``.
    """
    blocks = read_csv_blocks(
        read_spread(spark, data_dir, "account_inbox"), STATEMENT_FORMAT
    )
    inputs.write_and_read_back(
        get_failed_files(blocks), "failed_statements", output_dir
    )
    records = explode_csv_records(blocks, STATEMENT_FORMAT)
    return records.select("file_id", "row_no", "file_name", *STATEMENT_FORMAT.headers)


def account_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement file's validation status, failure reason and content summary."""
    blocks = statement_blocks(
        read_spread(spark, data_dir, "account_inbox"), counts_only=True
    )
    return statement_outcomes(blocks).drop(
        "arrived_at", "checksum", "n_entries", "n_dropped"
    )


def file_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the account holder from each account or card statement's file name."""
    account_files = read_table(spark, data_dir, "account_rows").select("file_name")
    card_files = read_table(spark, data_dir, "card_lines").select("file_name")
    return (
        account_files.union(card_files)
        .distinct()
        .withColumn("person", holder("file_name"))
    )


def amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's amount and format its absolute value for the ledger."""
    records = read_spread(spark, data_dir, "account_rows")
    parsed = records.select(*ROW_KEY, parse_amount("amount").alias("amount_value"))
    return parsed.withColumn("amount_dkk", spell_amount(F.col("amount_value")))


def amount_expense_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's expense amount, or null for income and unparseable amounts."""
    records = read_table(spark, data_dir, "account_rows")
    return records.select(
        *ROW_KEY, expense_amount(parse_amount("amount")).alias("spent")
    )


def file_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's date format and count dates parsed month-first due to a bad value."""
    return entries.detect_date_formats(read_spread(spark, data_dir, "account_rows"))


def booking_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date using its file's format and derive the ledger year and month."""
    return inputs.load_dated_records(spark, data_dir).select(
        *ROW_KEY, "booked_on", "year", "month"
    )


def free_form_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date, also accepting free-form dates, and report how it was parsed.

    ``read_as`` is 'standard', 'free_form', 'empty' or 'unreadable'.
    """
    return _parse_free_form_dates(spark, data_dir, "account_rows")


def spreadsheet_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mostly free-form dates in spreadsheet exports and report how each was parsed."""
    return _parse_free_form_dates(spark, data_dir, "free_date_rows")


def _parse_free_form_dates(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    records = inputs.load_dated_records(spark, data_dir, free_form=True, table=table)
    return records.select(
        *ROW_KEY, "booking_date", "booked_on", "year", "month", "read_as"
    )


def account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert records with a non-zero amount to income and expense entries."""
    columns = (
        "kind",
        "booked_on",
        "year",
        "month",
        "amount_dkk",
        "amount",
        "person",
        "entry_type",
    )
    return inputs.entries(spark, data_dir).select(*ROW_KEY, *columns, "notes")


def account_dropped_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the records excluded from both ledgers, with the reason."""
    dropped = entries.get_dropped_records(read_table(spark, data_dir, "account_rows"))
    quarantined = dropped.select(*ROW_KEY, "reason", "booking_date", "amount", "title")
    return inputs.write_and_read_back(quarantined, "dropped_records", output_dir)


def account_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each statement: entry counts by kind, dropped records, months and totals."""
    return entries.summarize_files(inputs.load_dated_records(spark, data_dir))


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the change in a statement's running balance differs from the booked amount."""
    return find_balance_breaks(read_spread(spark, data_dir, "account_rows"))
