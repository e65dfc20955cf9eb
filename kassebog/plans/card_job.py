"""Card job: convert an inbox of card statements into entry files for the account job."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.functions.file_names import card_file_name, holder
from kassebog.operators.cards import explode_problems, explode_purchases
from kassebog.plans.inbox_job import CARD, Folders, InboxJob
from kassebog.session import materialize
from kassebog.sinks.spreadsheets import build_entry_files
from kassebog.sinks.store import Run, Table
from kassebog.sources.card_files import read_card_blocks, summarize_card_files
from kassebog.sources.csv_files import (
    STATEMENT_FORMAT,
    read_csv_blocks,
    explode_csv_records,
)
from kassebog.sources.cutting import between_lines, between_records
from kassebog.sources.inbox import write_to_inbox, list_inbox, read_listed_files

PURCHASES = Table(
    "purchases",
    "file_id bigint, entry_no bigint, file_name string, person string, booking_date string, "
    "title string, amount string, line_no bigint, origin string, currency string, "
    "foreign_amount string",
)
WARNINGS = Table(
    "warnings",
    "file_id bigint, file_name string, line_no bigint, problem string, line_text string",
)


def get_entry_folder(folders: Folders) -> str:
    """Return the output folder for entry files, which an account job can use as its inbox."""
    return f"{folders.output}/entries"


def get_ledger_folders(card_folders: Folders, ledger_output: str) -> Folders:
    """Return the folders for the account job that loads the entry files into a ledger."""
    return Folders(
        get_entry_folder(card_folders),
        ledger_output,
        f"{card_folders.output}/entries-done",
    )


def build_card_job(
    spark: SparkSession, folders: Folders, run_year: int | None = None
) -> InboxJob:
    """Build the job that converts an inbox's card statements; call ``run`` to execute it.

    Statement dates have no year, so ``run_year`` is used, defaulting to the year of each run. The
    job writes one entry file per statement, plus the ``purchases`` and ``warnings`` tables.
    """

    def convert_statements(deliveries: DataFrame, run: Run) -> DataFrame:
        paired = read_card_blocks(deliveries, run_year or datetime.date.today().year)
        # The account job infers the date order of each entry file itself.
        blocks = materialize(paired.drop("month_first"))
        run.add(
            PURCHASES,
            explode_purchases(blocks.withColumn("person", holder("file_name"))),
        )
        run.add(WARNINGS, explode_problems(blocks))
        write_to_inbox(build_entry_files(blocks), get_entry_folder(folders))
        return summarize_card_files(blocks)

    return InboxJob(spark, folders, CARD, convert_statements, between_lines)


def read_entry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's entry files, mapping each entry back to its source card statement."""
    deliveries = read_listed_files(
        list_inbox(spark, folder), folder, between_records, strict=True
    )
    return explode_csv_records(
        read_csv_blocks(deliveries, STATEMENT_FORMAT), STATEMENT_FORMAT
    ).select(
        "file_id",
        F.col("row_no").alias("entry_no"),
        card_file_name(F.col("file_name")).alias("file_name"),
        holder("file_name").alias("person"),
        "booking_date",
        "title",
        "amount",
    )
