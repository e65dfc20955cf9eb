"""Card statement queries: parse text files into purchases, diagnostics and ledger expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.functions.card_lines import parse_line
from kassebog.functions.evaluation import pushdown_barrier
from kassebog.operators import cards
from kassebog.queries import inputs
from kassebog.sources.card_files import (
    read_card_blocks,
    summarize_card_files,
    read_text_blocks,
    explode_text_lines,
)
from kassebog.sources.deliveries import get_failed_files
from kassebog.sources.tables import read_spread

LINE_KEY = ("file_name", "line_no")


def card_text_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the non-blank lines of all valid UTF-8 card statement files, with line numbers.

    Failed files and their reasons go to the ``failed_card_statements`` table in ``output_dir``.
    """
    blocks = read_text_blocks(read_spread(spark, data_dir, "card_inbox"))
    inputs.write_and_read_back(
        get_failed_files(blocks), "failed_card_statements", output_dir
    )
    return explode_text_lines(blocks).select(
        "file_id", "line_no", "file_name", "line_text"
    )


def card_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card file's validation status, failure reason and expected output summary."""
    blocks = read_card_blocks(
        read_spread(spark, data_dir, "card_inbox"), inputs.RUN_YEAR
    )
    return summarize_card_files(blocks).drop("arrived_at", "checksum")


def card_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct line into its kind, date, merchant, currency and amounts."""
    lines = (
        read_spread(spark, data_dir, "card_lines")
        .select(*LINE_KEY, "line_text")
        .distinct()
    )
    parsed = lines.withColumn(
        "line", pushdown_barrier(parse_line(F.col("line_no"), F.col("line_text")))
    )
    return parsed.select("file_name", "line.*").drop("line_text")


def card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, pairing each foreign-currency header with its detail line."""
    return inputs.purchases(spark, data_dir).select(
        *LINE_KEY,
        "day_month",
        "title",
        "amount",
        "origin",
        "currency",
        "foreign_amount",
    )


def card_year_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a year to each purchase date, handling statements that span a year boundary."""
    return inputs.purchases(spark, data_dir).select(
        *LINE_KEY, "booking_date", "title", "amount"
    )


def card_line_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return malformed or unpaired lines, including dropped purchases."""
    problems = cards.explode_problems(
        cards.with_problems(inputs.load_paired_cards(spark, data_dir))
    )
    quarantined = problems.select(*LINE_KEY, "problem", "line_text")
    return inputs.write_and_read_back(quarantined, "problem_lines", output_dir)


def card_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each statement: line, purchase and problem counts, and months covered."""
    blocks = cards.with_problems(inputs.load_paired_cards(spark, data_dir))
    return cards.summarize_files(blocks, "file_name")


def card_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert purchases to ledger expenses, categorized by the current rules."""
    ledger = inputs.rules(spark, data_dir).categorize(
        inputs.load_card_expenses(spark, data_dir)
    )
    return ledger.select(
        *LINE_KEY,
        "year",
        "month",
        "amount_dkk",
        "amount",
        "category",
        "person",
        "notes",
    )


def card_foreign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate foreign purchases by currency and month, with the effective exchange rate."""
    return cards.aggregate_foreign_spend(inputs.purchases(spark, data_dir))
