"""Running totals over delivery streams. Late files are always counted, regardless of age.

Each micro-batch appends partial aggregates to a table that merges them, so the queries are
stateless and the cost of a batch does not grow with the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassebog.functions.dates import utc_date
from kassebog.operators.budget import totals_by
from kassebog.operators.overlaps import count_bookings_per_delivery, merge_bookings
from kassebog.plans.account_job import Categorizer
from kassebog.plans.inbox_job import ACCOUNT, CARD
from kassebog.sinks.store import Run, Table
from kassebog.sources.card_files import read_card_blocks
from kassebog.sources.deliveries import FAILED, IGNORED, OK, is_ok
from kassebog.sources.statements import statement_blocks, statement_entries
from kassebog.streaming.runner import start_runs

MONTH_KEY = ("person", "year", "month", "kind", "category")
DAY_KEY = ("source", "arrival_day")


def _sum_by_key(key: Sequence[str], rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in rows.columns if name not in key)
    return rows.groupBy(*key).agg(*sums)


MONTHLY_TOTALS = Table(
    "monthly_totals",
    "person string, year string, month string, kind string, category string, "
    "n_entries bigint, total decimal(38,2)",
    combine=partial(_sum_by_key, MONTH_KEY),
)
DAILY_FILES = Table(
    "daily_files",
    "source string, arrival_day date, n_ok bigint, n_failed bigint, n_ignored bigint, "
    "n_entries bigint",
    combine=partial(_sum_by_key, DAY_KEY),
)
BOOKINGS = Table(
    "bookings",
    "person string, booked_on date, kind string, amount_dkk string, notes string, "
    "n_bookings bigint, n_files bigint, first_arrived timestamp",
    combine=merge_bookings,
)


def track_monthly_totals(
    statements: DataFrame,
    categorizer: Categorizer,
    output_dir: str,
    until_drained: bool = False,
    free_form_dates: bool = False,
) -> StreamingQuery:
    """Start a query that maintains ``monthly_totals`` by person, month, kind and category."""

    def write_batch(batch: DataFrame, run: Run) -> None:
        entries = statement_entries(statement_blocks(batch), free_form_dates)
        run.add(MONTHLY_TOTALS, totals_by(categorizer.categorize(entries), MONTH_KEY))

    return start_runs(statements, output_dir, write_batch, until_drained)


def track_arrivals(
    statements: DataFrame,
    cards: DataFrame,
    run_year: int,
    output_dir: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Start a query that maintains ``daily_files``.

    The table holds file counts by status and entry counts, per source and UTC arrival day.
    """

    def select_counts(blocks: DataFrame, source: str, n_entries: Column) -> DataFrame:
        def file_count(status: str) -> Column:
            return ((F.col("block") == 0) & (F.col("status") == status)).cast("int")

        return blocks.select(
            F.lit(source).alias("source"),
            utc_date("arrived_at").alias("arrival_day"),
            *(
                file_count(status).alias(f"n_{status}")
                for status in (OK, FAILED, IGNORED)
            ),
            F.when(is_ok(), n_entries).otherwise(0).alias("n_entries"),
        )

    def write_batch(batch: DataFrame, run: Run) -> None:
        account_blocks = statement_blocks(batch.filter("NOT is_card"), counts_only=True)
        counts = select_counts(
            account_blocks, ACCOUNT, F.col("n_income") + F.col("n_expenses")
        ).union(
            select_counts(
                read_card_blocks(batch.filter("is_card"), run_year),
                CARD,
                F.size("purchases"),
            )
        )
        run.add(DAILY_FILES, _sum_by_key(DAY_KEY, counts))

    deliveries = statements.withColumn("is_card", F.lit(False)).unionByName(
        cards.withColumn("is_card", F.lit(True))
    )
    return start_runs(deliveries, output_dir, write_batch, until_drained)


def track_bookings(
    statements: DataFrame,
    output_dir: str,
    until_drained: bool = False,
    free_form_dates: bool = False,
) -> StreamingQuery:
    """Start a query that deduplicates overlapping and redelivered statements into ``bookings``."""

    def write_batch(batch: DataFrame, run: Run) -> None:
        entries = statement_entries(statement_blocks(batch), free_form_dates)
        run.add(BOOKINGS, merge_bookings(count_bookings_per_delivery(entries)))

    return start_runs(statements, output_dir, write_batch, until_drained)
