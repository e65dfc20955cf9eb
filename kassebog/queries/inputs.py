"""Input datasets and I/O helpers shared by the queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kassebog.learning.examples import get_valid_examples
from kassebog.learning.model import CategoryModel
from kassebog.operators import cards
from kassebog.operators.entries import (
    is_expense,
    to_entries,
    with_booking_dates,
    with_date_order,
)
from kassebog.plans.inbox_job import Folders
from kassebog.rules.matching import RuleList
from kassebog.session import new_scratch_path
from kassebog.sinks.store import Store, Table
from kassebog.sources.inbox import write_to_inbox
from kassebog.sources.tables import read_spread, read_table, repartition_if_small

log = logging.getLogger(__name__)

# The reference year for card statement dates, and the primary key of the labelled expenses.
RUN_YEAR = 2025
EXAMPLE_KEY = ("row_id",)

ROW_KEY = ("file_name", "row_no")
LEDGER_VALUES = (
    "kind",
    "year",
    "month",
    "amount_dkk",
    "category",
    "person",
    "entry_type",
    "notes",
)


def load_dated_records(
    spark: SparkSession,
    data_dir: str,
    free_form: bool = False,
    table: str = "account_rows",
) -> DataFrame:
    """Load all account records from a table and parse their booking dates."""
    records = with_date_order(read_table(spark, data_dir, table))
    return with_booking_dates(repartition_if_small(records, data_dir, table), free_form)


def entries(spark: SparkSession, data_dir: str, dated: bool = True) -> DataFrame:
    """Load account income and expense entries; ``dated=False`` skips dates to run in one pass."""
    if dated:
        return to_entries(load_dated_records(spark, data_dir))
    return to_entries(read_spread(spark, data_dir, "account_rows"))


def rules(spark: SparkSession, data_dir: str, ruleset: str = "current") -> RuleList:
    """Load a stored ruleset by name."""
    return RuleList.named(read_table(spark, data_dir, "category_rules"), ruleset)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account entries, categorized by the current rules."""
    return rules(spark, data_dir).categorize(entries(spark, data_dir))


def expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expense entries from the categorized account ledger."""
    return ledger(spark, data_dir).filter(is_expense())


def load_paired_cards(
    spark: SparkSession, data_dir: str, pairing_only: bool = False
) -> DataFrame:
    """Load card lines as blocks, pairing headers with their detail lines."""
    blocks = cards.group_lines_into_blocks(
        read_spread(spark, data_dir, "card_lines"), pairing_only
    )
    return cards.with_purchases(blocks, "file_name", RUN_YEAR)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load card purchases with their booking dates."""
    return cards.explode_purchases(
        load_paired_cards(spark, data_dir, pairing_only=True)
    )


def load_card_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load card purchases as uncategorized ledger entries."""
    return to_entries(
        with_booking_dates(cards.to_account_records(purchases(spark, data_dir)))
    )


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid labelled expenses as training examples."""
    return get_valid_examples(read_spread(spark, data_dir, "training_rows"))


def default_model(spark: SparkSession, data_dir: str) -> CategoryModel:
    """Fit the default model on all valid training examples."""
    return CategoryModel.fit(examples(spark, data_dir), EXAMPLE_KEY)


def fit_and_save_default_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the default model, save it to a new scratch path and return the path."""
    path = new_scratch_path(spark, "model")
    default_model(spark, data_dir).save(path)
    return path


def fresh_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store at a new scratch path."""
    return Store(spark, new_scratch_path(spark, purpose))


def create_output_store(
    spark: SparkSession, purpose: str, output_dir: str | None
) -> Store:
    """Create a store for a query's side outputs at ``output_dir``, or a scratch path if unset."""
    store = Store(spark, output_dir) if output_dir else fresh_store(spark, purpose)
    log.info("writing %s to %s", purpose, store.root)
    return store


def write_and_read_back(
    df: DataFrame, name: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` in the output store with ``df`` and read it back."""
    store = create_output_store(df.sparkSession, name, output_dir)
    return store.replace(Table(name, df.schema.toDDL()), df)


def populate_inbox(spark: SparkSession, data_dir: str, table: str) -> Folders:
    """Create scratch job folders and write the files stored in ``table`` to the inbox."""
    folders = Folders.under(new_scratch_path(spark, table))
    write_to_inbox(read_spread(spark, data_dir, table), folders.inbox)
    return folders
