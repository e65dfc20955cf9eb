"""End-to-end runs of the batch jobs on the input files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.learning.model import CategoryModel
from kassebog.plans import account_job as accounts
from kassebog.plans import card_job as cards
from kassebog.plans import recategorize, redelivery
from kassebog.plans.household import run_household
from kassebog.plans.inbox_job import ACCOUNT, CARD, InboxJob
from kassebog.plans.train_job import RECORD_KEY, run_training
from kassebog.queries import inputs
from kassebog.queries.inputs import LEDGER_VALUES, ROW_KEY, RUN_YEAR
from kassebog.session import run_concurrently, materialize, new_scratch_path
from kassebog.settings import Settings
from kassebog.sinks.spreadsheets import export_ledger, read_sheets
from kassebog.sinks.store import Store
from kassebog.sources.card_files import read_card_blocks, summarize_card_files
from kassebog.sources.cutting import between_lines, between_records
from kassebog.sources.deliveries import split_into_batches
from kassebog.sources.inbox import list_inbox
from kassebog.sources.statements import statement_blocks, statement_outcomes
from kassebog.sources.tables import read_spread, table_path


def account_job_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the account job on the statement inbox with the current rules and return the ledger."""
    rules = accounts.load_categorizer(spark, table_path(data_dir, "category_rules"))
    return _read_ledger(_run_account_job(spark, data_dir, rules))


def account_job_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the account job with a saved model as the categorizer and return the ledger."""
    model_path = inputs.fit_and_save_default_model(spark, data_dir)
    model = accounts.load_categorizer(spark, model_path=model_path, use_model=True)
    return _read_ledger(_run_account_job(spark, data_dir, model))


def account_job_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the account job and return the quarantined records and files with their reasons."""
    rules = accounts.load_categorizer(spark, table_path(data_dir, "category_rules"))
    return (
        _run_account_job(spark, data_dir, rules)
        .read(accounts.QUARANTINE)
        .drop("source")
    )


def _run_account_job(
    spark: SparkSession, data_dir: str, categorizer: accounts.Categorizer
) -> Store:
    folders = inputs.populate_inbox(spark, data_dir, "account_inbox")
    job = accounts.account_job(spark, folders, categorizer)
    job.run()
    return job.store


def _read_ledger(store: Store) -> DataFrame:
    return store.read(accounts.LEDGER).select(
        "file_id", "row_no", "file_name", *LEDGER_VALUES
    )


def account_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the account job before archiving, restart it and report the ledger rows per file."""
    rules = accounts.load_categorizer(spark, table_path(data_dir, "category_rules"))
    folders = inputs.populate_inbox(spark, data_dir, "account_inbox")
    job = accounts.account_job(spark, folders, rules)
    inbox_files = materialize(list_inbox(spark, folders.inbox))
    # Simulate an interruption: a third of the files archived, a third only written, a third pending.
    archived_batch, written_batch, _ = split_into_batches(
        inbox_files, F.col("file_id"), 3
    )
    job.run(archived_batch)
    job.run(written_batch, archive=False)
    # The restart processes the rest of the inbox, so the following run is a no-op.
    job.run()
    job.run()
    return accounts.processed_file_report(job.store).drop("source")


def card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the card job on the card inbox and read back the entry files it writes."""
    folders = inputs.populate_inbox(spark, data_dir, "card_inbox")
    cards.build_card_job(spark, folders, RUN_YEAR).run()
    return cards.read_entry_files(spark, cards.get_entry_folder(folders))


def card_to_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the card job, feed its entry files to the account job and return the ledger."""
    rules = accounts.load_categorizer(spark, table_path(data_dir, "category_rules"))
    card_folders = inputs.populate_inbox(spark, data_dir, "card_inbox")
    cards.build_card_job(spark, card_folders, RUN_YEAR).run()
    ledger_folders = cards.get_ledger_folders(
        card_folders, new_scratch_path(spark, "ledger")
    )
    job = accounts.account_job(spark, ledger_folders, rules, source=CARD)
    job.run()
    ledger = job.store.read(accounts.LEDGER).withColumnRenamed("row_no", "entry_no")
    return ledger.select("file_id", "entry_no", "file_name", *LEDGER_VALUES)


def household_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account and card statements into one ledger and report each one's contribution."""
    account_folders = inputs.populate_inbox(spark, data_dir, "account_inbox")
    card_folders = inputs.populate_inbox(spark, data_dir, "card_inbox")
    settings = Settings(
        input_folder=account_folders.inbox,
        output_folder=account_folders.output,
        processed_folder=account_folders.archive,
        card_input_folder=card_folders.inbox,
        card_output_folder=card_folders.output,
        card_processed_folder=card_folders.archive,
        category_file=table_path(data_dir, "category_rules"),
        run_year=RUN_YEAR,
        spreadsheets=False,
        free_form_dates=False,
    )
    run_household(spark, settings)
    return accounts.ledger_report(Store(spark, account_folders.output))


def inbox_archive_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and archive both inboxes and return the final location of each file."""
    validators = {
        ACCOUNT: lambda files, _: statement_outcomes(
            statement_blocks(files, counts_only=True)
        ),
        CARD: lambda files, _: summarize_card_files(read_card_blocks(files, RUN_YEAR)),
    }
    splitters = {ACCOUNT: between_records, CARD: between_lines}

    def process_inbox(source: str) -> DataFrame:
        folders = inputs.populate_inbox(spark, data_dir, f"{source}_inbox")
        job = InboxJob(spark, folders, source, validators[source], splitters[source])
        job.run()
        return job.whereabouts()

    account_files, card_files = run_concurrently(spark, process_inbox, list(validators))
    return account_files.union(card_files)


def ledger_upsert_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches and return the ledger with the latest valid delivery per file name."""
    rules = accounts.load_categorizer(spark, table_path(data_dir, "category_rules"))
    store = inputs.fresh_store(spark, "upsert")
    for batch in split_into_batches(
        read_spread(spark, data_dir, "account_inbox"), F.xxhash64("file_id"), 2
    ):
        redelivery.upsert_deliveries(store, batch, rules)
    return redelivery.read_current_ledger(store).select(
        *ROW_KEY, "file_id", *LEDGER_VALUES
    )


def ledger_recategorize_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger under the current rules, then merge in the draft rules' categories."""
    store = inputs.fresh_store(spark, "recategorize")
    recategorize.store_ledger(store, inputs.ledger(spark, data_dir))
    recategorize.recategorize(store, inputs.rules(spark, data_dir, "draft"))
    return store.read(recategorize.REVISABLE_LEDGER).select(
        *ROW_KEY,
        "kind",
        "amount_dkk",
        "notes",
        "category",
        "previous_category",
        "revision",
    )


def ledger_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to CSV, one output per kind and statement, and read it back."""
    store = inputs.fresh_store(spark, "export")
    export_ledger(inputs.ledger(spark, data_dir), store)
    return read_sheets(store)


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a model, then return its predictions for the uploaded labelled examples."""
    folders = inputs.populate_inbox(spark, data_dir, "training_uploads")
    examples = run_training(spark, folders.inbox, folders.output)
    model = CategoryModel.load(spark, folders.output)
    best_params = (
        F.lit(value).alias(name) for name, value in model.shape._asdict().items()
    )
    predictions = model.predict(examples)
    return predictions.select(
        *RECORD_KEY, "category", "split", "predicted", *best_params
    )
