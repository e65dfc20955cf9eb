"""Run the card and account jobs with shared settings to load a single ledger."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kassebog.plans.account_job import Categorizer, account_job, load_categorizer
from kassebog.plans.card_job import build_card_job, get_ledger_folders
from kassebog.plans.inbox_job import ACCOUNT, CARD, InboxJob, RunReport
from kassebog.settings import Settings


def configured_categorizer(spark: SparkSession, settings: Settings) -> Categorizer:
    """Load the rule list or the ML model, depending on the settings."""
    return load_categorizer(
        spark,
        settings.category_file,
        settings.model_file,
        settings.use_ml_model,
        settings.ruleset,
    )


def build_account_job_from_settings(
    spark: SparkSession,
    settings: Settings,
    categorizer: Categorizer,
    source: str = ACCOUNT,
) -> InboxJob:
    """Build the account job for the account inbox, or the entry files if ``source`` is 'card'."""
    folders = settings.account_folders()
    if source == CARD:
        folders = get_ledger_folders(settings.card_folders(), folders.output)
    return account_job(
        spark,
        folders,
        categorizer,
        source=source,
        spreadsheets=settings.spreadsheets,
        free_form_dates=settings.free_form_dates,
    )


def run_household(spark: SparkSession, settings: Settings) -> dict[str, RunReport]:
    """Convert the card statements, then load them and the account statements into one ledger.

    The settings and categoriser are validated before any file is processed.
    """
    categorizer = configured_categorizer(spark, settings)
    jobs = {
        "card statements": build_card_job(
            spark, settings.card_folders(), settings.run_year
        ),
        "card entries": build_account_job_from_settings(
            spark, settings, categorizer, CARD
        ),
        "account statements": build_account_job_from_settings(
            spark, settings, categorizer
        ),
    }
    return {step: job.run() for step, job in jobs.items()}
