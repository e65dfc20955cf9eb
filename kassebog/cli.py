"""Turn bank and card statements into a categorised ledger."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import functions as F

from kassebog.errors import KassebogError, SettingsError
from kassebog.plans.card_job import build_card_job
from kassebog.plans.household import (
    build_account_job_from_settings,
    configured_categorizer,
    run_household,
)
from kassebog.plans.inbox_job import InboxJob
from kassebog.plans.train_job import CANDIDATES, FOLDS, TEST_REPORT, run_training
from kassebog.queries.catalog import build_catalog
from kassebog.rules.checking import check_rules, require_rules
from kassebog.session import get_session
from kassebog.settings import Settings
from kassebog.sinks.store import Store
from kassebog.sources.rule_files import load_rules
from kassebog.streaming.inboxes import watch_inbox

log = logging.getLogger("kassebog")

_MAX_ROWS_SHOWN = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. A mistake that the user can put right is logged and gives exit code 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except KassebogError as error:
        log.error("%s", error)
        return 1


def _accounts(options: argparse.Namespace) -> None:
    """Add the statements in the account inbox to the ledger, and archive them."""
    settings = Settings.load(options.config)
    spark = get_session()
    categorizer = configured_categorizer(spark, settings)
    _run_or_watch(
        build_account_job_from_settings(spark, settings, categorizer), options.watch
    )


def _cards(options: argparse.Namespace) -> None:
    """Convert the statements in the card inbox to entry files, and archive them."""
    settings = Settings.load(options.config)
    job = build_card_job(get_session(), settings.card_folders(), settings.run_year)
    _run_or_watch(job, options.watch)


def _household(options: argparse.Namespace) -> None:
    """Take both inboxes all the way to one ledger."""
    settings = Settings.load(options.config)
    run_household(get_session(), settings)


def _train(options: argparse.Namespace) -> None:
    """Tune, evaluate and save the category model, from the files of labelled expenses."""
    settings = Settings.load(options.config)
    folder, model_path = settings.require("training_folder", "model_file")
    spark = get_session()
    run_training(
        spark, folder, model_path, max_training_rows=settings.max_training_rows
    )
    for table in (FOLDS, CANDIDATES, TEST_REPORT):
        rows = Store(spark, model_path).read(table)
        rows.orderBy(*table.columns[:3]).show(_MAX_ROWS_SHOWN, truncate=False)


def _check_rules(options: argparse.Namespace) -> int:
    """List the faulty and dead rules; the exit code is 1 if any of them is an error."""
    settings = Settings.load(options.config)
    (path,) = settings.require("category_file")
    rules = require_rules(load_rules(get_session(), path, settings.ruleset))
    checked = check_rules(rules.table.withColumn("ruleset", F.lit(settings.ruleset)))
    problems = checked.filter(F.col("problem").isNotNull()).drop("ruleset")
    problems.orderBy("rule_no").show(_MAX_ROWS_SHOWN)
    return int(not problems.filter(F.col("severity") == "error").isEmpty())


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    query = build_catalog()[options.name]
    further = {"output_dir": options.side_output} if options.side_output else {}
    if not further.keys() <= inspect.signature(query).parameters.keys():
        raise SettingsError(f"{options.name} writes nothing besides its result")
    rows = query(get_session(), options.data_dir, **further)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(_MAX_ROWS_SHOWN, truncate=60)


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in build_catalog().items():
        print(f"{name:28} {_get_docstring_summary(query)}")


def _run_or_watch(job: InboxJob, watch: bool) -> None:
    if watch:
        watch_inbox(job).awaitTermination()
    else:
        job.run()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kassebog", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        summary = _get_docstring_summary(command)
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        return added

    for job in (_accounts, _cards, _household, _train, _check_rules):
        configured = add(job)
        configured.add_argument(
            "--config", default="config.yaml", help="the settings file"
        )
        if job in (_accounts, _cards):
            configured.add_argument(
                "--watch", action="store_true", help="wait for more files"
            )
    query = add(_query)
    query.add_argument(
        "name", choices=build_catalog(), metavar="name", help="see 'kassebog queries'"
    )
    query.add_argument("data_dir", help="the folder of Parquet tables")
    query.add_argument(
        "--output", help="a new folder for all rows, instead of showing the first"
    )
    query.add_argument(
        "--side-output", help="a folder for the quarantine, rules or model it makes"
    )
    add(_queries)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
