"""Training job: tune, evaluate and save a model from files of labelled expenses."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.errors import SettingsError
from kassebog.learning.examples import get_rejected_rows, get_valid_examples
from kassebog.learning.forest import ForestParams
from kassebog.learning.metrics import classification_report
from kassebog.learning.model import MAX_TRAINING_ROWS, CategoryModel
from kassebog.learning.splits import TEST, TRAIN, with_split
from kassebog.learning.validation import (
    CANDIDATE_SCHEMA,
    FOLD_SCHEMA,
    GRID,
    cross_validate,
)
from kassebog.sinks.store import Store, Table
from kassebog.sources.csv_files import (
    LABEL_FORMAT,
    read_csv_blocks,
    summarize_csv_files,
    extract_label_records,
)
from kassebog.sources.cutting import between_records
from kassebog.sources.inbox import list_inbox, read_listed_files
from kassebog.storage import Location

log = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "row_no")

LABEL_FILES = Table(
    "label_files",
    "file_id bigint, file_name string, status string, reason string, n_records bigint",
)
REJECTS = Table(
    "rejects", "file_id bigint, row_no bigint, reason string, raw_value string"
)
FOLDS = Table("folds", FOLD_SCHEMA)
CANDIDATES = Table("candidates", CANDIDATE_SCHEMA)
TEST_REPORT = Table(
    "test_report",
    "row_kind string, label string, support bigint, n_predicted bigint, n_correct bigint, "
    "precision double, recall double, f1 double",
)


def run_training(
    spark: SparkSession,
    training_folder: str,
    model_path: str,
    param_grid: Sequence[ForestParams] = GRID,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a model on the label files in a folder and save it to ``model_path``.

    The candidates in ``param_grid``, the first of which is the default, are cross-validated on all
    valid records. The best is fitted on 80% of the records and evaluated on the rest. The tables
    ``label_files``, ``rejects``, ``folds``, ``candidates`` and ``test_report`` are saved with the
    model. Each forest is trained on at most ``max_training_rows`` records. Returns the valid
    records as examples, each with its ``split``.
    """
    if not Location(spark, training_folder).exists():
        raise SettingsError(f"no training folder at {training_folder}")
    deliveries = read_listed_files(
        list_inbox(spark, training_folder), training_folder, between_records
    )
    blocks = read_csv_blocks(deliveries, LABEL_FORMAT)
    examples = with_split(get_valid_examples(extract_label_records(blocks)), RECORD_KEY)

    cv_result = cross_validate(examples, RECORD_KEY, param_grid, max_training_rows)
    for params, scores in cv_result.scores.items():
        log.info(
            "%s: macro precision %.4f, by fold %s",
            params,
            cv_result.mean(params),
            scores,
        )
    log.info("best candidate: %s", cv_result.best)

    train, test = (examples.filter(F.col("split") == split) for split in (TRAIN, TEST))
    model = CategoryModel.fit(train, RECORD_KEY, cv_result.best, max_training_rows)
    predictions = model.predict(test).withColumnRenamed("category", "label")
    with Store(spark, model_path).run("model") as run:
        run.replace(LABEL_FILES, summarize_csv_files(blocks))
        run.replace(REJECTS, get_rejected_rows(extract_label_records(blocks)))
        run.replace(FOLDS, cv_result.fold_table(spark, param_grid[0]))
        run.replace(CANDIDATES, cv_result.candidate_table(spark))
        run.replace(TEST_REPORT, classification_report(predictions))
        model.write(run)
    return examples
