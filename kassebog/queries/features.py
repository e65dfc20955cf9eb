"""Feature queries: read labelled expenses, build model features and split the dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassebog.learning import examples, splits
from kassebog.learning.features import (
    FeatureSpace,
    Scaling,
    build_vocabulary,
    with_person_index,
)
from kassebog.operators.entries import is_expense
from kassebog.queries import inputs
from kassebog.queries.inputs import EXAMPLE_KEY, ROW_KEY
from kassebog.sources.csv_files import (
    LABEL_FORMAT,
    read_csv_blocks,
    summarize_csv_files,
    extract_label_records,
)
from kassebog.sources.deliveries import get_failed_files
from kassebog.sources.tables import read_spread, read_table


def training_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all well-formed Windows-1252 label files as strings, using each file's own header.

    Failed files are listed with the reason in the ``failed_label_files`` table in ``output_dir``.
    """
    blocks = read_csv_blocks(
        read_spread(spark, data_dir, "training_uploads"), LABEL_FORMAT
    )
    inputs.write_and_read_back(
        get_failed_files(blocks), "failed_label_files", output_dir
    )
    return extract_label_records(blocks)


def training_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label file's validation status, failure reason and record count."""
    blocks = read_csv_blocks(
        read_spread(spark, data_dir, "training_uploads"), LABEL_FORMAT
    )
    return summarize_csv_files(blocks).drop("arrived_at", "checksum")


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine input features and the label for each valid training example."""
    return inputs.examples(spark, data_dir).select(*EXAMPLE_KEY, "inputs.*", "category")


def training_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid training rows, with the rejection reason."""
    rejected = examples.get_rejected_rows(read_table(spark, data_dir, "training_rows"))
    quarantined = rejected.select(*EXAMPLE_KEY, "reason", "raw_value")
    return inputs.write_and_read_back(quarantined, "rejected_labels", output_dir)


def notes_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of the training notes, with inverse document frequencies."""
    return build_vocabulary(inputs.examples(spark, data_dir))


def notes_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for the tokens in each training example's notes."""
    train_df = inputs.examples(spark, data_dir)
    return FeatureSpace.fit(train_df).text_weights(train_df, EXAMPLE_KEY)


def numeric_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the seven numeric features to zero mean and unit variance."""
    train_df = inputs.examples(spark, data_dir)
    z_scores = Scaling.fit(train_df).z_scores()
    return train_df.select(
        *EXAMPLE_KEY, *(z.alias(f"z_{name}") for name, z in z_scores.items())
    )


def person_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each account expense's person; null if unseen in training."""
    entries = inputs.entries(spark, data_dir, dated=False)
    expenses = entries.filter(is_expense()).select(*ROW_KEY, "person")
    encoded = with_person_index(expenses, ROW_KEY, inputs.examples(spark, data_dir))
    return encoded.select(*ROW_KEY, "person", "person_index", "width")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that all categories contribute equally to training."""
    return examples.class_weights(inputs.examples(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled expenses to five shuffled folds, stratified by category."""
    labels = inputs.examples(spark, data_dir).select(*EXAMPLE_KEY, "category")
    return splits.with_fold(labels, EXAMPLE_KEY)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled expenses, holding out a random 20% as the test set."""
    labels = inputs.examples(spark, data_dir).select(*EXAMPLE_KEY, "category")
    return splits.with_split(labels, EXAMPLE_KEY)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all features for each card expense, using a feature space fitted on training data."""
    expenses = examples.with_inputs(inputs.load_card_expenses(spark, data_dir))
    feature_space = FeatureSpace.fit(inputs.examples(spark, data_dir))
    return feature_space.named_features(expenses, ("file_name", "line_no"))
