"""Test data splits, feature encoding, and random forest training, inference and persistence."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassebog.errors import ModelError
from kassebog.learning import splits
from kassebog.learning.encoding import FeatureEncoder
from kassebog.learning.examples import NUMERIC_INPUTS, get_valid_examples, with_inputs
from kassebog.learning.features import FeatureSpace
from kassebog.learning.forest import ForestParams, choose_forest_parallelism
from kassebog.learning.model import CategoryModel
from kassebog.operators.entries import is_expense
from kassebog.queries import features as feature_queries
from kassebog.queries import inputs
from kassebog.queries.inputs import EXAMPLE_KEY, ROW_KEY
from tests import by_hand
from tests.expected import account_entries, stored_rules
from tests.helpers import assert_same_rows, collect_dicts

SMALL_FOREST = ForestParams(n_trees=6, max_depth=4)


@pytest.fixture(scope="module")
def odd_model(spark, odd_dir):
    return inputs.default_model(spark, odd_dir)


@pytest.fixture
def fitted_once(odd_model, monkeypatch):
    """Patch queries to reuse the model fitted on the edge-case tables instead of refitting it."""
    monkeypatch.setattr(inputs, "default_model", lambda *_: odd_model)


@pytest.fixture(scope="module")
def scored_ledger(spark, odd_dir, odd_model):
    """Return edge-case entries with rule-based categories and model predictions for expenses."""
    entries = with_inputs(inputs.entries(spark, odd_dir), where=is_expense())
    predictions = odd_model.predict(entries).select(*ROW_KEY, "predicted", "confidence")
    predictions_by_key = {
        (row["file_name"], row["row_no"]): row for row in collect_dicts(predictions)
    }
    ledger = by_hand.categorize_entries(account_entries(odd_dir), stored_rules(odd_dir))
    return [
        entry | predictions_by_key[entry["file_name"], entry["row_no"]]
        for entry in ledger
    ]


def create_synthetic_examples(
    spark, n_rows, notes_sql, category_sql="concat('c', id % 2)"
):
    """Create training examples whose notes and category are SQL expressions over ``id``."""
    literal_exprs = [
        "'Vek' AS person",
        "'5' AS amount",
        "'Jan' AS month_text",
        "'2025' AS year_text",
    ]
    derived_exprs = [f"{notes_sql} AS notes", f"{category_sql} AS category"]
    return get_valid_examples(
        spark.range(n_rows).selectExpr("id AS row_id", *literal_exprs, *derived_exprs)
    )


def dump_trees(model):
    return model.forest.toDebugString.split("\n", 1)[1]


def accuracy(rows):
    return sum(row["predicted"] == row["category"] for row in rows) / len(rows)


def test_folds_are_balanced_shuffled_and_deterministic(spark, data_dir):
    rows = collect_dicts(
        feature_queries.stratified_folds(spark, data_dir).orderBy("row_id")
    )
    for group in (rows, *by_hand.group_rows(rows, "category")):
        fold_sizes = np.bincount([row["fold"] for row in group], minlength=5)
        assert len(fold_sizes) == 5 and np.ptp(fold_sizes) <= 1
    majority_class_folds = [
        row["fold"] for row in max(by_hand.group_rows(rows, "category"), key=len)
    ]
    assert len(set(np.diff(majority_class_folds) % 5)) > 3

    repartitioned = (
        inputs.examples(spark, data_dir).repartition(3).select("row_id", "category")
    )
    assert_same_rows(splits.with_fold(repartitioned, EXAMPLE_KEY), rows)


def test_holdout_split_assigns_20_percent_to_test_set(spark, data_dir):
    rows = collect_dicts(
        feature_queries.holdout_split(spark, data_dir).orderBy("row_id")
    )
    test_indices = [i for i, row in enumerate(rows) if row["split"] == "test"]
    assert (
        len(test_indices) == math.ceil(len(rows) / 5)
        and len(set(np.diff(test_indices))) > 3
    )

    repartitioned = (
        inputs.examples(spark, data_dir).repartition(3).select("row_id", "category")
    )
    assert_same_rows(splits.with_split(repartitioned, EXAMPLE_KEY), rows)


def test_encoded_vectors_match_named_features(spark, odd_dir, odd_model):
    space = FeatureSpace.fit(inputs.examples(spark, odd_dir))
    entries = with_inputs(inputs.entries(spark, odd_dir))
    terms = sorted(row.term for row in space.terms.table.collect())
    feature_names = [*(f"num:{name}" for name in NUMERIC_INPUTS), *terms]
    encoded = {
        (row.file_name, row.row_no, name): value
        for row in odd_model.encoder.encode(entries)
        .select(*ROW_KEY, "features")
        .collect()
        for name, value in zip(feature_names, row.features.toArray(), strict=True)
    }
    expected = {
        row[:3]: row.feature_value
        for row in space.named_features(entries, ROW_KEY).collect()
    }
    assert encoded == pytest.approx(
        dict.fromkeys(encoded, 0.0) | expected, rel=1e-5, abs=1e-5
    )


def test_each_term_has_unique_feature_index(spark):
    examples = create_synthetic_examples(spark, 5000, "concat('word', id)")
    vectors = [
        row.features for row in FeatureEncoder.fit(examples).encode(examples).collect()
    ]
    assert {vector.size for vector in vectors} == {7 + 1 + 5000}
    assert len({vector.indices[-1] for vector in vectors}) == 5000


def test_forest_params_are_independent_of_training_set_size(spark):
    def fit_and_get_params(n_rows):
        examples = create_synthetic_examples(spark, n_rows, "''")
        forest = CategoryModel.fit(examples, EXAMPLE_KEY, SMALL_FOREST).forest
        return {param.name: value for param, value in forest.extractParamMap().items()}

    params = fit_and_get_params(10)
    assert params == fit_and_get_params(12_000) and (
        params["seed"],
        params["minWeightFractionPerNode"],
    ) == (42, 0)


def test_predict_skips_inference_for_null_inputs(spark):
    examples = create_synthetic_examples(spark, 10, "concat('word', id % 2)")
    model = CategoryModel.fit(examples, EXAMPLE_KEY, SMALL_FOREST)
    # This encoder omits the word features, so the forest fails on any vector it scores.
    mismatched_model = replace(
        model, encoder=FeatureEncoder.fit(create_synthetic_examples(spark, 10, "''"))
    )
    with pytest.raises(Exception, match="out of bounds"):
        mismatched_model.predict(examples).collect()

    null_input_examples = examples.withColumn(
        "inputs", F.when(F.col("row_id") < 0, F.col("inputs"))
    )
    predictions = (
        mismatched_model.predict(null_input_examples)
        .select("predicted", "confidence")
        .collect()
    )
    assert predictions == [(None, None)] * 10


def test_training_is_deterministic_across_partition_counts(spark, odd_dir):
    examples = inputs.examples(spark, odd_dir)
    first, second = (
        CategoryModel.fit(examples.repartition(n), EXAMPLE_KEY, SMALL_FOREST)
        for n in (1, 5)
    )
    assert dump_trees(first) == dump_trees(second)


def test_fit_accepts_single_example_and_rejects_empty_input(spark, odd_dir, empty_dir):
    examples = inputs.examples(spark, odd_dir)
    model = CategoryModel.fit(
        examples.orderBy("row_id").limit(1), EXAMPLE_KEY, SMALL_FOREST
    )
    predictions = model.predict(examples).select("predicted").distinct().collect()
    assert [row.predicted for row in predictions] == model.categories
    assert {row.importance for row in model.importance().collect()} == {0}
    with pytest.raises(ModelError):
        inputs.default_model(spark, empty_dir)


def test_forest_parallelism_depends_on_cores_and_data_size():
    assert choose_forest_parallelism(cores=12, n_examples=50_000, n_columns=15_000) == 2
    assert choose_forest_parallelism(cores=12, n_examples=50_000, n_columns=40_000) == 1
    assert choose_forest_parallelism(cores=6, n_examples=50_000, n_columns=15_000) == 1
    assert choose_forest_parallelism(cores=12, n_examples=1000, n_columns=500) == 8


def test_save_overwrites_and_load_rejects_missing_or_corrupt_model(
    spark, odd_model, tmp_path
):
    path = f"{tmp_path}/model"
    with pytest.raises(ModelError, match="no model"):
        CategoryModel.load(spark, path)

    renamed_categories = [category.upper() for category in odd_model.categories]
    odd_model.save(path)
    replace(odd_model, categories=renamed_categories).save(path)
    assert CategoryModel.load(spark, path).categories == renamed_categories

    for part_file in Path(path, "models").rglob("*.parquet"):
        part_file.write_text("Damage made up for the test.")
    with pytest.raises(ModelError, match="unreadable"):
        CategoryModel.load(spark, path)
