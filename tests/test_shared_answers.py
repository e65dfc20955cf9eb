"""Tests that rows a forest cannot distinguish share a prediction that matches per-row scoring."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from kassebog.learning.examples import with_inputs
from kassebog.learning.forest import VOTES, ForestParams
from kassebog.learning.model import CategoryModel

# Synthetic statement: 300 rows with the same title and amounts from 1 to 31.
STATEMENT_CSV = "Booking date;Amount;Title\n" + "".join(
    f"2025/01/15;-{1 + n // 10},{n % 10}0;word1\n" for n in range(300)
)
# Selected feature vector indices of the test model.
AMOUNT, YEAR, PERSON, WORD0, WORD1 = 0, 1, 7, 8, 9


def make_expenses_df(spark, amount_expr, notes_expr="concat('word', id % 3)"):
    """Build synthetic expenses whose amount and notes are SQL expressions over ``id``."""
    constant_cols = [
        "'a.csv' file_name",
        "'expenses' kind",
        "'Vek' person",
        "'2025' year",
        "'Jan' month",
    ]
    per_row_cols = [
        "id row_no",
        f"double({amount_expr}) amount_value",
        f"{notes_expr} notes",
    ]
    return spark.range(0, 300, 1, 3).selectExpr(*constant_cols, *per_row_cols)


def with_random_votes(model):
    """Return a copy of the model with random votes, so equal predictions imply shared scoring."""
    votes = array_to_vector(F.array(*(F.rand(seed) for seed in (1, 100))))
    stub_forest = SimpleNamespace(
        numFeatures=model.forest.numFeatures,
        toDebugString=model.forest.toDebugString,
        transform=lambda df: df.withColumn(VOTES, votes),
    )
    return replace(model, forest=stub_forest)


def with_tree(model, tree):
    """Stub the model with random votes and a tree: (feature, threshold, left, right), or None."""

    def to_debug_string(node):
        if node is None:
            return "Predict: 0.0"
        feature, threshold, left, right = node
        conditions = (
            f"If (feature {feature} <= {threshold})",
            f"Else (feature {feature} > {threshold})",
        )
        return "\n".join(
            [
                conditions[0],
                to_debug_string(left),
                conditions[1],
                to_debug_string(right),
            ]
        )

    stub_model = with_random_votes(model)
    stub_model.forest.toDebugString = to_debug_string(tree)
    return stub_model


def build_amount_split_tree(thresholds):
    """Build a tree that splits the scaled amount at each of the ascending ``thresholds``."""
    return (
        (AMOUNT, thresholds[0], None, build_amount_split_tree(thresholds[1:]))
        if thresholds
        else None
    )


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_inputs(make_expenses_df(spark, "id % 20 * 2"))
    category = F.expr("if(notes = 'word0' OR amount_value % 16 < 6, 'c0', 'c1')")
    return CategoryModel.fit(
        train_df.withColumn("category", category), ["row_no"], ForestParams(8, 6)
    )


@pytest.fixture
def alike(spark):
    """Return expenses with distinct amounts, all above the training range."""
    return make_expenses_df(spark, "1000 + id", "'word1'")


@pytest.fixture
def branching(model):
    """Return a random-vote stub whose tree splits on amount only in the 'word0' branch."""
    stub_model = with_random_votes(model)
    splits = [(8, 0.5), *((0, step / 8) for step in range(-12, 13))]
    lines = (
        f"If (feature {c} <= {x})\nPredict: 0.0\nElse (feature {c} > {x})"
        for c, x in splits
    )
    stub_model.forest.toDebugString = "\n".join([*lines, "Predict: 1.0"])
    return stub_model


@pytest.fixture
def off_branch(spark):
    """Return rows that span the amount thresholds of ``branching`` but never reach those splits."""
    return make_expenses_df(spark, "id / 8", "'word1'")


@pytest.fixture(params=["later_year", "earlier_year", "second_term"])
def out_of_reach(request, model):
    """Return a stub where 'word1' rows enter a branch but diverge before its amount splits."""
    amount_tree = build_amount_split_tree([step / 8 for step in range(-12, 13)])
    trees = {
        "later_year": (YEAR, 0.5, None, amount_tree),
        "earlier_year": (WORD1, 0.5, None, (YEAR, -0.5, amount_tree, None)),
        "second_term": (PERSON, 0.5, None, (WORD0, 0.5, None, amount_tree)),
    }
    return with_tree(model, trees[request.param])


def test_indistinguishable_rows_share_one_prediction(model, alike):
    predictions = with_random_votes(model).predict(with_inputs(alike)).collect()
    assert len(predictions) == 300 and len({row.confidence for row in predictions}) == 1


def test_shared_predictions_match_per_row_scoring(spark, model):
    notes_expr = "concat(repeat('word0 ', int(id % 3)), repeat('word1 ', int(id % 2)), 'word', id % 7)"
    df = with_inputs(make_expenses_df(spark, "id % 83 / 2", notes_expr))
    expected = {}
    for row in model.forest.transform(model.encoder.encode(df)).collect():
        votes = row[VOTES].toArray()
        expected[row.row_no] = (
            model.categories[votes.argmax()],
            votes.max() / votes.sum(),
        )
    actual = {
        row.row_no: (row.predicted, row.confidence)
        for row in model.predict(df).collect()
    }
    assert actual == expected and len(set(expected.values())) > 5


def test_loaded_model_shares_predictions(spark, model, alike, tmp_path):
    model.save(str(tmp_path))
    ledger_df = with_random_votes(CategoryModel.load(spark, str(tmp_path))).categorize(
        alike
    )
    assert [
        row["count"] for row in ledger_df.groupBy("category").count().collect()
    ] == [300]


def test_stream_is_scored_per_row_and_micro_batches_share_predictions(
    spark, model, alike, tmp_path
):
    alike.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(alike.schema).parquet(f"{tmp_path}/in")
    predictions = []

    def rescore_batch(batch_df, _):
        predictions.extend(
            with_random_votes(model).predict(with_inputs(batch_df)).collect()
        )

    writer = model.categorize(stream_df).writeStream.foreachBatch(rescore_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    assert [row.category for row in predictions] == [
        model.categorize(alike).first().category
    ] * 300
    assert len({row.confidence for row in predictions}) == 1


@pytest.mark.parametrize("n_words", [2, 60], ids=["dense", "sparse"])
def test_rows_share_predictions_only_if_they_reach_the_same_leaves(spark, n_words):
    def generate_expenses(seed):
        def random_int_sql(name, n):
            return f"int(pmod(xxhash64({seed}, '{name}', row_no), {n}))"

        words_expr = f"transform(sequence(1, {random_int_sql('n', 3)}), i -> 'word' || {random_int_sql('w', n_words)} * i)"
        column_exprs = {
            "amount_value": f"double({random_int_sql('amount', 400)})",
            "notes": f"array_join({words_expr}, ' ')",
            "person": f"'p' || {random_int_sql('person', n_words)}",
            "month": f"array('Jan', 'Feb', 'Jul', 'Dec', '')[{random_int_sql('month', 5)}]",
        }
        return make_expenses_df(spark, "0").withColumns(
            {name: F.expr(sql) for name, sql in column_exprs.items()}
        )

    category = F.expr(
        "'c' || pmod(xxhash64(notes, amount_value > 300, month = 'Jul'), 4)"
    )
    train_df = with_inputs(generate_expenses(1)).withColumn("category", category)
    model = CategoryModel.fit(train_df, ["row_no"], ForestParams(4, 7))
    df = with_inputs(
        generate_expenses(1).union(generate_expenses(2)).union(generate_expenses(3))
    )
    scored_df = model.encoder.encode(with_random_votes(model).predict(df))
    predictions = model.forest.transform(
        scored_df, {model.forest.leafCol: "leaves"}
    ).collect()
    pairs = {(tuple(row.leaves), row.confidence) for row in predictions}
    leaves, confidences = map(set, zip(*pairs))
    assert 10 < len(leaves) <= len(confidences) == len(pairs) < len(predictions)


def test_token_split_separates_only_rows_that_reach_it(spark, model):
    stub_model = with_tree(model, (AMOUNT, 0.0, None, (WORD0, 0.5, None, None)))
    df = with_inputs(make_expenses_df(spark, "if(id < 150, 1, 1000)"))
    counts_df = (
        stub_model.predict(df)
        .groupBy("amount_value")
        .agg(F.count_distinct("confidence"))
    )
    assert dict(counts_df.collect()) == {1: 1, 1000: 2}


def test_deep_tree_applies_every_split_threshold(model, off_branch):
    thresholds = [step / 32 for step in range(-45, 45)]
    stub_model = with_tree(model, build_amount_split_tree(thresholds))
    predictions = model.encoder.encode(
        stub_model.predict(with_inputs(off_branch))
    ).collect()
    pairs = {
        (sum(row.features[AMOUNT] > t for t in thresholds), row.confidence)
        for row in predictions
    }
    buckets, confidences = map(set, zip(*pairs))
    assert len(buckets) == len(confidences) == len(pairs) == 91
