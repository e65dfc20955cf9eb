"""The category model: feature preparation, categories and forest, fitted and saved as one."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassebog.errors import ModelError
from kassebog.functions.evaluation import array_literal, let
from kassebog.learning.cells import (
    Cells,
    with_cell_representatives,
    with_representative_value,
)
from kassebog.learning.encoding import FEATURES, FeatureEncoder
from kassebog.learning.examples import class_weights, encode_label, with_inputs
from kassebog.learning.features import Scaling
from kassebog.learning.forest import VOTES, ForestParams, choose_training_partitions
from kassebog.learning.splits import sample_training_examples
from kassebog.operators.entries import is_expense
from kassebog.session import create_local_df, materialize
from kassebog.sinks.store import Run, Store, Table

DEFAULT_FOREST_PARAMS = ForestParams()
# The most labelled rows that one forest learns from. It bounds the categories, the vocabulary and
# the trees, all of which go to every executor. Splitting, testing and scoring take every row.
MAX_TRAINING_ROWS = 50_000

_SETTINGS_TABLE = Table(
    "settings",
    "folder string, n_trees int, max_depth int, min_split int, categories array<string>, "
    "n_examples bigint, means array<double>, deviations array<double>, n_persons int, n_words int",
)


@dataclass(frozen=True)
class TrainingSet:
    """Examples as weighted ``vectors``, ready for any number of forests."""

    encoder: FeatureEncoder
    categories: list[str]
    vectors: DataFrame

    @classmethod
    def of(cls, examples: DataFrame, key: Sequence[str], max_rows: int) -> TrainingSet:
        """Prepare at most ``max_rows`` of the examples, chosen as in ``training_sample``.

        The examples are read several times, so they should come from a materialised table.
        """
        examples = examples.select(*key, "inputs", "category")
        sample = materialize(sample_training_examples(examples, key, max_rows))
        classes = sorted(class_weights(sample).collect())
        if not classes:
            raise ModelError("a model needs at least one usable example")
        categories = [row.category for row in classes]
        encoder = FeatureEncoder.fit(sample)
        label = encode_label(F.col("category"), categories)
        nominal = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
        weights = array_literal(
            [_quantise_weight(row.weight) for row in classes], "array<double>"
        )
        # Bootstrap samples follow the partitioning, so that depends on the examples alone.
        dealt = sample.repartition(
            choose_training_partitions(encoder.scaling.n_examples), *key
        )
        vectors = encoder.encode(dealt.sortWithinPartitions(*key)).select(
            FEATURES,
            label.cast("double").alias("label", metadata=nominal),
            weights[label].alias("weight"),
        )
        return cls(encoder, categories, materialize(vectors))

    def fit(self, shape: ForestParams) -> CategoryModel:
        spark = self.vectors.sparkSession
        forest = shape.learner().fit(self.vectors)
        return CategoryModel(spark, self.encoder, self.categories, forest, shape)


@dataclass(frozen=True)
class CategoryModel:
    """Predicts an expense's category from its ``inputs``, without a Python worker."""

    spark: SparkSession
    encoder: FeatureEncoder
    categories: list[str]
    forest: RandomForestClassificationModel
    shape: ForestParams

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        key: Sequence[str],
        shape: ForestParams = DEFAULT_FOREST_PARAMS,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> CategoryModel:
        """Learn everything from up to ``max_training_rows`` examples, which ``key`` identifies.

        The same examples give the same model, however they are stored and whatever the cluster.
        """
        examples = materialize(examples.select(*key, "inputs", "category"))
        return TrainingSet.of(examples, key, max_training_rows).fit(shape)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the most probable category as ``predicted``, and its probability as ``confidence``.

        Both are null for a row without ``inputs``, which the forest never sees. Rows that it
        cannot tell apart are brought together, and share its answer for one of them.
        """
        led = with_cell_representatives(
            self.encoder.encode(rows), self._cells, F.col("inputs").isNotNull()
        )
        voted = self.forest.transform(led)
        answer = let(vector_to_array(F.col(VOTES)), self._answer)
        shared = with_representative_value(voted, "_answer", answer).select(
            *rows.columns, "_answer"
        )
        answers = {name: F.col("_answer")[name] for name in ("predicted", "confidence")}
        return shared.withColumns(answers).drop("_answer")

    @cached_property
    def _cells(self) -> Cells:
        return Cells.of(self.forest, F.col(FEATURES), self.encoder.numbers())

    def _answer(self, votes: Column) -> Column:
        most = F.array_max(votes)
        total = F.aggregate(votes, F.lit(0.0), lambda a, b: a + b)
        winner = F.array_position(votes, most).cast("int")
        return F.struct(
            F.element_at(array_literal(self.categories, "array<string>"), winner).alias(
                "predicted"
            ),
            F.try_divide(most, total).alias("confidence"),
        )

    def categorize(self, entries: DataFrame) -> DataFrame:
        """Add ``category`` to ledger entries: predicted for expenses, null for income."""
        scored = self.predict(with_inputs(entries, where=is_expense()))
        categorized = scored.withColumn("category", F.col("predicted"))
        return categorized.drop("inputs", "predicted", "confidence")

    def knows(self, category: Column) -> Column:
        """Whether the model was shown this category, and so can predict it."""
        return encode_label(category, self.categories) >= 0

    def importance(self) -> DataFrame:
        """Each input's ``n_columns`` and its share of the forest's decrease in impurity."""
        widths = self.encoder.widths
        shares = np.split(
            self.forest.featureImportances.toArray(), np.cumsum([*widths.values()])
        )
        rows = [
            (*width, float(share.sum())) for width, share in zip(widths.items(), shares)
        ]
        return create_local_df(
            self.spark, rows, "feature string, n_columns bigint, importance double"
        )

    def save(self, path: str) -> None:
        """Make this the model at ``path``. Readers see the earlier one until all is written."""
        with Store(self.spark, path).run("model") as run:
            self.write(run)

    def write(self, run: Run) -> None:
        """Save the model as part of a run that also writes other tables."""
        folder = f"models/run={run.run_id}"
        encoder = self.encoder
        encoder.stages.save(f"{run.store.root}/{folder}/features")
        self.forest.save(f"{run.store.root}/{folder}/forest")
        sizes = (encoder.n_persons, encoder.n_words)
        settings = [
            (folder, *self.shape, self.categories, *astuple(encoder.scaling), *sizes)
        ]
        run.replace(
            _SETTINGS_TABLE,
            create_local_df(self.spark, settings, _SETTINGS_TABLE.schema),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> CategoryModel:
        """The model saved at ``path``: the latest, or the ``version``-th counted from 1."""
        store = Store(spark, path)
        try:
            saved = store.read(_SETTINGS_TABLE, version).first()
            if saved is None:
                raise ModelError(f"no model is saved at {path}")
            stages = PipelineModel.load(f"{store.root}/{saved.folder}/features")
            forest = RandomForestClassificationModel.load(
                f"{store.root}/{saved.folder}/forest"
            )
        except (PySparkException, Py4JJavaError, ValueError) as error:
            raise ModelError(f"the model at {path} is unreadable") from error
        scaling = Scaling(saved.n_examples, saved.means, saved.deviations)
        encoder = FeatureEncoder(scaling, saved.n_persons, saved.n_words, stages)
        shape = ForestParams(saved.n_trees, saved.max_depth, saved.min_split)
        return cls(spark, encoder, saved.categories, forest, shape)


def count_saved_versions(spark: SparkSession, path: str) -> int:
    """How many models have been saved at ``path``."""
    return Store(spark, path).version()


def _quantise_weight(weight: float) -> float:
    """The weight as a multiple of 2**-20, so that sums do not depend on the order of tasks."""
    return math.ldexp(round(math.ldexp(weight, 20)), -20)
