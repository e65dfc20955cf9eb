"""Encode rows as feature vectors, with one dimension per numeric input, person and token.

The values match those in ``features``: standardised numeric inputs, one-hot encoded persons and
L2-normalised TF-IDF of the notes. A missing month is imputed with the mean, and unseen persons
and tokens are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.functions.text import null_to_empty, tokens
from kassebog.learning.examples import NUMERIC_INPUTS
from kassebog.learning.features import Scaling, inverse_document_frequency

FEATURES = "features"

_NUMERIC_COLUMNS = tuple(f"_{name}" for name in NUMERIC_INPUTS)


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted ``scaling`` for numeric inputs and Spark ML ``stages`` for persons and notes."""

    scaling: Scaling
    n_persons: int
    n_words: int
    stages: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame) -> FeatureEncoder:
        """Fit the scaling and the person and token vocabularies.

        The vocabularies are collected to the driver, so the caller must bound ``examples``.
        """
        raw_scaling = Scaling.fit(examples)
        # Round to float32 to drop the low-order bits, which depend on task aggregation order.
        rounded_stats = (
            np.float32(values).tolist()
            for values in (raw_scaling.means, raw_scaling.deviations)
        )
        scaling = Scaling(raw_scaling.n_examples, *rounded_stats)
        persons = sorted(
            name for (name,) in examples.select("inputs.person").distinct().collect()
        )
        idf = inverse_document_frequency(F.count("*"), F.lit(scaling.n_examples))
        tokens_df = examples.select(
            F.explode(F.array_distinct(tokens("inputs.notes"))).alias("word")
        )
        idf_by_token = dict(sorted(tokens_df.groupBy("word").agg(idf).collect()))

        stages = [_build_count_vectorizer(persons, "_persons", "_indicators")]
        feature_cols = [*_NUMERIC_COLUMNS, "_indicators"]
        if idf_by_token:
            idf_weights = Vectors.dense(list(idf_by_token.values()))
            stages += [
                _build_count_vectorizer(list(idf_by_token), "_words", "_counts"),
                ElementwiseProduct(
                    scalingVec=idf_weights, inputCol="_counts", outputCol="_weights"
                ),
                Normalizer(inputCol="_weights", outputCol="_notes"),
            ]
            feature_cols.append("_notes")
        stages.append(VectorAssembler(inputCols=feature_cols, outputCol=FEATURES))
        return cls(scaling, len(persons), len(idf_by_token), PipelineModel(stages))

    @property
    def widths(self) -> dict[str, int]:
        """The number of dimensions per input, in feature vector order."""
        return dict.fromkeys(NUMERIC_INPUTS, 1) | {
            "person": self.n_persons,
            "notes": self.n_words,
        }

    def numbers(self) -> list[Column]:
        """Return the standardised numeric ``inputs``, which come first in the feature vector."""
        return [F.zeroifnull(z) for z in self.scaling.z_scores().values()]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column, computed from ``inputs``."""
        numeric_cols = dict(zip(_NUMERIC_COLUMNS, self.numbers()))
        term_cols = {
            "_persons": F.array(null_to_empty("inputs.person")),
            "_words": tokens(null_to_empty("inputs.notes")),
        }
        # Replace VectorAssembler's per-feature metadata, which slows downstream query planning.
        size_metadata = {"ml_attr": {"num_attrs": sum(self.widths.values())}}
        encoded_df = self.stages.transform(df.withColumns(numeric_cols | term_cols))
        return encoded_df.select(
            *df.columns, F.col(FEATURES).alias(FEATURES, metadata=size_metadata)
        )


def _build_count_vectorizer(
    vocabulary: list[str], input_col: str, output_col: str
) -> Transformer:
    return CountVectorizerModel.from_vocabulary(vocabulary, input_col, output_col)
