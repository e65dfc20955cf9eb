"""Random forest hyperparameters, which do not depend on data size, and training parallelism."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier

from kassebog.learning.splits import SEED

# The maximum depth Spark ML supports, used in place of unlimited depth.
MAX_TREE_DEPTH = 30
# The raw prediction column, which holds the vote total for each class.
VOTES = "_votes"
# Spark ML holds each forest on the driver during training, so limit concurrent fits.
MAX_PARALLEL_FORESTS = 8

_EXAMPLES_PER_TASK = 3072
_CACHE_BYTES_PER_CORE = 512 << 20


class ForestParams(NamedTuple):
    """Forest hyperparameters. ``max_depth=0`` is unlimited; a split needs ``min_split`` rows."""

    n_trees: int = 100
    max_depth: int = 0
    min_split: int = 2

    def learner(self) -> RandomForestClassifier:
        """Build the estimator.

        Spark ML sets a minimum size for leaves rather than splits, so each leaf requires half of
        ``min_split`` rows.
        """
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth or MAX_TREE_DEPTH,
            minInstancesPerNode=max(1, self.min_split // 2),
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            rawPredictionCol=VOTES,
            probabilityCol="",
            predictionCol="",
            cacheNodeIds=True,
            seed=SEED,
        )


def choose_training_partitions(n_examples: int) -> int:
    """Return the partition count, kept low because each shuffles histograms for every node."""
    return max(1, math.ceil(n_examples / _EXAMPLES_PER_TASK))


def choose_forest_parallelism(cores: int, n_examples: int, n_columns: int) -> int:
    """Return the number of forests to train concurrently.

    A single fit leaves cores idle at the end of every tree level, regardless of its task count. A
    second fit uses those cores, if there is memory for each to cache an int per example and column.
    """
    has_memory_for_two = 2 * 4 * n_examples * n_columns <= cores * _CACHE_BYTES_PER_CORE
    forests_to_saturate_cores = 1 + cores // choose_training_partitions(n_examples)
    return min(
        MAX_PARALLEL_FORESTS,
        max(forests_to_saturate_cores, 2 if has_memory_for_two else 1),
    )
