"""Deterministic random splits with exact sizes.

Rows are ordered by a seeded hash of their key and assigned to buckets round-robin. For a given
seed, the result depends only on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassebog.operators.skew import with_global_row_index

SEED = 42
N_FOLDS = 5
TRAIN, TEST = "train", "test"
# Sampling selects up to this many examples per category before filling the remainder.
RESERVED_PER_CATEGORY = 50


def with_fold(
    examples: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a stratified ``fold``. Fold sizes differ by at most one, per category and overall."""
    return _assign_stratified_buckets(
        examples, ["category"], key_cols, seed, N_FOLDS, "fold"
    )


def with_split(
    examples: DataFrame, key_cols: Sequence[str], seed: int = SEED, n_buckets: int = 5
) -> DataFrame:
    """Add ``split``: 'test' for exactly one row in ``n_buckets``, rounded up, otherwise 'train'."""
    bucketed_df = _assign_stratified_buckets(
        examples, [], key_cols, seed, n_buckets, "split"
    )
    return bucketed_df.withColumn(
        "split", F.when(F.col("split") == 0, TEST).otherwise(TRAIN)
    )


def sample_training_examples(
    examples: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int = SEED
) -> DataFrame:
    """Downsample to ``max_rows`` examples if needed, reserving rows for rare categories."""
    if examples.count() <= max_rows:
        return examples
    hash_order = [F.xxhash64(F.lit(seed), *key_cols), *key_cols]
    rank_in_category = F.row_number().over(
        Window.partitionBy("category").orderBy(*hash_order)
    )
    reserved_df = examples.withColumn("_turn", rank_in_category).filter(
        F.col("_turn") <= RESERVED_PER_CATEGORY
    )
    random_sample_df = examples.orderBy(*hash_order).limit(max_rows)
    return (
        reserved_df.unionByName(random_sample_df, allowMissingColumns=True)
        .groupBy(*examples.columns)
        .agg(F.min("_turn").alias("_turn"))
        .orderBy(F.asc_nulls_last("_turn"), *hash_order)
        .limit(max_rows)
        .drop("_turn")
    )


def _assign_stratified_buckets(
    df: DataFrame,
    strata_cols: Sequence[str],
    key_cols: Sequence[str],
    seed: int,
    n_buckets: int,
    output_col: str,
) -> DataFrame:
    hashed_df = df.withColumn("_lot", F.xxhash64(F.lit(seed), *key_cols))
    ranked_df = with_global_row_index(
        hashed_df, [*strata_cols, "_lot", *key_cols], output_col
    )
    return ranked_df.withColumn(
        output_col, (F.col(output_col) % n_buckets).cast("int")
    ).drop("_lot")
