"""Exact top-k search using tiled matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kassebog.llm.staging import stage
from kassebog.llm.tiles import (
    Pairs,
    Tiling,
    select_candidate_pairs,
    to_matrix,
    explode_top_k,
    iter_query_batches,
    get_valid_vectors,
)

_MAX_EXACT_DOUBLE_INT = 2.0**53
_INT64_LIMITS = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to a long, or to null if not finite."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(scale * value))

    return F.transform(vector, quantise_component)


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and neither is broadcast. If both hold integers,
    scores are exact longs that saturate on overflow; otherwise they are doubles.

    Each query is compared with every vector of the same dimension, except the one with its own ID,
    and gets fewer than ``k`` rows if there are too few candidates. Ties go to the smaller ID. Rows
    are dropped if the ID is null or the vector is null, empty or has a null or non-finite element.
    Duplicate IDs are resolved by keeping the smallest vector. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    valid_dfs = [get_valid_vectors(df) for df in (queries, vectors)]
    element_types = (df.schema["vector"].dataType.elementType for df in valid_dfs)
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    widened_vector = F.col("vector").cast(f"array<{score_type}>")
    query_df, corpus_df = (
        stage(df.withColumn("vector", widened_vector), "vectors") for df in valid_dfs
    )
    tiling = Tiling.of(query_df, corpus_df, k)

    def search_tile(query_block: pa.Table, shard: pa.Table) -> Iterator[Pairs]:
        query_matrix = to_matrix(query_block["vector"])
        corpus_matrix = to_matrix(shard["vector"])
        for query_slice, non_self_mask in iter_query_batches(query_block, shard):
            yield select_candidate_pairs(
                _compute_inner_products(query_matrix[query_slice], corpus_matrix),
                query_slice,
                non_self_mask,
                k,
            )

    top_k_df = tiling.top_lists(
        tiling.query_tiles(query_df),
        tiling.row_tiles(corpus_df),
        search_tile,
        score_type,
    )
    return explode_top_k(top_k_df)


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products.

    Integer results that could lose precision as doubles are recomputed with arbitrary precision
    and clamped to the int64 range.
    """
    left_float = left.astype(float)
    right_float = right.astype(float)
    scores = left_float @ right_float.T
    if left.dtype.kind == "f":
        return scores
    magnitude_bounds = np.outer(
        np.abs(left_float).sum(axis=1), np.abs(right_float).max(axis=1)
    )
    may_be_inexact = magnitude_bounds >= _MAX_EXACT_DOUBLE_INT
    exact_scores = np.where(may_be_inexact, 0, scores).astype(np.int64)
    for query_idx in np.flatnonzero(may_be_inexact.any(axis=1)):
        recomputed = right[may_be_inexact[query_idx]].astype(object) @ left[
            query_idx
        ].astype(object)
        exact_scores[query_idx, may_be_inexact[query_idx]] = np.clip(
            recomputed, _INT64_LIMITS.min, _INT64_LIMITS.max
        )
    return exact_scores
