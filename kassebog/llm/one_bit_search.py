"""Approximate nearest neighbour search by cosine similarity, using one-bit quantisation.

A code stores the signs of a randomly rotated unit vector, plus two scalars that give an unbiased
similarity estimate and its error bound (Gao and Long, "RaBitQ", 2024). A search scans the codes
twice:

1. to find each query's k-th highest lower bound over all rows;
2. to select the candidates whose upper bound meets that threshold.

Only the candidates' original vectors are fetched and reranked by exact cosine similarity.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.llm.batches import map_slices, cache_per_worker
from kassebog.llm.staging import stage
from kassebog.llm.tiles import (
    TILE_KEY,
    Pairs,
    Tiling,
    select_candidate_pairs,
    map_tiles,
    to_matrix,
    explode_top_k,
    iter_query_batches,
    get_valid_vectors,
)

_CACHED_ROTATIONS = 4


@dataclass(frozen=True)
class OneBitIndex:
    """An index of valid ``vectors`` and their one-bit ``codes``, reusable across searches."""

    vectors: DataFrame
    codes: DataFrame
    least_bits: int
    seed: int

    @classmethod
    def build(
        cls, vectors: DataFrame, least_bits: int = 512, seed: int = 42
    ) -> OneBitIndex:
        """Index a DataFrame of ``vec_id`` and ``embedding``, without training or sampling.

        A code has one bit per dimension; shorter vectors are padded to ``least_bits``, since the
        error decreases with the square root of the bit count. Rows with a null id, or with a null,
        empty or zero vector or any null or non-finite element, are dropped. Duplicate ids keep the
        vector that sorts first. Other columns are ignored.
        """
        valid_vectors = _stage_nonzero_vectors(vectors)
        rotation_factory = cache_per_worker(
            vectors.sparkSession, _make_rotation_factory, least_bits, seed
        )

        def encode(batch: pa.Array) -> list:
            lengths = batch.value_lengths().to_numpy()
            codes, (scales, errors) = np.empty(len(batch), object), np.empty(
                (2, len(batch))
            )
            for dims in np.unique(lengths):
                indices = np.flatnonzero(lengths == dims)
                rotated = _l2_normalise(
                    to_matrix(batch.take(indices))
                ) @ rotation_factory()(dims)
                n_bits = rotated.shape[1]
                codes[indices] = np.fromiter(
                    map(bytes, np.packbits(rotated > 0, axis=1)), object
                )
                scales[indices] = 1 / np.abs(rotated).sum(axis=1)
                errors[indices] = np.sqrt(
                    np.abs(n_bits * scales[indices] ** 2 - 1) / (n_bits - 1)
                )
            return [
                pa.array(codes, pa.binary()),
                np.float32(scales),
                np.float32(errors),
            ]

        codes = map_slices(
            valid_vectors, ["vector"], encode, "code binary, scale float, error float"
        )
        return cls(valid_vectors, stage(codes, "codes"), least_bits, seed)

    def search(self, queries: DataFrame, k: int, confidence: float = 1.9) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. The bounds are
        ``confidence`` standard errors from the estimate. Queries are filtered and deduplicated as
        in ``build``. Each is compared with every vector of the same dimension except the one with
        its own id, and returns fewer than ``k`` rows only if fewer exist. Ties go to the smaller
        id, and the result is empty if either input is empty.
        """
        valid_queries = _stage_nonzero_vectors(queries)
        tiling = Tiling.of(valid_queries, self.codes, k)
        rotation_factory = cache_per_worker(
            queries.sparkSession, _make_rotation_factory, self.least_bits, self.seed
        )

        def iter_bounds(
            block: pa.Table, shard: pa.Table, margin_sign: int
        ) -> Iterator[tuple]:
            rotated = _l2_normalise(to_matrix(block["vector"])) @ rotation_factory()(
                block["dims"][0].as_py()
            )
            signs = (
                2
                * np.unpackbits(_to_byte_matrix(shard["code"]), axis=1).astype(
                    np.float32
                )
                - 1
            )
            scales = shard["scale"].to_numpy()
            margins = confidence * shard["error"].to_numpy()
            for query_batch, non_self_mask in iter_query_batches(block, shard):
                estimates = rotated[query_batch].astype(np.float32) @ signs.T * scales
                yield estimates + margin_sign * margins, query_batch, non_self_mask

        def select_top_lower_bounds(
            block: pa.Table, shard: pa.Table
        ) -> Iterator[Pairs]:
            return (
                select_candidate_pairs(*lower_bounds, k)
                for lower_bounds in iter_bounds(block, shard, -1)
            )

        def select_rerank_candidates(block: pa.Table, shard: pa.Table) -> dict:
            """Return the rows to rerank, each with a bitmap of the queries that selected it."""
            thresholds = block["bar"].fill_null(-math.inf).to_numpy()[:, None]
            candidate_masks = (
                (upper_bounds >= thresholds[query_batch]) & non_self_mask
                for upper_bounds, query_batch, non_self_mask in iter_bounds(
                    block, shard, 1
                )
            )
            bitmaps = np.vstack(
                [np.packbits(mask, axis=0) for mask in candidate_masks]
            ).T
            candidate_indices = np.flatnonzero(bitmaps.any(axis=1))
            columns = {
                name: shard[name].take(candidate_indices)
                for name in (*TILE_KEY, "vec_id")
            }
            return columns | {
                "askers": pa.array(map(bytes, bitmaps[candidate_indices]), pa.binary())
            }

        query_tiles = tiling.query_tiles(valid_queries)
        code_tiles = tiling.row_tiles(self.codes)
        thresholds = tiling.top_lists(
            query_tiles, code_tiles, select_top_lower_bounds, "float"
        ).select(
            F.col("query_id").alias("vec_id"), F.get("best", k - 1).score.alias("bar")
        )
        threshold_tiles = tiling.query_tiles(
            valid_queries.join(stage(thresholds, "bars"), "vec_id")
        )
        schema = "dims int, block bigint, shard bigint, vec_id bigint, askers binary"
        candidates = map_tiles(
            threshold_tiles, code_tiles, select_rerank_candidates, schema
        )
        candidate_vectors = candidates.join(self.vectors.drop("dims"), "vec_id")
        return explode_top_k(
            tiling.top_lists(query_tiles, candidate_vectors, _rerank, "double")
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (``query_id``, ``vec_id``) pairs found in ``results``."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    matched = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return matched.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _stage_nonzero_vectors(df: DataFrame) -> DataFrame:
    return stage(get_valid_vectors(df, needs_direction=True), "vectors")


def _make_rotation_factory(least_bits: int, seed: int):
    """Return a cached function that builds the random rotation into code space for a dimension."""

    @functools.lru_cache(_CACHED_ROTATIONS)
    def get_rotation(dims: int) -> np.ndarray:
        n_bits = 8 * math.ceil(max(dims, least_bits) / 8)
        q, r = np.linalg.qr(np.random.RandomState(seed).normal(size=(n_bits, dims)))
        return (q * np.sign(np.diag(r))).T

    return get_rotation


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by exact powers of two to avoid overflow."""
    _, exponents = np.frexp(np.abs(vectors.astype(float)).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(float), -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled, norms = _rescale_vectors(vectors)
    return scaled / norms[:, None]


def _to_byte_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def _rerank(block: pa.Table, shard: pa.Table) -> Iterator[Pairs]:
    """Score candidates by exact cosine similarity, summing row-wise so identical vectors tie."""
    queries, query_norms = _rescale_vectors(to_matrix(block["vector"]))
    vectors, vector_norms = _rescale_vectors(to_matrix(shard["vector"]))
    is_candidate = np.unpackbits(_to_byte_matrix(shard["askers"]).T.copy(), axis=0)
    for query_idx in np.flatnonzero(is_candidate.any(axis=1)):
        indices = np.flatnonzero(is_candidate[query_idx])
        dot_products = (vectors[indices] * queries[query_idx]).sum(axis=1)
        yield np.full(len(indices), query_idx), indices, dot_products / (
            query_norms[query_idx] * vector_norms[indices]
        )
