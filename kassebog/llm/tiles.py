"""Tiled vector search: each (query block, row shard) pair is a tile processed within one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kassebog.errors import SettingsError
from kassebog.llm.batches import flatten_lists, build_list_array

# Approximate limits on the number of vectors and total components in a block or shard.
TILE_ROWS = 4096
TILE_COMPONENTS = 1 << 21
# Maximum number of top-k lists merged at once for a query.
FAN_IN = 16

TILE_KEY = ("dims", "block", "shard")

_QUERIES_PER_STRIP = 256

# Parallel arrays of query indices, row indices (both relative to the tile) and scores.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def get_valid_vectors(df: DataFrame, needs_direction: bool = False) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``dims`` for the searchable rows.

    Drops rows with a null ID, a null or empty vector, or a null, infinite or NaN component. Zero
    vectors are also dropped if ``needs_direction`` is set. Rows are deduplicated by ID, keeping
    the lexicographically smallest vector.
    """

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component.cast("double")) < math.inf, F.lit(False))

    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull() & (F.size(vector) > 0) & F.forall(vector, is_finite)
    )
    if needs_direction:
        is_valid &= F.exists(vector, lambda component: component != 0)
    return (
        df.where(is_valid)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("dims", F.size("vector"))
    )


@dataclass(frozen=True)
class Tiling:
    """Hash partitioning by ID of queries into blocks and rows into shards."""

    n_blocks: int
    n_shards: int
    k: int

    @classmethod
    def of(cls, queries: DataFrame, rows: DataFrame, k: int) -> Tiling:
        """Create a tiling for a top-``k`` search. Both inputs should already be staged."""
        if k < 1:
            raise SettingsError("a search needs k of at least 1")
        buckets_needed = F.sum(
            F.greatest(F.lit(1 / TILE_ROWS), F.col("dims") / TILE_COMPONENTS)
        )
        return cls(
            *(
                math.ceil(df.agg(buckets_needed).first()[0] or 1)
                for df in (queries, rows)
            ),
            k,
        )

    def query_tiles(self, queries: DataFrame) -> DataFrame:
        """Assign each query to a block and replicate it across all shards."""
        return _assign_tiles(queries, "block", self.n_blocks, "shard", self.n_shards)

    def row_tiles(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a shard and replicate it across all blocks."""
        return _assign_tiles(rows, "shard", self.n_shards, "block", self.n_blocks)

    def top_lists(
        self,
        query_tiles: DataFrame,
        row_tiles: DataFrame,
        search: Callable[[pa.Table, pa.Table], Iterable[Pairs]],
        score_type: str,
    ) -> DataFrame:
        """Run ``search`` on each tile and return the top-k rows (``best``) per ``query_id``.

        Per-tile lists are merged by tree aggregation, so no task holds more than ``FAN_IN`` lists
        for a query.
        """

        def search_tile(queries: pa.Table, rows: pa.Table) -> dict:
            top_pairs = [_top_k_pairs(pairs, self.k) for pairs in search(queries, rows)]
            query_idx, row_idx, scores = map(np.concatenate, zip(*top_pairs))
            matched_query_idx, starts = np.unique(query_idx, return_index=True)
            neighbours = pa.StructArray.from_arrays(
                [get_vector_ids(rows)[row_idx], scores], ["vec_id", "score"]
            )
            return {
                "query_id": get_vector_ids(queries)[matched_query_idx],
                "shard": queries["shard"].take(matched_query_idx),
                "best": build_list_array(np.append(starts, len(query_idx)), neighbours),
            }

        top_k_type = f"array<struct<vec_id: bigint, score: {score_type}>>"
        schema = f"query_id bigint, shard bigint, best {top_k_type}"
        top_k_df = map_tiles(query_tiles, row_tiles, search_tile, schema)
        n_lists = self.n_shards
        merged_top_k = F.slice(
            F.array_sort(F.flatten(F.collect_list("best")), _compare_by_score),
            1,
            self.k,
        )
        while n_lists > 1:
            parent_shard = F.expr(f"shard div {FAN_IN}").alias("shard")
            top_k_df = top_k_df.groupBy("query_id", parent_shard).agg(
                merged_top_k.alias("best")
            )
            n_lists = math.ceil(n_lists / FAN_IN)
        return top_k_df


def map_tiles(
    query_tiles: DataFrame,
    row_tiles: DataFrame,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile's queries and rows, both sorted by ID, and return its columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return arrow_schema.empty_table()
        return pa.table(
            func(queries.sort_by("vec_id"), rows.sort_by("vec_id")), arrow_schema
        )

    tiles = query_tiles.groupBy(*TILE_KEY).cogroup(row_tiles.groupBy(*TILE_KEY))
    return tiles.applyInArrow(process_tile, schema)


def explode_top_k(top_k_df: DataFrame) -> DataFrame:
    """Explode top-k lists into rows of ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``."""
    return top_k_df.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def get_vector_ids(tile: pa.Table) -> np.ndarray:
    return tile["vec_id"].to_numpy()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return flatten_lists(vectors)[1].reshape(len(vectors), -1)


def iter_query_batches(
    queries: pa.Table, rows: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice for each batch of queries, with a mask that excludes self-matches."""
    query_ids = get_vector_ids(queries)
    row_ids = get_vector_ids(rows)
    for start in range(0, len(queries), _QUERIES_PER_STRIP):
        query_slice = slice(start, start + _QUERIES_PER_STRIP)
        yield query_slice, query_ids[query_slice, None] != row_ids


def select_candidate_pairs(
    scores: np.ndarray, query_slice: slice, non_self_mask: np.ndarray, k: int
) -> Pairs:
    """Return the top-``k`` candidate pairs for a batch of queries, using a partial sort."""
    kth = max(0, scores.shape[1] - k - 1)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
    query_idx, row_idx = np.nonzero((scores >= thresholds) & non_self_mask)
    return query_slice.start + query_idx, row_idx, scores[query_idx, row_idx]


def _top_k_pairs(pairs: Pairs, k: int) -> Pairs:
    """Return each query's top ``k`` pairs by descending score, breaking ties by lower row index."""
    query_idx, row_idx, scores = pairs
    order = np.lexsort((-row_idx, scores, -query_idx))[::-1]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return tuple(values[order[ranks < k]] for values in pairs)


def _compare_by_score(one: Column, other: Column) -> Column:
    ranks_higher = F.when(
        one.score == other.score, one.vec_id < other.vec_id
    ).otherwise(one.score > other.score)
    return F.when(one.vec_id == other.vec_id, 0).when(ranks_higher, -1).otherwise(1)


def _assign_tiles(
    df: DataFrame, bucket_col: str, n_buckets: int, other: str, n_replicas: int
) -> DataFrame:
    replica_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(n_replicas - 1))
    return df.select(
        *(F.col(name).alias(name) for name in df.columns),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).alias(bucket_col),
        F.explode(replica_ids).alias(other),
    )
