"""Helpers for processing Arrow batches in size-bounded slices within Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Target slice size, in bytes of text or list elements. A slice always has at least one whole row.
SLICE_SIZE = 1 << 20

_ROW_OVERHEAD = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def offsets_of(lengths: Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into offsets and values, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return offsets_of(lengths), pc.list_flatten(lists).to_numpy()


def iter_slice_bounds(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) row indices of each slice, given the row lengths."""
    slice_ids = offsets_of(lengths + _ROW_OVERHEAD)[:-1] // SLICE_SIZE
    return itertools.pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(lengths)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the size of a string or list column."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in iter_slice_bounds(
            length_func(values).fill_null(0).to_numpy()
        ):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with low off-heap memory use, releasing unused memory after each task.

    A batch is buffered several times in transit to Python, and Spark's default would put a whole
    partition of text in one batch. This sets a small batch size on the session if none is set.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns ``func`` returns, as declared in ``output_ddl``.

    ``func`` must preserve row count and order. The first input column determines the slice size.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_cols[0]):
            output_arrays = func(*(batch[name] for name in input_cols))
            yield pa.record_batch(
                [*(batch[field.name] for field in passthrough_fields), *output_arrays],
                schema.names,
            )

    return map_batches(df, process_partition, schema)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that caches ``build(*data)`` per Python worker.

    ``data`` must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build
