"""List, read and write files in inbox directories.

A manually added file is identified by its path, size and modification time. ``write_to_inbox``
prefixes file names with their delivery metadata, ``id<file_id>_at<arrival>__<name>``, so that
multiple deliveries with the same name can coexist.

Listing and reading both run on executors. Split a large inbox into subdirectories so that they can
be listed in parallel. Spark's ``binaryFile`` source is not used because it skips empty files,
which also need a status, and because one unreadable file would fail the whole job.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kassebog.functions.file_names import base_name, escape_name, unescape_name
from kassebog.session import materialize_and_sum
from kassebog.sinks.files import write_files
from kassebog.sources import deliveries
from kassebog.sources.cutting import Splitter
from kassebog.storage import Location, TaskFileSystem

# The subdirectory is derived from the file ID, so a redelivery resolves to the existing copy.
SUB_FOLDERS = 256

_STAMPED_NAME = r"(?s)^id(-?[0-9]{1,19})_at(-?[0-9]{1,18})__(.*)"
_FILE_INFO_SCHEMA = "path string, is_folder boolean, n_bytes bigint, modified bigint"
_SPLITS_SCHEMA = "array<struct<block: int, start: bigint, stop: bigint, lead: binary>>"
_LISTING_BATCH_SIZE = 10_000
_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 16 << 10


def list_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """List an inbox's files recursively; see ``with_delivery_metadata`` for the columns.

    Files and directories whose names start with a dot are treated as in progress and skipped.
    """
    uri = Location(spark, inbox).uri

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem(uri)
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder)
            for path in batch.filter(is_folder)["path"].to_pylist():
                rows = itertools.starmap(_file_info_to_row, fs.list(path, recursive))
                for chunk in itertools.batched(rows, _LISTING_BATCH_SIZE):
                    yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    # An RDD source has no size estimate, so Spark never assumes that the listing is small.
    root = spark.createDataFrame(
        spark.sparkContext.parallelize([("", True, 0, 0)], 1), _FILE_INFO_SCHEMA
    )
    files = (
        root.mapInArrow(partial(expand_dirs, recursive=False), _FILE_INFO_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(expand_dirs, recursive=True), _FILE_INFO_SCHEMA)
        .where(~F.col("is_folder") & ~F.col("path").rlike(r"(^|/)\."))
    )
    return with_delivery_metadata(
        files.withColumn("modified", F.timestamp_millis("modified"))
    )


def _file_info_to_row(path: str, info: FileInfo) -> dict:
    return {
        "path": path,
        "is_folder": not info.is_file,
        "n_bytes": info.size,
        "modified": (info.mtime_ns or 0) // 1_000_000,
    }


def with_delivery_metadata(files: DataFrame) -> DataFrame:
    """Derive delivery metadata from ``path`` (relative to the inbox), ``n_bytes`` and ``modified``.

    Returns a listing with ``path``, ``n_bytes``, ``file_id``, ``file_name`` and ``arrived_at``.
    """
    name = base_name(F.col("path"))
    file_id, arrival_micros, escaped_name = (
        F.regexp_extract(name, _STAMPED_NAME, n) for n in (1, 2, 3)
    )
    parsed_id = F.when(file_id != "", file_id.try_cast("bigint"))
    fallback_id = F.shiftrightunsigned(F.xxhash64("path", "n_bytes", "modified"), 1)
    arrived_at = F.timestamp_micros(arrival_micros.cast("bigint"))
    return files.select(
        "path",
        "n_bytes",
        F.coalesce(parsed_id, fallback_id).alias("file_id"),
        F.when(parsed_id.isNull(), name)
        .otherwise(unescape_name(escaped_name))
        .alias("file_name"),
        F.when(parsed_id.isNull(), F.col("modified"))
        .otherwise(arrived_at)
        .alias("arrived_at"),
    )


def read_listed_files(
    listing: DataFrame,
    inbox: str,
    splitter: Splitter | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the listed files as deliveries on executors, splitting large ones with ``splitter``.

    An unreadable file gets null ``content``, or raises an error if ``strict`` is set.
    """
    spark = listing.sparkSession
    uri = Location(spark, inbox).uri

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs = TaskFileSystem(uri)

        def read_split(
            path: str, is_cut: bool, start: int, stop: int, lead: bytes
        ) -> bytes | None:
            try:
                with fs.open(path) as file:
                    if not is_cut:
                        return file.read()
                    return (
                        None
                        if start is None
                        else lead + file.read_at(stop - start, start)
                    )
            except OSError:
                return None

        for batch in batches:
            yield pa.array(
                [read_split(**split) for split in batch.to_pylist()], pa.binary()
            )

    needs_split = F.lit(splitter is not None) & (
        F.col("n_bytes") > deliveries.WHOLE_FILE_BYTES
    )
    read_cost = F.col("n_bytes") + _OPEN_COST_BYTES
    listing, read_cost, n_split_files = materialize_and_sum(
        listing, read_cost, needs_split
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(read_cost / _TASK_BYTES)
    )
    files = listing.withColumn("is_cut", needs_split)
    splits = F.lit(None).cast(_SPLITS_SCHEMA)
    if n_split_files:
        files = files.repartition(min(n_partitions, n_split_files), "path")
        splits = _build_split_finder(uri, splitter)(F.when(needs_split, F.col("path")))
    content = read_content(F.struct("path", "is_cut", "start", "stop", "lead"))
    if strict:
        content = F.coalesce(
            content, F.raise_error(F.format_string("cannot read %s", "path"))
        )
    return (
        files.select("*", F.inline_outer(splits))
        .fillna({"block": 0})
        .repartition(n_partitions, "path", "block")
        .select(*listing.columns, "is_cut", "block", content.alias("content"))
    )


def _build_split_finder(uri: str, splitter: Splitter) -> Callable[[Column], Column]:
    """Build a UDF that maps a path to the byte ranges of its splits, or null if unreadable."""
    split_bytes = deliveries.WHOLE_FILE_BYTES // 2

    def find_splits(fs: TaskFileSystem, path: str) -> list[tuple] | None:
        try:
            with fs.open(path) as file:
                offsets, prefix = splitter(file, split_bytes)
        except OSError:
            return None
        bounds = enumerate(itertools.pairwise(offsets))
        return [
            (block, start, stop, prefix if block else b"")
            for block, (start, stop) in bounds
        ]

    splits_type = to_arrow_type(DataType.fromDDL(_SPLITS_SCHEMA))

    @F.arrow_udf(_SPLITS_SCHEMA)
    def find_splits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs = TaskFileSystem(uri)
        for paths in batches:
            yield pa.array(
                [path and find_splits(fs, path) for path in paths.to_pylist()],
                splits_type,
            )

    return find_splits_udf


def write_to_inbox(files: DataFrame, inbox: str) -> int:
    """Write deliveries to an inbox, encoding ``file_id`` and ``arrived_at`` in the file names.

    Files are hash-partitioned into subdirectories. A delivery may be split into chunks, in the
    format that ``write_files`` accepts. Returns the row count.
    """
    path = F.format_string(
        "%03d/id%d_at%d__%s",
        F.pmod(F.xxhash64("file_id"), F.lit(SUB_FOLDERS)),
        "file_id",
        F.unix_micros("arrived_at"),
        escape_name(F.col("file_name")),
    )
    return write_files(files.select(path.alias("path"), "content"), inbox).count()
