"""Shared transformations for DataFrames that hold one file per row.

A *delivery* is a row of ``file_id``, ``file_name``, ``arrived_at`` and ``content``, read from a
table or an inbox directory. Readers parse deliveries into *blocks*: rows that hold a bounded chunk
of a file's records or lines, along with the file-level status. A typical file is a single block.
A large file is flagged ``is_cut`` and split into several, indexed by ``block``; inbox files are
already split when read. Blocks are materialized so that content is read and parsed only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.text import null_to_empty

DELIVERY = ("file_id", "file_name", "arrived_at")
OK, FAILED, IGNORED = "ok", "failed", "ignored"

# Files above this size are split into blocks and distributed across the cluster.
WHOLE_FILE_BYTES = 2 << 20


def decode_blocks(
    deliveries: DataFrame,
    decode: Callable[[Column], Column],
    cut: Callable[[Column], Column],
) -> DataFrame:
    """Decode deliveries into blocks with ``text``, ``checksum`` and any error in ``undecoded``.

    ``cut`` splits a large text into chunks. Every file produces at least one block.
    """
    content, text = F.col("content"), F.col("text")
    is_presplit = "block" in deliveries.columns
    if not is_presplit:
        is_large = F.coalesce(F.length(content), F.lit(0)) > WHOLE_FILE_BYTES
        deliveries = deliveries.withColumns({"block": F.lit(0), "is_cut": is_large})
    decode_error = F.when(content.isNull(), "unreadable").when(
        text.isNull(), "encoding"
    )
    decoded = deliveries.withColumn("text", decode(content)).select(
        *DELIVERY,
        "is_cut",
        decode_error.alias("undecoded"),
        checksum().alias("checksum"),
        "block",
        null_to_empty(text).alias("text"),
    )
    if is_presplit:
        return decoded
    chunks = F.posexplode_outer(
        F.when(F.col("is_cut"), cut(text)).otherwise(F.array(text))
    )
    return (
        decoded.select(*decoded.columns[:-2], chunks.alias("block", "text"))
        .fillna({"block": 0, "text": ""})
        .withColumn("checksum", F.when(F.col("block") == 0, F.col("checksum")))
    )


def checksum() -> Column:
    """Hash one chunk of ``content``. A file's chunk hashes are combined with ``bit_xor``."""
    return F.xxhash64("block", "content")


def process_whole_and_split_files(
    blocks: DataFrame, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(blocks, is_whole_file)`` separately to whole and split files.

    ``blocks`` should be materialized. Only split files need a shuffle to share data across blocks.
    """
    if not blocks.filter("is_cut").count():
        return transform(blocks, True)
    whole_blocks = blocks.filter("NOT is_cut")
    split_blocks = blocks.filter("is_cut")
    return transform(whole_blocks, True).unionByName(transform(split_blocks, False))


def with_file_offsets_and_stats(
    blocks: DataFrame, is_whole_file: bool, size: str, before: str, facts: Sequence[str]
) -> DataFrame:
    """Add each block's offset and replace the ``facts`` columns with their per-file maximum.

    The offset column, named by ``before``, is the sum of ``size`` over the file's preceding blocks.
    """
    if is_whole_file:
        return blocks.withColumn(before, F.lit(0).cast("bigint"))
    file_window = Window.partitionBy("file_id")
    block_stats = blocks.select(
        "file_id",
        "block",
        (F.sum(size).over(file_window.orderBy("block")) - F.col(size)).alias(before),
        *(F.max(name).over(file_window).alias(name) for name in facts),
    )
    return blocks.drop(*facts).join(block_stats, ["file_id", "block"], "left")


def with_status(blocks: DataFrame, suffix: str, reason: Column) -> DataFrame:
    """Add ``status`` and ``reason`` columns.

    Files without ``suffix`` are 'ignored'. The rest are 'ok' if ``reason`` is null, else 'failed'.
    """
    has_suffix = F.col("file_name").endswith(suffix)
    status = (
        F.when(~has_suffix, IGNORED)
        .when(F.col("reason").isNull(), OK)
        .otherwise(FAILED)
    )
    return blocks.withColumn("reason", F.when(has_suffix, reason)).withColumn(
        "status", status
    )


def is_ok() -> Column:
    return F.col("status") == OK


def summarize_file_outcomes(blocks: DataFrame, **counts: Column) -> DataFrame:
    """Return one row per file with its status, ``checksum`` and, if ok, the summed ``counts``."""
    sums = (F.sum(F.when(is_ok(), count)).alias(name) for name, count in counts.items())
    by_file = blocks.groupBy(*DELIVERY, "status", "reason")
    return by_file.agg(F.bit_xor("checksum").alias("checksum"), *sums)


def get_failed_files(blocks: DataFrame) -> DataFrame:
    """Return one row per failed file with its failure ``reason``."""
    is_failed = (F.col("block") == 0) & (F.col("status") == FAILED)
    return blocks.filter(is_failed).select(*DELIVERY, "reason")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, breaking ties by highest ``file_id``."""
    latest = F.max(F.struct("arrived_at", "file_id")).alias("newest")
    return deliveries.groupBy("file_name").agg(latest).select("file_name", "newest.*")


def split_into_batches(df: DataFrame, order: Column, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by ranges of ``order``, for incremental loading."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = df.agg(F.percentile_approx(order, quantiles)).first()[0] or []
    batch_index = sum(((order > bound).cast("int") for bound in bounds), F.lit(0))
    return [df.filter(batch_index == i) for i in range(n_batches)]
