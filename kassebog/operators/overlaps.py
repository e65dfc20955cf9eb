"""Deduplicate bookings across overlapping exports while keeping genuine repeat purchases.

Identical entries within one file are separate purchases; identical entries in different files are
duplicates. A booking's count is therefore its maximum count in any single file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.evaluation import pushdown_barrier
from kassebog.operators.skew import with_group_row_number, split_by_hot_keys

BOOKING_KEY = ("person", "booked_on", "kind", "amount_dkk", "notes")

_ARRIVAL_ORDER = ("arrived_at", "file_name", "row_no")
# Hot keys are detected by counting hash buckets, since a count per booking would shuffle a row
# for nearly every entry. Every key that shares a bucket with a hot key is also treated as hot.
_BUCKETS_PER_PARTITION = 1024


def deduplicate_entries(
    entries: DataFrame, group_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Deduplicate by booking key and occurrence number within a file, keeping the earliest arrival.

    ``n_copies`` counts the entries that each output row represents. Undated entries are all kept.
    A non-hot key is deduplicated in one task after a single shuffle; the entries of a hot key are
    numbered block by block.

    ``group_cols`` are extra output columns, which must be derived from ``BOOKING_KEY`` alone. The
    entries are partitioned and sorted by them, so unless a group is hot, a downstream step on the
    same groups needs no additional shuffle.
    """
    # Give each undated entry a unique key, so that it is never treated as a duplicate.
    undated_id = F.when(
        F.col("booked_on").isNull(), F.concat_ws("@", "row_no", "file_name")
    )
    partition_keys = dict(group_cols or {"_hash": F.xxhash64(*BOOKING_KEY, "_alone")})
    match_keys = list(dict.fromkeys([*partition_keys, *BOOKING_KEY, "_alone"]))
    occurrence_keys = [*match_keys, "file_name"]
    dedup_keys = [*match_keys, "_twin_no"]
    output_cols = list(
        dict.fromkeys(
            ["file_name", "row_no", *BOOKING_KEY, "n_copies", *(group_cols or ())]
        )
    )

    bookings = entries.select(*_ARRIVAL_ORDER, *BOOKING_KEY, undated_id.alias("_alone"))
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64(*partition_keys.values()),
        F.lit(n_partitions * _BUCKETS_PER_PARTITION),
    )
    non_hot_rows, hot_rows = split_by_hot_keys(
        bookings.withColumn("_bucket", bucket), "_bucket"
    )

    arrival_window = Window.partitionBy(*dedup_keys).orderBy(*_ARRIVAL_ORDER)
    unbounded_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Add the key columns after repartitioning to keep them out of the shuffle data.
    deduplicated = (
        non_hot_rows.repartition(*partition_keys.values())
        .withColumns(partition_keys)
        .withColumn(
            "_twin_no",
            F.row_number().over(Window.partitionBy(*occurrence_keys).orderBy("row_no")),
        )
        .withColumns(
            {
                "_copy_no": F.row_number().over(arrival_window),
                "n_copies": F.count("*").over(unbounded_window),
            }
        )
        .filter(F.col("_copy_no") == 1)
        .select(*output_cols)
    )
    if hot_rows is None:
        return deduplicated
    return deduplicated.union(
        with_group_row_number(
            hot_rows.withColumns(partition_keys), occurrence_keys, "row_no", "_twin_no"
        )
        .groupBy(*dedup_keys)
        .agg(
            F.min(F.struct(*_ARRIVAL_ORDER)).alias("kept"),
            F.count("*").alias("n_copies"),
        )
        .select("*", "kept.*")
        .select(*output_cols)
    )


def count_bookings_per_delivery(entries: DataFrame) -> DataFrame:
    """Count dated bookings per ``file_id``, in the schema that ``merge_bookings`` expects."""
    dated = entries.withColumn(
        "booked_on", pushdown_barrier(F.col("booked_on"))
    ).dropna(subset=["booked_on"])
    return (
        dated.groupBy(*BOOKING_KEY, "file_id")
        .agg(
            F.count("*").alias("n_bookings"), F.min("arrived_at").alias("first_arrived")
        )
        .select(
            *BOOKING_KEY,
            "n_bookings",
            F.lit(1).cast("bigint").alias("n_files"),
            "first_arrived",
        )
    )


def merge_bookings(bookings: DataFrame) -> DataFrame:
    """Merge partial aggregates from disjoint sets of deliveries into one row per booking."""
    return bookings.groupBy(*BOOKING_KEY).agg(
        F.max("n_bookings").alias("n_bookings"),
        F.sum("n_files").alias("n_files"),
        F.min("first_arrived").alias("first_arrived"),
    )
