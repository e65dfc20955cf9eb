"""Stage intermediate tables in the shared directory and compute distributed prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog import session

# Maximum number of fixed-width keys to broadcast.
BROADCAST_KEYS = 1 << 20

_SHARING_A_FILE = 32
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    Staging an aggregate also lets Spark split skewed keys in a downstream join, which it cannot do
    while the join reuses the aggregate's partitioning.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES_SETTING)
    conf.set(_RELEASE_SHUFFLES_SETTING, "true")
    try:
        return session.stage_as_parquet(df, purpose)
    finally:
        conf.set(_RELEASE_SHUFFLES_SETTING, previous_value)


def stage_small_table(df: DataFrame, purpose: str) -> DataFrame:
    """Stage a table that is much smaller than the corpus.

    The shuffle partition count is sized for the full corpus and would produce many small files
    here. When that count is high, the table is repartitioned into fewer files.
    """
    n_files = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // _SHARING_A_FILE
    )
    return stage(df.repartition(n_files) if n_files > 1 else df, purpose)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to staged fixed-width join keys of up to ``BROADCAST_KEYS`` rows."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def with_exclusive_prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    group_keys: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add a column for each of ``values`` with its sum over the preceding rows in the group.

    Rows are range-partitioned by group and sort order, so a large group can span multiple tasks.
    Each row's result is its prefix sum within its partition plus the totals of earlier partitions.
    """
    partitioned_df = df.repartitionByRange(*group_keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    staged_df = stage(partitioned_df, "ranges").withColumn(
        "_cell", F.struct(*group_keys, "_range")
    )
    partition_window = Window.partitionBy(
        *(f"_cell.{key}" for key in group_keys)
    ).orderBy("_cell._range")
    row_window = Window.partitionBy("_cell").orderBy(*order)

    def sum_preceding(value: Column, window) -> Column:
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    offsets = (
        staged_df.groupBy("_cell")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_cell",
            *(
                sum_preceding(F.col(name), partition_window).alias(name)
                for name in values
            ),
        )
    )
    return staged_df.join(offsets, "_cell").select(
        *df.columns,
        *(
            (F.col(name) + sum_preceding(value, row_window)).alias(name)
            for name, value in values.items()
        ),
    )
