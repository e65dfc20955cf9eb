"""Skew-tolerant joins and row numbering for data dominated by one file, person or word."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.evaluation import array_literal
from kassebog.session import materialize, materialize_and_sum

# Large files are processed in blocks of this many consecutive positions.
BLOCK_ROWS = 8192
# A key with more rows than this is hot, and is spread over several tasks.
HOT_ROWS = 100_000
# Maximum number of hot keys to track. Any key beyond the limit has under a millionth of the rows.
HOT_KEYS = 1 << 20
# Maximum size of a broadcast table.
BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 64
_PARTITION_BITS = 33


def block_index(position: Column | str) -> Column:
    """Return the block index of a row or line number. Blocks preserve position order."""
    return F.call_function("div", position, F.lit(BLOCK_ROWS))


@dataclass(frozen=True)
class SkewJoinLookup:
    """A lookup table for skewed joins, with a unique join key ``on`` and an estimated size."""

    table: DataFrame
    on: str
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, on: str) -> SkewJoinLookup:
        """Materialise a table of string and numeric columns and estimate its size."""
        string_sizes = (
            F.octet_length(name) for name, dtype in table.dtypes if dtype == "string"
        )
        row_bytes = sum(map(F.zeroifnull, string_sizes), F.lit(_ROW_OVERHEAD_BYTES))
        materialized, n_bytes = materialize_and_sum(table, row_bytes)
        return cls(materialized, on, n_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def join(
        self,
        df: DataFrame,
        salt_by: Sequence[str],
        how: str = "left",
        only: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to the table, with a broadcast join if it is small or else a salted join.

        Hot keys are salted by hashing the ``salt_by`` columns. In a left join, ``only`` selects the
        rows that need the lookup; the others may bypass the shuffle and get nulls.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        if only is not None:
            joined = self.join(df.filter(only), salt_by)
            return joined.unionByName(df.filter(~only), allowMissingColumns=True)
        hot_keys, _ = _find_hot_keys(df, self.on)
        n_salts = F.coalesce("_parts", F.lit(1))
        salted = _with_salt_counts(df, hot_keys, self.on).select(
            *df.columns, F.pmod(F.xxhash64(*salt_by), n_salts).alias("_salt")
        )
        replicated_lookup = _with_salt_counts(self.table, hot_keys, self.on).select(
            *self.table.columns,
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt"),
        )
        return salted.join(
            replicated_lookup.hint("merge"), [self.on, "_salt"], how
        ).drop("_salt")


def split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot and hot rows by ``key``. The latter is None if no key is hot."""
    hot_keys, n_hot = _find_hot_keys(df, key)
    if not n_hot:
        return df, None
    flagged = _with_salt_counts(df, hot_keys, key)
    is_hot = F.col("_parts").isNotNull()
    return flagged.filter(~is_hot).select(*df.columns), flagged.filter(is_hot).select(
        *df.columns
    )


def _find_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the hot key hashes with their salt counts (``_parts``), and the number of hot keys."""
    counts = df.groupBy(F.xxhash64(key).alias("_hot_hash")).count()
    hot_keys, n_hot = materialize_and_sum(
        counts.filter(F.col("count") > HOT_ROWS), F.lit(1)
    )
    if n_hot > HOT_KEYS:
        hot_keys = materialize(hot_keys.orderBy(F.desc("count")).limit(HOT_KEYS))
    return (
        hot_keys.select("_hot_hash", F.ceil(F.col("count") / HOT_ROWS).alias("_parts")),
        n_hot,
    )


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    return df.join(F.broadcast(hot_keys), F.xxhash64(key) == F.col("_hot_hash"), "left")


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], position: str, name: str
) -> DataFrame:
    """Number each group's rows from 1 by their unique ``position``, partitioning by block."""
    block_rows = df.withColumns(
        {"_group": F.struct(*group_cols), "_block": block_index(position)}
    )
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_block"))
    offsets = (
        block_rows.groupBy("_group", "_block")
        .count()
        .select("_group", "_block", (running_count - F.col("count")).alias("_offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_group", "_block").orderBy(position)
    )
    return (
        block_rows.join(offsets, ["_group", "_block"])
        .withColumn(name, block_row_number + F.col("_offset"))
        .drop("_group", "_block", "_offset")
    )


def with_lag(
    df: DataFrame, group_col: str, position: str, value: str, name: str
) -> DataFrame:
    """Add the previous row's ``value`` in each group by ``position``, partitioning by block."""
    block_rows = df.withColumn("_block", block_index(position))
    last_value = F.max_by(value, position)
    previous_block_values = block_rows.groupBy(group_col, "_block").agg(
        F.lag(last_value)
        .over(Window.partitionBy(group_col).orderBy("_block"))
        .alias("_carried")
    )
    block_window = Window.partitionBy(group_col, "_block").orderBy(position)
    previous_value = F.when(
        F.row_number().over(block_window) > 1, F.lag(value).over(block_window)
    )
    return (
        block_rows.join(previous_block_values, [group_col, "_block"])
        .withColumn(name, previous_value.otherwise(F.col("_carried")))
        .drop("_block", "_carried")
    )


def with_global_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number all rows from 0 in a total ``order``, without shuffling them to a single partition.

    The rows are range-partitioned and materialised, which fixes each row's partition and its
    index within it. Adding a per-partition offset then gives the global index.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_partition", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id() % (1 << _PARTITION_BITS))
    )
    partition_sizes = dict(partitioned.groupBy("_partition").count().collect())
    preceding_sizes = (
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    )
    offsets = array_literal(
        list(itertools.accumulate(preceding_sizes, initial=0)), "array<bigint>"
    )
    row_index = offsets[F.col("_partition")] + F.col("_place")
    return partitioned.withColumn(name, row_index).drop("_partition", "_place")
