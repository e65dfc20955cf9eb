"""Resample sources to target weights using systematic sampling.

A source's target word count gives each of its documents the same expected number of copies. The
cumulative sum of these, shifted by a random offset, assigns each document an interval, and the
document is emitted once per integer in that interval. Documents are sorted by size, so a source
deviates from its target by at most the size of its largest document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.errors import SettingsError
from kassebog.llm.staging import (
    broadcast_if_small,
    stage,
    stage_small_table,
    with_exclusive_prefix_sums,
)
from kassebog.llm.words import WORD_PATTERN
from kassebog.session import create_local_df

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Decimal sums are order-independent, so the sample does not depend on the partitioning.
_DECIMAL_TYPE = "decimal(22, 12)"
_OFFSET_STEPS = 10**9
_PACK_BITS = 63


def round_robin_weights(*cycle: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sums(
            sources, [F.asc_nulls_last("source")], rank=F.lit(1)
        )
        weights = F.array(*(F.lit(float(weight)) for weight in cycle))
        return ranked.withColumn(
            "weight", weights[(F.col("rank") % len(cycle)).cast("int")]
        )

    return add_weights


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = create_local_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        return sources.join(weight_lookup, "source", "left").fillna(
            float(default), ["weight"]
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (word count), ``source_size``,
    the source's ``target``, ``copies`` and ``taken`` (size times copies). A fraction ``share`` of
    the total word count is allocated to sources by weight. Each target is capped at ``max_copies``
    times the source's size, and the excess is redistributed to the other sources by weight.

    A null source is treated as a separate source. Null and blank texts have size 0 and are never
    sampled, nor are sources without a positive weight. Each row is a separate document regardless
    of its id; a seeded hash breaks ties in size. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    doc_sizes = stage(docs.select("doc_id", *_sampling_columns(seed)), "sizes")
    return _sample(doc_sizes, weight_fn, share, max_copies, seed).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def resample_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, preserving all columns.

    The copy counts of adjacent rows are bit-packed into one long so they can be broadcast. With up
    to three copies, no text is shuffled below about 32 million rows; above, each is shuffled once.
    """
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.struct("*").alias("row"),
        *_sampling_columns(seed),
    )
    numbered = stage(numbered, "numbered-documents")
    sampled = _sample(numbered.drop("row"), weight_fn, share, max_copies, seed).filter(
        "copies > 0"
    )
    bit_width = math.ceil(max_copies).bit_length()
    rows_per_pack = _PACK_BITS // bit_width
    pack_id = F.expr(f"row_no div {rows_per_pack}")
    shift = f"int(row_no % {rows_per_pack}) * {bit_width}"
    packed = F.expr(f"bit_or(shiftleft(copies, {shift}))").alias("packed")
    packed_counts = stage_small_table(
        sampled.groupBy(pack_id.alias("pack")).agg(packed), "copies"
    )
    copies = F.expr(f"shiftright(packed, {shift}) & {(1 << bit_width) - 1}")
    return (
        numbered.withColumn("pack", pack_id)
        .join(broadcast_if_small(packed_counts), "pack")
        .select("row", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
        .select("row.*")
    )


def _sampling_columns(seed: int) -> list[Column]:
    return [
        F.col("source").cast("string").alias("source"),
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    ]


def _with_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, capped at capacity.

    Sources are sorted by capacity-to-weight ratio. Assuming each prefix is at capacity gives a
    candidate scale factor for the remaining sources. The true factor is the largest candidate, so
    the excess is redistributed without iterating (water-filling).
    """
    weight = F.greatest(F.zeroifnull("weight"), F.lit(0.0))
    capacity = (F.col("source_size") * max_copies).cast("double")
    totals = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    total_words, total_weight = (total or 0 for total in totals)
    prefix_sums = with_exclusive_prefix_sums(
        sources.filter(weight > 0),
        [capacity / weight, "source"],
        filled=capacity,
        used=weight,
    )
    candidate_scale = F.try_divide(
        share * total_words - F.col("filled"), total_weight - F.col("used")
    )
    scale = prefix_sums.agg(F.max(candidate_scale)).first()[0] or 0.0
    target = F.least(capacity, scale * weight)
    return sources.select("source", "source_size", target.alias("target"))


def _sample(
    doc_sizes: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise SettingsError("a mix needs a share of at least 0 and at least one copy")
    sources = stage_small_table(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = _with_source_targets(
        stage_small_table(weight_fn(sources), "weights"), share, max_copies
    )
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    sampling_rates = doc_sizes.join(
        targets.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        expected_copies.cast(_DECIMAL_TYPE).alias("expected"),
    )
    prefix_sums = with_exclusive_prefix_sums(
        sampling_rates, ["size", "lot"], ["source"], before=F.col("expected")
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    start = F.col("before") + offset.cast(_DECIMAL_TYPE)
    copies = F.floor(start + F.col("expected")) - F.floor(start)
    return prefix_sums.withColumn("copies", copies.cast("bigint"))
