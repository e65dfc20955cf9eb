"""Partition the feature space into cells using a random forest's split thresholds.

Most splits occur only in branches for particular words, persons, amounts or dates, and are
unreachable for other feature vectors. Two vectors in the same cell exceed the same thresholds
among the splits they can reach. They end in the same leaf of every tree, so the forest only needs
to score one representative per cell.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.evaluation import codegen_barrier, array_literal, let
from kassebog.learning.examples import NUMERIC_INPUTS

# Input partitions per salt value, so a skewed cell is spread over more tasks as the input grows.
PARTITIONS_PER_POOL = 16

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict:")
# The hash only speeds up sorting; the cell itself determines which rows are equivalent.
_GROUP_KEYS = ("_cell_hash", "_pool", "_cell")
# Usable bits in a positive long. Any further numeric thresholds are treated as always reachable.
_BITS_PER_MASK = 63
_PREDICATES_TYPE = (
    "array<struct<id: int, asked: bigint, above: bigint, cut: double, marks: bigint, "
    "others: array<struct<column: int, cut: double>>>>"
)


class Threshold(NamedTuple):
    """A split threshold on a feature column; never negative for person or word features."""

    column: int
    cut: float

    @property
    def is_numeric(self) -> bool:
        return self.column < len(NUMERIC_INPUTS)


class Branch(NamedTuple):
    """A node's decision path: thresholds to be ``above``, and numeric ones to be ``below``."""

    above: frozenset[Threshold] = frozenset()
    below: frozenset[Threshold] = frozenset()


def extract_thresholds(
    forest: RandomForestClassificationModel,
) -> dict[Threshold, set[Branch]]:
    """Map each split threshold to the branches that lead to it. Assumes continuous features."""
    nodes = _NODE_PATTERN.finditer(forest.toDebugString)
    branches_by_split = defaultdict(set)

    def visit(node: re.Match, branch: Branch) -> None:
        if node[1] is None:
            return
        split = Threshold(int(node[1]), float(node[2]))
        branches_by_split[split].add(branch)
        visit(
            next(nodes),
            (
                Branch(branch.above, branch.below | {split})
                if split.is_numeric
                else branch
            ),
        )
        visit(next(nodes), Branch(branch.above | {split}, branch.below))

    root_branch = Branch()
    for root in nodes:
        visit(root, root_branch)
    return {
        split: {root_branch} if root_branch in branches else branches
        for split, branches in branches_by_split.items()
    }


@dataclass(frozen=True)
class Cells:
    """Column expressions that assign a row to a cell.

    ``sides`` is a bitmask with one bit per numeric threshold. ``cell`` is the cell key, and reads
    that bitmask from the ``_sides`` column.
    """

    sides: Column
    cell: Column

    @classmethod
    def of(
        cls,
        forest: RandomForestClassificationModel,
        vector: Column,
        numeric_features: Sequence[Column],
    ) -> Cells:
        """Build the cell expressions for a ``vector`` that starts with ``numeric_features``."""
        thresholds = extract_thresholds(forest)
        numeric_splits = [split for split in thresholds if split.is_numeric]
        above_flags = [
            numeric_features[split.column] > split.cut for split in numeric_splits
        ]
        split_bits = {
            split: 1 << i for i, split in enumerate(numeric_splits[:_BITS_PER_MASK])
        }
        above_mask = sum(
            (
                is_above.cast("bigint") * bit
                for is_above, bit in zip(above_flags, split_bits.values())
            ),
            F.lit(0),
        )

        unconditional_splits = {
            split
            for split in numeric_splits
            if split not in split_bits or Branch() in thresholds[split]
        }
        conditional_splits = {
            split: branches
            for split, branches in thresholds.items()
            if split not in unconditional_splits
        }
        cell = F.struct(
            F.col("_sides").bitwiseAND(
                sum(split_bits.get(split, 0) for split in unconditional_splits)
            ),
            *above_flags[_BITS_PER_MASK:],
            _match_predicates(
                vector,
                *_build_split_predicates(
                    conditional_splits, split_bits, forest.numFeatures
                ),
            ),
        )
        return cls(codegen_barrier(above_mask), cell)


def _build_split_predicates(
    thresholds: dict[Threshold, set[Branch]],
    split_bits: dict[Threshold, int],
    n_features: int,
) -> tuple[list[dict], list[list[dict]]]:
    """Build a predicate per node that holds if a vector reaches it and exceeds its threshold.

    Returns the numeric-only predicates, and the rest indexed by term (a person or word feature).

    Of the bits in the ``asked`` mask, exactly those in ``above`` must be set. Each predicate is
    indexed under its least frequent term, which keeps the lists for common words short. That term
    must exceed ``cut``, and the terms in ``others`` must exceed their own thresholds. Each list is
    bucketed by ``mark``, another term's feature index modulo the mask width, which lets a vector
    skip most buckets.
    """
    nodes = [
        (split, branch) for split, branches in thresholds.items() for branch in branches
    ]
    feature_counts = Counter(
        t.column for split, branch in nodes for t in (split, *branch.above)
    )

    numeric_predicates = []
    buckets_by_term = [defaultdict(list) for _ in range(n_features)]
    for node_id, (split, branch) in enumerate(nodes):
        exceeded = branch.above | {split}
        above_mask, below_mask = (
            sum(split_bits.get(t, 0) for t in splits)
            for splits in (exceeded, branch.below)
        )
        predicate = {
            "id": node_id,
            "asked": above_mask | below_mask,
            "above": above_mask,
        }
        terms = sorted(
            (t for t in exceeded if not t.is_numeric),
            key=lambda t: (feature_counts[t.column], t),
        )
        if terms:
            predicate |= {
                "cut": terms[0].cut,
                "others": [term._asdict() for term in terms[1:]],
            }
            buckets_by_term[terms[0].column][terms[-1].column % _BITS_PER_MASK].append(
                predicate
            )
        else:
            numeric_predicates.append(predicate)
    return numeric_predicates, [
        [{"mark": bit, "gates": predicates} for bit, predicates in buckets.items()]
        for buckets in buckets_by_term
    ]


def _match_predicates(
    vector: Column, numeric_predicates: list[dict], buckets_by_term: list[list[dict]]
) -> Column:
    """Return the ids of the predicates that a vector satisfies, in the order they are listed."""
    bucket_lookup = array_literal(
        buckets_by_term, f"array<array<struct<mark: int, gates: {_PREDICATES_TYPE}>>>"
    )

    def matches_numeric_splits(predicate: Column) -> Column:
        return F.col("_sides").bitwiseAND(predicate["asked"]) == predicate["above"]

    def set_term_bit(term_mask: Column, term: Column) -> Column:
        one = F.lit(1).cast("bigint")
        return term_mask.bitwiseOR(
            F.call_function("shiftleft", one, term["column"] % _BITS_PER_MASK)
        )

    def match_term(term: Column, terms: Column, term_mask: Column) -> Column:
        def exceeds_threshold(split: Column) -> Column:
            feature_index = split["column"]
            threshold = split["cut"]
            return F.exists(
                terms,
                lambda entry: (entry["column"] == feature_index)
                & (entry["value"] > threshold),
            )

        def is_satisfied(predicate: Column) -> Column:
            is_candidate = (term["value"] > predicate["cut"]) & matches_numeric_splits(
                predicate
            )
            return is_candidate & F.forall(predicate["others"], exceeds_threshold)

        def is_candidate_bucket(bucket: Column) -> Column:
            return F.bit_get(term_mask, bucket["mark"]).cast("boolean")

        buckets = F.filter(bucket_lookup[term["column"]], is_candidate_bucket)
        return F.filter(F.flatten(buckets["gates"]), is_satisfied)["id"]

    def match_all_terms(terms: Column) -> Column:
        mask_expr = F.aggregate(terms, F.lit(0).cast("bigint"), set_term_bit)
        return let(
            mask_expr,
            lambda term_mask: F.transform(
                terms, lambda t: match_term(t, terms, term_mask)
            ),
        )

    numeric_matches = F.filter(
        array_literal(numeric_predicates, _PREDICATES_TYPE), matches_numeric_splits
    )
    return F.concat(
        numeric_matches["id"], F.flatten(let(_extract_terms(vector), match_all_terms))
    )


def _extract_terms(vector: Column) -> Column:
    """Return (``column``, ``value``) for each stored person or word feature, in column order."""
    vector_struct = F.unwrap_udt(vector)
    indices = F.coalesce(
        vector_struct["indices"],
        F.sequence(F.lit(0), F.size(vector_struct["values"]) - 1),
    )

    def build_term(feature_index: Column, value: Column) -> Column:
        entry = F.struct(feature_index.alias("column"), value.alias("value"))
        return F.when(feature_index >= len(NUMERIC_INPUTS), entry)

    return F.array_compact(F.zip_with(indices, vector_struct["values"], build_term))


def with_cell_representatives(
    df: DataFrame, cells: Cells, condition: Column
) -> DataFrame:
    """Partition the rows matching ``condition`` by cell, and flag one representative per group.

    A streaming query cannot wait for the other rows of a cell, so each row represents itself.
    """
    if df.isStreaming:
        return df.withColumn("_leads", condition)
    partition_id = F.spark_partition_id()
    salt = F.call_function("div", partition_id, F.lit(PARTITIONS_PER_POOL))
    has_cell = F.col("_cell").isNotNull()
    cells_df = df.withColumn("_sides", cells.sides).withColumn(
        "_cell", F.when(condition, cells.cell)
    )
    keyed_df = cells_df.drop("_sides").withColumns(
        {
            "_cell_hash": F.xxhash64("_cell"),
            "_pool": F.when(has_cell, salt).otherwise(partition_id),
        }
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy("_pool")) == 1
    )
    return keyed_df.withColumn("_leads", has_cell & is_first)


def with_representative_value(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Evaluate ``value`` only for representatives, and propagate it to the rest of their group.

    Expects the output of ``with_cell_representatives``.
    """
    result_df = df.withColumn(output_col, F.when(F.col("_leads"), value))
    if not df.isStreaming:
        group_value = F.first(output_col, ignorenulls=True).over(
            Window.partitionBy(*_GROUP_KEYS)
        )
        result_df = result_df.withColumn(output_col, group_value)
    return result_df.drop(*_GROUP_KEYS, "_leads")
