"""Pair streaming card header and detail lines, handling late, duplicate and out-of-order data.

State holds the set of header and detail lines for each file and block, so the state per key is
bounded regardless of file length. Each micro-batch recomputes the pairs in the blocks it updates.
A header at the end of a block is paired using the stored block boundaries of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassebog.functions.card_lines import (
    LINE_TYPE,
    needs_detail_line,
    sentinel_line,
    purchase,
)
from kassebog.operators.cards import (
    group_lines_into_blocks,
    get_block_boundaries,
    extract_purchases,
    with_adjacent_lines,
)
from kassebog.session import materialize
from kassebog.sinks.store import Run, Table
from kassebog.streaming.runner import start_runs

PAIRED = Table(
    "paired",
    "file_name string, line_no bigint, day_month string, title string, amount string, "
    "origin string, currency string, foreign_amount string",
    key=("file_name", "line_no"),
)
_BLOCK_BOUNDARIES = Table(
    "outlines",
    f"file_name string, block bigint, first {LINE_TYPE}, last {LINE_TYPE}",
    key=("file_name", "block"),
)


def pair_lines(
    lines: DataFrame, output_dir: str, until_drained: bool = False
) -> StreamingQuery:
    """Start a query that maintains the ``paired`` table of all purchases seen so far.

    A header is written once it has an amount or is followed by any header or detail line. Later
    lines can update its row but never delete it, so upserts are sufficient.
    """

    def write_batch(batch: DataFrame, run: Run) -> None:
        blocks = materialize(batch)
        changed = run.add(_BLOCK_BOUNDARIES, get_block_boundaries(blocks, "file_name"))
        unchanged = (
            run.store.read(_BLOCK_BOUNDARIES)
            .join(changed.select("file_name").distinct(), "file_name", "left_semi")
            .join(changed, list(_BLOCK_BOUNDARIES.key), "left_anti")
        )
        purchase_col = F.explode(extract_purchases("lines", sentinel_line()))
        block_purchases = blocks.select("file_name", purchase_col.alias("bought"))
        boundary_purchases = (
            with_adjacent_lines(changed.unionByName(unchanged), "file_name")
            .filter(needs_detail_line(F.col("last")) & F.col("after").isNotNull())
            .select(
                "file_name", purchase(F.col("last"), F.col("after")).alias("bought")
            )
        )
        run.add(
            PAIRED,
            block_purchases.union(boundary_purchases).select("file_name", "bought.*"),
        )

    updated_blocks = group_lines_into_blocks(lines, pairing_only=True)
    return start_runs(updated_blocks, output_dir, write_batch, until_drained, "update")
