"""Readers for delivered card statements, which are semi-structured UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.functions.card_lines import parse_line
from kassebog.functions.file_names import CARD_SUFFIX
from kassebog.functions.text import decode_utf8, strip
from kassebog.operators import skew
from kassebog.operators.cards import with_purchases, with_problems
from kassebog.session import stage_as_parquet
from kassebog.sources.deliveries import (
    DELIVERY,
    process_whole_and_split_files,
    summarize_file_outcomes,
    with_file_offsets_and_stats,
    is_ok,
    decode_blocks,
    with_status,
)

_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n|[\r\n])?+"


def read_text_blocks(deliveries: DataFrame) -> DataFrame:
    """Read and validate card statements as blocks of raw ``lines`` with a ``lines_before`` offset.

    A '.txt' file fails only with reason 'unreadable' or 'encoding' (invalid UTF-8). Every file has
    at least one block; blocks of failed, ignored and empty files have no lines.
    """
    return process_whole_and_split_files(_stage_lines(deliveries), _validate_blocks)


def explode_text_lines(blocks: DataFrame) -> DataFrame:
    """Explode text blocks into one row per non-blank line, with its ``line_no``."""
    lines = blocks.select("*", F.posexplode_outer("lines").alias("index", "line_text"))
    return lines.filter(strip("line_text") != "").select(
        *DELIVERY,
        (F.col("lines_before") + F.col("index") + 1).alias("line_no"),
        "line_text",
    )


def read_card_blocks(deliveries: DataFrame, run_year: int) -> DataFrame:
    """Read card statements as in ``read_text_blocks`` and extract their purchases and problems."""

    def parse_indexed_line(text: Column, index: Column) -> Column:
        return parse_line(F.col("lines_before") + index + 1, text)

    def parse_blocks(staged: DataFrame, whole: bool) -> DataFrame:
        blocks = _validate_blocks(staged, whole).withColumn(
            "lines", F.transform("lines", parse_indexed_line)
        )
        return with_problems(
            with_purchases(blocks.drop("lines_before"), "file_id", run_year, whole)
        )

    return process_whole_and_split_files(_stage_lines(deliveries), parse_blocks)


def summarize_card_files(blocks: DataFrame) -> DataFrame:
    """Return one status row per card statement, with entry and problem counts for valid files."""
    return summarize_file_outcomes(
        blocks, n_entries=F.size("purchases"), n_problems=F.size("problems")
    )


def _stage_lines(deliveries: DataFrame) -> DataFrame:
    def chunk_lines(text: Column) -> Column:
        return F.regexp_extract_all(
            text, F.lit(f"(?:{_LINE}){{1,{skew.BLOCK_ROWS}}}+"), 0
        )

    chunks = decode_blocks(deliveries, decode_utf8, chunk_lines)
    blocks = chunks.withColumn("lines", F.regexp_extract_all("text", F.lit(_LINE), 1))
    return stage_as_parquet(
        blocks.withColumn("n_lines", F.size("lines")).drop("text"), "blocks"
    )


def _validate_blocks(blocks: DataFrame, whole: bool) -> DataFrame:
    enriched = with_file_offsets_and_stats(
        blocks, whole, "n_lines", "lines_before", ["undecoded"]
    )
    validated = with_status(enriched, CARD_SUFFIX, F.col("undecoded")).drop(
        "undecoded", "n_lines"
    )
    return validated.withColumn(
        "lines", F.when(is_ok(), F.col("lines")).otherwise(F.array())
    )
