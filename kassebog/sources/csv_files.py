"""Read semicolon-delimited statements and labelled expenses using each file's own CSV header."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.functions import semicolon_csv as csv
from kassebog.functions.evaluation import let
from kassebog.functions.file_names import ACCOUNT_SUFFIX
from kassebog.functions.text import decode_utf8, decode_windows_1252, null_to_empty
from kassebog.operators import skew
from kassebog.session import stage_as_parquet
from kassebog.sources.deliveries import (
    process_whole_and_split_files,
    summarize_file_outcomes,
    with_file_offsets_and_stats,
    is_ok,
    decode_blocks,
    with_status,
)


@dataclass(frozen=True)
class CsvFormat:
    """A CSV format: file suffix, decoder and mappings from column names to headers."""

    suffix: str
    decode: Callable[[Column], Column]
    required: dict[str, str]
    optional: dict[str, str]

    @property
    def headers(self) -> dict[str, str]:
        return self.required | self.optional


# CSV formats for account statements and labelled expense files.
STATEMENT_FORMAT = CsvFormat(
    suffix=ACCOUNT_SUFFIX,
    decode=decode_utf8,
    required={"booking_date": "Booking date", "amount": "Amount", "title": "Title"},
    optional={
        "person": "Person",
        "entry_type": "Type",
        "sender": "Sender",
        "recipient": "Recipient",
        "balance": "Balance",
        "currency": "Currency",
    },
)
LABEL_FORMAT = CsvFormat(
    suffix="",
    decode=decode_windows_1252,
    required={
        "notes": "Notes",
        "person": "Person",
        "amount": "Amount",
        "month_text": "Month",
        "year_text": "Year",
        "category": "Category",
    },
    optional={},
)


def read_csv_blocks(
    deliveries: DataFrame,
    csv_format: CsvFormat,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
    flag_cols: Sequence[str] = (),
    extra_failure_reasons: Sequence[Column] = (),
) -> DataFrame:
    """Read and validate CSV files as blocks of ``records``, each with its file's ``header``.

    A file with the expected suffix fails with the first applicable reason: 'unreadable',
    'encoding', 'malformed' (an unclosed quote or too many fields), 'columns' (a missing required
    header) or one of ``extra_failure_reasons``. ``preprocess`` may add or drop columns before the
    blocks are staged. Each boolean column in ``flag_cols`` is then aggregated per file, so it is
    true if it is true for any block.
    """
    missing_headers = F.array_except(
        F.lit(list(csv_format.required.values())), "header"
    )
    format_error = F.when(F.col("malformed"), "malformed").when(
        F.size(missing_headers) > 0, "columns"
    )
    failure_reason = F.coalesce("undecoded", format_error, *extra_failure_reasons)

    def validate_blocks(blocks: DataFrame, whole: bool) -> DataFrame:
        file_level_cols = ["undecoded", "malformed", *flag_cols]
        enriched = with_file_offsets_and_stats(
            blocks, whole, "n_records", "rows_before", file_level_cols
        )
        return with_status(enriched, csv_format.suffix, failure_reason).drop(
            "undecoded", "malformed"
        )

    parsed = _parse_chunks(
        decode_blocks(deliveries, csv_format.decode, _split_with_header)
    )
    return process_whole_and_split_files(
        stage_as_parquet(preprocess(parsed) if preprocess else parsed, "blocks"),
        validate_blocks,
    )


def explode_csv_records(blocks: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Explode valid files into one row of string columns per record, with a 1-based ``row_no``.

    ``header`` and ``cells`` retain all source columns for rules that reference additional ones.
    """
    positions = {
        column: csv.find_column_position("header", name)
        for column, name in csv_format.headers.items()
    }
    records = F.posexplode(F.when(is_ok(), F.col("records"))).alias("index", "cells")
    return (
        blocks.withColumns(positions)
        .select("*", records)
        .withColumns({column: csv.cell("cells", F.col(column)) for column in positions})
        .withColumn("row_no", F.col("rows_before") + F.col("index") + 1)
        .drop("records", "block", "rows_before", "index", "status", "reason")
    )


def summarize_csv_files(blocks: DataFrame) -> DataFrame:
    """Return one status row per file, with a record count for valid files."""
    return summarize_file_outcomes(blocks, n_records=F.col("n_records"))


def extract_label_records(blocks: DataFrame) -> DataFrame:
    """Return ``file_id``, ``row_no`` and the six fields of each record in valid label files."""
    return explode_csv_records(blocks, LABEL_FORMAT).select(
        "file_id", "row_no", *LABEL_FORMAT.headers
    )


def cells_by_header(name: str) -> Column:
    """Return an array of a block's values for the column with the given header."""

    def get_cells_at(position: Column) -> Column:
        return F.transform("records", lambda cells: csv.cell(cells, position))

    return let(csv.find_column_position("header", name), get_cells_at)


def _split_with_header(text: Column) -> Column:
    """Split CSV text at record boundaries into chunks that each start with the header."""

    def build_chunks(header: Column) -> Column:
        chunks = csv.chunk_records(text, skew.BLOCK_ROWS)
        return F.transform(
            chunks,
            lambda chunk, i: F.when(i > 0, F.concat(header, chunk)).otherwise(chunk),
        )

    return let(F.concat(csv.first_record(text), F.lit(csv.LINE_END)), build_chunks)


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    parsed_cols = {
        "header": csv.fields(null_to_empty(F.get("raw", 0))),
        "records": F.transform(F.slice("raw", 2, F.size("raw")), csv.fields),
    }
    has_extra_fields = F.exists(
        "records", lambda cells: F.size(cells) > F.size("header")
    )
    has_unclosed_quote = csv.has_unclosed_quote(
        null_to_empty(F.try_element_at("raw", F.lit(-1)))
    )
    return (
        chunks.withColumn("raw", csv.split_records("text"))
        .withColumns(parsed_cols)
        .withColumns(
            {
                "malformed": has_extra_fields | has_unclosed_quote,
                "n_records": F.size("records"),
            }
        )
        .drop("text", "raw")
    )
