"""Semicolon-delimited CSV exports: per-statement ledgers and converted card statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions import semicolon_csv as csv
from kassebog.functions.evaluation import let
from kassebog.functions.file_names import entry_file_name, holder
from kassebog.functions.text import BYTE_ORDER_MARK, decode_utf8
from kassebog.operators.cards import booking_date
from kassebog.operators.skew import block_index
from kassebog.sinks.files import write_files
from kassebog.sinks.store import Run, Store, Table
from kassebog.sources.deliveries import DELIVERY, is_ok
from kassebog.sources.inbox import read_listed_files

# Headers for exported ledgers and converted card statements, in column order.
LEDGER_HEADERS = {
    "year": "Year",
    "month": "Month",
    "amount_dkk": "Amount DKK",
    "category": "Category",
    "person": "Person",
    "entry_type": "Type",
    "notes": "Notes",
}
ENTRY_FILE_HEADERS = ("Booking date", "Title", "Amount")

SHEETS = Table(
    "sheets",
    "file_name string, kind string, path string, n_bytes bigint, n_rows bigint, rows_before bigint",
)


def write_sheets(ledger: DataFrame, run: Run) -> DataFrame:
    """Return ``SHEETS`` rows that, when evaluated, write one CSV output per kind and statement.

    Records are sorted by ``row_no``. Each output is a folder with one part file per block of rows,
    small enough for a single task and for a spreadsheet. ``rows_before`` is a file's row offset
    within its output. Files are UTF-8 with a byte order mark (BOM), so that spreadsheets display
    Danish characters correctly.
    """
    output_keys = [
        name for name in ("file_id", "file_name", "kind") if name in ledger.columns
    ]
    line = csv.format_record(map(F.col, LEDGER_HEADERS))
    header = BYTE_ORDER_MARK + csv.format_header(LEDGER_HEADERS.values())
    # The hash distinguishes outputs; the holder and statement name are included for readability.
    path = F.format_string(
        f"csv/{run.run_id}/holder-%s/%s-%s-%016x/part-%06d.csv",
        _sanitize_name(holder("file_name")),
        "kind",
        _sanitize_name(F.col("file_name")),
        F.xxhash64(*output_keys),
        "block",
    )
    # Format lines in a projection, which uses codegen; collect_list arguments are interpreted.
    files = (
        ledger.select(*output_keys, "row_no", line.alias("line"))
        .groupBy(*output_keys, block_index("row_no").alias("block"))
        .agg(
            _aggregate_file_content(header, "row_no", "line").alias("content"),
            F.count("*").alias("n_rows"),
        )
        .withColumns({"path": path, "n_bytes": F.length("content").cast("bigint")})
    )
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy(*output_keys).orderBy("block")
    )
    return write_files(files, run.store.root).withColumn(
        "rows_before", cumulative_rows - F.col("n_rows")
    )


def export_ledger(ledger: DataFrame, store: Store) -> DataFrame:
    """Replace the store's export with this ledger and return file and row counts per output."""
    with store.run("export") as run:
        sheets = run.replace(SHEETS, write_sheets(ledger, run))
    folder = F.regexp_replace("path", "/[^/]*$", "").alias("folder")
    return sheets.groupBy("file_name", "kind", folder).agg(
        F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows")
    )


def read_sheets(store: Store) -> DataFrame:
    """Read the exported records, numbered by ``record_no`` within each output."""
    files = read_listed_files(store.read(SHEETS), store.root, strict=True)
    records = F.posexplode(csv.split_records(decode_utf8(F.col("content")))).alias(
        "index", "record"
    )
    return (
        files.select("file_name", "kind", "rows_before", records)
        .filter(F.col("index") > 0)
        .withColumn("cells", csv.fields(F.col("record")))
        .select(
            "file_name",
            "kind",
            (F.col("rows_before") + F.col("index")).alias("record_no"),
            *(F.col("cells")[i].alias(name) for i, name in enumerate(LEDGER_HEADERS)),
        )
    )


def build_entry_files(card_blocks: DataFrame) -> DataFrame:
    """Convert each valid card statement to a delivery that the account job can read.

    The account job infers the date format per file, so each statement must remain a single file.
    Unsplit statements need no shuffle. The blocks of a split statement are shuffled into one
    partition and sorted, forming consecutive chunks of its file.
    """

    def format_purchase(purchase: Column) -> Column:
        return let(
            booking_date(purchase["day_month"]),
            lambda date: csv.format_record(
                (date, purchase["title"], purchase["amount"])
            ),
        )

    header = F.when(
        F.col("block") == 0, csv.format_header(ENTRY_FILE_HEADERS)
    ).otherwise("")
    content = F.concat(
        header, F.array_join(F.transform("purchases", format_purchase), "")
    ).cast("binary")
    chunks = (
        card_blocks.filter(is_ok())
        .select(*DELIVERY, "is_cut", "block", content.alias("content"))
        .withColumn("file_name", entry_file_name(F.col("file_name")))
    )
    split_file_chunks = (
        chunks.filter("is_cut")
        .repartition("file_id")
        .sortWithinPartitions("file_id", "block")
    )
    return chunks.filter("NOT is_cut").union(split_file_chunks)


def _sanitize_name(name: Column) -> Column:
    return F.regexp_replace(F.left(name, F.lit(48)), r"[^\p{L}\p{N}-]+", "_")


def _aggregate_file_content(header: str, order_col: str, text_col: str) -> Column:
    """Aggregate a group into bytes: the header, then ``text_col`` sorted by ``order_col``."""
    sorted_lines = F.sort_array(F.collect_list(F.struct(order_col, text_col)))
    return F.concat(F.lit(header), F.array_join(sorted_lines[text_col], "")).cast(
        "binary"
    )
