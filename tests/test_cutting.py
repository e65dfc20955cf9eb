"""Test that chunked reads match whole-file reads regardless of the split offsets."""

import codecs
import datetime
import itertools
import random

import pyarrow as pa
import pytest

from kassebog.sources import deliveries
from kassebog.sources.csv_files import (
    STATEMENT_FORMAT,
    read_csv_blocks,
    summarize_csv_files,
    explode_csv_records,
)
from kassebog.sources.cutting import between_lines, between_records
from kassebog.sources.inbox import write_to_inbox, list_inbox, read_listed_files
from kassebog.sources.tables import DELIVERY_SCHEMA
from tests import by_hand
from tests.helpers import assert_same_rows, create_df

HEADER = b'"Title";Amount;Booking date\r'


def split_content(splitter, content, chunk_bytes):
    offsets, prefix = splitter(pa.BufferReader(content), chunk_bytes)
    return prefix, [content[start:stop] for start, stop in itertools.pairwise(offsets)]


@pytest.mark.parametrize("piece_bytes", range(1, 12))
def test_does_not_split_quoted_fields_or_multibyte_characters(piece_bytes):
    records = [
        '"two\r\nlines, ""æ""\n";1\n',
        'an " inch;😀\n',
        '"a"b"c;2\n',
        '"";"\n"\n',
    ] * 3
    content = codecs.BOM_UTF8 + b"\n \n" + HEADER + "".join(records).encode()
    prefix, chunks = split_content(between_records, content, piece_bytes)
    assert (
        prefix == codecs.BOM_UTF8 + HEADER and HEADER in chunks[0] and len(chunks) > 8
    )
    offsets_from_end = itertools.accumulate(
        len(record.encode()) for record in reversed(records)
    )
    assert set(itertools.accumulate(map(len, chunks[:0:-1]))) <= set(offsets_from_end)
    assert b"".join(chunks) == content


@pytest.mark.parametrize("piece_bytes", range(1, 8))
def test_does_not_split_inside_line_endings(piece_bytes):
    content = "æ\r\n\r\n😀\rb\n\nc\r\n".encode() * 3
    _, chunks = split_content(between_lines, content, piece_bytes)
    assert len(chunks) > 5
    assert [
        line for chunk in chunks for line in chunk.splitlines()
    ] == content.splitlines()


def test_unterminated_quote_does_not_create_oversized_chunk():
    _, chunks = split_content(
        between_records, HEADER + b'"open\n' + b"more;1\n" * 1000, 50
    )
    assert max(map(len, chunks)) < 100


def test_chunked_read_matches_whole_file_read_on_fuzzed_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 10)
    rng = random.Random(6)
    # Synthetic files: a valid header followed by random tokens, some with an invalid UTF-8 byte.
    tokens = [character.encode() for character in 'aø😀"";\n\n\r '] + [
        codecs.BOM_UTF8,
        b"\r\n",
    ]
    files = [
        {
            "file_id": file_id,
            "file_name": "a.csv",
            "arrived_at": datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC),
            "content": HEADER
            + b"".join(rng.choices(tokens, k=30))
            + b"\xff" * (file_id < 9),
        }
        for file_id in range(600)
    ]
    write_to_inbox(create_df(spark, files, DELIVERY_SCHEMA), str(tmp_path))
    inbox_files = read_listed_files(
        list_inbox(spark, str(tmp_path)), str(tmp_path), between_records
    )
    blocks = read_csv_blocks(inbox_files, STATEMENT_FORMAT)
    expected = list(map(by_hand.statement, files))

    assert blocks.count() > 4 * len(files)
    records = explode_csv_records(blocks, STATEMENT_FORMAT).select(
        "file_id", "row_no", *STATEMENT_FORMAT.headers
    )
    assert_same_rows(
        records, [record for file in expected for record in file["records"]]
    )
    failed_files = (
        summarize_csv_files(blocks)
        .filter("status = 'failed'")
        .select("file_id", "reason")
    )
    assert_same_rows(
        failed_files, [f for f in expected if f["reason"] in ("malformed", "encoding")]
    )
