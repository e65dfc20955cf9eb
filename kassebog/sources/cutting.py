"""Find split boundaries in large files, so that each split can be parsed as a standalone file.

A splitter scans a file in chunks and returns byte offsets rather than data. Any number of tasks
can then read the splits directly from the file.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyarrow import NativeFile

from kassebog.functions.semicolon_csv import CLOSED_FIELD, QUOTED_CONTENT

_RECORD = rf"{CLOSED_FIELD}(?:;{CLOSED_FIELD})*+[\r\n]"
_WHOLE_RECORDS = re.compile(rf"(?:{_RECORD})*+".encode())
_WHOLE_FIELDS = re.compile(rf"(?:{CLOSED_FIELD};)*+".encode())
_FIRST_RECORD = re.compile(rf"(?:[ \t]*+[\r\n])*+({_RECORD})?".encode())
# A field truncated by a chunk boundary: inside quotes, just after a quote, or elsewhere.
_UNFINISHED_FIELD = re.compile(rf'(?s)("){QUOTED_CONTENT}("?)\Z|(.)'.encode())


class FileSplits(NamedTuple):
    """Split byte offsets (``positions``) and the prefix (``lead``) for all but the first split."""

    positions: list[int]
    lead: bytes


Splitter = Callable[[NativeFile, int], FileSplits]


def between_lines(file: NativeFile, piece_bytes: int) -> FileSplits:
    """Split UTF-8 text at line boundaries. The BOM prefix preserves any BOM that starts a line."""
    return FileSplits(
        sorted({0, *_find_line_ends(file, 0, piece_bytes), file.size()}),
        codecs.BOM_UTF8,
    )


def between_records(file: NativeFile, piece_bytes: int) -> FileSplits:
    """Split semicolon-delimited CSV after unquoted line endings, using the header as the prefix.

    A file with an unclosed quote is malformed and falls back to splitting at line boundaries. An
    empty final split, prefixed with an opening quote, exposes the error to the parser.
    """
    bom = (
        codecs.BOM_UTF8
        if file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
        else b""
    )
    boundaries, state_prefix = [len(bom)], b""
    for start, chunk in _read_chunks(file, len(bom), piece_bytes):
        # Prepend up to two bytes to restore the parser state from the end of the previous chunk.
        text = state_prefix + chunk
        end = _WHOLE_RECORDS.match(text).end()
        if end:
            boundaries.append(start + end - len(state_prefix))
        field = _UNFINISHED_FIELD.match(text, _WHOLE_FIELDS.match(text, end).end())
        state_prefix = b"" if not field else b"x" if field[3] else field[1] + field[2]
    if state_prefix == b'"':
        return FileSplits(
            [*between_lines(file, piece_bytes).positions, file.size()], state_prefix
        )
    for end_index, (start, end) in enumerate(itertools.pairwise(boundaries), 1):
        if header := _FIRST_RECORD.match(file.read_at(end - start, start))[1]:
            return FileSplits(
                sorted({0, *boundaries[end_index:], file.size()}), bom + header
            )
    return FileSplits([0, file.size()], b"")


def _read_chunks(
    file: NativeFile, offset: int, size: int
) -> Iterator[tuple[int, bytes]]:
    return (
        (start, file.read_at(size, start)) for start in range(offset, file.size(), size)
    )


def _find_line_ends(file: NativeFile, offset: int, piece_bytes: int) -> Iterator[int]:
    """Yield the offset after the last line ending in each chunk.

    A CR at the end of a chunk is ignored because it may be the first half of a CRLF.
    """
    for start, chunk in _read_chunks(file, offset, piece_bytes):
        last_newline = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1))
        if last_newline >= 0:
            yield start + last_newline + 1
