"""Parse and format semicolon-delimited CSV stored in a string column.

Spark's CSV reader applies one header to all files, and cannot distinguish an overlong record or an
unclosed quote from a short record. Statements need both handled per file, so they are parsed with
regular expressions. All quantifiers are possessive, which keeps matching linear in the text length.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.text import null_to_empty

SEPARATOR = ";"
LINE_END = "\r\n"

QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED = r"[^;\r\n]*+"
_FIELD = rf'(?:"{QUOTED_CONTENT}"?+)?+{_UNQUOTED}'
CLOSED_FIELD = rf'(?:"{QUOTED_CONTENT}"|(?!")){_UNQUOTED}'
_FIELD_PARTS = rf'(?!\z)(?:"({QUOTED_CONTENT})"?+)?+({_UNQUOTED});?+'
_RECORD = rf"(?![ \t]*+(?:[\r\n]|\z)){_FIELD}(?:;{_FIELD})*+"


def split_records(text: Column | str) -> Column:
    """Split text into raw records, dropping line terminators and blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column | str) -> Column:
    """Return the first raw record in the text, or '' if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def chunk_records(text: Column | str, chunk_size: int) -> Column:
    """Split text into chunks of ``chunk_size`` whole records; the last chunk may be smaller."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_RECORD}(?:[ \t]*+[\r\n])*+){{1,{chunk_size}}}+"), 0
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a raw record contains an unterminated quoted field."""
    return ~record.rlike(rf"^{CLOSED_FIELD}(?:;{CLOSED_FIELD})*+\z")


def fields(record: Column) -> Column:
    """Split a raw record into field values. A field is quoted only if it starts with a quote."""
    terminated = F.concat(record, F.lit(SEPARATOR))
    quoted, unquoted = (
        F.regexp_extract_all(terminated, F.lit(_FIELD_PARTS), n) for n in (1, 2)
    )

    def unescape_field(quoted_part: Column, unquoted_part: Column) -> Column:
        return F.concat(F.replace(quoted_part, F.lit('""'), F.lit('"')), unquoted_part)

    values = F.zip_with(quoted, unquoted, unescape_field)
    return F.when(record.contains('"'), values).otherwise(F.split(record, SEPARATOR))


def find_column_position(header: Column | str, name: str) -> Column:
    """Return the 1-based position of the first ``name`` in a header, or 0 if it is absent."""
    return F.array_position(header, name).cast("int")


def cell(values: Column | str, position: Column) -> Column:
    """Return the field at ``position``: '' if the record is too short, null if no such column."""
    return F.when(position > 0, null_to_empty(F.get(values, position - 1)))


def format_header(names: Iterable[str]) -> str:
    """Format a header line, including the line terminator."""
    return SEPARATOR.join(names) + LINE_END


def format_record(values: Iterable[Column]) -> Column:
    """Format a CSV record with minimal quoting, including the line terminator."""

    def quote_if_needed(value: Column) -> Column:
        escaped = F.replace(value, F.lit('"'), F.lit('""'))
        quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
        needs_quotes = functools.reduce(operator.or_, map(value.contains, ';"\r\n'))
        return F.when(needs_quotes, quoted).otherwise(null_to_empty(value))

    return F.concat(
        F.concat_ws(SEPARATOR, *map(quote_if_needed, values)), F.lit(LINE_END)
    )
