"""Unicode-aware helpers for trimming, comparing, tokenising and decoding text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.evaluation import let

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"
TOKEN = r"[\p{L}\p{N}_]{2,}"

# Windows-1252 differs from Latin-1 only in the bytes 0x80 to 0x9F, and leaves five undefined.
_WINDOWS_1252 = {
    chr(b): bytes([b]).decode("cp1252", "ignore") for b in range(0x80, 0xA0)
}


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` leaves tabs and no-break spaces.

    The full trim is slow, so when given a column name, a fast path skips values whose first and
    last bytes are visible ASCII.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    if not isinstance(text, str):
        return trimmed
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    is_already_trimmed = f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return F.when(F.expr(is_already_trimmed), F.expr(text)).otherwise(trimmed)


def comparison_key(text: Column | str) -> Column:
    """Normalise a booking text for comparison by trimming and lower-casing it."""
    return F.lower(strip(text))


def tokens(text: Column | str) -> Column:
    """Extract lower-cased tokens of two or more letters, numbers or underscores, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def extract_keywords(text: Column | str) -> Column:
    """Return candidate rule keywords: the sorted, distinct tokens without ASCII digits."""
    keywords = F.filter(
        F.array_distinct(tokens(text)), lambda token: ~token.rlike("[0-9]")
    )
    return F.sort_array(keywords)


def value_counts(values: Column) -> Column:
    """Return an array of (value, count) per distinct value, by sorting and run-length encoding."""

    def count_runs(sorted_values: Column) -> Column:
        def get_index_if_run_end(value: Column, i: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end_index: Column, i: Column) -> Column:
                run_length = end_index - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(
                    sorted_values[end_index].alias("value"), run_length.alias("count")
                )

            return F.transform(run_ends, encode_run)

        return let(
            F.array_compact(F.transform(sorted_values, get_index_if_run_end)),
            encode_runs,
        )

    return let(F.sort_array(values), count_runs)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, stripping a leading byte order mark; null if they are invalid."""
    text = content.cast("string")
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.when(F.is_valid_utf8(text), without_bom)


def decode_windows_1252(content: Column) -> Column:
    """Decode bytes as Windows-1252; null if any byte is undefined in that encoding."""
    latin_1 = F.decode(content, "ISO-8859-1")
    defined_chars = "".join(char for char, decoded in _WINDOWS_1252.items() if decoded)
    undefined_chars = "".join(
        char for char, decoded in _WINDOWS_1252.items() if not decoded
    )
    return F.when(
        ~latin_1.rlike(f"[{undefined_chars}]"),
        F.translate(latin_1, defined_chars, "".join(_WINDOWS_1252.values())),
    )
