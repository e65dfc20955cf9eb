"""Parse statement file names, and escape arbitrary names for use in file system paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.text import strip

# File extensions of the two statement types, the file name prefix of a converted card
# statement, and the default holder for a file name that has none.
ACCOUNT_SUFFIX = ".csv"
CARD_SUFFIX = ".txt"
ENTRY_FILE_PREFIX = "cardentries"
NO_PERSON = "NoPerson"

# Percent-encodings: the escape character first, then the characters not allowed in file names.
_ESCAPES = {char: f"%{ord(char):02X}" for char in "%/:\0"}
# An escape that decodes to '', and the separator built on it to split a name across directories.
_EMPTY_ESCAPE = "%+"
_PATH_CONTINUATION = f"{_EMPTY_ESCAPE}/{_EMPTY_ESCAPE}"
_MAX_NAME_BYTES = 200


def holder(file_name: Column | str) -> Column:
    """Extract the account holder from a name like 'word-Holder-period.csv'; else 'NoPerson'."""
    name = F.substring_index(file_name, "/", -1)
    holder_part = strip(F.substring_index(F.substring_index(name, "-", 2), "-", -1))
    has_holder = name.contains("-") & ~holder_part.endswith(ACCOUNT_SUFFIX)
    return F.when(has_holder, holder_part).otherwise(NO_PERSON)


def entry_file_name(card_file: Column) -> Column:
    """Build the file name of a converted card statement, preserving its holder and source name."""
    name_parts = (F.lit(ENTRY_FILE_PREFIX), holder(card_file), _escape(card_file))
    return F.concat(F.concat_ws("-", *name_parts), F.lit(ACCOUNT_SUFFIX))


def card_file_name(entry_file: Column) -> Column:
    """Return the source file name of a converted card statement; other names are unchanged."""
    source = F.regexp_extract(
        entry_file, rf"(?s)^{ENTRY_FILE_PREFIX}-[^-]*-(.*\.txt)\.csv\z", 1
    )
    return F.when(source != "", unescape_name(source)).otherwise(entry_file)


def escape_name(name: Column) -> Column:
    """Escape arbitrary text as a safe relative path; ordinary names are unchanged."""
    name = _escape(name)
    chunked_path = F.regexp_replace(
        name, f"(?s).{{{_MAX_NAME_BYTES // 4}}}(?=.)", f"$0{_PATH_CONTINUATION}"
    )
    return (
        F.when(F.octet_length(name) > _MAX_NAME_BYTES, chunked_path)
        .when(name.isin("", ".", ".."), F.concat(F.lit(_EMPTY_ESCAPE), name))
        .otherwise(name)
    )


def base_name(path: Column) -> Column:
    """Return a path's base name, rejoining it if ``escape_name`` split it across directories."""
    return F.substring_index(
        F.replace(path, F.lit(_PATH_CONTINUATION), F.lit("")), "/", -1
    )


def unescape_name(name: Column) -> Column:
    """Recover the input of ``escape_name`` from the ``base_name`` of its result."""
    name = F.replace(name, F.lit(_EMPTY_ESCAPE), F.lit(""))
    for char, escape in reversed(_ESCAPES.items()):
        name = F.replace(name, F.lit(escape), F.lit(char))
    return name


def _escape(name: Column) -> Column:
    for char, escape in _ESCAPES.items():
        name = F.replace(name, F.lit(char), F.lit(escape))
    return name
