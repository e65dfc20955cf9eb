"""Parse booking dates in numeric bank export formats, and derive the ledger year and month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.text import null_to_empty

# Ledger month names, and the placeholder year for undated entries.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
UNDATED_YEAR = "0"

# Matches the years 1678 to 2261.
YEAR = "(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
_DATE_PART = "[0-9]{1,2}"
_MONTH = "(?:0?[1-9]|1[0-2])"


def parse_date(text: Column, month_first: Column) -> Column:
    """Parse a trimmed string in one of the standard formats; null if it is not a valid date.

    The formats are yyyy/M/d, yyyy-M-d, yyyyMMdd, and year-last dates separated by '/' or '.'.
    When the day and month order is ambiguous, dot-separated dates are month-first and
    slash-separated dates follow ``month_first``, which is determined per file.
    """
    first, second, year = _split_date_parts(F.replace(text, F.lit("."), F.lit("/")))
    starts_with_month = text.rlike(f"^{_MONTH}[/.]") & (
        month_first | ~is_ambiguous(text)
    )
    year_last_iso = F.when(
        starts_with_month, F.concat_ws("-", year, first, second)
    ).otherwise(F.concat_ws("-", year, second, first))
    compact_iso = F.regexp_replace(text, "^(....)(..)(..)", "$1-$2-$3")
    return (
        F.when(
            text.rlike(rf"^{YEAR}([/-]){_DATE_PART}\1{_DATE_PART}\z"),
            _replace_slashes_with_dashes(text),
        )
        .when(text.rlike(rf"^{_DATE_PART}([/.]){_DATE_PART}\1{YEAR}\z"), year_last_iso)
        .when(text.rlike(rf"^{YEAR}[0-9]{{4}}\z"), compact_iso)
        .try_cast("date")
    )


def is_year_first(text: Column) -> Column:
    """Check whether the untrimmed text is a valid yyyy/M/d date."""
    parsed_date = _replace_slashes_with_dashes(text).try_cast("date")
    return F.when(
        text.rlike(rf"^{YEAR}/{_DATE_PART}/{_DATE_PART}\z"), parsed_date
    ).isNotNull()


def is_day_first(text: Column) -> Column:
    """Check whether the untrimmed text is a valid d/M/yyyy date."""
    parsed_date = F.concat_ws("-", *reversed(_split_date_parts(text))).try_cast("date")
    return F.when(
        text.rlike(rf"^{_DATE_PART}/{_DATE_PART}/{YEAR}\z"), parsed_date
    ).isNotNull()


def rules_out_day_first(text: Column) -> Column:
    """Check whether this value alone rules out d/M/yyyy as the format of the whole file."""
    return (null_to_empty(text) != "") & ~is_day_first(text)


def is_ambiguous(text: Column) -> Column:
    """Check for an ambiguous prefix like '03/04/'. Only such dates depend on the file's format."""
    return null_to_empty(text).rlike(rf"(?U)^\s*+{_MONTH}/{_MONTH}/")


def year_text(day: Column | str) -> Column:
    """Return the ledger year as a string, or '0' for a null date."""
    return F.coalesce(F.year(day).cast("string"), F.lit(UNDATED_YEAR))


def month_text(day: Column | str) -> Column:
    """Return the ledger month ('Jan' to 'Dec'), or '' for a null date."""
    return null_to_empty(F.monthname(day))


def month_number(month_name: Column | str) -> Column:
    """Map the exact names 'Jan' through 'Dec' to 1-12, and any other value to null."""
    return F.nullif(F.find_in_set(month_name, F.lit(",".join(MONTH_NAMES))), F.lit(0))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def _replace_slashes_with_dashes(text: Column) -> Column:
    return F.replace(text, F.lit("/"), F.lit("-"))


def _split_date_parts(text: Column) -> tuple[Column, Column, Column]:
    middle = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.substring_index(text, "/", 1), middle, F.substring_index(text, "/", -1)
