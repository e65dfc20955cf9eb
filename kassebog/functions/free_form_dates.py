"""Parse free-form booking dates with month names, two-digit years, weekdays or times of day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.dates import YEAR
from kassebog.functions.evaluation import let
from kassebog.functions.text import comparison_key

# English and Danish names of each month, January first.
MONTH_WORDS = (
    "jan|january|januar",
    "feb|february|februar",
    "mar|march|marts",
    "apr|april",
    "may|maj",
    "jun|june|juni",
    "jul|july|juli",
    "aug|august",
    "sep|sept|september",
    "oct|october|okt|oktober",
    "nov|november",
    "dec|december",
)
# Weekday names, stop words and ordinal suffixes, which are not needed to identify the date.
_FILLER = (
    r"(?U)\b(?:mon|tues?|wed|thu|thurs|fri|sat|sun|(?:mon|tues|wednes|thurs|fri|satur|sun)day"
    r"|(?:man|tirs|ons|tors|fre|lør|søn)(?:dag)?|the|of|den|d)\b|(?<=[0-9])(?:st|nd|rd|th)\b"
)
_TIME_OF_DAY = (
    r"(?U)(?:(?:^|(?<=[0-9])t|\s(?:at\s+)?)[0-9]{1,2}(?=:|\s*[ap]m)|\skl\.?\s*[0-9]{1,2})"
    r"(?:[:.][0-9]{2}){0,2}(?:[.,][0-9]+)?\s*(?:[ap]m)?\s*"
    r"(?:z|utc|gmt|cest|cet)?(?:[+-][0-9]{2}(?::?[0-9]{2})?)?"
    r"|(?<=^[0-9]{8})t?(?:[0-9]{2}){2,3}z?\z"
)
# Split on punctuation, at digit/letter boundaries, and between the pairs of a six-digit string.
_SEPARATORS = (
    r"(?U)[\s,./'-]+|(?<=[0-9])(?=\p{L})|(?<=\p{L})(?=[0-9])"
    r"|(?<=^[0-9]{2})(?=[0-9]{4}\z)|(?<=^[0-9]{4})(?=[0-9]{2}\z)"
)

_FIELD_PATTERNS = {
    "yyyy": "(?<year>[0-9]{4})",
    "y": "(?<year>[0-9]{4}|[0-9]{2})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>0?[1-9]|1[0-2]|[a-z]+)",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>0?[1-9]|[12][0-9]|3[01])",
}
# The first matching layout is used. A missing day or month defaults to 1.
_LAYOUTS = (
    "{M} {d} {y}",
    "{d} {M} {y}",
    "{y} {M} {d}",
    "{yyyy}{MM}{dd}",
    "{M} {yyyy}",
    "{yyyy} {M}",
    "{yyyy}",
)


def parse_free_form_date(text: Column, reference_year: Column) -> Column:
    """Parse free-form text as a date; null if it cannot be parsed.

    The time of day and time zone are ignored, ambiguous dates are month-first, and a two-digit year
    resolves to within fifty years of ``reference_year``. The system clock is never used.
    """
    date_text = F.regexp_replace(comparison_key(text), _TIME_OF_DAY, " ")
    words = F.trim(
        F.regexp_replace(F.regexp_replace(date_text, _FILLER, " "), _SEPARATORS, " ")
    )
    return let(
        F.split(let(words, _reorder_date_parts), " "),
        lambda parts: _to_date(parts, reference_year),
    )


def _reorder_date_parts(words: Column) -> Column:
    """Reorder the date parts as 'year month day'."""
    candidates = []
    for layout in _LAYOUTS:
        pattern = rf"^{layout.format(**_FIELD_PATTERNS)}\z"
        parts = [
            f"${{{p}}}" if f"<{p}>" in pattern else "1"
            for p in ("year", "month", "day")
        ]
        candidates.append(
            F.when(
                words.rlike(pattern), F.regexp_replace(words, pattern, " ".join(parts))
            )
        )
    return F.coalesce(*candidates)


def _to_date(parts: Column, reference_year: Column) -> Column:
    year, month, day = parts[0], parts[1], parts[2]
    min_year = reference_year - 50
    expanded_year = (min_year + F.pmod(year.cast("int") - min_year, F.lit(100))).cast(
        "string"
    )
    full_year = F.when(F.length(year) == 2, expanded_year).otherwise(year)
    month_mapping = ",".join(
        f"{alias}:{number}"
        for number, aliases in enumerate(MONTH_WORDS, 1)
        for alias in aliases.split("|")
    )
    month_no = F.coalesce(
        F.try_element_at(F.str_to_map(F.lit(month_mapping)), month), month
    )
    iso_date = F.concat_ws("-", full_year, month_no, day)
    return F.when(iso_date.rlike(f"^{YEAR}-[0-9]"), iso_date.try_cast("date"))
