"""Parse and format monetary amounts that use a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.text import null_to_empty, strip

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
AMOUNT_LIMIT = 1e16
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Fast path: nearly all amounts match this pattern and need no trimming or range check.
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]{1,15}+(?:\.[0-9]++)?\z"


def normalise_decimal_separator(text: Column | str) -> Column:
    """Replace decimal commas with decimal points."""
    return F.replace(text, F.lit(","), F.lit("."))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal-point number as a double; null if invalid or its magnitude is >= 1e16."""
    text = _to_column(text)
    fallback_value = strip(text).cast("double")
    value = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.cast("double")).when(
        text.rlike(rf"(?U)^\s*+{DECIMAL_NUMBER}\s*+\z"),
        F.when(F.abs(fallback_value) < AMOUNT_LIMIT, fallback_value),
    )
    # Adding zero normalises -0.0 to 0.0.
    return value + 0.0


def parse_amount(text: Column | str) -> Column:
    """Parse a statement amount as a double: '-12,50' is -12.5; '1.234,56' and '' are null."""
    return parse_number(normalise_decimal_separator(text))


def expense_amount(value: Column) -> Column:
    """Return the absolute value of a negative or zero amount, or null for income."""
    return F.when(value <= 0, F.abs(value))


def spell_amount(value: Column) -> Column:
    """Format ``abs(value)`` as the shortest string that round-trips, e.g. '100,0' or '0,004'.

    Returns '' for null. Spark's string cast is already the shortest form whenever it has at most
    15 digits and no exponent, which covers all typical amounts.
    """
    magnitude = F.abs(value)
    default_text = magnitude.cast("string")
    is_shortest = (F.octet_length(default_text) <= 16) & ~default_text.contains("E")
    formatted = F.when(is_shortest, default_text).when(
        magnitude.isNotNull(), _format_plain_decimal(magnitude)
    )
    return null_to_empty(F.replace(formatted, F.lit("."), F.lit(",")))


def _format_plain_decimal(magnitude: Column) -> Column:
    """Format a very large, very small or high-precision positive double without an exponent."""
    precision = (
        F.when(F.format_string("%.14e", magnitude).cast("double") == magnitude, 14)
        .when(F.format_string("%.15e", magnitude).cast("double") == magnitude, 15)
        .otherwise(16)
    )
    exponent = F.substring_index(F.format_string("%.16e", magnitude), "e", -1).cast(
        "int"
    )
    format_spec = F.format_string("%%.%df", F.greatest(precision - exponent, F.lit(1)))
    return F.regexp_replace(F.printf(format_spec, magnitude), r"(?<!\.)0+$", "")


def strip_thousands_separators(text: Column) -> Column:
    """Remove thousands separators from a card amount: '1.234,56' becomes '1234,56'."""
    return F.replace(text, F.lit("."), F.lit(""))


def as_money(text: Column | str) -> Column:
    """Cast a valid decimal-comma string to ``MONEY``, rounding half up to two decimal places."""
    return normalise_decimal_separator(text).cast(MONEY)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum an amount exactly per group, optionally filtered by ``condition``; 0 if empty."""
    decimal_amount = _to_column(amount).cast(MONEY_TOTAL)
    if condition is not None:
        decimal_amount = F.when(condition, decimal_amount)
    return F.coalesce(F.sum(decimal_amount), F.lit(0).cast(MONEY_TOTAL))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
