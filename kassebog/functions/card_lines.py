"""Parse the lines of a card statement.

A local purchase is a single header line with an amount. A foreign purchase is a header without an
amount, followed by a detail line with the currency, the foreign amount and the amount in kroner::

    15/12: VAREKØB - SHOP TOWN 1.234,56
    16/12: VAREKØB - HOTEL
    .   EUR 12,00  89,52
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.amounts import strip_thousands_separators
from kassebog.functions.evaluation import let
from kassebog.functions.text import null_to_empty, strip

# Statement format: patterns for the two line types, and the prefix before a merchant name.
HEADER_PATTERN = r"(?Ud)^([0-9]{2}/[0-9]{2}):\s+(.+?)(?:\s+([0-9.]+,[0-9]{2}))?\s*$"
DETAIL_PATTERN = r"(?U)^\.\s+([A-Z]{3})\s+([0-9.]+,[0-9]{2})\s+([0-9.]+,[0-9]{2})"
PURCHASE_PREFIX = "VAREKØB - "

_VALUE_FIELDS = ("day_month", "title", "currency", "foreign_text", "amount_text")
LINE_TYPE = "struct<line_no: bigint, {}>".format(
    ", ".join(f"{name}: string" for name in ("line_kind", *_VALUE_FIELDS, "line_text"))
)


def parse_line(line_no: Column, text: Column, keep_text: bool = True) -> Column:
    """Parse a line into a struct of its line number, kind and field values.

    ``line_kind`` is 'blank', 'header', 'detail', 'bad_detail' or 'other'. A header has
    ``day_month``, ``title`` and optionally ``amount_text``; a detail has ``currency``,
    ``foreign_text`` and ``amount_text``. All other values are null. ``line_text`` is null
    unless ``keep_text`` is set.
    """

    def build_line(kind: str | Column, **values: Column) -> Column:
        null_string = F.lit(None).cast("string")
        return F.struct(
            line_no.cast("bigint").alias("line_no"),
            F.lit(kind).alias("line_kind"),
            *(values.get(name, null_string).alias(name) for name in _VALUE_FIELDS),
            (text if keep_text else null_string).alias("line_text"),
        )

    def classify(rewritten: Column) -> Column:
        amount, description = (
            F.substring_index(rewritten, "\n", side) for side in (1, -1)
        )
        merchant = F.substr(description, F.lit(len(PURCHASE_PREFIX) + 1))
        title = F.when(description.startswith(PURCHASE_PREFIX), merchant).otherwise(
            description
        )
        header = build_line(
            "header",
            day_month=F.substring(text, 1, 5),
            title=strip(title),
            amount_text=F.when(amount != "", amount),
        )
        currency, foreign_amount, local_amount = (
            F.regexp_extract(text, DETAIL_PATTERN, n) for n in (1, 2, 3)
        )
        detail = build_line(
            "detail",
            currency=currency,
            foreign_text=foreign_amount,
            amount_text=local_amount,
        )
        fallback_kind = (
            F.when(strip(null_to_empty(text)) == "", "blank")
            .when(text.startswith("."), "bad_detail")
            .otherwise("other")
        )
        return (
            F.when(rewritten != text, header)
            .when(text.rlike(DETAIL_PATTERN), detail)
            .otherwise(build_line(fallback_kind))
        )

    # A single regex match extracts both the amount and the description; it only rewrites headers.
    return let(F.regexp_replace(text, HEADER_PATTERN, "$3\n$2"), classify)


def sentinel_line() -> Column:
    """Return the null line that marks the start and end of a file."""
    return F.lit(None).cast(LINE_TYPE)


def takes_part_in_pairing(line: Column) -> Column:
    """Check whether a parsed line is a header or a well-formed detail; pairing skips the rest."""
    return line["line_kind"].isin("header", "detail")


def needs_detail_line(line: Column) -> Column:
    """Check whether a parsed line is a header that needs a detail line for its amount."""
    return (line["line_kind"] == "header") & line["amount_text"].isNull()


def purchase(line: Column, following: Column) -> Column:
    """Build a purchase struct from a line and the next header or detail line in its file.

    Returns null for a detail line, and for a header without an amount at the end of the file.
    """
    is_local = line["amount_text"].isNotNull()
    is_foreign = ~is_local & (following["line_kind"] == "detail")
    local_amount = F.when(is_foreign, following["amount_text"]).otherwise(
        line["amount_text"]
    )
    origin = F.when(is_local, "local").when(is_foreign, "foreign").otherwise("unpaired")
    return F.when(
        (line["line_kind"] == "header") & (is_local | following.isNotNull()),
        F.struct(
            line["line_no"].alias("line_no"),
            line["day_month"].alias("day_month"),
            line["title"].alias("title"),
            null_to_empty(
                F.concat(F.lit("-"), strip_thousands_separators(local_amount))
            ).alias("amount"),
            origin.alias("origin"),
            F.when(is_foreign, following["currency"]).alias("currency"),
            F.when(
                is_foreign, strip_thousands_separators(following["foreign_text"])
            ).alias("foreign_amount"),
        ),
    )


def month_of(day_month: Column | str) -> Column:
    """Extract the month number from a 'dd/MM' string, without validating its range."""
    return F.substring(day_month, 4, 2).cast("int")
