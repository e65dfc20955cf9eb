"""Transform card statement lines into dated purchases.

Pairing depends on line order, so the unit of work is a *block*: one row with a file key, a
``block`` number and the sorted, parsed ``lines`` of a bounded range of line numbers. File-level
context comes from a one-row summary of each block, so a file of any length can be paired in
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.amounts import as_money, parse_amount, safe_divide, total
from kassebog.functions.card_lines import (
    needs_detail_line,
    month_of,
    sentinel_line,
    parse_line,
    purchase,
    takes_part_in_pairing,
)
from kassebog.functions.dates import is_day_first
from kassebog.functions.evaluation import let, pushdown_barrier
from kassebog.functions.file_names import holder
from kassebog.operators.skew import block_index

# Bit flags for the kinds of purchase date found in a file.
_JANUARY = 1
_DECEMBER = 2
_OTHER_MONTH = 4
_IMPOSSIBLE_DAY = 8


def group_lines_into_blocks(lines: DataFrame, pairing_only: bool = False) -> DataFrame:
    """Group rows of ``file_name``, ``line_no`` and ``line_text`` into blocks.

    Lines are deduplicated before the shuffle. With ``pairing_only``, only the parsed values of
    headers and details are shuffled, which is enough for everything but problems and line counts.
    """
    line = parse_line(F.col("line_no"), F.col("line_text"), keep_text=not pairing_only)
    # Catalyst would add this filter to one side of the join in with_purchases. With the filter on
    # both sides, they share one shuffle and the lines are parsed once.
    parsed = (
        lines.withColumn("block", block_index("line_no"))
        .filter(F.col("file_name").isNotNull() & F.col("block").isNotNull())
        .select("file_name", "block", pushdown_barrier(line).alias("line"))
    )
    if pairing_only:
        parsed = parsed.filter(takes_part_in_pairing(F.col("line")))
    return parsed.groupBy("file_name", "block").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def get_block_boundaries(
    blocks: DataFrame, file_key: str, *extra_cols: Column
) -> DataFrame:
    """Return the ``first`` and ``last`` header or detail line of each block that has any."""
    pairable = F.filter("lines", takes_part_in_pairing)
    boundary_cols = (
        pairable[0].alias("first"),
        F.element_at(pairable, -1).alias("last"),
    )
    pairable_blocks = blocks.filter(F.exists("lines", takes_part_in_pairing))
    return pairable_blocks.select(file_key, "block", *boundary_cols, *extra_cols)


def with_adjacent_lines(boundaries: DataFrame, file_key: str) -> DataFrame:
    """Add the nearest header or detail line ``before`` and ``after`` each block."""
    block_window = Window.partitionBy(file_key).orderBy("block")
    return boundaries.withColumns(
        {
            "before": F.lag("last").over(block_window),
            "after": F.lead("first").over(block_window),
        }
    )


def extract_purchases(lines: Column | str, line_after: Column) -> Column:
    """Return the purchases that start in a block, given the header or detail line after it."""
    pairable = F.filter(lines, takes_part_in_pairing)
    next_lines = F.slice(F.array_append(pairable, line_after), 2, F.size(lines))
    return F.array_compact(F.zip_with(pairable, next_lines, purchase))


def with_purchases(
    blocks: DataFrame, file_key: str, run_year: int, whole_files: bool = False
) -> DataFrame:
    """Add each block's ``purchases`` and the file-level columns needed to resolve their dates.

    ``december_year`` is the year before ``run_year`` in a statement whose months are exactly
    December and January. ``month_first`` is set if the file has an invalid date, because the
    account job then no longer treats it as day-first. Set ``whole_files`` if every block is a
    complete file, which needs no cross-block context and avoids the shuffle.
    """
    local_purchases = extract_purchases("lines", sentinel_line())
    if whole_files:
        empty_context = {
            "before": sentinel_line(),
            "after": sentinel_line(),
            "entries_before": F.lit(0).cast("bigint"),
        }
        # Use separate columns, so that a caller that needs only the year skips date validation.
        summary_cols = {
            "traits": _season_mask(F.col("purchases")),
            "month_first": _has_invalid_date(F.col("purchases"), run_year),
        }
        paired = blocks.withColumns(
            {**empty_context, "purchases": local_purchases}
        ).withColumns(summary_cols)
    else:
        summary_cols = (
            _summarise_dates(local_purchases, run_year).alias("traits"),
            F.size(local_purchases).alias("n_entries"),
        )
        context = _build_block_context(
            get_block_boundaries(blocks, file_key, *summary_cols), file_key, run_year
        )
        paired = blocks.join(context, [file_key, "block"], "left").withColumns(
            {
                "purchases": extract_purchases("lines", F.col("after")),
                "month_first": F.col("traits").bitwiseAND(_IMPOSSIBLE_DAY) != 0,
            }
        )
    month_flags = F.col("traits").bitwiseAND(_JANUARY | _DECEMBER | _OTHER_MONTH)
    spans_new_year = month_flags == (_JANUARY | _DECEMBER)
    return paired.withColumns(
        {
            "run_year": F.lit(run_year),
            "december_year": F.when(spans_new_year, run_year - 1).otherwise(run_year),
        }
    ).drop("traits")


def with_problems(paired: DataFrame) -> DataFrame:
    """Replace the lines of paired blocks with their count, ``n_lines``, and their ``problems``."""
    problems = _find_line_problems(F.col("lines"), F.col("before"), F.col("after"))
    validated = paired.withColumns({"n_lines": F.size("lines"), "problems": problems})
    return validated.drop("lines", "before", "after")


def _build_block_context(
    boundaries: DataFrame, file_key: str, run_year: int
) -> DataFrame:
    """Compute each block's adjacent lines, file-level date flags and entry offset."""
    file_window = Window.partitionBy(file_key)
    # A trailing header that needs a detail line can only be counted once the next line is known.
    boundary_purchase = F.when(
        needs_detail_line(F.col("last")), purchase(F.col("last"), F.col("after"))
    )
    boundary_array = F.array_compact(F.array(boundary_purchase))
    date_flags = F.col("traits").bitwiseOR(_summarise_dates(boundary_array, run_year))
    n_entries = F.col("n_entries") + F.size(boundary_array)
    return with_adjacent_lines(boundaries, file_key).select(
        file_key,
        "block",
        "before",
        "after",
        F.bit_or(date_flags).over(file_window).alias("traits"),
        (F.sum(n_entries).over(file_window.orderBy("block")) - n_entries).alias(
            "entries_before"
        ),
    )


def _summarise_dates(purchases: Column, run_year: int) -> Column:
    def compute_date_flags(purchase_array: Column) -> Column:
        invalid_flag = F.when(
            _has_invalid_date(purchase_array, run_year), _IMPOSSIBLE_DAY
        ).otherwise(0)
        return _season_mask(purchase_array).bitwiseOR(invalid_flag)

    return let(purchases, compute_date_flags)


def _season_mask(purchases: Column) -> Column:
    def add_month_flag(acc: Column, day_month: Column) -> Column:
        month = month_of(day_month)
        month_flag = (
            F.when(month == 1, _JANUARY)
            .when(month == 12, _DECEMBER)
            .otherwise(_OTHER_MONTH)
        )
        return acc.bitwiseOR(month_flag)

    return F.aggregate(
        F.array_distinct(purchases["day_month"]), F.lit(0), add_month_flag
    )


def _has_invalid_date(purchases: Column, run_year: int) -> Column:
    def is_invalid(day_month: Column) -> Column:
        return ~is_day_first(F.concat(day_month, F.lit(f"/{run_year}")))

    return F.exists(F.array_distinct(purchases["day_month"]), is_invalid)


def _find_line_problems(
    lines: Column, line_before: Column, line_after: Column
) -> Column:
    def build_problem(line: Column, problem: Column) -> Column:
        fields = (line["line_no"].alias("line_no"), problem.alias("problem"))
        return F.struct(*fields, line["line_text"].alias("line_text"))

    def check_format(line: Column) -> Column:
        kind = line["line_kind"]
        problem = F.when(kind == "other", "unrecognized").when(
            kind == "bad_detail", kind
        )
        return build_problem(line, problem)

    def check_pairing(pairable: Column) -> Column:
        def check_line(line: Column, i: Column) -> Column:
            previous_line = F.coalesce(F.get(pairable, i - 1), line_before)
            next_kind = F.coalesce(F.get(pairable, i + 1), line_after)["line_kind"]
            is_orphan_detail = (line["line_kind"] == "detail") & ~needs_detail_line(
                previous_line
            ).eqNullSafe(True)
            header_problem = F.when(next_kind.isNull(), "lost_at_end").when(
                next_kind == "header", "missing_detail"
            )
            return build_problem(
                line,
                F.when(needs_detail_line(line), header_problem).when(
                    is_orphan_detail, "stray_detail"
                ),
            )

        return F.transform(pairable, check_line)

    check_results = F.concat(
        let(F.filter(lines, takes_part_in_pairing), check_pairing),
        F.transform(lines, check_format),
    )
    return F.filter(check_results, lambda line: line["problem"].isNotNull())


def booking_date(day_month: Column) -> Column:
    """Format a purchase date as dd/MM/yyyy, using the year columns from ``with_purchases``."""
    year = F.when(month_of(day_month) == 12, F.col("december_year")).otherwise(
        F.col("run_year")
    )
    return F.concat(day_month, F.lit("/"), year.cast("string"))


def explode_purchases(paired: DataFrame) -> DataFrame:
    """Explode paired blocks into one row per purchase, with ``booking_date`` and ``entry_no``."""
    derived_cols = {
        "booking_date": booking_date(F.col("day_month")),
        "entry_no": F.col("entries_before") + F.col("index") + 1,
    }
    return _explode_block_array(paired, "purchases").withColumns(derived_cols)


def explode_problems(paired: DataFrame) -> DataFrame:
    """Explode the output of ``with_problems`` into one row per malformed or unpaired line."""
    return _explode_block_array(paired, "problems")


def _explode_block_array(paired: DataFrame, array_col: str) -> DataFrame:
    # An inner explode would make Catalyst recompute the array to filter out empty ones.
    exploded = paired.select(
        "*", F.posexplode_outer(array_col).alias("index", "element")
    )
    return (
        exploded.filter(F.col("index").isNotNull())
        .select("*", "element.*")
        .drop(
            "element",
            "purchases",
            "problems",
            "block",
            "lines",
            "n_lines",
            "before",
            "after",
        )
    )


def to_account_records(purchases: DataFrame) -> DataFrame:
    """Convert purchases to the records of an account statement with no Person or Type column."""
    null_string = F.lit(None).cast("string")
    # The currency of a foreign purchase is not part of the converted statement.
    return purchases.drop("currency").withColumns(
        {"person": null_string, "entry_type": null_string}
    )


def summarize_files(paired: DataFrame, file_key: str) -> DataFrame:
    """Summarise ``with_problems`` output per file: lines, purchases by origin, problems, months."""

    def count_matching(array_col: str, field: str, value: str) -> Column:
        return F.size(F.filter(array_col, lambda element: element[field] == value))

    counts = {
        "n_lines": F.col("n_lines"),
        "n_entries": F.size("purchases"),
        "n_foreign": count_matching("purchases", "origin", "foreign"),
        "n_unpaired": count_matching("purchases", "origin", "unpaired"),
        "n_lost": count_matching("problems", "problem", "lost_at_end"),
        "n_problems": F.size("problems"),
    }
    months = F.array_distinct(F.transform("purchases.day_month", month_of))
    block_months = paired.withColumns({**counts, "months": months}).select(
        file_key, *counts, F.posexplode_outer("months").alias("position", "month")
    )
    is_first_in_block = F.coalesce("position", F.lit(0)) == 0
    return block_months.groupBy(file_key).agg(
        *(F.sum(F.when(is_first_in_block, F.col(name))).alias(name) for name in counts),
        F.sort_array(F.collect_set("month")).alias("months"),
    )


def aggregate_foreign_spend(purchases: DataFrame) -> DataFrame:
    """Aggregate foreign purchases by currency and month, with the effective exchange rate."""
    foreign = purchases.filter(
        (F.col("origin") == "foreign")
        & parse_amount("amount").isNotNull()
        & parse_amount("foreign_amount").isNotNull()
    )
    totals = foreign.groupBy(
        "currency",
        F.substring_index("booking_date", "/", -1).cast("int").alias("year"),
        month_of("day_month").alias("month_no"),
    ).agg(
        F.count("*").alias("n_purchases"),
        F.count_distinct(holder("file_name")).alias("n_persons"),
        total(as_money("foreign_amount")).alias("foreign_total"),
        total(F.abs(as_money("amount"))).alias("dkk_total"),
    )
    return totals.withColumn("rate", safe_divide("dkk_total", "foreign_total"))
