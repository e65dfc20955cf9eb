"""Detect and redact credentials using only built-in Spark functions.

Regexes match assignments to names like ``password``, access keys and long hexadecimal numbers.
Every long token is also tested for randomness. The Benjamini-Hochberg procedure (1995) decides
which tokens count as secrets. It runs over the whole corpus, separately for each encoding and
length bucket, so a large number of short identifiers tightens the threshold for similar tokens
but not for long keys. No text is shuffled.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.functions.evaluation import let, pushdown_barrier
from kassebog.llm.randomness import run_randomness_tests

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = """(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_NUMBER_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# P-values are rounded up to log-scale bins (grades), so the corpus aggregates to a small histogram.
_GRADES_PER_DECADE = 20
_MIN_P_VALUE = 1e-15
_SPAN_TYPE = "array<struct<start: int, kind: int, end: int>>"
_UTF32_BYTES = 4
_UTF32_BOM = codecs.BOM_UTF32_BE


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each input row.

    Each span has a ``kind`` from ``KINDS``, a zero-based ``start`` and an exclusive ``end``, in
    code points. Spans are sorted by start, then by kind. Spans from different patterns may overlap,
    but a random token is omitted if a pattern match already covers it.

    Null and empty texts have no spans, and long texts are scanned in full. Every row is processed
    regardless of its ID. Other columns are ignored, and empty input produces empty output.
    """
    spans = _find_secret_spans(
        _text_or_empty(), compute_fdr_thresholds(docs, false_discovery_rate)
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    false_discovery_rate: float = 0.05,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span that ``scan_secrets`` finds with ``marker``, merging overlapping spans.

    All rows and columns are preserved. If given, ``length_column`` is updated to the new length of
    each changed text. Rows without secrets, including those with null text, are unchanged.
    """
    text = F.col("text").cast("string")

    def redact(spans: Column) -> Column:
        def replace_spans(utf32_text: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                chunk = F.substring(
                    utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
                )
                return F.when(
                    start <= end, F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")
                )

            gap_starts = F.array_prepend(_prefix_scan(spans.end, F.greatest), 0)
            gap_ends = F.array_append(spans.start, F.length(text))
            return F.array_join(F.zip_with(gap_starts, gap_ends, slice_text), marker)

        # UTF-32 is fixed-width, so slicing by byte offset avoids rescanning from the start.
        return F.when(
            F.size(spans) > 0, let(F.encode(text, "UTF-32"), replace_spans)
        ).otherwise(text)

    spans = _find_secret_spans(
        _text_or_empty(), compute_fdr_thresholds(docs, false_discovery_rate)
    )
    redacted_df = docs.select(
        F.struct("*").alias("row"), pushdown_barrier(let(spans, redact)).alias("clean")
    )
    row = F.col("row").withField("text", F.col("clean"))
    if length_column:
        new_length = F.when(F.col("clean") != F.col("row.text"), F.length("clean"))
        row = row.withField(
            length_column, new_length.otherwise(F.col("row")[length_column])
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum significant grade for each token family that has significant tokens.

    A family is an encoding and a power-of-two length bucket, so there are a few hundred at most.
    """
    tokens = docs.select(
        F.explode_outer(
            F.regexp_extract_all(_text_or_empty(), F.lit(LONG_TOKEN_PATTERN), 0)
        ).alias("token")
    )
    histogram = tokens.select(F.inline(F.array(_grade_token(F.col("token"))))).groupBy(
        "family", "grade"
    )
    family_window = Window.partitionBy("family")
    relative_rank = F.sum("count").over(family_window.orderBy(F.desc("grade"))) / F.sum(
        "count"
    ).over(family_window)
    p_value = F.pow(10.0, -F.col("grade") / _GRADES_PER_DECADE)
    return dict(
        histogram.count()
        .withColumn("passes", p_value <= false_discovery_rate * relative_rank)
        .filter(F.col("passes") & F.col("family").isNotNull())
        .groupBy("family")
        .agg(F.min("grade"))
        .collect()
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _grade_token(token: Column) -> Column:
    """Return a token's ``family`` and ``grade``. A higher grade means a smaller p-value."""

    def compute_grade(test_results: Column) -> Column:
        length_bucket = F.floor(F.log2(F.length(token) + 0.5)).cast("string")
        grade = F.floor(
            -_GRADES_PER_DECADE * F.log10(test_results.p_value + _MIN_P_VALUE)
        )
        family = F.concat(test_results.encoding, F.lit("/"), length_bucket)
        return F.struct(family.alias("family"), grade.alias("grade"))

    return let(run_randomness_tests(token), compute_grade)


def _find_secret_spans(text: Column, thresholds: dict[str, int]) -> Column:
    threshold_map = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )
    threshold_map = threshold_map.cast("map<string, bigint>")

    def is_significant(token: Column) -> Column:
        return let(
            _grade_token(token),
            lambda x: x.grade >= F.try_element_at(threshold_map, x.family),
        )

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def drop_covered_random_spans(spans: Column) -> Column:
        def label_span_or_null(span: Column, prev_max_end: Column) -> Column:
            kind = F.array(*map(F.lit, KINDS))[span.kind]
            labelled_span = F.struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            )
            return F.when((kind != RANDOM) | (span.end > prev_max_end), labelled_span)

        prev_max_ends = F.array_prepend(_prefix_scan(spans.end, F.greatest), 0)
        return F.filter(
            F.zip_with(spans, prev_max_ends, label_span_or_null),
            lambda span: span.isNotNull(),
        )

    candidate_spans = F.concat(
        _find_match_spans(text, ASSIGNMENT_PATTERN, ASSIGN, is_long_enough),
        _find_match_spans(text, ACCESS_KEY_PATTERN, ACCESS, F.isnotnull),
        _find_match_spans(text, HEX_NUMBER_PATTERN, HEX, F.isnotnull),
        _find_match_spans(text, LONG_TOKEN_PATTERN, RANDOM, is_significant),
    )
    return let(F.sort_array(candidate_spans), drop_covered_random_spans)


def _find_match_spans(
    text: Column, pattern: str, kind: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the ``pattern`` matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are computed by summing match and gap lengths.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match.size
        )

        def build_span(match: Column, end: Column) -> Column:
            return F.when(
                match.holds, F.struct(end - match.size, F.lit(KINDS.index(kind)), end)
            )

        spans = F.zip_with(
            matches, _prefix_scan(offset_deltas, lambda a, b: a + b), build_span
        ).cast(_SPAN_TYPE)
        return F.when(
            F.array_contains(matches.holds, True),
            F.filter(spans, lambda span: span.isNotNull()),
        ).otherwise(F.array().cast(_SPAN_TYPE))

    matches = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda match: F.struct(
            F.length(match).alias("size"), predicate(match).alias("holds")
        ),
    )
    return let(matches, build_spans)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = F.get(acc, index - F.pow(2, exponent).cast("int"))
            return combine(value, F.coalesce(previous, F.lit(0)))

        return F.transform(acc, combine_with_previous)

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)
