"""Apply a rule list to entries in a single pass, without a shuffle.

A short list compiles to a single ``CASE`` expression. In a long list most rules name a merchant,
so one keyword search per entry prefilters the rules and only the candidates are evaluated.
The few regexes that Spark's engine cannot run safely fall back to a Python UDF.
"""

from __future__ import annotations

import itertools
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.functions.amounts import parse_number, normalise_decimal_separator
from kassebog.functions.evaluation import (
    codegen_barrier,
    array_literal,
    pushdown_barrier,
)
from kassebog.functions.semicolon_csv import cell, find_column_position
from kassebog.functions.text import strip
from kassebog.rules import patterns
from kassebog.rules.language import (
    FIELD_COLUMNS,
    NUMBER_OPERATORS,
    UNCATEGORIZED,
    Condition,
    Rule,
    normalize_for_search,
)
from kassebog.session import materialize

# Maximum number of rules per query plan. Longer lists are applied in batches.
PAGE_RULES = 20_000
# Above this many rules, keyword prefiltering is faster than evaluating rules sequentially.
KEYWORD_SEARCH_RULES = 200

# Internal operator for a regex evaluated in Python; its operand is the pattern ID.
_PYTHON_REGEX = "python_regex"
# Maps each operator to the field variant it reads and its SQL predicate template.
_TESTS = {
    "contains": ("lowered", "contains({}, {})"),
    "equals": ("trimmed", "{} = {}"),
    "startswith": ("trimmed", "startswith({}, {})"),
    "endswith": ("trimmed", "endswith({}, {})"),
    "regex": ("raw", "rlike({}, {})"),
    _PYTHON_REGEX: ("found", "array_contains({}, {})"),
    "greater_than": ("number", "{} > {}"),
    "less_than": ("number", "{} < {}"),
}
_VERDICTS_TYPE = "array<struct<rule_no: bigint, category: string>>"
_TESTS_TYPE = "array<array<struct<kind: int, text: string, number: double>>>"


class RuleList:
    """An ordered rule list backed by a table of ``rule_no``, ``category`` and ``conditions``."""

    def __init__(self, table: DataFrame):
        self.table = table.select("rule_no", "category", "conditions")

    @classmethod
    def named(cls, rule_table: DataFrame, ruleset: str) -> RuleList:
        """Select a rule list by name from a table with a ``ruleset`` column."""
        return cls(rule_table.filter(F.col("ruleset") == ruleset))

    def categories(self) -> DataFrame:
        """Return each ``rule_no`` with the ``category`` it assigns."""
        return self.table.select("rule_no", "category").fillna(
            {"category": UNCATEGORIZED}
        )

    def tested_fields(self) -> set[str]:
        """Return the fields referenced by the rules that can match."""
        rules = (rule for batch in self.pages() for rule in batch if rule.can_match)
        return {condition.field for rule in rules for condition in rule.conditions}

    def categorize(self, entries: DataFrame) -> DataFrame:
        """Add ``category`` and the first matching ``rule_no`` (null if no rule matches)."""
        annotated, batches = self._mark(entries, _RuleBatch.first_match)
        match = F.coalesce(
            *(batch.verdict(F.col(name)) for name, batch in batches.items())
        )
        category = F.coalesce(match["category"], F.lit(UNCATEGORIZED))
        categorized = annotated.withColumns(
            {"rule_no": match["rule_no"], "category": category}
        )
        return categorized.drop(*batches)

    def match_patterns(self, entries: DataFrame, *aggregates: Column) -> DataFrame:
        """Group entries by their set of matching rules and compute ``n_entries`` and ``aggregates``.

        ``matches`` lists the ``rule_no`` and ``category`` of a group's rules, in order.
        """
        annotated, batches = self._mark(entries, _RuleBatch.all_matches)
        groups = annotated.groupBy(*batches).agg(
            F.count("*").alias("n_entries"), *aggregates
        )
        matches = F.concat(
            *(batch.verdicts(F.col(name)) for name, batch in batches.items())
        )
        return groups.withColumn("matches", pushdown_barrier(matches)).drop(*batches)

    def pages(self) -> Iterator[list[Rule]]:
        """Yield ordered batches of up to ``PAGE_RULES`` rules, or one empty batch if there are none."""
        batch = self._first_page
        yield batch
        while len(batch) == PAGE_RULES:
            batch = _collect_first_batch(
                self.table.filter(F.col("rule_no") > batch[-1].rule_no)
            )
            yield batch

    @cached_property
    def _first_page(self) -> list[Rule]:
        return _collect_first_batch(self.table)

    def _mark(
        self, entries: DataFrame, build_match_expr: Callable[[_RuleBatch], Column]
    ) -> tuple[DataFrame, dict[str, _RuleBatch]]:
        """Return the entries with one match column per batch, and the batches by column name."""
        batches: dict[str, _RuleBatch] = {}
        for rules in self.pages():
            if batches:
                entries = materialize(entries)
            batch = _RuleBatch(
                self.table.sparkSession, [rule for rule in rules if rule.can_match]
            )
            name = f"_page{len(batches)}"
            entries = batch.mark(entries, name, build_match_expr(batch))
            batches[name] = batch
        return entries, batches


class _RuleBatch:
    """Builds match expressions for a bounded batch of rules, identified by their position."""

    def __init__(self, spark: SparkSession, rules: Sequence[Rule]):
        self._python_patterns: dict[str, dict[str, str]] = defaultdict(dict)

        def route_regex(condition: Condition) -> Condition:
            if condition.op != "regex" or patterns.is_spark_compatible(
                spark, condition.operand
            ):
                return condition
            pattern_ids = self._python_patterns[condition.field]
            pattern_id = pattern_ids.setdefault(
                condition.operand, str(len(pattern_ids))
            )
            return Condition(condition.field, _PYTHON_REGEX, pattern_id)

        rules = [
            rule._replace(conditions=tuple(map(route_regex, rule.conditions)))
            for rule in rules
        ]
        self._rules = rules
        searchable = enumerate(rules if len(rules) > KEYWORD_SEARCH_RULES else ())
        self._searched = {
            i: cond for i, rule in searchable if (cond := rule.telling_condition)
        }
        self._tried = {
            i: rule for i, rule in enumerate(rules) if i not in self._searched
        }
        self._kinds = sorted(
            {(c.field, c.op) for rule in rules for c in rule.conditions}
        )
        self._fields = sorted({field for field, _ in self._kinds})

    def first_match(self) -> Column:
        """Return the position of the first matching rule, or null if none matches."""
        branches = (
            f"WHEN {self._holds(rule)} THEN {i}" for i, rule in self._tried.items()
        )
        case_expr = F.expr(
            f"CASE {' '.join(branches)} END" if self._tried else "CAST(NULL AS INT)"
        )
        return (
            F.least(case_expr, F.array_min(self._confirmed()))
            if self._searched
            else case_expr
        )

    def all_matches(self) -> Column:
        """Return all matching positions as a space-separated string, a cheap grouping key."""
        match_exprs = (
            f"IF({self._holds(rule)}, '{i}', NULL)" for i, rule in self._tried.items()
        )
        direct_matches = F.expr(f"concat_ws(' ', {', '.join(match_exprs) or 'NULL'})")
        if not self._searched:
            return direct_matches
        return F.concat_ws(" ", direct_matches, self._confirmed().cast("array<string>"))

    def verdict(self, position: Column) -> Column:
        """Look up the ``rule_no`` and ``category`` of the rule at ``position``."""
        lookup = [
            {"rule_no": rule.rule_no, "category": rule.category} for rule in self._rules
        ]
        return array_literal(lookup, _VERDICTS_TYPE)[position]

    def verdicts(self, positions: Column) -> Column:
        """Convert an ``all_matches`` result to ordered ``(rule_no, category)`` structs."""
        position_array = F.array_remove(F.split(positions, " "), "").cast("array<int>")
        return F.transform(F.sort_array(position_array), self.verdict)

    def mark(self, entries: DataFrame, name: str, match_expr: Column) -> DataFrame:
        """Add ``match_expr`` as column ``name``, computing each field variant once per entry."""
        col_name = self._form
        derived = {}
        for field, op in self._kinds:
            if _TESTS[op][0] == "trimmed":
                derived[col_name(field, "trimmed")] = codegen_barrier(
                    strip(col_name(field, "lowered"))
                )
            elif _TESTS[op][0] == "number":
                derived[col_name(field, "number")] = codegen_barrier(
                    parse_number(col_name(field, "raw"))
                )
            elif op == _PYTHON_REGEX:
                regex_udf = _build_regex_matcher(self._python_patterns[field])
                derived[col_name(field, "found")] = regex_udf(col_name(field, "raw"))
        steps = [
            {
                col_name(field, "raw"): _field_text(field, entries.columns)
                for field in self._fields
            },
            {
                col_name(field, "lowered"): F.lower(col_name(field, "raw"))
                for field in self._fields
            },
            derived,
            {"_candidates": self._candidates()} if self._searched else {},
            {"_finding": codegen_barrier(match_expr)},
        ]
        for step in filter(None, steps):
            entries = entries.withColumns(step)
        return entries.withColumn(name, pushdown_barrier(F.col("_finding"))).drop(
            *itertools.chain(*steps)
        )

    def _form(self, field: str, variant: str) -> str:
        return f"_{variant}{self._fields.index(field)}"

    def _test(self, field: str, op: str, operand_sql: str) -> str:
        variant, template = _TESTS[op]
        return template.format(self._form(field, variant), operand_sql)

    def _holds(self, rule: Rule) -> str:
        predicates = (
            self._test(c.field, c.op, _operand_literal(c))
            for c in _sort_conditions_by_cost(rule)
        )
        return " AND ".join(predicates) or "TRUE"

    def _candidates(self) -> Column:
        """Return the positions of the indexed rules whose keyword occurs in any searched field."""
        keyword_index = defaultdict(list)
        for position, condition in self._searched.items():
            keyword_index[condition.keyword].append(position)
        text_cols = {
            self._form(condition.field, "raw") for condition in self._searched.values()
        }
        return _build_keyword_matcher(dict(keyword_index))(
            F.concat_ws("\n", *sorted(text_cols))
        )

    def _confirmed(self) -> Column:
        """Filter the candidates to full matches, reading their conditions from a lookup array."""
        kind_ids = {kind: i for i, kind in enumerate(self._kinds)}
        condition_specs = [
            [
                {"kind": kind_ids[c.field, c.op], "text": c.text, "number": c.number}
                for c in conditions
            ]
            for conditions in map(_sort_conditions_by_cost, self._rules)
        ]
        lookup = (
            f"from_json({_text_literal(json.dumps(condition_specs))}, '{_TESTS_TYPE}')"
        )
        branches = []
        for (field, op), kind_id in kind_ids.items():
            operand = "test.number" if op in NUMBER_OPERATORS else "test.text"
            branches.append(f"WHEN {kind_id} THEN {self._test(field, op, operand)}")
        predicate = f"CASE test.kind {' '.join(branches)} END"
        return F.expr(
            f"filter(_candidates, i -> forall({lookup}[i], test -> {predicate}))"
        )


def _collect_first_batch(table: DataFrame) -> list[Rule]:
    return [Rule.of(*row) for row in table.orderBy("rule_no").take(PAGE_RULES)]


def _sort_conditions_by_cost(rule: Rule) -> list[Condition]:
    return sorted(rule.conditions, key=lambda condition: condition.op == "regex")


def _field_text(field: str, columns: Sequence[str]) -> Column:
    """Resolve a rule field to a string column, null where the entry lacks the field."""
    column = FIELD_COLUMNS.get(field)
    if column in columns:
        return (
            normalise_decimal_separator(column) if field == "Amount" else F.col(column)
        )
    # Entries read from files also expose their extra columns, except Title, already renamed to Notes.
    if column is None and field != "Title" and {"header", "cells"} <= set(columns):
        return cell("cells", find_column_position("header", field))
    return F.lit(None).cast("string")


def _build_keyword_matcher(
    keyword_index: dict[str, list[int]],
) -> Callable[[Column], Column]:
    """Build a UDF that returns the rule positions for the keywords found in a string column."""

    @F.arrow_udf("array<int>")
    def match_keywords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for keyword, positions in keyword_index.items():
            automaton.add_word(keyword, positions)
        automaton.make_automaton()
        for batch in batches:
            encoded = batch.dictionary_encode()
            matches = [
                sorted(
                    {
                        i
                        for _, positions in automaton.iter(normalize_for_search(text))
                        for i in positions
                    }
                )
                for text in encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            yield pa.array(matches, pa.list_(pa.int32())).take(encoded.indices)

    return match_keywords


def _build_regex_matcher(pattern_ids: dict[str, str]) -> Callable[[str], Column]:
    """Build a UDF that returns the IDs of the Python regexes that match a string column."""

    @F.arrow_udf("array<string>")
    def match_regexes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compiled = {
            pattern_id: re.compile(text, re.IGNORECASE)
            for text, pattern_id in pattern_ids.items()
        }
        for batch in batches:
            encoded = batch.dictionary_encode()
            matches = [
                [
                    pattern_id
                    for pattern_id, pattern in compiled.items()
                    if pattern.search(text)
                ]
                for text in encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            yield pa.array(matches, pa.list_(pa.string())).take(encoded.indices)

    return match_regexes


def _text_literal(text: str) -> str:
    """Hex-encode text as a SQL string that needs no escaping, regardless of parser settings."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def _operand_literal(condition: Condition) -> str:
    if condition.op in NUMBER_OPERATORS:
        return f"{condition.number!r}D"
    return _text_literal(condition.text)
