"""Data model and validation for rules and their conditions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from kassebog.functions.amounts import AMOUNT_LIMIT, DECIMAL_NUMBER
from kassebog.functions.text import WHITE_SPACE
from kassebog.rules import patterns

# Default category for unmatched entries and for rules that do not specify one.
UNCATEGORIZED = "Uncategorized"

# Supported condition operators.
LITERAL_OPERATORS = ("contains", "equals", "startswith", "endswith")
NUMBER_OPERATORS = ("greater_than", "less_than")
OPERATORS = (*LITERAL_OPERATORS, "regex", *NUMBER_OPERATORS)

# Maps the field names used in conditions to entry columns.
FIELD_COLUMNS = {
    "Notes": "notes",
    "Person": "person",
    "Type": "entry_type",
    "Year": "year",
    "Month": "month",
    "Amount": "amount_dkk",
    "Amount DKK": "amount_dkk",
    "Booking date": "booking_date",
    "Sender": "sender",
    "Recipient": "recipient",
    "Balance": "balance",
    "Currency": "currency",
}

# Validation problem codes, most severe first.
ERRORS = ("no_list", "incomplete", "bad_pattern")
WARNINGS = ("unknown_operator", "bad_number", "unknown_field", "unreachable")


class Condition(NamedTuple):
    """A predicate on a single field."""

    field: str | None = None
    op: str | None = None
    operand: str | None = None

    @property
    def problem(self) -> str | None:
        """The condition's most severe validation problem, or None if it is valid."""
        if None in self:
            return "incomplete"
        if self.op == "regex" and not patterns.is_valid(self.operand):
            return "bad_pattern"
        if self.op not in OPERATORS:
            return "unknown_operator"
        if self.op in NUMBER_OPERATORS and self.number is None:
            return "bad_number"
        return None if self.field in FIELD_COLUMNS else "unknown_field"

    @property
    def can_hold(self) -> bool:
        """Whether any entry could match. An unknown field may be an extra source file column."""
        return self.problem in (None, "unknown_field")

    @property
    def number(self) -> float | None:
        """The operand parsed as a number, or None if it is non-numeric or out of range."""
        text = self.operand.strip(WHITE_SPACE)
        if re.fullmatch(DECIMAL_NUMBER, text) and abs(float(text)) < AMOUNT_LIMIT:
            return float(text)
        return None

    @property
    def text(self) -> str:
        """The operand normalized for string comparison, or translated to a Spark regex."""
        if self.op == "regex":
            return patterns.to_spark_regex(self.operand)
        lowered = self.operand.lower()
        return lowered if self.op == "contains" else lowered.strip(WHITE_SPACE)

    @property
    def keyword(self) -> str:
        """A substring of every matching value after ``normalize_for_search``; may be empty."""
        if self.op == "regex":
            return normalize_for_search(patterns.extract_required_literal(self.operand))
        return normalize_for_search(self.text) if self.op in LITERAL_OPERATORS else ""


class Rule(NamedTuple):
    """Assigns a category to entries that meet all conditions. ``conditions=None`` is invalid."""

    rule_no: int
    category: str
    conditions: tuple[Condition, ...] | None

    @classmethod
    def of(
        cls, rule_no: int, category: str | None, conditions: Iterable[Sequence] | None
    ) -> Rule:
        """Build a rule from the values of a rule table row."""
        if conditions is not None:
            conditions = tuple(Condition(*(values or ())) for values in conditions)
        return cls(rule_no, UNCATEGORIZED if category is None else category, conditions)

    @property
    def problem(self) -> str | None:
        """The most severe validation problem of the rule in isolation, or None if it is valid."""
        if self.conditions is None:
            return "no_list"
        problems = {condition.problem for condition in self.conditions}
        return next(
            (problem for problem in ERRORS + WARNINGS if problem in problems), None
        )

    @property
    def can_match(self) -> bool:
        return self.conditions is not None and all(c.can_hold for c in self.conditions)

    @property
    def telling_condition(self) -> Condition | None:
        """The condition with the longest keyword, or None if no condition has one."""
        with_keyword = (condition for condition in self.conditions if condition.keyword)
        return max(
            with_keyword, key=lambda condition: len(condition.keyword), default=None
        )


def normalize_for_search(text: str) -> str:
    """Normalize case so that strings any operator could treat as equivalent compare equal."""
    return text.lower().upper().replace("\N{COMBINING DOT ABOVE}", "")
