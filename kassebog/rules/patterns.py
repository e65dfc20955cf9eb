"""Helpers for the patterns in regex conditions, which users write in Python regex syntax."""

from __future__ import annotations

import re
import warnings

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

_CHAR_CLASS = r"(?P<opening>\[\^?)(?P<members>\]?(?:\\.|[^\]\\])*)\]"
_ESCAPE = r"\\N\{[^}]*\}|\\U[0-9a-fA-F]{8}|\\0[0-7]{0,2}|\\[0-7]{3}|\\."
_TOKEN = re.compile(
    rf"(?P<escape>{_ESCAPE})|{_CHAR_CLASS}"
    r"|\(\?P<(?P<group>\w+)>|\(\?P=(?P<repeat>\w+)\)|(?P<comment>\(\?#[^)]*\))"
    r"|\{[0-9]+(?:,[0-9]*)?\}|\{(?P<at_most>,[0-9]*)\}|(?P<brace>\{)",
    re.DOTALL,
)
# Java's regex engine recurses for each repetition of a group, overflowing the stack on long input.
_REPEATED_GROUP = re.compile(r"\)[*+{]")
# Java does not support conditional groups and treats the ASCII and verbose flags differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"\(\?(?:\(|[imsu]*[ax])")


def is_valid(pattern: str) -> bool:
    """Return whether the pattern compiles as a Python regex."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            re.compile(pattern, re.IGNORECASE)
        except (re.error, OverflowError, RecursionError, ValueError):
            return False
    return True


def is_spark_compatible(spark: SparkSession, pattern: str) -> bool:
    """Return whether Spark evaluates a valid pattern as Python does, on input of any length."""
    masked = _mask_escapes_and_classes(pattern)
    if _REPEATED_GROUP.search(masked) or _INCOMPATIBLE_SYNTAX.search(masked):
        return False
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(to_spark_regex(pattern))
    except IllegalArgumentException:
        return False
    return True


def to_spark_regex(pattern: str) -> str:
    """Translate a valid Python pattern to a case-insensitive, Unicode-aware Java regex."""

    def translate_token(token: re.Match) -> str:
        if token["escape"]:
            return _translate_escape(token[0])
        if token["opening"]:
            members = re.sub(
                rf"(?s)\\[0-7]{{1,3}}|{_ESCAPE}|[\[\]&# ]",
                _translate_class_member,
                token["members"],
            )
            return f"{token['opening']}{members}]"
        if token["group"]:
            return f"(?<g{token['group'].encode().hex()}>"
        if token["repeat"]:
            return rf"\k<g{token['repeat'].encode().hex()}>"
        if token["at_most"]:
            return f"{{0{token['at_most']}}}"
        if token["brace"]:
            return r"\{"
        return "" if token["comment"] else token[0]

    return "(?iUd)" + _TOKEN.sub(translate_token, pattern)


def extract_required_literal(pattern: str) -> str:
    """Return a literal in every match of a valid pattern, ignoring case, or '' if uncertain."""
    if re.search(r"\\[xuUN0-9]|\(\?(?!:)", pattern):
        return ""
    masked = _mask_escapes_and_classes(pattern)
    while "(" in masked:
        masked = re.sub(r"\([^()]*\)", ".", masked)
    if "|" in masked:
        return ""
    return max(re.split(r"(?s).?(?:[?*]|\{[0-9,]*\})|[.^$+]", masked), key=len)


def _mask_escapes_and_classes(pattern: str) -> str:
    """Replace each escape sequence and character class with a dot."""
    return re.sub(rf"(?s)\\.|{_CHAR_CLASS}", ".", pattern)


def _translate_escape(escape: str) -> str:
    if escape[1] == "U":
        return rf"\x{{{escape[2:]}}}"
    if re.fullmatch(r"\\(?:0[0-7]*|[0-7]{3})", escape):
        return rf"\x{int(escape[1:], 8):02x}"
    return {r"\Z": r"\z", r"\v": r"\x0b"}.get(escape, escape)


def _translate_class_member(found: re.Match) -> str:
    member = found[0]
    if len(member) == 1:
        return f"\\{member}"
    if member[1] in "01234567":
        return rf"\x{int(member[1:], 8):02x}"
    return r"\x08" if member == r"\b" else _translate_escape(member)
