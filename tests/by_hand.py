"""Pure Python reference implementation of the library, processing one file and row at a time."""

import csv
import datetime
import io
import re
import sys
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import regex

SPACE = "".join(
    regex.findall(r"\p{White_Space}", "".join(map(chr, range(sys.maxunicode))))
)
STATEMENT_COLUMNS = {
    "Booking date": "booking_date",
    "Amount": "amount",
    "Title": "title",
    "Person": "person",
    "Type": "entry_type",
    "Sender": "sender",
    "Recipient": "recipient",
    "Balance": "balance",
    "Currency": "currency",
}
LABEL_COLUMNS = {
    "Notes": "notes",
    "Person": "person",
    "Amount": "amount",
    "Month": "month_text",
    "Year": "year_text",
    "Category": "category",
}


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def total(rows):
    return sum((row["amount"] for row in rows), Decimal("0.00"))


def number(text):
    text = (text or "").strip(SPACE)
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value + 0.0
        if set(text) <= set("0123456789+-.eE") and abs(value) < 1e16
        else None
    )


def parse_amount(text):
    return number((text or "").replace(",", "."))


def format_amount(value):
    return (
        ""
        if value is None
        else format(Decimal(repr(abs(value))), "f").replace(".", ",")
    )


def parse_money(text):
    return Decimal(text.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_account_holder(file_name):
    match = re.match("[^-]*-([^-]*)", file_name.rpartition("/")[2])
    holder = match[1].strip(SPACE) if match else ".csv"
    return "NoPerson" if holder.endswith(".csv") else holder


def tokens(text):
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


def extract_keywords(text):
    return {token for token in tokens(text) if not re.search("[0-9]", token)}


def parse_date(text, fmt):
    """Parse a date in a format such as 'd/m/y'. Return None if it is invalid or out of range."""
    width = "2" if fmt == "ymd" else "1,2"
    patterns = {
        part: f"(?P<{part}>[0-9]{{{4 if part == 'y' else width}}})" for part in "ymd"
    }
    match = re.fullmatch(
        "".join(patterns.get(char, re.escape(char)) for char in fmt), text
    )
    try:
        date = match and datetime.date(*(int(match[part]) for part in "ymd"))
    except ValueError:
        return None
    return date if date and 1678 <= date.year <= 2261 else None


def parse_file_dates(texts):
    texts = [text or "" for text in texts]
    for fmt in ("y/m/d", "d/m/y"):
        if all(parse_date(text, fmt) for text in texts if text):
            return [parse_date(text, fmt) for text in texts]
    formats = ("y/m/d", "y-m-d", "m/d/y", "d/m/y", "m.d.y", "d.m.y", "ymd")
    candidates = (
        [parse_date(text.strip(SPACE), fmt) for fmt in formats] for text in texts
    )
    return [next(filter(None, dates), None) for dates in candidates]


def read_csv(content, encoding, required_columns):
    """Parse a CSV file into (failure reason or None, records as dicts keyed by column name)."""
    try:
        lines = list(io.StringIO(content.decode(encoding) + "\nEND", newline=""))
    except UnicodeDecodeError:
        return "encoding", []
    reader, records, lines_read = csv.reader(lines, delimiter=";"), [], 0
    for values in reader:
        if "".join(lines[lines_read : reader.line_num]).strip(" \t\r\n"):
            records.append(values)
        lines_read = reader.line_num
    quotes_closed = records.pop() == ["END"]
    header, *records = records or [[]]
    if not quotes_closed or any(len(values) > len(header) for values in records):
        return "malformed", []
    if not set(required_columns) <= set(header):
        return "columns", []
    padded = (values + [""] * len(header) for values in records)
    return None, [
        {name: values[header.index(name)] for name in header} for values in padded
    ]


def _number_records(delivery, records, column_mapping):
    return [
        delivery
        | {"row_no": row_no, "cells": cells}
        | {column: cells.get(name) for name, column in column_mapping.items()}
        for row_no, cells in enumerate(records, 1)
    ]


def label_file(delivery):
    reason, records = read_csv(delivery["content"], "cp1252", LABEL_COLUMNS)
    outcome = {"status": "failed" if reason else "ok", "reason": reason}
    return (
        delivery
        | outcome
        | {"records": _number_records(delivery, records, LABEL_COLUMNS)}
    )


def statement(delivery):
    """Parse an account delivery, adding ``status``, ``reason``, ``records`` and ``entries``."""
    if not delivery["file_name"].endswith(".csv"):
        return delivery | {
            "status": "ignored",
            "reason": None,
            "records": [],
            "entries": [],
        }
    reason, records = read_csv(
        delivery["content"], "utf-8-sig", list(STATEMENT_COLUMNS)[:3]
    )
    records = _number_records(delivery, records, STATEMENT_COLUMNS)
    if records and all(parse_amount(record["amount"]) is None for record in records):
        reason = "amounts"
    outcome = {"status": "failed" if reason else "ok", "reason": reason}
    return (
        delivery
        | outcome
        | {"records": records, "entries": build_file_entries(records)}
    )


def build_file_entries(records):
    entries = []
    for record, date in zip(
        records, parse_file_dates(record["booking_date"] for record in records)
    ):
        if amount := parse_amount(record["amount"]):
            defaults = {
                "person": parse_account_holder(record["file_name"]),
                "entry_type": "Actual",
            }
            overrides = {
                name: record[name] for name in defaults if record.get(name) is not None
            }
            derived = {
                "kind": "income" if amount > 0 else "expenses",
                "booked_on": date,
                "year": str(date.year) if date else "0",
                "month": date.strftime("%b") if date else "",
                "amount_dkk": format_amount(amount),
                "amount": parse_money(format_amount(amount)),
                "notes": record["title"] or "",
            }
            entries.append(record | defaults | overrides | derived)
    return entries


def build_table_entries(records):
    return [
        entry
        for group in group_rows(records, "file_name")
        for entry in build_file_entries(group)
    ]


def get_rule_fields(entry):
    """Return the fields of an entry that rule conditions can reference."""
    extra = {
        name: text for name, text in entry.get("cells", {}).items() if name != "Title"
    }
    raw = {
        name: entry.get(name.lower())
        for name in ("Sender", "Recipient", "Balance", "Currency")
    }
    derived = {
        "Notes": entry["notes"],
        "Person": entry["person"],
        "Type": entry["entry_type"],
        "Year": entry["year"],
        "Month": entry["month"],
        "Amount": entry["amount_dkk"].replace(",", "."),
        "Amount DKK": entry["amount_dkk"],
        "Booking date": entry["booking_date"] or "",
    }
    return extra | raw | derived


def _normalize(text):
    return text.strip(SPACE).lower()


def _regex_matches(text, pattern):
    try:
        return re.search(pattern, text, re.IGNORECASE) is not None
    except re.error:
        return False


def _is_greater(left, right):
    return None not in (number(left), number(right)) and number(left) > number(right)


OPERATORS = {
    "contains": lambda text, operand: operand.lower() in text.lower(),
    "equals": lambda text, operand: _normalize(text) == _normalize(operand),
    "startswith": lambda text, operand: _normalize(text).startswith(
        _normalize(operand)
    ),
    "endswith": lambda text, operand: _normalize(text).endswith(_normalize(operand)),
    "regex": _regex_matches,
    "greater_than": _is_greater,
    "less_than": lambda text, operand: _is_greater(operand, text),
}


def _holds(fields, condition):
    field, op, operand = condition.values() if condition else (None, None, None)
    if fields.get(field) is None or op not in OPERATORS or operand is None:
        return False
    return OPERATORS[op](fields[field], operand)


def select_ruleset(rule_rows, ruleset="current"):
    selected = (rule for rule in rule_rows if rule["ruleset"] == ruleset)
    return [
        rule | {"category": "Uncategorized"} if rule["category"] is None else rule
        for rule in sorted(selected, key=lambda rule: rule["rule_no"])
    ]


def matching_rules(entry, rules):
    fields = get_rule_fields(entry)
    for rule in rules:
        if rule["conditions"] is not None and all(
            _holds(fields, c) for c in rule["conditions"]
        ):
            yield rule


def categorize_entries(entries, rules):
    no_match = {"rule_no": None, "category": "Uncategorized"}
    return [entry | next(matching_rules(entry, rules), no_match) for entry in entries]


def build_inbox_ledger(deliveries, rules):
    return categorize_entries(
        (e for file in deliveries for e in statement(file)["entries"]), rules
    )


_S, _MONEY = f"[{SPACE}]", "([0-9.]+,[0-9]{2})"
_HEADER = re.compile(f"([0-9]{{2}}/[0-9]{{2}}):{_S}+(.+?)(?:{_S}+{_MONEY})?{_S}*")
_DETAIL = re.compile(f"[.]{_S}+([A-Z]{{3}}){_S}+{_MONEY}{_S}+{_MONEY}")


def card_statement(delivery, run_year=2025):
    """Parse a card file, adding ``status``, ``reason``, non-blank ``lines`` and ``purchases``."""
    empty_result = delivery | {"lines": [], "purchases": []}
    if not delivery["file_name"].endswith(".txt"):
        return empty_result | {"status": "ignored", "reason": None}
    try:
        texts = re.split("\r\n|\r|\n", delivery["content"].decode("utf-8-sig"))
    except UnicodeDecodeError:
        return empty_result | {"status": "failed", "reason": "encoding"}
    lines = [
        delivery | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
        if text.strip(SPACE)
    ]
    matches = list(
        filter(None, (_HEADER.fullmatch(text) or _DETAIL.match(text) for text in texts))
    )
    raw_purchases = []
    for match, next_match in zip(matches, [*matches[1:], None]):
        if match.re is _HEADER and (match[3] or next_match):
            amount = match[3] or (next_match[3] if next_match.re is _DETAIL else "")
            title = match[2].strip(SPACE).removeprefix("VAREKØB - ").strip(SPACE)
            raw_purchases.append(
                (match[1], title, amount and "-" + amount.replace(".", ""))
            )
    spans_new_year = {day_month[3:] for day_month, _, _ in raw_purchases} == {
        "01",
        "12",
    }
    purchases = [
        delivery
        | {
            "entry_no": entry_no,
            "person": parse_account_holder(delivery["file_name"]),
            "booking_date": f"{day_month}/{run_year - (spans_new_year and day_month[3:] == '12')}",
            "title": title,
            "amount": amount,
        }
        for entry_no, (day_month, title, amount) in enumerate(raw_purchases, 1)
    ]
    return delivery | {
        "status": "ok",
        "reason": None,
        "lines": lines,
        "purchases": purchases,
    }


def build_card_inbox_ledger(deliveries, rules):
    entries_per_file = (
        build_file_entries(card_statement(file)["purchases"]) for file in deliveries
    )
    return categorize_entries(
        (entry for entries in entries_per_file for entry in entries), rules
    )
