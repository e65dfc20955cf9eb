"""Tests for balance checks, recurring payments and spreadsheet dates against a Python reference."""

import datetime
import itertools
from collections import Counter
from decimal import Decimal

from kassebog.queries import accounts, budget
from tests import by_hand
from tests.expected import account_entries
from tests.helpers import read_table_rows


def parse_signed_amount(text):
    if (value := by_hand.parse_amount(text)) is None:
        return None
    return by_hand.parse_money(by_hand.format_amount(value)).copy_sign(Decimal(value))


def find_balance_mismatches(rows, order):
    mismatches = []
    for older, newer in itertools.pairwise(rows):
        before = parse_signed_amount(older["balance"])
        after = parse_signed_amount(newer["balance"])
        amount = parse_signed_amount(newer["amount"]) or 0
        if None not in (before, after) and (delta := after - before) != amount:
            row_key = (newer["file_name"], newer["row_no"])
            mismatches.append((*row_key, order, amount, delta, delta - amount))
    return mismatches


def test_balance_check_matches_reference(spark, medium_dir):
    expected = []
    for rows in by_hand.group_rows(
        read_table_rows(medium_dir, "account_rows"), "file_name"
    ):
        rows.sort(key=lambda row: row["row_no"])
        expected += min(
            find_balance_mismatches(rows, "oldest_first"),
            find_balance_mismatches(rows[::-1], "newest_first"),
            key=len,
        )
    assert len({row[2] for row in expected}) == 2
    assert sorted(
        accounts.statement_balance_check(spark, medium_dir).collect()
    ) == sorted(expected)


def test_recurring_payments_match_reference(spark, medium_dir):
    entries = account_entries(medium_dir)
    monthly_entries = {}
    expenses = [
        entry for entry in entries if entry["kind"] == "expenses" and entry["booked_on"]
    ]
    for group in by_hand.group_rows(
        expenses, "person", "booked_on", "amount_dkk", "notes"
    ):
        entry, max_per_file = group[0], max(
            Counter(row["file_name"] for row in group).values()
        )
        payee = (entry["person"], entry["notes"].strip(by_hand.SPACE).lower())
        monthly_entries.setdefault(
            (payee, entry["booked_on"].replace(day=1)), []
        ).extend([entry] * max_per_file)

    series = []
    for (payee, month), (entry, *others) in sorted(monthly_entries.items()):
        if payee[1] and not others:
            prev_month = (month - datetime.timedelta(days=1)).replace(day=1)
            *last_key, last_amount = series[-1][-1] if series else (None, None, 0)
            if (
                last_key != [payee, prev_month]
                or abs(entry["amount"] - last_amount) > last_amount / 5
            ):
                series.append([])
            series[-1].append((payee, month, entry["amount"]))
    expected = [
        (
            *payees[0],
            months[0],
            months[-1],
            len(months),
            amounts[0],
            amounts[-1],
            sum(amounts),
        )
        for payees, months, amounts in (
            zip(*payments) for payments in series if len(payments) >= 3
        )
    ]
    assert (
        expected
        and sorted(budget.recurring_payments(spark, medium_dir).collect()) == expected
    )


def test_spreadsheet_dates_match_strptime(spark, small_dir):
    rows = accounts.spreadsheet_date_parse(spark, small_dir).collect()
    n_compared = 0
    assert len(rows) == len(read_table_rows(small_dir, "free_date_rows"))
    formats = (
        "%d %b %Y",
        "%d %B %Y",
        "%B %d, %Y",
        "%d-%b-%y",
        "%Y.%m.%d",
        "%Y-%m-%d %H:%M:%S",
    )
    for row, fmt in itertools.product(rows, formats):
        try:
            expected_date = datetime.datetime.strptime(
                row.booking_date or "", fmt
            ).date()
        except ValueError:
            continue
        if 2000 <= expected_date.year <= 2030:
            assert row.booked_on == expected_date
            n_compared += 1
    assert n_compared > 20 and sum(
        row.booked_on is not None for row in rows
    ) > 0.8 * len(rows)
