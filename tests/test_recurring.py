"""Test deduplication and recurring payments, which share a shuffle, on edge cases and hot keys."""

import datetime
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassebog.functions.amounts import as_money
from kassebog.operators.overlaps import deduplicate_entries
from kassebog.operators.recurring import payee_month, find_recurring_payments
from tests.helpers import assert_same_rows, create_df, collect_dicts

ENTRY_SCHEMA = (
    "file_name string, row_no bigint, arrived_at timestamp, person string, booked_on date, "
    "kind string, amount_dkk string, notes string"
)


def make_monthly_entries(notes, **overrides):
    defaults = {
        "file_name": "a.csv",
        "person": "Vek",
        "kind": "expenses",
        "amount_dkk": "10,0",
    }
    return [
        defaults
        | {"notes": notes, "row_no": n, "booked_on": datetime.date(2025, n, 5)}
        | overrides
        for n in (1, 2, 3)
    ]


@pytest.fixture
def entries(spark):
    # Synthetic test transactions.
    rows = [
        *make_monthly_entries("Rent"),
        *make_monthly_entries("Rent", file_name="again.csv"),
        *make_monthly_entries("No holder", person=None),
        *make_monthly_entries("Twice") * 2,
        *make_monthly_entries("Gym"),
        *make_monthly_entries("\xa0GYM ", file_name="again.csv"),
        *(
            entry
            for row_no in range(9)
            for entry in make_monthly_entries("Bus", row_no=row_no)
        ),
        *make_monthly_entries(None),
        *make_monthly_entries(" "),
        *make_monthly_entries("Rent", booked_on=None),
    ]
    return create_df(spark, rows, ENTRY_SCHEMA)


def test_grouping_keys_do_not_change_deduplication_result(entries, any_limits):
    baseline = deduplicate_entries(entries)
    expected = collect_dicts(baseline)
    assert sorted(row["n_copies"] for row in expected) == [1] * 51 + [2] * 3
    assert_same_rows(
        deduplicate_entries(entries, payee_month()).select(*baseline.columns), expected
    )


@pytest.mark.parametrize("groups", [dict, payee_month])
def test_recurring_series_requires_notes_and_one_dated_payment_per_month(
    entries, groups, any_limits
):
    expenses = deduplicate_entries(entries, groups()).withColumn(
        "amount", as_money("amount_dkk")
    )
    expected_period = (datetime.date(2025, 1, 1), datetime.date(2025, 3, 1), 3)
    expected_amounts = (Decimal(10), Decimal(10), Decimal(30))
    assert find_recurring_payments(expenses).orderBy("note_key").collect() == [
        (None, "no holder", *expected_period, *expected_amounts),
        ("Vek", "rent", *expected_period, *expected_amounts),
    ]


def test_window_group_limit_is_applied_before_shuffle(entries, capsys):
    find_recurring_payments(
        entries.repartition(2).withColumn("amount", F.lit(10))
    ).explain()
    assert re.search(r"WindowGroupLimit .*, 2, Partial", capsys.readouterr().out)
