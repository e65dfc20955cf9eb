"""Integration tests for the batch jobs, run against the local filesystem."""

import csv
import os
import time
from pathlib import Path

import pytest
from kassebog.plans import recategorize, redelivery
from kassebog.plans.card_job import build_card_job, get_entry_folder
from kassebog.queries import inputs, jobs
from kassebog.sinks.spreadsheets import LEDGER_HEADERS, export_ledger
from kassebog.sinks.store import Store
from kassebog.sources import inbox
from kassebog.sources.tables import read_table
from tests import by_hand
from tests.expected import (
    account_entries,
    account_ledger,
    card_ledger,
    card_statements,
    statements,
    stored_rules,
)
from tests.helpers import assert_same_rows

HEADER = "Booking date;Amount;Title\n"


def latest_file_ids(files):
    groups = by_hand.group_rows(
        (file for file in files if file["status"] == "ok"), "file_name"
    )
    return {
        max((file["arrived_at"], file["file_id"]) for file in group)[1]
        for group in groups
    }


def summarize_entries(entries):
    n_uncategorized = sum(entry["category"] == "Uncategorized" for entry in entries)
    total = by_hand.total(entries)
    return {"n_rows": len(entries), "n_uncategorized": n_uncategorized, "total": total}


def list_file_names(folder):
    return sorted(path.name for path in Path(folder).iterdir() if path.is_file())


def test_account_job(spark, data_dir):
    assert_same_rows(jobs.account_job_rules(spark, data_dir), account_ledger(data_dir))


def test_account_job_reads_large_files_in_chunks(spark, odd_dir, tiny_limits):
    assert_same_rows(jobs.account_job_rules(spark, odd_dir), account_ledger(odd_dir))


def test_quarantine_contains_all_rejected_files_and_records(spark, odd_dir):
    expected = []
    for file in statements(odd_dir):
        if file["status"] == "failed":
            null_fields = dict.fromkeys(["booking_date", "amount", "title"])
            expected.append(file | null_fields | {"row_no": 0})
        for record in file["records"] if file["status"] == "ok" else ():
            amount = by_hand.parse_amount(record["amount"])
            reason = (
                "zero" if amount == 0 else "unreadable" if record["amount"] else "empty"
            )
            expected += [] if amount else [record | {"reason": reason}]
    assert_same_rows(jobs.account_job_quarantine(spark, odd_dir), expected)


def test_export_reports_each_output_with_its_folder(spark, tmp_path, tiny_limits):
    column_exprs = (f"'x' AS {name}" for name in LEDGER_HEADERS)
    kind_expr = "if(id = 0, 'income', 'expenses') AS kind"
    ledger = spark.range(8).selectExpr(
        "'a.csv' AS file_name", "id AS row_no", kind_expr, *column_exprs
    )
    report = sorted(export_ledger(ledger, Store(spark, str(tmp_path))).collect())
    assert [(row.kind, *row[3:]) for row in report] == [
        ("expenses", 3, 7),
        ("income", 1, 1),
    ]
    assert [len(list_file_names(tmp_path / row.folder)) for row in report] == [3, 1]


def test_card_job(spark, odd_dir, any_limits):
    expected = [
        purchase for file in card_statements(odd_dir) for purchase in file["purchases"]
    ]
    assert_same_rows(jobs.card_job(spark, odd_dir), expected)


def test_card_to_ledger_job_handles_split_files(spark, odd_dir, tiny_limits):
    assert_same_rows(jobs.card_to_ledger_job(spark, odd_dir), card_ledger(odd_dir))


def test_account_and_card_jobs_write_to_same_ledger(spark, small_dir):
    ledgers = {"account": account_ledger(small_dir), "card": card_ledger(small_dir)}
    expected = [
        entries[0] | summarize_entries(entries) | {"source": source}
        for source, ledger in ledgers.items()
        for entries in by_hand.group_rows(ledger, "file_id", "kind")
    ]
    assert_same_rows(jobs.household_run(spark, small_dir), expected)


def test_resumed_job_matches_uninterrupted_run(spark, odd_dir):
    ledger = account_ledger(odd_dir)
    expected = [
        summarize_entries(
            [e for e in ledger if (e["file_id"], e["kind"]) == (file["file_id"], kind)]
        )
        | {"file_id": file["file_id"], "kind": kind}
        for file in statements(odd_dir)
        for kind in ("income", "expenses")
        if file["status"] == "ok"
    ]
    assert_same_rows(jobs.account_job_resume(spark, odd_dir), expected)


def test_deliveries_are_archived_replaced_or_left_in_inbox(spark, odd_dir):
    expected = []
    for source, files in (
        ("account", statements(odd_dir)),
        ("card", card_statements(odd_dir)),
    ):
        latest_ids = latest_file_ids(files)
        for file in files:
            destination = "archive" if file["file_id"] in latest_ids else "replaced"
            location = destination if file["status"] == "ok" else "inbox"
            n_bytes = None if location == "replaced" else len(file["content"])
            expected.append(
                file | {"source": source, "location": location, "n_bytes": n_bytes}
            )
    assert_same_rows(jobs.inbox_archive_state(spark, odd_dir), expected)


def test_upsert_keeps_latest_valid_delivery_per_file_name(spark, odd_dir):
    latest_ids = latest_file_ids(statements(odd_dir))
    expected = [
        entry for entry in account_ledger(odd_dir) if entry["file_id"] in latest_ids
    ]
    assert_same_rows(jobs.ledger_upsert_redelivered(spark, odd_dir), expected)


def test_upsert_is_idempotent(spark, small_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    rules = inputs.rules(spark, small_dir)
    deliveries = read_table(spark, small_dir, "account_inbox")
    upsert_counts = [
        redelivery.upsert_deliveries(store, deliveries, rules) for _ in range(2)
    ]
    assert upsert_counts == [len(latest_file_ids(statements(small_dir))), 0]


def test_recategorize_increments_revision_only_on_change(
    spark, odd_dir, tmp_path, monkeypatch
):
    entries = account_entries(odd_dir)
    old_ledger = by_hand.categorize_entries(entries, stored_rules(odd_dir))
    new_ledger = by_hand.categorize_entries(entries, stored_rules(odd_dir, "draft"))
    expected = [
        (
            after | {"previous_category": None, "revision": 1}
            if after["category"] == before["category"]
            else after | {"previous_category": before["category"], "revision": 2}
        )
        for before, after in zip(old_ledger, new_ledger)
    ]
    store = Store(spark, str(tmp_path))
    monkeypatch.setattr(inputs, "fresh_store", lambda *_: store)
    assert_same_rows(jobs.ledger_recategorize_merge(spark, odd_dir), expected)
    assert recategorize.recategorize(store, inputs.rules(spark, odd_dir, "draft")) == 0


def test_ledger_csv_export_round_trips(spark, odd_dir, any_limits):
    entries = account_entries(odd_dir)
    ledger = by_hand.categorize_entries(
        sorted(entries, key=lambda e: e["row_no"]), stored_rules(odd_dir)
    )
    expected = [
        entry | {"record_no": record_no}
        for output_rows in by_hand.group_rows(ledger, "file_name", "kind")
        for record_no, entry in enumerate(output_rows, 1)
    ]
    assert_same_rows(jobs.ledger_csv_export(spark, odd_dir), expected)
