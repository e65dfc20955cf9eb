"""Tests that queries write side outputs to the given directory and read their input only once."""

import pytest
from pyspark.sql import functions as F

from kassebog.queries import accounts, cards, features, rules
from kassebog.sinks.store import Store, Table
from kassebog.sources.tables import RULE_SCHEMA, read_table
from tests import by_hand
from tests.helpers import assert_same_rows, read_table_rows

UNREADABLE_REASONS = ("encoding", "malformed", "columns")


def stored(spark, output_dir, table_name, schema):
    return Store(spark, str(output_dir)).read(Table(table_name, schema))


@pytest.mark.parametrize(
    ("scan", "source", "judge", "table"),
    [
        (
            accounts.account_csv_scan,
            "account_inbox",
            by_hand.statement,
            "failed_statements",
        ),
        (
            cards.card_text_scan,
            "card_inbox",
            by_hand.card_statement,
            "failed_card_statements",
        ),
        (
            features.training_csv_scan,
            "training_uploads",
            by_hand.label_file,
            "failed_label_files",
        ),
    ],
)
def test_scan_records_failed_files(
    spark, odd_dir, tmp_path, scan, source, judge, table
):
    scan(spark, odd_dir, output_dir=str(tmp_path))
    failed = [
        result
        for result in map(judge, read_table_rows(odd_dir, source))
        if result["reason"] in UNREADABLE_REASONS
    ]
    assert failed
    assert_same_rows(
        stored(spark, tmp_path, table, "file_id bigint, reason string"), failed
    )


def test_rule_pruning_writes_retained_rules(spark, odd_dir, tmp_path):
    retained_df = rules.rule_pruning(spark, odd_dir, output_dir=str(tmp_path)).filter(
        "kept"
    )
    written_df = stored(spark, tmp_path, "pruned_rules", RULE_SCHEMA)
    assert sorted(written_df.select("rule_no").collect()) == sorted(
        retained_df.select("rule_no").collect()
    )


@pytest.mark.parametrize(
    ("module", "name", "source"),
    [
        (accounts, "account_csv_scan", "account_inbox"),
        (accounts, "account_file_status", "account_inbox"),
        (cards, "card_text_scan", "card_inbox"),
        (cards, "card_file_status", "card_inbox"),
        (features, "training_csv_scan", "training_uploads"),
        (features, "training_file_status", "training_uploads"),
    ],
)
def test_file_contents_are_read_once(spark, odd_dir, monkeypatch, module, name, source):
    read_count = spark.sparkContext.accumulator(0)

    @F.arrow_udf("binary")
    def count_reads(contents):
        read_count.add(len(contents))
        return contents

    files_df = read_table(spark, odd_dir, source).withColumn(
        "content", count_reads("content")
    )
    monkeypatch.setattr(module, "read_spread", lambda *_: files_df)
    getattr(module, name)(spark, odd_dir).collect()
    assert read_count.value == len(read_table_rows(odd_dir, source))
