"""Expected results for a data directory, computed with the pure Python reference implementation."""

from tests import by_hand
from tests.helpers import read_table_rows


def account_entries(data_dir):
    return by_hand.build_table_entries(read_table_rows(data_dir, "account_rows"))


def stored_rules(data_dir, ruleset="current"):
    return by_hand.select_ruleset(read_table_rows(data_dir, "category_rules"), ruleset)


def account_ledger(data_dir):
    return by_hand.build_inbox_ledger(
        read_table_rows(data_dir, "account_inbox"), stored_rules(data_dir)
    )


def card_ledger(data_dir):
    return by_hand.build_card_inbox_ledger(
        read_table_rows(data_dir, "card_inbox"), stored_rules(data_dir)
    )


def statements(data_dir):
    return [
        by_hand.statement(file) for file in read_table_rows(data_dir, "account_inbox")
    ]


def card_statements(data_dir):
    return [
        by_hand.card_statement(file) for file in read_table_rows(data_dir, "card_inbox")
    ]
