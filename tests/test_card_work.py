"""Test that statement-level values are computed once per card statement, not per purchase."""

from pathlib import Path

from kassebog.plans.card_job import build_card_job
from kassebog.sources.card_files import read_card_blocks
from kassebog.sources.tables import DELIVERY_SCHEMA
from tests.helpers import create_df

# Synthetic statements: a year rollover, an invalid date, a purchase with no amount, an empty
# file and an unreadable file.
STATEMENTS = [
    b"31/12: A 1,00\n31/12: A 1,00\n02/01: B\n. EUR 1,00 7,50\n",
    b"31/12: A 1,00\n02/01: B 2,00\n30/02: C 3,00\n",
    b"31/12: A 1,00\n02/01: B 2,00\n30/02: LOST\n",
    b"",
    None,
]


def deliveries(spark):
    rows = [
        {"file_id": i, "file_name": "a.txt", "content": data}
        for i, data in enumerate(STATEMENTS)
    ]
    return create_df(spark, rows, DELIVERY_SCHEMA)


def test_line_pairing_appears_once_in_query_plan(spark, capsys):
    read_card_blocks(deliveries(spark), 2025).explain()
    assert capsys.readouterr().out.count("zip_with(") == 1


def test_infers_year_and_date_order_from_purchases(spark):
    blocks = read_card_blocks(deliveries(spark), 2025).orderBy("file_id").collect()
    assert [
        (len(block.purchases), block.december_year, block.month_first)
        for block in blocks
    ] == [
        (3, 2024, False),
        (3, 2025, True),
        (2, 2024, False),
        (0, 2025, False),
        (0, 2025, False),
    ]
