"""Store a ledger and recategorise its entries when the rule list changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.rules.checking import require_rules
from kassebog.rules.matching import RuleList
from kassebog.sinks.store import Store, Table

log = logging.getLogger(__name__)

# The table stores every field that a rule can match on, so the statements need not be reread.
REVISABLE_LEDGER = Table(
    "revisable_ledger",
    "file_name string, row_no bigint, kind string, year string, month string, amount_dkk string, "
    "person string, entry_type string, notes string, booking_date string, sender string, "
    "recipient string, balance string, currency string, category string, "
    "previous_category string, revision int",
    key=("file_name", "row_no"),
)


def store_ledger(store: Store, ledger: DataFrame) -> None:
    """Store categorised entries at revision 1."""
    initial_revision_cols = {
        "previous_category": F.lit(None).cast("string"),
        "revision": F.lit(1),
    }
    store.replace(REVISABLE_LEDGER, ledger.withColumns(initial_revision_cols))


def recategorize(store: Store, rules: RuleList) -> int:
    """Write a new revision of the entries whose category changes, and return their count."""
    require_rules(rules)
    stored = store.read(REVISABLE_LEDGER).withColumn(
        "previous_category", F.col("category")
    )
    changed = rules.categorize(stored).filter(
        F.col("category") != F.col("previous_category")
    )
    revised = changed.withColumn("revision", F.col("revision") + 1)
    with store.run("recategorize") as run:
        n_changed = run.add(REVISABLE_LEDGER, revised).count()
    log.info("%d entries in %s have changed category", n_changed, store.root)
    return n_changed
