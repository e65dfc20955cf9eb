"""Upsert deliveries into a ledger, keeping the latest valid delivery for each file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.operators.skew import SkewJoinLookup
from kassebog.plans.account_job import LEDGER, Categorizer
from kassebog.plans.inbox_job import ACCOUNT
from kassebog.session import materialize_and_sum
from kassebog.sinks.store import Store, Table
from kassebog.sources.deliveries import DELIVERY, is_ok, get_latest_deliveries
from kassebog.sources.statements import statement_blocks, statement_entries

CURRENT_DELIVERIES = Table(
    "standing",
    "file_id bigint, file_name string, arrived_at timestamp",
    key=("file_name",),
)


def upsert_deliveries(
    store: Store,
    deliveries: DataFrame,
    categorizer: Categorizer,
    free_form_dates: bool = False,
) -> int:
    """Upsert deliveries, in any order and over any number of runs. Return the number applied.

    A delivery is applied if it is valid and newer than the current one for its file name. Only
    the entries of applied deliveries are categorised and written.
    """
    blocks = statement_blocks(deliveries)
    current_deliveries = store.read(CURRENT_DELIVERIES)
    candidates = (
        blocks.filter(is_ok()).select(*DELIVERY).unionByName(current_deliveries)
    )
    new_deliveries = get_latest_deliveries(candidates).join(
        current_deliveries, "file_id", "left_anti"
    )
    upserts, n_upserts = materialize_and_sum(new_deliveries, F.lit(1))
    if n_upserts:
        upsert_blocks = SkewJoinLookup.of(upserts.select("file_id"), "file_id").join(
            blocks, ["block"], "inner"
        )
        ledger = categorizer.categorize(
            statement_entries(upsert_blocks, free_form_dates)
        )
        with store.run("upsert") as run:
            run.add(CURRENT_DELIVERIES, upserts)
            run.add(LEDGER, ledger.withColumn("source", F.lit(ACCOUNT)))
    return n_upserts


def read_current_ledger(store: Store) -> DataFrame:
    """Read the ledger entries of the current delivery for each file name."""
    version = store.version()
    current_lookup = SkewJoinLookup.of(
        store.read(CURRENT_DELIVERIES, version).select("file_id"), "file_id"
    )
    return current_lookup.join(store.read(LEDGER, version), ["row_no"], "inner")
