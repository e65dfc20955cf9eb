"""Reconcile statement transactions against the bank's running balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.functions.amounts import (
    MONEY,
    MONEY_TOTAL,
    as_money,
    parse_amount,
    spell_amount,
)
from kassebog.functions.evaluation import pushdown_barrier
from kassebog.operators.skew import SkewJoinLookup, with_lag
from kassebog.session import stage_as_parquet

NEWEST_FIRST = "newest_first"
OLDEST_FIRST = "oldest_first"


def find_balance_breaks(records: DataFrame) -> DataFrame:
    """Find adjacent records whose balance change does not match the booked amount.

    A break indicates a dropped, misparsed or omitted transaction. Adjacent records are compared
    only if both have a parseable balance. Banks sort statements in either direction, so each file's
    ``row_order`` is inferred as the one in which more pairs reconcile, with oldest first on a tie.
    Each break reports the newer record's ``row_no`` and ``booked`` amount, which is 0 if the record
    produces no entry.
    """
    parsed_records = (
        records.select("file_name", "row_no", "amount", "balance")
        .withColumn("amount", pushdown_barrier(parse_amount("amount")))
        .withColumn("balance", pushdown_barrier(parse_amount("balance")))
        .withColumns(
            {
                "balance": _to_signed_money("balance"),
                "booked": _to_signed_money("amount"),
            }
        )
        .withColumn("booked", F.coalesce("booked", F.lit(0).cast(MONEY)))
        .select(
            "file_name",
            "row_no",
            F.struct("row_no", "booked", "balance").alias("lower"),
        )
    )
    delta = F.col("lower.balance") - F.col("upper.balance")
    matches_oldest_first = delta == F.col("lower.booked")
    matches_newest_first = -delta == F.col("upper.booked")
    pairs = with_lag(parsed_records, "file_name", "row_no", "lower", "upper")
    pairs = stage_as_parquet(
        pairs.filter(~(matches_oldest_first & matches_newest_first)), "balance-pairs"
    )

    is_reversed = (
        F.count_if(matches_newest_first) > F.count_if(matches_oldest_first)
    ).alias("reversed")
    reversed_files = pairs.groupBy("file_name").agg(is_reversed).filter("reversed")

    def choose_by_order(
        if_newest_first: Column | str, if_oldest_first: Column | str
    ) -> Column:
        return F.when(F.col("reversed"), if_newest_first).otherwise(if_oldest_first)

    newer_record = choose_by_order(F.col("upper"), F.col("lower"))
    balance_change = choose_by_order(-delta, delta)
    return (
        SkewJoinLookup.of(reversed_files, "file_name")
        .join(pairs, ["row_no"])
        .filter(balance_change != newer_record["booked"])
        .select(
            "file_name",
            newer_record["row_no"].alias("row_no"),
            choose_by_order(NEWEST_FIRST, OLDEST_FIRST).alias("row_order"),
            newer_record["booked"].alias("booked"),
            balance_change.cast(MONEY_TOTAL).alias("balance_change"),
            (balance_change - newer_record["booked"])
            .cast(MONEY_TOTAL)
            .alias("difference"),
        )
    )


def _to_signed_money(amount_col: str) -> Column:
    """Round a parsed amount the same way as the ledger, but preserve its sign."""
    magnitude = as_money(F.nullif(spell_amount(F.col(amount_col)), F.lit("")))
    return (magnitude * F.signum(amount_col).cast("tinyint")).cast(MONEY)
