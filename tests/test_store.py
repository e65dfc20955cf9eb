"""Tests for the output store: commits, upserts, overwrites and compaction."""

import pytest
from pyspark.sql import functions as F

from kassebog.errors import ConcurrentRunError
from kassebog.session import create_local_df
from kassebog.sinks import store as stores
from kassebog.sinks.store import Store, Table
from kassebog.storage import Location

SCHEMA = "name string, n bigint"
LOG_TABLE = Table("log", SCHEMA)
LATEST_TABLE = Table("latest", SCHEMA, key=("name",))
SUMS_TABLE = Table(
    "sums", SCHEMA, combine=lambda df: df.groupBy("name").agg(F.sum("n").alias("n"))
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def add(store, tables, **values):
    with store.run() as run:
        for table in tables:
            run.add(table, create_local_df(store.spark, list(values.items()), SCHEMA))


def content(store, table):
    return sorted(store.read(table).collect())


@pytest.mark.parametrize("max_parts", [2, 64])
def test_rows_are_appended_upserted_or_aggregated(store, monkeypatch, max_parts):
    monkeypatch.setattr(stores, "MAX_PARTS", max_parts)
    assert content(store, LATEST_TABLE) == []
    for values in ({"a": 1, "b": 2}, {"b": 3, "c": 4}, {"c": 5}):
        add(store, [LOG_TABLE, LATEST_TABLE, SUMS_TABLE], **values)

    assert content(store, LOG_TABLE) == [
        ("a", 1),
        ("b", 2),
        ("b", 3),
        ("c", 4),
        ("c", 5),
    ]
    assert content(store, LATEST_TABLE) == [("a", 1), ("b", 3), ("c", 5)]
    assert content(store, SUMS_TABLE) == [("a", 1), ("b", 5), ("c", 9)]


def test_long_history_is_compacted_and_read_without_directory_listing(
    store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    monkeypatch.delattr(Location, "names")
    for n in range(10):
        assert store.version() == n
        add(store, [LOG_TABLE, SUMS_TABLE], a=n)

    assert content(store, LOG_TABLE) == [("a", n) for n in range(10)]
    assert content(store, SUMS_TABLE) == [("a", 45)] and store.read(
        SUMS_TABLE, 4
    ).collect() == [("a", 6)]
    for table in (LOG_TABLE, SUMS_TABLE):
        assert (
            len({path.rpartition("/")[0] for path in store.read(table).inputFiles()})
            == 2
        )


def test_replace_overwrites_rows_and_preserves_earlier_snapshots(spark, store):
    add(store, [LOG_TABLE], a=1)
    snapshot_df = store.read(LOG_TABLE)
    store.replace(LOG_TABLE, create_local_df(spark, [("b", 2)], SCHEMA))
    assert content(store, LOG_TABLE) == [("b", 2)] and snapshot_df.collect() == [
        ("a", 1)
    ]


def test_conflicting_concurrent_run_is_not_committed(spark, store):
    with pytest.raises(ConcurrentRunError), store.run() as slow_run:
        slow_run.add(LOG_TABLE, create_local_df(spark, [("slow", 1)], SCHEMA))
        add(store, [LOG_TABLE], fast=2)
    assert content(store, LOG_TABLE) == [("fast", 2)]
