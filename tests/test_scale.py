"""Tests for cluster scalability: physical plans, data skew and the shared checkpoint directory."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kassebog.errors import SettingsError
from kassebog.operators import skew
from kassebog.queries.catalog import build_catalog
from kassebog.session import materialize_and_sum, get_shared_folder
from kassebog.sources import tables


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large-table planning by disabling auto-broadcast and AQE partition coalescing."""
    monkeypatch.setattr(tables, "SMALLEST_SPLIT_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def final_plan(spark, small_dir, as_if_large, capsys):
    def get_final_plan(query_name):
        df = build_catalog()[query_name](spark, small_dir)
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return 30,000 rows, a third with key 0, and set the hot key threshold to 500 rows."""
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    return spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id % 1000)"))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("account_csv_scan", 0),
        ("card_text_scan", 0),
        ("ledger_by_rules", 0),
        ("ledger_by_merchant_rules", 0),
        ("monthly_budget", 1),
        ("ledger_without_overlaps", 1),
        # One shuffle for the expenses and one for the months with a single expense.
        ("recurring_payments", 2),
        # One shuffle for the lines and two for the round trip of their block summaries.
        ("card_ledger", 3),
    ],
)
def test_shuffle_count(final_plan, name, n_shuffles):
    plan = final_plan(name)
    assert len(re.findall(r"- Exchange ", plan)) == n_shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_short_rule_list_avoids_python_udfs_and_prunes_unused_columns(final_plan):
    plan = final_plan("category_rollup")
    assert "Python" not in plan and "arrived_at" not in plan


def test_top_n_per_person_uses_partial_window_group_limit(final_plan):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", final_plan("uncategorized_top_notes")
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_large, monkeypatch
):
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("negated")
    )
    lookup = skew.SkewJoinLookup.of(lookup_df, "key")
    assert lookup.is_small
    monkeypatch.setattr(skew, "BROADCAST_BYTES", lookup.n_bytes - 1)

    joined_pdf = (
        lookup.join(skewed, ["id"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(joined_pdf["id"]) == list(range(30_000))
    assert joined_pdf["negated"].equals(
        -joined_pdf["key"].where(joined_pdf["key"] < 900)
    )
    assert joined_pdf["task"].value_counts().max() < 7000


def test_split_by_hot_keys_preserves_all_rows(skewed, monkeypatch):
    regular_df, hot_df = skew.split_by_hot_keys(skewed, "key")
    assert hot_df.select("key").distinct().collect() == [(0,)]
    assert skew.split_by_hot_keys(regular_df, "key")[1] is None

    # When the number of hot keys exceeds the limit, the most frequent are still isolated.
    monkeypatch.setattr(skew, "HOT_ROWS", 1)
    monkeypatch.setattr(skew, "HOT_KEYS", 3)
    regular_df, hot_df = skew.split_by_hot_keys(skewed, "key")
    assert (
        regular_df.where("key = 0").isEmpty()
        and regular_df.count() + hot_df.count() == 30_000
    )


def test_global_row_index_is_consecutive_across_partitions(skewed, as_if_large):
    ranked_df = skew.with_global_row_index(skewed, ["key", F.desc("id")], "rank")
    sorted_pdf = ranked_df.orderBy("key", F.desc("id")).toPandas()
    assert ranked_df.rdd.getNumPartitions() > 1 and list(sorted_pdf["rank"]) == list(
        range(30_000)
    )


def test_materialize_and_sum_handles_empty_relation_propagation(spark, skewed):
    empty_df = skewed.groupBy("key").count().where("count < 0")
    for df in (skewed.where("false"), empty_df, skewed.join(empty_df, "key")):
        assert materialize_and_sum(df, F.lit(1))[1] == 0


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
