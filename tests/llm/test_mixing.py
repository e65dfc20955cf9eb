"""Tests that source mixing meets its targets, caps copies per document and is deterministic."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from kassebog.llm import queries, staging
from kassebog.llm.mixing import (
    resample_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from kassebog.llm.staging import with_exclusive_prefix_sums
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    split_words,
)


def compute_redistributed_targets(sizes, weights, total):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_valid_mixing_plan(plan, rows):
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_sorted_tuples(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    sizes = collections.Counter()
    for row in plan:
        sizes[row.source] += row.size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    for source, target in compute_redistributed_targets(
        sizes, weights, sizes.total()
    ).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / (sizes[source] or 1)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (
                row.size * math.floor(rate),
                row.size * math.ceil(rate),
            )


def test_source_mix_query_meets_targets(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(small_dir, "documents")
    ]
    assert_valid_mixing_plan(queries.source_mix(spark, small_dir).collect(), rows)


def test_resampling_matches_plan_with_capped_sources_and_edge_cases(spark):
    sources = ["big"] * 150 + ["Z"] * 40 + ["", "ｚ", "😀"] * 4
    rows = [
        (n, generate_text(n, 100 + n % 7 * 50), source)
        for n, source in enumerate(sources)
    ]
    rows += [(500, " ", "blank"), *((*row, None) for row in edge_case_rows())]
    docs_df = create_documents_df(spark, rows)
    weight_fn = round_robin_weights(1, 2, 3)
    plan = plan_mix(docs_df, weight_fn).collect()
    assert_valid_mixing_plan(plan, rows)
    mixed_df = resample_sources(docs_df.repartition(5), weight_fn)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [(row.doc_id,) for row in plan for _ in range(row.copies)]
    assert to_sorted_tuples(mixed_df.select("doc_id")) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("max_copies", "most_keys", "shuffled"), [(3, 20, False), (8, 0, True)]
)
def test_shuffles_texts_only_when_packed_copy_counts_exceed_broadcast_limit(
    spark, monkeypatch, capsys, max_copies, most_keys, shuffled
):
    monkeypatch.setattr(staging, "BROADCAST_KEYS", most_keys)
    rows = [(n, "two words", "rare" if n % 20 == 0 else "common") for n in range(300)]
    docs_df = create_documents_df(spark, rows).repartition(2)
    weight_fn = round_robin_weights(1, 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed_df = resample_sources(docs_df, weight_fn, max_copies=max_copies)
        mixed_df.explain()
        copy_counts = collections.Counter(row.doc_id for row in mixed_df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffled
    plan = (
        plan_mix(docs_df, weight_fn, max_copies=max_copies)
        .filter("copies > 0")
        .collect()
    )
    assert (
        copy_counts == {row.doc_id: row.copies for row in plan}
        and copy_counts[0] == max_copies
    )


def test_plan_applies_named_weights_and_share(spark):
    docs_df = create_documents_df(
        spark, [(n, "two words", "abc"[n % 3]) for n in range(120)]
    )
    plan_df = plan_mix(
        docs_df, weights_by_name({"a": 1, "b": 3, "unknown": 5}), share=0.5
    )
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == {
        "a": 30,
        "b": 90,
        "c": 0,
    }


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_mix(create_documents_df(spark, []), round_robin_weights(1)).collect() == []
    )


def test_prefix_sums_accumulate_across_partitions(spark):
    df = spark.range(100).withColumn("group", F.when(F.col("id") % 5 == 0, "rare"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = with_exclusive_prefix_sums(
            df, ["id"], ["group"], before=F.col("id")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {row.id: row.before for row in actual} == {
        n: sum(m for m in range(n) if (m % 5 == 0) == (n % 5 == 0)) for n in range(100)
    }
