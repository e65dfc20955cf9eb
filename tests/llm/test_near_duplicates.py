"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from kassebog.llm import near_duplicates, queries, staging
from kassebog.llm.components import connected_components
from kassebog.llm.minhash import MinHash
from kassebog.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from kassebog.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force_clusters(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and 0 < 4 * (len(left) + len(right) - overlap) <= 5 * overlap
        ):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return to_sorted_tuples(
        (key, len(shingle_set), roots[key], roots[key] == key)
        for key, shingle_set in shingle_sets
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert to_sorted_tuples(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_clusters(rows, 4)


def test_handles_threshold_transitive_matches_short_texts_and_edge_cases(spark):
    words = generate_text(1, 200).split()
    prefix_lengths = {1: 104, 2: 84, 3: 68, 4: 55}
    rows = [
        (doc_id, " ".join(words[:length])) for doc_id, length in prefix_lengths.items()
    ]
    rows += [
        (5, "Two Words"),
        (6, " two\nWORDS "),
        (7, "Æ ø"),
        (8, "æ ø"),
        (9, "same id"),
    ]
    rows += edge_case_rows()
    actual = to_sorted_tuples(near_duplicate_groups(create_documents_df(spark, rows)))
    assert actual == brute_force_clusters(rows, 5)
    roots = {doc_id: root for doc_id, _, root, _ in actual}
    assert [roots[doc_id] for doc_id in range(1, 10)] == [1, 1, 1, 4, 5, 5, 7, 8, 9]
    assert roots[9100] == 9


def test_skewed_buckets_and_large_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD_DOCS", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 12)
    monkeypatch.setattr(staging, "BROADCAST_KEYS", -1)
    variants = [
        apply_random_edits(generate_text(1, 150), seed, 2 + seed % 4)
        for seed in range(60)
    ]
    boilerplate = [
        f"{generate_text(2, 70)} {generate_text(100 + seed, 4 + seed)}"
        for seed in range(50)
    ]
    texts = variants + boilerplate
    texts += [
        apply_random_edits(text, seed, 1) for seed, text in enumerate(texts[::4], 500)
    ]
    rows = list(enumerate(texts))
    assert to_sorted_tuples(
        near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_clusters(rows, 5)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 300)
    docs_df = create_documents_df(
        spark,
        [(1, text), (2, text), (3, apply_random_edits(text, 1, 1)), *edge_case_rows()],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(doc_id,) for doc_id in (1, *range(9000, 9006), 9100, None, None)]
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_minhash_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for overlap, similarity in ((0, 0.0), (200, 0.5), (800, 0.8)):
        texts = [
            f"{generate_text(1000 + n // 2, overlap)} {generate_text(n, 100)}"
            for n in range(100)
        ]
        signatures = minhash.pack(minhash.minima(minhash.shingle_sets(pa.array(texts))))
        assert signatures[0].nbytes == 128 * bits // 8
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.035)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*itertools.pairwise(chain), *((200, leaf) for leaf in range(100, 130))]
    edges += [(300, 300), (None, 301)]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    expected = {node: 0 for node in range(1, 40)} | {
        node: 100 for node in (*range(101, 130), 200)
    }
    assert dict(components_df.collect()) == expected
