"""Tests that exact search matches brute force and approximate search achieves high recall."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassebog.llm import queries, tiles
from kassebog.llm.exact_search import quantise, top_inner_products
from kassebog.llm.one_bit_search import OneBitIndex, compute_recall
from kassebog.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [(900, None), (901, []), (902, [1.0, None]), (903, [math.nan, 1.0])]
INVALID_VECTORS += [(904, [-math.inf, 1.0]), (None, [1.0, 1.0])]


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 16)
    monkeypatch.setattr(tiles, "FAN_IN", 3)


def create_vectors_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_local_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def inner(left, right):
    return sum(a * b for a, b in zip(left, right))


def cosine(left, right):
    return inner(left, right) / math.sqrt(inner(left, left) * inner(right, right))


def brute_force_top_k(query_rows, corpus_rows, similarity_fn, k=5):
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-similarity_fn(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_multilevel_merge_handles_ties_mixed_dimensions_and_edge_cases(
    spark, tiny_tiles
):
    int_rows = list(
        enumerate(np.random.default_rng(1).integers(-2, 3, (150, 2)).tolist())
    )
    int_rows += [(200, [1, 2, 3]), (201, [-1, 0, 0]), (202, [5])]
    rows = [(vec_id, [(x + 0.5) / 256 for x in vector]) for vec_id, vector in int_rows]
    vectors_df = create_vectors_df(
        spark, [*rows, rows[0], (1, [9.0, 9.0]), *INVALID_VECTORS]
    )
    vectors_df = vectors_df.withColumn("embedding", quantise(F.col("embedding"), 256))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 4 = 0 OR vec_id > 150"), vectors_df, 5
    )
    query_rows = [
        (vec_id, vector)
        for vec_id, vector in int_rows
        if vec_id % 4 == 0 or vec_id > 150
    ]
    assert sorted(result_df.collect()) == brute_force_top_k(query_rows, int_rows, inner)


def test_large_integers_are_not_rounded(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 0]),
        (2, [2**30, 1]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    vectors_df = create_vectors_df(spark, rows, "bigint")
    actual = sorted(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 5).collect()
    )
    assert [row[2:] for row in actual] == [
        (3, 2**63 - 1),
        (2, 2**60 + 1),
        (1, 2**60),
        (4, -(2**63)),
    ]


def test_approximate_query_has_high_recall_and_exact_scores(spark, medium_dir):
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_dir, "embeddings")
    }
    expected = brute_force_top_k(
        [item for item in embeddings.items() if item[0] % 50 == 0],
        embeddings.items(),
        cosine,
    )
    actual = queries.approximate_neighbours(spark, medium_dir).collect()
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    for row in actual:
        assert row.score == pytest.approx(
            cosine(embeddings[row.query_id], embeddings[row.vec_id]), abs=1e-14
        )


def test_maintains_recall_across_many_tiles(spark, tiny_tiles):
    matrix = np.random.default_rng(2).normal(size=(300, 24))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    query_df = vectors_df.filter("vec_id < 40")
    index = OneBitIndex.build(vectors_df, least_bits=128)
    assert index.codes.filter("length(code) = 16").count() == 300
    exact_df = top_inner_products(query_df, vectors_df, 5)
    assert compute_recall(index.search(query_df, 5), exact_df) >= 0.97
    assert compute_recall(index.search(query_df, 5, confidence=0.01), exact_df) < 0.9


def test_cosine_search_handles_duplicate_and_edge_case_vectors(spark, tiny_tiles):
    rows = [(vec_id, [0.1, 0.7]) for vec_id in range(30)] + [
        (40, [1.0, 2.0, 3.0]),
        (41, [-1.0, 0.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, rows[0], (50, [0.0, -0.0]), (60, [1e300]), *INVALID_VECTORS]
    )
    actual = sorted(OneBitIndex.build(vectors_df).search(vectors_df, 5).collect())
    expected = brute_force_top_k(rows, rows, cosine)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx([row[3] for row in expected])


def test_empty_queries_or_corpus_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = create_vectors_df(spark, [])
    for query_df, corpus_df in ((vectors_df, empty_df), (empty_df, vectors_df)):
        assert top_inner_products(query_df, corpus_df, 5).collect() == []
        assert OneBitIndex.build(corpus_df).search(query_df, 5).collect() == []
