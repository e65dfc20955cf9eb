"""Tests that repeated span removal matches a brute-force n-gram count."""

import collections
import itertools
import random

import pytest

from kassebog.llm import repeated_spans, staging
from kassebog.llm.repeated_spans import remove_repeated_spans
from kassebog.session import create_local_df
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_repeated_spans(rows, width):
    word_lists = [split_words(text) for _, text in rows]
    ngrams = [
        list(zip(*(words[offset:] for offset in range(width)))) for words in word_lists
    ]
    counts = collections.Counter(itertools.chain.from_iterable(ngrams))
    for (doc_id, _), words, doc_ngrams in zip(rows, word_lists, ngrams):
        starts = [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text, sorted(
            removed_positions
        )


def assert_matches_brute_force(spark, rows, width):
    actual = [
        (*row[:4], [position for span in row.removed for position in range(*span)])
        for row in remove_repeated_spans(
            create_documents_df(spark, rows), width
        ).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_repeated_spans(rows, width)
    )


def test_handles_minimum_span_length_intra_document_repeats_and_edge_cases(spark):
    exact_span = generate_text(1, 35)
    short_span = generate_text(2, 34)
    long_span = generate_text(3, 400)
    texts = [
        f"{generate_text(10, 20)} {exact_span} {generate_text(11, 9)} {short_span}",
        f"{exact_span.replace(' ', '\n\t')} {generate_text(12, 40)} {short_span} {generate_text(13, 3)}",
        f"{generate_text(4, 50)} between {generate_text(4, 50)}",
        exact_span.upper(),
        long_span,
        " ".join(long_span.split()[100:250]),
        " ".join([*long_span.split()[:180], "changed", *long_span.split()[181:]]),
        "la " * 35,
        "ha " * 36,
        "to and fro " * 100,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()], 35)


@pytest.mark.parametrize(
    ("alphabet", "width"), [("ab", 12), ("abcdefghijklmnopqrstuvwxyz", 2)]
)
def test_handles_graph_with_branches_and_cycles(spark, monkeypatch, alphabet, width):
    monkeypatch.setattr(staging, "BROADCAST_KEYS", -1)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(alphabet, k=rng.randrange(width * 9))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), width)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_path_compaction_splits_where_another_text_joins(spark):
    # Two texts traverse nodes 0 to 6; a third traverses only nodes 4 to 6.
    walks = {100: range(6), 200: range(6), 300: range(4, 6)}
    rows = [
        (1, base + node, 1, node, node + 1)
        for base, walk in walks.items()
        for node in walk
    ]
    schema = "copies bigint, place bigint, length bigint, source bigint, target bigint"
    paths_df = repeated_spans._compact_paths(create_local_df(spark, rows, schema))
    assert to_sorted_tuples(paths_df) == [(0, 1, 4), (4, 5, 2)]


def test_verification_rejects_span_with_mismatched_source_words(spark):
    rows = [
        (1, 1, b"1", "x a b c"),
        (2, 1, b"2", "y a b c"),
        (3, 1, b"3", "z a b other"),
    ]
    texts_df = create_local_df(
        spark, rows, "text_no bigint, copies bigint, digest binary, text string"
    )
    spans_df = texts_df.selectExpr(
        "text_no", "named_struct('start', 1, 'n_words', 3) AS span"
    )
    verified_df = repeated_spans._verify_spans(spans_df, texts_df)
    assert to_sorted_tuples(verified_df) == [(b"1", [1], [4]), (b"2", [1], [4])]
