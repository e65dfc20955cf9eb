"""Tests for the corpus pipeline stages on typical, edge-case and empty input."""

import collections

import pytest

import corpus_pipeline
from kassebog.llm.staging import stage
from tests.helpers import read_table_rows
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text


def test_pipeline_encodes_filtered_deduplicated_documents(spark, medium_dir):
    actual = (
        corpus_pipeline.run(spark, medium_dir).select("doc_id", "n_tokens").collect()
    )
    copy_counts = collections.Counter(row.doc_id for row in actual)
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    toxic_ids = {
        row["doc_id"] for row in read_table_rows(medium_dir, "labels") if row["toxic"]
    }
    assert (
        len({texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 2
    )
    assert 1 < max(copy_counts.values()) <= 3
    assert len(toxic_ids & set(copy_counts)) <= 0.15 * len(toxic_ids)
    assert min(row.n_tokens for row in actual) > 1


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_cases_and_empty_input(spark, medium_dir, is_empty):
    # The insults and the password are synthetic test data.
    rows = [
        (1, "you stupid idiot, you pathetic loser"),
        (2, generate_text(2, 99)),
        (3, generate_text(2, 100)),
    ]
    rows += [(4, "my password=hunter22 leaked"), *edge_case_rows()]
    docs_df = create_documents_df(spark, [] if is_empty else rows).selectExpr(
        "*", "NULL + 0L AS n_chars"
    )
    expected_dtypes = docs_df.dtypes
    texts_by_stage = {}
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, transform in cleaning_stages:
        docs_df = stage(transform(spark, docs_df, medium_dir), name)
        assert docs_df.dtypes == expected_dtypes
        texts_by_stage[name] = dict(docs_df.select("doc_id", "text").collect())
    assert encode(spark, docs_df, medium_dir).count() == docs_df.count()
    if not is_empty:
        assert set(dict(rows)) - set(texts_by_stage["toxicity"]) == {1}
        assert set(texts_by_stage["toxicity"]) - set(texts_by_stage["near_dedup"]) == {
            3
        }
        assert texts_by_stage["secret_scan"][4] == "my [SECRET] leaked"
        assert set(texts_by_stage["secret_scan"]) - set(
            texts_by_stage["source_mix"]
        ) == {9000, 9001, 9002}
