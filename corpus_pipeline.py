"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last preserve their input columns, regardless of name. An empty input produces
an empty output at every stage, and no stage truncates long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.llm.mixing import resample_sources, round_robin_weights
from kassebog.llm.near_duplicates import drop_near_duplicates
from kassebog.llm.pieces import encode_pieces
from kassebog.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_corpus_table,
    toxicity_examples,
)
from kassebog.llm.secret_scan import redact_secrets
from kassebog.llm.staging import stage
from kassebog.llm.toxicity import drop_toxic
from kassebog.llm.vocabularies import tokenizer_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are similar to the toxic examples in ``sf_dir``.

    Each row is scored on its text alone. Null and empty texts never match.
    """
    return drop_toxic(docs, toxicity_examples(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked when they share 80 percent of their five-word shingles. A repeated id is
    kept once. Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker, keeping all rows and updating ``n_chars`` on change."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that word counts per source follow the round-robin weights 1, 2 and 3.

    Each row is sampled up to three times. A null source is treated as a separate source, every
    row counts regardless of its id, and rows with no words are dropped.
    """
    return resample_sources(docs, round_robin_weights(*SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, byte ``offsets`` and ``n_tokens``.

    A null or empty text encodes to the end-of-sequence id only.
    """
    encoded_df = encode_pieces(docs, tokenizer_path(PIECE_MODEL))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
