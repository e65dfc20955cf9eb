"""Predefined queries over a directory of corpus tables.

Each query runs one operator over a full table and returns hashes in place of long texts and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassebog.llm import secret_scan
from kassebog.llm.exact_search import quantise, top_inner_products
from kassebog.llm.minhash import MinHash
from kassebog.llm.mixing import plan_mix, round_robin_weights
from kassebog.llm.near_duplicates import near_duplicate_groups
from kassebog.llm.one_bit_search import OneBitIndex
from kassebog.llm.pieces import decode_pieces, encode_pieces
from kassebog.llm.repeated_spans import remove_repeated_spans
from kassebog.llm.token_files import read_token_files, write_token_files
from kassebog.llm.toxicity import sample_labelled_examples, score_toxicity
from kassebog.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from kassebog.llm.vocabularies import tokenizer_path
from kassebog.session import create_local_df, new_scratch_path
from kassebog.sources.tables import repartition_if_small, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
N_NEIGHBOURS = 5
QUERY_STRIDE = 50

# Site-specific rules take precedence over keyword rules.
SITE_PRIORITY = 1
SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Hostname keywords that indicate advertising, gambling, pharmacy spam, pornography or abuse.
BLOCKED_HOST_WORDS = "ads adserver bets betting casino poker pills viagra porn xxx malware phishing spam".split()


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning ``documents`` if it is too small to use all cores."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    return (
        repartition_if_small(df, data_dir, table_name, by=["doc_id"])
        if table_name == "documents"
        else df
    )


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set, whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training examples for the toxicity classifier."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = read_corpus_table(spark, data_dir, "labels")
    return sample_labelled_examples(docs, labels.filter(~is_held_out()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 80% similarity threshold on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=4))


def packed_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bit-packed token files, then read them back and return a checksum per document."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_files(
        docs, token_dir, tokenizer_path(WORD_TOKENIZER), end_id=1, by_words=True
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, falling back to a keyword ``pattern``."""
    rules = [(*rule, SITE_PRIORITY) for rule in SITE_RULES]
    rules += [
        (f"*^{word}^*", "", BLOCK, SITE_PRIORITY - 1) for word in BLOCKED_HOST_WORDS
    ]
    pages = read_corpus_table(spark, data_dir, "pages")
    is_site_rule = F.col("priority") == SITE_PRIORITY
    return apply_url_rules(pages, create_local_df(spark, rules, RULE_SCHEMA)).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 35 or more words and return word counts and the result's hash."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs, window_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels outside the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_examples(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count with round-robin source weights of 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts per pattern and all matched spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.format_string("%s:%d:%d", span.kind, span.start, span.end),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    pattern_spans = F.filter("spans", lambda span: span.kind != secret_scan.RANDOM)
    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        count_spans(secret_scan.ASSIGN).alias("n_assign"),
        count_spans(secret_scan.ACCESS).alias("n_access"),
        count_spans(secret_scan.HEX).alias("n_hex"),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids and of the decoded text."""
    model_file = tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model_file)
    return decode_pieces(encoded, model_file).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th vector, quantising embeddings to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(_select_query_vectors(vectors), vectors, N_NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th vector using one-bit codes."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(
        _select_query_vectors(vectors), N_NEIGHBOURS
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
