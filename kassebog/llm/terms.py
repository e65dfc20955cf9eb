"""Term extraction and feature selection for binary text classification.

A term is a lowercased run of letters and digits, or its stem: the first four to seven characters
followed by an asterisk. Stems let inflected forms share a feature in any language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.llm.batches import (
    build_list_array,
    map_batches,
    map_slices,
    offsets_of,
    cache_per_worker,
    slice_batches,
)
from kassebog.llm.staging import stage_small_table
from kassebog.llm.words import split_words, drop_empty_strings

STEM_LENGTHS = (4, 5, 6, 7)
# Minimum G-test statistic for a term to be selected (p = 0.005).
MIN_ASSOCIATION = 7.88
# Among thousands of terms, some reach that by chance. A strong association requires p <= 1e-5.
STRONG_ASSOCIATION = 19.51
# A term must also multiply the odds of the label by more than this. With many examples, even the
# weak associations of common words are statistically significant.
MIN_ODDS_RATIO = 4
# Longer tokens are codes rather than words, so only their stems can be selected.
MAX_TERM_LENGTH = 64

_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


def select_discriminative_terms(
    examples: DataFrame, terms_per_example: int
) -> list[str]:
    """Select terms that predict the positive class, given ``text`` and a 0/1 ``label`` column.

    Each positive example contributes its top ``terms_per_example`` terms by label association,
    following Pinheiro et al., "A global-ranking local feature selection method for text
    categorization" (2012). This covers rare kinds of examples, skips incidental words in heavily
    duplicated ones, and bounds the result by the number of examples. An example with a strongly
    associated term contributes no weak terms, which would flag any text long enough to contain
    them.
    """
    n_examples, n_positives = examples.agg(
        F.count("*"), F.zeroifnull(F.sum("label"))
    ).first()
    if not 0 < n_positives < n_examples:
        return []
    doc_freq = F.col("n")
    positive_freq = F.col("hits")
    exceeds_min_odds = (
        positive_freq * (n_examples - n_positives)
        > MIN_ODDS_RATIO * (doc_freq - positive_freq) * n_positives
    )
    candidate_terms = (
        map_batches(
            examples.select("text", "label"),
            _count_document_frequencies,
            "term string, n bigint, hits bigint",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        .filter(exceeds_min_odds & (F.length("term") <= MAX_TERM_LENGTH))
        .select(
            "term",
            _g_test(doc_freq, positive_freq, n_examples, n_positives).alias(
                "association"
            ),
        )
        .filter(F.col("association") >= MIN_ASSOCIATION)
    )
    positive_examples = examples.filter("label = 1").select(
        F.xxhash64("text").alias("example"), "text"
    )
    rank_window = Window.partitionBy("example").orderBy(F.desc("association"), "term")
    is_strong = F.col("association") >= STRONG_ASSOCIATION
    selected_terms = (
        map_slices(positive_examples, ["text"], _distinct_terms, "terms array<string>")
        .select("example", F.explode("terms").alias("term"))
        .join(stage_small_table(candidate_terms, "terms"), "term")
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("is_explained", F.first(is_strong).over(rank_window))
        .filter(
            (F.col("place") <= terms_per_example) & (is_strong | ~F.col("is_explained"))
        )
    )
    return sorted(
        row.term for row in selected_terms.select("term").distinct().collect()
    )


def term_counts(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``text`` with ``terms`` (vocabulary indices), their ``counts`` and ``n_words``."""
    get_vocabulary = cache_per_worker(
        texts.sparkSession, pa.array, vocabulary, pa.string()
    )

    def vectorize_batch(batch: pa.Array) -> list[pa.Array]:
        words = split_words(batch)
        _, row_idx, term_ids, counts = _count_terms(words, get_vocabulary())
        offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        list_arrays = (
            build_list_array(offsets, values.astype(np.int32))
            for values in (term_ids, counts)
        )
        return [*list_arrays, words.value_lengths()]

    return map_slices(
        texts,
        ["text"],
        vectorize_batch,
        "terms array<int>, counts array<int>, n_words int",
    )


def _count_terms(words: pa.ListArray, vocabulary: pa.Array | None = None) -> tuple:
    """Return the vocabulary (all terms by default) and arrays of row index, term ID and count."""
    encoded_words = words.values.dictionary_encode()
    tokens = drop_empty_strings(
        pc.split_pattern_regex(pc.utf8_lower(encoded_words.dictionary), _SEPARATOR)
    )
    forms = [tokens.values]
    lengths = pc.utf8_length(tokens.values)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            tokens.values, stem_length, np.iinfo(np.int32).max, "*"
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    if vocabulary is None:
        vocabulary = pa.concat_arrays(forms).drop_null().unique()
    term_ids = pc.index_in(pa.concat_arrays(forms), vocabulary).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(len(forms), -1).T
    in_vocabulary = term_ids >= 0
    ids_by_distinct_word = build_list_array(
        offsets_of(in_vocabulary.sum(axis=1))[tokens.offsets], term_ids[in_vocabulary]
    )
    ids_by_word = ids_by_distinct_word.take(encoded_words.indices)
    terms_per_text = np.diff(ids_by_word.offsets.to_numpy()[words.offsets])
    row_idx = np.repeat(np.arange(len(words)), terms_per_text)
    vocab_size = max(1, len(vocabulary))
    flat_idx, counts = np.unique(
        row_idx * vocab_size + ids_by_word.values.to_numpy(), return_counts=True
    )
    return vocabulary, *np.divmod(flat_idx, vocab_size), counts


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        vocabulary, row_idx, term_ids, _ = _count_terms(split_words(batch["text"]))
        positive_term_ids = term_ids[batch["label"].to_numpy()[row_idx] == 1]
        doc_freq, positive_freq = (
            np.bincount(ids, minlength=len(vocabulary))
            for ids in (term_ids, positive_term_ids)
        )
        yield pa.record_batch(
            {"term": vocabulary, "n": doc_freq, "hits": positive_freq}
        )


def _distinct_terms(texts: pa.Array) -> list[pa.Array]:
    vocabulary, row_idx, term_ids, _ = _count_terms(split_words(texts))
    return [
        build_list_array(
            np.searchsorted(row_idx, np.arange(len(texts) + 1)),
            vocabulary.take(term_ids),
        )
    ]


def _g_test(
    doc_freq: Column, positive_freq: Column, n_examples: int, n_positives: int
) -> Column:
    """Return a term's log-likelihood ratio from its overall and positive document frequencies."""

    def score_cell(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    positive_rate = n_positives / n_examples
    return 2 * (
        score_cell(positive_freq, doc_freq * positive_rate)
        + score_cell(doc_freq - positive_freq, doc_freq * (1 - positive_rate))
        + score_cell(
            n_positives - positive_freq, (n_examples - doc_freq) * positive_rate
        )
        + score_cell(
            n_examples - doc_freq - n_positives + positive_freq,
            (n_examples - doc_freq) * (1 - positive_rate),
        )
    )
