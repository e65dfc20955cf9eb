"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors over the terms that distinguish toxic examples. Using the
full vocabulary would match neighbours by topic, since insults are rare even in toxic text. An extra
length feature, ``sqrt(n_words) / 2``, represents the rest of the text so that cosine similarity
also reflects the density of those terms.

A block-max index retrieves the nearest examples by exact cosine similarity. Their votes are
distance-weighted, then calibrated to a probability by a logistic curve fitted to the examples'
leave-one-out votes.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassebog.errors import SettingsError
from kassebog.llm.batches import (
    flatten_lists,
    build_list_array,
    map_slices,
    offsets_of,
    cache_per_worker,
)
from kassebog.llm.block_max import BlockMaxIndex
from kassebog.llm.staging import broadcast_if_small, stage, stage_small_table
from kassebog.llm.terms import select_discriminative_terms, term_counts
from kassebog.llm.words import select_texts

_VOTE_SCHEMA = (
    "vote double, evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>"
)
# Prior weight on the non-toxic class, so that a few distant neighbours cannot decide the result.
_VOTE_SMOOTHING = 0.1
# Votes are weighted by cosine / distance. This is added to every distance as a lower bound.
_MIN_DISTANCE = 0.1
_VECTOR_COLUMNS = ("terms", "counts", "n_words")
_VOTE_DIGITS = 3
_NEWTON_STEPS = 50
_RIDGE = 1e-6


@dataclass(frozen=True)
class KnnSettings:
    """Settings for the k-NN classifier.

    ``max_examples`` and ``max_postings`` cap the training set, and therefore the size of the index
    on each executor. A seeded sample of at most ``max_examples`` labelled IDs is drawn, and those
    examples are indexed up to a total of ``max_postings`` postings. No other data is sampled.
    """

    neighbours: int = 7
    terms_per_example: int = 8
    max_examples: int = 20_000
    max_postings: int = 2_000_000
    seed: int = 42


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, settings: KnnSettings = KnnSettings()
) -> DataFrame:
    """Sample a bounded training set of ``doc_id``, ``text`` and ``label``, deduplicated by text.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Labels other than 0 or 1, and labels with
    a null ID or no matching document, are ignored. Conflicting labels for an ID or a text are
    resolved by majority vote, with ties labelled toxic.
    """
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(majority_label)
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"))
        .limit(settings.max_examples)
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), majority_label
    )
    return stage_small_table(deduplicated, "examples")


def score_toxicity(
    docs: DataFrame, examples: DataFrame, settings: KnnSettings = KnnSettings()
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and ``evidence`` for each input row.

    ``examples`` is the output of ``sample_labelled_examples``. ``evidence`` lists the nearest
    examples with their ``doc_id``, ``toxic`` label and ``cosine`` similarity; ties are broken by
    text hash. Document frequencies are computed over all of ``docs``.

    Rows are scored on their full text only, so null and duplicate IDs have no effect. A text with
    no discriminative terms, such as a null or empty one, has no evidence and scores roughly the
    toxic fraction of such examples. If there are no toxic examples, all scores are 0. Other columns
    are ignored. Empty input produces empty output.
    """
    return _score_texts(select_texts(docs), examples, settings).select(
        "doc_id", "score", "evidence"
    )


def drop_toxic(
    docs: DataFrame,
    examples: DataFrame,
    threshold: float = 0.5,
    settings: KnnSettings = KnnSettings(),
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    join_key = F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("key")
    scores = _score_texts(docs.select(join_key, text.alias("text")), examples, settings)
    toxic_keys = stage(
        scores.filter(F.col("score") >= threshold).select("key"), "toxic"
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(toxic_keys), "key", "left_anti").select(
        "row.*"
    )


def _score_texts(
    texts: DataFrame, examples: DataFrame, settings: KnnSettings
) -> DataFrame:
    if examples.count() > settings.max_examples:
        raise SettingsError(
            "draw the examples with the same settings as they are used with"
        )
    vocabulary = select_discriminative_terms(examples, settings.terms_per_example)
    doc_vectors = stage(term_counts(texts, vocabulary), "term-counts")
    idf = _compute_idf(doc_vectors, len(vocabulary))
    hashed_examples = examples.select(
        "doc_id", "label", "text", F.xxhash64("text").alias("example")
    )
    example_vectors = stage(term_counts(hashed_examples, vocabulary), "example-terms")
    cumulative_postings = F.sum(F.size("terms")).over(Window.orderBy("example"))
    indexed_examples = (
        example_vectors.filter(F.size("terms") > 0)
        .withColumn("postings", cumulative_postings)
        .filter(F.col("postings") <= settings.max_postings)
    )
    get_scorer = cache_per_worker(
        texts.sparkSession,
        _KnnScorer,
        indexed_examples.toArrow(),
        idf,
        settings.neighbours,
    )

    def compute_votes(df: DataFrame, *input_cols: str) -> DataFrame:
        return map_slices(
            df, input_cols, lambda *arrays: get_scorer().vote(*arrays), _VOTE_SCHEMA
        )

    leave_one_out_counts = (
        compute_votes(example_vectors, *_VECTOR_COLUMNS, "example")
        .groupBy(F.round("vote", _VOTE_DIGITS), "label")
        .count()
    )
    slope, intercept = fit_logistic(
        np.array(sorted(leave_one_out_counts.collect()), float).reshape(-1, 3)
    )
    score = 1 / (1 + F.exp(-(slope * F.col("vote") + intercept)))
    return compute_votes(doc_vectors, *_VECTOR_COLUMNS).withColumn("score", score)


def _compute_idf(doc_vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term, n_docs in (
        doc_vectors.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = n_docs
    return np.log((1 + doc_vectors.count()) / (1 + doc_frequencies)) + 1


def fit_logistic(vote_counts: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (1999) to (vote, label, count) rows and return the slope and intercept.

    Targets are smoothed away from 0 and 1, so the slope stays finite under perfect separation.
    """
    votes, labels, counts = vote_counts.T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    if not positives:
        return 0.0, -np.inf
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - targets)) + _RIDGE * coefs
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])


class _KnnScorer:
    """Per-worker k-NN scorer that indexes examples in order of their highest-weighted term."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, n_neighbours: int):
        self._idf, self._neighbours = idf, n_neighbours
        offsets, terms, weights = self._unit_vectors(
            *examples.select(_VECTOR_COLUMNS).columns
        )
        top_terms = [
            terms[start + weights[start : stop - 1].argmax()]
            for start, stop in itertools.pairwise(offsets)
        ]
        length_weights = weights[offsets[1:] - 1]
        examples = examples.take(
            np.lexsort((examples["example"].to_numpy(), length_weights, top_terms))
        )
        self._numbers = {
            key: idx for idx, key in enumerate(examples["example"].to_pylist())
        }
        self._doc_ids = examples["doc_id"].combine_chunks()
        self._labels = examples["label"].to_numpy()
        vectors = self._unit_vectors(*examples.select(_VECTOR_COLUMNS).columns)
        self._index = BlockMaxIndex(*vectors, len(idf) + 1)

    def vote(
        self,
        terms: pa.Array,
        counts: pa.Array,
        n_words: pa.Array,
        exclude_keys: pa.Array | None = None,
    ) -> list:
        """Return each text's weighted vote and evidence, skipping its example in ``exclude_keys``."""
        offsets, terms, weights = self._unit_vectors(terms, counts, n_words)
        votes = np.zeros(len(counts))
        neighbour_counts = np.zeros(len(counts), np.int64)
        neighbour_indices = [np.empty(0, np.int64)]
        cosines = [np.empty(0)]
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            exclude_idx = (
                -1
                if exclude_keys is None
                else self._numbers.get(exclude_keys[row].as_py(), -1)
            )
            nearest, cosine = self._index.nearest(
                terms[row_slice], weights[row_slice], self._neighbours, exclude_idx
            )
            vote_weights = cosine / (1 - cosine + _MIN_DISTANCE)
            votes[row] = (
                vote_weights
                @ self._labels[nearest]
                / (vote_weights.sum() + _VOTE_SMOOTHING)
            )
            neighbour_counts[row] = len(nearest)
            neighbour_indices.append(nearest)
            cosines.append(cosine)
        nearest = np.concatenate(neighbour_indices)
        evidence = pa.StructArray.from_arrays(
            [
                self._doc_ids.take(nearest),
                self._labels[nearest],
                np.concatenate(cosines),
            ],
            ["doc_id", "toxic", "cosine"],
        )
        return [votes, build_list_array(offsets_of(neighbour_counts), evidence)]

    def _unit_vectors(
        self, terms: pa.Array, counts: pa.Array, n_words: pa.Array
    ) -> tuple:
        """Return L2-normalised vectors as (offsets, terms, weights), with the length feature last."""
        offsets, terms = flatten_lists(terms)
        has_terms = np.diff(offsets) > 0
        ends = offsets[1:][has_terms]
        length_weights = np.sqrt(n_words.to_numpy()[has_terms]) / 2
        weights = np.insert(
            flatten_lists(counts)[1] * self._idf[terms], ends, length_weights
        )
        offsets = offsets + offsets_of(has_terms)
        terms = np.insert(terms, ends, len(self._idf))
        row_indices = np.repeat(np.arange(len(n_words)), np.diff(offsets))
        return (
            offsets,
            terms,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        )
