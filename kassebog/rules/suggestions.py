"""Keyword rule suggestions based on greedy set cover.

Expenses are first aggregated into distinct keyword sets with counts. Selecting each keyword then
takes one aggregation that returns a single row.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kassebog.functions.amounts import MONEY_TOTAL, total
from kassebog.functions.evaluation import array_literal
from kassebog.functions.text import extract_keywords
from kassebog.rules.language import UNCATEGORIZED
from kassebog.session import create_local_df, materialize, materialize_and_sum

# Number of highest-gain tokens tracked between full scans of the keyword sets.
SHORTLIST = 256


def suggest_keywords(expenses: DataFrame, max_keywords: int = 20) -> DataFrame:
    """Greedily select the keywords that cover the most uncategorised expenses.

    A keyword is a candidate if more than half of the expenses containing it are uncategorised.
    """
    is_uncategorized = F.col("label")
    is_uncovered = F.col("is_left")
    n = F.col("n")
    counts = expenses.groupBy(
        extract_keywords("notes").alias("keywords"),
        (F.col("category") == UNCATEGORIZED).alias("label"),
    ).agg(F.count("*").alias("n"), total("amount").alias("total"))
    keyword_sets, n_remaining = materialize_and_sum(counts, F.when(is_uncategorized, n))

    def score_tokens(exploded: DataFrame) -> DataFrame:
        tokens = exploded.groupBy("token").agg(
            F.sum(F.when(is_uncategorized & is_uncovered, n)).alias("gain"),
            total("total", is_uncategorized & is_uncovered).alias("total"),
            (2 * F.sum(F.when(is_uncategorized, n)) > F.sum(n)).alias("is_candidate"),
        )
        return tokens.filter(F.col("is_candidate") & (F.col("gain") > 0))

    def rank(tokens: DataFrame) -> DataFrame:
        return tokens.orderBy(F.desc("gain"), "token")

    rows = []
    for selected in itertools.islice(
        _select_tokens_greedily(keyword_sets, score_tokens, rank), max_keywords
    ):
        n_remaining -= selected.gain
        rows.append(
            (len(rows) + 1, selected.token, selected.gain, selected.total, n_remaining)
        )
    schema = f"round_no int, token string, n_covered bigint, total {MONEY_TOTAL}, n_left bigint"
    return create_local_df(expenses.sparkSession, rows, schema)


def derive_rules_from_labels(
    labelled: DataFrame,
    max_rules: int = 20,
    min_correct: int = 3,
    min_percent: int = 80,
) -> DataFrame:
    """Derive an ordered list of keyword rules that predict ``category`` from ``notes``.

    Each rule uses the keyword that correctly classifies the most remaining rows. It must be correct
    for at least ``min_correct`` rows and at least ``min_percent`` percent of the rows it matches.
    """
    groups = labelled.groupBy(
        extract_keywords("notes").alias("keywords"), F.col("category").alias("label")
    )
    keyword_sets = materialize(groups.agg(F.count("*").alias("n")))
    gain = F.col("gain")
    n_matched = F.col("n_matched")

    def score_tokens(exploded: DataFrame) -> DataFrame:
        label_counts = (
            exploded.filter("is_left")
            .groupBy("token", "label")
            .agg(F.sum("n").alias("n"))
        )
        return label_counts.groupBy("token").agg(
            F.min(F.struct(-F.col("n"), "label"))["label"].alias("label"),
            F.sum("n").alias("n_matched"),
            F.max("n").alias("gain"),
        )

    def rank(tokens: DataFrame) -> DataFrame:
        eligible = tokens.filter(
            (gain >= min_correct) & (100 * gain >= min_percent * n_matched)
        )
        return eligible.orderBy(gain.desc(), n_matched, "token")

    rules = itertools.islice(
        _select_tokens_greedily(keyword_sets, score_tokens, rank), max_rules
    )
    return create_local_df(
        labelled.sparkSession,
        [(rule_no, *rule) for rule_no, rule in enumerate(rules, 1)],
        "rule_no int, token string, category string, n_matched bigint, n_correct bigint",
    )


def _select_tokens_greedily(
    keyword_sets: DataFrame,
    score_tokens: Callable[[DataFrame], DataFrame],
    rank: Callable[[DataFrame], DataFrame],
) -> Iterator[Row]:
    """Repeatedly yield the best token and mark its rows as covered, until no candidate remains.

    ``keyword_sets`` has ``keywords``, ``label`` and additive measures. ``score_tokens`` computes
    each token's ``gain`` from one row per keyword set and ``token``, where ``is_left`` flags the
    uncovered sets. ``rank`` sorts the eligible tokens by descending gain.

    Gains never increase, so the best shortlisted token is the best overall while its gain exceeds
    the shortlist cutoff. Restricted to the shortlist, the keyword sets aggregate into few rows.
    """
    selected_tokens: list[str] = []

    def compute_scores(df: DataFrame) -> DataFrame:
        is_uncovered = ~F.arrays_overlap(
            "keywords", array_literal(selected_tokens, "array<string>")
        )
        return score_tokens(
            df.withColumn("is_left", is_uncovered).withColumn(
                "token", F.explode("keywords")
            )
        )

    sum_exprs = [
        F.sum(name).alias(name)
        for name in keyword_sets.drop("keywords", "label").columns
    ]
    while True:
        all_scores = materialize(compute_scores(keyword_sets))
        best = rank(all_scores).first()
        if best is None:
            return
        top_scores = all_scores.orderBy(F.desc("gain")).take(SHORTLIST)
        gain_cutoff = top_scores[-1].gain if len(top_scores) == SHORTLIST else 0
        shortlist = [row.token for row in top_scores]
        shortlisted_keywords = F.filter(
            "keywords", lambda word: word.isin(shortlist)
        ).alias("keywords")
        reduced_sets = materialize(
            keyword_sets.groupBy(shortlisted_keywords, "label").agg(*sum_exprs)
        )
        while best is not None:
            yield best
            selected_tokens.append(best.token)
            best = rank(
                compute_scores(reduced_sets).filter(F.col("gain") > gain_cutoff)
            ).first()
